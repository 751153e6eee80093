import pytest

import corpus_pipeline
from strandwise.llm.frames import stored
from strandwise.sources.tables import read_table
from tests.llm.corpora import collect_by_doc_id, random_text, random_words

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
FOOTER = "\n".join(random_text(8, seed) for seed in (901, 902, 903))
# The low-quality text and the password are synthetic test data.
SPECIAL_TEXTS = {
    100: " ".join(word.upper() + "!!" for word in random_words(60, 100)),
    101: f"{random_text(60, 101)}\n{FOOTER}",
    102: f"{random_text(60, 102)}\n{FOOTER}",
    103: FOOTER,
    104: random_text(90, 104),
    105: random_text(90, 104) + " more",
    106: f"{random_text(60, 106)} password: madeup",
}


def write_tables(spark, output_dir, texts, labels):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None, "extra")
        for doc_id, text in texts
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture
def folder(spark, tmp_path):
    high_quality = [(n, random_text(30 + n, n)) for n in range(40)]
    low_quality = [
        (n, " ".join(word.upper() + "!!" for word in random_words(n, n)))
        for n in range(40, 80)
    ]
    edge_cases = [(200, None), (201, ""), (None, random_text(50, 202)), high_quality[0]]
    labels = [(n, int(n < 40)) for n in range(80)]
    return write_tables(
        spark,
        tmp_path,
        [*high_quality, *low_quality, *SPECIAL_TEXTS.items(), *edge_cases],
        labels,
    )


def test_each_stage_produces_expected_output(spark, folder):
    docs_df = read_table(spark, folder, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, folder))
        assert docs_df.columns == corpus_pipeline.COLUMNS
        stage_outputs.append(
            collect_by_doc_id(docs_df.filter("doc_id BETWEEN 100 AND 199"))
        )
    assert [sorted(SPECIAL_TEXTS.keys() - output) for output in stage_outputs] == [
        [100],
        [100, 103],
        [100, 103, 105],
        [100, 103, 105],
    ]
    result = stage_outputs[-1]
    assert result[101].text == SPECIAL_TEXTS[101] and result[102].text == random_text(
        60, 102
    )
    assert result[106].text.endswith("password: <SECRET>")
    assert all(row.n_chars == len(row.text) for row in result.values())

    packed_ids = {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, folder).collect()
    }
    assert packed_ids == collect_by_doc_id(docs_df).keys() >= set(range(40))


def test_empty_input_produces_no_chunks(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
