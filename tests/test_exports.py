"""Tests for reading, writing and ingesting export files, using synthetic data."""

import gzip

import pytest
from strandwise.sources.exports import read_sequences, write_exports
from strandwise.streaming.ingest import ingest_exports, ingest_report
from tests.building import collect_sorted_rows, table

HEADER = "Entry\tEntry name\tSequence"
LONG_EXPORT_LINES = [
    HEADER,
    *(f"P{i:04d}\tNAME\tACDEFGHIKL" if i % 97 else "cut short" for i in range(2, 900)),
]


@pytest.fixture
def small_splits(configure):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    configure("spark.sql.files.openCostInBytes", 0)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a b+c.tab").write_text(
        f'{HEADER}\nP1\t"ONE\tAC\rD\nP2\t\t', newline=""
    )
    reordered = b"Sequence\tEntry name\tEntry\r\nWW\tTWO\tQ1\r\n"
    (tmp_path / "z.gz").write_bytes(gzip.compress(reordered))
    assert collect_sorted_rows(read_sequences(spark, str(tmp_path))) == [
        ("a b+c.tab", "P1", '"ONE', "AC\rD"),
        ("a b+c.tab", "P2", None, None),
        ("z.gz", "Q1", "TWO", "WW"),
    ]


def test_supports_custom_header_names(spark, tmp_path):
    (tmp_path / "own.tsv").write_text("text\tid\ttitle\nhello\t1\tgreeting\n")
    column_mapping = {"entry": "id", "entry_name": "title", "sequence": "text"}
    assert read_sequences(spark, str(tmp_path), column_mapping).first()[1:] == (
        "1",
        "greeting",
        "hello",
    )


@pytest.mark.usefixtures("small_splits")
def test_multi_split_file_preserves_header_and_line_numbers(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/output"
    input_dir.mkdir()
    (input_dir / "long.tab").write_text("\n".join(LONG_EXPORT_LINES))
    ingest_exports(spark, str(input_dir), output_dir).awaitTermination()
    rejected_rows = spark.read.parquet(f"{output_dir}/quarantine").collect()

    assert (
        read_sequences(spark, str(input_dir)).count() == len(LONG_EXPORT_LINES) - 1 - 9
    )
    assert sorted(row.line_no for row in rejected_rows) == list(range(97, 900, 97))


def test_large_export_is_written_as_ordered_part_files_with_headers(spark, tmp_path):
    rows = [
        ("big.tab.gz", line_no, line)
        for line_no, line in enumerate(LONG_EXPORT_LINES, 1)
    ]
    lines_df = table(
        spark, "file_name string, line_no bigint, line string", rows
    ).repartition(5)
    write_exports(lines_df, str(tmp_path), lines_per_part=300)
    parts = [
        gzip.decompress(path.read_bytes())
        for path in sorted(tmp_path.rglob("part-*.gz"))
    ]
    lines_by_part = [part.decode().splitlines() for part in parts]

    assert [lines[0] for lines in lines_by_part] == [HEADER] * 3
    assert [line for lines in lines_by_part for line in lines[1:]] == LONG_EXPORT_LINES[
        1:
    ]
    counts_df = read_sequences(spark, str(tmp_path)).groupBy("file_name").count()
    assert collect_sorted_rows(counts_df) == [
        ("big.tab.gz", len(LONG_EXPORT_LINES) - 1 - 9)
    ]


def test_running_stream_ingests_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/output"
    input_dir.mkdir()
    assert ingest_report(spark, output_dir).isEmpty()
    query = ingest_exports(spark, str(input_dir), output_dir, every="100 milliseconds")
    try:
        (tmp_path / "download").write_text(f"{HEADER}\nP1\tONE\tACD\n")
        (tmp_path / "download").rename(input_dir / "new.tab")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(ingest_report(spark, output_dir)) == [
        ("new.tab", 1, 0, 0, 3)
    ]


def test_ingest_is_idempotent_on_batch_replay(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    (input_dir / "first.tab").write_text(f"{HEADER}\nP1\tONE\tACD\n\nP2\tTWO\t\n")
    ingest_exports(spark, str(input_dir), str(output_dir)).awaitTermination()
    for commit_file in (output_dir / "_progress" / "commits").iterdir():
        commit_file.unlink()
    (input_dir / "second.tab.gz").write_bytes(gzip.compress(HEADER.encode()))
    ingest_exports(spark, str(input_dir), str(output_dir)).awaitTermination()

    report = collect_sorted_rows(ingest_report(spark, str(output_dir)))
    assert report == [("first.tab", 2, 1, 1, 3), ("second.tab.gz", 0, 0, 0, 0)]
