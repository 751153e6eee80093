import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from strandwise.llm import decode_pieces, encode_pieces, queries, round_trip_pieces
from strandwise.llm.sentence_pieces import SentencePieceModel
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text

PARTS = [
    " ",
    " " * 7,
    "▁",
    "the",
    "ing",
    "a",
    "aa",
    "=",
    "-",
    "\n",
    "é",
    "日本",
    "😀",
    "<s>",
    "1",
]
TEXTS = st.text() | st.lists(st.sampled_from(PARTS), max_size=60).map("".join)
IDS = (
    st.integers(0, 31_999)
    | st.integers(0, 262)
    | st.sampled_from([1, 198, 172, 233, 28705])
)


@pytest.fixture(scope="module")
def path(tokenizer_file):
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return SentencePieceModel(path)


@given(st.lists(TEXTS, min_size=1), st.booleans(), st.booleans())
@settings(deadline=None, max_examples=300)
def test_encode_matches_sentencepiece(model, library, texts, add_bos, add_eos):
    expected = library.encode(texts, add_bos=add_bos, add_eos=add_eos, num_threads=1)
    assert model.encode(pa.array(texts), add_bos, add_eos).to_pylist() == expected


@given(st.lists(st.lists(IDS), min_size=1))
@settings(deadline=None, max_examples=300)
def test_decode_matches_sentencepiece(model, library, rows):
    actual = model.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist()
    assert actual == [library.decode(ids) if ids else "" for ids in rows]


def test_round_trip_handles_edge_cases_and_long_words(spark, path, library):
    long_texts = [
        " " * 100_001,
        "=" * 257,
        "=" * 255,
        random_text(20_000, 1).replace(" ", ""),
        random_text(10**5, 2),
    ]
    texts = [*EDGE_CASE_TEXTS, *long_texts, "twice", "twice"]
    encoded_df = encode_pieces(documents(spark, texts, [None] * len(texts)), path)
    rows = decode_pieces(encoded_df, path, output_col="decoded").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert (
            row.decoded == library.decode(row.ids) == (row.text or "").replace("▁", " ")
        )
    for row, round_trip_row in zip(
        rows, round_trip_pieces(encoded_df, path).collect(), strict=True
    ):
        assert (
            np.frombuffer(round_trip_row.ids, "<u4").tolist(),
            round_trip_row.decoded,
        ) == (row.ids, row.decoded)
    assert (
        decode_pieces(encode_pieces(documents(spark, []), path), path).collect() == []
    )


def test_decode_handles_null_and_out_of_range_ids(spark, path, library):
    df = spark.createDataFrame([(None,), ([None, -1, 32_000],)], "ids array<long>")
    texts = [row.text for row in decode_pieces(df, path).collect()]
    assert texts == ["", library.decode([0] * 3)]


def test_query_matches_sentencepiece(spark, tiny_tables, generated_texts, library):
    actual = collect_by_doc_id(queries.sentence_piece_digests(spark, tiny_tables))
    for doc_id, text in generated_texts.items():
        ids = library.encode(text, add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4"), library.decode(ids).encode()
        assert actual[doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
