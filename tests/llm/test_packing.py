import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strandwise.llm import pack_documents, queries
from strandwise.llm.arrays import lengths_to_offsets
from strandwise.llm.packing import K1, B, InvertedIndex, TermWeights
from strandwise.llm.word_tokens import WordTokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text

PARTS = [
    " ",
    "\n",
    "The",
    "ing",
    "'s",
    "'",
    "É",
    "ß",
    "Σ",
    "İ",
    "́",
    "\x1c",
    "\x85",
    "12",
    "!",
]
TEXTS = (
    st.text()
    | st.text(st.characters(max_codepoint=255))
    | st.lists(st.sampled_from([*PARTS, "<|endoftext|>"]), max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def path(tokenizer_file):
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids_of(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer(path):
    return WordTokenizer(path)


def sequence_lengths(chunks) -> list[int]:
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@given(st.lists(TEXTS, min_size=1))
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, ids_of, texts):
    assert tokenizer.by_word
    assert tokenizer.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == [
        *map(ids_of, texts)
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding(tokenizer_file):
    path = tokenizer_file("byte_bpe_50k.json")
    text = "Two  blanks\nand é"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert WordTokenizer(path).encode(pa.array([text])).to_pylist() == [expected]


def test_inverted_index_computes_bm25_scores():
    rng = np.random.default_rng(0)
    docs = [rng.integers(0, 30, size) for size in rng.integers(1, 60, 40)]
    weights = TermWeights(rng.random(30), 25.0)
    query = np.array([3, 7, 29])
    index = InvertedIndex(
        np.concatenate(docs), lengths_to_offsets(list(map(len, docs))), weights
    )
    for doc, score in zip(docs, index.scores(query), strict=True):
        tf = (doc[:, None] == query).sum(axis=0)
        tf_weights = tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(doc) / 25))
        assert score == pytest.approx(tf_weights @ weights.rarity[query])


def test_packs_documents_by_topic(spark, path):
    topics = ["cat dog horse", "iron gold silver", "red green blue", "rain snow wind"]
    texts = [f"the {topics[n % 4]}" for n in range(48)]
    topics_by_sequence = defaultdict(set)
    for chunk in pack_documents(documents(spark, texts), path, 2, window=20).collect():
        topics_by_sequence[chunk.sequence_id].add(chunk.doc_id % 4)
    assert len(topics_by_sequence) == 12 and all(
        len(topic_ids) == 1 for topic_ids in topics_by_sequence.values()
    )


def test_neighbour_ranking_uses_all_seed_document_terms(spark, path, ids_of):
    unique_text = " ".join([random_text(100, 0)] * 3)
    shared_text = " rain snow wind"
    texts = [unique_text + shared_text, " red green blue", shared_text]
    assert len(set(ids_of(unique_text))) > 32 and not set(ids_of(unique_text)) & set(
        ids_of(texts[1] + shared_text)
    )
    chunks = (
        pack_documents(documents(spark, texts), path, 2).orderBy("offset").collect()
    )
    assert [chunk.doc_id for chunk in chunks] == [0, 2, 1]


def test_packs_each_token_once_regardless_of_partitioning(spark, path, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(30_000, 0),
        *["a copy"] * 2000,
        *(random_text(n, n) for n in range(60)),
    ]
    df = documents(spark, [*texts, "one", "lost"], [*range(len(texts)), 4, None])
    chunks = pack_documents(df, path, 2, window=64, shard_tokens=1000).collect()
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks):
        assert chunk.start == len(
            tokens_by_doc[chunk.doc_id]
        ) and 4 * chunk.length == len(chunk.ids)
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert tokens_by_doc == {n: [*ids_of(text), 2] for n, text in enumerate(texts)}

    shards = {chunk.sequence_id >> 32 for chunk in chunks}
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 64 and sum(length < 64 for length in lengths) <= len(shards)
    assert (
        len(
            {
                chunk.sequence_id >> 32
                for chunk in chunks
                if texts[chunk.doc_id] == "a copy"
            }
        )
        >= 6
    )
    repacked_df = pack_documents(
        df.repartition(7), path, 2, window=64, shard_tokens=1000
    )
    assert sorted(repacked_df.collect()) == sorted(chunks)


def test_empty_input_produces_no_chunks(spark, path):
    assert pack_documents(documents(spark, []), path, 2).collect() == []


def test_query_matches_reference_tokenizer(spark, tiny_tables, generated_texts, ids_of):
    chunks = queries.packed_pieces(spark, tiny_tables).collect()
    tokens_by_doc = {
        n: np.array([*ids_of(text), 2], "<u4") for n, text in generated_texts.items()
    }
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk.doc_id]
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(token_ids)
    lengths = sorted(sequence_lengths(chunks))
    assert sum(lengths) == sum(map(len, tokens_by_doc.values())) and set(
        lengths[1:]
    ) == {4096}
