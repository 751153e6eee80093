import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_distinct

from strandwise.llm import queries, remove_repeated_strings, suffix_dedup
from strandwise.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text

RUNS = st.lists(
    st.tuples(st.sampled_from([b"\0", b"a", b"ab", b"\xffa\0"]), st.integers(1, 150))
)


def brute_force_dedup(texts, length):
    encoded = [(text or "").encode() for text in texts]
    starts = [range(len(data) - length + 1) for data in encoded]
    counts = Counter(
        data[start : start + length]
        for data, doc_starts in zip(encoded, starts)
        for start in doc_starts
    )
    for data, doc_starts in zip(encoded, starts, strict=True):
        is_removed = np.zeros(len(data), bool)
        for start in doc_starts:
            if counts[data[start : start + length]] > 1:
                is_removed[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        deduplicated = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        yield len(data), is_removed.sum(), list(map(tuple, spans)), deduplicated


def assert_matches_brute_force(spark, texts, length, **options):
    actual = collect_by_doc_id(
        remove_repeated_strings(documents(spark, texts), length, **options)
    )
    assert [actual[doc_id][1:] for doc_id in range(len(texts))] == list(
        brute_force_dedup(texts, length)
    )


def test_difference_cover_generates_all_residues():
    assert set(
        ((DIFFERENCE_COVER[:, None] - DIFFERENCE_COVER) % PERIOD).ravel()
    ) == set(range(PERIOD))


@given(RUNS.filter(len), st.integers(1, 3))
@settings(deadline=None)
def test_sorts_suffixes_with_long_common_prefixes(runs, step):
    data = b"".join(pattern * count for pattern, count in runs)
    starts = np.arange(0, len(data), step)
    actual = np.concatenate(
        list(SuffixSorter(np.frombuffer(data, np.uint8)).buckets(starts))
    )
    assert actual.tolist() == sorted(starts.tolist(), key=lambda start: data[start:])


def test_suffix_buckets_are_bounded_and_globally_sorted():
    data = (random_text(2000, 1) * 3).encode()
    buckets = list(
        SuffixSorter(np.frombuffer(data, np.uint8)).buckets(np.arange(len(data)))
    )
    suffix_array = np.concatenate(buckets).tolist()
    assert max(map(len, buckets)) < len(data) / 3 and len(suffix_array) == len(data)
    assert all(data[a:] < data[b:] for a, b in zip(suffix_array, suffix_array[1:]))


@pytest.mark.parametrize("length", [1, 5, 13])
def test_dedup_matches_brute_force_on_random_texts(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("aé\0", k=rng.randrange(90))) for _ in range(length**2)
    ]
    assert_matches_brute_force(spark, [*texts, *EDGE_CASE_TEXTS], length)


def test_dedup_respects_min_length_and_document_boundaries(spark):
    a, b, c, d = (
        random_text(200, seed).encode("ascii", "ignore").decode() for seed in range(4)
    )
    texts = [
        f"<{a[:400]}>",
        f"({a[:400]})",
        f"<{b[:399]}>",
        f"({b[:399]})",
        c[:300],
        c[300:600],
    ]
    long_text = random_text(30_000, 5)
    texts += [
        c[:600],
        f"{d}|{d}",
        long_text,
        long_text[90_000:140_000],
        "x" * 401,
        "y" * 400,
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_splitting_skewed_buckets_preserves_results(spark, no_room_to_broadcast):
    line = random_text(9, 1)
    passage = random_text(30, 2)
    texts = [
        f"{random_text(9, n)} {line} {random_text(9, -n)} {passage} {n}"
        for n in range(3, 200)
    ]
    assert_matches_brute_force(spark, texts, 100, bucket_pieces=8)
    levels = list(
        suffix_dedup._bounded_buckets(documents(spark, texts)["doc_id", "text"], 100, 8)
    )
    assert len(levels) > 2
    for pieces_df in levels:
        bucket_sizes_df = pieces_df.groupBy("bucket").agg(
            count_distinct("digest").alias("pieces")
        )
        assert bucket_sizes_df.filter("pieces > 8").isEmpty()


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    result_df = remove_repeated_strings(
        documents(spark, [random_text(200, 1)] * 3, [1, 1, None])
    )
    assert result_df.select("doc_id", "n_removed").collect() == [(1, 0)]
    assert remove_repeated_strings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tiny_tables, generated_texts):
    actual = collect_by_doc_id(queries.repeated_strings(spark, tiny_tables))
    expected = brute_force_dedup(generated_texts.values(), 400)
    for doc_id, (n_bytes, n_removed, spans, deduplicated) in zip(
        generated_texts, expected, strict=True
    ):
        assert actual[doc_id][1:] == (
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )


def test_duplicates_in_skewed_bucket_are_resplit_only_once(spark):
    line = random_text(9, 1)
    passage = random_text(30, 2)
    texts = [
        f"{random_text(9, n)} {line} {random_text(9, -n)} {passage} {n}"
        for n in range(3, 60)
    ]
    texts_with_duplicates = [*texts, *texts[:3] * 40]
    assert_matches_brute_force(spark, texts_with_duplicates, 100, bucket_pieces=8)
    corpus_df = documents(spark, texts_with_duplicates)["doc_id", "text"]
    is_duplicate = col("doc_id") >= len(texts)
    unsplit_count = (
        suffix_dedup._shared_pieces(corpus_df, 100, 100 // 8)
        .filter(is_duplicate)
        .count()
    )
    levels = suffix_dedup._bounded_buckets(corpus_df, 100, 8)
    assert (
        sum(pieces_df.filter(is_duplicate).count() for pieces_df in levels)
        == unsplit_count
    )


def test_periodic_text_in_skewed_bucket_is_not_split_per_period(spark):
    # Synthetic texts with runs of a repeated sentence.
    texts = [
        f"{random_text(3, n)} {'So it is. ' * (45 + n)}{random_text(3, 100 + n)}"
        for n in range(40)
    ]
    assert_matches_brute_force(spark, texts, 400, bucket_pieces=30)
    levels = suffix_dedup._bounded_buckets(
        documents(spark, texts)["doc_id", "text"], 400, 30
    )
    assert (
        sum(pieces_df.count() for pieces_df in levels)
        < sum(text.count(".") for text in texts) / 2
    )
