from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from strandwise.llm import likeness, with_fingerprints
from strandwise.llm.arrays import mix64
from strandwise.llm.fingerprints import WeightedSampler
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    random_words,
)


@pytest.mark.parametrize("size", [1, 3, 40, 1500])
def test_sample_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(4096, seed=1)
    terms = mix64(np.arange(1, size + 1, dtype=np.uint64))
    weights_a, weights_b = rng.gamma(0.7, 5, (2, size))
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    collision_rate = np.mean(
        sampler.draw(terms, weights_a) == sampler.draw(terms, weights_b)
    )
    assert collision_rate == pytest.approx(expected, abs=0.03)


def test_similarity_approximates_weighted_jaccard_of_word_counts(spark):
    base = random_words(60, 1)
    pairs = [
        (base, base[::-1]),
        (base, base * 4),
        (base, base[:30] + random_words(30, 2)),
        (base + ["the"] * 200, random_words(60, 3) + ["the"] * 150),
        (base, ["other"]),
    ]
    df = spark.createDataFrame(
        [tuple(map(" ".join, pair)) for pair in pairs], ["a", "b"]
    )
    df = with_fingerprints(with_fingerprints(df, "a", "x", 1024), "b", "y", 1024)
    for a, b, similarity in df.select(
        col("a").alias("x"), "b", likeness("x", "y")
    ).collect():
        a, b = Counter(a.split()), Counter(b.split())
        assert similarity == pytest.approx((a & b).total() / (a | b).total(), abs=0.05)


def test_fingerprint_depends_only_on_full_text(spark):
    long_text = random_text(200_000, 1)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " end" * 100_000]
    df = documents(spark, texts * 2).withColumn("fingerprint", lit(1)).repartition(3)
    result = collect_by_doc_id(with_fingerprints(df).drop("text"))
    fingerprints = [
        bytes(result[doc_id].fingerprint) for doc_id in range(2 * len(texts))
    ]
    assert fingerprints[: len(texts)] == fingerprints[len(texts) :]
    assert len(set(fingerprints[:4])) == 1 and len(set(fingerprints)) == len(texts) - 3


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
    rows = with_fingerprints(documents(spark, ["a"] * 3, [1, 1, None])).collect()
    assert len(rows) == 3 and len({bytes(row.fingerprint) for row in rows}) == 1
