import random
from bisect import bisect_right

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, spark_partition_id, sqrt

from strandwise.llm import arrays
from strandwise.llm.components import connected_components
from strandwise.llm.frames import (
    RELEASE_SHUFFLES,
    map_groups,
    deduplicate_by_id,
    salted_join,
    stored,
)
from strandwise.llm.splitters import with_range_id
from tests.llm.corpora import documents


@given(st.lists(st.none() | st.text("ab\x00é \t\n\x0b\x1c", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = arrays.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), actual.hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 9))
def test_ngram_hashes_and_sliding_argmin_match_brute_force(values, width):
    hashes = arrays.mix64(np.array(values, np.uint64) + 1)
    ngrams = [
        tuple(hashes[start : start + width].tolist())
        for start in range(len(values) - width + 1)
    ]
    pairs = set(zip(ngrams, arrays.ngram_hashes(hashes, width).tolist(), strict=True))
    assert (
        len(pairs) == len(set(ngrams)) == len({ngram_hash for _, ngram_hash in pairs})
    )
    expected_argmin = [
        start + ngram.index(min(ngram)) for start, ngram in enumerate(ngrams)
    ]
    assert arrays.sliding_argmin(hashes, width).tolist() == expected_argmin


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 21])
def test_range_id_matches_bisect_right(spark, count):
    boundaries = list(range(-3, 3 * count - 3, 3))
    for row in with_range_id(spark.range(-5, 70), "id", boundaries).collect():
        assert row.range == bisect_right(boundaries, row.id)


def test_salted_join_distributes_hot_key_and_preserves_rows(
    spark, no_room_to_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(9000).withColumn("key", expr("if(id < 8000, -1, id)"))
    lookup_df = spark.range(-1, 8500).toDF("key").withColumn("value", 2 * col("key"))
    joined_df = salted_join(skewed_df, lookup_df, "key", "left")
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 4500
    )


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    def count_by_key(batch):
        keys, counts = np.unique(batch["key"], return_counts=True)
        yield pa.record_batch({"key": keys, "size": counts})

    df = spark.range(400).select(floor(sqrt("id")).alias("key"))
    rows = map_groups(df, ["key"], count_by_key, "key long, size long").collect()
    assert sorted(rows) == [(key, 2 * key + 1) for key in range(20)]


def test_intermediate_tables_use_checkpoint_dir_and_preserve_config(spark):
    original_setting = spark.conf.get(RELEASE_SHUFFLES)
    files = stored(spark.range(5)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)
    assert spark.conf.get(RELEASE_SHUFFLES) == original_setting


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    df = documents(spark, ["a", "c", "c", None, "x", None], [1, 1, 1, 1, None, 2])
    deduplicated_df = deduplicate_by_id(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "c"),
        (2, None),
    ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_connected_components_on_path_and_star_graphs(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_room_to_broadcast")
    path = random.Random(1).sample(
        range(-5, 25 if broadcasts else 3), 30 if broadcasts else 8
    )
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 400)), (50, 50)]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges * 2, "a long, b long")
        ).collect()
    )
    assert actual == {n: -5 for n in path if n != -5} | {
        n: 100 for n in [*range(101, 400), 999]
    }
