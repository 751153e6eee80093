import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, encode, xxhash64

from strandwise.llm import (
    exact_dedup,
    exact_duplicates,
    fold_case_and_space,
    queries,
    queries_sql,
)
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    runs_python,
)

LONG_TEXT = random_text(100_000, 1)
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *[LONG_TEXT + suffix for suffix in "aba"],
    *["the same"] * 500,
    *[f"a beginning that many texts have in common {n % 300}" for n in range(700)],
]


def assert_groups(rows_by_id, choose):
    groups = defaultdict(list)
    for doc_id, text in enumerate(TEXTS):
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        digest, keep_id = hashlib.sha256(text.encode()).hexdigest(), choose(ids)
        assert [rows_by_id[n] for n in ids] == [
            (n, keep_id, len(ids), n == keep_id, digest) for n in ids
        ]


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_python_reference(spark, keep, choose):
    assert_groups(
        collect_by_doc_id(exact_duplicates(documents(spark, TEXTS), keep=keep)), choose
    )


def test_hash_collisions_do_not_affect_groups(spark, monkeypatch):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda name: original_xxhash64(name) % 3)
    assert_groups(collect_by_doc_id(exact_duplicates(documents(spark, TEXTS))), min)


def test_large_group_is_split_across_ranges_without_python_udfs(spark):
    content_df = documents(spark, TEXTS).select(
        "doc_id", encode("text", "utf-8").alias("content")
    )
    runs_df = exact_dedup._sorted_runs(
        exact_dedup._assign_ranges(content_df.dropna()), col("doc_id")
    )
    assert runs_df.groupBy("range").count().agg(F.max("count")).first()[0] < 120
    assert not runs_python(runs_df)


def test_compares_normalised_text(spark):
    result_df = exact_duplicates(
        documents(spark, [" A\n b", "a b", "ab"]), fold_case_and_space
    )
    assert [row.keep_id for row in result_df.sort("doc_id").collect()] == [0, 0, 2]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    df = documents(spark, list("aaaabb") * 30, [7, 7, None, 9, None, None] * 30)
    rows = exact_duplicates(df).collect()
    assert len(rows) == 180
    assert {(row.keep_id, row.group_size) for row in rows} == {(7, 120), (None, 60)}
    assert sorted(str(row.doc_id) for row in rows if row.kept) == ["7", "None"]
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, tables):
    actual = queries.exact_copies(spark, tables).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.EXACT_DUPLICATES, tables))
