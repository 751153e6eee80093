"""Check that stored tables reach the same state after out-of-order, repeated or interrupted loads."""

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from strandwise.errors import SchemaError
from strandwise.execution import create_report_df
from strandwise.jobs.updates import (
    Collection,
    LatestResults,
    LiveFeatureSet,
    ShingleCounts,
)
from strandwise.operators.vectorize import drop_zero_vectors
from strandwise.operators.vocabulary import count_shingles
from strandwise.queries.ingestion_sql import MERGE_PROTEIN_CHANGES
from strandwise.queries.inputs import read_proteins, load_saved_vectorizer
from strandwise.sources.keyed_table import KeyedTable
from tests.awkward_tables import CHANGES
from tests.building import (
    CHANGE_SCHEMA,
    TRIAL_SCHEMA,
    make_result,
    collect_sorted_rows,
    table,
)
from tests.comparing import run_sql


@pytest.fixture
def loads(spark):
    """Return three batches: the newer changes, the older changes, then a full replay."""
    ordered = sorted(CHANGES, key=lambda change: change["changed_at"])
    return [
        create_report_df(spark, rows, CHANGE_SCHEMA)
        for rows in (ordered[4:], ordered[:4], ordered)
    ]


@pytest.fixture
def updated(spark, awkward_tables):
    return spark.createDataFrame(run_sql(MERGE_PROTEIN_CHANGES, awkward_tables))


def make_key_value_table(spark, *rows):
    return table(spark, "id int, value string, deleted boolean", rows)


def test_compaction_preserves_upserts_deletes_and_version_history(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], max_loads=2)
    keyed_table.create(make_key_value_table(spark, (1, "a", False), (2, "b", False)))
    for row in [(1, "c", False), (2, "b", True), (3, "d", False), (1, "e", False)]:
        keyed_table.upsert(make_key_value_table(spark, row))

    assert (
        collect_sorted_rows(keyed_table.read()) == [(1, "e"), (3, "d")]
        and keyed_table.version() == 5
    )
    assert collect_sorted_rows(keyed_table.read(version=2)) == [(1, "c"), (2, "b")]
    assert len(list(tmp_path.glob("*-snapshot"))) == 2
    with pytest.raises(SchemaError, match="already"):
        keyed_table.create(make_key_value_table(spark))


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.create(make_key_value_table(spark, (1, "a", False)))
    failing_expr = when(col("id") < 3, "new").otherwise(raise_error(lit("stopped")))
    with pytest.raises(Exception, match="stopped"):
        keyed_table.upsert(
            spark.range(4).select(col("id").cast("int"), failing_expr.alias("value"))
        )

    assert collect_sorted_rows(keyed_table.read()) == [(1, "a")]
    keyed_table.upsert(make_key_value_table(spark, (5, "b", False)))
    assert collect_sorted_rows(keyed_table.read()) == [(1, "a"), (5, "b")]


def test_collection_merges_out_of_order_and_duplicate_changes(
    spark, awkward_tables, tmp_path, loads, updated
):
    collection = Collection(spark, str(tmp_path))
    collection.start_from(read_proteins(spark, awkward_tables))
    for changes_df in loads:
        collection.merge(changes_df)
    assert collect_sorted_rows(
        collection.read().select(updated.columns)
    ) == collect_sorted_rows(updated)
    assert collection.version() == 3


def test_feature_set_refresh_matches_full_recompute(
    spark, awkward_tables, tmp_path, loads, updated
):
    vectorizer = load_saved_vectorizer(spark, awkward_tables)
    columns = ["entry", "entry_name", "features"]
    feature_set = LiveFeatureSet(spark, str(tmp_path), vectorizer)
    feature_set.start_from(read_proteins(spark, awkward_tables))
    for changes_df in loads:
        feature_set.refresh(changes_df)
    expected_df = drop_zero_vectors(vectorizer.transform(updated))
    assert collect_sorted_rows(
        feature_set.read().select(columns)
    ) == collect_sorted_rows(expected_df.select(columns))
    assert feature_set.version() == 3


def test_shingle_counts_recover_from_interruption_between_table_writes(
    spark, awkward_tables, tmp_path, loads, updated, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    counts = ShingleCounts(
        spark, str(tmp_path), 3, read_proteins(spark, awkward_tables)
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(counts.changed, "upsert", raise_interrupt)
        counts.update(loads[2])
    assert collect_sorted_rows(counts.read()) == collect_sorted_rows(
        counts.read_start()
    )
    for changes_df in loads:
        counts.update(changes_df)
    assert collect_sorted_rows(counts.read()) == collect_sorted_rows(
        count_shingles(updated, 3)
    )


def test_late_or_failed_results_do_not_overwrite_newer_score(spark, tmp_path):
    results = LatestResults(spark, str(tmp_path))
    latest_result = make_result(2, 50, 2, 0.4)
    for rows in (
        [latest_result],
        [
            make_result(3, 10, 2, 0.9),
            make_result(1, 50, 2, 0.8),
            make_result(4, 99, 2, None),
        ],
    ):
        results.load(create_report_df(spark, rows, TRIAL_SCHEMA))
    assert [row.asDict() for row in results.read().collect()] == [
        latest_result
    ] and results.version() == 1
