"""Check that every query with a SQL equivalent matches its reference SQL result."""

from inspect import getmembers, getmodule, isfunction

import pytest

from strandwise.queries import (
    experiments,
    experiments_sql,
    feature_sets,
    feature_sets_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    saved_models,
    saved_models_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_same_rows, run_sql

MODULES = {
    experiments: experiments_sql,
    feature_sets: feature_sets_sql,
    features: features_sql,
    ingestion: ingestion_sql,
    saved_models: saved_models_sql,
    streams: streams_sql,
}
SQL_BY_QUERY = {
    query: getattr(sql_module, name.upper())
    for query_module, sql_module in MODULES.items()
    for name, query in getmembers(query_module, isfunction)
    if getmodule(query) is query_module and hasattr(sql_module, name.upper())
}


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_matches_sql_on_generated_tables(spark, tables, query):
    assert_same_rows(
        query(spark, tables).toArrow(), run_sql(SQL_BY_QUERY[query], tables)
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_matches_sql_on_edge_cases(spark, awkward_tables, query):
    expected = run_sql(SQL_BY_QUERY[query], awkward_tables)
    assert expected.num_rows
    assert_same_rows(query(spark, awkward_tables).toArrow(), expected)


@pytest.mark.usefixtures("no_room_to_broadcast")
@pytest.mark.parametrize(
    "query",
    [
        ingestion.quarantine_export_lines,
        features.binary_vectors,
        features.vectorize_with_saved_vocabulary,
        feature_sets.minmax_scale_features,
        saved_models.assign_nearest_centre,
        saved_models.family_seeded_assignment,
        experiments.best_balanced_trials,
    ],
    ids=name_of,
)
def test_matches_sql_with_broadcast_disabled(spark, awkward_tables, query):
    assert_same_rows(
        query(spark, awkward_tables).toArrow(),
        run_sql(SQL_BY_QUERY[query], awkward_tables),
    )
