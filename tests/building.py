"""Build small inputs for tests."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from strandwise.execution import create_report_df
from strandwise.functions.vectors import VECTOR_STRUCT
from strandwise.sources.results import RESULT_SCHEMA

VECTOR_SCHEMA = (
    f"in_file string, entry string, entry_name string, features {VECTOR_STRUCT}"
)
CHANGE_SCHEMA = """change_id bigint, entry string, withdrawn boolean, entry_name string,
    organism string, sequence string, changed_at timestamp_ntz, received_at timestamp_ntz"""
TRIAL_SCHEMA = f"run_id bigint, finished_at timestamp_ntz, {RESULT_SCHEMA}"
# The Sunday when DST starts in the test session's time zone, skipping 02:00 to 03:00.
START = datetime(2025, 3, 9)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    columns = create_report_df(spark, [], schema).columns
    return create_report_df(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def sparse(width, indices, values) -> dict:
    return {"type": 0, "size": width, "indices": indices, "values": values}


def dense(values) -> dict:
    return {"type": 1, "size": None, "indices": None, "values": list(values)}


def compressed(values) -> dict:
    indices = np.flatnonzero(values)
    return sparse(
        len(values), indices.tolist(), np.asarray(values, float)[indices].tolist()
    )


def make_vectors(spark: SparkSession, points, in_file: str = "set") -> DataFrame:
    """Build a DataFrame of vectors with entries e0000, e0001, etc. Every third vector is dense."""
    rows = [
        (in_file, f"e{i:04d}", None, compressed(point) if i % 3 else dense(point))
        for i, point in enumerate(np.asarray(points, float))
    ]
    return table(spark, VECTOR_SCHEMA, rows)


def make_sequences(spark: SparkSession, texts) -> DataFrame:
    rows = [(f"s{i:03d}", f"name {i}", text) for i, text in enumerate(texts)]
    return table(spark, "entry string, entry_name string, sequence string", rows)


def make_blobs(sizes, width: int = 12, spread: float = 0.3, seed: int = 0):
    """Return Gaussian blobs around well-separated orthogonal centres, with their true labels."""
    labels = np.repeat(np.arange(len(sizes)), sizes)
    noise = np.random.default_rng(seed).normal(0, spread, (len(labels), width))
    return 10 * np.eye(width)[labels] + noise, labels


def make_change(change_id, entry, sequence, hour, *, withdrawn=False, delay=0) -> dict:
    changed_at = START + timedelta(hours=hour)
    return {
        "change_id": change_id,
        "entry": entry,
        "withdrawn": withdrawn,
        "entry_name": None if change_id % 3 == 0 else f"name {change_id}",
        "organism": None if change_id % 2 else "mouse",
        "sequence": sequence,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay),
    }


def make_result(run_id, minute, k, silhouette, cost=1.0, **overrides) -> dict:
    return {
        "run_id": run_id,
        "finished_at": START + timedelta(minutes=minute),
        "in_file": "/data/df_3-shingles_sparse-count-vectors.parquet",
        "distance": "cosine",
        "k": k,
        "model": "KMeans",
        "has_distance_cost": True,
        "silhouette_cost": silhouette,
        "distance_cost": cost,
        "min_cluster_size": 10,
        "max_cluster_size": 90,
        "mean_cluster_size": 50.0,
        "has_log_likelihood": False,
        "log_likelihood": 0.0,
    } | overrides


def collect_column(df: DataFrame, column: str, order_by: str = "entry") -> np.ndarray:
    return np.array(df.toArrow().sort_by(order_by)[column].to_pylist())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
