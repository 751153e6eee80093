"""Parquet and CSV I/O for results tables (one row per trial) in the current or legacy schema."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from strandwise.errors import SchemaError
from strandwise.functions.settings import model_label

# Column names and data types of a results file.
RESULT_TYPES = {
    "in_file": "string",
    "distance": "string",
    "k": "bigint",
    "model": "string",
    "has_distance_cost": "boolean",
    "silhouette_cost": "double",
    "distance_cost": "double",
    "min_cluster_size": "bigint",
    "max_cluster_size": "bigint",
    "mean_cluster_size": "double",
    "has_log_likelihood": "boolean",
    "log_likelihood": "double",
}
RESULT_COLUMNS = list(RESULT_TYPES)
RESULT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RESULT_TYPES.items()
)
SETTING_COLUMNS = ["in_file", "distance", "k", "model"]

# Maps the last two columns to their names in legacy results files.
LEGACY_COLUMN_NAMES = {
    "has_log_likelihood": "has_log_likelihoodlog_likelihood",
    "log_likelihood": "_12",
}

# Results file name template, formatted with the run's completion time.
RESULTS_FILE = "results-%Y%m%d-%H%M%S.parquet"
_RESULTS_FILE_PATTERN = (
    r"results-(?!0000)(\d{4})(\d\d)(\d\d)-(\d\d)(\d\d)(\d\d)\.parquet"
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_results(results: DataFrame, folder: str, finished_at: datetime) -> str:
    """Write results to a path timestamped with ``finished_at`` and return it. Never overwrites."""
    path = f"{folder.rstrip('/')}/{finished_at.strftime(RESULTS_FILE)}"
    results.select(RESULT_COLUMNS).hint("rebalance").write.mode(
        "errorifexists"
    ).parquet(path)
    return path


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read results from ``path``, which may be a glob matching both current and legacy files.

    A missing ``run_id`` is derived from the digits of the timestamp in the file name.
    """
    raw_df = spark.read.option("mergeSchema", True).parquet(path)
    file_name = regexp_extract(
        "_metadata.file_path", f".*/({_RESULTS_FILE_PATTERN})", 1
    )
    run_id = regexp_replace(file_name, r"\D", "").try_cast("bigint")
    if "run_id" in raw_df.columns:
        run_id = coalesce("run_id", run_id)
    return repair_columns(raw_df.withColumn("run_id", run_id))


def repair_columns(results: DataFrame) -> DataFrame:
    """Rename legacy columns and validate that all result columns are present."""
    for name, legacy_name in LEGACY_COLUMN_NAMES.items():
        if legacy_name in results.columns:
            value = (
                coalesce(name, legacy_name)
                if name in results.columns
                else col(legacy_name)
            )
            results = results.withColumn(name, value).drop(legacy_name)
    missing_cols = [name for name in RESULT_COLUMNS if name not in results.columns]
    if missing_cols:
        raise SchemaError(f"not a results table: it lacks {', '.join(missing_cols)}")
    return results


def union_results(*tables: DataFrame) -> DataFrame:
    """Union current and legacy results tables, normalizing their schemas and model names."""
    return reduce(DataFrame.unionByName, map(_to_current_schema, tables))


def _to_current_schema(results: DataFrame) -> DataFrame:
    is_legacy = any(
        legacy_name in results.columns for legacy_name in LEGACY_COLUMN_NAMES.values()
    )
    results = repair_columns(results)
    if "run_id" not in results.columns or not {"finished_at", "results_file"} & {
        *results.columns
    }:
        raise SchemaError(
            "a table of runs needs run_id, and finished_at or results_file"
        )
    if "finished_at" not in results.columns:
        results = results.withColumn(
            "finished_at", parse_finished_at(col("results_file"))
        )
    return results.withColumn("model", model_label(col("model"))).select(
        lit(is_legacy).alias("legacy"), "run_id", "finished_at", *RESULT_COLUMNS
    )


def parse_finished_at(file_name: Column) -> Column:
    """Parse the timestamp from a results file name, returning null if either is invalid."""
    pattern = rf"\A{_RESULTS_FILE_PATTERN}\z"
    timestamp_str = regexp_replace(file_name, pattern, "$1-$2-$3 $4:$5:$6")
    return when(file_name.rlike(pattern), timestamp_str.try_cast("timestamp_ntz"))


def export_results_csv(ranked_df: DataFrame, folder: str) -> None:
    """Write ranked results to a new ``folder`` as CSV with a header, sorted by run and rank."""
    sorted_df = ranked_df.orderBy("run_id", "trial_rank", monotonically_increasing_id())
    sorted_df.write.options(**_CSV_OPTIONS).csv(folder)


def read_results_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export. Quoted empty fields become empty strings; unquoted ones become null."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue="\0").csv(
        folder, schema
    )
