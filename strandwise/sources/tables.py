"""Named Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a single Parquet file or a directory of part files."""
    return spark.read.parquet(table_path(folder, name))
