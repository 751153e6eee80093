"""Replay an archived table through a streaming job for a backfill or a test run."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_seconds, zeroifnull
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from strandwise.execution import new_scratch_path

BATCH_BYTES = 16 << 30


def bounded_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a file stream reader that limits each micro-batch to about ``batch_bytes``."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def split_by_time(
    df: DataFrame, time_col: str, num_buckets: int
) -> Iterator[DataFrame]:
    """Split all rows of ``df`` into ``num_buckets`` equal-length intervals of ``time_col``."""
    seconds = unix_seconds(col(time_col).cast("timestamp"))
    first, last = df.agg(zeroifnull(F.min(seconds)), zeroifnull(F.max(seconds))).first()
    bucket = zeroifnull(floor((seconds - first) * num_buckets / (last - first + 1)))
    return (df.filter(bucket == index) for index in range(num_buckets))


def replay(
    df: DataFrame,
    time_col: str,
    job: Callable[[DataFrame], StreamingQuery],
    num_buckets: int = 2,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Replay ``df`` as files in buckets ordered by ``time_col``, restarting ``job`` for each."""
    input_folder = new_scratch_path(df.sparkSession, "inbox")
    for bucket_df in split_by_time(df, time_col, num_buckets):
        bucket_df.write.mode("append").parquet(input_folder)
        reader = bounded_reader(df.sparkSession, batch_bytes).schema(df.schema)
        job(reader.parquet(input_folder)).awaitTermination()
