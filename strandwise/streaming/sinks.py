"""Checkpointed streaming sinks that restart without losing or duplicating data."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from strandwise.execution import cached, default_settings
from strandwise.sources.keyed_table import KeyedTable

# State keys never expire, so store the state on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that calls ``write_batch`` with each micro-batch and its ID.

    Checkpoints are stored under ``folder``. The query processes the available data and stops,
    unless ``every`` sets a trigger interval such as ``"1 minute"``. State is stored in RocksDB
    unless the session configures another state store.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with default_settings(stream.sparkSession, STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{folder}/_progress")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def computed(batch: DataFrame) -> Iterator[None]:
    """Cache and materialize a micro-batch for the duration of the context.

    Stateful operators need the batch evaluated once and in full, however it is read afterwards.
    """
    with cached(batch):
        batch.count()
        yield


def start_upsert_sink(
    stream: DataFrame,
    folder: str,
    key: Sequence[str],
    every: str | None = None,
    build_upserts: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert the stream into a keyed table, writing one table version per micro-batch.

    ``build_upserts`` takes the batch and the previous table version (``None`` for the first batch)
    and returns the rows to upsert. If it is omitted, the batch is upserted as is.
    """
    table = KeyedTable(stream.sparkSession, folder, key, expire=True)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if build_upserts is None:
            table.upsert(batch, version=batch_id + 1)
            return
        existing = table.read_with_deleted(batch_id) if batch_id else None
        with computed(batch):
            table.upsert(build_upserts(batch, existing), version=batch_id + 1)

    return start(stream, upsert_batch, folder, every)


def start_running_totals_sink(
    stream: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
    folder: str,
    key: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Maintain running totals by ``key`` of the non-key columns ``compute_metrics`` returns."""

    def merge_totals(batch: DataFrame, existing: DataFrame | None) -> DataFrame:
        metrics = compute_metrics(batch)
        sums = [F.sum(name).alias(name) for name in metrics.columns if name not in key]
        flagged = metrics.withColumn("_fresh", lit(True))
        if existing is not None:
            flagged = flagged.unionByName(
                existing.select(metrics.columns), allowMissingColumns=True
            )
        totals = flagged.groupBy(*key).agg(*sums, F.max("_fresh").alias("_fresh"))
        return totals.filter("_fresh").drop("_fresh")

    return start_upsert_sink(stream, folder, key, every, merge_totals)
