"""Execution utilities for large clusters, including checkpointing and size-limited broadcasts."""

import atexit
import operator
import pickle
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandwise.errors import SettingError

BUDGET_SETTING = "spark.strandwise.broadcastBytes"
DEFAULT_BUDGET = 256 << 20
BUDGETS_IN_FLIGHT = 8
JOIN_SALTS = 32
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

_setting_holders = Counter()
_setting_turn = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _local_checkpoint_dir(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _local_checkpoint_dir(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise SettingError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="strandwise-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. An already cached DataFrame stays cached on exit."""
    owns_cache = frame.storageLevel == StorageLevel.NONE
    try:
        yield frame.persist() if owns_cache else frame
    finally:
        if owns_cache:
            frame.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset Spark config keys within a ``with`` block.

    Keys are reference-counted across threads. When blocks overlap, the first block's value stays
    in effect until the last one exits.
    """
    with _setting_turn:
        unset = [key for key in settings if spark.conf.get(key, None) is None]
        refs = [
            (spark, key)
            for key in settings
            if key in unset or _setting_holders[spark, key]
        ]
        for key in unset:
            spark.conf.set(key, settings[key])
        _setting_holders.update(refs)
    try:
        yield
    finally:
        with _setting_turn:
            _setting_holders.subtract(refs)
            for _, key in refs:
                if not _setting_holders[spark, key]:
                    del _setting_holders[spark, key]
                    spark.conf.unset(key)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Default the Arrow batch size limit to ``BATCH_BYTES`` within a ``with`` block.

    A Python worker holds several copies of a batch, which could otherwise be a whole partition.
    """
    return default_settings(spark, {BATCH_SETTING: str(BATCH_BYTES)})


def total_cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of concurrent task slots."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured partition count, for shuffles that AQE must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores unless it already has more partitions than cores."""
    num_cores = total_cores(df.sparkSession)
    return df if df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores)


def create_report_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from report rows, filling missing fields with null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def run_concurrently[T, R](
    spark: SparkSession, work: Callable[[T], R], items: Iterable[T], parallelism: int
) -> list[R]:
    """Run Spark jobs for up to ``parallelism`` items at once, returning results in input order."""
    get_checkpoint_dir(spark)
    calls = [partial(inheritable_thread_target(spark)(work), item) for item in items]
    with ThreadPoolExecutor(parallelism) as pool:
        return list(pool.map(operator.call, calls))


def broadcast_budget(spark: SparkSession) -> int:
    """Return the configured byte limit per broadcast, by default 256 MiB or less on a small heap.

    Several passes may run concurrently, and the JVM holds multiple copies of each one's payload.
    """
    max_heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return int(spark.conf.get(BUDGET_SETTING, str(min(DEFAULT_BUDGET, max_heap // 64))))


class TransferBudget:
    """Limits the total bytes in flight between the driver and tasks, across all threads."""

    def __init__(self):
        self.in_flight = 0
        self._turn = threading.Lock()
        self._room = threading.Condition()

    @contextmanager
    def moving(self, spark: SparkSession, size: int) -> Iterator[None]:
        """Reserve ``size`` bytes, blocking until they fit in ``BUDGETS_IN_FLIGHT`` budgets.

        An oversized transfer proceeds once nothing else is in flight.
        """
        limit = BUDGETS_IN_FLIGHT * broadcast_budget(spark)
        with self._turn, self._room:
            self._room.wait_for(
                lambda: not self.in_flight or self.in_flight + size <= limit
            )
            self.in_flight += size
        try:
            yield
        finally:
            with self._room:
                self.in_flight -= size
                self._room.notify()


TRAFFIC = TransferBudget()


class PackageBroadcast[T]:
    """A cloudpickle broadcast for this package's objects, which plain broadcasts can't unpickle."""

    def __init__(self, spark: SparkSession, value: T):
        buffers = []
        payload = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
        self.size = len(payload) + sum(memoryview(buffer).nbytes for buffer in buffers)
        self._broadcast = spark.sparkContext.broadcast((payload, buffers))

    def load(self) -> T:
        """Deserialize the value in a task. Its arrays are zero-copy views of the broadcast."""
        payload, buffers = self._broadcast.value
        return pickle.loads(payload, buffers=buffers)

    def release(self) -> None:
        """Destroy the broadcast. Call this only when no job can need it again."""
        self._broadcast.destroy()


def batch_by_size[T](
    items: Iterable[T], size: Callable[[T], int], budget: int
) -> Iterator[list[T]]:
    """Yield batches with a total size of at most ``budget``. Oversized items get their own."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size(item) > budget:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size(item)
    if batch:
        yield batch


def collect_in_batches(
    frame: DataFrame, unit: Sequence[str], size: Column
) -> Iterator[pa.Table]:
    """Collect a table of model parameters in batches that fit the broadcast budget.

    ``size`` is the row size in bytes. Each batch is measured before collection and sorted by the
    ``unit`` key columns. Rows with the same key stay together, so a group that exceeds the budget
    gets its own batch.
    """
    budget = broadcast_budget(frame.sparkSession)
    key_hash = xxhash64(*unit)
    pending = [frame]
    while pending:
        batch_df = pending.pop()
        total_bytes, low, high = batch_df.agg(
            F.sum(size), F.min(key_hash), F.max(key_hash)
        ).first()
        if total_bytes is None:
            continue
        if total_bytes > budget and low < high:
            midpoint = (low + high) // 2
            pending += [
                batch_df.where(key_hash > midpoint),
                batch_df.where(key_hash <= midpoint),
            ]
        else:
            yield batch_df.toArrow().sort_by([(name, "ascending") for name in unit])


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with one row per join key.

    The lookup is broadcast if its measured size fits the budget. Otherwise the join is salted.
    """
    lookup = materialize(lookup)
    lookup_bytes = (
        lookup.agg(F.sum(octet_length(to_json(F.struct("*"))) + 64)).first()[0] or 0
    )
    if lookup_bytes <= broadcast_budget(rows.sparkSession):
        return rows.join(broadcast(lookup), list(on), how)
    salted_df = rows.withColumn("_salt", pmod(F.hash(*rows.columns), lit(JOIN_SALTS)))
    exploded_df = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(JOIN_SALTS - 1)))
    )
    return salted_df.join(exploded_df, [*on, "_salt"], how).drop("_salt")
