"""A versioned Parquet table with atomic upserts and deletes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from strandwise.errors import SchemaError
from strandwise.execution import cached
from strandwise.operators.changes import latest_per_key
from strandwise.sources.filesystem import list_finished_datasets, mark_finished, remove

DELETED = "deleted"


class KeyedTable:
    """A merge-on-read table with one row per non-null ``key``, stored as versions in ``folder``.

    Each upsert writes a delta of changed rows and is committed by its completion marker. Reads
    merge the deltas into the latest snapshot. After ``max_loads`` deltas, the table is compacted
    into a new snapshot, and earlier datasets are :meth:`superseded`. With ``expire``, this instance
    deletes the superseded datasets it wrote, one upsert later. Datasets written by earlier runs
    are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        max_loads: int = 16,
        expire: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.max_loads = max_loads
        self.expire = expire
        self._written: set[str] = set()

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table has never been written."""
        return max(
            map(_parse_version, list_finished_datasets(self.spark, self.folder)),
            default=0,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self.read_with_deleted(version).filter(~col(DELETED)).drop(DELETED)

    def read_with_deleted(self, version: int | None = None) -> DataFrame:
        """Like :meth:`read`, but include each deleted key's tombstone row, flagged ``deleted``."""
        datasets = self._live_datasets(version)
        if not datasets:
            raise SchemaError(f"there is no table in {self.folder}")
        snapshot_df = self.spark.read.parquet(f"{self.folder}/{datasets[0]}")
        reader = self.spark.read.schema(snapshot_df.schema)
        delta_dfs = [
            reader.parquet(f"{self.folder}/{name}").withColumn(
                "_load", lit(_parse_version(name))
            )
            for name in datasets[1:]
        ]
        if not delta_dfs:
            return snapshot_df
        changes_df = reduce(DataFrame.union, delta_dfs)
        unchanged_df = snapshot_df.join(
            changes_df.select(self.key), self.key, "left_anti"
        )
        latest_df = (
            latest_per_key(changes_df, self.key, ["_load"])
            if len(delta_dfs) > 1
            else changes_df
        )
        return unchanged_df.unionByName(latest_df.drop("_load")).select(
            snapshot_df.columns
        )

    def create(self, df: DataFrame) -> None:
        """Write the first version. Fails if the table already exists."""
        if self.version():
            raise SchemaError(f"there is a table in {self.folder} already")
        self.upsert(df)

    def upsert_any(self, df: DataFrame) -> None:
        """Like :meth:`upsert`, but do not create a new version if ``df`` is empty."""
        with cached(df):
            if df.count():
                self.upsert(df)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key. A true ``deleted`` flag deletes the key.

        Writing the same ``version`` again overwrites it, so replaying a batch is idempotent.
        """
        version = self.version() + 1 if version is None else version
        if self.expire:
            for path in self._written.intersection(self.superseded(version - 1)):
                remove(self.spark, path)
                self._written.remove(path)
        previous_datasets = self._live_datasets(version - 1)
        if len(previous_datasets) > self.max_loads:
            self._write(self.read_with_deleted(version - 1), version - 1, "snapshot")
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, lit(False))
        if previous_datasets:
            self._write(df.hint("rebalance"), version, "load")
        else:
            self._write(df, version, "snapshot")

    def superseded(self, version: int | None = None) -> list[str]:
        """Return the paths of datasets not needed to read ``version`` or any later version."""
        oldest_live = min(self._live_datasets(version), default="")
        datasets = list_finished_datasets(self.spark, self.folder)
        return [f"{self.folder}/{name}" for name in datasets if name < oldest_live]

    def _write(self, df: DataFrame, version: int, dataset_type: str) -> None:
        path = f"{self.folder}/{version:012d}-{dataset_type}"
        df.write.mode("overwrite").parquet(path)
        mark_finished(self.spark, path)
        self._written.add(path)

    def _live_datasets(self, version: int | None) -> list[str]:
        """Return the names of the latest snapshot and its subsequent deltas, as of ``version``."""
        live_datasets = []
        for name in list_finished_datasets(self.spark, self.folder):
            if version is None or _parse_version(name) <= version:
                live_datasets = (
                    [name] if name.endswith("snapshot") else [*live_datasets, name]
                )
        return live_datasets


def _parse_version(dataset: str) -> int:
    return int(dataset.partition("-")[0])
