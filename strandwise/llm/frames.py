"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
    zip_with,
)

from strandwise.errors import SettingError
from strandwise.execution import (
    RELEASE_SHUFFLES,
    broadcast_budget,
    default_settings,
    new_scratch_path,
    shuffle_partitions,
)
from strandwise.llm.arrays import (
    CHUNK_BYTES,
    chunk_slices,
    run_offsets,
    bounded_slices,
    cumulative_row_bytes,
)

HOT_KEYS = 10_000
ROWS_PER_SALT = 128
NARROW_ROW_BYTES = 64

type BatchWork = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def require_positive(**settings: float) -> None:
    """Raise ``SettingError`` if any setting is not positive."""
    for name, value in settings.items():
        if not value > 0:
            raise SettingError(f"{name} must be positive, not {value}")


def stored(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as Parquet in shared scratch storage so it survives executor loss.

    Unlike a checkpoint, the output is compressed and supports column pruning. Upstream shuffle
    files are released as soon as the write finishes, unless the session is configured otherwise.
    """
    spark = frame.sparkSession
    path = new_scratch_path(frame.sparkSession, "corpus")
    with default_settings(spark, {RELEASE_SHUFFLES: "true"}):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Use this for an expensive expression that is referenced for every element of an array. A
    separate column is not enough: to push down a caller's filter, the optimizer inlines the
    column's definition, which is then recomputed for each element.
    """
    return transform(array(value), func)[0]


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose results reference documents by id.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is
    kept. The check for duplicates shuffles only the ids.
    """
    valid_docs = documents.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return valid_docs
    grouped = valid_docs.select("doc_id", struct("*").alias("row")).groupBy("doc_id")
    return grouped.agg(max_by("row", text_or_empty("row.text")).alias("row")).select(
        "row.*"
    )


def select_unique_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` after :func:`deduplicate_by_id`. Null texts become empty."""
    deduplicated = deduplicate_by_id(documents.select("doc_id", "text"))
    return deduplicated.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def prefilter_texts(
    texts: DataFrame, references: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Filter ``texts`` to the ids in ``references`` so that a later join shuffles less data.

    Returns ``texts`` unfiltered if there are too many ids to broadcast.
    """
    ids = references.select(col(key).alias("doc_id")).distinct()
    if ids.count() * NARROW_ROW_BYTES > broadcast_budget(texts.sparkSession):
        return texts
    return texts.join(broadcast(ids), "doc_id", "semi")


def chunked_text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of a text column and any further columns."""

    def run(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(columns[0], max_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark as nondeterministic, or the optimizer may copy the call into a filter and run it twice.
    return arrow_udf(run, return_type).asNondeterministic()


def map_chunks(
    frame: DataFrame, func: BatchWork, schema: str, payload_col: str = "text"
) -> DataFrame:
    """Apply ``func`` to batches that each hold about a megabyte of ``payload_col``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch[payload_col]):
                yield from func(batch[chunk])

    return frame.mapInArrow(run, schema)


def map_groups(
    frame: DataFrame,
    sort_cols: Sequence[str],
    func: BatchWork,
    schema: str,
    payload_col: str | None = None,
) -> DataFrame:
    """Apply ``func`` to sorted batches of complete groups. Each group must be bounded in size.

    Rows are grouped by the first of ``sort_cols``, which must be an integer column. If
    ``payload_col`` is set, a batch holds about a megabyte of that column, or a single group.
    """
    key = sort_cols[0]

    def rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                buffered and buffered[-1][key][0].as_py() != keys[0]
            ):
                yield pa.concat_batches([*buffered, batch[:last_group_start]])
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield pa.concat_batches(buffered)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches):
            group_offsets = run_offsets(batch[key].to_numpy())
            cumulative_sizes = (
                cumulative_row_bytes(batch[payload_col])[group_offsets]
                if payload_col
                else group_offsets
            )
            for chunk in bounded_slices(cumulative_sizes, CHUNK_BYTES):
                yield from func(
                    batch[group_offsets[chunk.start] : group_offsets[chunk.stop]]
                )

    return (
        frame.repartition(key).sortWithinPartitions(*sort_cols).mapInArrow(run, schema)
    )


def salted_join(
    frame: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    demand: DataFrame | None = None,
) -> DataFrame:
    """Join ``frame``, whose join key may be skewed, to a lookup table with few rows per key.

    Hot keys are spread over salt buckets in proportion to their row counts, and ``lookup`` rows are
    replicated to those buckets only. At most ``HOT_KEYS`` keys are broadcast, so any key beyond
    that limit accounts for less than ``1 / HOT_KEYS`` of the rows. ``demand`` optionally provides
    each key's precomputed ``count`` in ``frame``.
    """
    demand = frame.groupBy(key).count() if demand is None else demand
    max_salts = lit(4 * shuffle_partitions(frame.sparkSession))
    hot_keys = demand.select(key, "count").filter(col("count") > ROWS_PER_SALT)
    hot_keys = hot_keys.orderBy(desc("count"), key).limit(HOT_KEYS)
    hot_keys = hot_keys.select(
        key, least(ceil(col("count") / ROWS_PER_SALT), max_salts).alias("_lane")
    )
    n_salts = coalesce("_lane", lit(1))
    salted = frame.join(broadcast(hot_keys), key, "left")
    salted = salted.withColumn("_lane", pmod(xxhash64(*frame.columns), n_salts))
    replicated = lookup.join(broadcast(hot_keys), key, "left")
    replicated = replicated.withColumn("_lane", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "_lane"], how).drop("_lane")


def broadcast_or_salted_join(
    frame: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a narrow lookup table if its row count allows, otherwise use a salted join."""
    if lookup.count() * NARROW_ROW_BYTES <= broadcast_budget(frame.sparkSession):
        return frame.join(broadcast(lookup), key, how)
    return salted_join(frame, lookup, key, how)


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte ranges (``doc_id``, ``start``, ``end``), which may overlap, from their texts.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the merged and sorted ``removed`` ranges, and
    the ``kept`` bytes.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        spans.select(
            "doc_id", "start", "end", (col("start") > prev_max_end).alias("apart")
        )
        .withColumn("run", count_if("apart").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("removed"))
    )
    joined = texts.join(merged_spans, "doc_id", "left").select(
        "doc_id",
        col("text").cast("binary").alias("content"),
        coalesce("removed", array()).alias("removed"),
    )
    n_bytes = length("content").cast("long")

    def extract_kept_segments(content: Column) -> Column:
        return zip_with(
            array_prepend("removed.end", lit(0).cast("long")),
            array_append("removed.start", n_bytes),
            lambda start, end: substr(content, start + 1, end - start).cast("string"),
        )

    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return joined.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        "removed",
        array_join(evaluate_once("content", extract_kept_segments), "")
        .cast("binary")
        .alias("kept"),
    )
