"""Sort-based exact deduplication using only DataFrame functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    count,
    count_if,
    get,
    lag,
    lower,
    lpad,
    regexp_replace,
    rpad,
    sha2,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from strandwise.errors import require_one_of
from strandwise.llm.frames import stored, text_or_empty
from strandwise.llm.splitters import literal_array, sample_splitters, with_range_id

PREFIX_BYTES = 24


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, collapse each whitespace run to one space, and trim both ends."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
) -> DataFrame:
    """Group rows whose texts are byte-identical after ``normalise`` and flag one per group to keep.

    Texts are range-partitioned on sampled splitters, and Spark's external sort makes duplicates
    adjacent. Each text is compared in full with the previous one, so equality never relies on a
    hash. A large duplicate group spans many ranges, whose runs are then merged by comparing one
    text from each.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's ``"smallest"`` or
    ``"largest"`` id, depending on ``keep``), ``group_size``, ``kept`` and ``text_sha256``.

    Null texts are treated as empty, and texts are never truncated. Duplicate rows are all counted,
    and exactly one row per group is ``kept``. A null id is kept only if its group has no non-null
    id. Other columns are ignored, and empty input produces an empty result.
    """
    require_one_of("rule", keep, ("smallest", "largest"))
    text = normalise(text_or_empty()) if normalise else text_or_empty()
    ordinal = col("doc_id") if keep == "smallest" else bitwise_not("doc_id")
    contents = documents.select("doc_id", text.cast("binary").alias("content"))
    runs = stored(_sorted_runs(_assign_ranges(contents), ordinal))

    keep_priority = struct(
        ordinal.isNull(), ordinal.alias("ordinal"), "range", "doc_id"
    )
    representatives = runs.filter(col("on_edge") & col("leads"))
    content_window = Window.partitionBy("content")
    merged_runs = representatives.select(
        "range",
        "run",
        F.min(keep_priority).over(content_window).alias("best"),
        F.sum("group_size").over(content_window).alias("total"),
    )
    boundary_rows = runs.filter("on_edge").join(merged_runs, ["range", "run"])
    boundary_rows = boundary_rows.select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        col("total").alias("group_size"),
        (col("leads") & (col("range") == col("best.range"))).alias("kept"),
        "text_sha256",
    )
    interior_rows = runs.filter(~col("on_edge")).withColumnRenamed("leads", "kept")
    return interior_rows.select(boundary_rows.columns).unionByName(boundary_rows)


def _assign_ranges(contents: DataFrame) -> DataFrame:
    """Add a ``range`` id and an ``on_edge`` flag for rows that may have duplicates in adjacent ranges.

    Splitters must be short, so the partition key consists of a content prefix, a content hash to
    separate texts with the same prefix, and an id hash to spread out duplicates of the same text.
    """
    prefix = rpad(F.hex(substring("content", 1, PREFIX_BYTES)), 2 * PREFIX_BYTES, "0")
    hashes = (lpad(F.hex(xxhash64(name)), 16, "0") for name in ("content", "doc_id"))
    keyed = contents.withColumn("key", concat(prefix, *hashes))
    splitters = sample_splitters(keyed, "key")
    content_key_length = 2 * PREFIX_BYTES + 16
    boundaries = literal_array(
        [splitter[:content_key_length] for splitter in splitters], "string"
    )
    content_key = substring("key", 1, content_key_length)
    on_lower, on_upper = (
        content_key.eqNullSafe(get(boundaries, col("range") - offset))
        for offset in (1, 0)
    )
    with_ranges = with_range_id(keyed, "key", splitters)
    return with_ranges.select(
        "doc_id", "content", "range", (on_lower | on_upper).alias("on_edge")
    )


def _sorted_runs(with_ranges: DataFrame, ordinal: Column) -> DataFrame:
    """Assign an id and a size to each run of equal content within a range.

    ``content`` is retained only for the first row of each run on a range boundary.
    """
    range_window = Window.partitionBy("range").orderBy(
        "content", ordinal.asc_nulls_last()
    )
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_run_start = ~col("content").eqNullSafe(lag("content").over(range_window))
    numbered = with_ranges.withColumn("leads", is_run_start).withColumn(
        "run", count_if("leads").over(cumulative_window)
    )
    pruned = numbered.withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": when(col("on_edge") & col("leads"), col("content")),
        }
    )
    run_window = Window.partitionBy("range", "run")
    return pruned.withColumns(
        {
            "keep_id": F.max(when(col("leads"), col("doc_id"))).over(run_window),
            "group_size": count("*").over(run_window),
        }
    )
