"""Read and write TSV sequence exports, plain or gzipped, with per-file headers.

Spark's CSV reader applies the first file's schema to every file. Exports differ in their columns
and column order, so they are read as text and each line is joined to its file's header.
Fields are split on every tab, with no quote handling or whitespace trimming.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    translate,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from strandwise.execution import join_lookup
from strandwise.functions.settings import base_name

# Maps table column names to the corresponding export header names.
EXPORT_COLUMNS = {"entry": "Entry", "entry_name": "Entry name", "sequence": "Sequence"}
LINES_PER_PART = 100_000


def read_sequences(
    spark: SparkSession, path: str, columns: dict[str, str] = EXPORT_COLUMNS
) -> DataFrame:
    """Read all exports under ``path``, keeping duplicate records and skipping invalid lines.

    Columns: ``file_name``, ``entry``, ``entry_name``, ``sequence``. Empty fields are null.
    """
    lines = read_export_text(spark.read, path)
    first_split_lines = with_read_order(lines.filter(col("split_start") == 0))
    headers = first_split_lines.groupBy("file_path").agg(
        min_by("line", "read_order").alias("header"),
        export_name("file_path").alias("file_name"),
    )
    return select_valid_records(classify_lines(lines, headers, "file_path", columns))


def read_export_text(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read each line under ``path`` with its file path and the byte offset of its file split."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def with_read_order(lines: DataFrame) -> DataFrame:
    """Add ``read_order``, which increments by one per line within a file split."""
    return lines.withColumn("read_order", monotonically_increasing_id())


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``file_name`` and a 1-based ``line_no`` to the cached output of :func:`with_read_order`.

    Lines are counted per file split to avoid shuffling a large file into a single task.
    """
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    split_offsets = (
        lines.groupBy("file_path", "split_start")
        .agg(count("*").alias("lines"), F.max("read_order").alias("last"))
        .select(
            "file_path",
            "split_start",
            export_name("file_path").alias("file_name"),
            (F.sum("lines").over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    line_no = (col("read_order") + col("shift")).alias("line_no")
    joined_df = join_lookup(lines, split_offsets, ["file_path", "split_start"])
    return joined_df.select("file_path", "file_name", line_no, "line")


def validate_lines(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Apply :func:`classify_lines` to numbered lines, using line 1 of each file as its header."""
    headers = (
        lines.filter(col("line_no") == 1)
        .groupBy(file_col)
        .agg(F.min("line").alias("header"))
    )
    return classify_lines(lines.filter(col("line_no") > 1), headers, file_col)


def classify_lines(
    lines: DataFrame,
    headers: DataFrame,
    file_col: str,
    columns: dict[str, str] = EXPORT_COLUMNS,
) -> DataFrame:
    """Parse the three record fields and add a rejection ``reason`` (null for valid records).

    ``headers`` holds one ``header`` line for each value of the join key ``file_col``.
    """
    header = _strip_trailing_cr(col("header"))
    header_names = split(header, "\t")
    index_cols = {
        f"{target}_at": _unique_column_index(header_names, source)
        for target, source in columns.items()
    }
    layouts = headers.withColumns(
        {"header": header, "field_count": size(header_names), **index_cols}
    )
    parsed_df = (
        join_lookup(lines, layouts, [file_col], "left")
        .withColumn("content", _strip_trailing_cr(col("line")))
        .withColumn("fields", split("content", "\t"))
        .withColumns(
            {name: nullif(get("fields", f"{name}_at"), lit("")) for name in columns}
        )
    )
    reason = (
        when(sum(col(index_col) for index_col in index_cols).isNull(), "bad_header")
        .when(col("content") == "", "blank")
        .when(col("content") == col("header"), "repeated_header")
        .when(size("fields") != col("field_count"), "field_count")
        .when(col("entry").isNull(), "no_entry")
    )
    temp_cols = ("header", "field_count", "content", "fields", *index_cols)
    return parsed_df.withColumn("reason", reason).drop(*temp_cols)


def select_valid_records(classified_df: DataFrame) -> DataFrame:
    """Return the valid records as a sequence table."""
    return classified_df.filter(col("reason").isNull()).select(
        "file_name", *EXPORT_COLUMNS
    )


def select_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their file name, line number and rejection reason."""
    rejected_df = classified_df.filter(col("reason").isNotNull())
    return rejected_df.select("file_name", "line_no", "reason", "line")


def write_exports(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Append numbered lines to ``folder`` as export files, gzipped if the name ends in ``.gz``.

    Each export is written to an ``export=<name>`` partition with the header repeated in every part
    file, so large exports are written in parallel. This module's readers map part files back to
    the original export name.
    """
    part = floor(greatest(col("line_no") - 2, lit(0)) / lines_per_part)
    # Readers strip one leading byte order mark (BOM), so double it if it is part of the data.
    bom_escaped_line = regexp_replace("line", "^\ufeff", "$0$0")
    header = when(col("line_no") == 1, bom_escaped_line).otherwise("")
    exports = (
        lines.withColumn("line", header)
        .groupBy("file_name")
        .agg(F.max("line").alias("line"), F.max(part).alias("last"))
    )
    headers = exports.select(
        "file_name",
        lit(1).alias("line_no"),
        "line",
        explode(sequence(lit(0), "last")).alias("part"),
    )
    data_lines = lines.filter(col("line_no") > 1).select(
        "file_name", "line_no", "line", part
    )
    # URL-encode the name, then replace "%" and "*", which Spark would escape in partition paths.
    output_df = headers.union(data_lines).withColumn(
        "export", translate(url_encode("file_name"), "%*", "~!")
    )
    is_gzipped = col("file_name").endswith(".gz")
    for compression, file_filter in (("none", ~is_gzipped), ("gzip", is_gzipped)):
        sorted_df = (
            output_df.filter(file_filter)
            .repartition("export", "part")
            .sortWithinPartitions("export", "part", "line_no")
        )
        writer = sorted_df.select("export", "part", "line").write.partitionBy(
            "export", "part"
        )
        writer.mode("append").text(folder, compression=compression, lineSep="\n")


def export_name(path_col: str) -> Column:
    """Extract the export name from the path of a standalone export or one of its part files."""
    partition_value = regexp_extract(path_col, "/export=([^/]+)/part=[0-9]+/[^/]+$", 1)
    encoded_name = replace(base_name(path_col), lit("+"), lit("%2B"))
    return url_decode(
        when(partition_value == "", encoded_name).otherwise(
            translate(partition_value, "~!", "%*")
        )
    )


def _strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _unique_column_index(header_names: Column, name: str) -> Column:
    is_unique = size(header_names) - size(array_remove(header_names, name)) == 1
    return when(is_unique, array_position(header_names, name).cast("int") - 1)
