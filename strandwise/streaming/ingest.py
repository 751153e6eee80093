"""Watch a folder for sequence exports and load each file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length
from pyspark.sql.streaming import StreamingQuery

from strandwise.execution import cached
from strandwise.functions.numbers import total
from strandwise.sources.exports import (
    validate_lines,
    read_export_text,
    number_lines,
    select_valid_records,
    select_rejected_lines,
    with_read_order,
)
from strandwise.sources.filesystem import exists
from strandwise.streaming.replay import BATCH_BYTES, bounded_reader
from strandwise.streaming.sinks import start

SEQUENCES = "sequences"
QUARANTINE = "quarantine"
FILES = "files"


def ingest_exports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Ingest new files into three tables: valid records, rejected lines and file names.

    Each micro-batch overwrites its own partition in every table, so replays are idempotent.
    A micro-batch reads files totalling at most ``batch_bytes``, or a single larger file.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(with_read_order(batch)) as text:
            lines = number_lines(text)
            validated = validate_lines(lines, "file_path")
            tables = {
                SEQUENCES: select_valid_records(validated),
                QUARANTINE: select_rejected_lines(validated),
                FILES: lines.filter(col("line_no") == 1).select(
                    "file_name", "file_path"
                ),
            }
            for name, df in tables.items():
                df.write.mode("overwrite").parquet(
                    f"{output_folder}/{name}/batch={batch_id}"
                )

    text = read_export_text(bounded_reader(spark, batch_bytes), input_folder)
    return start(text, write_batch, output_folder, every)


def ingest_report(spark: SparkSession, output_folder: str) -> DataFrame:
    """Count the records, rejected lines, missing sequences and residues per ingested file."""
    schema = "file_name string, entry string, sequence string, reason string"
    paths = [f"{output_folder}/{name}" for name in (SEQUENCES, QUARANTINE, FILES)]
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    ingested = reader.parquet(*(path for path in paths if exists(spark, path)))
    return ingested.groupBy("file_name").agg(
        count("entry").alias("records"),
        count("reason").alias("rejected_lines"),
        (count("entry") - count("sequence")).alias("missing_sequences"),
        total(length("sequence")).alias("residues"),
    )
