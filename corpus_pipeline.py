"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All but the
last return the ``documents`` schema, with ``n_chars`` kept in sync with the text. Null text is
treated as empty. From the second stage onward, there is one row per non-null document ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from strandwise import llm
from strandwise.llm.frames import deduplicate_by_id, stored
from strandwise.llm.queries import (
    QUALITY_THRESHOLD,
    training_sequences,
    with_quality_scores,
)
from strandwise.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table."""
    scored_df = with_quality_scores(
        docs.select(COLUMNS), read_table(spark, sf_dir, "labels")
    )
    return scored_df.filter(col("score") >= QUALITY_THRESHOLD).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate blocks of lines and drop documents that become blank as a result."""
    deduped_df = llm.remove_repeated_lines(docs.select(COLUMNS))
    return _with_char_count(
        deduped_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (80% five-word shingle similarity)."""
    duplicate_ids = llm.near_duplicates(docs).filter(~col("kept")).select("doc_id")
    return deduplicate_by_id(docs.select(COLUMNS)).join(duplicate_ids, "doc_id", "anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact passwords, keys and tokens."""
    return _with_char_count(llm.redact_secrets(docs.select(COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, pack related ones into sequences and return the packed segments."""
    return training_sequences(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)
