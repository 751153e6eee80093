"""Queries that run each corpus operator on a folder's ``documents`` table with production settings.

Long outputs are reported as digests to make runs easy to compare. Tokenizer files are loaded from
the directory given by the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from strandwise import llm
from strandwise.llm.secret_scan import BASE_RULES
from strandwise.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
END_ID = 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained without the 20% holdout set."""
    scored = with_quality_scores(
        _read_documents(spark, folder), read_table(spark, folder, "labels")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return llm.exact_duplicates(_read_documents(spark, folder), keep="largest")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that nearly duplicate text in an earlier document."""
    deduplicated = llm.remove_passages(_read_documents(spark, folder))
    return deduplicated.withColumn("n_spans", size("removed").cast("long"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all 400-byte substrings that occur more than once and report per-document counts."""
    return llm.remove_repeated_strings(
        _read_documents(spark, folder), length=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sentence_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and their decoded text."""
    model_path = _tokenizer_file("piece_bpe_32k.model")
    return llm.round_trip_pieces(_read_documents(spark, folder), model_path).select(
        "doc_id",
        floor(length("ids") / 4).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate runs of lines that cover at least three lines, 50 words or a whole text."""
    return llm.remove_repeated_lines(
        _read_documents(spark, folder).select("doc_id", "text")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of base kinds."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return llm.find_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents connected by at least 85% Jaccard similarity on five-word shingles."""
    return llm.near_duplicates(
        _read_documents(spark, folder), llm.NearRule(threshold=0.85)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences and its checksum."""
    return training_sequences(_read_documents(spark, folder)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def with_quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``n_bytes`` and a ``score`` learned from size and text, excluding held-out labels."""
    sized_documents = documents.withColumn("n_bytes", zeroifnull(octet_length("text")))
    model = llm.fit_quality_model(
        sized_documents, labels.filter(~_is_held_out()), metadata_cols=["n_bytes"]
    )
    return llm.score_quality(sized_documents, model)


def training_sequences(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` with the production tokenizer."""
    return llm.pack_documents(
        documents, _tokenizer_file("word_bpe_49k.json"), END_ID, window=4096
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
