"""Measure the coverage of a size-capped vocabulary and find the sequences it drops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from strandwise.execution import cached, materialize
from strandwise.functions.numbers import total
from strandwise.functions.text import token_count
from strandwise.functions.vectors import is_zero, vector_fields
from strandwise.operators.vectorize import Vectorizer
from strandwise.operators.vocabulary import count_shingles, rank_terms


def find_dropped_sequences(sequences: DataFrame, vectorizer: Vectorizer) -> DataFrame:
    """Return the sequences whose vector is zero, with their length in ``tokens`` and the ``reason``."""
    vectors = vectorizer.transform(sequences)
    num_tokens = token_count("sequence")
    reason = (
        when(num_tokens == 0, "missing")
        .when(num_tokens < vectorizer.n, "too_short")
        .otherwise("outside_vocabulary")
    )
    dropped = vectors.filter(is_zero(vector_fields(vectors)))
    return dropped.select("entry", num_tokens.alias("tokens"), reason.alias("reason"))


def compute_cap_coverage(
    sequences: DataFrame, n: int, caps: Sequence[int]
) -> DataFrame:
    """Count covered occurrences, non-zeros and dropped rows for each vocabulary size in ``caps``.

    A smaller vocabulary is a prefix of a larger one, so one fit and one pass cover all caps.
    """
    with cached(count_shingles(sequences, n)) as counts:
        num_distinct, num_occurrences = counts.agg(
            count("*"), total("term_count")
        ).first()
        vectorizer = Vectorizer(materialize(rank_terms(counts, max(caps))), n)
    vectors = vectorizer.transform(sequences)
    vector = vector_fields(vectors)
    sparse_vectors = vectors.select(
        vector["indices"].alias("indices"), vector["values"].alias("values")
    )
    exploded = sparse_vectors.select(
        "values", posexplode_outer("indices").alias("slot", "index")
    )
    term_count = get("values", "slot").cast("bigint")
    is_first_term = zeroifnull("slot") == 0

    def build_cap_metrics(cap: int) -> Column:
        in_vocabulary = coalesce(col("index") < cap, lit(False))
        return struct(
            lit(cap).alias("cap"),
            lit(min(cap, vectorizer.width)).alias("width"),
            lit(num_distinct).cast("bigint").alias("distinct_shingles"),
            lit(num_occurrences).cast("bigint").alias("total_occurrences"),
            total(when(in_vocabulary, term_count)).alias("covered_occurrences"),
            count_if(in_vocabulary).alias("nonzeros"),
            count_if(is_first_term & ~in_vocabulary).alias("dropped_rows"),
        )

    return exploded.agg(array(*map(build_cap_metrics, caps)).alias("caps")).select(
        inline("caps")
    )
