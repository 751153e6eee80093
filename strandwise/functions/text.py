"""Tokenize sequences into characters and overlapping shingles (character n-grams).

A character is a Unicode code point. Case and whitespace are preserved; null is treated as empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    substring,
    when,
)

from strandwise.errors import SettingError

# The one-letter codes of the twenty standard amino acids.
STANDARD_RESIDUES = "ACDEFGHIKLMNPQRSTVWY"


def char_tokens(sequence: Column | str) -> Column:
    """Split a sequence into single-character tokens."""
    return regexp_extract_all(coalesce(sequence, lit("")), lit("(?s)."), 0)


def shingles(sequence: Column | str, n: int) -> Column:
    """Extract ``n``-character shingles in order, with duplicates: ``ACDA`` gives ``ACD``, ``CDA``.

    A lookahead regex scans the text once, whereas ``substring`` would rescan it for each shingle.
    """
    if n < 1:
        raise SettingError(f"a shingle has at least one character, not {n}")
    pattern = f"(?s)(?=({'.' * n}))."
    return regexp_extract_all(coalesce(sequence, lit("")), lit(pattern), 1)


def token_count(sequence: Column | str) -> Column:
    """Count the characters in a sequence."""
    return coalesce(length(sequence), lit(0))


def shingle_count(sequence: Column | str, n: int) -> Column:
    """Count shingles, including duplicates, without extracting them."""
    return greatest(token_count(sequence) - (n - 1), lit(0))


def explode_shingles(df: DataFrame, *keep: str, **lengths: int) -> DataFrame:
    """Explode ``sequence`` to one row per position, with its shingles and the ``keep`` columns.

    ``lengths`` maps output column names to shingle sizes. Shingles that would run past the end are
    null, and a sequence too short for any shingle produces one row of null shingles. ASCII text has
    one byte per character, so it is sliced by byte offset, which is twice as fast as the regex.
    """
    is_ascii = length("sequence") == octet_length("sequence")
    prepared_df = df.select(
        *keep,
        col("sequence").cast("binary").alias("_bytes"),
        token_count("sequence").alias("_length"),
        *(
            when(~is_ascii, shingles("sequence", n)).alias(name)
            for name, n in lengths.items()
        ),
    )
    pos = col("_place")
    end_pos = col("_length") + 1
    positions = F.sequence(lit(1), greatest(end_pos - min(lengths.values()), lit(1)))

    def extract_shingle(name: str, n: int) -> Column:
        sliced = substring("_bytes", pos, n).cast("string")
        return when(pos + n <= end_pos, coalesce(element_at(name, pos), sliced)).alias(
            name
        )

    return prepared_df.withColumn("_place", explode(positions)).select(
        *keep, *(extract_shingle(name, n) for name, n in lengths.items())
    )
