"""Range partitioning as a column, so that a window can run over each range after one shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit, split, when

from strandwise.execution import shuffle_partitions

RANGES_PER_PARTITION = 8
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 8


def sample_splitters(df: DataFrame, key: str) -> list:
    """Return ascending values of ``key`` that split ``df`` into ranges of similar size.

    Keys are collected to the driver and should be short. The sample only affects range balance, and
    its size scales with the number of ranges rather than the row count.
    """
    n_ranges = min(
        RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_RANGES
    )
    fraction = min(1.0, n_ranges * SAMPLES_PER_RANGE / max(df.count(), 1))
    sample = sorted(row[0] for row in df.select(key).sample(fraction, seed=0).collect())
    return sorted(set(sample[SAMPLES_PER_RANGE - 1 :: SAMPLES_PER_RANGE]))


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array column from a single literal instead of one literal per element.

    Values must be numbers or strings without commas.
    """
    elements = split(lit(",".join(map(str, values))), ",") if values else array()
    return elements.cast(f"array<{element_type}>")


def with_range_id(df: DataFrame, key: str, splitters: Sequence) -> DataFrame:
    """Add ``range``, the number of splitters at or below each row's key, using binary search."""
    key_type = df.schema[key].dataType.simpleString()
    df = df.withColumn("range", lit(0))
    for level in reversed(range(len(splitters).bit_length())):
        midpoints = literal_array(splitters[(1 << level) - 1 :: 2 << level], key_type)
        in_upper_half = when(get(midpoints, col("range")) <= col(key), 1).otherwise(0)
        df = df.withColumn("range", 2 * col("range") + in_upper_half)
    return df
