"""Column helpers for cleaning up numeric values in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

ZERO_TOLERANCE = 1e-9


def finite_or_null(col: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    col = F.col(col) if isinstance(col, str) else col
    return when(F.abs(col) < float("inf"), col)


def snap_to_zero(col: Column | str) -> Column:
    """Replace near-zero values with 0 to suppress floating-point noise."""
    col = F.col(col) if isinstance(col, str) else col
    return when(F.abs(col) < ZERO_TOLERANCE, 0.0).otherwise(col)


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(col), lit(0))
