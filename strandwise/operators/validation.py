"""Validate stored vectors before model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from strandwise.errors import DimensionError
from strandwise.functions.numbers import total
from strandwise.functions.vectors import (
    is_usable,
    is_well_formed,
    nonzero_count,
    vector_fields,
    vector_width,
)


def filter_usable_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows whose ``features`` are well formed and not all zero."""
    return vectors.filter(is_usable(vector_fields(vectors)))


def describe_sets(vectors: DataFrame) -> DataFrame:
    """Return row counts by validation result, vector width and density for each ``in_file``."""
    vector = vector_fields(vectors)
    vector_stats = struct(
        nonzero_count(vector).alias("nonzeros"), vector_width(vector).alias("width")
    )
    validated = vectors.select(
        "in_file",
        vector.isNull().alias("missing"),
        when(is_well_formed(vector), vector_stats).alias("sound"),
    )
    set_stats = validated.groupBy("in_file").agg(
        count("*").alias("total_rows"),
        count_if("missing").alias("null_rows"),
        count_if(~col("missing") & isnull("sound")).alias("malformed_rows"),
        count_if(col("sound.nonzeros") == 0).alias("zero_rows"),
        count_if(col("sound.nonzeros") > 0).alias("usable_rows"),
        F.max("sound.width").alias("width"),
        total("sound.nonzeros").alias("nonzeros"),
    )
    num_elements = coalesce(col("usable_rows") * col("width"), lit(0))
    return set_stats.withColumns(
        {
            "density": try_divide("nonzeros", num_elements),
            "dense_bytes": 8 * num_elements,
        }
    )


def drop_report(vectors: DataFrame) -> DataFrame:
    """Count total rows and rows dropped by :func:`filter_usable_vectors` for each ``in_file``."""
    dropped = col("total_rows") - col("usable_rows")
    return describe_sets(vectors).select(
        "in_file", "total_rows", dropped.alias("dropped_rows")
    )


def get_validated_width(vectors: DataFrame, max_width: int, operation: str) -> int:
    """Return the width of well-formed vectors, or 0 if there are none. Raise above ``max_width``."""
    width = vectors.agg(F.max(vector_width(vector_fields(vectors)))).first()[0] or 0
    require_max_width(width, max_width, operation)
    return width


def require_max_width(width: int, max_width: int, operation: str) -> None:
    """Raise ``DimensionError`` if ``width`` exceeds the ``max_width`` allowed for ``operation``."""
    if width > max_width:
        raise DimensionError(
            f"{operation} takes vectors of at most {max_width} positions, not {width}; "
            "use a smaller vocabulary, project the vectors first or raise the limit"
        )
