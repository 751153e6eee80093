"""Column expressions on vectors, all evaluated in the JVM.

They operate on the struct underlying MLlib's vector type: ``type`` (0 sparse, 1 dense), ``size``,
``indices`` and ``values``. Use :func:`vector_fields` to get it from a vector or struct column.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_prepend,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    unwrap_udt,
    when,
    zip_with,
)

from strandwise.errors import SchemaError

SPARSE, DENSE = 0, 1
VECTOR_STRUCT = VectorUDT.sqlType().simpleString()


def vector_fields(df: DataFrame, col_name: str = "features") -> Column:
    """Return the struct view of a column of MLlib vectors or structs with the same schema."""
    if col_name not in df.columns:
        raise SchemaError(
            f"expected a vector column {col_name!r}, but found only {df.columns}"
        )
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, VectorUDT):
        return unwrap_udt(col_name)
    if data_type.simpleString() != VECTOR_STRUCT:
        raise SchemaError(
            f"column {col_name!r} is {data_type.simpleString()}, not a vector"
        )
    return col(col_name)


def sparse_vector(width: Column, indices: Column, values: Column) -> Column:
    """Build a sparse vector from its width, ascending indices and values."""
    return struct(
        lit(SPARSE).cast("tinyint").alias("type"),
        width.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )


def vector_width(vector: Column) -> Column:
    """Return the number of dimensions."""
    return when(vector["type"] == SPARSE, vector["size"]).otherwise(
        size(vector["values"])
    )


def nonzero_count(vector: Column) -> Column:
    """Count the non-zero values, ignoring explicitly stored zeros."""
    return array_size(array_remove(vector["values"], 0.0))


def is_zero(vector: Column) -> Column:
    """Check whether all values are zero."""
    values = vector["values"]
    return (array_size(values) == 0) | (
        (array_max(values) == 0) & (array_min(values) == 0)
    )


def positions(vector: Column) -> Column:
    """Return the vector index of each stored value."""
    dense_indices = transform(vector["values"], lambda _, index: index)
    return when(vector["type"] == SPARSE, vector["indices"]).otherwise(dense_indices)


def nonzero_positions(vector: Column) -> Column:
    """Return the indices of the non-zero values."""
    values = vector["values"]
    indices = positions(vector)
    masked = zip_with(indices, values, lambda index, value: when(value != 0, index))
    return when(array_contains(values, 0.0), array_compact(masked)).otherwise(indices)


def value_sum(vector: Column) -> Column:
    """Return the sum of the values."""
    return aggregate(vector["values"], lit(0.0), lambda acc, value: acc + value)


def index_sum(vector: Column) -> Column:
    """Return the sum of the indices of the non-zero values."""
    zero = lit(0).cast("bigint")
    return aggregate(nonzero_positions(vector), zero, lambda acc, index: acc + index)


def weighted_sum(vector: Column) -> Column:
    """Return the index-weighted sum of the values, a checksum that detects misplaced values."""
    terms = zip_with(vector["values"], positions(vector), lambda a, b: a * b)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm."""
    return aggregate(vector["values"], lit(0.0), lambda acc, value: acc + value * value)


def scale_vector(vector: Column, factor: Column) -> Column:
    """Multiply the vector by a scalar."""
    # array_repeat evaluates the factor once; inside the lambda it would be evaluated per value.
    factors = array_repeat(factor, size(vector["values"]))
    return vector.withField(
        "values", zip_with(vector["values"], factors, lambda a, b: a * b)
    )


def is_well_formed(vector: Column) -> Column:
    """Check that values are finite and any sparse indices are strictly increasing and in range."""
    indices = vector["indices"]
    values = vector["values"]
    is_empty = array_size(values) == 0
    # array_contains returns null for an array with a null element, which fails the check.
    all_finite = ~array_contains(values, math.nan) & (
        is_empty | ((array_min(values) > -math.inf) & (array_max(values) < math.inf))
    )
    # Evaluates to null unless the indices are non-negative and strictly increasing.
    last_index = aggregate(
        indices, lit(-1), lambda prev, index: when(index > prev, index)
    )
    valid_shape = (vector["size"] > 0) & (array_size(indices) == array_size(values))
    valid_sparse = (
        (vector["type"] == SPARSE) & valid_shape & (last_index < vector["size"])
    )
    return coalesce(all_finite & ((vector["type"] == DENSE) | valid_sparse), lit(False))


def is_usable(vector: Column) -> Column:
    """Check that a vector is well formed and non-zero, so every distance measure is defined."""
    return is_well_formed(vector) & ~is_zero(vector)


def dense_values(vector: Column) -> Column:
    """Return all values of a well-formed vector as an array, including zeros."""
    indices = vector["indices"]
    values = vector["values"]
    gaps = zip_with(
        array_append(indices, vector["size"]),
        array_prepend(indices, -1),
        lambda index, prev: index - prev - 1,
    )
    runs = zip_with(
        gaps,
        values,
        lambda gap, value: array_append(array_repeat(lit(0.0), gap), value),
    )
    return when(vector["type"] == DENSE, values).otherwise(
        F.slice(flatten(runs), 1, vector["size"])
    )


def to_dense(vector: Column) -> Column:
    """Convert a well-formed vector to a dense MLlib vector."""
    return array_to_vector(dense_values(vector))


def format_counts(vector: Column) -> Column:
    """Format a sparse vector of integer counts as text, like ``1:2 4:1``."""
    pairs = zip_with(
        vector["indices"],
        vector["values"],
        lambda index, count: concat_ws(":", index, count.cast("bigint")),
    )
    return array_join(pairs, " ")


def explode_cells(df: DataFrame, *cols: str) -> DataFrame:
    """Explode ``features`` into one row per non-zero value: ``cols``, ``position``, ``value``."""
    vector = vector_fields(df)
    indices = when(vector["type"] == SPARSE, vector["indices"])
    unpacked = df.select(
        *cols, indices.alias("_indices"), vector["values"].alias("_values")
    )
    cells = unpacked.select(
        *cols, "_indices", posexplode("_values").alias("_slot", "value")
    )
    position = coalesce(get("_indices", "_slot"), "_slot")
    return cells.filter(col("value") != 0).select(
        *cols, position.alias("position"), "value"
    )
