"""Apply fitted or saved models to vectors. Models are broadcast, so vectors are never shuffled."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import chain, islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    get,
    ifnull,
    inline,
    length,
    lit,
    nullif,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from strandwise.errors import DimensionError
from strandwise.execution import (
    PackageBroadcast,
    join_lookup,
    materialize,
    limit_arrow_batch_size,
)
from strandwise.functions.numbers import snap_to_zero
from strandwise.functions.sparse import SparseRows, vector_runs
from strandwise.functions.vectors import vector_fields, vector_width
from strandwise.models import UNNUMBERED, CentreModel, Mixture, Model, SplitTree
from strandwise.operators.blocks import ONLY_SET
from strandwise.operators.ranking import row_number_per_group
from strandwise.sources.saved_models import (
    ModelsBySet,
    load_centres,
    load_mixtures,
    load_trees,
)

_CANDIDATES_AT_ONCE = 256
_MODEL_BYTES_PER_CELL = 64


def assign_clusters(model: Model, vectors: DataFrame) -> DataFrame:
    """Add ``cluster`` and the model's other ``COLUMNS`` to each row. Vectors must be well-formed."""
    predictions = _apply_model_batch(
        vectors, {ONLY_SET: {0: model}}, type(model), lit(ONLY_SET)
    )
    return predictions.drop("model_id")


def assign_to_centres(vectors: DataFrame, saved_centres: DataFrame) -> DataFrame:
    """Find each vector's nearest centre, with one row per saved k-means model of its ``in_file``."""
    return apply_models(vectors, load_centres(saved_centres), CentreModel)


def assign_to_leaves(vectors: DataFrame, saved_trees: DataFrame) -> DataFrame:
    """Find each vector's leaf node, with one row per saved bisecting model of its ``in_file``."""
    predictions = apply_models(vectors, load_trees(saved_trees), SplitTree)
    node = conv(concat(lit("1"), "path"), 2, 10).cast("bigint")
    cluster = nullif("cluster", lit(UNNUMBERED))
    return predictions.withColumns(
        {"cluster": cluster, "node": node, "depth": length("path")}
    )


def assign_to_components(vectors: DataFrame, saved_mixtures: DataFrame) -> DataFrame:
    """Find each vector's most probable component, with one row per saved mixture of its ``in_file``."""
    predictions = apply_models(vectors, load_mixtures(saved_mixtures), Mixture)
    return predictions.withColumn("probability", get("probabilities", "cluster"))


def apply_models(
    vectors: DataFrame, waves: Iterable[ModelsBySet], kind: type[Model]
) -> DataFrame:
    """Return one row per vector and model of its ``in_file``, with ``model_id`` and ``kind.COLUMNS``.

    ``waves`` yields batches of models. A single batch is applied lazily. Multiple batches are
    materialized one at a time to avoid holding all models in memory.
    """
    waves = iter(waves)
    head = list(islice(waves, 2))
    if len(head) < 2:
        return _apply_model_batch(
            vectors, head[0] if head else {}, kind, col("in_file")
        )
    results = (
        _apply_model_batch(vectors, batch, kind, col("in_file"))
        for batch in chain(head, waves)
    )
    return reduce(DataFrame.union, map(materialize, results))


def _apply_model_batch(
    vectors: DataFrame, models: ModelsBySet, kind: type[Model], key: Column
) -> DataFrame:
    result_schema = StructType.fromDDL(f"model_id bigint, {kind.COLUMNS}")

    def predict(
        rows: SparseRows, models_by_id: Mapping[int, Model], widths: np.ndarray
    ) -> Iterator:
        for model_id, model in models_by_id.items():
            if (widths != model.width).any():
                raise DimensionError(
                    f"a model of width {model.width} met vectors of another width"
                )
            yield [np.full(len(rows), model_id), *model.describe(rows)]

    width = vector_width(vector_fields(vectors))
    results = _model_results_column(vectors, key, models, predict, result_schema, width)
    matched = vectors.where(key.isin(list(models))).drop(*result_schema.names)
    predictions = matched.withColumn("_lines", results).select(
        *matched.columns, inline("_lines")
    )
    if "centre_distance" in result_schema.names:
        return predictions.withColumn(
            "centre_distance", snap_to_zero("centre_distance")
        )
    return predictions


def search_in_batches(
    vectors: DataFrame,
    key: str,
    waves: Iterable[pa.Table],
    search_fn: Callable[..., list[np.ndarray]],
    result_ddl: str,
    *extra_cols: Column,
) -> DataFrame:
    """Compare each vector with all candidates, such as centres, that have the same ``key``.

    ``search_fn(rows, candidates, *extra_cols)`` reduces each chunk of a few hundred candidates to
    the columns in ``result_ddl``. The results are returned in a new array column, ``findings``.
    """

    def search(
        rows: SparseRows, candidates: pa.Table, *extra_args: np.ndarray
    ) -> Iterator:
        return (
            search_fn(rows, chunk, *extra_args)
            for chunk in chunk_candidates(candidates)
        )

    result_schema = StructType.fromDDL(result_ddl)
    results = vectors.withColumn("findings", F.array().cast(ArrayType(result_schema)))
    for batch_idx, batch in enumerate(waves):
        by_key = {
            name.as_py(): batch.filter(pc.field(key) == name)
            for name in batch[key].unique()
        }
        results = materialize(results) if batch_idx else results
        matches = _model_results_column(
            results, col(key), by_key, search, result_schema, *extra_cols
        )
        results = results.withColumn(
            "findings", concat("findings", ifnull(matches, F.array()))
        )
    return results


def chunk_candidates(candidates: pa.Table) -> Iterator[pa.Table]:
    """Yield candidates in chunks to limit the size of the vector-to-candidate distance matrix."""
    for offset in range(0, len(candidates), _CANDIDATES_AT_ONCE):
        yield candidates.slice(offset, _CANDIDATES_AT_ONCE)


def _model_results_column(
    vectors: DataFrame,
    key: Column,
    models: Mapping[str, Any],
    apply_fn: Callable[..., Iterable[list[np.ndarray]]],
    line: StructType,
    *extra_cols: Column,
) -> Column:
    """Build an array column with a ``line`` struct per item of ``apply_fn(rows, models[key], ...)``."""
    broadcast = PackageBroadcast(vectors.sparkSession, dict(models))
    struct_type = to_arrow_type(line)

    def split_batches(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[list[pa.Array]]:
        for columns in batches:
            for row_slice in vector_runs(
                columns[1], broadcast.size // _MODEL_BYTES_PER_CELL
            ):
                yield [column[row_slice] for column in columns]

    @arrow_udf(ArrayType(line))
    def apply_model(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        by_key = broadcast.load()
        for keys, features, *extra_arrays in split_batches(batches):
            chunks = [pa.nulls(1, pa.list_(struct_type))]
            result_indices = np.zeros(len(keys), np.intp)
            for name in by_key.keys() & keys.unique().to_pylist():
                indices = pc.indices_nonzero(pc.equal(keys, name)).to_numpy()
                rows = SparseRows.from_arrow(features.take(indices))
                extra_args = (
                    array.take(indices).to_numpy(zero_copy_only=False)
                    for array in extra_arrays
                )
                result_indices[indices] = sum(map(len, chunks)) + np.arange(
                    len(indices)
                )
                chunks.append(
                    to_struct_lists(
                        list(apply_fn(rows, by_key[name], *extra_args)), struct_type
                    )
                )
            yield pa.concat_arrays(chunks).take(result_indices)

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    return apply_model.asNondeterministic()(key, vector_fields(vectors), *extra_cols)


def to_struct_lists(
    results: list[list[np.ndarray]], struct_type: pa.StructType
) -> pa.ListArray:
    """Convert columnar results, each with one row per vector, to a list of structs per vector."""

    def to_arrow(values: np.ndarray, field: pa.Field) -> pa.Array:
        return pa.array(values if values.ndim == 1 else list(values), field.type)

    fields = list(struct_type)
    num_vectors = len(results[0][0])
    structs = [
        pa.StructArray.from_arrays(map(to_arrow, cols, fields), fields=fields)
        for cols in results
    ]
    vector_order = (
        np.arange(len(results) * num_vectors)
        .reshape(len(results), num_vectors)
        .T.ravel()
    )
    offsets = np.arange(num_vectors + 1, dtype=np.int32) * len(results)
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(structs).take(vector_order)
    )


def renumber_clusters(assignments: DataFrame, *by: str) -> DataFrame:
    """Renumber ``cluster`` from 0 in the order of each cluster's smallest entry, within ``by``.

    Identical clusterings then get identical IDs, regardless of which fit produced them.
    """
    with limit_arrow_batch_size(assignments.sparkSession):
        assignments = materialize(assignments)
    min_entries = assignments.groupBy(*by, "cluster").agg(F.min("entry").alias("first"))
    new_ids = min_entries.withColumn(
        "_new", row_number_per_group(by, "first", "cluster") - 1
    ).drop("first")
    renumbered = join_lookup(assignments, new_ids, [*by, "cluster"]).withColumn(
        "cluster", col("_new")
    )
    return renumbered.select(assignments.columns)
