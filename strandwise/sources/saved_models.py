"""Serialize models as tables with one row per centre, tree node, mixture component or direction.

Loaders yield models in batches that fit the broadcast budget, keyed by feature set and model id.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from strandwise.errors import SchemaError, require_one_of
from strandwise.execution import collect_in_batches
from strandwise.functions.settings import DISTANCES
from strandwise.functions.sparse import CELL_BYTES, SparseRows
from strandwise.functions.vectors import vector_fields, vector_width
from strandwise.models import UNNUMBERED, CentreModel, Mixture, Projection, SplitTree

type ModelsBySet[M] = Mapping[str, Mapping[int, M]]


def load_centres(
    models_df: DataFrame, assume_dense: bool = False
) -> Iterator[ModelsBySet[CentreModel]]:
    """Load k-means models from ``model_id``, ``in_file``, ``distance``, ``cluster`` and ``centre``.

    With ``assume_dense``, batches are sized to allow the centres to become dense during a refit.
    """

    def build_model(rows: pa.Table) -> CentreModel:
        _require_sequential_clusters(rows)
        return CentreModel(
            *_get_distance_and_width(rows), SparseRows.from_arrow(rows["centre"])
        )

    num_values = col("width") if assume_dense else size("centre.values")
    return _load_models(_with_width(models_df), "cluster", num_values, build_model)


def load_trees(models_df: DataFrame) -> Iterator[ModelsBySet[SplitTree]]:
    """Load bisecting k-means models. The root is ``node`` 1; node i has children 2i and 2i + 1.

    A node without children is a leaf, even if its ``cluster`` is null.
    """

    def build_model(rows: pa.Table) -> SplitTree:
        paths = tuple(format(node, "b")[1:] for node in rows["node"].to_pylist())
        cluster_by_path = dict(
            zip(paths, rows["cluster"].fill_null(UNNUMBERED).to_pylist(), strict=True)
        )
        leaves = {
            path: cluster
            for path, cluster in cluster_by_path.items()
            if path + "0" not in cluster_by_path
        }
        children = {
            path + branch for path in paths if path not in leaves for branch in "01"
        }
        if children | {""} != set(paths):
            raise SchemaError(
                f"the nodes of model {rows['model_id'][0]} don't form a whole tree"
            )
        centres = SparseRows.from_arrow(rows["centre"])
        return SplitTree(*_get_distance_and_width(rows), paths, leaves, centres)

    return _load_models(
        _with_width(models_df), "node", size("centre.values"), build_model
    )


def load_mixtures(models_df: DataFrame) -> Iterator[ModelsBySet[Mixture]]:
    """Load mixture models from ``cluster``, ``weight``, ``mean`` and row-major ``covariance``."""

    def build_model(rows: pa.Table) -> Mixture:
        _require_sequential_clusters(rows)
        means = _to_matrix(rows["mean"])
        k, width = means.shape
        covariances = _to_matrix(rows["covariance"]).reshape(k, width, width)
        return Mixture(rows["weight"].to_numpy(), means, covariances)

    return _load_models(
        models_df, "cluster", size("covariance") + size("mean"), build_model
    )


def load_projections(models_df: DataFrame) -> Iterator[ModelsBySet[Projection]]:
    """Load projections from ``component``, ``variance`` and ``values``.

    Component -1 holds the mean.
    """

    def build_model(rows: pa.Table) -> Projection:
        matrix = _to_matrix(rows["values"])
        return Projection(
            matrix[0], matrix[1:].T.copy(), rows["variance"].to_numpy()[1:]
        )

    return _load_models(models_df, "component", size("values"), build_model)


def models_table(spark: SparkSession, models: ModelsBySet) -> DataFrame:
    """Serialize models of one type to their loader's schema. A round trip preserves predictions."""
    tables = []
    for in_file, models_by_id in models.items():
        for model_id, model in models_by_id.items():
            rows = pa.table(_model_to_columns(model))
            rows = rows.add_column(0, "in_file", pa.repeat(in_file, len(rows)))
            tables.append(
                rows.add_column(0, "model_id", pa.repeat(model_id, len(rows)))
            )
    return spark.createDataFrame(pa.concat_tables(tables))


def _model_to_columns(model: CentreModel | SplitTree | Mixture | Projection) -> dict:
    match model:
        case CentreModel():
            return {
                "distance": [model.distance] * model.k,
                "cluster": np.arange(model.k, dtype=np.int32),
                "centre": model.centres.to_arrow(model.width),
            }
        case SplitTree():
            return {
                "distance": [model.distance] * len(model.paths),
                "node": pa.array(
                    [int("1" + path, 2) for path in model.paths], pa.int64()
                ),
                "cluster": pa.array(map(model.clusters.get, model.paths), pa.int32()),
                "centre": model.centres.to_arrow(model.width),
            }
        case Mixture():
            return {
                "cluster": np.arange(model.k, dtype=np.int32),
                "weight": model.weights,
                "mean": list(model.means),
                "covariance": list(model.covariances.reshape(model.k, -1)),
            }
        case Projection():
            return {
                "component": np.arange(-1, len(model.variances), dtype=np.int32),
                "variance": [None, *model.variances],
                "values": [model.mean, *np.ascontiguousarray(model.directions.T)],
            }


def _load_models[M](
    models_df: DataFrame,
    sort_col: str,
    num_values: Column,
    build_model: Callable[[pa.Table], M],
) -> Iterator[ModelsBySet[M]]:
    for batch in collect_in_batches(
        models_df, ["model_id"], num_values.cast("bigint") * CELL_BYTES
    ):
        batch = batch.sort_by([("model_id", "ascending"), (sort_col, "ascending")])
        model_slices = np.unique(
            batch["model_id"].to_numpy(), return_index=True, return_counts=True
        )
        models = defaultdict(dict)
        for model_id, offset, count in zip(*model_slices, strict=True):
            rows = batch.slice(offset, count)
            models[rows["in_file"][0].as_py()][int(model_id)] = build_model(rows)
        yield dict(models)


def _with_width(models_df: DataFrame) -> DataFrame:
    centre = vector_fields(models_df, "centre")
    return models_df.withColumns({"centre": centre, "width": vector_width(centre)})


def _get_distance_and_width(rows: pa.Table) -> tuple[str, int]:
    distance = rows["distance"][0].as_py()
    require_one_of("distance", distance, DISTANCES)
    return distance, rows["width"][0].as_py()


def _require_sequential_clusters(rows: pa.Table) -> None:
    if rows["cluster"].to_pylist() != list(range(len(rows))):
        raise SchemaError(
            f"the clusters of model {rows['model_id'][0]} are not numbered from 0"
        )


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)
