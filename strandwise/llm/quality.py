"""Document quality classifier: a factorization machine (Rendle, 2010) over words and structure."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    broadcast,
    col,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from strandwise.execution import shuffle_partitions
from strandwise.llm.arrays import row_indices
from strandwise.llm.frames import (
    require_positive,
    stored,
    chunked_text_udf,
    text_or_empty,
)
from strandwise.llm.quality_features import NUM_FEATURES, SparseRows, document_features

SHARD_EXAMPLES = 2_500
MAX_SHARDS = 64
BATCH_EXAMPLES = 16
MIN_STEPS = 100
LEARNING_RATE = 0.1
DECAY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Factorization machine with a ``parameters`` row per feature: linear weight, then factors."""

    parameters: np.ndarray
    metadata_cols: tuple[str, ...] = ()

    def margins(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and its sum of parameters weighted by feature value.

        The pairwise terms <v_i, v_j> x_i x_j sum to (||sum v_i x_i||^2 - sum ||v_i x_i||^2) / 2,
        so the cost is linear rather than quadratic in the number of features.
        """
        weighted = (
            self.parameters.take(features.columns, axis=0) * features.values[:, None]
        )
        starts = features.offsets[:-1]
        factors = weighted[:, 1:]
        sums = np.add.reduceat(weighted, starts)
        sum_of_squares = np.add.reduceat(
            np.einsum("ij,ij->i", factors, factors), starts
        )
        return (
            sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2,
            sums,
        )

    def gradient(
        self, features: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and the summed log-loss gradient for their parameters."""
        margins, sums = self.margins(features)
        rows = row_indices(features.offsets)
        values = features.values[:, None]
        gradients = sums[rows] - self.parameters[features.columns] * values
        gradients[:, 0] = 1
        gradients *= values * (_logistic(margins) - labels)[rows, None]
        active_features, inverse = np.unique(features.columns, return_inverse=True)
        return active_features, np.column_stack(
            [np.bincount(inverse, column) for column in gradients.T]
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata_cols: Sequence[str] = (),
    max_examples: int = 20_000,
    rank: int = 8,
    epochs: int = 3,
    seed: int = 0,
) -> QualityModel:
    """Train a binary classifier on ``documents`` joined to ``labels`` on ``doc_id``.

    At most ``max_examples`` labelled ids are sampled by hash. Each epoch runs Adagrad on shards in
    parallel on the executors and averages their parameters. The result depends on the rows and the
    seed, not on partitioning. Numeric ``metadata_cols`` are bucketed by order of magnitude, and
    null is treated as its own category.

    Null ids and labels other than 0 or 1 are skipped. For duplicate ids, the labels are averaged
    and the maximum text is used. With no training examples, all scores are close to 0.5.
    """
    require_positive(max_examples=max_examples, rank=rank, epochs=epochs)
    label = col(label_col).cast("double")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    sampled_labels = valid_labels.groupBy("doc_id").agg(avg(label).alias("label"))
    sampled_labels = sampled_labels.withColumn("ticket", xxhash64("doc_id", lit(seed)))
    sampled_labels = sampled_labels.orderBy("ticket", "doc_id").limit(max_examples)
    inputs = struct(
        text_or_empty().alias("text"),
        _hash_metadata(documents, metadata_cols).alias("tags"),
    )
    examples = documents.select("doc_id", inputs.alias("seen")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = examples.groupBy("ticket", "label").agg(F.max("seen").alias("seen"))
    examples = stored(examples.select("ticket", "label", "seen.*"))

    parameters = (
        np.random.default_rng(seed)
        .normal(0, 0.01, (NUM_FEATURES, 1 + rank))
        .astype(np.float32)
    )
    parameters[:, 0] = 0
    model = QualityModel(parameters, tuple(metadata_cols))
    num_shards = min(math.ceil(examples.count() / SHARD_EXAMPLES), MAX_SHARDS)
    for _ in range(epochs if num_shards else 0):
        model = _train_averaged_epoch(model, examples, num_shards)
    return model


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add a column with the predicted probability of label 1, computed from each full text.

    No shuffle is needed, and the model's size depends only on its rank. Null text is scored as an
    empty string. Rows are scored independently, so duplicates and null ids are preserved. An
    existing ``output_col`` is overwritten, and empty input gives an empty result.
    """

    def predict_proba(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        return pa.array(
            _logistic(model.margins(document_features(texts, metadata_hashes))[0])
        )

    score_udf = chunked_text_udf(predict_proba, "double")
    metadata_hashes = _hash_metadata(documents, model.metadata_cols)
    return documents.withColumn(
        output_col, score_udf(text_or_empty(text_col), metadata_hashes)
    )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins.astype(np.float64) / 2)) / 2


def _hash_metadata(documents: DataFrame, column_names: Sequence[str]) -> Column:
    """Build an array of hashes: a constant for the intercept, then one per metadata value."""
    hashes = [xxhash64(lit(""))]
    for name in column_names:
        value = col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = floor(asinh(value))
        hashes.append(xxhash64(lit(name), value.cast("string")))
    return array(*hashes)


def _train_averaged_epoch(
    model: QualityModel, examples: DataFrame, num_shards: int
) -> QualityModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard_parameters = _descend(model, shard.sort_by("ticket").combine_chunks())
        return pa.table(
            {"shard": shard["shard"][:1], "parameters": [shard_parameters.tobytes()]}
        )

    sharded = examples.withColumn("shard", pmod("ticket", lit(num_shards)))
    sharded = sharded.repartition(
        min(shuffle_partitions(sharded.sparkSession), 4 * num_shards), "shard"
    )
    rows = (
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "shard long, parameters binary")
        .collect()
    )
    shard_parameters = [
        np.frombuffer(row.parameters, np.float32) for row in sorted(rows)
    ]
    return replace(
        model,
        parameters=np.mean(shard_parameters, axis=0).reshape(model.parameters.shape),
    )


def _descend(model: QualityModel, examples: pa.Table) -> np.ndarray:
    """Return the parameters after one Adagrad pass, or several passes if the shard is small."""
    batches = [
        (document_features(batch["text"], batch["tags"]), batch["label"].to_numpy())
        for batch in examples.to_batches(BATCH_EXAMPLES)
    ]
    model = replace(model, parameters=model.parameters.copy())
    squared_grad_sum = np.full(model.parameters.shape, 0.1)
    for features, labels in islice(cycle(batches), max(len(batches), MIN_STEPS)):
        active_features, gradient = model.gradient(features, labels)
        gradient += DECAY * model.parameters[active_features]
        squared_grad_sum[active_features] += gradient**2
        model.parameters[active_features] -= (
            LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[active_features])
        )
    return model.parameters
