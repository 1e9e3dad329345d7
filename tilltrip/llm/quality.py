"""A quality classifier: a factorisation machine (Rendle, 2010) with a logistic output.

Each feature has a weight and a vector of latent factors, and the interaction of two features is the
dot product of their factors. The sum over all pairs is half the difference between the squared sum
and the sum of squares, so scoring is linear in the number of features in a text.

Training uses iterative parameter mixing: in each round, one task per shard runs full epochs of
AdaGrad starting from the current model, and the results are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.llm.batches import (
    to_list_array,
    segment_sums,
    split_batches,
    iter_text_slices,
)
from tilltrip.llm.quality_features import NUM_STATISTIC_COLUMNS, SparseRows, featurize
from tilltrip.llm.weak_supervision import sigmoid
from tilltrip.operators.sampling import sample_keys
from tilltrip.session import broadcast_if_small, materialize
from tilltrip.tasks import matrix_to_list_array

_EXAMPLES_SCHEMA = "draw long, label double, columns array<int>, values array<float>"


def margins(
    parameters: np.ndarray, features: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log-odds and the value-weighted sum of its features' latent factors.

    ``parameters`` has one row per feature, with the weight in the first column. The weight in the
    last row is the bias.
    """
    terms = parameters.take(features.columns, axis=0) * features.values[:, None]
    sums = segment_sums(terms, features.lengths)
    sum_of_squares = segment_sums(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), features.lengths
    )
    interactions = ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2
    return parameters[-1, 0] + sums[:, 0] + interactions, sums[:, 1:]


def loss_gradient(
    parameters: np.ndarray, features: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse gradient of the mean log loss as (parameter row indices, gradient rows)."""
    log_odds, factor_sums = margins(parameters, features)
    errors = (sigmoid(log_odds) - labels) / len(labels)
    weight_gradients = np.repeat(errors, features.lengths) * features.values
    scaled_factors = parameters[features.columns, 1:] * features.values[:, None]
    other_factor_sums = (
        np.repeat(factor_sums, features.lengths, axis=0) - scaled_factors
    )

    active_indices, inverse = np.unique(features.columns, return_inverse=True)
    terms = (weight_gradients, *(weight_gradients * other_factor_sums.T))
    gradient = np.column_stack(
        [np.bincount(inverse, term, len(active_indices) + 1) for term in terms]
    )
    gradient[-1, 0] = errors.sum()
    return np.append(active_indices, len(parameters) - 1), gradient


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: fixed-size parameters and the metadata expressions used as features."""

    parameters: Broadcast
    metadata: Sequence[Column]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters to a new Parquet directory at ``path``, one row per feature."""
        parameters = self.parameters.value
        columns = {
            "feature": np.arange(len(parameters)),
            "parameters": matrix_to_list_array(parameters),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: Sequence[Column]
    ) -> QualityModel:
        """Load a saved model. ``metadata`` must match the expressions used for training."""
        table = spark.read.parquet(path).toArrow().sort_by("feature")
        parameters = (
            pc.list_flatten(table["parameters"]).to_numpy().reshape(len(table), -1)
        )
        return cls(spark.sparkContext.broadcast(parameters), metadata)

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for each text. Null is treated as an empty string.

        Long texts are not truncated, so time and memory grow linearly with text length.
        """
        broadcast_params = self.parameters

        @F.arrow_udf("double")
        def score_quality(texts: pa.Array, tags: pa.Array) -> pa.Array:
            num_features = len(broadcast_params.value) - 1
            feature_batches = (
                featurize(texts[rows], tags[rows], num_features)
                for rows in iter_text_slices(texts)
            )
            log_odds = np.concatenate(
                [
                    margins(broadcast_params.value, features)[0]
                    for features in feature_batches
                ]
            )
            return pa.array(sigmoid(log_odds.astype(float)))

        return score_quality(text, _metadata_tags(self.metadata))


@dataclass(frozen=True)
class FactorizationMachine:
    """Estimator that holds the hyperparameters and fits a ``QualityModel``.

    It trains on at most ``max_examples`` labelled documents, sampled by a seeded hash of their IDs,
    and uses all of them in every round. They are partitioned into ``shards`` shards, or more if the
    shard size would exceed ``shard_examples``. Small shards run extra epochs to reach
    ``min_steps``. ``penalty`` is the L2 regularisation strength for the word and metadata
    features, which are numerous and sparse.
    """

    rank: int = 4
    width: int = 1 << 16
    max_examples: int = 50_000
    shards: int = 8
    shard_examples: int = 20_000
    rounds: int = 5
    min_steps: int = 40
    batch_rows: int = 32
    learning_rate: float = 0.3
    penalty: float = 0.02
    seed: int = 0

    def fit(
        self, documents: DataFrame, labels: DataFrame, metadata: Sequence[Column] = ()
    ) -> QualityModel:
        """Train on the ``text`` of the documents whose ``doc_id`` has a ``label`` of 0 or 1.

        ``metadata`` are categorical expressions on the documents; null is its own category. Null
        IDs and labels are ignored, multiple labels for an ID are averaged, and documents are
        deduplicated by ID. With no training examples, such as for empty input, every score is 0.5.
        """
        examples = materialize(self._examples(documents, labels, metadata))
        # state[0] holds the parameters and state[1] holds AdaGrad's sum of squared gradients.
        state = np.zeros((2, self.width + 1, self.rank + 1), np.float32)
        if num_shards := examples.agg(F.max("shard") + 1).first()[0]:
            rng = np.random.default_rng(self.seed)
            state[0, :-1, 1:] = rng.normal(0, 0.02, (self.width, self.rank))
            for round_index in range(self.rounds):
                state = self._round(examples, num_shards, state, round_index)
        return QualityModel(
            documents.sparkSession.sparkContext.broadcast(state[0]), metadata
        )

    def _examples(
        self, documents: DataFrame, labels: DataFrame, metadata: Sequence[Column]
    ) -> DataFrame:
        valid_labels = labels.select("doc_id", "label").dropna()
        id_hash = F.xxhash64(F.lit(self.seed), "doc_id").alias("draw")
        mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
        sampled_labels = sample_keys(
            materialize(mean_labels), "doc_id", self.max_examples, self.seed
        )
        num_shards = max(
            self.shards, math.ceil(sampled_labels.count() / self.shard_examples)
        )
        texts = documents.select(
            "doc_id", "text", _metadata_tags(metadata).alias("tags")
        )

        def featurize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                features = featurize(batch["text"], batch["tags"], self.width)
                yield (
                    batch.select(["draw", "label"])
                    .append_column(
                        "columns", to_list_array(features.columns, features.lengths)
                    )
                    .append_column(
                        "values", to_list_array(features.values, features.lengths)
                    )
                )

        return (
            texts.join(broadcast_if_small(sampled_labels), "doc_id")
            .select(id_hash, "label", "text", "tags")
            .mapInArrow(featurize_batches, _EXAMPLES_SCHEMA)
            .groupBy("draw")
            .agg(F.max(F.struct("label", "columns", "values")).alias("example"))
            .select(
                "draw",
                "example.*",
                F.pmod(F.hash("draw"), F.lit(num_shards)).alias("shard"),
            )
        )

    def _round(
        self, examples: DataFrame, num_shards: int, state: np.ndarray, round_index: int
    ) -> np.ndarray:
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

        def train_shard(shard: pa.Table) -> pa.Table:
            updated_state = self._descend(
                broadcast_state.value.copy(), round_index, shard.sort_by("draw")
            )
            return pa.table(
                {"shard": shard["shard"][:1], "state": [updated_state.tobytes()]}
            )

        grouped = examples.repartitionById(num_shards, "shard").groupBy("shard")
        results = grouped.applyInArrow(train_shard, "shard int, state binary")
        states = [
            np.frombuffer(state_bytes, np.float32)
            for _, state_bytes in sorted(results.collect())
        ]
        broadcast_state.destroy()
        return np.mean(states, axis=0).reshape(state.shape)

    def _descend(
        self, state: np.ndarray, round_index: int, shard: pa.Table
    ) -> np.ndarray:
        """Run one round of mini-batch AdaGrad on a shard, with a seeded shuffle for each epoch."""
        labels = shard["label"].to_numpy()
        features = SparseRows(
            pc.list_value_length(shard["columns"]).to_numpy(),
            pc.list_flatten(shard["columns"]).to_numpy(),
            pc.list_flatten(shard["values"]).to_numpy(),
        )
        parameters, squared_gradients = state
        rng = np.random.default_rng([self.seed, round_index])
        steps_per_epoch = math.ceil(len(labels) / self.batch_rows)
        epochs = (
            rng.permutation(len(labels))
            for _ in range(math.ceil(self.min_steps / steps_per_epoch))
        )
        for batch in (
            batch
            for epoch in epochs
            for batch in np.array_split(epoch, steps_per_epoch)
        ):
            indices, gradient = loss_gradient(
                parameters, features.take(batch), labels[batch]
            )
            is_hashed = (indices >= NUM_STATISTIC_COLUMNS) & (indices < self.width)
            gradient += self.penalty * is_hashed[:, None] * parameters[indices]
            squared_gradients[indices] += gradient**2
            parameters[indices] -= (
                self.learning_rate
                * gradient
                / np.sqrt(squared_gradients[indices] + 1e-3)
            )
        return state


def _metadata_tags(metadata: Sequence[Column]) -> Column:
    """Encode metadata values as string tags. Each contains a space, so it cannot equal a word."""
    tags = (
        F.concat_ws("", F.lit(f"{i} "), column.cast("string"))
        for i, column in enumerate(metadata)
    )
    return F.array(*tags).cast("array<string>")
