"""Random forest tests: node-by-node checks on a dense matrix and multi-partition training."""

import re
import tracemalloc
import weakref
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from tests.matrices import matrix_to_features, column, generate_baskets
from tilltrip.models import (
    RandomForest,
    TripClassifier,
    forest,
    forest_levels,
    forest_model,
    training,
)
from tilltrip.models.blocks import INTERCEPT_FEATURE, SparseBlock, encode_run_keys
from tilltrip.operators.features import VisitFeatures


def probabilities(learner, features):
    return column(
        TripClassifier.fit(learner, features).predict(features), "probabilities"
    )


@pytest.mark.parametrize("max_depth", [2, 30])
def test_trees_choose_best_threshold_and_split_until_stopping_criteria(
    spark, monkeypatch, max_depth
):
    def init_without_bootstrap(examples, _candidates, tree_seeds):
        trees, rows = np.indices((len(tree_seeds), examples.block.size)).reshape(2, -1)
        return np.array([trees, rows, examples.weights[rows]], np.int32)

    monkeypatch.setattr(forest_levels, "plant", init_without_bootstrap)
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.integers(0, 4, (60, 8)), 2, axis=0)
    labels = rng.integers(0, 3, 120)
    features = matrix_to_features(spark, matrix, labels)
    model = TripClassifier.fit(RandomForest(20, max_depth), features).model
    nodes = model.nodes
    gains = np.zeros((20, 8))
    votes = np.zeros((120, 3))

    def impurity(mask):
        class_counts = np.bincount(labels[mask])
        return class_counts.sum() - (class_counts**2).sum() / max(class_counts.sum(), 1)

    def check_node(tree, node, mask, depth):
        assert mask.any() and depth <= max_depth
        child = nodes.children[node]
        feature = nodes.features[node]
        if child == node:
            unsplittable = (
                len(set(labels[mask])) == 1 or len(np.unique(matrix[mask], axis=0)) == 1
            )
            assert unsplittable or depth == max_depth
            votes[mask] += np.bincount(labels[mask], minlength=3) / mask.sum() / 20
        elif feature == INTERCEPT_FEATURE:
            check_node(tree, child, mask, depth)
        else:
            values = matrix[:, feature]
            right = values >= nodes.thresholds[node]
            split_impurity = impurity(mask & right) + impurity(mask & ~right)
            splits = (values > threshold for threshold in range(3))
            impurities = (
                impurity(mask & split) + impurity(mask & ~split) for split in splits
            )
            assert split_impurity == pytest.approx(min(impurities))
            gains[tree, feature] += impurity(mask) - split_impurity
            check_node(tree, child, mask & ~right, depth + 1)
            check_node(tree, child + 1, mask & right, depth + 1)

    for tree in range(20):
        check_node(tree, tree, np.ones(120, bool), 0)
    assert model.gains == pytest.approx(gains, abs=1e-9)
    assert column(model.score(features.rows), "scores") == pytest.approx(
        votes, abs=1e-6
    )


def test_trees_are_independent_and_invariant_to_task_and_block_size(spark, monkeypatch):
    matrix, labels = generate_baskets(9000)
    matrix[::3], labels[::3] = matrix[0], labels[0]
    features = matrix_to_features(spark, matrix, [*labels[:8000], *[None] * 1000])
    learner = RandomForest(trees=24, max_depth=12)
    expected = probabilities(learner, features)

    monkeypatch.setattr(training, "MAX_TASK_ROWS", 700)
    monkeypatch.setattr(training, "BLOCK_ROWS", 250)
    monkeypatch.setattr(forest_model, "_SCORING_CELLS", 5_000)
    classifier = TripClassifier.fit(learner, features)
    actual = column(classifier.predict(features), "probabilities")

    assert (actual == expected).all() and (actual[::3] == actual[0]).all()
    assert actual.sum(axis=1) == pytest.approx(1)
    assert (actual.argmax(axis=1) == labels)[8000:].mean() > 0.9
    assert len(np.unique(classifier.model.gains, axis=0)) == 24
    assert len(np.unique(classifier.model.nodes.features[:24])) > 4


def test_bootstrap_preserves_class_proportions_and_respects_max_visits(spark):
    matrix, _ = generate_baskets(3000)
    matrix[:2000] = 0
    features = matrix_to_features(spark, matrix, [1] * 2700 + [2] * 300)
    root_only = RandomForest(trees=8, max_depth=0)
    assert probabilities(root_only, features)[:, 0] == pytest.approx(0.9, abs=0.01)
    assert set(probabilities(replace(root_only, max_visits=1), features).ravel()) == {
        0,
        1,
    }


def test_forest_depends_on_seed_but_not_on_partitioning_or_later_trees(spark):
    features = matrix_to_features(spark, *generate_baskets(300))
    learner = RandomForest(trees=5)
    expected = probabilities(learner, features)
    repartitioned = VisitFeatures(features.rows.repartition(5), features.space)
    larger_model = TripClassifier.fit(replace(learner, trees=9), repartitioned).model
    assert (
        column(larger_model.first(5).score(features.rows), "scores") == expected
    ).all()
    assert (probabilities(replace(learner, seed=1), features) != expected).any()


@pytest.fixture
def held_trees(monkeypatch):
    """Record the number of trees in memory each time a batch is trained or loaded."""
    live_models = weakref.WeakValueDictionary()
    counts = []
    original_init = forest_model.ForestModel.__init__

    def tracking_init(model, nodes, gains, class_count):
        original_init(model, nodes, gains, class_count)
        live_models.setdefault(id(nodes), model)
        counts.append(sum(batch.trees for batch in live_models.values()))

    monkeypatch.setattr(forest_model.ForestModel, "__init__", tracking_init)
    return counts


def test_descend_routes_rows_by_feature_value_without_per_tree_expansion():
    rng, num_trees = np.random.default_rng(0), 20
    matrix = rng.integers(0, 4, (500, 200)) * (
        rng.random((500, 200)) < rng.random((500, 1))
    )
    matrix[[0, -1]] = 0
    entries = ([row.nonzero()[0] for row in matrix], [row[row > 0] for row in matrix])
    block = SparseBlock.of(*map(pa.array, entries))
    candidates = encode_run_keys(block.features, block.values)
    nodes, rows = np.indices((num_trees, 500)).reshape(2, -1)
    state = np.array([nodes, rows, rows % 3 + 1], np.int32)
    examples = training.ExampleBlock(
        block, np.zeros(500, int), np.ones(500, int), state
    )
    splits = rng.integers(1, len(candidates), num_trees)

    tracemalloc.start()
    next_state = forest_levels.descend(examples, candidates, splits)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    goes_right = (
        matrix[rows, block.features[splits][nodes]] >= block.values[splits][nodes]
    )
    assert (next_state == [2 * nodes + goes_right, *state[1:]]).all()
    assert peak_bytes < 8 * num_trees * len(block.rows)


@pytest.mark.parametrize("key", [9, 2**62])
def test_sum_by_key_handles_small_and_large_keys(key):
    sums = forest_levels._sum_by_key(
        np.array([key, 0, key]), np.array([2**30, 1, 5], np.int32)
    )
    assert [part.tolist() for part in sums] == [[0, key], [1, 2**30 + 5]]


@pytest.mark.parametrize(
    "options", [{"trees": 0}, {"max_visits": 0}, {"seed": -1}, {"max_depth": -1}]
)
def test_rejects_invalid_hyperparameters(options):
    with pytest.raises(ValueError, match="A forest needs"):
        RandomForest(**options)
