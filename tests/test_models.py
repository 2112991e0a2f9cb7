"""Tests for fitting, evaluating and storing tree ensembles."""

import csv
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.brute_force import Walker
from tillcast.errors import CorruptModelError
from tillcast.models.ensemble import NODE_TYPES, TreeEnsemble
from tillcast.models.registry import Registry
from tillcast.models.scoring import build_registry_scorer
from tillcast.models.settings import PRODUCTION_PARAMS
from tillcast.models.tracking import RunTracker
from tillcast.plans.experiments import saved_model_importance
from tillcast.sources.outputs import Output
from tillcast.sources.tables import create_small_df

FEATURES = ["a", "b", "noise"]


def generate_training_data(n_rows, seed=0):
    """Return a random feature matrix and labels that depend only on its first two columns."""
    matrix = np.random.default_rng(seed).integers(0, 20, (n_rows, 3)).astype(float)
    return matrix, 10 * matrix[:, 0] + 50 * (matrix[:, 1] > 12)


def create_training_df(spark, matrix, labels):
    rows = np.column_stack([matrix, labels]).tolist()
    return create_small_df(
        spark, rows, "a double, b double, noise double, sales_amount double"
    )


@pytest.mark.parametrize(("n_trees", "depth"), [(0, 0), (3, 0), (300, 3), (40, 9)])
def test_ensemble_matches_reference_predictor(n_trees, depth):
    rng = random.Random(depth)
    features = list(made_up.THRESHOLDS)
    nodes = [
        {"tree_no": tree, **node}
        for tree in range(n_trees)
        for node in made_up.generate_tree(rng, features, depth)
    ]
    rng.shuffle(nodes)
    ensemble = TreeEnsemble(
        features, 5.0, {name: [node[name] for node in nodes] for name in NODE_TYPES}
    )
    choices = {
        name: [*values, values[0] + 0.25, None, -np.inf, np.inf]
        for name, values in made_up.THRESHOLDS.items()
    }
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(600)
    ]
    reference = Walker(5.0, nodes)
    matrix = np.array([list(row.values()) for row in rows], float)
    assert ensemble.predict(matrix).tolist() == list(map(reference.predict, rows))


def test_nodes_below_a_leaf_are_unreachable():
    nodes = [
        (0, 1, None, 7.0, False, 0.0),
        (0, 2, "a", 0.5, False, 1.0),
        (0, 3, None, 100.0, False, 0.0),
    ]
    nodes += [(0, 4, None, 200.0, False, 0.0), (0, 5, None, 300.0, False, 0.0)]
    ensemble = TreeEnsemble(
        ["a"], 1.0, dict(zip(NODE_TYPES, zip(*nodes, strict=True), strict=True))
    )
    assert ensemble.predict(np.array([[0.0], [1.0], [np.nan]])).tolist() == [8, 8, 8]


@pytest.mark.parametrize(
    ("damage", "reason"),
    [
        (lambda nodes_df: nodes_df.limit(0), "0 of its 9 trees"),
        (lambda nodes_df: nodes_df.filter("tree_no <> 4"), "8 of its 9 trees"),
        (lambda nodes_df: nodes_df.filter("node_no <> 3"), "lacks a child"),
        (lambda nodes_df: nodes_df.union(nodes_df), "listed twice"),
        (
            lambda nodes_df: nodes_df.withColumn("feature", F.upper("feature")),
            "does not list",
        ),
    ],
)
def test_corrupt_model_is_rejected(spark, awkward_dir, damage, reason):
    registry = Registry.read(spark, awkward_dir)
    with pytest.raises(CorruptModelError, match=reason):
        registry._replace(nodes=damage(registry.nodes)).load_newest()


def test_large_registry_loads_only_referenced_models(strained, awkward_dir):
    registry = Registry.read(strained, awkward_dir)
    assert sorted(
        model.model_id for group in registry.load_in_groups() for model in group
    ) == [0, 2, 3, 7]
    extra_ids = F.explode(F.sequence(F.lit(100), F.lit(20_000).cast("bigint")))
    models_without_trees_df = registry.catalog.filter("model_id = 7").withColumn(
        "model_id", extra_ids
    )
    df = create_small_df(strained, [(7,), (None,)], "model_id bigint")
    large_registry = registry._replace(
        catalog=registry.catalog.union(models_without_trees_df)
    )
    predictions = dict(df.transform(build_registry_scorer(large_registry)).collect())
    assert predictions[None] is None and 800 <= predictions[7] <= 1200


def test_importances_are_written_as_one_ranked_csv_per_model(
    spark, sample_dir, tmp_path
):
    rows = saved_model_importance(spark, sample_dir, tmp_path).orderBy("rank").collect()
    for model_id in {row.model_id for row in rows}:
        (file,) = Path(
            Output(spark, tmp_path).latest(),
            "feature_importance",
            f"model_id={model_id}",
        ).glob("*.csv")
        written = [
            (int(line["feature"]), float(line["importance"]))
            for line in csv.DictReader(file.open())
        ]
        assert written == [
            (row.feature_position, row.importance)
            for row in rows
            if row.model_id == model_id
        ]


def test_interrupted_run_is_marked_failed(spark, tmp_path):
    tracker = RunTracker(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), tracker.run(PRODUCTION_PARAMS) as run:
        run.log("RMSE", 1.0)
        raise KeyboardInterrupt
    with tracker.run(PRODUCTION_PARAMS, product=7) as finished_run:
        finished_run.log("RMSE", 2.0)
        finished_run.log("R2", None)
        assert [row.status for row in tracker.runs().collect()] == ["FAILED"]
    metrics_df = tracker.finished_runs().select("run_id", "product_id", "rmse", "r2")
    assert metrics_df.collect() == [(finished_run.run_id, 7, 2.0, None)]
