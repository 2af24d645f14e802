"""Tests for isolation forest training and scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from metricwatch.operators import forest, trees
from metricwatch.operators.forest import Forests, ForestSettings, fit_forests
from metricwatch.sources.tables import SCALER_TYPE
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    assert_valid_tree,
    column,
    make_df,
    physical_plan,
    collect_records,
)

FEATURES = ("a", "b", "c")
ROW_SCHEMA = "row_id bigint, model_id bigint, a double, b double, c double"
IDENTITY_SCALER = [{"feature": name, "center": 0.0, "scale": 1.0} for name in FEATURES]
SMALL_FOREST_SETTINGS = ForestSettings(n_estimators=8)

numbers = st.one_of(
    st.sampled_from([0.0, 1.0, math.nextafter(1, 2)]), st.floats(-1e300, 1e300)
)
sample_strategy = arrays(
    float, st.tuples(st.integers(2, 80), st.just(len(FEATURES))), elements=numbers
)


def build_tree_nodes(sample, seed=0, feature_fraction=1.0) -> list[dict]:
    nodes = trees.grow_tree(sample, feature_fraction, np.random.default_rng(seed))
    return [dict(zip(trees.NODE_COLUMNS, node)) | {"tree_no": seed} for node in nodes]


def reference_score(nodes_by_tree: list[list[dict]], row, sample_size) -> float:
    total_path_length = 0.0
    for nodes in nodes_by_tree:
        node = nodes[0]
        while node["feature_no"] != trees.LEAF:
            node = nodes[
                node[
                    (
                        "left_no"
                        if row[node["feature_no"]] <= node["split"]
                        else "right_no"
                    )
                ]
            ]
        total_path_length += node["depth"] + trees.average_path_length(
            np.array(node["n_rows"])
        )
    return 2 ** (
        -total_path_length
        / len(nodes_by_tree)
        / trees.average_path_length(np.array(sample_size))
    )


def build_packed_forest(nodes_by_tree: list[list[dict]], sample_size):
    return trees.pack_forest(
        pa.Table.from_pylist(sum(nodes_by_tree, [])[::-1]),
        IDENTITY_SCALER,
        sample_size,
        FEATURES,
    )


def make_noise_df(spark, n_rows, model_id_expr="1L"):
    feature_exprs = [f"hash(id, '{name}') / 2e9 AS {name}" for name in FEATURES]
    return spark.range(n_rows).selectExpr(
        "id AS row_id", f"{model_id_expr} AS model_id", *feature_exprs
    )


def test_average_path_length():
    assert trees.average_path_length(np.array([1, 2, 256])) == pytest.approx(
        [0, 1, 10.24477]
    )


@settings(deadline=None, database=None)
@given(sample_strategy, st.integers(0, 99))
def test_any_sample_builds_valid_tree_matching_reference_scores(sample, seed):
    nodes = build_tree_nodes(sample, seed)
    assert_valid_tree(nodes, len(sample))
    boundary_rows = np.array([[node["split"]] * len(FEATURES) for node in nodes])
    rows = np.vstack([sample, boundary_rows])
    expected = [reference_score([nodes], row, len(sample)) for row in rows]
    assert trees.score_matrix(
        build_packed_forest([nodes], len(sample)), rows
    ) == pytest.approx(expected, rel=1e-12)


def test_large_trees_match_reference_and_score_rows_independently():
    rng = np.random.default_rng(1)
    nodes_by_tree = [
        build_tree_nodes(rng.random((4096, 3)), seed) for seed in range(12)
    ]
    model = build_packed_forest(nodes_by_tree, 4096)
    rows = rng.random((900, 3))
    scores = trees.score_matrix(model, rows)
    assert len(model["blocks"]) > 1
    assert scores[::9] == pytest.approx(
        [reference_score(nodes_by_tree, row, 4096) for row in rows[::9]], rel=1e-12
    )
    assert [trees.score_matrix(model, rows[[n]])[0] for n in (0, 500, 899)] == scores[
        [0, 500, 899]
    ].tolist()


def test_each_tree_uses_a_random_feature_subset():
    sample = np.random.default_rng(2).random((256, 10))
    subsets = [
        frozenset(node["feature_no"] for node in build_tree_nodes(sample, seed, 0.3))
        - {trees.LEAF}
        for seed in range(5)
    ]
    assert {len(features) for features in subsets} == {3}
    assert len(set(subsets)) > 1


def test_trees_sample_rows_uniformly_and_independently(spark):
    model_metadata_df = spark.createDataFrame(
        [(1, IDENTITY_SCALER, 4160)],
        f"model_id long, scaler {SCALER_TYPE}, n_fitted long",
    )
    training_df = make_noise_df(spark, 4160).withColumn(
        "a", F.col("row_id").cast("double")
    )
    candidates = collect_records(
        forest.sample_tree_candidates(
            training_df, model_metadata_df, FEATURES, ForestSettings(n_estimators=60)
        )
    )
    rows_per_tree = Counter(row["tree_no"] for row in candidates)
    trees_per_row = np.bincount([int(row["a"]) for row in candidates], minlength=4160)
    assert len(rows_per_tree) == 60 and all(
        330 < size < 500 for size in rows_per_tree.values()
    )
    assert (trees_per_row.mean(), trees_per_row.var()) == pytest.approx(
        (60 * 0.1, 60 * 0.1 * 0.9), rel=0.1
    )


def test_forest_depends_only_on_its_seed_and_training_rows(spark):
    single_model_nodes_df = fit_forests(
        make_noise_df(spark, 1000), FEATURES, SMALL_FOREST_SETTINGS
    ).nodes
    multi_model_df = make_noise_df(
        spark, 1041, "CASE WHEN id < 1000 THEN 1L WHEN id < 1040 THEN 2 ELSE 3 END"
    ).orderBy("b")
    multi_model_nodes_df = fit_forests(
        multi_model_df, FEATURES, ForestSettings(n_estimators=12)
    ).nodes
    assert_same_rows(
        multi_model_nodes_df.filter("model_id = 1 AND tree_no < 8"),
        single_model_nodes_df,
    )
    roots = {
        (root["model_id"], root["n_rows"])
        for root in collect_records(multi_model_nodes_df.filter("node_no = 0"))
    }
    assert roots == {(1, 256), (2, 40)}
    reseeded_nodes_df = fit_forests(
        make_noise_df(spark, 1000), FEATURES, ForestSettings(n_estimators=8, seed=1)
    ).nodes
    assert set(column(reseeded_nodes_df, "split")) & set(
        column(single_model_nodes_df, "split")
    ) == {0.0}


def test_injected_outlier_has_highest_score(spark):
    inliers = np.random.default_rng(4).normal(size=(600, 3)).tolist()
    df = make_df(
        spark,
        [(row_id, 1, *values) for row_id, values in enumerate([[50.0] * 3, *inliers])],
        ROW_SCHEMA,
    )
    assert (
        column(fit_forests(df, FEATURES).score(df), "row_id", "anomaly_score")[-1] == 0
    )


def test_sharded_scoring_matches_broadcast_scoring(spark, monkeypatch):
    models = fit_forests(
        make_noise_df(spark, 600, "id % 2"), FEATURES, SMALL_FOREST_SETTINGS
    )
    edge_case_rows = [
        (-1, 0, 50.0, 50.0, 50.0),
        (-2, 1, NAN, 0.0, 0.0),
        (-3, 1, 0.0, INF, None),
        (-4, 9, 0.0, 0.0, 0.0),
    ]
    df = make_noise_df(spark, 600, "id % 2").union(
        make_df(spark, edge_case_rows, ROW_SCHEMA)
    )
    broadcast_scores_df = models.score(df)
    assert column(
        broadcast_scores_df.filter("anomaly_score IS NULL"), "row_id", "row_id"
    ) == [-4, -3, -2]

    monkeypatch.setattr(forest, "BROADCAST_NODE_LIMIT", 10)
    monkeypatch.setattr(forest, "ROWS_PER_SHARD", 100)
    sharded_scores_df = Forests(models.heads, models.nodes, FEATURES).score(df)
    assert "FlatMapCoGroupsInArrow" in physical_plan(sharded_scores_df)
    assert_same_rows(sharded_scores_df, broadcast_scores_df)


@pytest.mark.parametrize(
    "wrong",
    [{"n_estimators": 0}, {"contamination": 0.6}, {"max_features": 0}, {"seed": -1}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        ForestSettings(**wrong)
