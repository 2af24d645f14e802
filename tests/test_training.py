"""Tests for splitting, scaling and training, based on invariants and holdout performance."""

import math
from collections import Counter
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricwatch.operators import quantiles
from metricwatch.operators.forest import ForestSettings, fit_forests
from metricwatch.operators.training_data import get_available_features, split_rows
from metricwatch.plans import evaluate, models, prepare, train
from metricwatch.registry import ModelSelector, Registry
from metricwatch.sources.artifacts import load_models
from metricwatch.sources.tables import read_table
from metricwatch.vocabulary import MODEL_FEATURES, MODEL_NAME
from tests.support import (
    assert_quantiles_within_tolerance,
    assert_same_rows,
    assert_valid_tree,
    timestamp_at,
    pairwise_auc,
    column,
    write_input_file,
    collect_records,
)

SMALL_FOREST_SETTINGS = ForestSettings(n_estimators=20)


def make_labelled_row(row_id, value, label="normal"):
    metadata = {
        "row_id": row_id,
        "run_id": 1,
        "ts": timestamp_at(row_id),
        "pod": "p",
        "label": label,
        "collected_at": timestamp_at(0),
    }
    return metadata | dict.fromkeys(MODEL_FEATURES, value)


@pytest.mark.parametrize(
    ("n_rows", "n_actual", "n_test", "n_test_actual"),
    [
        (0, 0, 0, 0),
        (1, 1, 1, 1),
        (10, 0, 2, 0),
        (20, 5, 4, 1),
        (36, 9, 8, 2),
        (8, 2, 2, 1),
        (30_001, 3_333, 6_001, 667),
    ],
)
def test_split_has_exact_sizes(spark, n_rows, n_actual, n_test, n_test_actual):
    df = spark.range(n_rows).selectExpr("id AS row_id", f"id < {n_actual} AS actual")
    test_labels = column(split_rows(df).filter("side = 'test'"), "actual")
    assert (len(test_labels), sum(test_labels)) == (n_test, n_test_actual)


def test_split_is_uniform_and_deterministic_per_seed(spark):
    def get_test_ids(df, seed):
        return column(
            split_rows(df, seed=seed).filter("side = 'test'"), "row_id", "row_id"
        )

    df = spark.range(10_000).selectExpr("id AS row_id", "id % 8 = 0 AS actual")
    test_ids = get_test_ids(df, 42)
    assert test_ids == get_test_ids(df.repartition(7), 42) != get_test_ids(df, 43)
    assert all(
        150 < count < 250
        for count in Counter(row_id // 1000 for row_id in test_ids).values()
    )


def test_stratified_split_covers_all_usable_rows(spark, awkward_dir):
    split_df = prepare.stratified_split(spark, awkward_dir)
    assert_same_rows(
        split_df.drop("side"), prepare.model_input(spark, awkward_dir).drop("features")
    )
    assert column(split_df, "side").count("test") == math.ceil(split_df.count() / 5)


def test_robust_scale_preserves_outliers_when_iqr_is_zero(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path,
        "feature_rows",
        [
            make_labelled_row(1, 0.0),
            make_labelled_row(2, 0.0),
            make_labelled_row(3, 5.0, "anomaly"),
        ],
    )
    assert column(prepare.robust_scale(spark, data_dir), "restart_delta", "row_id") == [
        0.0,
        0.0,
        5.0,
    ]


def test_scaler_and_forest_are_not_fitted_without_normal_rows(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path,
        "feature_rows",
        [make_labelled_row(1, 5.0, "anomaly"), make_labelled_row(2, None)],
    )
    assert {
        (row["n"], row["scale"])
        for row in collect_records(prepare.robust_scaler_fit(spark, data_dir))
    } == {(0, None)}
    assert column(prepare.robust_scale(spark, data_dir), "cpu_usage_rate") == [None]
    assert train.forest_fit(spark, data_dir).isEmpty()
    with pytest.raises(ValueError, match="two normal rows"):
        train.train_detector(spark, data_dir)


def test_training_requires_rows_and_features(spark, tmp_path):
    with pytest.raises(ValueError, match="no usable rows"):
        train.train_detector(spark, write_input_file(tmp_path, "feature_rows", []))
    with pytest.raises(ValueError, match="none of the feature columns"):
        get_available_features(spark.range(1))


def test_approximate_scaler_quantiles_are_within_tolerance(spark, sample_dir):
    normal_table = (
        prepare.read_usable_rows(spark, sample_dir).filter("NOT actual").toArrow()
    )
    for row in collect_records(prepare.approx_scaler_fit(spark, sample_dir)):
        assert (row["n"], row["scale"]) == (
            normal_table.num_rows,
            row["q3"] - row["q1"] or 1,
        )
        assert_quantiles_within_tolerance(
            [row["q1"], row["center"], row["q3"]],
            [0.25, 0.5, 0.75],
            normal_table[row["feature"]].to_numpy(),
        )


def test_forest_fit_builds_valid_trees_and_saves_model(spark, awkward_dir, tmp_path):
    nodes_df = train.forest_fit(spark, awkward_dir, output=str(tmp_path))
    trees = {
        tree_no: list(tree_nodes)
        for tree_no, tree_nodes in groupby(
            collect_records(nodes_df, "tree_no", "node_no"),
            lambda node: node["tree_no"],
        )
    }
    assert list(trees) == list(range(100))
    for tree in trees.values():
        assert_valid_tree(tree, 256)
    metadata_df, saved_nodes_df = load_models(spark, f"{tmp_path}/forest")
    assert (
        tuple(entry.feature for entry in metadata_df.first().scaler) == MODEL_FEATURES
    )
    assert_same_rows(saved_nodes_df.drop("model_id"), nodes_df)


def test_registered_model_reproduces_reported_metrics(
    spark, sample_dir, tmp_path, job_log
):
    (result,) = collect_records(
        train.train_detector(spark, sample_dir, registry=str(tmp_path))
    )
    assert (
        "weighted avg" in job_log.getvalue() and "predicted_class" in job_log.getvalue()
    )
    scored_df = evaluate.forest_score(
        spark, sample_dir, model=ModelSelector(registry=str(tmp_path))
    )
    rows = collect_records(
        scored_df.join(prepare.stratified_split(spark, sample_dir), "row_id")
    )
    train_scores = [
        row["anomaly_score"]
        for row in rows
        if row["side"] == "train" and not row["actual"]
    ]
    test_rows = [row for row in rows if row["side"] == "test"]
    n_actual, n_detected = (
        sum(row[name] for row in test_rows) for name in ("actual", "detected")
    )
    true_positives = sum(row["actual"] and row["detected"] for row in test_rows)
    expected = {
        "version": Registry(spark, base=sample_dir).load(MODEL_NAME).entry.version + 1,
        "feature_count": 11,
        "train_samples": len(train_scores),
        "test_samples": len(test_rows),
        "anomaly_samples_actual": n_actual,
        "anomaly_samples_detected": n_detected,
        "threshold": np.quantile(train_scores, 0.852),
        "precision": true_positives / n_detected,
        "recall": true_positives / n_actual,
        "f1_score": 2 * true_positives / (n_actual + n_detected),
        "roc_auc": pairwise_auc(test_rows),
    }
    assert result.pop("model_name") == MODEL_NAME
    assert result == pytest.approx(expected, rel=1e-12)
    assert result["roc_auc"] > 0.85
    (logged_run,) = collect_records(models.best_runs(spark, str(tmp_path)))
    assert (
        logged_run["n_estimators"],
        logged_run["contamination"],
        logged_run["f1_score"],
    ) == (100, 0.148, result["f1_score"])


def test_missing_feature_columns_are_skipped_with_a_warning(
    spark, awkward_dir, tmp_path, job_log
):
    df = read_table(spark, awkward_dir, "feature_rows").drop("cpu_usage_rate")
    df.write.parquet(f"{tmp_path}/feature_rows.parquet")
    result = train.train_detector(
        spark, str(tmp_path), settings=SMALL_FOREST_SETTINGS
    ).first()
    assert (result.version, result.feature_count) == (1, 10)
    assert "skipping absent feature columns: cpu_usage_rate" in job_log.getvalue()


def test_training_from_files(spark, sample_dir):
    result = train.train_from_files(
        spark, sample_dir, settings=SMALL_FOREST_SETTINGS
    ).first()
    assert result.feature_count == 11 and result.train_samples > result.test_samples
    assert result.roc_auc > 0.75


def test_sweep_promotes_best_run(spark, awkward_dir, tmp_path):
    runs = collect_records(
        train.sweep_and_promote(spark, awkward_dir, registry=str(tmp_path)), "run_no"
    )
    assert [(run["n_estimators"], run["contamination"]) for run in runs] == list(
        train.HYPERPARAMETER_SWEEP
    )
    assert [run["version"] for run in runs] == [4, 5, 6, 7]
    assert len({(run["train_samples"], run["test_samples"]) for run in runs}) == 1
    best_run = max(
        runs, key=lambda run: (run["f1_score"], run["precision"], -run["run_no"])
    )
    assert [run for run in runs if run["promoted"]] == [best_run]
    registry = Registry(spark, str(tmp_path), awkward_dir)
    assert column(
        registry.versions().filter("array_contains(aliases, 'prod')"), "version"
    ) == [best_run["version"]]
    model = registry.load(MODEL_NAME, "prod")
    assert model.entry.threshold == best_run["threshold"]
    assert model.forests.nodes.filter("node_no = 0").count() == best_run["n_estimators"]
    assert read_table(spark, str(tmp_path), "training_runs").count() == 4


def test_holdout_scores_match_contamination_rate_and_separate_classes(
    spark, sample_dir
):
    rows = collect_records(
        train.forest_holdout_scores(spark, sample_dir), "anomaly_score"
    )
    train_predictions = [
        row["detected"] for row in rows if row["side"] == "train" and not row["actual"]
    ]
    assert np.mean(train_predictions) == pytest.approx(0.08, abs=0.005)
    assert [row["detected"] for row in rows] == sorted(row["detected"] for row in rows)
    assert 0 < rows[0]["anomaly_score"] and rows[-1]["anomaly_score"] <= 1
    assert pairwise_auc([row for row in rows if row["side"] == "test"]) > 0.85


def test_each_workload_gets_its_own_model(spark, awkward_dir, tmp_path):
    rows = collect_records(
        train.workload_forests(
            spark, awkward_dir, settings=SMALL_FOREST_SETTINGS, output=str(tmp_path)
        ),
        "workload",
    )
    metadata_by_workload = {
        metadata["model_name"]: metadata
        for metadata in collect_records(
            load_models(spark, f"{tmp_path}/workload_models")[0]
        )
    }
    assert len(rows) == prepare.read_usable_rows(spark, awkward_dir).count()
    for workload, group in groupby(rows, lambda row: row["workload"]):
        workload_rows = list(group)
        train_scores = [
            row["anomaly_score"] for row in workload_rows if not row["actual"]
        ]
        assert {row["n_fitted"] for row in workload_rows} == {len(train_scores)}
        if len(train_scores) < 2:
            assert workload not in metadata_by_workload and {
                (row["anomaly_score"], row["detected"]) for row in workload_rows
            } == {(None, None)}
            continue
        threshold = metadata_by_workload[workload]["threshold"]
        assert threshold == pytest.approx(np.quantile(train_scores, 0.852), rel=1e-12)
        assert all(
            row["detected"] == (row["anomaly_score"] > threshold)
            for row in workload_rows
        )
    assert pairwise_auc([row for row in rows if row["anomaly_score"]]) > 0.75


def test_overlapping_groups_match_separate_fits_on_large_input_path(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "DIRECT_LIMIT", 0)
    df = spark.range(6_000).selectExpr(
        "id AS row_id", "if(id = 0, 0, 1 + id % 3) AS week", "sin(id) * id AS x"
    )
    overlap = quantiles.OverlappingGroups(
        "model_id", "week", F.expr("filter(array(1L, 2L, 3L), model -> model > week)")
    )
    overlapping_forests = fit_forests(df, ["x"], ForestSettings(3), overlap)
    separate_forests = fit_forests(overlap.unfold(df), ["x"], ForestSettings(3))
    assert column(overlapping_forests.heads, "n_fitted", "model_id") == [2_000, 4_000]
    assert_same_rows(overlapping_forests.heads, separate_forests.heads)
    assert_same_rows(overlapping_forests.nodes, separate_forests.nodes)


def test_backtest_trains_only_on_prior_weeks(spark, awkward_dir, tmp_path):
    weekly_results = collect_records(
        train.retrain_backtest(
            spark, awkward_dir, settings=SMALL_FOREST_SETTINGS, registry=str(tmp_path)
        ),
        "week_start",
    )
    rows = collect_records(prepare.read_usable_rows(spark, awkward_dir))
    assert (
        len(weekly_results)
        == read_table(spark, str(tmp_path), "training_runs").count()
        == 3
    )
    for result in weekly_results:
        start, end = result["week_start"], result["week_start"] + timedelta(days=7)
        assert result["train_samples"] == sum(
            row["ts"].date() < start and not row["actual"] for row in rows
        )
        assert result["test_samples"] == sum(
            start <= row["ts"].date() < end for row in rows
        )
        assert (result["roc_auc"] is None) == (
            result["n_actual"] in (0, result["test_samples"])
        )
    prior_weeks_dir = write_input_file(
        tmp_path / "earlier",
        "feature_rows",
        [row for row in rows if row["ts"].date() < start],
    )
    assert (
        collect_records(
            train.retrain_backtest(
                spark, prior_weeks_dir, settings=SMALL_FOREST_SETTINGS
            ),
            "week_start",
        )
        == weekly_results[:-1]
    )
