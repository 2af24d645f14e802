"""Tests for evaluation metrics, curves and feature profiles on small, manually verifiable datasets."""

from itertools import groupby

import numpy as np
import pytest

from metricwatch.operators import evaluation, profiles
from metricwatch.plans import evaluate, evaluate_sql, explore, explore_sql
from metricwatch.sources.tables import read_table
from metricwatch.vocabulary import BASE_COLUMNS, FEATURE_COLUMNS
from tests.support import (
    INF,
    assert_quantiles_within_tolerance,
    assert_same_rows,
    pairwise_auc,
    column,
    make_df,
    collect_records,
    run_sql,
)

TIED_SCORES = [(0.1, False), (0.4, False), (0.4, True), (0.8, True)]


def scored(spark, **groups):
    rows = [
        (name, score, actual, score > 0.9)
        for name, group_rows in groups.items()
        for score, actual in group_rows
    ]
    return make_df(
        spark,
        rows,
        "name string, anomaly_score double, actual boolean, detected boolean",
    )


def test_metrics_give_ties_half_credit_and_handle_division_by_zero(spark):
    rows = collect_records(
        evaluation.compute_metrics(
            scored(spark, a=TIED_SCORES, b=[(0.95, True)]), ["name"]
        ),
        "name",
    )
    assert [[row[name] for name in evaluation.METRICS] for row in rows] == [
        [0, 0, 0, 0.875],
        [1, 1, 1, None],
    ]


def test_roc_curve_cumulative_area_equals_auc(spark):
    points = collect_records(
        evaluation.compute_roc_curve(scored(spark, a=TIED_SCORES)), "point_no"
    )
    actual = [
        (point["threshold"], point["fpr"], point["tpr"], point["area"])
        for point in points
    ]
    assert actual == [
        (None, 0, 0, 0),
        (0.8, 0, 0.5, 0),
        (0.4, 0.5, 1, 0.375),
        (0.1, 1, 1, 0.875),
    ]
    assert column(
        evaluation.compute_roc_curve(scored(spark, a=TIED_SCORES[:1])), "area"
    ) == [None, None]


def test_histogram_includes_upper_edge_and_widens_range_for_constant_scores(spark):
    scores_df = scored(
        spark, a=[(0.0, False), (0.5, False), (1.0, False), (0.75, True), (0.75, True)]
    )
    bins = collect_records(
        evaluation.build_score_histogram(scores_df, bins=2), "actual_class", "bin_no"
    )
    actual = [(row["bin_start"], row["bin_end"], row["n_rows"]) for row in bins]
    assert actual == [(0.25, 0.75, 0), (0.75, 1.25, 2), (0, 0.5, 1), (0.5, 1, 2)]


def test_estimated_auc_falls_back_to_exact_when_bins_are_too_coarse(spark):
    scores_df = scored(
        spark, close=[(0.6, False), (0.6 + 1e-9, True)], tied=TIED_SCORES
    )
    assert column(
        evaluation.estimate_auc(scores_df, ["name"], 0.005), "roc_auc", "name"
    ) == [1.0, 0.875]


def test_approximate_auc_and_thresholds_are_within_tolerance(spark, sample_dir):
    rows = collect_records(evaluate.forest_score(spark, sample_dir))
    for result in collect_records(evaluate.approx_roc_auc(spark, sample_dir)):
        workload_rows = [
            row for row in rows if row["pod"].split("-")[0] == result["workload"]
        ]
        assert (
            result["n_actual"]
            == sum(row["actual"] for row in workload_rows)
            == len(workload_rows) - result["n_normal"]
        )
        assert result["roc_auc"] == pytest.approx(
            pairwise_auc(workload_rows), abs=0.005
        )
    normal_scores = [row["anomaly_score"] for row in rows if not row["actual"]]
    cutoffs = collect_records(
        evaluate.approx_contamination_cuts(spark, sample_dir), "cut_no"
    )
    assert {cutoff["n"] for cutoff in cutoffs} == {len(normal_scores)}
    assert_quantiles_within_tolerance(
        [cutoff["threshold"] for cutoff in cutoffs], [0.92, 0.9, 0.852], normal_scores
    )


def test_approximate_quartiles_are_within_tolerance(spark, awkward_dir):
    def group_key(row):
        return row["pod"].split("-")[0], row["label"]

    rows = sorted(
        collect_records(read_table(spark, awkward_dir, "feature_rows")), key=group_key
    )
    groups = {key: list(group_rows) for key, group_rows in groupby(rows, group_key)}
    profile = collect_records(explore.approx_feature_quartiles(spark, awkward_dir))
    assert len(profile) == 17 * len(groups)
    for stats in profile:
        values = np.array(
            [
                row[stats["feature"]]
                for row in groups[stats["workload"], stats["label"]]
            ],
            dtype=float,
        )
        values = values[np.isfinite(values)]
        assert stats["n"] == len(values)
        estimates = [
            stats[name] for name in ("min_value", "p25", "p50", "p75", "max_value")
        ]
        assert_quantiles_within_tolerance(estimates, [0, 0.25, 0.5, 0.75, 1], values)


def test_pruning_compares_only_with_previously_retained_features(spark):
    cpu, memory, received, sent, ready, restarts = BASE_COLUMNS
    x, y, z = np.linalg.qr(np.random.default_rng(5).normal(size=(400, 3)))[0].T
    columns = dict.fromkeys(FEATURE_COLUMNS, x) | {
        memory: x + 0.3 * y,
        received: x + 0.6 * y,
        sent: -x - 0.9 * y,
    }
    columns |= {
        ready: np.where(z > 0, 0.1, INF),
        restarts: z,
        f"{cpu}_rolling_std": np.zeros(400),
    }
    features_df = make_df(
        spark,
        [dict(zip(columns, values)) for values in zip(*columns.values())],
        "feature_rows",
    )
    decisions = {
        row["feature"]: row
        for row in collect_records(profiles.classify_features_for_pruning(features_df))
    }
    assert decisions.keys() == set(FEATURE_COLUMNS)
    assert [
        (decisions[name]["decision"], decisions[name]["partner"])
        for name in BASE_COLUMNS
    ] == [
        ("kept", None),
        ("correlated", cpu),
        ("kept", None),
        ("correlated", received),
        ("constant", None),
        ("kept", None),
    ]
    assert decisions[sent]["correlation"] == pytest.approx(
        np.corrcoef(columns[sent], columns[received])[0, 1]
    )
    rolling_columns = [
        f"{cpu}_rolling_mean",
        f"{cpu}_rolling_std",
        f"{memory}_rolling_mean",
        f"{ready}_rolling_std",
    ]
    assert [decisions[name]["decision"] for name in rolling_columns] == [
        "kept",
        "constant",
        "base_dropped",
        "base_dropped",
    ]


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (
            explore.explore_features,
            {
                "label_distribution": explore_sql.LABEL_STATS,
                "usage_series": explore_sql.USAGE_TIMELINE,
                "correlations": explore_sql.CORRELATIONS,
            },
        ),
        (
            evaluate.evaluate_model,
            {
                "score_histogram": evaluate_sql.SCORE_HISTOGRAM,
                "roc_curve": evaluate_sql.ROC_CURVE,
                "score_timeline": evaluate_sql.SCORE_TIMELINE,
                "confusion_matrix": evaluate_sql.CONFUSION_MATRIX,
            },
        ),
    ],
)
def test_reports_write_auxiliary_tables(spark, awkward_dir, tmp_path, job, tables):
    job(spark, awkward_dir, output=str(tmp_path))
    for table, sql in tables.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{table}.parquet"), run_sql(sql, awkward_dir)
        )
