"""Query plan checks for the properties that jobs need to scale to a large cluster."""

import re
from datetime import date

import pytest

from metricwatch.plans import dashboard, detect, evaluate, features, scrapes, slo
from metricwatch.sources.tables import Period
from tests.support import assert_same_rows, timestamp_at, physical_plan


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (scrapes.resample_grid, 1),
        (scrapes.counter_rate, 1),
        (dashboard.panel_cpu_by_pod, 2),
        (features.wide_matrix, 1),
        (evaluate.forest_score, 0),
    ],
)
def test_shuffle_count_and_partial_aggregation_before_each_shuffle(
    spark, awkward_dir, job, n_shuffles
):
    exchange_children = re.findall(
        r"Exchange hashpartitioning.*\n(.*)", physical_plan(job(spark, awkward_dir))
    )
    assert len(exchange_children) == n_shuffles
    assert all("partial_" in line for line in exchange_children)


@pytest.mark.parametrize(
    "job", [scrapes.pod_metrics, features.latest_per_pod, slo.burn_rate_alerts]
)
def test_time_series_jobs_avoid_python_udfs_and_cross_joins(spark, awkward_dir, job):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        physical_plan(job(spark, awkward_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = physical_plan(scrapes.select_recent_samples(spark, awkward_dir), "formatted")
    pushed_filters, read_schema = (
        re.search(f"{name}: (.*)", plan).group(1)
        for name in ("PushedFilters", "ReadSchema")
    )
    assert all(
        predicate in pushed_filters
        for predicate in (
            "GreaterThanOrEqual(ts,",
            "EqualTo(namespace,apps)",
            "EqualTo(metric,",
        )
    )
    assert "labels" not in read_schema and "received_at" not in read_schema


def test_filters_do_not_recompute_chunk_positions(spark, awkward_dir):
    filters = re.findall(
        r"- Filter .*", physical_plan(scrapes.counter_rate(spark, awkward_dir))
    )
    assert filters and not any("lambdafunction" in line for line in filters)


def test_rolling_features_reuse_shuffle_and_scan_input_once(spark, awkward_dir):
    features_df = features.rolling_features(spark, awkward_dir)
    features_df.collect()
    final_plan = physical_plan(features_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_time_range_jobs_prune_day_partitions_of_ingested_table(
    spark, awkward_dir, tmp_path
):
    data_dir = str(tmp_path)
    scrapes.ingest_samples(spark, awkward_dir, output=data_dir)
    period = Period(timestamp_at(30), timestamp_at(300))
    period_metrics_df = scrapes.pod_metrics(spark, data_dir, period=period)
    for df in (scrapes.select_recent_samples(spark, data_dir), period_metrics_df):
        assert re.search(
            r"PartitionFilters: .*\(day#\d+ >= ", physical_plan(df, "formatted")
        )
    assert_same_rows(
        period_metrics_df, period.select(scrapes.pod_metrics(spark, awkward_dir))
    )
    assert_same_rows(
        dashboard.panel_pod_status(spark, data_dir),
        dashboard.panel_pod_status(spark, awkward_dir),
    )


def test_single_day_replay_carries_over_consecutive_counts_from_previous_day(
    spark, awkward_dir
):
    single_day_df = detect.detect_replay(
        spark, awkward_dir, first_day=date(2025, 4, 1), last_day=date(2025, 4, 1)
    )
    assert (
        not Period(until=timestamp_at(0))
        .select(single_day_df, "tick")
        .where("consecutive > 1")
        .isEmpty()
    )
    assert_same_rows(
        single_day_df,
        Period(since=timestamp_at(0)).select(
            detect.detect_replay(spark, awkward_dir), "tick"
        ),
    )
