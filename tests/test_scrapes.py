"""Tests for resampling, counter rates, ingestion and backfills, using hand-computed cases."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metricwatch.operators.counters import (
    compute_counter_rates,
    compute_hourly_increases,
)
from metricwatch.operators.grid import resample_to_grid
from metricwatch.operators.samples import deduplicate_samples, compute_hourly_coverage
from metricwatch.plans import scrapes, scrapes_sql
from metricwatch.sources.tables import SchemaMismatch, read_table
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    timestamp_at,
    column,
    make_df,
    write_input_file,
    physical_plan,
    collect_records,
    run_sql,
)


def make_series_df(spark, *samples):
    return make_df(
        spark,
        [(1, timestamp_at(second), value) for second, value in samples],
        "id int, ts timestamp, value double",
    )


def collect_by_time(df, column_name):
    return {
        (row["ts"] - timestamp_at(0)).total_seconds(): row[column_name]
        for row in collect_records(df)
    }


def sample(second, value, metric="up"):
    return (
        1,
        timestamp_at(second),
        metric,
        "apps",
        "api-1",
        None,
        {"a": "b"},
        value,
        timestamp_at(0),
    )


def test_resampling_forward_fills_five_minutes_across_hour_boundary(spark):
    values = collect_by_time(
        resample_to_grid(
            make_series_df(spark, (-30, 1.0), (-30, 1.0), (10, NAN), (20, INF)), ["id"]
        ),
        "value",
    )
    assert values == dict.fromkeys(range(-30, 271, 15), 1.0)


def test_null_marks_series_stale_until_next_sample(spark):
    samples_df = make_series_df(
        spark, (1, 1.0), (14, 2.0), (31, None), (75, 3.0), (76, None)
    )
    values = collect_by_time(resample_to_grid(samples_df, ["id"]), "value")
    assert values == {15: 2.0, 30: 2.0, 75: 3.0}


def test_rate_handles_counter_reset_and_extrapolates_to_window_boundaries(spark):
    samples_df = make_series_df(spark, (10, 1000.0), (150, 1140.0), (290, 140.0))
    assert collect_by_time(compute_counter_rates(samples_df, ["id"], 300), "rate") == {
        300: pytest.approx(1.0)
    }


def test_rate_does_not_extrapolate_below_zero_or_far_past_last_sample(spark):
    rates = collect_by_time(
        compute_counter_rates(
            make_series_df(spark, (100, 2.0), (120, 22.0)), ["id"], 300
        ),
        "rate",
    )
    assert rates == {300: pytest.approx((20 + 2 + 10) / 300)}


@pytest.mark.parametrize("step", [7, 5400])
def test_rate_supports_steps_that_do_not_evenly_divide_an_hour(
    spark, awkward_dir, step
):
    counters_sql = (
        f"SELECT * FROM ({scrapes_sql.SAMPLES}) WHERE ends_with(metric, '_total')"
    )
    expected = run_sql(
        scrapes_sql.counter_rates_sql(counters_sql, step=step), awkward_dir
    )
    assert_same_rows(
        scrapes.counter_rate(spark, awkward_dir, step_seconds=step), expected
    )


def test_hourly_increases_span_hours_without_samples(spark):
    samples_df = make_series_df(spark, (0, 5.0), (9, 7.0), (9000, 10.0), (20000, 4.0))
    hourly_rows = collect_records(
        compute_hourly_increases(samples_df, ["id"]), "hour_start"
    )
    assert [(row["increase"], row["n_resets"]) for row in hourly_rows] == [
        (2, 0),
        (3, 0),
        (4, 1),
    ]


def test_reingestion_adds_only_new_samples(spark, tmp_path):
    initial_rows = [
        sample(-1, 1.0),
        sample(-1, 1.0),
        sample(5, None),
        sample(6, NAN),
        sample(7, 2.0, metric=""),
    ]
    data_dir = write_input_file(tmp_path / "in", "metric_samples", initial_rows)
    output_dir = str(tmp_path / "out")
    assert_same_rows(
        scrapes.ingest_samples(spark, data_dir, output=output_dir),
        run_sql(scrapes_sql.INGEST_RECONCILIATION, data_dir),
    )
    write_input_file(data_dir, "metric_samples", [*initial_rows, sample(-400, 3.0)])
    assert_same_rows(
        scrapes.ingest_samples(spark, data_dir, output=output_dir),
        run_sql(scrapes_sql.INGEST_RECONCILIATION, data_dir),
    )
    stored_df = read_table(spark, output_dir, "metric_samples")
    assert column(stored_df, "value", "ts") == [3.0, 1.0, None, 2.0]
    assert stored_df.first().labels == {"a": "b"}
    assert column(
        spark.read.parquet(f"{output_dir}/rejected_samples.parquet"), "ts"
    ) == [timestamp_at(6)]


def test_deduplication_packs_samples_before_sorting_and_removes_only_duplicates(spark):
    rows = [sample(n * 700.000001, float(n)) for n in range(-6, 6)] + [
        sample(1, None),
        sample(2, NAN),
    ]
    rows += [
        (1, timestamp_at(3), "up", "apps", None, None, {}, 1.0, timestamp_at(9)),
        (None, None, "up", None, "", "", None, 1.0, timestamp_at(9)),
    ]
    rows += [(2**62 + 1, timestamp_at(3), "up", "apps", None, None, {}, 1.0, None)]
    deduplicated_df = deduplicate_samples(
        make_df(spark, rows * 5, "metric_samples").repartition(3)
    ).drop("day")
    assert re.search(r"partial_first.*\n.*MapInArrow", physical_plan(deduplicated_df))
    assert_same_rows(deduplicated_df, make_df(spark, rows, "metric_samples"))


def test_ingested_samples_use_zstd_compression(spark, tmp_path):
    data_dir = write_input_file(tmp_path / "in", "metric_samples", [sample(0, 1.0)])
    scrapes.ingest_samples(spark, data_dir, output=str(tmp_path))
    (part_file,) = (tmp_path / "metric_samples.parquet").rglob("part-*")
    assert pq.read_metadata(part_file).row_group(0).column(1).compression == "ZSTD"


def test_ingest_rejects_schema_mismatch(spark, tmp_path):
    samples_df = make_df(spark, [sample(0, 1.0)], "metric_samples")
    samples_df.drop("pod").withColumn("value", F.lit("1")).write.parquet(
        f"{tmp_path}/metric_samples.parquet"
    )
    with pytest.raises(
        SchemaMismatch,
        match="pod should be string but is absent; value should be double",
    ):
        scrapes.ingest_samples(spark, str(tmp_path))


def test_rerunning_backfill_for_one_day_matches_full_backfill(
    spark, awkward_dir, tmp_path
):
    scrapes.backfill_features(spark, awkward_dir, output=str(tmp_path))
    rerun_day = date(2025, 4, 1)
    rerun_df = scrapes.backfill_features(
        spark,
        awkward_dir,
        first_day=rerun_day,
        last_day=rerun_day,
        output=str(tmp_path),
    )
    assert min(column(rerun_df, "ts")) >= timestamp_at(0)
    stored_df = spark.read.parquet(f"{tmp_path}/pod_features.parquet").drop("day")
    assert_same_rows(stored_df, run_sql(scrapes_sql.BACKFILLED_FEATURES, awkward_dir))


def test_series_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    exact_counts_sql = """
    SELECT metric, date_trunc('hour', ts) AS hour_start, count(*) AS n_rows, count(DISTINCT series_id) AS n_series,
           count(DISTINCT nullif(pod, '')) AS n_pods
    FROM metric_samples GROUP BY ALL"""
    assert_same_rows(
        scrapes.approx_series_counts(spark, awkward_dir),
        run_sql(exact_counts_sql, awkward_dir),
    )


def test_series_counts_are_within_tolerance_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    columns = (
        "id AS series_id",
        "'m' AS metric",
        "timestamp(0) AS ts",
        "string(NULL) AS pod",
    )
    samples_df = spark.range(120_000).selectExpr(*columns)
    baseline = compute_hourly_coverage(samples_df).first()
    with_duplicates = compute_hourly_coverage(
        samples_df.union(samples_df).repartition(5)
    ).first()
    assert (
        baseline.n_series
        == with_duplicates.n_series
        == pytest.approx(120_000, rel=0.03)
    )
    assert (baseline.n_pods, with_duplicates.n_rows) == (0, 240_000)
