"""Tests that sliced operators produce the same results as processing the full history in a single task."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from metricwatch.operators.history import with_lookback_columns, with_streaks
from metricwatch.operators.ordering import add_row_numbers, add_running_totals
from metricwatch.session import temporary_settings
from metricwatch.sources import storage
from tests.support import (
    assert_same_rows,
    timestamp_at,
    column,
    make_df,
    collect_records,
)

SCHEMA = "key string, ts timestamp, value double, active boolean"


def generate_history(seed: int = 1) -> list[tuple]:
    """Generate dense, sparse and single-row histories so that time slices contain many, few or no rows."""
    rng, rows = Random(seed), []
    for key, steps, n_rows, active_fraction in (
        ("always", (5, 20), 60, 1.0),
        ("dense", (1, 5, 5, 90), 300, 0.9),
        ("single", (1,), 1, 1.0),
        ("sparse", (30, 60, 500), 80, 0.7),
    ):
        for time in accumulate(rng.choices(steps, k=n_rows)):
            active = rng.random() < active_fraction or rng.choice((False, None))
            rows.append(
                (key, timestamp_at(time), rng.choice((None, rng.random())), active)
            )
    return rows


@pytest.mark.parametrize("reach", [1, 4])
def test_lookback_spans_slice_boundaries(spark, reach):
    def build_window_exprs(window):
        return [
            f"sum(value) OVER ({window} ROWS {reach} PRECEDING) AS total",
            f"lag(ts, {reach}) OVER ({window}) AS earlier",
        ]

    df = make_df(spark, generate_history(), SCHEMA)
    sliced_df = with_lookback_columns(
        df, ["key"], reach, build_window_exprs, slice_seconds=60
    )
    assert_same_rows(
        sliced_df,
        df.selectExpr("*", *build_window_exprs("PARTITION BY key ORDER BY ts")),
    )


@pytest.mark.parametrize(
    ("max_gap", "broadcast_limit"), [(None, 1000), (30, 1000), (60, 0)]
)
def test_streaks_span_slice_boundaries(spark, monkeypatch, max_gap, broadcast_limit):
    monkeypatch.setattr(storage, "BROADCAST_ROW_LIMIT", broadcast_limit)
    expected = []
    for _, group_rows in groupby(generate_history(), key=lambda row: row[0]):
        last_active = start = position = None
        for _, ts, _, active in group_rows:
            continues_streak = last_active and (
                max_gap is None or (ts - last_active).total_seconds() <= max_gap
            )
            start, position = (start, position + 1) if continues_streak else (ts, 1)
            expected.append((start, position))
            last_active = ts if active else None
    streaks_df = with_streaks(
        make_df(spark, generate_history(), SCHEMA),
        ["key"],
        "ts",
        "active",
        max_gap,
        slice_seconds=60,
    )
    assert [
        (row["streak_start"], row["streak_position"])
        for row in collect_records(streaks_df, "key", "ts")
    ] == expected


@pytest.mark.parametrize(
    ("keys", "window"), [(["key"], "PARTITION BY key ORDER BY id"), ([], "ORDER BY id")]
)
def test_running_totals_accumulate_across_blocks(spark, keys, window):
    df = spark.range(200).selectExpr("id", "id % 3 AS key", "id * id % 7 - 3 AS amount")
    totals_df = add_running_totals(
        df, keys, F.floor(F.sqrt("id")), ["id"], {"total": F.col("amount")}
    )
    assert_same_rows(
        totals_df, df.selectExpr("*", f"sum(amount) OVER ({window}) AS total")
    )


@pytest.mark.alone
def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(500).selectExpr("id", "id * 7 % 10 AS digit")
    with temporary_settings(
        spark, {}, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_numbers(df, ["digit", "id"], "no")
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert column(numbered_df, "no", "digit", "id") == list(range(1, 501))
    assert add_row_numbers(df.filter("id < 0"), ["id"], "no").isEmpty()
