"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from metricwatch.functions import labels, numbers, sql, times
from metricwatch.functions.grading import higher_is_better, severity
from metricwatch.operators.budgets import budget_minutes
from tests.support import INF, NAN, timestamp_at, column, make_df


def apply(spark, column_fn, values, data_type="double"):
    df = make_df(spark, list(enumerate(values)), f"no int, x {data_type}")
    return column(df.select("no", column_fn(F.col("x")).alias("y")), "y", "no")


def test_clamp_returns_null_for_nan_and_null(spark):
    assert apply(
        spark, numbers.clamp_to_unit_interval, [-1.0, 0.25, INF, NAN, None]
    ) == [0.0, 0.25, 1.0, None, None]


def test_finite_column_and_sql_expressions_match(spark):
    values = [-2.0, INF, -INF, NAN, None]
    expected = [-2.0, None, None, None, None]
    assert apply(spark, numbers.finite_or_null, values) == expected
    assert apply(spark, lambda _: F.expr(sql.finite("x")), values) == expected


def test_numbers_are_parsed_strictly(spark):
    inputs = ["1e2", "-.5", "7", " 1", "1d", "nan", "1\n", "99999999999"]
    assert apply(spark, numbers.parse_decimal, inputs, "string") == [
        100,
        -0.5,
        7,
        None,
        None,
        None,
        None,
        99999999999,
    ]
    assert apply(spark, numbers.parse_int, inputs, "string") == [
        None,
        None,
        7,
        None,
        None,
        None,
        None,
        None,
    ]


def test_grade_lower_bounds_are_inclusive(spark):
    assert apply(spark, higher_is_better(3, 5).of, [2.0, 3.0, 5.0, None]) == [
        "red",
        "yellow",
        "green",
        None,
    ]
    grades = apply(
        spark, lambda score: severity(score, 0.58), [0.57, 0.58, 0.7589, 0.9]
    )
    assert grades == ["normal", "warning", "warning", "critical"]


def test_budget_minutes(spark):
    assert apply(spark, budget_minutes, [0.995, 0.99, 0.95]) == [216, 432, 2160]


def test_timestamp_rounding_is_consistent_before_the_epoch(spark):
    timestamps = [
        timestamp_at(0),
        timestamp_at(0.000001),
        datetime(1969, 12, 31, 23, 59, 50, tzinfo=UTC),
    ]
    floors = apply(spark, lambda ts: times.floor_time(ts, 15), timestamps, "timestamp")
    ceilings = apply(spark, lambda ts: times.ceil_time(ts, 15), timestamps, "timestamp")
    assert floors == [
        timestamp_at(0),
        timestamp_at(0),
        datetime(1969, 12, 31, 23, 59, 45, tzinfo=UTC),
    ]
    assert ceilings == [
        timestamp_at(0),
        timestamp_at(15),
        datetime(1970, 1, 1, tzinfo=UTC),
    ]


def test_calendar_functions_use_utc(spark):
    timestamps = [timestamp_at(-86_401), timestamp_at(-86_400)]
    assert apply(spark, times.utc_week_start, timestamps, "timestamp") == [
        date(2025, 3, 24),
        date(2025, 3, 31),
    ]
    assert apply(
        spark, lambda ts: times.format_utc(ts, "dd HH:mm"), timestamps, "timestamp"
    ) == ["30 23:59", "31 00:00"]
    inputs = [
        "2025-04-01 00:00:00.5",
        "2025-04-01T00:00:00",
        "2025-04-01",
        "2025-04-31 00:00:00",
    ]
    assert apply(spark, times.parse_utc, inputs, "string") == [
        timestamp_at(0.5),
        timestamp_at(0),
        None,
        None,
    ]


def test_extracts_workload_and_defaults_missing_labels(spark):
    assert apply(
        spark, labels.extract_workload, ["api-1-x", "solo", "-x"], "string"
    ) == ["api", "solo", ""]
    assert apply(spark, labels.or_unknown, [" ", "", None], "string") == [
        " ",
        "unknown",
        "unknown",
    ]
