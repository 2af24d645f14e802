"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in the data directory."""

import operator
import re
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.times import (
    MICROS,
    to_epoch_micros,
    timestamp_literal,
    utc_date,
)
from metricwatch.sources.storage import Location
from metricwatch.vocabulary import FEATURE_COLUMNS

FEATURE_FIELDS = ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
SCALER_TYPE = "array<struct<feature:string,center:double,scale:double>>"

SCHEMAS = {
    "metric_samples": (
        "series_id bigint, ts timestamp, metric string, namespace string, pod string, container string, "
        "labels map<string,string>, value double, received_at timestamp"
    ),
    "http_samples": (
        "series_id bigint, ts timestamp, metric string, namespace string, service string, pod string, "
        "code string, le string, value double"
    ),
    "deployment_replicas": (
        "deployment_id bigint, ts timestamp, namespace string, deployment string, available int, desired int, "
        "received_at timestamp"
    ),
    "live_points": "pod string, ts timestamp, metric string, value double, received_at timestamp",
    "collection_runs": (
        "run_id bigint, label string, window_start timestamp, window_end timestamp, step_seconds int, "
        "collected_at timestamp"
    ),
    "range_responses": "response_id bigint, run_id bigint, metric string, received_at timestamp, body string",
    "instant_responses": "response_id bigint, metric string, received_at timestamp, body string",
    "feature_rows": (
        f"row_id bigint, run_id bigint, ts timestamp, pod string, {FEATURE_FIELDS}, label string, "
        "collected_at timestamp"
    ),
    "feature_files": "path string, landed_at timestamp, content string",
    "training_runs": (
        "training_id bigint, model_name string, status string, started_at timestamp, ended_at timestamp, "
        "params map<string,string>, metrics map<string,double>"
    ),
    "model_versions": (
        "model_id bigint, model_name string, version bigint, training_id bigint, created_at timestamp, "
        f"aliases array<string>, scaler {SCALER_TYPE}, sample_size bigint, contamination double, threshold double"
    ),
    "model_nodes": (
        "model_id bigint, tree_no bigint, node_no bigint, feature_no bigint, split double, left_no bigint, "
        "right_no bigint, n_rows bigint, depth bigint"
    ),
    "model_promotions": "promotion_id bigint, model_id bigint, alias string, promoted_at timestamp",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path under ``base_dir``. Outputs are named like inputs so that jobs can be chained."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, so that missing columns can be detected."""
    return spark.read.parquet(table_path(data_dir, name))


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising ``SchemaMismatch`` if its files lack the declared columns and types."""
    df = read_table(spark, data_dir, name)
    actual_types = dict(read_with_inferred_schema(spark, data_dir, name).dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'absent')}"
        for column, expected_type in df.dtypes
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")
    return df


def get_time_range(df: DataFrame, time_column: str = "ts") -> tuple[int, int] | None:
    """Return the minimum and maximum timestamps in epoch microseconds, or None if there are none."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(time_column)), F.unix_micros(F.max(time_column))
    ).first()
    return None if min_micros is None else (min_micros, max_micros)


def get_table_time_range(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[int, int] | None:
    """Return an input table's time range. If partitioned by ``day``, scan only the first and last non-empty days."""
    df = read_table(spark, data_dir, name)
    entries = Location(spark, table_path(data_dir, name)).names()
    days = sorted(
        date.fromisoformat(entry[4:])
        for entry in entries
        if re.fullmatch(r"day=[\d-]{10}", entry)
    )
    if "day" not in df.columns:
        return get_time_range(df)
    boundary_days = [
        next(
            (day for day in scan_order if df.filter(F.col("day") == day).take(1)), None
        )
        for scan_order in (days, days[::-1])
    ]
    return get_time_range(df.filter(F.col("day").isin(boundary_days)))


def filter_time_range(
    df: DataFrame,
    start_micros: int | None,
    end_micros: int | None,
    time_column: str = "ts",
) -> DataFrame:
    """Filter to an inclusive epoch time range, where None means unbounded. Prunes UTC ``day`` partitions, if any."""
    for bound, compare in ((start_micros, operator.ge), (end_micros, operator.le)):
        if bound is not None:
            df = df.filter(compare(F.col(time_column), timestamp_literal(bound)))
            if "day" in df.columns:
                df = df.filter(
                    compare(F.col("day"), utc_date(timestamp_literal(bound)))
                )
    return df


@dataclass(frozen=True)
class Period:
    """The inclusive time range that a job produces results for. Naive datetimes are treated as UTC."""

    since: datetime | None = None
    until: datetime | None = None

    def select(
        self, df: DataFrame, time_column: str = "ts", lookback_seconds: int = 0
    ) -> DataFrame:
        """Filter ``df`` to this period plus the ``lookback_seconds`` before it."""
        start_micros = (
            self.since and to_epoch_micros(self.since) - lookback_seconds * MICROS
        )
        return filter_time_range(
            df, start_micros, self.until and to_epoch_micros(self.until), time_column
        )


ALL_TIME = Period()
