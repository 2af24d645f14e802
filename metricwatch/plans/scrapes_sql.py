"""DuckDB reference queries for the scrape jobs, exploding each sample to every tick whose lookback contains it."""

from collections.abc import Callable

from metricwatch.plans.features_sql import feature_rows_sql
from metricwatch.vocabulary import POD_METRICS, ROLLING_COLUMNS

SAMPLES = "SELECT DISTINCT * REPLACE (coalesce(nullif(pod, ''), 'unknown') AS pod) FROM metric_samples"
IS_VALID_SAMPLE = "(value IS NULL OR isfinite(value))"

_SAMPLE_SELECT_LIST = "series_id, metric, pod, ts, value, received_at"


def filter_samples_sql(condition: str) -> str:
    """Build SQL that selects the distinct samples in namespace 'apps' matching ``condition``."""
    return f"SELECT {_SAMPLE_SELECT_LIST} FROM ({SAMPLES}) WHERE namespace = 'apps' AND {condition}"


def explode_to_ticks_sql(
    source_sql: str, step: int, live: bool = False, minutes: int = 5
) -> str:
    """Build SQL that emits each row once per ``tick`` whose lookback window contains it.

    If ``live`` is set, rows received after the tick are excluded.
    """
    step_micros = step * 1_000_000
    lookback_micros = minutes * 60_000_000
    return f"""
    SELECT * EXCLUDE (tick_no), make_timestamptz(tick_no * {step_micros}) AS tick
    FROM (SELECT *, unnest(range((epoch_us(ts) + {step_micros - 1}) // {step_micros}, (epoch_us(ts) + {lookback_micros}) // {step_micros} + 1))
                    AS tick_no
          FROM ({source_sql}))
    {f"WHERE epoch_us(received_at) <= tick_no * {step_micros}" if live else ""}"""


def resample_to_grid_sql(samples_sql: str) -> str:
    """Build SQL that selects each series' latest value at every 15-second step."""
    return f"""
    SELECT series_id, metric, pod, tick AS ts, sample_ts, value
    FROM (SELECT * RENAME (ts AS sample_ts) FROM ({explode_to_ticks_sql(f"SELECT * FROM ({samples_sql}) WHERE {IS_VALID_SAMPLE}", 15)}) seen
          QUALIFY row_number() OVER (PARTITION BY series_id, metric, pod, tick ORDER BY seen.ts DESC) = 1)
    WHERE value IS NOT NULL"""


def counter_rates_sql(
    samples_sql: str,
    series_keys: str = "series_id, metric, pod",
    step: int = 15,
    live: bool = False,
) -> str:
    """Build SQL that computes each series' extrapolated five-minute rate at every step."""
    return f"""
    WITH steps AS (
        SELECT *, epoch_us(ts) - epoch_us(tick) AS micros,
               lag(value) OVER (PARTITION BY {series_keys}, tick ORDER BY ts) AS previous
        FROM ({explode_to_ticks_sql(f"SELECT * FROM ({samples_sql}) WHERE isfinite(value)", step, live)})),
    summed AS (
        SELECT {series_keys}, tick, sum(CASE WHEN value < previous THEN value ELSE value - previous END) AS increase,
               arg_min(value, micros) AS opening, (max(micros) - min(micros)) / 1e6 AS span,
               span / (count(*) - 1) AS gap, (min(micros) + 300000000) / 1e6 AS head, -max(micros) / 1e6 AS tail
        FROM steps GROUP BY {series_keys}, tick HAVING count(*) >= 2),
    edged AS (
        SELECT * REPLACE (CASE WHEN head >= 1.1 * gap THEN gap / 2 ELSE head END AS head,
                          CASE WHEN tail >= 1.1 * gap THEN gap / 2 ELSE tail END AS tail)
        FROM summed)
    SELECT {series_keys}, tick AS ts,
           increase * (span + CASE WHEN increase > 0 AND opening >= 0 THEN least(head, span * opening / increase)
                                   ELSE head END + tail) / span / 300 AS rate
    FROM edged"""


CPU_SAMPLES = filter_samples_sql(
    "metric = 'container_cpu_usage_seconds_total' AND container <> ''"
)
MEMORY_SAMPLES = filter_samples_sql(
    "metric = 'container_memory_working_set_bytes' AND container <> ''"
)
READINESS_SAMPLES = filter_samples_sql(
    "metric = 'kube_pod_status_ready' AND labels['condition'] = 'true'"
)
RESTART_SAMPLES = filter_samples_sql(
    "metric = 'kube_pod_container_status_restarts_total'"
)

_COUNTER_SAMPLES = f"SELECT {_SAMPLE_SELECT_LIST} FROM ({SAMPLES}) WHERE ends_with(metric, '_total') AND isfinite(value)"

INGEST_RECONCILIATION = f"""
SELECT make_timestamp(epoch_us(ts))::DATE AS day, metric, count(*) AS n_delivered,
       count(*) FILTER (NOT original) AS n_repeats, count(*) FILTER (original AND NOT kept) AS n_rejected,
       count(*) FILTER (kept) AS n_stored, count(DISTINCT series_id) FILTER (kept) AS n_series,
       count(*) FILTER (kept AND epoch_us(received_at) - epoch_us(ts) > 300000000) AS n_late,
       min(ts) FILTER (kept) AS first_ts, max(ts) FILTER (kept) AS last_ts
FROM (SELECT *, row_number() OVER (PARTITION BY series_id, ts) = 1 AS original, original AND {IS_VALID_SAMPLE} AS kept
      FROM metric_samples)
GROUP BY day, metric"""

RECENT_SAMPLES = f"""
SELECT series_id, ts, metric, pod, container, value FROM ({SAMPLES})
WHERE epoch_us(ts) >= (SELECT max(epoch_us(ts)) FROM metric_samples) - 1800000000 AND namespace = 'apps'
  AND container <> '' AND metric IN ('container_cpu_usage_seconds_total', 'container_memory_working_set_bytes')"""

GRID_VALUES = resample_to_grid_sql(f"SELECT {_SAMPLE_SELECT_LIST} FROM ({SAMPLES})")

COUNTER_RATES = counter_rates_sql(_COUNTER_SAMPLES)

HOURLY_INCREASES = f"""
SELECT series_id, metric, pod, make_timestamptz(epoch_us(ts) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS n_samples, count(*) FILTER (value < previous) AS n_resets,
       coalesce(sum(CASE WHEN value < previous THEN value ELSE value - previous END), 0) AS increase
FROM (SELECT *, lag(value) OVER (PARTITION BY series_id, metric, pod ORDER BY ts) AS previous FROM ({_COUNTER_SAMPLES}))
GROUP BY series_id, metric, pod, hour_start"""

_COUNTER_SOURCES = {
    "cpu_usage_rate": CPU_SAMPLES,
    "network_receive_bytes_rate": filter_samples_sql(
        "metric = 'container_network_receive_bytes_total'"
    ),
    "network_transmit_bytes_rate": filter_samples_sql(
        "metric = 'container_network_transmit_bytes_total'"
    ),
}
_GAUGE_SOURCES = {
    "memory_working_set_bytes": MEMORY_SAMPLES,
    "pod_ready": READINESS_SAMPLES,
    "pod_restarts_total": RESTART_SAMPLES,
}


def pod_metric_values_sql(transform_query: Callable[[str], str] = str) -> str:
    """Build SQL for the six pod metrics per pod and step, applying ``transform_query`` to each sample query."""
    sources = {
        metric: ("rate", counter_rates_sql(transform_query(samples_sql)))
        for metric, samples_sql in _COUNTER_SOURCES.items()
    }
    sources |= {
        metric: ("value", resample_to_grid_sql(transform_query(samples_sql)))
        for metric, samples_sql in _GAUGE_SOURCES.items()
    }
    return " UNION ALL ".join(
        f"SELECT pod, ts, '{metric}' AS metric, sum({column}) AS value FROM ({source_sql}) GROUP BY pod, ts"
        for metric, (column, source_sql) in sources.items()
    )


def pivot_metrics_sql(values_sql: str, keys: str) -> str:
    """Build SQL that pivots the pod metrics to one row per ``keys`` and ``ts``."""
    pivot_exprs = ", ".join(
        f"max(value) FILTER (metric = '{name}') AS {name}" for name in POD_METRICS
    )
    return f"SELECT {keys}, ts, {pivot_exprs} FROM ({values_sql}) GROUP BY {keys}, ts"


def remove_rounding_noise_sql(features_sql: str) -> str:
    """Build SQL that zeroes rolling standard deviations below 1e-6 times the absolute rolling mean."""
    std_exprs = ", ".join(
        f"CASE WHEN {std} < abs({mean}) * 1e-6 THEN 0 ELSE {std} END AS {std}"
        for mean, std in ROLLING_COLUMNS.values()
    )
    return f"SELECT * REPLACE ({std_exprs}) FROM ({features_sql})"


POD_METRIC_VALUES = pod_metric_values_sql()

BACKFILLED_FEATURES = remove_rounding_noise_sql(
    feature_rows_sql(pivot_metrics_sql(POD_METRIC_VALUES, "pod"), "pod")
)
