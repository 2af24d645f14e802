"""DuckDB reference queries for the feature jobs, using plain window functions over the full history."""

from metricwatch.vocabulary import (
    BASE_COLUMNS,
    MODEL_FEATURES,
    POD_METRICS,
    REQUIRED_METRICS,
)

IS_POD_METRIC = f"metric IN {POD_METRICS}"
IS_COMPLETE = " AND ".join(f"{metric} IS NOT NULL" for metric in REQUIRED_METRICS)


def latest_metrics_sql(points_sql: str, keys: str) -> str:
    """Build SQL that pivots each pod metric's last received value to one row per ``keys`` and ``ts``."""
    pivot_exprs = ", ".join(
        f"max(value) FILTER (metric = '{name}' AND NOT isnan(value)) AS {name}"
        for name in POD_METRICS
    )
    return f"""
    SELECT {keys}, ts, {pivot_exprs}
    FROM (SELECT * FROM ({points_sql}) WHERE {IS_POD_METRIC}
          QUALIFY row_number() OVER (PARTITION BY {keys}, ts, metric ORDER BY received_at DESC) = 1)
    GROUP BY {keys}, ts"""


def forward_fill_sql(matrix_sql: str, keys: str) -> str:
    """Build SQL that forward-fills metrics for up to two rows and adds ``n_filled`` and ``restart_delta``."""
    fill_exprs = {
        name: f"last_value({name} IGNORE NULLS) OVER three" for name in POD_METRICS
    }
    return f"""
    SELECT * EXCLUDE (rise), CASE WHEN isfinite(rise) AND rise > 0 THEN rise ELSE 0 END AS restart_delta
    FROM (SELECT *, pod_restarts_total - lag(pod_restarts_total) OVER (PARTITION BY {keys} ORDER BY ts) AS rise
          FROM (SELECT {keys}, ts, {", ".join(f"{expr} AS {name}" for name, expr in fill_exprs.items())},
                       {" + ".join(f"(m.{name} IS NULL AND {expr} IS NOT NULL)::INT" for name, expr in fill_exprs.items())}
                           AS n_filled
                FROM ({matrix_sql}) m
                WINDOW three AS (PARTITION BY {keys} ORDER BY ts ROWS 2 PRECEDING)))"""


def rolling_stats_sql(complete_rows_sql: str, keys: str) -> str:
    """Build SQL that adds a five-row rolling mean and standard deviation for each base column."""
    rolling_exprs = ", ".join(
        f"""avg({name}) FILTER (isfinite({name})) OVER five AS {name}_rolling_mean,
        CASE WHEN min({name}) FILTER (isfinite({name})) OVER five < max({name}) FILTER (isfinite({name})) OVER five
             THEN stddev_samp({name}) FILTER (isfinite({name})) OVER five ELSE 0 END AS {name}_rolling_std"""
        for name in BASE_COLUMNS
    )
    return f"""
    SELECT {keys}, ts, {", ".join(BASE_COLUMNS)}, {rolling_exprs}
    FROM ({complete_rows_sql})
    WINDOW five AS (PARTITION BY {keys} ORDER BY ts ROWS 4 PRECEDING)"""


def feature_rows_sql(matrix_sql: str, keys: str) -> str:
    """Build SQL that computes the 18 feature columns for rows that are complete after forward-filling."""
    return rolling_stats_sql(
        f"SELECT * FROM ({forward_fill_sql(matrix_sql, keys)}) WHERE {IS_COMPLETE}",
        keys,
    )


WIDE_MATRIX = latest_metrics_sql("SELECT * FROM live_points", "pod")

FILLED_GAPS = (
    f"SELECT * EXCLUDE (restart_delta) FROM ({forward_fill_sql(WIDE_MATRIX, 'pod')})"
)

RESTART_DELTAS = f"SELECT pod, ts, pod_restarts_total, restart_delta FROM ({forward_fill_sql(WIDE_MATRIX, 'pod')})"

INCOMPLETE_ROWS = f"""
SELECT pod, count(*) AS n_rows, count(*) FILTER ({IS_COMPLETE}) AS n_kept, n_rows - n_kept AS n_dropped,
       n_rows - count(cpu_usage_rate) AS missing_cpu, n_rows - count(memory_working_set_bytes) AS missing_memory,
       n_rows - count(network_receive_bytes_rate) AS missing_receive,
       n_rows - count(network_transmit_bytes_rate) AS missing_transmit, n_rows - count(pod_ready) AS missing_ready
FROM ({FILLED_GAPS}) GROUP BY pod"""

ROLLING_FEATURES = feature_rows_sql(WIDE_MATRIX, "pod")

LATEST_PER_POD = f"""
SELECT pod, ts, {", ".join(MODEL_FEATURES)}, age_seconds, age_seconds <= 300 AS in_lookback
FROM (SELECT *, ((SELECT max(epoch_us(ts)) FROM live_points) - epoch_us(ts)) / 1e6 AS age_seconds
      FROM ({ROLLING_FEATURES}) QUALIFY row_number() OVER (PARTITION BY pod ORDER BY ts DESC) = 1)"""

DYNAMIC_FEATURES = """
WITH points AS (
    SELECT pod, ts, metric, CASE WHEN NOT isnan(value) THEN value END AS value FROM live_points
    WHERE metric <> 'restart_delta'
    QUALIFY row_number() OVER (PARTITION BY pod, ts, metric ORDER BY received_at DESC) = 1),
filled AS (
    SELECT pod, ts, metric,
           last_value(value IGNORE NULLS) OVER (PARTITION BY pod, metric ORDER BY ts ROWS 2 PRECEDING) AS level
    FROM (SELECT DISTINCT pod, ts FROM points) JOIN (SELECT DISTINCT pod, metric FROM points) USING (pod)
    LEFT JOIN points USING (pod, ts, metric)),
renamed AS (
    SELECT pod, ts, if(metric = 'pod_restarts_total', 'restart_delta', metric) AS feature,
           CASE WHEN feature = metric THEN level WHEN isfinite(rise) AND rise > 0 THEN rise ELSE 0 END AS value
    FROM (SELECT *, level - lag(level) OVER (PARTITION BY pod, metric ORDER BY ts) AS rise FROM filled)),
surviving AS (
    SELECT *, if(isfinite(value), value, NULL) AS x, regexp_matches(feature, '_(mean|std)$') AS is_statistic
    FROM renamed QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY pod, ts))
SELECT pod, ts, feature, value, if(is_statistic, NULL, avg(x) OVER five) AS rolling_mean,
       CASE WHEN is_statistic THEN NULL WHEN min(x) OVER five < max(x) OVER five THEN stddev_samp(x) OVER five
            ELSE 0 END AS rolling_std
FROM surviving WINDOW five AS (PARTITION BY pod, feature ORDER BY ts ROWS 4 PRECEDING)"""
