"""DuckDB SQL reference queries for the dashboard jobs."""

from metricwatch.plans.scrapes_sql import (
    CPU_SAMPLES,
    MEMORY_SAMPLES,
    READINESS_SAMPLES,
    RESTART_SAMPLES,
    SAMPLES,
    resample_to_grid_sql,
    filter_samples_sql,
    counter_rates_sql,
)
from metricwatch.plans.slo_sql import AVAILABILITY

_LATEST_STEP_MICROS = (
    "(SELECT max(epoch_us(ts)) // 15000000 * 15000000 FROM metric_samples)"
)


def _colour_expr(
    value: str, low: float, high: float, low_colour: str, high_colour: str
) -> str:
    return f"""CASE WHEN {value} < {low} THEN '{low_colour}' WHEN {value} < {high} THEN 'yellow'
                    WHEN {value} >= {high} THEN '{high_colour}' END"""


READY_PODS = f"""
SELECT ts, sum(value) AS ready_pods, {_colour_expr("ready_pods", 3, 5, "red", "green")} AS status
FROM ({resample_to_grid_sql(READINESS_SAMPLES)}) GROUP BY ts"""

ACTIVE_ALERTS = f"""
SELECT ts, coalesce(sum(value), 0) AS active_alerts, {_colour_expr("active_alerts", 1, 3, "green", "red")} AS status
FROM (SELECT make_timestamptz(15000000 * unnest(range((earliest + 14999999) // 15000000, latest // 15000000 + 1))) AS ts
      FROM (SELECT min(epoch_us(ts)) AS earliest, max(epoch_us(ts)) AS latest FROM metric_samples))
LEFT JOIN ({resample_to_grid_sql(filter_samples_sql("metric = 'ALERTS' AND labels['alertstate'] = 'firing'"))}) USING (ts)
GROUP BY ts"""

SLO_COMPLIANCE = f"""
SELECT tick, sli, 0.995::DOUBLE AS target, sli >= 0.995 AS compliant,
       {_colour_expr("round(sli, 9)", 0.95, 0.99, "red", "green")} AS sli_status, budget_remaining,
       {_colour_expr("round(budget_remaining, 9)", 0.2, 0.5, "red", "green")} AS remaining_status,
       1 - budget_remaining AS budget_consumed,
       {_colour_expr("round(budget_consumed, 9)", 0.5, 0.8, "green", "red")} AS consumed_status
FROM ({AVAILABILITY})"""

CPU_BY_POD = f"SELECT pod, ts, sum(rate) AS cpu_cores, count(*) AS n_series FROM ({counter_rates_sql(CPU_SAMPLES)}) GROUP BY pod, ts"

CPU_PRESSURE = f"""
SELECT ts, cpu_cores, n_pods, cpu_cores / n_pods AS cpu_per_pod,
       {_colour_expr("cpu_per_pod", 0.3, 0.7, "green", "red")} AS status
FROM (SELECT ts, sum(rate) AS cpu_cores FROM ({counter_rates_sql(CPU_SAMPLES)}) GROUP BY ts)
JOIN (SELECT ts, count(*) AS n_pods FROM ({resample_to_grid_sql(filter_samples_sql("metric = 'kube_pod_info'"))}) GROUP BY ts) USING (ts)"""

MEMORY_BY_POD = f"""
SELECT pod, ts, sum(value) AS memory_bytes, memory_bytes / 1e6 AS memory_mb FROM ({resample_to_grid_sql(MEMORY_SAMPLES)}) GROUP BY pod, ts"""

RESTARTS_BY_POD = f"""
SELECT pod, ts, sum(value) AS restarts, restarts > 0 AS unstable FROM ({resample_to_grid_sql(RESTART_SAMPLES)}) GROUP BY pod, ts"""

POD_STATUS = f"""
SELECT row_number() OVER (ORDER BY grid.pod, grid.series_id) AS row_no, grid.pod, namespace,
       labels['cluster'] AS cluster, grid.value AS ready, CASE WHEN ready < 1 THEN 'red' ELSE 'green' END AS status
FROM ({resample_to_grid_sql(READINESS_SAMPLES)}) grid JOIN ({SAMPLES}) raw ON raw.series_id = grid.series_id AND raw.ts = sample_ts
WHERE epoch_us(grid.ts) = {_LATEST_STEP_MICROS}"""

MEMORY_TRENDS = f"""
SELECT pod, make_timestamptz(epoch_us(ts) // 900000000 * 900000000) AS window_start, count(*) AS n_points,
       CASE WHEN min(memory_bytes) < max(memory_bytes) THEN round(regr_slope(memory_bytes, minutes), 6) ELSE 0 END
           AS bytes_per_minute,
       CASE WHEN min(memory_bytes) < max(memory_bytes) THEN round(regr_r2(memory_bytes, minutes), 6) END AS r_squared,
       coalesce(bytes_per_minute > 0 AND r_squared >= 0.9, false) AS leaking
FROM (SELECT *, epoch(ts) % 900 / 60 AS minutes FROM ({MEMORY_BY_POD}))
GROUP BY pod, window_start HAVING count(*) >= 20"""

LATEST_PANEL_VALUES = f"""
WITH compliance AS ({SLO_COMPLIANCE}),
figures(panel, ts, value, status) AS (
    SELECT 'pods_running', ts, ready_pods, status FROM ({READY_PODS})
    UNION ALL SELECT 'active_alerts', ts, active_alerts, status FROM ({ACTIVE_ALERTS})
    UNION ALL SELECT 'cpu_pressure', ts, cpu_per_pod, status FROM ({CPU_PRESSURE})
    UNION ALL SELECT 'sli', tick, sli, sli_status FROM compliance
    UNION ALL SELECT 'budget_remaining', tick, budget_remaining, remaining_status FROM compliance
    UNION ALL SELECT 'budget_consumed', tick, budget_consumed, consumed_status FROM compliance)
SELECT panel, ts, value, status
FROM (SELECT unnest(['pods_running', 'active_alerts', 'cpu_pressure', 'sli', 'budget_remaining', 'budget_consumed'])
             AS panel)
LEFT JOIN (SELECT * FROM figures WHERE value IS NOT NULL AND epoch_us(ts) BETWEEN {_LATEST_STEP_MICROS} - 3600000000 AND {_LATEST_STEP_MICROS})
     USING (panel)
QUALIFY row_number() OVER (PARTITION BY panel ORDER BY ts DESC) = 1"""
