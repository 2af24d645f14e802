"""DuckDB SQL equivalents of the streaming ingestion jobs' final results."""

from metricwatch.plans.collect_sql import RANGE_POINTS
from metricwatch.plans.scrapes_sql import (
    CPU_SAMPLES,
    IS_VALID_SAMPLE,
    SAMPLES,
    counter_rates_sql,
)

LIVE_CPU_RATES = f"""
SELECT ts AS tick, pod, sum(rate) AS cpu_cores, count(*) AS n_series
FROM ({counter_rates_sql(CPU_SAMPLES, step=30, live=True)}) GROUP BY ts, pod"""

CURRENT_POINTS = f"""
SELECT pod, ts, metric, value, response_id, received_at
FROM ({RANGE_POINTS}) JOIN (SELECT DISTINCT response_id, received_at FROM range_responses) USING (response_id)
QUALIFY row_number() OVER (
    PARTITION BY pod, ts, metric ORDER BY received_at DESC, response_id DESC, value DESC NULLS LAST) = 1"""

FEED_LATENESS = """
SELECT make_timestamptz(epoch_us(ts) // 300000000 * 300000000) AS window_start, metric, count(*) AS n_points,
       count(*) FILTER (delay <= 30) AS n_prompt, count(*) FILTER (delay > 30 AND delay <= 300) AS n_late,
       count(*) FILTER (delay > 300) AS n_too_late, count(*) FILTER (deliveries > 1) AS n_redelivered,
       max(delay) AS max_delay_seconds
FROM (SELECT ts, metric, (epoch_us(min(received_at)) - epoch_us(ts)) / 1e6 AS delay,
             count(DISTINCT received_at) AS deliveries
      FROM live_points GROUP BY pod, ts, metric)
GROUP BY window_start, metric"""

POD_STATES = f"""
SELECT cluster, namespace, pod, min(ts) OVER own AS first_seen, ts AS last_seen, value AS ready,
       CASE WHEN value IS NULL THEN 'gone' WHEN value >= 1 THEN 'ready' ELSE 'not_ready' END AS state
FROM (SELECT coalesce(nullif(labels['cluster'], ''), 'unknown') AS cluster,
             coalesce(nullif(namespace, ''), 'unknown') AS namespace, pod, series_id, ts, value
      FROM ({SAMPLES}) WHERE metric = 'kube_pod_status_ready' AND labels['condition'] = 'true' AND {IS_VALID_SAMPLE})
WINDOW own AS (PARTITION BY cluster, namespace, pod)
QUALIFY row_number() OVER (PARTITION BY cluster, namespace, pod ORDER BY ts DESC, series_id DESC) = 1"""
