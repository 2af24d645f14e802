"""DuckDB reference SQL for the final on-call log."""

from metricwatch.plans.detect_sql import log_lines_sql
from metricwatch.streaming.detect_sql import LIVE_EVENTS

ON_CALL_LOG = f"""
WITH logged AS MATERIALIZED ({LIVE_EVENTS}),
every_tick AS (
    SELECT make_timestamptz(micros) AS tick, row_number() OVER (ORDER BY micros) AS iteration
    FROM (SELECT unnest(range(min(epoch_us(tick)), max(epoch_us(tick)) + 1, 30000000)) AS micros FROM logged)),
ticks AS (
    SELECT tick, iteration, count(pod) AS n_pods, count(*) FILTER (is_anomaly) AS n_confirmed,
           string_agg(printf('%g', anomaly_score), ', ' ORDER BY pod) FILTER (is_anomaly) AS scores
    FROM every_tick LEFT JOIN logged USING (tick) GROUP BY tick, iteration)
SELECT tick, iteration, line_no + 1 AS line_no, 'event' AS kind, pod, line
FROM ({log_lines_sql("SELECT * FROM logged")}) JOIN ticks USING (tick)
UNION ALL SELECT tick, iteration, 1, 'skipped', NULL, 'No data available for inference, skipping'
FROM ticks WHERE n_pods = 0
UNION ALL SELECT tick, iteration, 1, 'header', NULL,
    strftime(make_timestamp(epoch_us(tick)), '[%H:%M:%S]')
        || printf(' Iteration %d — %d pods evaluated', iteration, n_pods)
FROM ticks WHERE n_pods > 0
UNION ALL SELECT tick, iteration, n_pods + 2, 'warning', NULL,
    printf('CONFIRMED ANOMALIES: %d pods | scores: [%s]', n_confirmed, scores)
FROM ticks WHERE n_confirmed > 0"""
