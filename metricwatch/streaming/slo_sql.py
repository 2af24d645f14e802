"""DuckDB reference SQL for the final results of the streaming SLO jobs."""

from metricwatch.plans.detect_sql import budget_impacts_sql
from metricwatch.plans.slo_sql import availability_sql, breaching_ticks_sql
from metricwatch.streaming.detect_sql import LIVE_EVENTS

LIVE_AVAILABILITY = availability_sql(live=True)

ALERT_CHANGES = f"""
WITH recorded AS ({LIVE_AVAILABILITY}),
breaches AS (
    SELECT active_since, arg_min(sli, tick) AS first_sli, make_timestamptz(epoch_us(max(tick)) + 300000000) AS ended
    FROM ({breaching_ticks_sql("recorded")}) GROUP BY active_since)
SELECT active_since, 'pending' AS state, active_since AS ts, first_sli AS sli FROM breaches
UNION ALL SELECT active_since, 'firing', make_timestamptz(epoch_us(active_since) + 120000000), first_sli FROM breaches
UNION ALL SELECT active_since, 'resolved', ended, sli FROM breaches LEFT JOIN recorded ON tick = ended"""

LIVE_IMPACTS = budget_impacts_sql(LIVE_EVENTS, LIVE_AVAILABILITY)
