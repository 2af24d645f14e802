"""DuckDB SQL equivalents of the SLO jobs."""

from metricwatch.plans.collect_sql import DECIMAL_PATTERN
from metricwatch.plans.scrapes_sql import explode_to_ticks_sql, counter_rates_sql

_REPLICA_COUNTS = "SELECT DISTINCT * FROM deployment_replicas WHERE available IS NOT NULL AND desired IS NOT NULL"


def _latest_replicas_sql(live: bool) -> str:
    return f"""
    SELECT * FROM ({explode_to_ticks_sql(f"{_REPLICA_COUNTS} AND namespace = 'apps'", 300, live)})
    QUALIFY row_number() OVER (PARTITION BY tick, deployment_id ORDER BY ts DESC) = 1"""


def availability_sql(live: bool) -> str:
    """Build the pod availability query. With ``live``, each tick excludes late-arriving samples."""
    return f"""
    SELECT *, available / nullif(desired, 0) AS sli,
           CASE WHEN sli IS NOT NULL THEN least(greatest(1 - sli, 0), 1) END AS unavailability,
           CASE WHEN sli <= 0.995 THEN 0 WHEN sli > 0.995 THEN 1 - unavailability / (1 - 0.995::DOUBLE) END
               AS budget_remaining
    FROM (SELECT tick, count(*) AS n_deployments, sum(available)::BIGINT AS available, sum(desired)::BIGINT AS desired
          FROM ({_latest_replicas_sql(live)}) GROUP BY tick)"""


def breaching_ticks_sql(availability_table: str) -> str:
    """Build a query for ticks below the SLO target, with ``active_since`` as the start of each contiguous breach."""
    return f"""
    SELECT tick, sli, min(tick) OVER (PARTITION BY island) AS active_since
    FROM (SELECT *, epoch_us(tick) // 300000000 - row_number() OVER (ORDER BY tick) AS island
          FROM {availability_table} WHERE sli < 0.995)"""


def _service_rates_sql(metric: str, label: str) -> str:
    samples_sql = f"""
    SELECT DISTINCT series_id, coalesce(nullif(service, ''), 'unknown') AS service, {label}, ts, value
    FROM http_samples WHERE metric = '{metric}' AND namespace = 'apps'"""
    return f"SELECT * RENAME (ts AS tick) FROM ({counter_rates_sql(samples_sql, f'series_id, service, {label}', 300)})"


AVAILABILITY = availability_sql(live=False)

ALERT_STATES = f"""
WITH recorded AS ({AVAILABILITY})
SELECT make_timestamptz(micros) AS ts, 'PodAvailabilitySLOBreach' AS alert,
       CASE WHEN active_since IS NULL THEN 'inactive' WHEN micros - epoch_us(active_since) < 120000000 THEN 'pending'
            ELSE 'firing' END AS state,
       active_since, 'critical' AS severity, 'pod-availability' AS slo, sli,
       CASE WHEN active_since IS NOT NULL THEN
            'Pod availability is ' || (sli * 100)::VARCHAR::DECIMAL(18, 2) || '%, short of its objective.' END
           AS description
FROM (SELECT tick, sli, epoch_us(tick) + unnest(range(0, 300000000, 15000000)) AS micros FROM recorded)
LEFT JOIN (SELECT tick, active_since FROM ({breaching_ticks_sql("recorded")})) USING (tick)"""

HTTP_AVAILABILITY = f"""
SELECT service, tick, sum(rate) AS request_rate, coalesce(sum(rate) FILTER (code LIKE '5%'), 0) AS error_rate,
       1 - error_rate / nullif(request_rate, 0) AS availability, round(availability, 9) < 0.99 AS breached
FROM ({_service_rates_sql("http_requests_total", "code")}) GROUP BY service, tick"""

HTTP_LATENCY = f"""
WITH summed AS (
    SELECT service, tick, CASE WHEN regexp_full_match(le, '{DECIMAL_PATTERN}|[+]Inf') THEN TRY_CAST(le AS DOUBLE) END AS bound,
           sum(rate) AS rate
    FROM ({_service_rates_sql("http_request_duration_seconds_bucket", "le")}) WHERE bound > 0 GROUP BY ALL),
listed AS (
    SELECT service, tick, list(bound ORDER BY bound) AS bounds, list(raised ORDER BY bound) AS sums
    FROM (SELECT *, max(rate) OVER (PARTITION BY service, tick ORDER BY bound) AS raised FROM summed)
    GROUP BY service, tick HAVING isinf(max(bound)) AND count(*) >= 2),
shared AS (SELECT *, [total / nullif(sums[-1], 0) FOR total IN sums] AS shares FROM listed),
located AS (
    SELECT *, list_position([round(part, 9) >= 0.95 FOR part IN shares], true) AS i,
           len([bound FOR bound IN bounds IF bound <= 0.5]) AS n_fast
    FROM shared)
SELECT service, tick, sums[-1] AS request_rate,
       CASE WHEN i = len(bounds) THEN bounds[-2] WHEN i = 1 THEN bounds[1] * 0.95 / shares[1]
            ELSE bounds[i - 1] + (bounds[i] - bounds[i - 1]) * (0.95 - shares[i - 1]) / (shares[i] - shares[i - 1]) END
           AS p95_seconds,
       CASE WHEN n_fast > 0 THEN shares[n_fast] END AS share_fast
FROM located"""

_INDICATORS = f"""
SELECT *, round(least(greatest(1 - value, 0), 1), 12) AS loss
FROM (SELECT 'pod-availability' AS slo, 'apps' AS scope, 0.995::DOUBLE AS target, tick, sli AS value
      FROM ({AVAILABILITY})
      UNION ALL SELECT 'http-availability', service, 0.99, tick, availability FROM ({HTTP_AVAILABILITY})
      UNION ALL SELECT 'http-latency', service, 0.95, tick, share_fast FROM ({HTTP_LATENCY}))
WHERE value IS NOT NULL"""

_BURN_RATE_SELECT_LIST = ", ".join(
    f"""avg(loss) OVER (PARTITION BY slo, scope ORDER BY epoch(tick) RANGE {seconds - 1} PRECEDING) / (1 - target)
        AS burn_{name}"""
    for name, seconds in (("5m", 300), ("30m", 1800), ("1h", 3600), ("6h", 21600))
)

BURN_RATES = f"""
SELECT *, CASE WHEN round(burn_5m, 6) > 14.4 AND round(burn_1h, 6) > 14.4 THEN 'critical'
               WHEN round(burn_30m, 6) > 6 AND round(burn_6h, 6) > 6 THEN 'warning' ELSE 'ok' END AS severity
FROM (SELECT slo, scope, tick, {_BURN_RATE_SELECT_LIST} FROM ({_INDICATORS}))"""

TRAILING_BUDGET = f"""
SELECT tick, count(sli) OVER month AS n_ticks, 5 * coalesce(sum(unavailability) OVER month, 0) AS downtime_minutes,
       least(downtime_minutes / 216, 1) AS budget_consumed, 1 - budget_consumed AS budget_remaining
FROM (SELECT tick, sli, unavailability FROM ({AVAILABILITY}))
WINDOW month AS (ORDER BY epoch(tick) RANGE {30 * 86400 - 1} PRECEDING)"""

BUDGET_REPORT = f"""
SELECT slo, scope, target, round((1 - target) * 43200)::INT AS budget_minutes, count(*) AS n_ticks,
       count(*) FILTER (round(value, 9) < target) AS breach_ticks, 1 - avg(loss) AS attainment,
       5 * sum(loss) AS spent_minutes, greatest(1 - spent_minutes / budget_minutes, 0) AS budget_remaining
FROM (SELECT * FROM ({_INDICATORS}) QUALIFY epoch(tick) > max(epoch(tick)) OVER () - 30 * 86400)
GROUP BY slo, scope, target"""

DEPLOYMENT_SHORTFALLS = f"""
SELECT make_timestamp(epoch_us(tick))::DATE AS day, deployment_id, arg_max(deployment, ts) AS deployment,
       count(*) AS n_ticks, count(*) FILTER (shortfall > 0) AS short_ticks,
       (5 * sum(shortfall))::BIGINT AS missing_replica_minutes,
       coalesce(sum(5 * shortfall / nullif(all_desired, 0)), 0) AS downtime_minutes
FROM (SELECT *, greatest(desired::BIGINT - available, 0) AS shortfall,
             sum(desired) OVER (PARTITION BY tick) AS all_desired
      FROM ({_latest_replicas_sql(live=False)}))
GROUP BY day, deployment_id"""

DEPLOYMENT_BREACHES = f"""
WITH judged AS (SELECT *, desired > 0 AND available / desired < 0.995 AS breached FROM ({_REPLICA_COUNTS})),
marked AS (
    SELECT *, (lag(breached) OVER own AND epoch_us(ts) - epoch_us(lag(ts) OVER own) <= 300000000) IS NOT TRUE AS opens
    FROM judged WINDOW own AS (PARTITION BY deployment_id ORDER BY ts))
SELECT deployment_id, started_at, arg_min(namespace, ts) AS namespace, arg_min(deployment, ts) AS deployment,
       min(ts) FILTER (epoch_us(ts) - epoch_us(started_at) >= 120000000) AS fired_at, max(ts) AS last_breach_at,
       count(*) AS n_readings, min(available / desired) AS worst_ratio
FROM (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY deployment_id ORDER BY ts) AS started_at
      FROM marked WHERE breached)
GROUP BY deployment_id, started_at"""
