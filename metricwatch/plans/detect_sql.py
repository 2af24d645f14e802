"""DuckDB SQL reference queries for the replay jobs, recomputing each tick from its own points."""

from metricwatch.plans.evaluate_sql import (
    model_version_sql,
    anomaly_scores_sql,
    severity_expr,
)
from metricwatch.plans.explore_sql import unpivot_features_sql
from metricwatch.plans.features_sql import feature_rows_sql, latest_metrics_sql
from metricwatch.plans.scrapes_sql import (
    POD_METRIC_VALUES,
    SAMPLES,
    explode_to_ticks_sql,
    resample_to_grid_sql,
)
from metricwatch.plans.slo_sql import AVAILABILITY
from metricwatch.vocabulary import MODEL_FEATURES

_PRODUCTION_MODEL = model_version_sql("list_contains(aliases, 'prod')")


def latest_features_sql(matrix_query: str) -> str:
    """Return SQL for the latest feature row per tick and pod, computed from that tick's metric matrix."""
    return f"""
    SELECT * FROM ({feature_rows_sql(matrix_query, "tick, pod")})
    QUALIFY row_number() OVER (PARTITION BY tick, pod ORDER BY ts DESC) = 1"""


def tick_features_sql(live: bool, points: str = "SELECT * FROM live_points") -> str:
    """Apply ``latest_features_sql`` to ``points``; if ``live``, use only the points received by each tick."""
    return latest_features_sql(
        latest_metrics_sql(explode_to_ticks_sql(points, 30, live), "tick, pod")
    )


def detection_events_sql(features_query: str, threshold: str) -> str:
    """Return SQL for the detection events produced by the production model."""
    return f"""
    SELECT * REPLACE (round(anomaly_score, 4) AS anomaly_score)
    FROM (SELECT tick, pod, anomaly_score, detected AS hit,
                 count(*) FILTER (detected) OVER (PARTITION BY pod, misses ORDER BY tick) AS consecutive,
                 consecutive >= 3 AS is_anomaly,
                 CASE WHEN detected AND consecutive < 3 THEN 'pending' ELSE {severity_expr(threshold)} END AS severity
          FROM (SELECT *, count(*) FILTER (NOT detected) OVER (PARTITION BY pod ORDER BY tick) AS misses
                FROM ({anomaly_scores_sql(features_query, _PRODUCTION_MODEL)})))"""


def budget_impacts_sql(events_query: str, availability_query: str) -> str:
    """Return SQL that as-of joins confirmed anomalies to the latest availability record at most five minutes old."""
    return f"""
    SELECT e.tick, pod, anomaly_score, severity, r.tick AS sli_tick, sli, budget_remaining,
           CASE WHEN sli IS NULL THEN 'unknown' WHEN sli < 0.995 THEN 'breaching' WHEN sli < 1 THEN 'burning'
                ELSE 'none' END AS impact
    FROM (SELECT * FROM ({events_query}) WHERE is_anomaly) e
    LEFT JOIN ({availability_query}) r ON epoch(r.tick) BETWEEN epoch(e.tick) - 300 AND epoch(e.tick)
    QUALIFY row_number() OVER (PARTITION BY e.tick, pod ORDER BY r.tick DESC) = 1"""


REPLAYED_EVENTS = detection_events_sql(tick_features_sql(live=False), "0.5")

_SCRAPED_POINTS = f"SELECT *, ts AS received_at FROM ({POD_METRIC_VALUES})"

SCRAPE_EVENTS = detection_events_sql(
    tick_features_sql(live=False, points=_SCRAPED_POINTS), "0.5"
)

FEATURE_DRIFT = f"""
SELECT make_timestamptz(epoch_us(tick) // 3600000000 * 3600000000) AS hour_start, feature, count(*) AS n_rows,
       avg((scaled < -2)::INT) AS share_below, avg((scaled > 2)::INT) AS share_above,
       4 * count(*) FILTER (abs(scaled) > 2) > count(*) AS drifted
FROM (SELECT *, (value - center) / scale AS scaled
      FROM ({unpivot_features_sql(tick_features_sql(live=False), "tick", MODEL_FEATURES)})
      JOIN (SELECT unnest(scaler, recursive := true) FROM ({_PRODUCTION_MODEL})) USING (feature))
WHERE scaled IS NOT NULL GROUP BY hour_start, feature"""


def log_lines_sql(events_query: str) -> str:
    """Return SQL that formats each event as a log line, numbered within its tick."""
    return f"""
    SELECT tick, pod, row_number() OVER (PARTITION BY tick ORDER BY anomaly_score DESC, pod) AS line_no,
           count(*) OVER (PARTITION BY tick) AS pods_evaluated,
           rpad('[' || CASE WHEN severity = 'normal' THEN 'OK' ELSE upper(severity) END || ']', 10, ' ')
               || ' pod=' || short_name || repeat(' ', greatest(20 - length(short_name), 0))
               || printf(' score=%.4f', anomaly_score)
               || strftime(make_timestamp(epoch_us(tick)), ' time=%H:%M:%S') AS line
    FROM (SELECT *, split_part(pod, '-', 1) AS short_name FROM ({events_query}))"""


DETECTION_LOG = log_lines_sql(REPLAYED_EVENTS)

CONFIRMED_SUMMARY = f"""
SELECT tick, count(*) AS pods_evaluated, count(*) FILTER (severity = 'pending') AS n_pending,
       count(*) FILTER (is_anomaly) AS n_confirmed, list(pod ORDER BY pod) FILTER (is_anomaly) AS pods,
       list(anomaly_score ORDER BY pod) FILTER (is_anomaly) AS scores
FROM ({REPLAYED_EVENTS}) GROUP BY tick HAVING n_confirmed > 0"""


def _streaks_sql(events_query: str) -> str:
    return f"""
    SELECT pod, list(tick ORDER BY tick) AS hits, max(anomaly_score) AS peak_score,
           last(next_tick ORDER BY tick) AS cleared_at
    FROM (SELECT *, count(*) FILTER (NOT hit) OVER own AS misses, lead(tick) OVER own AS next_tick
          FROM ({events_query}) WINDOW own AS (PARTITION BY pod ORDER BY tick))
    WHERE hit GROUP BY pod, misses"""


def _episodes_sql(events_query: str) -> str:
    return f"""
    SELECT pod, hits[1] AS first_hit, hits[3] AS confirmed_at, hits[-1] AS last_hit, cleared_at, len(hits) AS n_hits,
           peak_score, (epoch(hits[3]) - epoch(hits[1]))::BIGINT AS seconds_to_confirm
    FROM ({_streaks_sql(events_query)}) WHERE len(hits) >= 3"""


EPISODES = _episodes_sql(REPLAYED_EVENTS)

_CAUSE_METRICS = [
    "cpu_usage_rate",
    "memory_working_set_bytes",
    "network_receive_bytes_rate",
    "restart_delta",
]
_ABLATED_FEATURES = ", ".join(
    f"if(starts_with('{name}', metric), [e.center FOR e IN scaler IF e.feature = '{name}'][1], {name}) AS {name}"
    for name in MODEL_FEATURES
)

EPISODE_CAUSES = f"""
WITH originals AS MATERIALIZED ({anomaly_scores_sql(tick_features_sql(live=False), _PRODUCTION_MODEL)}),
altered AS MATERIALIZED (
    SELECT pod, first_hit, metric, cause_no, anomaly_score AS original, [{", ".join(_CAUSE_METRICS)}][cause_no] AS level,
           {_ABLATED_FEATURES}
    FROM originals JOIN ({_episodes_sql("SELECT *, detected AS hit FROM originals")}) USING (pod)
    JOIN model_versions USING (model_id), unnest({_CAUSE_METRICS}) WITH ORDINALITY causes(metric, cause_no)
    WHERE tick BETWEEN first_hit AND last_hit)
SELECT * EXCLUDE (cause_no),
       (row_number() OVER (PARTITION BY pod, first_hit ORDER BY score_drop DESC, cause_no))::INT AS cause_rank
FROM (SELECT pod, first_hit, metric, cause_no, round(avg(original - anomaly_score), 6) AS score_drop,
             count(*) FILTER (NOT detected) AS n_cleared, max(level) AS peak_value
      FROM ({anomaly_scores_sql("SELECT * FROM altered", _PRODUCTION_MODEL)}) GROUP BY pod, first_hit, metric, cause_no)"""

_FIRING_ALERT_SAMPLES = f"""
SELECT series_id, coalesce(nullif(labels['alertname'], ''), 'unknown') AS metric, pod, ts, value FROM ({SAMPLES}) s
WHERE s.metric = 'ALERTS' AND namespace = 'apps' AND labels['alertstate'] = 'firing'"""

ALERT_LEAD_TIMES = f"""
WITH alerts AS (
    SELECT pod, metric AS alertname, min(ts) AS fired_at, max(ts) AS last_firing
    FROM (SELECT *, epoch(ts) - 15 * dense_rank() OVER (PARTITION BY pod, metric ORDER BY ts) AS stretch
          FROM ({resample_to_grid_sql(_FIRING_ALERT_SAMPLES)}))
    GROUP BY pod, metric, stretch)
SELECT coalesce(a.pod, i.pod) AS pod, alertname, fired_at, last_firing, confirmed_at, last_hit,
       CASE WHEN i.pod IS NULL THEN 'alert_only' WHEN a.pod IS NULL THEN 'detector_only' ELSE 'both' END AS outcome,
       (epoch(fired_at) - epoch(confirmed_at))::BIGINT AS lead_seconds
FROM alerts a FULL JOIN ({_episodes_sql(SCRAPE_EVENTS)}) i
    ON a.pod = i.pod AND confirmed_at <= last_firing AND epoch(fired_at) < epoch(last_hit) + 30"""

CONFIRMATION_TUNING = f"""
WITH streaks AS MATERIALIZED ({_streaks_sql(REPLAYED_EVENTS)})
SELECT required_hits::INT AS required_hits, count(pod) AS n_alerts,
       (SELECT count(*) FROM streaks) - count(pod) AS n_suppressed, count(DISTINCT pod) AS n_pods,
       coalesce(sum(len(hits) - required_hits + 1), 0)::BIGINT AS n_confirmed_rows,
       avg(epoch(hits[required_hits]) - epoch(hits[1])) AS mean_seconds_to_confirm
FROM range(1, 6) choices(required_hits) LEFT JOIN streaks ON len(hits) >= required_hits GROUP BY required_hits"""

BUDGET_IMPACTS = budget_impacts_sql(REPLAYED_EVENTS, AVAILABILITY)

INCIDENT_PRIORITIES = f"""
SELECT *, downtime_minutes / 216 AS budget_share,
       row_number() OVER (ORDER BY round(downtime_minutes, 9) DESC, peak_score DESC, pod, first_hit) AS priority
FROM (SELECT pod, first_hit, last_hit, peak_score,
             coalesce(sum(unavailability * (least(epoch(last_hit) + 30, epoch(tick) + 300)
                                            - greatest(epoch(first_hit), epoch(tick))) / 60), 0) AS downtime_minutes
      FROM ({EPISODES})
      LEFT JOIN ({AVAILABILITY}) ON epoch(tick) < epoch(last_hit) + 30 AND epoch(tick) + 300 > epoch(first_hit)
      GROUP BY pod, first_hit, last_hit, peak_score)"""
