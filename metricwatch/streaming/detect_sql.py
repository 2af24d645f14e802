"""DuckDB SQL equivalents of the streaming detector's final results."""

from metricwatch.plans.detect_sql import (
    detection_events_sql,
    latest_features_sql,
    tick_features_sql,
)
from metricwatch.plans.scrapes_sql import (
    explode_to_ticks_sql,
    pivot_metrics_sql,
    pod_metric_values_sql,
)

LIVE_FEATURES = tick_features_sql(live=True)

LIVE_EVENTS = detection_events_sql(LIVE_FEATURES, "0.58")


def _samples_as_of_tick(samples: str) -> str:
    """Build SQL for the samples received by each tick, rekeying ``pod`` as a (pod, tick) struct."""
    samples_by_tick_sql = explode_to_ticks_sql(samples, 30, live=True, minutes=10)
    return f"SELECT * EXCLUDE (tick) REPLACE (struct_pack(name := pod, seen_at := tick) AS pod) FROM ({samples_by_tick_sql})"


_AS_OF_TICK_VALUES = f"""
SELECT v.pod.seen_at AS tick, v.pod.name AS pod, ts, metric, value FROM ({pod_metric_values_sql(_samples_as_of_tick)}) v
WHERE epoch(v.pod.seen_at) - epoch(ts) BETWEEN 0 AND 300"""

LIVE_SCRAPE_EVENTS = detection_events_sql(
    latest_features_sql(pivot_metrics_sql(_AS_OF_TICK_VALUES, "tick, pod")), "0.58"
)
