"""DuckDB reference queries for the exploration jobs."""

from metricwatch.vocabulary import FEATURE_COLUMNS


def unpivot_features_sql(
    source_sql: str, id_columns: str, features: tuple[str, ...]
) -> str:
    """Build SQL that unpivots features into ``feature``, ``feature_no`` and ``value`` (NULL if non-finite)."""
    value_exprs = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END" for name in features
    )
    return f"""
    SELECT {id_columns}, unnest({list(features)}) AS feature, unnest(range({len(features)}))::INT AS feature_no,
           unnest([{value_exprs}]) AS value
    FROM ({source_sql})"""


_FEATURE_VALUES = unpivot_features_sql(
    "SELECT * FROM feature_rows", "row_id, label", FEATURE_COLUMNS
)

FEATURE_SUMMARY = f"""
SELECT label, feature, count(value) AS n, round(avg(value), 4) AS mean, round(stddev_samp(value), 4) AS std,
       round(min(value), 4) AS min_value, round(quantile_cont(value, 0.25), 4) AS p25,
       round(quantile_cont(value, 0.5), 4) AS p50, round(quantile_cont(value, 0.75), 4) AS p75,
       round(max(value), 4) AS max_value
FROM ({_FEATURE_VALUES}) WHERE feature <> 'pod_ready' GROUP BY label, feature"""

LABEL_STATS = """
SELECT label, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs, count(DISTINCT pod) AS n_pods,
       count(*) / sum(count(*)) OVER () AS share, row_number() OVER (ORDER BY count(*) DESC, label)::INT AS label_rank,
       (sum(count(*)) OVER ())::BIGINT AS total_rows,
       (SELECT avg((label = 'anomaly')::INT) FROM feature_rows) AS anomaly_rate
FROM feature_rows GROUP BY label"""

ANOMALY_WINDOWS = """
SELECT run_id, min(ts) AS window_start, max(ts) AS window_end, count(*) AS n_rows, count(DISTINCT pod) AS n_pods,
       min(min(ts)) OVER () AS overall_start, max(max(ts)) OVER () AS overall_end
FROM feature_rows WHERE label = 'anomaly' GROUP BY run_id"""

# Append an all-NULL row so that every feature pair appears even when the table is empty.
_FEATURES_WITH_NULL_ROW = (
    "SELECT * FROM feature_rows UNION ALL BY NAME SELECT NULL AS row_id"
)

CORRELATIONS = f"""
WITH cells AS ({unpivot_features_sql(_FEATURES_WITH_NULL_ROW, "row_id", FEATURE_COLUMNS)})
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
       CASE WHEN min(a.value) FILTER (b.value IS NOT NULL) < max(a.value) FILTER (b.value IS NOT NULL)
             AND min(b.value) FILTER (a.value IS NOT NULL) < max(b.value) FILTER (a.value IS NOT NULL)
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.row_id IS NOT DISTINCT FROM b.row_id GROUP BY a.feature, b.feature"""

USAGE_TIMELINE = """
SELECT row_id, pod, row_number() OVER (PARTITION BY pod ORDER BY ts, row_id) AS point_no,
       make_timestamptz(epoch_us(ts) - 18000000000) AS shifted_ts, cpu_usage_rate,
       memory_working_set_bytes / 1e6 AS memory_mb, label
FROM feature_rows"""

EARLIEST_ROWS = """
SELECT row_number() OVER (ORDER BY ts, row_id)::INT AS row_no, * EXCLUDE (run_id)
FROM feature_rows QUALIFY row_no <= 5"""
