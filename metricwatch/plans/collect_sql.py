"""DuckDB SQL reference queries for the collection jobs."""

from metricwatch.plans.features_sql import (
    IS_POD_METRIC,
    forward_fill_sql,
    rolling_stats_sql,
)
from metricwatch.plans.scrapes_sql import (
    POD_METRIC_VALUES,
    remove_rounding_noise_sql,
    pivot_metrics_sql,
)
from metricwatch.vocabulary import POD_METRICS, REQUIRED_METRICS, ROLLING_COLUMNS

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _validated_response_ctes(table: str, field: str, pairs_expr: str) -> str:
    """Build the CTEs ``judged`` (one row per response, with its outcome) and ``pairs`` (one per timestamp/value pair)."""
    return f"""
    WITH documents AS (
        SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM {table}),
    series AS (SELECT response_id, unnest(json_extract(doc, '$.data.result[*]')) AS one FROM documents),
    pairs AS (
        SELECT response_id, coalesce(json_extract_string(one, '$.metric.pod'), 'unknown') AS pod,
               unnest({pairs_expr}) AS pair
        FROM series),
    flawed AS (
        SELECT response_id FROM series
        WHERE (json_type(one, '$.metric') = 'OBJECT' AND json_type(one, '$.{field}') = 'ARRAY') IS NOT TRUE
        UNION
        SELECT response_id FROM pairs
        WHERE (json_array_length(pair) = 2 AND json_type(pair, '$[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
               AND json_type(pair, '$[1]') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(pair, '$[1]'), '{DECIMAL_PATTERN}|NaN|[+-]Inf')) IS NOT TRUE),
    judged AS (
        SELECT *, CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN json_extract_string(doc, '$.status') IS DISTINCT FROM 'success' THEN 'error'
            WHEN json_type(doc, '$.data.result') IS DISTINCT FROM 'ARRAY'
                 OR response_id IN (SELECT response_id FROM flawed) THEN 'malformed'
            WHEN response_id IN (SELECT response_id FROM pairs) THEN 'ok'
            ELSE 'empty' END AS outcome
        FROM documents)"""


_RANGE_CTES = _validated_response_ctes(
    "range_responses", "values", "json_extract(one, '$.values[*]')"
)
_INSTANT_CTES = _validated_response_ctes(
    "instant_responses", "value", "[json_extract(one, '$.value')]"
)
_POINTS_FRAGMENT = """
    pod, make_timestamptz(round(TRY_CAST(json_extract_string(pair, '$[0]') AS DOUBLE) * 1000)::BIGINT * 1000) AS ts,
    TRY_CAST(nullif(json_extract_string(pair, '$[1]'), 'NaN') AS DOUBLE) AS value
    FROM judged JOIN pairs USING (response_id) WHERE outcome = 'ok'"""

RANGE_POINTS = f"{_RANGE_CTES} SELECT response_id, run_id, metric, {_POINTS_FRAGMENT}"

INSTANT_POINTS = f"{_INSTANT_CTES} SELECT response_id, metric, {_POINTS_FRAGMENT}"

COLLECTION_MANIFEST = f"""{_RANGE_CTES},
counts AS (
    SELECT response_id, any_value(json_array_length(doc, '$.data.result'))::BIGINT AS n_series FROM judged
    WHERE outcome IN ('ok', 'empty') GROUP BY response_id),
totals AS (
    SELECT response_id, n_series, count(pair) AS n_points,
           count(*) FILTER (json_extract_string(pair, '$[1]') = 'NaN') AS n_missing
    FROM counts LEFT JOIN pairs USING (response_id) GROUP BY response_id, n_series)
SELECT response_id, run_id, metric, outcome, n_series, n_points, n_missing
FROM judged LEFT JOIN totals USING (response_id)"""

_HAS_REQUIRED_METRICS = " AND ".join(
    f"({name} IS NOT NULL OR NOT list_contains(present, '{name}'))"
    for name in REQUIRED_METRICS
)
_NULL_IF_ABSENT = ", ".join(
    f"CASE WHEN list_contains(present, '{metric}') THEN {name} END AS {name}"
    for metric, (base, rolling) in zip(POD_METRICS, ROLLING_COLUMNS.items())
    for name in (base, *rolling)
)


def _run_feature_ctes(points_query: str) -> str:
    """Build the CTEs that compute ``features`` from each collection run's points."""
    return f"""
    WITH points AS ({points_query}),
    coverage AS (SELECT run_id, list(DISTINCT metric) AS present FROM points GROUP BY run_id),
    joined AS (
        SELECT *, {_HAS_REQUIRED_METRICS} AS kept
        FROM ({forward_fill_sql(pivot_metrics_sql("SELECT * FROM points", "run_id, pod"), "run_id, pod")}) JOIN coverage USING (run_id)),
    features AS (
        SELECT * EXCLUDE (present) REPLACE ({_NULL_IF_ABSENT})
        FROM ({rolling_stats_sql("SELECT * FROM joined WHERE kept", "run_id, pod")}) JOIN coverage USING (run_id))"""


_RUN_FEATURE_CTES = _run_feature_ctes(
    f"SELECT * FROM ({RANGE_POINTS}) SEMI JOIN collection_runs USING (run_id) WHERE {IS_POD_METRIC}"
)

COLLECTED_FEATURES = f"""{_RUN_FEATURE_CTES}
SELECT features.*, label, collected_at FROM features JOIN collection_runs USING (run_id)"""

_LATEST_STEP_MICROS = (
    "(SELECT max(epoch_us(ts)) // 15000000 * 15000000 FROM metric_samples)"
)
_WINDOW_POINTS = f"""
SELECT *, 0 AS run_id FROM ({POD_METRIC_VALUES}) WHERE epoch_us(ts) BETWEEN {_LATEST_STEP_MICROS} - 1800000000 AND {_LATEST_STEP_MICROS}"""

COLLECTED_WINDOW = f"""{_run_feature_ctes(_WINDOW_POINTS)}
SELECT strftime(make_timestamp({_LATEST_STEP_MICROS}), 'metrics_normal_%Y%m%d_%H%M%S.csv') AS file_name, * EXCLUDE (run_id),
       'normal' AS label, make_timestamptz({_LATEST_STEP_MICROS}) AS collected_at
FROM ({remove_rounding_noise_sql("SELECT * FROM features")})"""

RUN_AUDIT = f"""{_RUN_FEATURE_CTES},
answered AS (
    SELECT run_id, count(DISTINCT metric) AS n_answered FROM ({COLLECTION_MANIFEST})
    WHERE outcome IN ('ok', 'empty') AND {IS_POD_METRIC} GROUP BY run_id),
counted AS (SELECT run_id, count(*) AS n_joined, count(*) FILTER (kept) AS n_saved FROM joined GROUP BY run_id)
SELECT run_id, label, coalesce(n_answered, 0) AS metrics_answered, coalesce(len(present), 0) AS metrics_present,
       coalesce(n_joined, 0) AS joined_rows, coalesce(n_joined - n_saved, 0) AS dropped_rows,
       coalesce(n_saved, 0) AS saved_rows,
       CASE WHEN metrics_answered = 0 THEN 'aborted' WHEN metrics_present = 0 THEN 'empty' ELSE 'saved' END AS outcome
FROM collection_runs LEFT JOIN answered USING (run_id) LEFT JOIN coverage USING (run_id)
LEFT JOIN counted USING (run_id)"""
