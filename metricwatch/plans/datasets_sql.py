"""DuckDB SQL reference queries for the CSV and feature store jobs."""

from metricwatch.plans.collect_sql import DECIMAL_PATTERN
from metricwatch.vocabulary import FEATURE_COLUMNS

_FEATURE_SELECT_LIST = ", ".join(FEATURE_COLUMNS)
_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)


def _csv_field_expr(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _parse_double_expr(name: str) -> str:
    return f"CASE WHEN regexp_full_match({_csv_field_expr(name)}, '{DECIMAL_PATTERN}|-?inf') THEN TRY_CAST({_csv_field_expr(name)} AS DOUBLE) END"


def _parse_timestamp_expr(name: str) -> str:
    field_expr = _csv_field_expr(name)
    return f"CASE WHEN regexp_full_match({field_expr}, '{_TIMESTAMP_PATTERN}') THEN TRY_CAST({field_expr} || 'Z' AS TIMESTAMPTZ) END"


_PARSED_LINES = rf"""
WITH files AS (
    SELECT path, regexp_split_to_array(content, '\r?\n') AS lines FROM feature_files
    WHERE regexp_matches(path, '(^|/)metrics_[^/]*\.csv$')),
split AS (
    SELECT path, string_split(lines[1], ',') AS header, generate_subscripts(lines, 1) AS line_no,
           string_split(unnest(lines), ',') AS cells
    FROM files),
typed AS (
    SELECT path, line_no, {_parse_timestamp_expr("timestamp")} AS ts, {_csv_field_expr("pod")} AS pod,
           {", ".join(f"{_parse_double_expr(name)} AS {name}" for name in FEATURE_COLUMNS)},
           {_csv_field_expr("label")} AS label, {_parse_timestamp_expr("collected_at")} AS collected_at
    FROM split WHERE line_no > 1 AND len(cells) = len(header))
SELECT * FROM typed WHERE pod <> '' AND label <> '' AND ts IS NOT NULL AND collected_at IS NOT NULL"""

LOADED_FILES = f"SELECT * EXCLUDE (line_no) FROM ({_PARSED_LINES})"

FEATURE_STORE = f"""
SELECT pod, ts, {_FEATURE_SELECT_LIST}, label, collected_at, source
FROM (SELECT *, 'stored' AS source FROM feature_rows UNION ALL BY NAME SELECT *, 'landed' AS source FROM ({_PARSED_LINES}))
QUALIFY row_number() OVER (
    PARTITION BY pod, ts
    ORDER BY collected_at DESC, source = 'landed' DESC, row_id DESC, path DESC, line_no DESC) = 1"""

EXPORTED_RUNS = f"""
SELECT run_id,
       'metrics_' || label || strftime(make_timestamp(epoch_us(collected_at)), '_%Y%m%d_%H%M%S.csv') AS file_name,
       ts, pod, {_FEATURE_SELECT_LIST}, label, collected_at
FROM feature_rows"""
