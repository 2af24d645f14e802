"""DuckDB reference queries for feature selection and robust scaling."""

from metricwatch.plans.explore_sql import unpivot_features_sql
from metricwatch.vocabulary import MODEL_FEATURES

USABLE_ROWS = f"SELECT * FROM feature_rows WHERE {' AND '.join(f'isfinite({name})' for name in MODEL_FEATURES)}"

MODEL_INPUT = f"""
SELECT row_id, [{", ".join(MODEL_FEATURES)}] AS features, (label = 'anomaly')::INT AS is_anomaly FROM ({USABLE_ROWS})"""

ROBUST_SCALER = f"""
SELECT feature, feature_no, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS center,
       quantile_cont(value, 0.75) AS q3, CASE WHEN q3 = q1 THEN 1 ELSE q3 - q1 END AS scale
FROM (SELECT unnest({list(MODEL_FEATURES)}) AS feature, unnest(range({len(MODEL_FEATURES)}))::INT AS feature_no)
LEFT JOIN ({unpivot_features_sql(f"{USABLE_ROWS} AND label <> 'anomaly'", "row_id", MODEL_FEATURES)})
     USING (feature, feature_no)
GROUP BY feature, feature_no"""

_SCALED_SELECT_LIST = ", ".join(
    f"""({name} - (SELECT center FROM scaler WHERE feature = '{name}'))
        / (SELECT scale FROM scaler WHERE feature = '{name}') AS {name}"""
    for name in MODEL_FEATURES
)

SCALED_ROWS = f"WITH scaler AS MATERIALIZED ({ROBUST_SCALER}) SELECT row_id, label, {_SCALED_SELECT_LIST} FROM ({USABLE_ROWS})"
