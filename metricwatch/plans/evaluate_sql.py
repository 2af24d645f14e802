"""DuckDB SQL reference queries for the evaluation jobs, using a recursive CTE for tree traversal."""

from metricwatch.vocabulary import MODEL_FEATURES


def model_version_sql(condition: str = "true") -> str:
    """Return SQL for the latest 'pod-health' model version that satisfies ``condition``."""
    return f"SELECT * FROM model_versions WHERE model_name = 'pod-health' AND {condition} ORDER BY version DESC LIMIT 1"


def anomaly_scores_sql(features_query: str, models_query: str) -> str:
    """Return SQL adding ``model_id``, ``anomaly_score`` and ``detected`` to each row, once per model that can score it."""
    value_expr = f"[{', '.join(MODEL_FEATURES)}][list_position({list(MODEL_FEATURES)}, entry.feature)]"

    def average_path_length_expr(n: str) -> str:
        return f"""CASE WHEN {n} > 2 THEN 2 * (ln(greatest({n} - 1, 1)) + 0.5772156649) - 2 * ({n} - 1) / {n}
                        ELSE {n} - 1 END"""

    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS input_no FROM ({features_query})),
    models AS ({models_query}),
    entries AS (
        SELECT input_no, model_id, feature_no, {value_expr} AS value, (value - entry.center) / entry.scale AS scaled
        FROM numbered, (SELECT model_id, unnest(scaler) AS entry, generate_subscripts(scaler, 1) - 1 AS feature_no
                        FROM models)),
    walk AS (
        SELECT input_no, model_id, tree_no, node_no
        FROM (SELECT input_no, model_id FROM entries GROUP BY ALL HAVING bool_and(coalesce(isfinite(value), false)))
        JOIN model_nodes USING (model_id) WHERE node_no = 0
        UNION ALL
        SELECT input_no, model_id, tree_no, CASE WHEN scaled <= split THEN left_no ELSE right_no END
        FROM walk JOIN model_nodes USING (model_id, tree_no, node_no)
        JOIN entries USING (input_no, model_id, feature_no)),
    paths AS (
        SELECT input_no, model_id,
               sum((depth + {average_path_length_expr("n_rows")})::DECIMAL(38, 20))::DOUBLE / count(*) AS mean_path
        FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) WHERE feature_no = -1 GROUP BY input_no, model_id)
    SELECT numbered.* EXCLUDE (input_no), model_id,
           pow(2, -mean_path / {average_path_length_expr("sample_size")}) AS anomaly_score, anomaly_score > threshold AS detected
    FROM numbered JOIN paths USING (input_no) JOIN models USING (model_id)"""


def _model_metrics_sql(scores_query: str) -> str:
    """Return SQL for per-model counts and metrics, computing ROC AUC with the rank-sum formula."""
    return f"""
    SELECT model_id, count(*) AS n_rows, count(*) FILTER (actual) AS n_actual, count(*) FILTER (detected) AS n_detected,
           count(*) FILTER (actual AND detected) AS tp,
           (sum(mid_rank) FILTER (actual) - n_actual * (n_actual + 1) / 2) / nullif(n_actual * (n_rows - n_actual), 0)
               AS roc_auc
    FROM (SELECT *, label = 'anomaly' AS actual,
                 rank() OVER (PARTITION BY model_id ORDER BY anomaly_score)
                     + (count(*) OVER (PARTITION BY model_id, anomaly_score) - 1) / 2 AS mid_rank
          FROM ({scores_query}))
    GROUP BY model_id"""


def _precision_recall_f1_exprs(
    true_positives: str, predicted_positives: str, support: str
) -> str:
    return f"""
    coalesce({true_positives} / nullif({predicted_positives}, 0), 0) AS "precision", coalesce({true_positives} / nullif({support}, 0), 0) AS recall,
    coalesce(2 * {true_positives} / nullif({predicted_positives} + {support}, 0), 0) AS f1_score"""


def severity_expr(threshold: str) -> str:
    """Return a SQL expression that maps ``anomaly_score`` to a severity level."""
    return f"""CASE WHEN anomaly_score < {threshold} THEN 'normal'
                    WHEN anomaly_score < 1.5 * {threshold}::DOUBLE THEN 'warning' ELSE 'critical' END"""


_LATEST_MODEL_SCORES = anomaly_scores_sql(
    "SELECT * FROM feature_rows", model_version_sql()
)
_COUNT_SELECT_LIST = ", ".join(
    f"coalesce(m.{name}, 0) AS {name}" for name in ("n_rows", "n_actual", "n_detected")
)

SCORES = f"SELECT row_id, ts, pod, anomaly_score, detected, label = 'anomaly' AS actual FROM ({_LATEST_MODEL_SCORES})"

MODEL_METRICS = f"""
SELECT version, {_COUNT_SELECT_LIST}, (SELECT count(*) FROM feature_rows) - coalesce(m.n_rows, 0) AS n_skipped,
       coalesce(m.n_actual / m.n_rows, 0) AS anomaly_rate, {_precision_recall_f1_exprs("tp", "m.n_detected", "m.n_actual")},
       roc_auc
FROM ({model_version_sql()}) LEFT JOIN ({_model_metrics_sql(_LATEST_MODEL_SCORES)}) m USING (model_id)"""

VERSION_METRICS = f"""
SELECT model_id, model_name, version, list_contains(aliases, 'prod') AS is_prod, {_COUNT_SELECT_LIST},
       {_precision_recall_f1_exprs("tp", "m.n_detected", "m.n_actual")}, roc_auc
FROM model_versions
LEFT JOIN ({_model_metrics_sql(anomaly_scores_sql("SELECT * FROM feature_rows", "SELECT * FROM model_versions"))}) m USING (model_id)"""

CONTAMINATION_THRESHOLDS = f"""
WITH scored AS MATERIALIZED ({SCORES}),
cuts AS (
    SELECT unnest([1, 2, 3]) AS cut_no, unnest([0.08, 0.10, 0.148])::DOUBLE AS contamination, n_normal,
           unnest(found) AS threshold
    FROM (SELECT count(*) AS n_normal, quantile_cont(anomaly_score, [0.92, 0.90, 0.852]) AS found
          FROM scored WHERE NOT actual)),
counted AS (
    SELECT cuts.*, count(*) FILTER (actual) AS true_positives, count(*) FILTER (NOT actual) AS false_positives
    FROM cuts LEFT JOIN scored ON anomaly_score - threshold > 1e-12 GROUP BY ALL)
SELECT *, {_precision_recall_f1_exprs("true_positives", "true_positives + false_positives",
                                "(SELECT count(*) FROM scored WHERE actual)")}
FROM counted"""

CONFUSION_MATRIX = f"""
SELECT actual_class, predicted_class, count(row_id) AS n_rows
FROM (VALUES ('normal', 'normal'), ('normal', 'anomaly'), ('anomaly', 'normal'), ('anomaly', 'anomaly'))
     cells(actual_class, predicted_class)
LEFT JOIN ({SCORES}) ON actual = (actual_class = 'anomaly') AND detected = (predicted_class = 'anomaly')
GROUP BY actual_class, predicted_class"""

CLASSIFICATION_REPORT = f"""
WITH cells AS MATERIALIZED ({CONFUSION_MATRIX}),
counts AS (
    SELECT actual_class AS entry, sum(n_rows) OVER (PARTITION BY actual_class)::BIGINT AS support,
           sum(n_rows) OVER (PARTITION BY predicted_class) AS predicted, n_rows AS tp
    FROM cells QUALIFY actual_class = predicted_class),
classes AS (SELECT entry, {_precision_recall_f1_exprs("tp", "predicted", "support")}, support FROM counts)
SELECT * FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce(sum(tp) / nullif(sum(support), 0), 0), sum(support)::BIGINT FROM counts
UNION ALL
SELECT 'macro avg', avg("precision"), avg(recall), avg(f1_score), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum("precision" * support) / greatest(sum(support), 1),
       sum(recall * support) / greatest(sum(support), 1), sum(f1_score * support) / greatest(sum(support), 1),
       sum(support)::BIGINT
FROM classes"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT round(anomaly_score, 6) AS threshold, count(*) FILTER (actual) AS up, count(*) FILTER (NOT actual) AS across
    FROM ({SCORES}) GROUP BY threshold
    UNION ALL SELECT NULL, 0, 0),
points AS (
    SELECT row_number() OVER down - 1 AS point_no, threshold, (sum(up) OVER down)::BIGINT AS true_positives,
           (sum(across) OVER down)::BIGINT AS false_positives, true_positives / nullif(sum(up) OVER (), 0) AS tpr,
           false_positives / nullif(sum(across) OVER (), 0) AS fpr
    FROM steps WINDOW down AS (ORDER BY threshold DESC NULLS FIRST))
SELECT * EXCLUDE (slab), sum(slab) OVER (ORDER BY point_no) AS area
FROM (SELECT *, (fpr - lag(fpr, 1, 0) OVER along) * (tpr + lag(tpr, 1, 0) OVER along) / 2 AS slab
      FROM points WINDOW along AS (ORDER BY point_no))"""

SCORE_HISTOGRAM = f"""
WITH scored AS MATERIALIZED ({SCORES}),
ranges AS (
    SELECT actual, min(anomaly_score) = max(anomaly_score) AS is_flat, min(anomaly_score) - is_flat::INT / 2 AS low,
           max(anomaly_score) + is_flat::INT / 2 AS high
    FROM scored GROUP BY actual),
bins AS (
    SELECT *, low + bin_no * ((high - low) / 40) AS bin_start, low + (bin_no + 1) * ((high - low) / 40) AS bin_end
    FROM (SELECT *, unnest(range(40))::INT AS bin_no FROM ranges))
SELECT CASE WHEN actual THEN 'anomaly' ELSE 'normal' END AS actual_class, bin_no, bin_start, bin_end,
       count(*) FILTER (CASE WHEN is_flat THEN bin_no = 20
                             ELSE anomaly_score >= bin_start AND (anomaly_score < bin_end OR bin_no = 39) END) AS n_rows
FROM bins JOIN scored USING (actual) GROUP BY ALL"""

SCORE_TIMELINE = f"""
SELECT row_id, pod, split_part(pod, '-', 1) AS short_name,
       row_number() OVER (PARTITION BY pod ORDER BY ts, row_id) AS point_no, ts, anomaly_score, detected,
       anomaly_score >= 0.5 AS above_line,
       coalesce(ts BETWEEN (SELECT min(ts) FROM feature_rows WHERE label = 'anomaly')
                       AND (SELECT max(ts) FROM feature_rows WHERE label = 'anomaly'), false) AS in_anomaly_window
FROM ({SCORES})"""

SEVERITY_COUNTS = f"""
SELECT setting, {severity_expr("line")} AS severity, detected, count(*) AS n_rows, count(*) FILTER (actual) AS n_actual,
       count(DISTINCT pod) AS n_pods
FROM (SELECT *, unnest(['default', 'tuned']) AS setting, unnest([0.5, 0.58]) AS line FROM ({SCORES})) GROUP BY ALL"""
