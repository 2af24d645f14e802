"""DuckDB reference queries for the model registry jobs."""

from metricwatch.plans.collect_sql import DECIMAL_PATTERN

_METRIC_SELECT_LIST = ", ".join(
    f"""CASE WHEN isfinite(metrics['{name}']) THEN metrics['{name}'] END AS "{name}" """
    for name in ("f1_score", "precision", "recall", "roc_auc")
)

BEST_RUNS = f"""
SELECT model_name, training_id, count(*) OVER (PARTITION BY model_name) AS n_candidates,
       CASE WHEN regexp_full_match(params['n_estimators'], '[+-]?[0-9]+')
            THEN TRY_CAST(params['n_estimators'] AS INT) END AS n_estimators,
       CASE WHEN regexp_full_match(params['contamination'], '{DECIMAL_PATTERN}')
            THEN TRY_CAST(params['contamination'] AS DOUBLE) END AS contamination,
       f1_score, "precision", recall, roc_auc
FROM (SELECT *, {_METRIC_SELECT_LIST} FROM training_runs) WHERE status = 'FINISHED' AND f1_score IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY f1_score DESC, "precision" DESC NULLS LAST, training_id) = 1"""

MERGED_REGISTRY = f"""
WITH merged AS (
    SELECT model_name, version, training_id, aliases, false AS is_new FROM model_versions
    UNION ALL
    SELECT model_name,
           coalesce((SELECT max(version) FROM model_versions v WHERE v.model_name = r.model_name), 0)
               + row_number() OVER (PARTITION BY model_name ORDER BY ended_at NULLS LAST, training_id),
           training_id, [], true
    FROM training_runs r WHERE status = 'FINISHED' AND training_id NOT IN (SELECT training_id FROM model_versions)),
winners AS (
    SELECT model_name, max(version) AS winner FROM merged JOIN ({BEST_RUNS}) USING (model_name, training_id)
    GROUP BY model_name)
SELECT model_name, version, training_id,
       list_sort(list_distinct(CASE WHEN winner IS NULL THEN m.aliases
                                    WHEN version = winner THEN list_append(m.aliases, 'prod')
                                    ELSE [a FOR a IN m.aliases IF a <> 'prod'] END)) AS aliases,
       CASE WHEN is_new THEN 'inserted' WHEN (version = winner) <> list_contains(m.aliases, 'prod') THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged m LEFT JOIN winners USING (model_name)"""

RESOLVED_VERSIONS = """
SELECT wanted.model_name, selector, model_id, version, sample_size, threshold,
       [entry.feature FOR entry IN scaler] AS features, n_trees
FROM (SELECT DISTINCT model_name, unnest(['latest', 'prod']) AS selector FROM model_versions) wanted
LEFT JOIN model_versions v
       ON v.model_name = wanted.model_name AND (selector = 'latest' OR list_contains(aliases, 'prod'))
LEFT JOIN (SELECT model_id, count(DISTINCT tree_no) AS n_trees FROM model_nodes GROUP BY model_id) USING (model_id)
QUALIFY row_number() OVER (PARTITION BY wanted.model_name, selector ORDER BY version DESC, model_id DESC) = 1"""

EXPORTED_NODES = """
SELECT model_name, version, tree_no, node_no, entry.feature, entry.center, entry.scale, split, left_no, right_no,
       n_rows, depth, sample_size, threshold
FROM (SELECT *, CASE WHEN feature_no >= 0 THEN scaler[feature_no + 1] END AS entry
      FROM model_versions JOIN model_nodes USING (model_id))"""
