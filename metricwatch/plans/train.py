"""Jobs that train isolation forests on normal rows and evaluate them on held-out data."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.labels import extract_workload
from metricwatch.functions.times import to_epoch_micros
from metricwatch.operators import evaluation, training_data
from metricwatch.operators.evaluation import METRICS
from metricwatch.operators.forest import (
    DEFAULT_SETTINGS,
    PRODUCTION_SETTINGS,
    Forests,
    ForestSettings,
    fit_forests,
    with_model_id,
)
from metricwatch.operators.training import (
    Training,
    hold_out,
    train,
    train_variants,
    train_weekly,
)
from metricwatch.operators.versions import run_rank
from metricwatch.plans.datasets import load_landed_rows
from metricwatch.plans.prepare import read_usable_rows
from metricwatch.registry import Registry
from metricwatch.session import run_concurrently
from metricwatch.sources.artifacts import save_models
from metricwatch.sources.storage import (
    broadcast_if_small,
    resolve_output_dir,
    materialize_summary,
)
from metricwatch.sources.tables import read_with_inferred_schema
from metricwatch.vocabulary import MODEL_FEATURES, MODEL_NAME

__all__ = [
    "train_detector",
    "train_from_files",
    "sweep_and_promote",
    "forest_fit",
    "forest_holdout_scores",
    "workload_forests",
    "retrain_backtest",
]

# Hyperparameter combinations to evaluate, as (n_estimators, contamination).
HYPERPARAMETER_SWEEP = ((100, 0.148), (150, 0.08), (250, 0.10), (300, 0.10))

# Maps test-set count columns to their metric names in the run log.
_TEST_COUNTS = {
    "n_rows": "test_samples",
    "n_actual": "anomaly_samples_actual",
    "n_detected": "anomaly_samples_detected",
}

log = logging.getLogger(__name__)


def _as_map(entries: dict[str, Column], value_type: str) -> Column:
    return F.map_from_arrays(
        F.lit(list(entries)),
        F.array(*[value.cast(value_type) for value in entries.values()]),
    )


def _build_run_records(
    training: Training, tested: DataFrame, started_at: datetime
) -> DataFrame:
    """Join each model's metadata to its test metrics and add the ``params`` and ``metrics`` maps for the run log."""
    params = {
        "algorithm": F.lit("isolation_forest"),
        "scaler": F.lit("robust"),
        "train_on_normal_only": F.lit("True"),
        "feature_count": F.size("scaler"),
        "random_state": F.col("seed"),
        "train_samples": F.col("n_fitted"),
        "test_samples": F.col("n_rows"),
        **{
            name: F.col(name)
            for name in ("n_estimators", "contamination", "max_features")
        },
    }
    metrics = {name: F.col(name) for name in METRICS} | {
        name: F.col(column) for column, name in _TEST_COUNTS.items()
    }
    run_columns = {
        "training_id": F.col("model_id") + to_epoch_micros(started_at),
        "params": _as_map(params, "string"),
        "metrics": _as_map(metrics, "double"),
        "train_samples": F.col("n_fitted"),
        **{name: F.col(column) for column, name in _TEST_COUNTS.items()},
    }
    metrics_df = evaluation.compute_metrics(tested, ["model_id"])
    return materialize_summary(
        training.forests.heads.join(metrics_df, "model_id").withColumns(run_columns)
    )


def _log_test_report(tested: DataFrame) -> None:
    outcomes = materialize_summary(evaluation.count_outcomes(tested))
    for row in (
        *evaluation.build_classification_report(outcomes).collect(),
        *evaluation.build_confusion_matrix(outcomes).collect(),
    ):
        log.info("test rows: %s", row.asDict())


def train_and_register(
    rows: DataFrame,
    registry: Registry,
    model_name: str,
    variants: Sequence[ForestSettings],
    promote: bool,
) -> DataFrame:
    """Train and evaluate each variant on the same train/test split, then register the models and log the runs.

    Returns one row per variant, with a ``model_id`` starting at 1, its ``version`` and a ``best``
    flag. If ``promote`` is set, the best model becomes the production version.
    """
    started_at = datetime.now(UTC)
    features = training_data.get_available_features(rows)
    if not (
        bucket_counts := training_data.count_usable_by_bucket(
            rows, features, variants[0].seed
        )
    ):
        raise ValueError("there are no usable rows to train on")
    split_df = hold_out(
        training_data.filter_usable_rows(rows, features),
        features,
        variants[0].seed,
        bucket_counts,
    )
    training = train_variants(split_df, features, variants)
    if training.forests.heads.isEmpty():
        raise ValueError(
            "training needs at least two normal rows besides the test rows"
        )
    test_df = training.scored.filter(F.col("side") == "test")
    runs = _build_run_records(training, test_df, started_at)
    best_id = runs.orderBy(run_rank("model_id").desc()).first().model_id
    last_version, _ = run_concurrently(
        rows.sparkSession,
        partial(
            registry.register,
            model_name,
            Forests(runs, training.forests.nodes),
            best_id if promote else None,
        ),
        partial(_log_test_report, test_df.filter(F.col("model_id") == best_id)),
    )
    # Log after registering, so a run is never marked finished unless its model was saved.
    registry.log_runs(runs, model_name, started_at)
    return runs.withColumns(
        {
            "version": F.col("model_id") + last_version,
            "best": F.col("model_id") == best_id,
        }
    )


def _train_single_model(
    rows: DataFrame, registry: Registry, model_name: str, settings: ForestSettings
) -> DataFrame:
    return train_and_register(
        rows, registry, model_name, [settings], promote=False
    ).select(
        F.lit(model_name).alias("model_name"),
        "version",
        F.size("scaler").alias("feature_count"),
        "train_samples",
        *_TEST_COUNTS.values(),
        "threshold",
        *METRICS,
    )


def train_detector(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ForestSettings = DEFAULT_SETTINGS,
    model_name: str = MODEL_NAME,
    registry: str | None = None,
) -> DataFrame:
    """Train a detector, evaluate it on a 20% holdout set, register the model and log the run."""
    model_registry = Registry(spark, resolve_output_dir(spark, registry), data_dir)
    return _train_single_model(
        read_with_inferred_schema(spark, data_dir, "feature_rows"),
        model_registry,
        model_name,
        settings,
    )


def train_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_folder: str | None = None,
    settings: ForestSettings = DEFAULT_SETTINGS,
    model_name: str = MODEL_NAME,
    registry: str | None = None,
) -> DataFrame:
    """Train, evaluate and register a detector directly from collected CSV files, with no separate ingestion step.

    Reads every ``metrics_*.csv`` under ``csv_folder`` if given, otherwise the files in the ``feature_files`` table.
    """
    registry_dir = resolve_output_dir(spark, registry)
    features_df = training_data.prepare_csv_rows(
        load_landed_rows(spark, data_dir, csv_folder, registry_dir)
    )
    return _train_single_model(
        features_df, Registry(spark, registry_dir, data_dir), model_name, settings
    )


def sweep_and_promote(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = MODEL_NAME,
    seed: int = training_data.SEED,
    registry: str | None = None,
) -> DataFrame:
    """Run the hyperparameter sweep on one train/test split, register every model and promote the best by F1."""
    variants = [
        ForestSettings(n_trees, contamination, seed=seed)
        for n_trees, contamination in HYPERPARAMETER_SWEEP
    ]
    model_registry = Registry(spark, resolve_output_dir(spark, registry), data_dir)
    features_df = read_with_inferred_schema(spark, data_dir, "feature_rows")
    runs = train_and_register(
        features_df, model_registry, model_name, variants, promote=True
    )
    return runs.select(
        F.col("model_id").cast("int").alias("run_no"),
        "n_estimators",
        "contamination",
        "version",
        "train_samples",
        "test_samples",
        "threshold",
        *METRICS,
        F.col("best").alias("promoted"),
    )


def forest_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ForestSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Fit a forest on all normal rows, save it with its scaler and return it as a table of nodes."""
    forests = fit_forests(
        with_model_id(read_usable_rows(spark, data_dir).filter("NOT actual"), 1),
        MODEL_FEATURES,
        settings,
    )
    save_models(
        forests.heads, forests.nodes, f"{resolve_output_dir(spark, output)}/forest"
    )
    return forests.nodes.drop("model_id")


def forest_holdout_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ForestSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Train a forest, using the production settings by default, and score every training and test row."""
    split_df = hold_out(
        read_usable_rows(spark, data_dir), MODEL_FEATURES, settings.seed
    )
    scored_df = train(with_model_id(split_df, 1), MODEL_FEATURES, settings).scored
    return scored_df.select("row_id", "side", "actual", "anomaly_score", "detected")


def workload_forests(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ForestSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Train and save one model per workload, and score each row with its workload's model."""
    features_df = read_usable_rows(spark, data_dir).select(
        F.xxhash64(extract_workload()).alias("model_id"),
        extract_workload().alias("workload"),
        "row_id",
        "actual",
        (~F.col("actual")).alias("fitted"),
        *MODEL_FEATURES,
    )
    training = train(features_df, MODEL_FEATURES, settings)
    workloads = materialize_summary(
        training.scored.groupBy("model_id", "workload").agg(
            F.count_if("fitted").alias("n_fitted")
        )
    )
    metadata = training.forests.heads.join(
        workloads.select("model_id", F.col("workload").alias("model_name")), "model_id"
    )
    save_models(
        metadata,
        training.forests.nodes,
        f"{resolve_output_dir(spark, output)}/workload_models",
    )
    scored_df = training.scored.join(
        broadcast_if_small(workloads), ["model_id", "workload"]
    )
    return scored_df.select(
        "row_id", "workload", "actual", "n_fitted", "anomaly_score", "detected"
    )


def retrain_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ForestSettings = DEFAULT_SETTINGS,
    model_name: str = f"{MODEL_NAME}-backtest",
    registry: str | None = None,
) -> DataFrame:
    """Run a walk-forward backtest: for each week, train on all earlier normal rows, evaluate and log the run.

    All weekly models are trained in parallel within the same Spark jobs.
    """
    started_at = datetime.now(UTC)
    training = train_weekly(read_usable_rows(spark, data_dir), MODEL_FEATURES, settings)
    runs = _build_run_records(
        training, training.scored.filter("NOT fitted"), started_at
    )
    runs = runs.withColumn(
        "week_start", F.date_from_unix_date(F.col("model_id").cast("int"))
    )
    params_with_week = F.map_concat(
        "params", _as_map({"week_start": F.col("week_start")}, "string")
    )
    model_registry = Registry(spark, resolve_output_dir(spark, registry))
    model_registry.log_runs(
        runs.withColumn("params", params_with_week), model_name, started_at
    )
    return runs.select(
        "week_start",
        "train_samples",
        "test_samples",
        "n_actual",
        "n_detected",
        *METRICS,
    )
