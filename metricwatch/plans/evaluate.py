"""Jobs that score labelled rows with a registered model and evaluate its classification performance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.labels import is_labelled_anomaly, extract_workload
from metricwatch.operators import evaluation
from metricwatch.operators.detection import (
    DEFAULT_SEVERITY_THRESHOLD,
    TUNED_SEVERITY_THRESHOLD,
)
from metricwatch.operators.forest import Forests, join_model_metadata
from metricwatch.operators.profiles import get_anomaly_span
from metricwatch.operators.training_data import report_unusable, filter_usable_rows
from metricwatch.operators.versions import has_alias
from metricwatch.registry import LATEST_MODEL, Model, ModelSelector, Registry
from metricwatch.sources.sinks import overwrite_tables
from metricwatch.sources.storage import (
    materialize,
    resolve_output_dir,
    materialize_summary,
)
from metricwatch.sources.tables import read_table
from metricwatch.vocabulary import PRODUCTION

__all__ = [
    "forest_score",
    "evaluate_model",
    "contamination_cuts",
    "approx_contamination_cuts",
    "confusion_matrix",
    "class_report",
    "roc_curve",
    "approx_roc_auc",
    "score_histogram",
    "score_timeline",
    "severity_counts",
    "compare_model_versions",
]

_COUNT_COLUMNS = ("n_rows", "n_actual", "n_detected")
_ZERO_FILL_COLUMNS = [*_COUNT_COLUMNS, "precision", "recall", "f1_score"]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def _score_rows(rows: DataFrame, model: Model) -> DataFrame:
    scored_df = model.score(filter_usable_rows(rows, model.forests.features))
    return scored_df.select(
        "row_id", "ts", "pod", "anomaly_score", "detected", "actual"
    )


def _load_and_score(
    spark: SparkSession, data_dir: str, model: ModelSelector
) -> DataFrame:
    return _score_rows(_rows(spark, data_dir), model.load(spark, data_dir))


def forest_score(
    spark: SparkSession, data_dir: str, *, model: ModelSelector = LATEST_MODEL
) -> DataFrame:
    """Score the feature rows with a stored isolation forest and its scaler, and log the number of unusable rows."""
    features_df = _rows(spark, data_dir)
    loaded_model = model.load(spark, data_dir)
    report_unusable(features_df, loaded_model.forests.features)
    return _score_rows(features_df, loaded_model)


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ModelSelector = LATEST_MODEL,
    output: str | None = None
) -> DataFrame:
    """Write the evaluation report for a stored model and return its summary metrics.

    Rows are scored once and reused for the histogram, ROC curve, timeline and confusion matrix.
    They may include the model's training data, so the metrics can be optimistic.
    """
    features_df = _rows(spark, data_dir)
    loaded_model = model.load(spark, data_dir)
    scored_df = materialize(
        _score_rows(features_df, loaded_model).withColumn(
            "version", F.lit(loaded_model.entry.version).cast("bigint")
        )
    )

    def compute_summary_metrics() -> DataFrame:
        _, n_skipped = report_unusable(features_df, loaded_model.forests.features)
        metrics_df = loaded_model.forests.heads.join(
            evaluation.compute_metrics(scored_df, ["version"]), "version", "left"
        )
        return metrics_df.fillna(0, _ZERO_FILL_COLUMNS).select(
            "version",
            "n_rows",
            F.lit(n_skipped).cast("bigint").alias("n_skipped"),
            "n_actual",
            "n_detected",
            F.zeroifnull(F.try_divide("n_actual", "n_rows")).alias("anomaly_rate"),
            *evaluation.METRICS,
        )

    report_tables = overwrite_tables(
        spark,
        resolve_output_dir(spark, output),
        model_measures=compute_summary_metrics,
        score_histogram=partial(evaluation.build_score_histogram, scored_df),
        roc_curve=partial(evaluation.compute_roc_curve, scored_df),
        score_timeline=partial(
            evaluation.build_score_timeline, scored_df, get_anomaly_span(features_df)
        ),
        confusion_matrix=partial(
            evaluation.build_confusion_matrix, evaluation.count_outcomes(scored_df)
        ),
    )
    return report_tables["model_measures"]


def contamination_cuts(
    spark: SparkSession, data_dir: str, *, model: ModelSelector = LATEST_MODEL
) -> DataFrame:
    """Derive a score threshold from normal rows for each tracked contamination rate and evaluate its detections."""
    return evaluation.evaluate_thresholds(
        materialize(
            _load_and_score(spark, data_dir, model).select("anomaly_score", "actual")
        )
    )


def approx_contamination_cuts(
    spark: SparkSession, data_dir: str, *, model: ModelSelector = LATEST_MODEL
) -> DataFrame:
    """Estimate the contamination thresholds in one pass, without materializing the scores."""
    normal_df = _rows(spark, data_dir).filter(~is_labelled_anomaly())
    return evaluation.estimate_thresholds(
        _score_rows(normal_df, model.load(spark, data_dir))
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, *, model: ModelSelector = LATEST_MODEL
) -> DataFrame:
    """Compute the stored model's 2x2 confusion matrix."""
    return evaluation.build_confusion_matrix(
        evaluation.count_outcomes(_load_and_score(spark, data_dir, model))
    )


def class_report(
    spark: SparkSession, data_dir: str, *, model: ModelSelector = LATEST_MODEL
) -> DataFrame:
    """Report precision, recall and F1 for each class, with accuracy and macro and weighted averages."""
    return evaluation.build_classification_report(
        evaluation.count_outcomes(_load_and_score(spark, data_dir, model))
    )


def roc_curve(
    spark: SparkSession, data_dir: str, *, model: ModelSelector = LATEST_MODEL
) -> DataFrame:
    """Compute the ROC curve over all score thresholds, with the area under the curve."""
    return evaluation.compute_roc_curve(_load_and_score(spark, data_dir, model))


def score_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ModelSelector = LATEST_MODEL,
    bins: int = evaluation.HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of anomaly scores for each class."""
    return evaluation.build_score_histogram(
        materialize(
            _load_and_score(spark, data_dir, model).select("anomaly_score", "actual")
        ),
        bins,
    )


def score_timeline(
    spark: SparkSession, data_dir: str, *, model: ModelSelector = LATEST_MODEL
) -> DataFrame:
    """Return each pod's scores over time, with flags for the score threshold and the labelled anomaly window."""
    return evaluation.build_score_timeline(
        materialize(_load_and_score(spark, data_dir, model)),
        get_anomaly_span(_rows(spark, data_dir)),
    )


def severity_counts(
    spark: SparkSession, data_dir: str, *, model: ModelSelector = LATEST_MODEL
) -> DataFrame:
    """Compare the default and tuned severity thresholds and show where they disagree with the model's predictions."""
    thresholds = {
        "default": DEFAULT_SEVERITY_THRESHOLD,
        "tuned": TUNED_SEVERITY_THRESHOLD,
    }
    return evaluation.count_severities(
        _load_and_score(spark, data_dir, model), thresholds
    )


def approx_roc_auc(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ModelSelector = LATEST_MODEL,
    tolerance: float = 0.005
) -> DataFrame:
    """Estimate the stored model's ROC AUC for each workload from binned scores, within a tolerance."""
    scored_df = _load_and_score(spark, data_dir, model).withColumn(
        "workload", extract_workload()
    )
    return evaluation.estimate_auc(scored_df, ["workload"], tolerance)


def compare_model_versions(
    spark: SparkSession, data_dir: str, *, registry: str | None = None
) -> DataFrame:
    """Evaluate every registered model on the current rows to identify candidates for promotion to production.

    The rows are read once, and each model scores only those where all of its features are finite.
    """
    model_registry = Registry(spark, registry, data_dir)
    versions_df = materialize_summary(model_registry.versions())
    forests = Forests(versions_df.filter(F.isnotnull("scaler")), model_registry.nodes())
    scored_df = forests.score_with_each(
        _rows(spark, data_dir).withColumn("actual", is_labelled_anomaly()), "actual"
    )
    with_threshold_df = join_model_metadata(scored_df, versions_df, "threshold")
    exceeds_threshold = F.col("anomaly_score") > F.col("threshold")
    metrics_df = evaluation.compute_metrics(
        with_threshold_df.withColumn("detected", exceeds_threshold), ["model_id"]
    )
    return (
        versions_df.join(metrics_df, "model_id", "left")
        .fillna(0, _ZERO_FILL_COLUMNS)
        .withColumn("is_prod", has_alias(PRODUCTION))
        .select(
            "model_id",
            "model_name",
            "version",
            "is_prod",
            *_COUNT_COLUMNS,
            *evaluation.METRICS,
        )
    )
