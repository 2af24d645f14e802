"""Evaluate scored rows against their ground-truth labels.

Scored rows have ``anomaly_score``, ``detected`` (the model's prediction) and ``actual``
(the label). Rows are aggregated before the shuffle, and no single task ranks all scores.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions.grading import severity
from metricwatch.functions.labels import class_name, extract_workload
from metricwatch.functions.numbers import ratio_or_zero
from metricwatch.operators.history import cumulative_window
from metricwatch.operators.ordering import add_point_numbers, add_running_totals
from metricwatch.operators.quantiles import (
    compute_exact_quantiles,
    approx_quantiles_agg,
)
from metricwatch.sources.storage import broadcast_if_small, materialize_summary
from metricwatch.vocabulary import ANOMALY, NORMAL

CONTAMINATIONS = (0.08, 0.10, 0.148)
HISTOGRAM_BINS = 40
TIMELINE_THRESHOLD = 0.5
METRICS = ("precision", "recall", "f1_score", "roc_auc")

_SCORE_BLOCKS = 1 << 14
_CURVE_DECIMALS = 6
_CURVE_BLOCKS = 1_000
# Scores this close to a threshold are treated as equal to it, to allow for floating-point error.
_CUT_TOLERANCE = 1e-12


def _precision_recall_f1(
    true_positives: Column, n_predicted: Column, support: Column
) -> list[Column]:
    return [
        ratio_or_zero(true_positives, n_predicted).alias("precision"),
        ratio_or_zero(true_positives, support).alias("recall"),
        ratio_or_zero(2 * true_positives, n_predicted + support).alias("f1_score"),
    ]


def _class_counts() -> list[Column]:
    return [
        F.count_if("actual").alias("n_actual"),
        F.count_if(~F.col("actual")).alias("n_normal"),
    ]


def _merge_cells(
    score_bins: DataFrame,
    keys: Sequence[str],
    order_col: str,
    count_cols: Sequence[str],
) -> DataFrame:
    """Aggregate ordered score bins, adding to ``wins`` each pair of an anomaly and a normal row in a lower bin."""
    n_normal_below = F.sum("n_normal").over(
        cumulative_window(Window.partitionBy(*keys).orderBy(order_col))
    ) - F.col("n_normal")
    bins_with_wins = score_bins.withColumn(
        "wins", F.col("wins") + F.col("n_actual") * n_normal_below.cast("double")
    )
    return bins_with_wins.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("wins", *count_cols)]
    )


def _pairs() -> Column:
    return F.col("n_actual").cast("double") * F.col("n_normal")


def compute_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, the class and prediction counts, and the four ``METRICS`` per group.

    ROC AUC is the exact fraction of (anomaly, normal) pairs where the anomaly scores higher, with ties counting
    half. It is null unless both classes are present. Pairs are counted within narrow score blocks, then across blocks.
    """
    count_cols = ("n_actual", "n_normal", "n_detected", "true_positives")
    per_score = (
        scored.groupBy(*keys, "anomaly_score")
        .agg(
            *_class_counts(),
            F.count_if("detected").alias("n_detected"),
            F.count_if(F.col("detected") & F.col("actual")).alias("true_positives"),
        )
        .withColumns(
            {
                "wins": _pairs() / 2,
                "block": F.floor(F.col("anomaly_score") * _SCORE_BLOCKS),
            }
        )
    )
    per_block = _merge_cells(per_score, [*keys, "block"], "anomaly_score", count_cols)
    return _merge_cells(per_block, keys, "block", count_cols).select(
        *keys,
        (F.col("n_actual") + F.col("n_normal")).alias("n_rows"),
        *count_cols,
        *_precision_recall_f1(
            F.col("true_positives"), F.col("n_detected"), F.col("n_actual")
        ),
        F.try_divide("wins", _pairs()).alias("roc_auc"),
    )


def estimate_auc(scored: DataFrame, keys: Sequence[str], tolerance: float) -> DataFrame:
    """Return per-group class counts and a ROC AUC guaranteed to be within ``tolerance`` of the exact value.

    Scores are binned, and pairs in the same bin count as ties. Those pairs bound the error;
    the rare groups whose bound exceeds the tolerance fall back to the exact computation.
    """
    score = F.col("anomaly_score")
    bins = (
        scored.groupBy(*keys, F.floor(score * _SCORE_BLOCKS).alias("bin"))
        .agg(*_class_counts(), (F.min(score) < F.max(score)).alias("mixed"))
        .withColumns(
            {
                "wins": _pairs() / 2,
                "doubt": F.when(F.col("mixed"), _pairs() / 2).otherwise(0.0),
            }
        )
    )
    estimates = materialize_summary(
        _merge_cells(bins, keys, "bin", ("n_actual", "n_normal", "doubt"))
    )
    exceeds_tolerance = F.col("doubt") > _pairs() * tolerance
    roc_auc = F.try_divide("wins", _pairs()).alias("roc_auc")
    accepted_estimates = estimates.filter(~exceeds_tolerance).select(
        *keys, "n_actual", "n_normal", roc_auc
    )
    if estimates.filter(exceeds_tolerance).isEmpty():
        return accepted_estimates
    exact_metrics = compute_metrics(
        scored.join(
            broadcast_if_small(estimates).filter(exceeds_tolerance),
            list(keys),
            "left_semi",
        ),
        keys,
    )
    return accepted_estimates.unionByName(
        exact_metrics.select(*accepted_estimates.columns)
    )


def count_outcomes(scored: DataFrame) -> DataFrame:
    """Return the four confusion matrix counts as one row, in columns named ``<actual class>_as_<predicted class>``."""
    actual = class_name(F.col("actual"))
    predicted = class_name(F.col("detected"))
    return scored.agg(
        *[
            F.count_if((actual == actual_class) & (predicted == predicted_class)).alias(
                f"{actual_class}_as_{predicted_class}"
            )
            for actual_class in (NORMAL, ANOMALY)
            for predicted_class in (NORMAL, ANOMALY)
        ]
    )


def build_confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Unpivot outcome counts into the four cells of the confusion matrix, including zero counts."""
    cells = [
        F.struct(
            F.lit(actual_class).alias("actual_class"),
            F.lit(predicted_class).alias("predicted_class"),
            F.col(f"{actual_class}_as_{predicted_class}").alias("n_rows"),
        )
        for actual_class in (NORMAL, ANOMALY)
        for predicted_class in (NORMAL, ANOMALY)
    ]
    return outcomes.select(F.inline(F.array(*cells)))


def build_classification_report(outcomes: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    metric_names = ("precision", "recall", "f1_score")

    def build_entry(name: str, values: Sequence[Column], support: Column) -> Column:
        metrics = [
            value.cast("double").alias(column)
            for value, column in zip(values, metric_names)
        ]
        return F.struct(F.lit(name).alias("entry"), *metrics, support.alias("support"))

    def build_class_entry(label: str, other_label: str) -> Column:
        true_positives = F.col(f"{label}_as_{label}")
        support = true_positives + F.col(f"{label}_as_{other_label}")
        return build_entry(
            label,
            _precision_recall_f1(
                true_positives,
                true_positives + F.col(f"{other_label}_as_{label}"),
                support,
            ),
            support,
        )

    normal, anomaly = F.col(NORMAL), F.col(ANOMALY)
    total = normal["support"] + anomaly["support"]
    accuracy = ratio_or_zero(
        F.col("normal_as_normal") + F.col("anomaly_as_anomaly"), total
    )
    weighted_sums = [
        normal[name] * normal["support"] + anomaly[name] * anomaly["support"]
        for name in metric_names
    ]
    entries = F.array(
        normal,
        anomaly,
        build_entry("accuracy", [F.lit(None), F.lit(None), accuracy], total),
        build_entry(
            "macro avg",
            [(normal[name] + anomaly[name]) / 2 for name in metric_names],
            total,
        ),
        build_entry(
            "weighted avg",
            [ratio_or_zero(value, total) for value in weighted_sums],
            total,
        ),
    )
    class_entries = {
        NORMAL: build_class_entry(NORMAL, ANOMALY),
        ANOMALY: build_class_entry(ANOMALY, NORMAL),
    }
    return outcomes.withColumns(class_entries).select(F.inline(entries))


def compute_roc_curve(scored: DataFrame) -> DataFrame:
    """Compute the ROC curve and its cumulative area from the origin, using scores rounded to 6 decimals."""
    scores = materialize_summary(
        scored.groupBy(
            F.round("anomaly_score", _CURVE_DECIMALS).alias("threshold")
        ).agg(*_class_counts())
    )
    class_sizes = scores.agg(F.sum("n_actual"), F.sum("n_normal")).first()
    positives, negatives = (F.lit(float(size or 0)) for size in class_sizes)
    origin = scored.sparkSession.range(1, numPartitions=1).select(
        F.lit(None), F.lit(0), F.lit(0)
    )
    block = F.coalesce(F.floor((1 - F.col("threshold")) * _CURVE_BLOCKS), F.lit(-1))
    sort_order = [F.col("threshold").desc_nulls_first()]
    counts = {
        "point_no": F.isnotnull("threshold").cast("int"),
        "true_positives": F.col("n_actual"),
        "false_positives": F.col("n_normal"),
    }
    points = materialize_summary(
        add_running_totals(scores.union(origin), [], block, sort_order, counts)
    )
    trapezoid_area = F.col("n_normal") * (
        F.col("true_positives") - F.col("n_actual") / 2
    )
    return add_running_totals(
        points, [], block, sort_order, {"area": trapezoid_area}
    ).select(
        "point_no",
        "threshold",
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", positives).alias("tpr"),
        F.try_divide("false_positives", negatives).alias("fpr"),
        F.try_divide("area", positives * negatives).alias("area"),
    )


def build_score_histogram(scored: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width histogram over each class's score range. The last bin includes its upper edge."""
    score = F.col("anomaly_score")
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")

    def get_bin_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(
            low + index * ((high - low) / bins)
        )

    is_constant = F.min(score) == F.max(score)
    margin = F.when(is_constant, 0.5).otherwise(0.0)
    ranges = materialize_summary(
        scored.groupBy("actual").agg(
            (F.min(score) - margin).alias("low"),
            (F.max(score) + margin).alias("high"),
            is_constant.alias("is_flat"),
        )
    )
    estimated_bin = F.least(
        F.floor((score - low) / (high - low) * bins), F.lit(bins - 1)
    )
    # Floating-point division can put a score on a bin edge in the wrong bin, so check against the edges.
    corrected_bin = (
        F.when(F.col("is_flat"), bins // 2)
        .when(score < get_bin_edge(estimated_bin), estimated_bin - 1)
        .when(
            (score >= get_bin_edge(estimated_bin + 1)) & (estimated_bin < bins - 1),
            estimated_bin + 1,
        )
        .otherwise(estimated_bin)
    )
    counts = (
        scored.join(broadcast_if_small(ranges), "actual")
        .groupBy("actual", corrected_bin.cast("int").alias("bin_no"))
        .count()
    )
    all_bins = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins.join(counts, ["actual", "bin_no"], "left").select(
        class_name(F.col("actual")).alias("actual_class"),
        bin_no,
        get_bin_edge(bin_no).alias("bin_start"),
        get_bin_edge(bin_no + 1).alias("bin_end"),
        F.zeroifnull("count").alias("n_rows"),
    )


def build_score_timeline(
    scored: DataFrame, anomaly_span: Column, line: float = TIMELINE_THRESHOLD
) -> DataFrame:
    """Number each pod's scores in plot order, flagging those at or above ``line`` and those in ``anomaly_span``."""
    return add_point_numbers(scored).select(
        "row_id",
        "pod",
        extract_workload().alias("short_name"),
        "point_no",
        "ts",
        "anomaly_score",
        "detected",
        (F.col("anomaly_score") >= line).alias("above_line"),
        F.col("ts")
        .between(anomaly_span["start"], anomaly_span["end"])
        .eqNullSafe(True)
        .alias("in_anomaly_window"),
    )


def count_severities(scored: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Count rows, labelled anomalies and distinct pods per named threshold, severity and prediction."""
    severities = [
        F.struct(
            F.lit(name).alias("setting"),
            severity(F.col("anomaly_score"), threshold).alias("severity"),
        )
        for name, threshold in thresholds.items()
    ]
    return (
        scored.select("pod", "actual", "detected", F.inline(F.array(*severities)))
        .groupBy("setting", "severity", "detected")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("actual").alias("n_actual"),
            F.count_distinct("pod").alias("n_pods"),
        )
    )


def _threshold_struct(index: int, contamination: float, *columns: Column) -> Column:
    return F.struct(
        F.lit(index + 1).alias("cut_no"),
        F.lit(contamination).alias("contamination"),
        *columns,
    )


def evaluate_thresholds(
    scored: DataFrame, contaminations: Sequence[float] = CONTAMINATIONS
) -> DataFrame:
    """Compute each contamination rate's exact threshold from the normal rows, with its detection metrics."""
    actual = F.col("actual")
    normal_scores = scored.filter(~actual).select(
        actual, F.col("anomaly_score").alias("value")
    )
    quantile_row = compute_exact_quantiles(
        normal_scores, ["actual"], [1 - rate for rate in contaminations]
    ).first()
    threshold_structs = []
    for index, contamination in enumerate(contaminations):
        threshold = F.lit(
            quantile_row["quantiles"][index] if quantile_row else None
        ).cast("double")
        exceeds_threshold = F.col("anomaly_score") - threshold > _CUT_TOLERANCE
        true_positives = F.count_if(exceeds_threshold & actual)
        false_positives = F.count_if(exceeds_threshold & ~actual)
        threshold_structs.append(
            _threshold_struct(
                index,
                contamination,
                F.count_if(~actual).alias("n_normal"),
                threshold.alias("threshold"),
                true_positives.alias("true_positives"),
                false_positives.alias("false_positives"),
                *_precision_recall_f1(
                    true_positives, true_positives + false_positives, F.count_if(actual)
                ),
            )
        )
    return scored.agg(F.array(*threshold_structs).alias("cuts")).select(
        F.inline_outer("cuts")
    )


def estimate_thresholds(
    normal_rows: DataFrame, contaminations: Sequence[float] = CONTAMINATIONS
) -> DataFrame:
    """Estimate the threshold for each contamination rate in one pass over the normal rows' scores."""
    normal_scores = normal_rows.select(F.col("anomaly_score").alias("value"))
    quantiles = approx_quantiles_agg([1 - rate for rate in contaminations])
    sketch = normal_scores.agg(F.count("*").alias("n"), quantiles.alias("found"))
    threshold_structs = [
        _threshold_struct(
            index, contamination, F.col("n"), F.get("found", index).alias("threshold")
        )
        for index, contamination in enumerate(contaminations)
    ]
    return sketch.select(F.inline(F.array(*threshold_structs)))
