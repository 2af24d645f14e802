"""Profile labelled feature data: label counts, summary statistics, correlations and feature pruning."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions import sql
from metricwatch.functions.labels import is_labelled_anomaly
from metricwatch.functions.numbers import finite_or_null
from metricwatch.functions.times import HOUR, add_seconds
from metricwatch.operators.moments import MOMENTS_SCHEMA, compute_pairwise_moments
from metricwatch.operators.ordering import add_point_numbers, add_row_numbers
from metricwatch.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    approx_quantiles_agg,
)
from metricwatch.sources.storage import materialize_summary
from metricwatch.vocabulary import BASE_COLUMNS, FEATURE_COLUMNS, ROLLING_COLUMNS

BYTES_PER_MB = 1_000_000
DISPLAY_OFFSET_HOURS = -5
MAX_CORRELATION = 0.92
# Readiness is a binary flag, so its quartiles are not meaningful.
PROFILED_COLUMNS = tuple(name for name in FEATURE_COLUMNS if name != "pod_ready")


def count_labels(rows: DataFrame) -> DataFrame:
    """Count rows, runs and pods per label, adding its share and rank and the overall row count and anomaly rate."""
    n_rows = F.col("n_rows")
    label_counts = materialize_summary(
        rows.groupBy("label", "run_id", "pod")
        .count()
        .groupBy("label")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_distinct("run_id").alias("n_runs"),
            F.count_distinct("pod").alias("n_pods"),
        )
    )
    n_total, n_anomalies = label_counts.agg(
        F.sum(n_rows), F.sum(F.when(is_labelled_anomaly(), n_rows).otherwise(0))
    ).first()
    total_rows = F.lit(n_total).cast("bigint")
    return add_row_numbers(label_counts, [n_rows.desc(), "label"], "label_rank").select(
        *label_counts.columns,
        (n_rows / total_rows).alias("share"),
        F.col("label_rank").cast("int"),
        total_rows.alias("total_rows"),
        (F.lit(n_anomalies) / total_rows).alias("anomaly_rate"),
    )


def get_anomaly_span(rows: DataFrame) -> Column:
    """Return the ``start`` and ``end`` timestamps across all rows labelled as anomalies, as a scalar subquery."""
    span = F.struct(F.min("ts").alias("start"), F.max("ts").alias("end"))
    return rows.filter(is_labelled_anomaly()).agg(span).scalar()


def get_anomaly_windows(rows: DataFrame) -> DataFrame:
    """Return the time window of each run labelled as an anomaly, plus the overall window across those runs."""
    overall_span = get_anomaly_span(rows)
    return (
        rows.filter(is_labelled_anomaly())
        .groupBy("run_id")
        .agg(
            F.min("ts").alias("window_start"),
            F.max("ts").alias("window_end"),
            F.count("*").alias("n_rows"),
            F.count_distinct("pod").alias("n_pods"),
        )
        .withColumns(
            {"overall_start": overall_span["start"], "overall_end": overall_span["end"]}
        )
    )


def usage_series(
    rows: DataFrame, offset_hours: int = DISPLAY_OFFSET_HOURS
) -> DataFrame:
    """Build per-pod CPU and memory (MB) series, numbered in plot order, with timestamps shifted by ``offset_hours``."""
    return add_point_numbers(rows).select(
        "row_id",
        "pod",
        "point_no",
        add_seconds("ts", offset_hours * HOUR).alias("shifted_ts"),
        "cpu_usage_rate",
        (F.col("memory_working_set_bytes") / BYTES_PER_MB).alias("memory_mb"),
        "label",
    )


def get_earliest_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows ordered by ``ts`` and ``row_id``, with a 1-based ``row_no``."""
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("ts", "row_id", F.struct(*rows.columns).alias("row")))
    )
    earliest_df = (
        rows.orderBy("ts", "row_id").limit(limit).agg(sorted_rows["row"].alias("rows"))
    )
    return earliest_df.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias("row_no"), "col.*"
    )


def unpivot_features(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot features to long format (keys, ``feature_no``, ``value``), replacing non-finite values with null."""
    long_df = rows.select(
        *keys,
        F.expr(f"posexplode(array({', '.join(features)})) AS (feature_no, value)"),
    )
    return long_df.withColumn("value", finite_or_null(F.col("value")))


def lookup_feature_name(
    features: Sequence[str], index_col: str = "feature_no"
) -> Column:
    """Return the feature name for the index in ``index_col``."""
    return F.expr(f"{sql.name_array(features)}[{index_col}]")


def _quartile_columns() -> list[Column]:
    return [
        F.get("quantiles", index).alias(name)
        for index, name in enumerate(("p25", "p50", "p75"))
    ]


def summarize_features(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per group and feature, to 4 decimals."""
    group_keys = [*keys, "feature_no"]
    long_df = unpivot_features(rows, keys, features)
    stats = long_df.groupBy(*group_keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles = compute_exact_quantiles(long_df, group_keys, QUARTILES).select(
        *group_keys, *_quartile_columns()
    )
    stat_cols = ("mean", "std", "min_value", "p25", "p50", "p75", "max_value")
    return stats.join(quartiles, group_keys, "left").select(
        *keys,
        lookup_feature_name(features).alias("feature"),
        "n",
        *[F.round(name, 4).alias(name) for name in stat_cols],
    )


def sketch_quartiles(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute approximate quartiles and exact count, min and max per group and feature in a single pass."""
    return (
        unpivot_features(rows, keys, features)
        .groupBy(*keys, "feature_no")
        .agg(
            F.count("value").alias("n"),
            F.min("value").alias("min_value"),
            approx_quantiles_agg(QUARTILES).alias("quantiles"),
            F.max("value").alias("max_value"),
        )
        .select(
            *keys,
            lookup_feature_name(features).alias("feature"),
            "n",
            "min_value",
            *_quartile_columns(),
            "max_value",
        )
    )


def _compute_pairwise_correlations(
    rows: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both values are finite.

    Each task uses matrix products to reduce its rows to one set of central moments per pair. These
    partial moments are then re-centred on the global mean and summed.
    """
    pair_structs_sql = ", ".join(
        f"named_struct('a_no', {FEATURE_COLUMNS.index(a)}, 'b_no', {FEATURE_COLUMNS.index(b)})"
        for a, b in pairs
    )
    column_pairs = F.inline(F.expr(f"array({pair_structs_sql})"))
    n = F.col("n")
    pair_window = Window.partitionBy("a_no", "b_no")

    def offset_from_global_mean(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    denominator = F.expr(
        "sqrt(sum(squares_a + n * gap_a * gap_a)) * sqrt(sum(squares_b + n * gap_b * gap_b))"
    )
    pair_stats = (
        rows.select(*FEATURE_COLUMNS)
        .mapInArrow(compute_pairwise_moments, MOMENTS_SCHEMA)
        .withColumns(
            {
                "gap_a": offset_from_global_mean("a"),
                "gap_b": offset_from_global_mean("b"),
            }
        )
        .groupBy("a_no", "b_no")
        .agg(
            F.sum(n).alias("n"),
            F.expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS varies"),
            finite_or_null(
                F.try_divide(F.expr("sum(products + n * gap_a * gap_b)"), denominator)
            ).alias("r"),
        )
    )
    r = F.col("r")
    correlation = (
        F.when(F.col("a_no") == F.col("b_no"), 1.0)
        .when(F.abs(r) > 1, F.signum(r))
        .otherwise(r)
    )
    requested_pairs = rows.sparkSession.range(1, numPartitions=1).select(column_pairs)
    return requested_pairs.join(pair_stats, ["a_no", "b_no"], "left").select(
        lookup_feature_name(FEATURE_COLUMNS, "a_no").alias("feature_a"),
        lookup_feature_name(FEATURE_COLUMNS, "b_no").alias("feature_b"),
        F.zeroifnull("n").alias("n"),
        F.when(F.col("varies"), correlation).alias("correlation"),
    )


def compute_correlation_matrix(rows: DataFrame) -> DataFrame:
    """The symmetric correlation matrix of the feature columns; null where a column doesn't vary."""
    upper_triangle = _compute_pairwise_correlations(
        rows, list(combinations_with_replacement(FEATURE_COLUMNS, 2))
    )
    swapped_pair = F.struct(
        F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b")
    )
    symmetric_pairs = F.array_distinct(
        F.array(F.struct("feature_a", "feature_b"), swapped_pair)
    )
    return upper_triangle.select(F.inline(symmetric_pairs), "n", "correlation")


def classify_features_for_pruning(
    rows: DataFrame, max_correlation: float = MAX_CORRELATION
) -> DataFrame:
    """Classify each feature column as 'kept', 'constant', 'correlated' or 'base_dropped'.

    Base columns are checked in order against the columns already kept. Rolling columns
    are dropped when their base column is dropped.
    """
    pairs = [
        *((name, name) for name in FEATURE_COLUMNS),
        *combinations(BASE_COLUMNS, 2),
    ]
    entries = F.collect_list(
        F.struct(F.concat_ws(" ", "feature_a", "feature_b"), "correlation")
    )
    matrix = _compute_pairwise_correlations(rows, pairs).agg(
        F.map_from_entries(entries).alias("matrix")
    )

    def lookup_correlation(a: Column, b: Column) -> Column:
        return F.try_element_at("matrix", F.concat_ws(" ", a, b))

    def classify_feature(acc: Column, feature_with_base: Column) -> Column:
        name = feature_with_base[0]
        base = feature_with_base[1]
        selected_features = F.filter(acc, lambda result: result["decision"] == "kept")[
            "feature"
        ]
        correlated_feature = F.get(
            F.filter(
                selected_features,
                lambda other: F.abs(lookup_correlation(other, name)) >= max_correlation,
            ),
            0,
        )
        decision = (
            F.when(lookup_correlation(name, name).isNull(), "constant")
            .when(correlated_feature.isNotNull(), "correlated")
            .when(
                (name != base) & ~F.array_contains(selected_features, base),
                "base_dropped",
            )
            .otherwise("kept")
        )
        classification = F.struct(
            name.alias("feature"),
            decision.alias("decision"),
            correlated_feature.alias("partner"),
            lookup_correlation(correlated_feature, name).alias("correlation"),
        )
        return F.concat(acc, F.array(classification))

    feature_base_pairs = [[base, base] for base in BASE_COLUMNS]
    feature_base_pairs += [
        [name, base]
        for base, rolling_cols in ROLLING_COLUMNS.items()
        for name in rolling_cols
    ]
    initial_acc = F.array().cast(
        "array<struct<feature:string,decision:string,partner:string,correlation:double>>"
    )
    return matrix.select(
        F.inline(F.aggregate(F.lit(feature_base_pairs), initial_acc, classify_feature))
    )
