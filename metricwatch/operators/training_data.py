"""Training data preparation: feature selection, stratified train/test splitting and robust scaling."""

import logging
import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from metricwatch.functions.labels import is_labelled_anomaly
from metricwatch.functions.numbers import all_finite
from metricwatch.operators.profiles import lookup_feature_name, unpivot_features
from metricwatch.operators.quantiles import (
    QUARTILES,
    OverlappingGroups,
    compute_approx_quantiles,
    compute_exact_quantiles,
)
from metricwatch.vocabulary import MODEL_FEATURES

SEED = 42
TEST_FRACTION = 0.2

_HASH_BUCKET_BITS = 12

log = logging.getLogger(__name__)


def get_available_features(df: DataFrame) -> tuple[str, ...]:
    """Return the model features present in the input, in order. Raise ``ValueError`` if there are none."""
    features = tuple(name for name in MODEL_FEATURES if name in df.columns)
    if not features:
        raise ValueError(
            f"the input has none of the feature columns {', '.join(MODEL_FEATURES)}"
        )
    if missing := [name for name in MODEL_FEATURES if name not in features]:
        log.warning("skipping absent feature columns: %s", ", ".join(missing))
    return features


def prepare_csv_rows(df: DataFrame) -> DataFrame:
    """Prepare loaded CSV rows for training: add a ``row_id`` and drop all-null feature columns."""
    non_null_counts = df.agg(
        *[F.count(name).alias(name) for name in MODEL_FEATURES]
    ).first()
    null_columns = [name for name in MODEL_FEATURES if not non_null_counts[name]]
    return df.drop(*null_columns).withColumn("row_id", F.xxhash64("path", "line_order"))


def report_unusable(df: DataFrame, features: Sequence[str]) -> tuple[int, int]:
    """Log and return the usable and unusable row counts. A row is unusable if any feature isn't finite."""
    n_usable, n_total = df.agg(F.count_if(all_finite(features)), F.count("*")).first()
    _log_unusable(n_total - n_usable, n_total)
    return n_usable, n_total - n_usable


def _log_unusable(n_unusable: int, n_total: int) -> None:
    log.log(
        logging.WARNING if n_unusable else logging.INFO,
        "%d of %d rows left out as unusable",
        n_unusable,
        n_total,
    )


def filter_usable_rows(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Keep rows whose features are all finite and add ``actual``, the ground-truth anomaly flag."""
    return df.filter(all_finite(features)).withColumn("actual", is_labelled_anomaly())


def _compute_test_sizes(
    class_counts: dict[bool, int], test_fraction: float
) -> dict[bool, int]:
    """Return the test row count per class. The total is rounded up and the anomaly count is rounded half up."""
    n_rows = sum(class_counts.values())
    n_test = math.ceil(Fraction(str(test_fraction)) * n_rows)
    n_anomalies = math.floor(
        Fraction(n_test * class_counts[True], n_rows or 1) + Fraction(1, 2)
    )
    return {True: n_anomalies, False: n_test - n_anomalies}


def _split_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(f"split {seed}"), "row_id")


def _assign_hash_buckets(df: DataFrame, seed: int) -> DataFrame:
    return df.select(
        "actual",
        _split_hash(seed).alias("lot"),
        F.shiftright(_split_hash(seed), 64 - _HASH_BUCKET_BITS).alias("range"),
    )


def count_usable_by_bucket(
    df: DataFrame, features: Sequence[str], seed: int
) -> list[Row]:
    """Count usable rows per class and hash bucket for ``split_rows``, logging the unusable count in the same pass."""
    labelled = df.withColumn(
        "actual", F.when(all_finite(features), is_labelled_anomaly())
    )
    bucket_counts = (
        _assign_hash_buckets(labelled, seed)
        .groupBy("actual", "range")
        .count()
        .collect()
    )
    _log_unusable(
        sum(size for actual, _, size in bucket_counts if actual is None),
        sum(size for _, _, size in bucket_counts),
    )
    return [row for row in bucket_counts if row.actual is not None]


def split_rows(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    bucket_counts: list[Row] | None = None,
) -> DataFrame:
    """Add a stratified split as ``side``: 'test' for an exact random fraction of each ``actual`` class, else 'train'.

    The rows with the lowest ``row_id`` hashes in each class form the test set. Row counts over
    4,096 hash buckets identify the bucket that contains the cutoff, so only that bucket is sorted
    and the full rows are never shuffled.
    """
    row_hash = _split_hash(seed)
    bucketed = _assign_hash_buckets(df, seed)
    bucket_counts = sorted(
        bucket_counts or bucketed.groupBy("actual", "range").count().collect()
    )
    class_counts = {
        actual: sum(size for label, _, size in bucket_counts if label == actual)
        for actual in (False, True)
    }
    remaining = _compute_test_sizes(class_counts, test_fraction)

    cutoff_rank = F.lit(None)
    for actual, bucket, size in bucket_counts:
        if 0 < remaining[actual] <= size:
            in_bucket = (F.col("actual") == actual) & (F.col("range") == bucket)
            cutoff_rank = F.when(in_bucket, remaining[actual]).otherwise(cutoff_rank)
        remaining[actual] -= size
    cutoffs = (
        bucketed.filter(cutoff_rank.isNotNull())
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("actual", "range").orderBy("lot")),
        )
        .filter(F.col("place") == cutoff_rank)
        .select("actual", "lot")
    )
    is_test = F.lit(False)
    for actual, cutoff_hash in cutoffs.collect():
        is_test |= (F.col("actual") == actual) & (row_hash <= cutoff_hash)
    return df.withColumn("side", F.when(is_test, "test").otherwise("train"))


def fit_scalers(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    exact: bool = True,
    overlap: OverlappingGroups | None = None,
) -> DataFrame:
    """Fit a robust scaler per key and feature, with the median as ``center`` and the interquartile range as ``scale``.

    An IQR of 0 is replaced with 1, so a feature that is nearly always 0 keeps its rare values. (Spark ML's
    ``RobustScaler`` would scale such a feature to 0.) ``overlap`` is supported only with ``exact=True``.
    """
    compute_quantiles = (
        partial(compute_exact_quantiles, overlap=overlap)
        if exact
        else compute_approx_quantiles
    )
    unpivoted = unpivot_features(
        df, overlap.columns(keys) if overlap else keys, features
    )
    q1, center, q3 = (F.get("quantiles", index) for index in range(3))
    return compute_quantiles(unpivoted, [*keys, "feature_no"], QUARTILES).select(
        *keys,
        lookup_feature_name(features).alias("feature"),
        "feature_no",
        "n",
        q1.alias("q1"),
        center.alias("center"),
        q3.alias("q3"),
        F.when(q3 == q1, 1.0).otherwise(q3 - q1).alias("scale"),
    )


def build_scaler_table(
    df: DataFrame, features: Sequence[str], exact: bool = True
) -> DataFrame:
    """Fit a single scaler and return one row per feature, even if the input is empty."""
    indexed_features = F.posexplode(F.lit(list(features))).alias(
        "feature_no", "feature"
    )
    all_features = df.sparkSession.range(1, numPartitions=1).select(indexed_features)
    fitted = fit_scalers(df, features, exact=exact)
    return all_features.join(fitted, ["feature", "feature_no"], "left").withColumn(
        "n", F.zeroifnull("n")
    )


def pack_scaler_agg() -> Column:
    """Return an aggregate that collects a scaler's rows into the array stored with a model, in feature order."""
    entry = F.struct("feature", "center", "scale").alias("entry")
    return F.sort_array(F.collect_list(F.struct("feature_no", entry)))["entry"]


def scaled_feature_exprs(features: Sequence[str]) -> list[str]:
    """Return SQL that scales each feature as (value - center) / scale using the ``scaler`` array; null if it is empty."""
    entries = {
        name: f"get(scaler, {feature_no})" for feature_no, name in enumerate(features)
    }
    return [
        f"({name} - {entry}.center) / {entry}.scale AS {name}"
        for name, entry in entries.items()
    ]
