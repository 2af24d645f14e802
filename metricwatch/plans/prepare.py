"""Training data preparation: feature selection, train/test split and robust scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators import training_data
from metricwatch.sources.sinks import overwrite_table
from metricwatch.sources.storage import resolve_output_dir
from metricwatch.sources.tables import read_with_inferred_schema, read_table, table_path
from metricwatch.vocabulary import MODEL_FEATURES

__all__ = [
    "model_input",
    "stratified_split",
    "robust_scaler_fit",
    "approx_scaler_fit",
    "robust_scale",
]


def read_usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled rows whose model features are all finite."""
    return training_data.filter_usable_rows(read_table(spark, data_dir, "feature_rows"))


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model's features in their fixed order and derive the binary target.

    Missing feature columns are skipped with a warning, and the number of unusable rows is logged.
    """
    df = read_with_inferred_schema(spark, data_dir, "feature_rows")
    features = training_data.get_available_features(df)
    training_data.report_unusable(df, features)
    return training_data.filter_usable_rows(df, features).select(
        "row_id",
        F.array(*features).alias("features"),
        F.col("actual").cast("int").alias("is_anomaly"),
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = training_data.TEST_FRACTION,
    seed: int = training_data.SEED
) -> DataFrame:
    """Randomly split the usable rows into 'train' and 'test', preserving the exact class ratio."""
    split_df = training_data.split_rows(
        read_usable_rows(spark, data_dir), test_share, seed
    )
    return split_df.select(
        "row_id", F.col("actual").cast("int").alias("is_anomaly"), "side"
    )


def _save_scaler(
    spark: SparkSession, data_dir: str, output: str | None, exact: bool
) -> DataFrame:
    scaler = training_data.build_scaler_table(
        read_usable_rows(spark, data_dir).filter("NOT actual"), MODEL_FEATURES, exact
    )
    return overwrite_table(
        scaler, table_path(resolve_output_dir(spark, output), "scaler")
    )


def robust_scaler_fit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and save the scaler using each feature's exact median and interquartile range over the normal rows."""
    return _save_scaler(spark, data_dir, output, exact=True)


def approx_scaler_fit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and save the scaler using approximate quartiles, in a single pass over the normal rows."""
    return _save_scaler(spark, data_dir, output, exact=False)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all usable rows using the median and interquartile range of the normal rows."""
    usable_df = read_usable_rows(spark, data_dir)
    scaler = training_data.fit_scalers(
        usable_df.filter("NOT actual"), MODEL_FEATURES
    ).agg(training_data.pack_scaler_agg())
    scaled_exprs = training_data.scaled_feature_exprs(MODEL_FEATURES)
    return usable_df.withColumn("scaler", scaler.scalar()).selectExpr(
        "row_id", "label", *scaled_exprs
    )
