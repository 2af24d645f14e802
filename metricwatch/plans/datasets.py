"""Jobs that import and export labelled rows between CSV files and the feature store."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.labels import is_labelled_anomaly
from metricwatch.functions.times import utc_date
from metricwatch.sources import landed_files
from metricwatch.sources.run_files import read_runs, write_runs
from metricwatch.sources.sinks import make_precedence_merge, quarantine, upsert
from metricwatch.sources.storage import materialize, resolve_output_dir
from metricwatch.sources.tables import read_table, table_path
from metricwatch.vocabulary import FEATURE_COLUMNS, NORMAL

__all__ = ["load_feature_files", "feature_store_merge", "export_labelled_runs"]

log = logging.getLogger(__name__)


def load_landed_rows(
    spark: SparkSession, data_dir: str, csv_folder: str | None, output: str
) -> DataFrame:
    """Return valid rows from the landed files with their path and line order, and quarantine invalid lines."""
    if csv_folder:
        lines_df, n_files = landed_files.lines_of_folder(spark, csv_folder)
    else:
        lines_df, n_files = landed_files.lines_of_contents(
            read_table(spark, data_dir, "feature_files")
        )
    parsed_df = materialize(landed_files.parse_lines(lines_df))
    quarantine(
        landed_files.bad_lines(parsed_df), table_path(output, "bad_feature_lines")
    )
    valid_df = landed_files.good_rows(parsed_df)
    counts = valid_df.agg(
        F.count("*"),
        F.count_if(F.col("label") == NORMAL),
        F.count_if(is_labelled_anomaly()),
    ).first()
    log.info("%d files hold %d rows: %d labelled normal, %d anomaly", n_files, *counts)
    return valid_df


def load_feature_files(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load collected CSV files with differing schemas into one typed DataFrame.

    Reads every ``metrics_*.csv`` under ``csv_folder``, or from the ``feature_files`` table
    if no folder is given. Fails if no files match.
    """
    return load_landed_rows(
        spark, data_dir, csv_folder, resolve_output_dir(spark, output)
    ).drop("line_order")


def feature_store_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert the stored rows and then the landed files into the feature store, keyed by pod and timestamp.

    Keeps the row with the latest ``collected_at``. Ties prefer landed rows over stored rows, then the highest
    row ID, path and line number. The precedence columns are persisted, so merges are idempotent and order-independent.
    """
    output = resolve_output_dir(spark, output)
    stored_df = read_table(spark, data_dir, "feature_rows").withColumns(
        {
            "source": F.lit("stored"),
            "path": F.lit(None).cast("string"),
            "line_order": F.col("row_id"),
        }
    )
    landed_df = load_landed_rows(spark, data_dir, csv_folder, output).withColumn(
        "source", F.lit("landed")
    )
    columns = ("pod", "ts", *FEATURE_COLUMNS, "label", "collected_at", "source")
    merge_latest = make_precedence_merge(
        ["pod", "ts"], ["collected_at", "path", "line_order"]
    )
    for source_df in (stored_df, landed_df):
        updates_df = source_df.select(
            *columns, "path", "line_order", utc_date("ts").alias("day")
        )
        feature_store_df = upsert(
            updates_df, table_path(output, "feature_store"), "day", merge_latest
        )
    return feature_store_df.select(*columns)


def export_labelled_runs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the labelled rows to one named CSV file per run, then read them back and return them unchanged."""
    export_dir = f"{resolve_output_dir(spark, output)}/exported_runs"
    return read_runs(
        spark,
        export_dir,
        write_runs(read_table(spark, data_dir, "feature_rows"), export_dir),
    )
