"""Corpus table schemas and column expressions shared by several operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def or_empty(column_name: str) -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column_name), F.lit(""))


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only, so that results are independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a non-null document join key that distinguishes different texts with the same ID."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. A plain column might be inlined into filters and lambdas."""
    return F.explode(F.array(expr))


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def covered_length(starts: Column, width: int) -> Column:
    """Count the distinct positions covered by fixed-width windows. ``starts`` must be sorted in ascending order."""
    increments = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(width))
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
