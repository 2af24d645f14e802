"""Helpers for the text processing tests. All text here and in the tests is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.corpus import SCHEMAS
from tests.support import make_arrow_table, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "words",
    "lines",
    "kept",
    "block",
    "node",
    "root",
    "spans",
    "count",
    "hash",
    "a.b",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid accidentally repeated phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrstñé", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as tuples, ordered by ``sort_rows``."""
    return sort_rows(
        tuple(row.values())
        for row in df.toArrow().select(columns or df.columns).to_pylist()
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their first value with nulls last, breaking ties by ``repr``."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0], repr(row)))


def write_text_tables(data_dir: Path, **tables: list) -> str:
    """Write text tables as Parquet files and return the data directory."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the text tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))
