"""Helpers for building input tables and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricwatch.sources.tables import SCHEMAS

# Midnight on the first of a month, so negative offsets cross hour, day and month boundaries.
START = datetime(2025, 4, 1, tzinfo=UTC)
NAN, INF = math.nan, math.inf

# Columns rounded to a fixed number of decimals may round either way at a tie, depending on summation order.
_ROUNDING_TOLERANCES = dict.fromkeys(
    ("mean", "std", "min_value", "p25", "p50", "p75", "max_value"), 1e-4
)
_ROUNDING_TOLERANCES |= dict.fromkeys(
    ("bytes_per_minute", "r_squared", "score_drop"), 1e-6
)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_input_file(data_dir, table_name: str, rows: list) -> str:
    """Append rows to an input table in ``data_dir`` as a new Parquet file and return ``data_dir``."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]), table_dir / f".{filename}"
    )
    (table_dir / f".{filename}").rename(table_dir / filename)
    return str(data_dir)


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in (
            *SCHEMAS,
            *(path.stem for path in Path(data_dir).glob("*.parquet") if path.is_file()),
        ):
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM '{files}'"
                )
        return pa.table(connection.sql(sql))


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a small DataFrame as dicts sorted by ``order_by``, with timestamps in UTC."""
    table = _normalize_table(df.toArrow())
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a small DataFrame as sorted tuples, rounding doubles to 9 decimals."""
    records = collect_records(df.select(*columns), *columns)
    return [
        tuple(
            round(value, 9) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in records
    ]


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column of a small DataFrame, sorted by ``order_by``."""
    return [row[name] for row in collect_records(df, *order_by)]


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us", "UTC")
    if pa.types.is_list(dtype) or pa.types.is_large_list(dtype):
        return pa.list_(_normalize_type(dtype.value_type))
    return pa.string() if pa.types.is_large_string(dtype) else dtype


def _normalize_table(table: pa.Table) -> pa.Table:
    return pa.table(
        {
            field.name: table[field.name].cast(_normalize_type(field.type))
            for field in table.schema
        }
    )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = _normalize_table(data.toArrow() if isinstance(data, DataFrame) else data)
    table = table.select(sorted(table.column_names))
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order. Doubles are compared to nine significant digits."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            tolerance = _ROUNDING_TOLERANCES.get(field.name, 0) * 1.001 + 1e-12
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        if not matches.all():
            first_mismatch = int(np.argmin(matches))
            raise AssertionError(
                f"{field.name} differs in {np.sum(~matches)} rows, first {actual_col[first_mismatch]} != {expected_col[first_mismatch]}\n"
                f"actual:   {actual.slice(first_mismatch, 1).to_pylist()}\nexpected: {expected.slice(first_mismatch, 1).to_pylist()}"
            )


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output without capturing stdout, which is shared by all threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def pairwise_auc(rows: list[dict]) -> float | None:
    """Compute ROC AUC by comparing every anomalous row with every normal row."""
    positives, negatives = (
        [row["anomaly_score"] for row in rows if row["actual"] == label]
        for label in (True, False)
    )
    return (
        (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
        if positives and negatives
        else None
    )


def assert_quantiles_within_tolerance(
    estimates: list, probabilities: list[float], values
) -> None:
    """Assert that each quantile estimate has a rank error of at most 0.1% plus two rows."""
    if not len(values):
        assert estimates == [None] * len(probabilities)
        return
    tolerance = 0.001 + 2 / len(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        low, high = np.quantile(
            values, np.clip([probability - tolerance, probability + tolerance], 0, 1)
        )
        assert low <= estimate <= high


def assert_valid_tree(nodes: list[dict], n_rows: int) -> None:
    """Assert that the nodes, ordered by ``node_no``, form a single depth-limited tree over ``n_rows`` rows."""
    assert [node["node_no"] for node in nodes] == list(range(len(nodes)))
    assert (nodes[0]["n_rows"], nodes[0]["depth"]) == (n_rows, 0)
    children = []
    for node in nodes:
        assert node["n_rows"] > 0 and node["depth"] <= math.ceil(math.log2(n_rows))
        if node["feature_no"] == -1:
            assert (node["left_no"], node["right_no"], node["split"]) == (-1, -1, 0)
            continue
        left = nodes[node["left_no"]]
        right = nodes[node["right_no"]]
        assert left["n_rows"] + right["n_rows"] == node["n_rows"]
        assert left["depth"] == right["depth"] == node["depth"] + 1
        children += [node["left_no"], node["right_no"]]
    assert sorted(children) == list(range(1, len(nodes)))
