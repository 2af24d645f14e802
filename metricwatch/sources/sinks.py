"""Idempotent writers for result tables stored as plain Parquet, safe to retry after a failure.

Each table must have a single writer at a time. Reruns only touch the partitions present in their input.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from metricwatch.session import run_concurrently
from metricwatch.sources.storage import Location, materialize, create_empty_df
from metricwatch.sources.tables import table_path

Merge = Callable[[DataFrame, DataFrame], DataFrame]

WRITERS_PER_PARTITION = 8

log = logging.getLogger(__name__)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table in the column order of ``schema``, or return an empty DataFrame if it doesn't exist."""
    if not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    struct_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(struct_schema).parquet(path).select(*struct_schema.names)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table with ``rows`` and return it, read back from storage."""
    rows.write.mode("overwrite").parquet(path)
    return read_table_or_empty(rows.sparkSession, path, rows.schema)


def overwrite_tables(
    spark: SparkSession, folder: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and overwrite a report's tables concurrently. Return them by name, read back from storage."""

    def build_and_write(name: str) -> DataFrame:
        return overwrite_table(builders[name](), table_path(folder, name))

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *[partial(build_and_write, name) for name in builders]
            ),
        )
    )


def quarantine(rows: DataFrame, path: str) -> None:
    """Write bad records to a quarantine path for inspection, and log a warning if there are any."""
    observation = Observation()
    rows.observe(observation, F.count("*").alias("n_rows")).write.mode(
        "overwrite"
    ).parquet(path)
    if n_rows := observation.get.get("n_rows"):
        log.warning("%d bad records quarantined in %s", n_rows, path)


def repartition_for_write(
    rows: DataFrame, *partitions: str, writers: int = WRITERS_PER_PARTITION
) -> DataFrame:
    """Rebalance each output partition into a few tasks to avoid small files. AQE splits large ones further."""
    atomic_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    salted_df = rows.selectExpr(
        "*", f"pmod(hash({', '.join(atomic_columns)}), {writers}) AS _writer"
    )
    return salted_df.hint("rebalance", *partitions, "_writer").drop("_writer")


def replace_partitions(
    rows: DataFrame, path: str, *partitions: str, writers: int = WRITERS_PER_PARTITION
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite) and return the full table."""
    writer = repartition_for_write(rows, *partitions, writers=writers).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partitions)
    return read_table_or_empty(rows.sparkSession, path, rows.schema)


def build_partition_filter(rows: DataFrame, partition: str) -> Column:
    """Build a filter on the partition values in ``rows``, using literals to enable partition pruning."""
    return F.col(partition).isin(
        [row[0] for row in rows.select(partition).distinct().collect()]
    )


def append_new(
    rows: DataFrame, path: str, keys: Sequence[str], *partitions: str
) -> DataFrame:
    """Append the rows whose keys are not in the table yet. ``rows`` must already be repartitioned for writing.

    The keys must determine the first partition column. Returns all input rows, backed by storage
    so that reusing them doesn't trigger recomputation.
    """
    spark = rows.sparkSession
    if not Location(spark, path).exists():
        rows.write.parquet(path, partitionBy=partitions)
        return read_table_or_empty(spark, path, rows.schema)
    rows = materialize(rows)
    existing_df = read_table_or_empty(spark, path, rows.schema).filter(
        build_partition_filter(rows, partitions[0])
    )
    new_df = (
        rows
        if existing_df.isEmpty()
        else repartition_for_write(
            rows.join(existing_df, list(keys), "left_anti"), *partitions
        )
    )
    new_df.write.parquet(path, mode="append", partitionBy=partitions)
    return rows


def upsert(rows: DataFrame, path: str, partition: str, merge: Merge) -> DataFrame:
    """Overwrite the partitions present in ``rows`` with ``merge(existing_df, rows)`` and return the full table.

    The merged partitions are first written to a staging directory next to the table. If the job fails
    while committing them, the next upsert completes the commit before reading, so no existing row is lost.
    """
    spark = rows.sparkSession
    staging_dir = Location(spark, f"{path}.staged")
    ready_marker = staging_dir / "_READY"

    def commit_staged_partitions() -> None:
        replace_partitions(
            read_table_or_empty(spark, str(staging_dir), rows.schema), path, partition
        )
        ready_marker.rename(staging_dir / "_APPLIED")

    if ready_marker.exists():
        commit_staged_partitions()
    if not Location(spark, path).exists():
        return replace_partitions(
            merge(create_empty_df(spark, rows.schema), rows), path, partition
        )
    rows = materialize(rows)
    existing_df = read_table_or_empty(spark, path, rows.schema).filter(
        build_partition_filter(rows, partition)
    )
    merge(existing_df, rows).write.mode("overwrite").parquet(str(staging_dir))
    ready_marker.write_text()
    commit_staged_partitions()
    return read_table_or_empty(spark, path, rows.schema)


def make_upsert_merge(*keys: str) -> Merge:
    """Return a merge function in which incoming rows replace existing rows with the same keys."""
    return lambda existing_df, incoming_df: incoming_df.unionByName(
        existing_df.join(incoming_df, list(keys), "left_anti")
    )


def deduplicate_by_precedence(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the highest ``precedence`` for each key, regardless of input order or duplicates."""
    non_key_columns = [name for name in rows.columns if name not in keys]
    top_row = F.max_by(F.struct(*non_key_columns), F.struct(*precedence)).alias(
        "winner"
    )
    return rows.groupBy(*keys).agg(top_row).select(*keys, "winner.*")


def make_precedence_merge(
    keys: Sequence[str], precedence: Sequence[Column | str]
) -> Merge:
    """Return a merge function that unions both sides and applies ``deduplicate_by_precedence``."""
    return lambda existing_df, incoming_df: deduplicate_by_precedence(
        incoming_df.unionByName(existing_df), keys, precedence
    )


def publish(
    rows: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> Location:
    """Publish ``folder/name`` atomically by writing to a hidden temporary path and renaming it."""
    parent_dir = Location(rows.sparkSession, folder)
    temp_dir = parent_dir / f".draft-{uuid.uuid4().hex}"
    rows.write.save(str(temp_dir), file_format)
    temp_dir.rename(parent_dir / name)
    return parent_dir / name
