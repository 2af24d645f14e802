"""Read and write collection runs as named CSV files: ``run_id=<id>/metrics_<label>_<yyyyMMdd_HHmmss>.csv``.

A run is written as one file regardless of size. Lines are formatted in parallel, and large runs are also sorted and
concatenated into chunks in parallel, so the writer task only copies bytes. Spark overwrites the partitions of the
given runs, and the part files are then renamed through the same Hadoop file system. A small run that is already
materialized in a single partition is written without a shuffle.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.functions.numbers import all_of
from metricwatch.functions.times import floor_time, format_utc
from metricwatch.session import temporary_settings
from metricwatch.sources.landed_files import (
    FILE_COLUMNS,
    FILE_PATTERN,
    FILE_PREFIX,
    FILE_SUFFIX,
    ROW_COLUMNS,
)
from metricwatch.sources.storage import (
    Location,
    is_materialized,
    broadcast_if_small,
    materialize_summary,
)
from metricwatch.sources.tables import FEATURE_FIELDS
from metricwatch.vocabulary import FEATURE_COLUMNS

LARGE_RUN_ROWS = 200_000

_CHUNK_LINES = 4_096
_RENAME_THREADS = 8
# The parser would otherwise allocate a million characters for every file.
_READ_BUFFER_CHARS = 1 << 16
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_FILE_SCHEMA = f"timestamp timestamp, pod string, {FEATURE_FIELDS}, label string, collected_at timestamp, run_id bigint"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}


def file_name(label: Column, collected_at: str) -> Column:
    """Build the CSV file name for a label and collection time."""
    return F.format_string(
        f"{FILE_PREFIX}%s_%s{FILE_SUFFIX}",
        label,
        format_utc(collected_at, "yyyyMMdd_HHmmss"),
    )


def _format_csv_fields(format_text: Callable[[str], Column] = F.col) -> list[Column]:
    """Format ``FILE_COLUMNS`` as strings, writing infinities as ``inf`` and ``-inf`` to match the collectors' files."""
    return [
        format_utc("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
        format_text("pod"),
        *[
            F.expr(f"coalesce(replace(string({name}), 'Infinity', 'inf'), '')")
            for name in FEATURE_COLUMNS
        ],
        format_text("label"),
        format_utc("collected_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
    ]


def _format_csv_line() -> Column:
    """Format a row as a CSV line."""

    def quote_if_needed(name: str) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(F.col(name).rlike('[",\r\n]'), quoted).otherwise(F.col(name))

    return F.concat_ws(",", *_format_csv_fields(quote_if_needed))


def _plan_files(df: DataFrame) -> DataFrame:
    """Plan one file per run, label and collection second, with its ``name``, row count and index in the run (``slot``).

    ``home`` is the source partition ID. It is set only for single-file runs whose rows are all in one partition
    and have no null identifiers or timestamps.
    """
    has_line_breaks = F.bool_or(F.concat("pod", "label").rlike("[\r\n]")).alias(
        "has_line_breaks"
    )
    has_required_fields = all_of(
        F.isnotnull(name) for name in ("run_id", "ts", "pod", "label", "second")
    )
    source_partition = F.when(
        F.bool_and(has_required_fields) & (F.min("partition") == F.max("partition")),
        F.min("partition"),
    )
    run_window = Window.partitionBy("run_id").orderBy("label", "second")
    file_index = F.row_number().over(run_window)
    is_last = F.lead("n_rows").over(run_window).isNull()
    return materialize_summary(
        df.withColumn("partition", F.spark_partition_id())
        .groupBy("run_id", "label", "second")
        .agg(
            F.count("*").alias("n_rows"),
            has_line_breaks,
            source_partition.alias("home"),
        )
        .withColumns(
            {
                "slot": file_index,
                "name": file_name(F.url_encode("label"), "second"),
                "home": F.when((file_index == 1) & is_last, F.col("home")),
            }
        )
    )


def _sort_and_chunk_lines(lines: DataFrame) -> DataFrame:
    """Sort lines globally and concatenate consecutive lines into chunks, ordered by ``chunk_no``."""
    line_id = F.monotonically_increasing_id()
    return (
        lines.orderBy("run_id", "slot", "pod", "ts", "text")
        .withColumn("place", line_id)
        .groupBy("run_id", "slot", F.expr(f"place div {_CHUNK_LINES} AS chunk_no"))
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "text")))["text"], "\n"
            ).alias("text")
        )
    )


def _rename_part_files(files: DataFrame, task_id: Column, output_dir: str) -> None:
    """Rename each part file to its planned name, locating it by the ``task_id`` that wrote it."""
    root = Location(files.sparkSession, output_dir)

    def rename_file(suffix: str, file: Row) -> None:
        run_dir = f"run_id={file.run_id}"
        root.rename_inside(
            f"{run_dir}/part-{file.task:05d}-{suffix}", f"{run_dir}/{file.name}"
        )

    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        for batch in batched(
            files.select("run_id", "name", task_id.alias("task")).toLocalIterator(),
            1_000,
        ):
            # Part file names from one write differ only by task ID, so listing one directory gives the shared suffix.
            part_names = (
                name
                for name in (root / f"run_id={batch[0].run_id}").names()
                if name.startswith("part-")
            )
            list(
                pool.map(partial(rename_file, next(part_names).split("-", 2)[2]), batch)
            )


def _write_without_shuffle(df: DataFrame, files: DataFrame, output_dir: str) -> None:
    """Write each file from the partition that holds its rows."""
    (
        df.sortWithinPartitions("run_id", "pod", "ts")
        .select(
            "run_id",
            *[
                field.alias(name)
                for field, name in zip(_format_csv_fields(), FILE_COLUMNS, strict=True)
            ],
        )
        .write.partitionBy("run_id")
        .mode("overwrite")
        .options(**_CSV_OPTIONS, partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        .csv(
            output_dir,
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )
    _rename_part_files(files, F.col("home"), output_dir)


def _shuffle_and_write(
    df: DataFrame, files: DataFrame, output_dir: str, large_run_rows: int
) -> None:
    """Shuffle each file's lines into a single partition and write them."""
    spark = df.sparkSession
    max_files_per_run, max_rows = (
        value or 0 for value in files.agg(F.max("slot"), F.max("n_rows")).first()
    )
    n_tasks = max(
        max_files_per_run, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # Assign a run's files to consecutive tasks so that no two of them share a part file.
    task_id = F.pmod(
        F.hash("run_id").cast("bigint") + F.col("slot"), F.lit(n_tasks)
    ).cast("int")

    lines = df.join(broadcast_if_small(files), ["run_id", "label", "second"]).select(
        "run_id",
        "slot",
        "n_rows",
        "pod",
        "ts",
        _format_csv_line().alias("text"),
        F.lit(0).cast("bigint").alias("chunk_no"),
    )
    if max_rows > large_run_rows:
        is_large = F.col("n_rows") > large_run_rows
        lines = lines.filter(~is_large).unionByName(
            _sort_and_chunk_lines(lines.filter(is_large)), allowMissingColumns=True
        )
    headers = files.select(
        "run_id", "slot", F.lit(",".join(FILE_COLUMNS)).alias("text")
    )
    (
        lines.unionByName(headers, allowMissingColumns=True)
        .repartitionById(n_tasks, task_id)
        .sortWithinPartitions("run_id", F.asc_nulls_first("chunk_no"), "pod", "ts")
        .select("run_id", "text")
        .write.partitionBy("run_id")
        .mode("overwrite")
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        .text(output_dir, lineSep="\n")
    )
    _rename_part_files(files, task_id, output_dir)


def write_runs(
    df: DataFrame, output_dir: str, large_run_rows: int = LARGE_RUN_ROWS
) -> DataFrame:
    """Write labelled feature rows as one file per run, label and collection second, and return the file manifest.

    Only the partitions of the runs in ``df`` are overwritten.
    """
    bucketed_df = df.withColumn("second", floor_time("collected_at", 1))
    files = _plan_files(bucketed_df)
    can_skip_shuffle = F.isnotnull("home") & (F.col("n_rows") <= large_run_rows)
    # Partition IDs are preserved only if the input is materialized and the join is a broadcast join.
    if (
        is_materialized(df)
        and (
            files_to_shuffle := materialize_summary(files.filter(~can_skip_shuffle))
        ).isLocal()
    ):
        _write_without_shuffle(
            df.join(broadcast_if_small(files_to_shuffle), "run_id", "anti"),
            files.filter(can_skip_shuffle),
            output_dir,
        )
        if not files_to_shuffle.isEmpty():
            _shuffle_and_write(
                bucketed_df, files_to_shuffle, output_dir, large_run_rows
            )
    else:
        _shuffle_and_write(bucketed_df, files, output_dir, large_run_rows)
    return files


def read_runs(
    spark: SparkSession, input_dir: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Read all runs, or those in a ``write_runs`` manifest, including each row's ``run_id`` and ``file_name``.

    Large files can be split across tasks only if the manifest confirms that no field contains a line break.
    Runs are typically many small files, so listing and read parallelism follow cluster size rather than file count.
    """
    multi_line = manifest is None or not manifest.filter("has_line_breaks").isEmpty()
    reader = spark.read.schema(_FILE_SCHEMA).options(
        **_CSV_OPTIONS, pathGlobFilter=FILE_PATTERN
    )
    path = F.col("_metadata.file_path")
    name_on_disk = F.url_decode(
        F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    n_tasks = max(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    with temporary_settings(spark, {_LISTING_PARALLELISM_SETTING: str(n_tasks)}, {}):
        raw_df = reader.option("inputBufferSize", _READ_BUFFER_CHARS).csv(
            input_dir, multiLine=multi_line, mode="FAILFAST"
        )
    df = raw_df.withColumns(
        {
            "file_name": F.url_decode(name_on_disk),
            "ts": F.col("timestamp"),
            "pod": F.coalesce("pod", F.lit("")),
            "label": F.coalesce("label", F.lit("")),
        }
    )
    if manifest is not None:
        df = df.join(broadcast_if_small(manifest).select("run_id"), "run_id", "semi")
    return df.select("run_id", "file_name", *ROW_COLUMNS).coalesce(n_tasks)
