"""Line deduplication against an LSM-style store of sorted runs of line hashes.

Texts are split on line feeds. Lines are normalized by stripping ASCII whitespace and lowercasing ASCII letters, then
compared by the first 128 bits of their SHA-256. Blank lines are always kept, and a null text is one blank line.
Duplicate rows count as one document and each gets the same result; a null ID is treated like any other ID. The output
has all input columns with ``text`` cleaned, plus ``n_lines`` and ``n_dropped``, which overwrite columns of those names.
Empty input produces empty output.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.corpus import (
    WHITE_SPACE,
    document_key,
    fold_case,
    evaluate_once,
    or_empty,
    row_struct,
)
from metricwatch.sources.storage import (
    Location,
    materialize,
    create_empty_df,
    resolve_output_dir,
)

_RUN_SCHEMA = "line_hash binary, n_docs bigint, first_batch bigint"
_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)-(\d+)-buckets(\d+)-\w+")
_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Run:
    """The line hashes for a range of batches, stored as an immutable, bucketed Parquet table sorted within buckets."""

    path: str
    level: int
    first_batch: int
    last_batch: int
    buckets: int

    def replaces(self, other: "Run") -> bool:
        """Return whether ``other`` was compacted into this run."""
        return (
            self.level > other.level
            and self.first_batch <= other.first_batch <= self.last_batch
        )


class LineCountStore:
    """Line counts for all batches processed so far, persisted in a directory that supports one writer at a time.

    Each batch adds a run at level 0, and every ``fan_in`` runs at one level are compacted into one run at the next,
    so a batch is joined against a logarithmic number of runs. All runs use the same bucketing, so these joins shuffle
    only the batch's distinct hashes. Batch numbers must be increasing; replaying a batch after a crash is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        fan_in: int = 4,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = Location(spark, store_dir)
        self._fan_in = fan_in
        bucket_counts = [run.buckets for run in self._complete_runs()]
        self._buckets = (
            bucket_counts[0]
            if bucket_counts
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        complete_runs = self._complete_runs()
        return [
            run
            for run in complete_runs
            if not any(other.replaces(run) for other in complete_runs)
        ]

    def unused_folders(self) -> list[str]:
        """List superseded and incomplete run directories. They can be deleted once no pending result reads them."""
        active_paths = {run.path for run in self.runs()}
        run_paths = (
            str(self._folder / name)
            for name in self._folder.names()
            if _RUN_NAME_PATTERN.fullmatch(name)
        )
        return sorted(path for path in run_paths if path not in active_paths)

    def drop_seen_lines(self, docs: DataFrame, batch: int) -> DataFrame:
        """Keep only the first occurrence of each line, by batch, ``doc_id`` and position, and record the batch."""
        lines = _hash_lines(docs)
        first_occurrences = _group_by_hash(lines).agg(
            F.count_distinct("key").alias("n_docs"),
            F.min(F.struct("key", "line_no")).alias("first"),
        )
        new_lines = materialize(
            self._without_known(first_occurrences, batch, min_docs=1)
        )
        self._add_run(new_lines, batch)
        return _rebuild_texts(docs, lines, new_lines.select("first.*"))

    def count_lines(self, docs: DataFrame, batch: int, min_docs: int) -> None:
        """Record each line's document frequency. Counting stops at ``min_docs``, so always pass the same value."""
        self._count(_hash_lines(docs), batch, min_docs)

    def drop_frequent_lines(
        self, docs: DataFrame, min_docs: int, count_in_batches: int = 0
    ) -> DataFrame:
        """Drop every occurrence of lines with a recorded document frequency of at least ``min_docs``.

        If ``count_in_batches`` is set, ``docs`` is first hash-partitioned into that many new batches and counted.
        """
        lines = _hash_lines(docs)
        first_batch = self._next_batch()
        for batch_offset in range(count_in_batches):
            batch_lines = lines.filter(
                F.pmod(F.xxhash64("key"), F.lit(count_in_batches)) == batch_offset
            )
            self._count(batch_lines, first_batch + batch_offset, min_docs)
        frequent_hashes = (
            self._merged(self.runs())
            .filter(F.col("n_docs") >= min_docs)
            .select("line_hash")
        )
        # Joining on the hex-encoded hash reshuffles both sides, so AQE can split a frequent line's skewed partition.
        join_condition = F.hex("line.line_hash") == F.hex("frequent.line_hash")
        rare_lines = (
            _drop_blank_lines(lines)
            .alias("line")
            .join(
                frequent_hashes.alias("frequent").hint("merge"), join_condition, "anti"
            )
        )
        return _rebuild_texts(docs, lines, rare_lines.select("key", "line_no"))

    def _count(self, lines: DataFrame, batch: int, min_docs: int) -> None:
        counts = _group_by_hash(lines).agg(F.count_distinct("key").alias("n_docs"))
        self._add_run(self._without_known(counts, batch, min_docs), batch)

    def _without_known(self, hashes: DataFrame, batch: int, min_docs: int) -> DataFrame:
        """Drop hashes first seen before this batch that any one run counts in at least ``min_docs`` documents.

        The distinct input hashes are filtered with one sort-merge anti-join per run.
        """
        for run in self.runs():
            known_hashes = self._read(run).filter(
                (F.col("n_docs") >= min_docs) & (F.col("first_batch") < batch)
            )
            hashes = hashes.join(known_hashes.hint("merge"), "line_hash", "anti")
        return hashes

    def _next_batch(self) -> int:
        return max((run.last_batch + 1 for run in self.runs()), default=0)

    def _add_run(self, counts: DataFrame, batch: int) -> None:
        if batch >= self._next_batch():
            entries = counts.select(
                "line_hash", "n_docs", F.lit(batch).cast("long").alias("first_batch")
            )
            self._write(entries, 0, batch, batch)
        while (
            len(latest_runs := self.runs()[-self._fan_in :]) == self._fan_in
            and latest_runs[0].level == latest_runs[-1].level
        ):
            self._write(
                self._merged(latest_runs),
                latest_runs[0].level + 1,
                latest_runs[0].first_batch,
                latest_runs[-1].last_batch,
            )

    def _merged(self, runs: list[Run]) -> DataFrame:
        # Read as plain Parquet: Spark 4.1 can wrongly treat a union of bucketed scans as hash-partitioned.
        reader = self._spark.read.schema(_RUN_SCHEMA)
        entries = (
            reader.parquet(*(run.path for run in runs))
            if runs
            else create_empty_df(self._spark, _RUN_SCHEMA)
        )
        return entries.groupBy("line_hash").agg(
            F.sum("n_docs").alias("n_docs"), F.min("first_batch").alias("first_batch")
        )

    def _complete_runs(self) -> list[Run]:
        runs = [
            Run(str(self._folder / name), *map(int, match.groups()))
            for name in self._folder.names()
            if (match := _RUN_NAME_PATTERN.fullmatch(name))
            and (self._folder / name / _COMPLETE_MARKER).exists()
        ]
        return sorted(runs, key=lambda run: run.first_batch)

    def _write(
        self, entries: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        name = f"level{level}-batches{first_batch}-{last_batch}-buckets{self._buckets}-{uuid.uuid4().hex}"
        writer = entries.repartition(self._buckets, "line_hash").write.option(
            "path", str(self._folder / name)
        )
        with self._table_name() as table:
            writer.bucketBy(self._buckets, "line_hash").sortBy("line_hash").saveAsTable(
                table, format="parquet"
            )
        (self._folder / name / _COMPLETE_MARKER).write_text()

    def _read(self, run: Run) -> DataFrame:
        bucket_spec = (
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS"
        )
        location = run.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark reads bucketing metadata only from a catalog, so a run is briefly registered as an external table.
        Dropping the table leaves its files in place.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_boilerplate_lines(
    docs: DataFrame, min_docs: int = 10, batches: int = 4, store_dir: str | None = None
) -> DataFrame:
    """Drop lines that occur in at least ``min_docs`` documents, including those already counted in ``store_dir``."""
    store = LineCountStore(
        docs.sparkSession, resolve_output_dir(docs.sparkSession, store_dir)
    )
    return store.drop_frequent_lines(docs, min_docs, count_in_batches=batches)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line with its document key, line number and hash (null for blank lines)."""
    lines = docs.select(
        document_key().alias("key"), F.split(or_empty("text"), "\n").alias("lines")
    )
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    line_hash = F.when(
        stripped != "", F.unhex(F.substring(F.sha2(fold_case(stripped), 256), 1, 32))
    )
    numbered_lines = lines.select("key", F.posexplode("lines").alias("line_no", "line"))
    return materialize(
        numbered_lines.select("key", "line_no", line_hash.alias("line_hash"))
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_hash").isNotNull())


def _group_by_hash(lines: DataFrame):
    return _drop_blank_lines(lines).groupBy("line_hash")


def _rebuild_texts(
    docs: DataFrame, lines: DataFrame, retained_lines: DataFrame
) -> DataFrame:
    """Rebuild each text from its blank lines and the ``(key, line_no)`` rows in ``retained_lines``."""
    blank_lines = lines.filter(F.col("line_hash").isNull()).select("key", "line_no")
    retained_by_doc = (
        retained_lines.union(blank_lines)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("line_no")).alias("kept"))
    )
    line_numbers = F.coalesce("kept", F.array().cast("array<int>"))
    cleaned_row = (
        F.col("row")
        .withField(
            "text",
            F.array_join(
                F.transform(line_numbers, lambda line_no: F.col("lines")[line_no]), "\n"
            ),
        )
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_dropped", (F.size("lines") - F.size(line_numbers)).cast("long"))
    )
    return (
        docs.select(row_struct(), document_key().alias("key"))
        .join(retained_by_doc.hint("shuffle_hash"), "key", "left")
        .select("*", evaluate_once(F.split(or_empty("row.text"), "\n")).alias("lines"))
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )
