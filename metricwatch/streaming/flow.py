"""Shared infrastructure for streaming jobs: file sources, checkpoints, triggers and end-of-input handling."""

import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from metricwatch.functions.times import MICROS
from metricwatch.session import is_local, temporary_settings
from metricwatch.sources.sinks import read_table_or_empty
from metricwatch.sources.storage import Location, resolve_output_dir
from metricwatch.sources.tables import SCHEMAS, table_path
from metricwatch.streaming.clock import LANDED_AT, Clock, Feed, Landing
from metricwatch.streaming.query import LATEST_ARRIVAL, LiveQuery, QueryStopped
from metricwatch.vocabulary import LOOKBACK_SECONDS, RULE_SECONDS

FINISH = "finish"
CATCH_UP = "catch-up"
FOLLOW = "follow"

# A row stays visible for one lookback. The last tick that includes it holds for one rule interval, then expires.
_TRAILING_SECONDS = LOOKBACK_SECONDS + 2 * RULE_SECONDS
_IS_ROW = "_is_row"
# One batch may be in progress, the second reads the available data, and the third closes the completed ticks.
_BATCHES_TO_DRAIN = 3
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.pollingDelay": "50ms",
}
# Mounted file systems have atomic renames and Hadoop already checksums them, so disable Spark's own
# safeguards, which spawn several processes per file on these file systems.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class TriggerSettings:
    """Settings that control how a streaming job consumes its input. Pending files may be in any order.

    ``mode`` is one of:

    * 'finish': the feed has ended. Process all of it, close the remaining open ticks and stop.
    * 'catch-up': process the available files and stop. Open ticks are kept in the checkpoint.
    * 'follow': run continuously, polling for new files every ``trigger_seconds``.

    A micro-batch reads ``files_per_batch`` files if set, otherwise about ``bytes_per_batch``; neither affects the
    result. A tick closes once all available files are read and a row has arrived ``disorder_seconds`` after the tick.
    In 'follow' mode, it also closes once the wall clock (``now``) is ``landing_seconds`` past it, even if the feed
    is idle. Rows that land later than that are quarantined in ``late_<feed>``.
    """

    mode: str = FINISH
    files_per_batch: int | None = None
    bytes_per_batch: int = 1 << 30
    disorder_seconds: int = 1
    landing_seconds: int = 60
    trigger_seconds: float = 5.0
    now: Callable[[], float] = field(default=time.time, repr=False)

    def __post_init__(self):
        if self.mode not in (FINISH, CATCH_UP, FOLLOW):
            raise ValueError(f"mode must be {FINISH!r}, {CATCH_UP!r} or {FOLLOW!r}")
        if self.disorder_seconds < 1:
            raise ValueError("disorder_seconds must be at least 1")


DEFAULT_TRIGGER_SETTINGS = TriggerSettings()


class Flow:
    """Manages the streaming queries of one job. Each writes one table, which a downstream query may consume.

    Use as a context manager: declare the queries inside the block, and on exit they run according
    to ``pace``. All queries are stopped before the block is left.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None = None,
        pace: TriggerSettings = DEFAULT_TRIGGER_SETTINGS,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output = resolve_output_dir(spark, output)
        self.pace = pace
        self._feeds: dict[str, Feed] = {}
        self._tick_micros: dict[str, int] = {}
        self._clocks: dict[str, Clock] = {}
        self._schemas: dict[str, StructType] = {}
        self._queries: dict[str, LiveQuery] = {}
        self._n_inputs = 0

    def __enter__(self) -> "Flow":
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None and self.pace.mode == FOLLOW:
                self.watch()
            elif exc_type is None:
                self.drain(finished=self.pace.mode == FINISH)
        finally:
            self.stop()

    def path(self, table: str) -> str:
        """Return the path of one of the job's output tables."""
        return table_path(self.output, table)

    def arrivals(self, table: str) -> DataFrame:
        """Read an input table as a file stream with its declared schema, oldest files first."""
        # Never skip files by age, and disable the listing cache so every batch considers all available files.
        reader = self.spark.readStream.schema(SCHEMAS[table]).options(
            maxFileAge="36500d", maxCachedFiles=0
        )
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.pace.bytes_per_batch)
        path = table_path(self.data_dir, table)
        # The file source only accepts a directory or a glob, so express a single file as a glob.
        return reader.parquet(
            f"{path[:-1]}[{path[-1]}]" if Location(self.spark, path).is_file() else path
        )

    def ticking(
        self,
        source_table: str,
        table: str,
        tick_seconds: int,
        columns: Sequence[str],
        condition: Column | str = "true",
    ) -> DataFrame:
        """Stream filtered source rows for the query writing ``table``, watermarking ``received_at`` by its clock."""
        self._feeds[table] = Feed(
            self.spark, self.data_dir, source_table, f"{self.output}/ledgers/{table}"
        )
        self._tick_micros[table] = tick_seconds * MICROS
        source_df = (
            self.arrivals(source_table)
            .filter(condition)
            .select("received_at", *columns, F.unix_micros(LANDED_AT).alias(_IS_ROW))
        )
        clock_df = (
            self._clock(table)
            .stream("received_at")
            .withWatermark("received_at", "0 seconds")
        )
        return self._without_clock(
            clock_df.unionByName(source_df, True), F.max(_IS_ROW).alias(LATEST_ARRIVAL)
        )

    def follow(self, table: str) -> DataFrame:
        """Stream a table that this flow appends to. Only fully committed micro-batches are visible."""
        return self.spark.readStream.schema(self._schemas[table]).parquet(
            self.path(table)
        )

    def read(self, table: str) -> DataFrame:
        """Read all rows appended to a table so far as a batch DataFrame."""
        return read_table_or_empty(self.spark, self.path(table), self._schemas[table])

    def with_clock(
        self, upstream_df: DataFrame, time_column: str, table: str
    ) -> DataFrame:
        """Union a stream with the clock rows (timestamp-only heartbeats) of the query that writes ``table``.

        A clock row signals that the upstream table is complete up to its timestamp, even if it has no tick there.
        """
        if not all(
            field.nullable for field in upstream_df.schema if field.name != _IS_ROW
        ):
            # Nullability would differ between batches with and without a clock row, and so would the state schema.
            raise ValueError(
                "derive columns that can't be null after merging in the clock, not before"
            )
        return upstream_df.unionByName(
            self._clock(table).stream(time_column), allowMissingColumns=True
        )

    def with_watermark(
        self, upstream_df: DataFrame, time_column: str, table: str
    ) -> DataFrame:
        """Watermark an upstream table for the query writing ``table``. Upstream ticks arrive complete and in order."""
        with_clock_df = self.with_clock(
            upstream_df.withColumn(_IS_ROW, F.lit(True)), time_column, table
        )
        return self._without_clock(
            with_clock_df.withWatermark(time_column, "0 seconds")
        )

    def append(
        self, stream_df: DataFrame, table: str, partitions: int | None = None
    ) -> None:
        """Append a stream to a table with exactly-once semantics, replacing any query already writing to it.

        ``partitions`` reduces the number of state stores for a stream with low key cardinality.
        """
        # Round-trip through DDL to strip the watermark metadata from the columns.
        self._schemas[table] = StructType.fromDDL(stream_df.schema.toNullable().toDDL())
        Location(self.spark, self.path(table)).make_folder()
        self._declare(
            stream_df.writeStream.format("parquet").option("path", self.path(table)),
            table,
            partitions,
        )

    def each_batch(
        self,
        stream_df: DataFrame,
        table: str,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``batch_handler`` on every micro-batch. It must be idempotent, as a batch may be retried."""
        self._declare(stream_df.writeStream.foreachBatch(batch_handler), table)

    def drain(self, finished: bool = False) -> None:
        """Process all available input through every query, and close the ticks that are due.

        If ``finished`` is true, the feeds have ended, so every tick that their rows can affect is due.
        """
        for table, query in self._queries.items():
            if table in self._feeds:
                self._drain_feed(table, finished)
                continue
            if table in self._clocks:
                next_ticks = [
                    self._clocks[upstream].time + self._tick_micros[upstream]
                    for upstream in self._feeds
                ]
                self._clocks[table].advance((max if finished else min)(next_ticks) - 1)
            query.wait(_is_drained)

    def finish(self) -> None:
        """Shut down a flow in 'follow' mode: process all available input, close the open ticks and stop."""
        self.drain(finished=True)
        self.stop()

    def watch(self, on_poll: Callable[[], object] = lambda: None) -> None:
        """Keep advancing the clocks until a query is stopped. Re-raises the exception of a failed query."""
        with suppress(QueryStopped):
            while self._queries:
                on_poll()
                self.drain()
                time.sleep(self.pace.trigger_seconds)
        self.stop()

    def stop(self) -> None:
        """Stop all queries. A later run can resume from their checkpoints."""
        while self._queries:
            self._queries.popitem()[1].stop()

    def _declare(
        self, writer: DataStreamWriter, table: str, partitions: int | None = None
    ) -> None:
        """Register the query that writes ``table``. It starts immediately in 'follow' mode and lazily otherwise."""
        is_follow_mode = self.pace.mode == FOLLOW
        use_available_now = not is_follow_mode and not self._feeds
        interval = f"{round(self.pace.trigger_seconds * 1000) if is_follow_mode else 0} milliseconds"
        writer = (
            writer.trigger(availableNow=True)
            if use_available_now
            else writer.trigger(processingTime=interval)
        )
        overrides = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )

        def start_query() -> StreamingQuery:
            with temporary_settings(self.spark, self._default_settings(), overrides):
                return writer.start(
                    checkpointLocation=f"{self.output}/checkpoints/{table}"
                )

        if table in self._queries:
            self._queries[table].stop()
        self._queries[table] = LiveQuery(table, start_query, use_available_now)
        if is_follow_mode:
            self._queries[table].start()

    def _drain_feed(self, table: str, finished: bool) -> None:
        feed = self._feeds[table]
        clock = self._clocks[table]
        query = self._queries[table]
        query.start()
        # Capture the time before listing files, so the listing includes everything that had landed by then.
        now_micros = round(self.pace.now() * MICROS)
        landing = feed.new_landing()
        feed.set_aside_late_rows(landing, self.path(f"late_{feed.table}"))
        target_watermark = self._due(landing, now_micros, finished)

        def close_ticks(until_micros: int) -> bool:
            return clock.advance(until_micros - until_micros % self._tick_micros[table])

        def poll_backlog(n_batches: int) -> bool:
            """Return whether all listed files are read. Closes ticks before the oldest unread row to limit state."""
            # The first batch may have selected its files before they were listed here.
            oldest_unread = landing.oldest_unread(
                query.newest_landed if n_batches > 1 else 0
            )
            if (
                oldest_unread is not None
                and n_batches > 1
                and close_ticks(min(oldest_unread - 1, target_watermark))
            ):
                for downstream_query in self._queries.values():
                    downstream_query.start()
            return oldest_unread is None

        query.wait(poll_backlog)
        close_ticks(target_watermark)
        query.wait(_is_drained)
        feed.record(landing, clock.time, finished)

    def _due(self, landing: Landing, now_micros: int, finished: bool) -> int:
        """Return the target watermark: the time up to which no more rows are expected from a feed."""
        if finished:
            return landing.newest_time + _TRAILING_SECONDS * MICROS
        data_watermark = landing.newest_arrival - self.pace.disorder_seconds * MICROS
        return (
            max(data_watermark, now_micros - self.pace.landing_seconds * MICROS)
            if self.pace.mode == FOLLOW
            else data_watermark
        )

    def _without_clock(self, with_clock_df: DataFrame, *metrics: Column) -> DataFrame:
        # observe() also blocks predicate pushdown below the watermark, where filters would drop the clock rows.
        self._n_inputs += 1
        observed_df = with_clock_df.observe(
            f"input {self._n_inputs}", F.count(_IS_ROW).alias("rows_read"), *metrics
        )
        return observed_df.filter(F.isnotnull(_IS_ROW)).drop(_IS_ROW)

    def _default_settings(self) -> dict[str, str]:
        settings = dict(_STATE_STORE_SETTINGS)
        if str(Location(self.spark, self.output)).startswith("file:"):
            settings |= _MOUNTED_CHECKPOINT_SETTINGS
        if is_local(self.spark):
            # Streaming queries don't coalesce small partitions, and Spark's default would open 200 state stores.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        return settings

    def _clock(self, table: str) -> Clock:
        if table not in self._clocks:
            self._clocks[table] = Clock(self.spark, f"{self.output}/clocks/{table}")
        return self._clocks[table]


def _is_drained(n_batches: int) -> bool:
    return n_batches >= _BATCHES_TO_DRAIN
