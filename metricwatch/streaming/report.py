"""Streaming job that incrementally builds the on-call log from a detector's event table."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.times import MICROS, timestamp_literal
from metricwatch.operators.detection import (
    EVENT_SCHEMA,
    DetectorSettings,
    build_on_call_log,
)
from metricwatch.registry import PRODUCTION_MODEL, ModelSelector
from metricwatch.sources.sinks import publish, quarantine, read_table_or_empty
from metricwatch.sources.storage import Location
from metricwatch.sources.tables import get_time_range
from metricwatch.streaming.detect import EVENTS, LIVE, LiveDetector
from metricwatch.streaming.flow import DEFAULT_TRIGGER_SETTINGS, Flow, TriggerSettings

__all__ = ["stream_detection_log"]

LOG_LINES = "live_log_lines"
LOG_TEXT = "live_log"

_LINE_SCHEMA = "tick timestamp, iteration bigint, line_no bigint, kind string, pod string, line string"
_LOG_SEGMENT_PATTERN = re.compile(r"piece=(\d+)_(\d+)_(\d+)")


def _publish_log_batch(
    flow: Flow, interval_seconds: int, events: DataFrame, batch: int
) -> None:
    """Publish a micro-batch as one segment of the log table and text log, skipping output from an earlier attempt.

    Segment names encode the batch ID and the first and last tick, so the iteration count needs no other state.
    """
    table_dir, text_dir = (
        Location(flow.spark, path)
        for path in (flow.path(LOG_LINES), f"{flow.output}/{LOG_TEXT}")
    )
    segments = sorted(
        tuple(map(int, match.groups()))
        for match in map(_LOG_SEGMENT_PATTERN.fullmatch, table_dir.names())
        if match
    )
    prior_segments = [segment for segment in segments if segment[0] < batch]
    if not (tick_range := get_time_range(events, "tick")):
        return
    first_tick = (
        prior_segments[-1][2] + interval_seconds * MICROS
        if prior_segments
        else tick_range[0]
    )
    last_tick = tick_range[1]
    is_new = F.col("tick") >= timestamp_literal(first_tick)
    if tick_range[0] < first_tick:
        quarantine(events.filter(~is_new), f"{flow.path('late_events')}/batch={batch}")
    if last_tick < first_tick:
        return
    segment_name = f"piece={batch:010d}_{first_tick}_{last_tick}"
    if not (table_dir / segment_name).exists():
        origin_tick = prior_segments[0][1] if prior_segments else first_tick
        publish(
            build_on_call_log(
                events.filter(is_new),
                origin_tick,
                (first_tick, last_tick),
                interval_seconds,
            ),
            str(table_dir),
            segment_name,
        )
    if not (text_dir / segment_name).exists():
        lines_df = read_table_or_empty(
            flow.spark, str(table_dir / segment_name), _LINE_SCHEMA
        )
        publish(
            lines_df.orderBy("tick", "line_no").select("line"),
            str(text_dir),
            segment_name,
            "text",
        )


def stream_detection_log(
    spark: SparkSession,
    data_dir: str,
    *,
    events: str | None = None,
    model: ModelSelector = PRODUCTION_MODEL,
    settings: DetectorSettings = LIVE,
    pace: TriggerSettings = DEFAULT_TRIGGER_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Stream the on-call log: each tick's header, its pods (most anomalous first) and the confirmed-anomaly warning.

    Reads the event table at ``events`` without rescoring. If omitted, starts a live detector and reads its output.
    Detectors commit complete ticks, so each tick is logged as soon as it arrives. Sorting the text files by path
    gives the log order. Late events for an already logged tick are quarantined.
    """
    with Flow(spark, data_dir, output, pace) as flow:
        if events is None:
            LiveDetector(flow, model, settings)
        event_stream = spark.readStream.schema(EVENT_SCHEMA).parquet(
            events or flow.path(EVENTS)
        )
        flow.each_batch(
            event_stream,
            LOG_LINES,
            lambda batch_df, batch: _publish_log_batch(
                flow, settings.interval_seconds, batch_df, batch
            ),
        )
    return read_table_or_empty(spark, flow.path(LOG_LINES), _LINE_SCHEMA)
