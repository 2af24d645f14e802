"""Tests for hit confirmation, the detection log and incidents."""

from metricwatch.operators import detection
from metricwatch.operators.detection import DetectorSettings
from metricwatch.plans import detect
from tests.support import timestamp_at, column, make_df, collect_records


def make_events_df(spark, *ticks, pod="api-1"):
    rows = [(timestamp_at(seconds), pod, score, hit) for seconds, score, hit in ticks]
    scored_df = make_df(
        spark, rows, "tick timestamp, pod string, anomaly_score double, hit boolean"
    )
    return detection.confirm_hits(scored_df, DetectorSettings())


def test_third_consecutive_hit_confirms_anomaly_and_only_miss_resets_count(spark):
    ticks = [(0, 0.9, True), (30, 0.9, True), (9000, 0.5, True), (9030, 0.9, True)]
    ticks += [(9060, 0.7, False), (9090, 0.6, True)]
    events_df = make_events_df(spark, *ticks)
    assert [
        (row["consecutive"], row["is_anomaly"], row["severity"])
        for row in collect_records(events_df, "tick")
    ] == [
        (1, False, "pending"),
        (2, False, "pending"),
        (3, True, "normal"),
        (4, True, "critical"),
        (0, False, "warning"),
        (1, False, "pending"),
    ]
    (episode,) = collect_records(detection.find_episodes(events_df))
    assert list(episode.values()) == [
        "api-1",
        timestamp_at(0),
        timestamp_at(9000),
        timestamp_at(9030),
        timestamp_at(9060),
        4,
        0.9,
        9000,
    ]


def test_severity_uses_unrounded_score(spark):
    (line,) = column(
        detection.format_log_lines(
            make_events_df(spark, (65, 0.57999, False), pod="stress-x")
        ),
        "line",
    )
    assert line == "[OK]       pod=stress               score=0.5800 time=00:01:05"


def test_log_files_preserve_line_order(spark, awkward_dir, tmp_path):
    report_df = detect.detection_report(spark, awkward_dir, output=str(tmp_path))
    log_text = "".join(
        part.read_text("utf-8")
        for part in sorted(tmp_path.glob("detection_log/part-*"))
    )
    assert log_text.splitlines() == column(report_df, "line", "tick", "line_no")


def test_replay_overwrites_previous_output(spark, awkward_dir, tmp_path):
    n_events = detect.detect_replay(spark, awkward_dir, output=str(tmp_path)).count()
    single_hit_settings = DetectorSettings(required_hits=1)
    replayed_events = collect_records(
        detect.detect_replay(
            spark, awkward_dir, settings=single_hit_settings, output=str(tmp_path)
        )
    )
    assert len(replayed_events) == n_events
    assert all(row["is_anomaly"] == row["hit"] for row in replayed_events)
