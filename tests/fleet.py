"""Edge-case test data generators for a small fleet. All data, including the corrupted text, is synthetic.

Timestamps cross midnight at a month boundary, and many fall exactly on ticks and window boundaries.
"""

import json
from functools import cache
from random import Random

from metricwatch import vocabulary as names
from tests.support import INF, NAN, timestamp_at, write_input_file

PODS = ("api-1", "api-2", "Zeta", "ünï-𝔘-1", "x" * 230, "-dash")
_INVALID_VALUES = (None, NAN, INF, -INF)
_DELAYS = (0, 0.25, 1, 1, 1, 2, 2, 15, 30, 45, 120, 300, 301, 700, -50)


def _maybe_corrupt(
    rng: Random, value: float, probability: float = 0.06
) -> float | None:
    return rng.choice(_INVALID_VALUES) if rng.random() < probability else value


def _add_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 15)
    rng.shuffle(rows)
    return rows


def _scrape_times(rng: Random, start: int, end: int, step: int) -> list[float]:
    times, time = [], start
    while time <= end:
        times.append(time + rng.choice((0, 0, 0.000001, 3.25, 7.5)))
        time += rng.choice((step,) * 20 + (2 * step, 300, 330))
    return times


def metric_samples(rng: Random) -> list[dict]:
    """Generate counters and gauges with resets, gaps, missing labels and a pod name shared by two clusters."""
    series_specs = [
        (names.CPU_SECONDS, "main", {}),
        (names.CPU_SECONDS, "sidecar", {}),
        (names.CPU_SECONDS, "", {}),
        (names.MEMORY_BYTES, "main", {}),
        (names.MEMORY_BYTES, None, {}),
        (names.RECEIVED_BYTES, None, {}),
        (names.TRANSMITTED_BYTES, None, {}),
        (names.CONTAINER_RESTARTS, "main", {}),
        (names.POD_READINESS, None, {"condition": "true"}),
        (names.POD_READINESS, None, {"condition": "True"}),
        (names.POD_INFO, None, {}),
        (names.ALERTS, None, {"alertstate": "firing"}),
    ]
    pod_specs = [(pod, "apps", {"cluster": "north"}) for pod in (*PODS[:5], "")]
    pod_specs += [
        ("api-1", "apps", {}),
        ("api-3", "apps-staging", {"cluster": ""}),
        (None, None, {}),
    ]
    rows, series_id = [], 0
    for pod, namespace, cluster_labels in pod_specs:
        times = _scrape_times(rng, -900, 600, 15) + _scrape_times(
            rng, 10_700, 10_900, 15
        )
        for metric, container, labels in series_specs:
            series_id += 1
            value = rng.choice((0.0, 2.0, 5e6, -40.0))
            for time in times:
                if metric.endswith("_total"):
                    value = (
                        rng.random()
                        if rng.random() < 0.04
                        else value + rng.choice((0, 0.5, 3))
                    )
                elif metric == names.MEMORY_BYTES:
                    value = {"api-2": 1e8 + 4096 * int(time), "Zeta": 5e7}.get(
                        pod
                    ) or float(rng.randrange(10**8))
                else:
                    value = float(rng.random() < 0.6)
                is_pod_missing = rng.random() < 0.02
                row = {
                    "series_id": series_id,
                    "ts": timestamp_at(time),
                    "metric": metric,
                    "value": _maybe_corrupt(rng, value),
                }
                row |= {
                    "namespace": namespace,
                    "pod": None if is_pod_missing else pod,
                    "container": container,
                }
                rows.append(
                    row
                    | {
                        "labels": labels | cluster_labels,
                        "received_at": timestamp_at(time + rng.choice(_DELAYS)),
                    }
                )
    return _add_duplicates(rng, rows)


def http_samples(rng: Random) -> list[dict]:
    """Generate samples for busy, failing, idle and unnamed services, with unparseable and equivalent bucket bounds."""
    buckets = {
        "0.1": 5,
        "0.5": 18,
        "1": 9,
        "1.0": 10,
        "2.5": 17,
        "+Inf": 20,
        "0": 1,
        "-1": 1,
        "fast": 1,
        None: 1,
    }
    services = {
        "shop": ({"200": 900, "503": 1, "404": 5, None: 2}, buckets),
        "failing": ({"200": 10, "500": 4}, {"1": 2, "+Inf": 20}),
        "flaky": ({"200": 100, "502": 9}, {"0.05": 20, "+Inf": 20}),
        "idle": ({"200": 0}, {"0.5": 0, "+Inf": 0}),
        "": ({"200": 7}, {"0.5": 3}),
        None: ({"201": 3}, {"Inf": 3}),
    }
    rows, series_id = [], 0
    for service, (code_rates, bucket_rates) in services.items():
        times = _scrape_times(rng, -3000, 1500, 60) + _scrape_times(
            rng, 22_000, 23_500, 60
        )
        metric_families = (
            (names.HTTP_REQUESTS, "code", code_rates),
            (names.HTTP_DURATION_BUCKETS, "le", bucket_rates),
        )
        for metric, label, rates in metric_families:
            for label_value, rate in rates.items():
                series_id, value = series_id + 1, 0.0
                for time in times:
                    value = (
                        rate
                        if rng.random() < 0.03
                        else value + rate * rng.choice((9, 10, 11))
                    )
                    row = {
                        "series_id": series_id,
                        "ts": timestamp_at(time),
                        "metric": metric,
                        "service": service,
                        label: label_value,
                    }
                    namespace = "apps" if rng.random() < 0.98 else "Apps"
                    rows.append(
                        row
                        | {
                            "namespace": namespace,
                            "pod": "web-1",
                            "value": _maybe_corrupt(rng, value, 0.03),
                        }
                    )
    return _add_duplicates(rng, rows)


def deployment_replicas(rng: Random) -> list[dict]:
    """Generate replica counts in periods spanning over 30 days, with shortfalls, surpluses and zero desired replicas."""
    rows = []
    for deployment_id, namespace, n_replicas in (
        (1, "apps", 396),
        (2, "apps", 3),
        (3, "apps", 1),
        (4, "infra", 2),
    ):
        for start in (-31 * 86_400, -30 * 86_400 - 1800, -2400, 9900):
            shortfall = 0
            for time in _scrape_times(rng, start, start + 4200, 60):
                shortfall = (
                    rng.choice((0, 0, 0, 1, 1, 3, 30, -1))
                    if rng.random() < 0.2
                    else shortfall
                )
                desired = 0 if 1200 <= time - start < 1900 else n_replicas
                available = None if rng.random() < 0.04 else max(desired - shortfall, 0)
                row = {
                    "deployment_id": deployment_id,
                    "ts": timestamp_at(time),
                    "namespace": namespace,
                    "desired": desired,
                }
                row |= {
                    "deployment": rng.choice(("web", "web-renamed")),
                    "available": available,
                }
                rows.append(
                    row | {"received_at": timestamp_at(time + rng.choice(_DELAYS))}
                )
    return _add_duplicates(rng, rows)


def live_points(rng: Random) -> list[tuple]:
    """Generate pod metrics with spikes, multi-hour gaps, missing metrics and sparse reporting."""
    schedules = {
        pod: [*range(-450, 450, 15), *range(10_700, 10_900, 15)] for pod in PODS
    }
    schedules["rare-1"] = list(range(-20_000, 20_000, 2_535))
    rows = []
    for pod, times in schedules.items():
        is_spiking, restarts = False, 0.0
        for time in times:
            is_spiking ^= rng.random() < 0.06
            restarts = rng.choice((restarts,) * 12 + (restarts + 1, restarts + 2, 0.0))
            values = dict.fromkeys((*names.POD_METRICS, "disk_bytes"), 1.0) | {
                names.RESTARTS: restarts
            }
            values |= {
                metric: rng.gauss(6 * is_spiking, 0.5)
                for metric in names.POD_METRICS[:4]
            }
            values.pop({"Zeta": "pod_ready", "-dash": names.RESTARTS}.get(pod), None)
            for metric, value in values.items():
                for delay in set(
                    rng.choices(_DELAYS, k=rng.choice((0, 1, 1, 1, 1, 1, 1, 2, 3)))
                ):
                    revised_value = (
                        value + (delay > 100) * (metric != names.RESTARTS) * 0.125
                    )
                    rows.append(
                        (
                            pod,
                            timestamp_at(time),
                            metric,
                            _maybe_corrupt(rng, revised_value, 0.05),
                            timestamp_at(time + delay),
                        )
                    )
    return _add_duplicates(rng, rows)


def _build_response_body(result: object, **extra) -> str:
    payload = {
        "status": "success",
        "data": {"resultType": "any", "result": result},
        **extra,
    }
    return json.dumps(payload, ensure_ascii=False)


def _malformed_bodies(field: str) -> list[str | None]:
    def build_body_with_pair(pair: object) -> str:
        return _build_response_body(
            [
                {
                    "metric": {"pod": "bad"},
                    field: [[1, "1"], pair] if field == "values" else pair,
                }
            ]
        )

    valid_body = build_body_with_pair([1743465600, "1"])
    invalid_values = ("n/a", "", " 1", "1d", "Inf", "nan", "0x10", "1\n")
    invalid_pairs = [[5, value] for value in invalid_values]
    invalid_pairs += [
        [5, 1.5],
        ["5", "1"],
        [True, "1"],
        [5],
        [5, "1", "2"],
        [5, None],
        None,
        "x",
    ]
    invalid_results = (
        "text",
        None,
        {},
        [None],
        [3],
        [{field: []}],
        [{"metric": {}}],
        [{"metric": "pod", field: []}],
    )
    return [
        *(
            None,
            "",
            "null",
            "7",
            "{}",
            "<html>502</html>",
            valid_body[:-9],
            f"{valid_body} x",
            f"{valid_body}{valid_body}",
            f"{valid_body},{valid_body}",
        ),
        *(
            f'{valid_body}],"x":[1',
            f'{valid_body}],"documents":[{valid_body}',
            build_body_with_pair([5, 1.5])[:-1] + ',"stats":[1,"x"]}',
        ),
        *(
            f"[{valid_body}]",
            f"{valid_body}}}",
            valid_body.replace('"', "'"),
            valid_body.replace("success", "Success"),
        ),
        *(
            '{"status":"error","data":"gone"}',
            '{"status":"success"}',
            '{"status":"success","data":[]}',
        ),
        *map(build_body_with_pair, invalid_pairs),
        *map(_build_response_body, invalid_results),
    ]


def range_responses(rng: Random) -> list[tuple]:
    """Generate range query responses for complete, partial, retried, empty and unknown runs, plus malformed bodies."""

    def make_series(labels: dict) -> dict:
        raw_values = ["NaN"] * 4 + [
            "+Inf",
            "-Inf",
            "1e2",
            ".5",
            "-3.",
            *(f"{rng.random():.4f}" for _ in range(16)),
        ]
        offsets = [*range(-120, 120, 15), 4000, 9000, 9000]
        start = timestamp_at(0).timestamp() + rng.choice((0.2504, 0.2496))
        pairs = [
            [start + offset, rng.choice(raw_values)]
            for offset in offsets
            if rng.random() < 0.8
        ]
        return {"metric": labels, "values": pairs}

    responses = []
    for run_id, metrics in (
        (1, (*names.POD_METRICS, "cpu_usage_rate", "disk_bytes")),
        (2, names.POD_METRICS[1:5]),
    ):
        for metric in metrics:
            label_sets = [
                {"pod": 'a,"b"'},
                {"pod": PODS[3], "node": {"nested": 1}},
                {"pod": ""},
                {"pod": None},
                {},
            ]
            responses.append(
                (
                    run_id,
                    metric,
                    _build_response_body(
                        [make_series(labels) for labels in label_sets],
                        warnings=["slow"],
                    ),
                )
            )
    responses.append(
        (
            2,
            "cpu_usage_rate",
            _build_response_body([{"metric": {"pod": "api-1"}, "values": []}]),
        )
    )
    responses.append(
        (
            3,
            "pod_ready",
            f"\n {json.dumps(json.loads(_build_response_body([])), indent=1)}\r\n",
        )
    )
    responses.append(
        (99, "pod_ready", _build_response_body([make_series({"pod": PODS[3]})]))
    )
    responses += [(4, "cpu_usage_rate", body) for body in _malformed_bodies("values")]
    rows = [
        (index, run, metric, timestamp_at(index % 3), body)
        for index, (run, metric, body) in enumerate(responses)
    ]
    return rows + rows[:3]


def instant_responses() -> list[tuple]:
    """Generate instant query responses with duplicate series, missing pod labels and malformed bodies."""
    pairs = (
        [1743465600.0006, "1.5"],
        [1743465600.0006, "1.5"],
        [1.7e9, "NaN"],
        [-2, "+Inf"],
    )
    valid_body = _build_response_body(
        [
            {"metric": labels, "value": pair}
            for labels in ({"pod": "api-1"}, {})
            for pair in pairs
        ]
    )
    bodies = [valid_body, _build_response_body([]), *_malformed_bodies("value")]
    rows = [
        (index, "pod_ready", timestamp_at(0), body) for index, body in enumerate(bodies)
    ]
    return rows + rows[:2]


def feature_rows(rng: Random) -> list[dict]:
    """Generate three weeks of runs with unusual labels and pod names, invalid values, and constant and correlated columns."""
    pods = (*PODS[:4], ' a,"b"\\', "two\nlines", "", "lonely")
    labels = ("normal", "anomaly", "normal", "Anomaly", "normal", "anomaly", "a/b %+é")
    rows = []
    for run_no, label in enumerate(labels):
        for step in range(12):
            for pod in pods if (run_no, step) == (0, 0) else pods[:-1]:
                mean = 5 * (label == "anomaly" and step > 2)
                values = {name: rng.gauss(mean, 1) for name in names.FEATURE_COLUMNS}
                values["network_transmit_bytes_rate"] = (
                    -3 * values["network_receive_bytes_rate"] + rng.random()
                )
                values["restart_delta"] = float(rng.random() < 0.05)
                values |= {"pod_ready": 1.0, "pod_ready_rolling_std": 0.0}
                values = {
                    name: _maybe_corrupt(rng, value, 0.01)
                    for name, value in values.items()
                }
                start = (run_no - 4) * 3 * 86_400
                row = {
                    "run_id": min(run_no, 5),
                    "ts": timestamp_at(start + step * 700.000001),
                    "pod": pod,
                    "label": label,
                }
                rows.append(
                    row
                    | values
                    | {
                        "restart_delta_rolling_std": None,
                        "collected_at": timestamp_at(start + 9000.75),
                    }
                )
    return [
        row | {"row_id": 7 * index - 100}
        for index, row in enumerate(_add_duplicates(rng, rows))
    ]


def feature_files(stored_rows: list[dict]) -> list[tuple]:
    """Generate CSV files with varying schemas, line endings and malformed rows; some duplicate stored (pod, ts) keys."""
    header = "timestamp,pod,cpu_usage_rate,extra,pod_ready,label,collected_at"
    raw_values = (
        "1.5",
        "inf",
        "-inf",
        "",
        "NaN",
        "Infinity",
        " 2",
        "1e-3",
        "1f",
        "n/a",
    )
    lines = [
        f"2025-04-01 00:00:{n:02d}.5,api-1,{value},x,1,normal,2025-04-01T01:00:00"
        for n, value in enumerate(raw_values)
    ]
    edge_case_lines = [
        "2025-02-30 00:00:00,api-1,1,x,1,normal,2025-04-01T01:00:00",
        "2025-04-01,api-1,1,x,1,normal,2025-04-01T01:00:00",
        "2025-04-01 00:00:00,,1,x,1,normal,2025-04-01T01:00:00",
        "2025-04-01 00:00:00,api-1,1,x,1,,2025-04-01T01:00:00",
        "2025-04-01 00:00:00,api-1,1,x,1,normal,2025-04-01T01:00:00,more",
        "",
        header,
        lines[0].replace("1.5", "2.5"),
        "2025-03-09T02:30:00, api-1 ,1,x,1,anomaly,2025-04-01 01:00:00.1234567",
        "2025-04-01 00:00:00,api-1,1,x,1,norm",
    ]
    duplicate_key_lines = ["label,collected_at,pod,timestamp,restart_delta"]
    for index, row in enumerate(
        [row for row in stored_rows if row["pod"] == "api-1"][:9]
    ):
        collected_at = (
            row["collected_at"],
            timestamp_at(-(10**7)),
            timestamp_at(10**7),
        )[index % 3]
        duplicate_key_lines.append(
            f"relabelled,{collected_at:%Y-%m-%dT%H:%M:%S.%f},api-1,{row['ts']:%Y-%m-%d %H:%M:%S.%f},4"
        )
    files = {
        "north/raw/metrics_normal_1.csv": "\n".join([header, *lines, *edge_case_lines]),
        "South/metrics_normal_1 (2).csv": "\r\n".join([header, *lines[2:], ""]).replace(
            ",1,", ",0,"
        ),
        "metrics_.csv": "\n".join(duplicate_key_lines),
        "north/metrics_empty.csv": "",
        "north/metrics_header.csv": header,
        "north/metrics_no_pod.csv": "timestamp,label,collected_at\n2025-04-01 00:00:00,normal,2025-04-01T01:00:00",
        **dict.fromkeys(
            ("metrics_x/notes.csv", "Metrics_1.csv", "metrics_1.csv.bak"),
            "\n".join([header, *lines]),
        ),
    }
    return [(path, timestamp_at(0), content) for path, content in files.items()]


def training_runs(rng: Random) -> list[dict]:
    """Generate tied, unfinished and unparseable training runs for registered and new model names."""
    rows = []
    for training_id in range(1, 70):
        model_name = rng.choice((names.MODEL_NAME, "Pod-Health", "lite", "new"))
        metrics = {
            key: _maybe_corrupt(rng, rng.choice((0.5, 0.7)), 0.2)
            for key in ("f1_score", "precision", "recall")
        }
        param_values = ("100", "0.1", "1e2", "auto", "9" * 12)
        params = {
            key: rng.choice(param_values) for key in ("n_estimators", "contamination")
        }
        row = {
            "training_id": training_id,
            "model_name": model_name,
            "started_at": timestamp_at(0),
        }
        row |= {"status": rng.choice(("FINISHED",) * 5 + ("finished", "FAILED"))}
        row |= {
            "ended_at": rng.choice((None, timestamp_at(5), timestamp_at(9))),
            "params": rng.choice((params, params, None)),
        }
        rows.append(row | {"metrics": None if model_name == "lite" else metrics})
    return rows


def _random_tree(rng: Random, n_features: int, n_rows: int) -> list[tuple]:
    """Build an isolation tree that isolates large values early, with non-contiguous node IDs in depth-first order."""
    nodes = []

    def build_subtree(size: int, depth: int) -> int:
        node_index = len(nodes)
        nodes.append((2 * node_index, -1, 0.0, -1, -1, size, depth))
        if size > 1 and depth < 5:
            right_size = rng.randint(1, max(1, size // 8))
            feature = rng.randrange(n_features)
            threshold = rng.uniform(0, 2.5)
            children = build_subtree(size - right_size, depth + 1), build_subtree(
                right_size, depth + 1
            )
            nodes[node_index] = (
                2 * node_index,
                feature,
                threshold,
                *children,
                size,
                depth,
            )
        return 2 * node_index

    build_subtree(n_rows, 0)
    return nodes


def models(rng: Random) -> tuple[list[tuple], list[tuple]]:
    """Generate model version and node rows. 'prod' is not the latest, and one model uses a reordered feature subset."""
    model_specs = (
        (11, names.MODEL_NAME, 1, ["stable", "prod", "stable"], names.MODEL_FEATURES),
        (7, names.MODEL_NAME, 3, ["preprod"], names.MODEL_FEATURES),
        (3, "lite", 1, ["z", "a"], ("restart_delta", "cpu_usage_rate")),
    )
    versions, nodes = [], []
    for model_id, model_name, version, aliases, features in model_specs:
        scaler = [
            (feature, rng.uniform(-0.2, 0.2), rng.uniform(1, 2)) for feature in features
        ]
        versions.append(
            (
                model_id,
                model_name,
                version,
                model_id,
                timestamp_at(0),
                aliases,
                scaler,
                64,
                0.1,
                0.52,
            )
        )
        for tree_no in range(12):
            nodes += [
                (model_id, tree_no, *node)
                for node in _random_tree(rng, len(features), 64)
            ]
    rng.shuffle(nodes)
    return versions, nodes


@cache
def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    versions, nodes = models(rng)
    stored_rows = feature_rows(rng)
    labels = ("normal", "anomaly", "normal", "normal", "normal")
    runs = [
        (run_id, label, timestamp_at(-120), timestamp_at(120), 15, timestamp_at(200.5))
        for run_id, label in enumerate(labels, start=1)
    ]
    return {
        "metric_samples": metric_samples(rng),
        "http_samples": http_samples(rng),
        "deployment_replicas": deployment_replicas(rng),
        "live_points": live_points(rng),
        "collection_runs": runs,
        "range_responses": range_responses(rng),
        "instant_responses": instant_responses(),
        "feature_rows": stored_rows,
        "feature_files": feature_files(stored_rows),
        "training_runs": training_runs(rng),
        "model_versions": versions,
        "model_nodes": nodes,
    }


def write_edge_case_tables(data_dir, seed: int = 7) -> str:
    """Write each input table as two files and return the data directory."""
    for table, rows in generate_edge_case_tables(seed).items():
        write_input_file(data_dir, table, rows[::2])
        write_input_file(data_dir, table, rows[1::2])
    return str(data_dir)
