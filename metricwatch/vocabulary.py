"""Shared names and defaults that must stay consistent across collectors, models, rules and dashboards."""

# The six per-pod metrics. A row is incomplete if any of the first five is missing.
RESTARTS = "pod_restarts_total"
REQUIRED_METRICS = (
    "cpu_usage_rate",
    "memory_working_set_bytes",
    "network_receive_bytes_rate",
    "network_transmit_bytes_rate",
    "pod_ready",
)
POD_METRICS = (*REQUIRED_METRICS, RESTARTS)

# The 18 feature columns: six base columns, then the rolling mean and standard deviation of each.
BASE_COLUMNS = (*REQUIRED_METRICS, "restart_delta")
ROLLING_COLUMNS = {
    base: (f"{base}_rolling_mean", f"{base}_rolling_std") for base in BASE_COLUMNS
}
FEATURE_COLUMNS = (
    *BASE_COLUMNS,
    *(name for pair in ROLLING_COLUMNS.values() for name in pair),
)

# Model input features, in order. Transmit traffic is excluded because it is highly correlated
# with receive traffic, and readiness because it has near-zero variance.
MODEL_FEATURES = (
    "cpu_usage_rate",
    "cpu_usage_rate_rolling_mean",
    "cpu_usage_rate_rolling_std",
    "memory_working_set_bytes",
    "memory_working_set_bytes_rolling_mean",
    "memory_working_set_bytes_rolling_std",
    "network_receive_bytes_rate",
    "network_receive_bytes_rate_rolling_mean",
    "network_receive_bytes_rate_rolling_std",
    "restart_delta",
    "restart_delta_rolling_mean",
)

# Metric names as published by the cluster's exporters.
CPU_SECONDS = "container_cpu_usage_seconds_total"
MEMORY_BYTES = "container_memory_working_set_bytes"
RECEIVED_BYTES = "container_network_receive_bytes_total"
TRANSMITTED_BYTES = "container_network_transmit_bytes_total"
CONTAINER_RESTARTS = "kube_pod_container_status_restarts_total"
POD_READINESS = "kube_pod_status_ready"
POD_INFO = "kube_pod_info"
ALERTS = "ALERTS"
HTTP_REQUESTS = "http_requests_total"
HTTP_DURATION_BUCKETS = "http_request_duration_seconds_bucket"

NAMESPACE = "apps"
UNKNOWN = "unknown"
ANOMALY = "anomaly"
NORMAL = "normal"
MODEL_NAME = "pod-health"
PRODUCTION = "prod"

# Intervals, in seconds.
STEP_SECONDS = 15
DETECTION_SECONDS = 30
RULE_SECONDS = 300
LOOKBACK_SECONDS = 300
