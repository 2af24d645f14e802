"""Expressions for matching series by label and deriving names from labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricwatch.functions.numbers import all_of
from metricwatch.vocabulary import (
    ALERTS,
    ANOMALY,
    CPU_SECONDS,
    MEMORY_BYTES,
    NORMAL,
    POD_READINESS,
    UNKNOWN,
)

# Exporters also emit these metrics as a pod-level total with no container, which would be double-counted.
_PER_CONTAINER_METRICS = (CPU_SECONDS, MEMORY_BYTES)
# These metrics have one series per state; the (label, value) pair selects the state to count.
_STATE_LABEL_FILTERS = {
    POD_READINESS: ("condition", "true"),
    ALERTS: ("alertstate", "firing"),
}


def get_label(name: str) -> Column:
    """Look up a key in a sample's ``labels`` map, returning null if it is missing."""
    return F.try_element_at("labels", F.lit(name))


def or_unknown(name: Column | str) -> Column:
    """Replace a null or empty name with 'unknown'."""
    return F.coalesce(F.nullif(name, F.lit("")), F.lit(UNKNOWN))


def matches_metric(metric: str, namespace: str | None) -> Column:
    """Match samples of ``metric`` that are safe to sum, in ``namespace`` or in all namespaces if it is None."""
    matchers = [F.col("metric") == metric]
    if namespace is not None:
        matchers.append(F.col("namespace") == namespace)
    if metric in _PER_CONTAINER_METRICS:
        matchers.append(F.col("container") != "")
    if metric in _STATE_LABEL_FILTERS:
        name, state = _STATE_LABEL_FILTERS[metric]
        matchers.append(get_label(name) == state)
    return all_of(matchers)


def extract_workload(pod: Column | str = "pod") -> Column:
    """Return the pod name up to the first '-', or the full name if there is none."""
    return F.substring_index(pod, "-", 1)


def is_labelled_anomaly() -> Column:
    """Check whether a collected row's ``label`` marks it as an anomaly."""
    return F.col("label") == ANOMALY


def class_name(is_anomaly: Column) -> Column:
    """Map an anomaly flag to 'anomaly' or 'normal'."""
    return F.when(is_anomaly, ANOMALY).otherwise(NORMAL)
