"""SparkSession creation, configuration and concurrency helpers."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Shuffled chunks are small but expensive to process, so AQE shouldn't coalesce them into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("metricwatch").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, defaults: Mapping[str, str], overrides: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``overrides`` and any ``defaults`` not already set, restoring the session config on exit."""
    with _settings_lock:
        original_conf = {
            key: spark.conf.get(key, None) for key in (*defaults, *overrides)
        }
        changes = {
            key: value for key, value in defaults.items() if original_conf[key] is None
        } | dict(overrides)
        try:
            for key, value in changes.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in changes:
                if original_conf[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_conf[key])


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
