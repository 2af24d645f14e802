"""Anomaly detection and service-level analytics for container metrics, on Spark."""

__version__ = "0.1.0"
