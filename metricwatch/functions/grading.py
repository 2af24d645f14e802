"""Threshold-based grading of numeric values into traffic-light colours and severity levels."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CRITICAL_FACTOR = 1.5


@dataclass(frozen=True)
class GradeScale:
    """A scale with three grades: ``value < low``, ``low <= value < high`` and ``value >= high``."""

    low: float
    high: float
    names: tuple[str, str, str]

    def of(self, value: Column) -> Column:
        """Return the grade for a value, or null if the value is null."""
        lower, middle, upper = self.names
        return (
            F.when(value < self.low, lower)
            .when(value < self.high, middle)
            .when(value >= self.high, upper)
        )


def higher_is_better(low: float, high: float) -> GradeScale:
    """Return a scale that grades increasing values as red, yellow and green."""
    return GradeScale(low, high, ("red", "yellow", "green"))


def lower_is_better(low: float, high: float) -> GradeScale:
    """Return a scale that grades increasing values as green, yellow and red."""
    return GradeScale(low, high, ("green", "yellow", "red"))


def severity(score: Column, threshold: float) -> Column:
    """Return 'normal' below the threshold, 'warning' below 1.5 times the threshold, and 'critical' otherwise."""
    return GradeScale(
        threshold, threshold * CRITICAL_FACTOR, ("normal", "warning", "critical")
    ).of(score)
