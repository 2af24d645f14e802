"""Numeric expressions that behave the same with ANSI mode on or off, including on invalid input."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricwatch.functions import sql

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def is_finite(value: Column | str) -> Column:
    """Check for a finite value: false for NaN (which Spark sorts above infinity) and infinities, null for null."""
    return F.abs(value) < math.inf


def all_finite(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are finite. Never returns null."""
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL AND {sql.is_finite(name)}" for name in columns
        )
    )


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Infinities are preserved."""
    return F.nanvl(value, F.lit(None))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clamp_to_unit_interval(value: Column) -> Column:
    """Clamp a value to [0, 1]. Null and NaN return null rather than a bound."""
    return F.when(
        ~F.isnan(value) & value.isNotNull(),
        F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)),
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent. Stricter than a cast, which accepts ' 1', '1d' and 'nan'."""
    return F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))


def parse_int(text: Column) -> Column:
    """Parse an integer, returning null if it is malformed or overflows an int."""
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))
