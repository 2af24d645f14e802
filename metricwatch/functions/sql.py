"""Spark SQL string builders for expressions that are repeated over many columns.

Every ``Column`` call is a round trip to the JVM, so wide expressions are much faster to build as strings.
"""

from collections.abc import Iterable


def is_finite(value: str) -> str:
    """Check for a finite value: false for NaN (which Spark sorts above infinity) and infinities, null for null."""
    return f"abs({value}) < double('Infinity')"


def finite(value: str) -> str:
    """Replace non-finite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def positive_delta(value: str, previous: str) -> str:
    """Compute ``value - previous``, or 0 unless the difference is positive and finite."""
    return f"greatest({finite(f'{value} - {previous}')}, 0D)"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``. Spark might inline a plain column into a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def name_array(names: Iterable[str]) -> str:
    """Build an array of column names as string literals."""
    return f"array({', '.join(map(repr, names))})"
