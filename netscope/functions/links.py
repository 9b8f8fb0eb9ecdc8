"""Per-link hourly arithmetic: period totals and volume over capacity.

The hourly formulas are written as Spark SQL expression text and turned into
columns with ``F.expr``: a period total over 24 hour columns is one expression
for the JVM to parse, rather than hundreds of small column objects built one by
one from Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_sql(volume: str, capacity: str) -> str:
    """One hour's volume over capacity (SQL text).

    A missing volume adds nothing; with capacity 0 a positive volume is infinitely
    over capacity and a zero volume adds nothing (0/0).
    """
    return (
        f"CASE WHEN {volume} IS NULL OR {capacity} IS NULL THEN 0D "
        f"WHEN {capacity} = 0 THEN CASE WHEN {volume} > 0 THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN {volume} < 0 THEN CAST('-Infinity' AS DOUBLE) ELSE 0D END "
        f"ELSE {volume} / {capacity} END"
    )


def total_sql(term: Callable[[int], str], hours: Iterable[int]) -> str:
    """Sum of ``term(hour)`` over ``hours`` (SQL text), a missing term counting 0."""
    parts = [f"coalesce({term(h)}, 0D)" for h in hours]
    return "(" + " + ".join(parts) + ")" if parts else "0D"


def period_mean_ratio(volume: Callable[[int], str], capacity: str,
                      hours: tuple[int, ...]) -> Column:
    """Sum of the hourly volume over capacity across a period, divided by its hour count."""
    parts = " + ".join(ratio_sql(volume(h), capacity) for h in hours)
    return F.expr(f"({parts}) / {float(len(hours))}D")
