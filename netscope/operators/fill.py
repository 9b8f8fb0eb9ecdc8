"""Zero filling: every region of a domain gets a row, with 0 where nothing was measured.

Rather than aggregating and then joining the result to the domain, the domain rows
are appended to the measured rows with zero measures and both go through the same
aggregation. This needs a single shuffle, leaves measured groups untouched and gives
absent groups exactly 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zero_rows(domain: DataFrame, measures: Sequence[str], types: dict[str, str] | None = None) -> DataFrame:
    """The domain's key rows with every measure set to 0."""
    types = types or {}
    return domain.selectExpr(
        *[f"`{c}`" for c in domain.columns],
        *[f"CAST(0 AS {types.get(m, 'double')}) AS `{m}`" for m in measures],
    )


def sum_with_domain(measured: DataFrame, domain: DataFrame, keys: Sequence[str],
                    measures: Sequence[str], types: dict[str, str] | None = None) -> DataFrame:
    """Sum ``measures`` per ``keys`` over measured rows, with a zero row for every domain key.

    ``measured`` holds ``keys`` plus ``measures``; ``domain`` holds ``keys`` only and may
    repeat keys. Null key values group together, so a null region in the domain yields
    one row; leave such rows out of ``measured`` when they must report 0.
    """
    types = types or {}
    rows = measured.select(*keys, *measures).unionByName(
        zero_rows(domain.select(*keys), measures, types))
    return rows.groupBy(*keys).agg(*[F.expr(f"sum(`{m}`) AS `{m}`") for m in measures])
