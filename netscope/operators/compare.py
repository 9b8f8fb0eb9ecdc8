"""Scenario comparison: one row per metric key, one value column per scenario.

Keys must be present in every compared scenario (an inner comparison); null key
values match each other, and a present key with a missing value keeps its null.
Implemented as a single pivot aggregation that also counts presence, rather than a
chain of joins: null-safe, one shuffle for any number of scenarios.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_scenarios(metrics: DataFrame, keys: Sequence[str], scenarios: Sequence[str],
                      value: str = "value", scenario: str = "scenario") -> DataFrame:
    """Pivot ``value`` by ``scenario`` over ``keys``, keeping keys present in all scenarios."""
    scenarios = list(scenarios)
    wide = (
        metrics.filter(F.col(scenario).isin(scenarios))
        .groupBy(*keys)
        .pivot(scenario, scenarios)
        .agg(F.first(value, ignorenulls=True).alias("v"), F.count(F.lit(1)).alias("n"))
    )
    present = None
    for s in scenarios:
        cond = F.col(f"`{s}_n`").isNotNull()
        present = cond if present is None else present & cond
    out = wide.filter(present) if present is not None else wide
    return out.select(*keys, *[F.col(f"`{s}_v`").alias(s) for s in scenarios])
