"""Trip measures: distance in km, distance band and mode group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netscope.config import DEFAULT, FREIGHT_AGENT_MARK, ReportConfig
from netscope.operators.expand import sql_literal


def distance_km(metres: Column) -> Column:
    """Whole metres (fraction dropped toward zero) in km."""
    return metres.cast("long") / F.lit(1000.0)


def distance_band(km: Column, upper_km: int = 39) -> Column:
    """Upper edge of the right-closed 1 km band ``(k-1, k]`` holding ``km``, for 0 < km <= upper_km."""
    return F.when((km > 0) & (km <= upper_km), F.ceil(km).cast("int"))


def mode_group(person: Column, raw_mode: Column, cfg: ReportConfig = DEFAULT) -> Column:
    """Reported mode group: freight for freight agents, else the exact raw mode's group, else null."""
    entries = ", ".join(f"{sql_literal(raw)}, {sql_literal(group)}"
                        for raw, group in cfg.mode_groups.items())
    lookup = F.expr(f"map({entries})")
    return F.when(person.contains(FREIGHT_AGENT_MARK), F.lit("freight")).otherwise(
        F.try_element_at(lookup, raw_mode)
    )


def is_known_mode(raw_mode: Column, cfg: ReportConfig = DEFAULT) -> Column:
    """True where the raw mode text is one of the mapped modes exactly."""
    return F.coalesce(raw_mode.isin(list(cfg.mode_groups)), F.lit(False))
