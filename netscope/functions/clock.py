"""Simulation clock text (``H:MM:SS``) to numbers, and departure periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netscope.config import DEFAULT, ReportConfig
from netscope.functions.checks import require
from netscope.operators.expand import sql_literal

# Three colon-separated non-negative integers; hours may exceed 23 (the day's overrun).
CLOCK_PATTERN = r"^[0-9]+:[0-9]+:[0-9]+$"


def clock_seconds(text: Column, what: str = "time") -> Column:
    """Seconds of ``H:M:S`` text as ``H*3600 + M*60 + S``; fails the job on malformed or null text.

    The pattern is checked once around the whole computation, so the text is parsed
    once per row however often the result is used.
    """
    parts = F.split(text, ":")
    seconds = (parts.getItem(0).cast("long") * 3600 + parts.getItem(1).cast("long") * 60
               + parts.getItem(2).cast("long"))
    return require(text.isNotNull() & text.rlike(CLOCK_PATTERN), seconds,
                   f"{what} must be a clock time H:M:S of non-negative integers")


def clock_hours(text: Column, what: str = "time") -> Column:
    """``H:M:S`` text as fractional hours (24 and above allowed)."""
    return clock_seconds(text, what) / F.lit(3600.0)


def clock_hour_field(text: Column, what: str = "time") -> Column:
    """The whole-hour field H of ``H:M:S`` text as an int."""
    return require(text.isNotNull() & text.rlike(CLOCK_PATTERN),
                   F.split(text, ":").getItem(0).cast("int"),
                   f"{what} must be a clock time H:M:S of non-negative integers")


def _period_of_hour(cfg: ReportConfig, hour: int) -> str | None:
    for name, bands in cfg.trip_periods:
        if any(lo <= hour < hi for lo, hi in bands):
            return name
    return None


def trip_period(hours: Column, cfg: ReportConfig = DEFAULT) -> Column:
    """Departure period of a trip from its departure time in hours; null outside every band.

    With whole-hour band edges (the usual case) the period is one lookup by the whole
    hour, so the departure time is evaluated once; other edges use a comparison chain.
    """
    edges = [e for _, bands in cfg.trip_periods for band in bands for e in band]
    if all(float(e).is_integer() and 0 <= e <= 24 for e in edges):
        names = F.expr("array(" + ", ".join(
            f"CAST({sql_literal(_period_of_hour(cfg, h))} AS STRING)" for h in range(24)) + ")")
        index = F.floor(hours).cast("int") + 1
        return F.when((hours >= 0) & (hours < 24), F.try_element_at(names, index))
    out = None
    for name, bands in cfg.trip_periods:
        cond = None
        for lo, hi in bands:
            band = (hours >= F.lit(float(lo))) & (hours < F.lit(float(hi)))
            cond = band if cond is None else cond | band
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out
