"""Region code decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netscope.config import DEFAULT, ReportConfig
from netscope.operators.expand import sql_literal


def council_name(code: Column, cfg: ReportConfig = DEFAULT) -> Column:
    """Regional council name of an integer council code; null for codes without a name."""
    entries = ", ".join(f"{number}L, {sql_literal(name)}"
                        for number, name in sorted(cfg.council_names.items()))
    return F.try_element_at(F.expr(f"map({entries})"), code.cast("long"))
