"""Turn per-row alternatives into rows with ``inline`` instead of looping over them in Python.

Boundary levels, trip ends, periods and thresholds become columns of one plan, so a
report needs one aggregation however many levels or periods it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_boundary(df: DataFrame, keep: Sequence[str | Column], boundaries: Sequence[str],
                column_for=lambda b: b) -> DataFrame:
    """One row per boundary level: ``boundary`` holds the level, ``region`` the row's value in it.

    Kept columns come first.
    """
    rows = ", ".join(f"named_struct('boundary', '{b}', 'region', `{column_for(b)}`)" for b in boundaries)
    return df.select(*keep, F.expr(f"inline(array({rows}))"))


def sql_literal(value) -> str:
    """A Python string, number or None as Spark SQL literal text."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def literal_grid(**axes: Sequence) -> Column:
    """An array of structs holding every combination of the given literal axes.

    ``F.inline(literal_grid(mode=[...], period=[...]))`` adds one row per combination,
    which is how a small, fixed set of report segments is attached to domain rows.
    """
    names = list(axes)
    combos: list[list] = [[]]
    for name in names:
        combos = [c + [v] for c in combos for v in axes[name]]
    structs = ", ".join(
        "named_struct(" + ", ".join(f"'{n}', {sql_literal(v)}" for n, v in zip(names, combo)) + ")"
        for combo in combos)
    return F.expr(f"array({structs})")
