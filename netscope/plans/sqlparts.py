"""Text fragments for the DuckDB statements that state what the reports return.

The statements (``*_SQL`` constants beside each report) are plain SQL over the
input tables registered as views; these helpers only spell out the repetitive
parts (24 hour columns, period lists) so the statements stay readable.
"""

from __future__ import annotations

from netscope.config import HOUR_COLUMNS, LINK_PERIODS

BOUNDARY_VALUES = "(VALUES ('regional_council'), ('sa2')) AS b(boundary)"
PERIOD_VALUES = "(VALUES " + ", ".join(f"('{p}')" for p, _ in LINK_PERIODS) + ") AS per(period)"


def clean_hours(prefix: str = "") -> str:
    """Hour columns with NaN read as NULL, named as stored."""
    return ", ".join(f"CASE WHEN isnan({prefix}{h}) THEN NULL ELSE {prefix}{h} END AS {h}"
                     for h in HOUR_COLUMNS)


def period_case(term) -> str:
    """``CASE per.period ... END`` giving the sum over each period's hours of ``term(h)``
    (a missing term counting 0)."""
    whens = []
    for name, hours in LINK_PERIODS:
        total = " + ".join(f"coalesce({term(f'h{h:02d}')}, 0)" for h in hours)
        whens.append(f"WHEN '{name}' THEN ({total})")
    return "CASE per.period " + " ".join(whens) + " END"


def period_hours_case() -> str:
    return "CASE per.period " + " ".join(
        f"WHEN '{n}' THEN {len(h)}" for n, h in LINK_PERIODS) + " END"


def ratio(volume: str, capacity: str) -> str:
    return (f"CASE WHEN {volume} IS NULL THEN 0 WHEN {capacity} = 0 THEN "
            f"(CASE WHEN {volume} > 0 THEN 'Infinity'::DOUBLE ELSE 0 END) "
            f"ELSE {volume} / {capacity} END")


def boundary_region(prefix: str = "") -> str:
    return f"CASE b.boundary WHEN 'regional_council' THEN {prefix}regional_council ELSE {prefix}sa2 END"
