"""Report settings: periods, modes, boundary levels, thresholds and lookup values.

Everything a report needs to know about the transport model's conventions lives in
one immutable :class:`ReportConfig`; reports take it as an argument so a team can
run the same jobs with other periods, modes or thresholds without editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

HOURS = tuple(range(24))


def hour_column(hour: int) -> str:
    """Name of the hourly column for ``hour`` in the link matrices (``h00`` .. ``h23``)."""
    return f"h{hour:02d}"


HOUR_COLUMNS = tuple(hour_column(h) for h in HOURS)

# Hours of the day that make up each link period. Hour 18 is part of PM here,
# while trips departing at 18:00 count as OP (see TRIP_PERIODS).
LINK_PERIODS: tuple[tuple[str, tuple[int, ...]], ...] = (
    ("AM", (7, 8)),
    ("IP", (9, 10, 11, 12, 13, 14)),
    ("PM", (15, 16, 17, 18)),
    ("OP", (0, 1, 2, 3, 4, 5, 6, 19, 20, 21, 22, 23)),
    ("Daily", HOURS),
)

# Departure-time bands for trips as [start, end) in hours. Departures at or after
# 24:00 fall in no band.
TRIP_PERIODS: tuple[tuple[str, tuple[tuple[float, float], ...]], ...] = (
    ("AM", ((7, 9),)),
    ("IP", ((9, 15),)),
    ("PM", ((15, 18),)),
    ("OP", ((0, 7), (18, 24))),
)

# Raw trip modes and the mode group each one reports under; anything else maps to null.
MODE_GROUPS: dict[str, str] = {
    "car": "pv",
    "car_passenger": "pv",
    "bus": "pt",
    "rail": "pt",
    "ferry": "pt",
    "lightrail": "pt",
    "train": "pt",
    "walk": "active",
    "bike": "active",
    "freight": "freight",
}

# Regional council codes of the synthetic population and their names (no code 11).
COUNCIL_NAMES: dict[int, str] = {
    1: "Northland Region",
    2: "Auckland Region",
    3: "Waikato Region",
    4: "Bay of Plenty Region",
    5: "Gisborne Region",
    6: "Hawke's Bay Region",
    7: "Taranaki Region",
    8: "Manawatu-Whanganui Region",
    9: "Wellington Region",
    10: "Marlborough Region",
    12: "West Coast Region",
    13: "Canterbury Region",
    14: "Otago Region",
    15: "Southland Region",
}

# Person text that marks a freight agent (case-sensitive substring).
FREIGHT_AGENT_MARK = "hgv"


@dataclass(frozen=True)
class Projection:
    """Transverse Mercator parameters of the boundary layers (metres in, degrees out).

    The defaults are New Zealand Transverse Mercator on the GRS80 ellipsoid.
    """

    semi_major: float = 6378137.0
    inverse_flattening: float = 298.257222101
    central_meridian: float = 173.0
    latitude_of_origin: float = 0.0
    scale: float = 0.9996
    false_easting: float = 1600000.0
    false_northing: float = 10000000.0


@dataclass(frozen=True)
class ReportConfig:
    """Conventions of the scenario report; the defaults follow the transport model."""

    road_modes: tuple[str, ...] = ("pv",)
    transit_modes: tuple[str, ...] = ("bus", "rail")
    boundaries: tuple[str, ...] = ("regional_council", "sa2")
    link_periods: tuple[tuple[str, tuple[int, ...]], ...] = LINK_PERIODS
    trip_periods: tuple[tuple[str, tuple[tuple[float, float], ...]], ...] = TRIP_PERIODS
    thresholds: tuple[float, ...] = (0.8, 1.0)
    trip_modes: tuple[str, ...] = ("pv", "pt", "active")
    trip_activities: tuple[str, ...] = ("work", "education")
    trip_ends: tuple[str, ...] = ("start", "end")
    mode_groups: dict[str, str] = field(default_factory=lambda: dict(MODE_GROUPS))
    council_names: dict[int, str] = field(default_factory=lambda: dict(COUNCIL_NAMES))
    base_scenario: str = "base-ref"
    projection: Projection = Projection()

    @property
    def period_names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.link_periods)

    @property
    def trip_period_names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.trip_periods)


DEFAULT = ReportConfig()
