"""Look up a report function by its name across the report modules."""

from netscope.plans import access, boundaries, demand, geography, network, population, quality, report, road, transit, trips
from netscope.streaming import live

MODULES = (road, transit, trips, population, quality, boundaries, network, report, live, demand, geography, access)


def report_function(name: str):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f):
            return f
    raise KeyError(name)
