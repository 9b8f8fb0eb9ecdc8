"""Inverse Transverse Mercator: false origin, round trip with an independent forward
projection, and agreement with Snyder's series."""

import math

import numpy as np
import pytest

from netscope.config import Projection
from netscope.functions.projection import to_lon_lat

P = Projection()


def forward(lon_deg, lat_deg, p=P):
    """Forward Transverse Mercator (Krüger series with the exact conformal latitude)."""
    f = 1 / p.inverse_flattening
    n = f / (2 - f)
    e = math.sqrt(f * (2 - f))
    a_ = p.semi_major / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    alpha = [n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16, 13 * n**2 / 48 - 3 * n**3 / 5, 61 * n**3 / 240]
    phi, lam = np.radians(lat_deg), np.radians(lon_deg - p.central_meridian)
    t = np.sinh(np.arctanh(np.sin(phi)) - e * np.arctanh(e * np.sin(phi)))
    xi = np.arctan2(t, np.cos(lam))
    eta = np.arctanh(np.sin(lam) / np.sqrt(1 + t * t))
    x = eta + sum(a * np.cos(2 * j * xi) * np.sinh(2 * j * eta) for j, a in enumerate(alpha, 1))
    y = xi + sum(a * np.sin(2 * j * xi) * np.cosh(2 * j * eta) for j, a in enumerate(alpha, 1))
    return p.false_easting + p.scale * a_ * x, p.false_northing + p.scale * a_ * y


def snyder_inverse(x, y, p=P):
    """Snyder (1987) inverse series, an independent check."""
    a = p.semi_major
    f = 1 / p.inverse_flattening
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    m = (y - p.false_northing) / p.scale
    mu = m / (a * (1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256))
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    phi1 = (mu + (3 * e1 / 2 - 27 * e1**3 / 32) * np.sin(2 * mu)
            + (21 * e1**2 / 16 - 55 * e1**4 / 32) * np.sin(4 * mu)
            + (151 * e1**3 / 96) * np.sin(6 * mu) + (1097 * e1**4 / 512) * np.sin(8 * mu))
    c1 = ep2 * np.cos(phi1) ** 2
    t1 = np.tan(phi1) ** 2
    n1 = a / np.sqrt(1 - e2 * np.sin(phi1) ** 2)
    r1 = a * (1 - e2) / (1 - e2 * np.sin(phi1) ** 2) ** 1.5
    d = (x - p.false_easting) / (n1 * p.scale)
    lat = phi1 - (n1 * np.tan(phi1) / r1) * (
        d**2 / 2 - (5 + 3 * t1 + 10 * c1 - 4 * c1**2 - 9 * ep2) * d**4 / 24
        + (61 + 90 * t1 + 298 * c1 + 45 * t1**2 - 252 * ep2 - 3 * c1**2) * d**6 / 720)
    lon = (d - (1 + 2 * t1 + c1) * d**3 / 6
           + (5 - 2 * c1 + 28 * t1 - 3 * c1**2 + 8 * ep2 + 24 * t1**2) * d**5 / 120) / np.cos(phi1)
    return p.central_meridian + np.degrees(lon), np.degrees(lat)


def _inverse(spark, xs, ys):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(xs, ys)], "x double, y double")
    lon, lat = to_lon_lat("x", "y")
    rows = df.select(lon.alias("lon"), lat.alias("lat")).collect()
    return np.array([r["lon"] for r in rows]), np.array([r["lat"] for r in rows])


def test_false_origin_maps_to_central_meridian_on_equator(spark):
    lon, lat = _inverse(spark, [P.false_easting], [P.false_northing])
    assert lon[0] == pytest.approx(173.0, abs=1e-12) and lat[0] == pytest.approx(0.0, abs=1e-12)


def test_round_trip_across_new_zealand(spark):
    rng = np.random.default_rng(3)
    lons = rng.uniform(166.0, 179.0, 200)
    lats = rng.uniform(-47.5, -34.0, 200)
    xs, ys = forward(lons, lats)
    lon, lat = _inverse(spark, xs, ys)
    assert np.max(np.abs(lon - lons)) < 1e-8
    assert np.max(np.abs(lat - lats)) < 1e-8
    # Snyder's series loses accuracy away from the central meridian (about 0.15 m, or
    # 1.5e-6 degrees, at 6 degrees off), so it only confirms the result coarsely.
    slon, slat = snyder_inverse(xs, ys)
    assert np.max(np.abs(lon - slon)) < 5e-6
    assert np.max(np.abs(lat - slat)) < 5e-6
