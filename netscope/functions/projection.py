"""Inverse Transverse Mercator as Spark column arithmetic.

Uses Krüger's series in the third flattening ``n`` (Karney, "Transverse Mercator
with an accuracy of a few nanometers", J. Geodesy 85, 2011), which is accurate to
well under a millimetre across a projection zone. No datum shift is applied.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from netscope.config import Projection


def _series(n: float) -> tuple[float, list[float], list[float], list[float]]:
    n2, n3, n4, n5, n6 = n**2, n**3, n**4, n**5, n**6
    rectifying = (1 + n2 / 4 + n4 / 64 + n6 / 256) / (1 + n)
    # Coefficients of the forward (alpha) and inverse (beta) Krüger series.
    alpha = [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880,
        49561 * n4 / 161280 - 179 * n5 / 168,
        34729 * n5 / 80640,
    ]
    beta = [
        n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360 - 81 * n5 / 512,
        n2 / 48 + n3 / 15 - 437 * n4 / 1440 + 46 * n5 / 105,
        17 * n3 / 480 - 37 * n4 / 840 - 209 * n5 / 4480,
        4397 * n4 / 161280 - 11 * n5 / 504,
        4583 * n5 / 161280,
    ]
    # Conformal latitude back to geodetic latitude.
    delta = [
        2 * n - 2 * n2 / 3 - 2 * n3 + 116 * n4 / 45 + 26 * n5 / 45,
        7 * n2 / 3 - 8 * n3 / 5 - 227 * n4 / 45 + 2704 * n5 / 315,
        56 * n3 / 15 - 136 * n4 / 35 - 1262 * n5 / 105,
        4279 * n4 / 630 - 332 * n5 / 35,
        4174 * n5 / 315,
    ]
    return rectifying, alpha, beta, delta


def _origin_xi(p: Projection, n: float, alpha: list[float]) -> float:
    """Normalised northing of the latitude of origin on the central meridian."""
    phi = math.radians(p.latitude_of_origin)
    e = 2 * math.sqrt(n) / (1 + n)
    t = math.sinh(math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi)))
    xi_p = math.atan(t)
    return xi_p + sum(a * math.sin(2 * (j + 1) * xi_p) for j, a in enumerate(alpha))


def lon_lat_sql(x: str, y: str, p: Projection = Projection()) -> tuple[str, str]:
    """SQL text of longitude and latitude in degrees for easting ``x`` and northing ``y``."""
    f = 1.0 / p.inverse_flattening
    n = f / (2 - f)
    rectifying, alpha, beta, delta = _series(n)
    scale = p.scale * p.semi_major * rectifying
    xi0 = f"(({y}) - {p.false_northing!r}D) / {scale!r}D + {_origin_xi(p, n, alpha)!r}D"
    eta0 = f"(({x}) - {p.false_easting!r}D) / {scale!r}D"
    xi = f"({xi0})" + "".join(
        f" - {b!r}D * sin({2 * j} * ({xi0})) * cosh({2 * j} * ({eta0}))"
        for j, b in enumerate(beta, start=1))
    eta = f"({eta0})" + "".join(
        f" - {b!r}D * cos({2 * j} * ({xi0})) * sinh({2 * j} * ({eta0}))"
        for j, b in enumerate(beta, start=1))
    chi = f"asin(sin({xi}) / cosh({eta}))"
    lat = f"({chi})" + "".join(f" + {d!r}D * sin({2 * j} * {chi})" for j, d in enumerate(delta, start=1))
    lon = f"{math.radians(p.central_meridian)!r}D + atan2(sinh({eta}), cos({xi}))"
    return f"degrees({lon})", f"degrees({lat})"


def to_lon_lat(x: str, y: str, p: Projection = Projection()) -> tuple[Column, Column]:
    """Longitude and latitude columns (degrees) for the SQL expressions ``x`` (easting) and
    ``y`` (northing) in metres, such as column names or ``xy[0]``."""
    lon, lat = lon_lat_sql(x, y, p)
    return F.expr(lon), F.expr(lat)


def geometry_to_lon_lat(geometry: str, p: Projection = Projection()) -> Column:
    """Every vertex of the multipolygon column ``geometry`` (polygons, rings, vertices, x/y)
    in longitude and latitude.

    Polygon, ring and vertex order are kept; the conversion runs inside nested
    ``transform`` lambdas, so no rows are exploded or regrouped.
    """
    lon, lat = lon_lat_sql("v[0]", "v[1]", p)
    return F.expr(f"transform(`{geometry}`, pg -> transform(pg, rg -> "
                  f"transform(rg, v -> array({lon}, {lat}))))")
