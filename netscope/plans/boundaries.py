"""Boundary layers: loading, the SA2 code lookup, reprojection and GeoJSON export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.config import DEFAULT, ReportConfig
from netscope.functions.projection import geometry_to_lon_lat, to_lon_lat
from netscope.sources.boundaries import read_layer
from netscope.session import checkpoint_root
from netscope.sources.sinks import write_geojson

LAYERS = ("regional_council", "sa2")


def scan_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both boundary layers as (layer, integer code, region name, multipolygon in metres)."""
    parts = [read_layer(spark, data_dir, layer) for layer in ("sa2", "regional_council")]
    out = parts[0].unionByName(parts[1])
    return out.select("layer", F.col("code_text").cast("double").cast("bigint").alias("code"),
                      "region", "geometry")


def sa2_lookup_frame(layer: DataFrame) -> DataFrame:
    """One name per SA2 code: the greatest name (code-point order) among a code's rows."""
    return (layer.select(F.col("code_text").cast("double").cast("bigint").alias("code"), "region")
            .groupBy("code").agg(F.max("region").alias("region")))


def sa2_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """SA2 code to name, resolving codes listed more than once in the layer."""
    return sa2_lookup_frame(read_layer(spark, data_dir, "sa2"))


def reproject_boundaries(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Every vertex of both layers in longitude and latitude, one row per vertex.

    Positions of polygon, ring and vertex count from 0 in stored order.
    """
    parts = [read_layer(spark, data_dir, layer) for layer in ("sa2", "regional_council")]
    layers = parts[0].unionByName(parts[1])
    polygons = layers.select("layer", F.col("code_text").alias("code"), "region",
                             F.posexplode("geometry").alias("polygon", "rings"))
    rings = polygons.select("layer", "code", "region", "polygon",
                            F.posexplode("rings").alias("ring", "vertices"))
    vertices = rings.select("layer", "code", "region", "polygon", "ring",
                            F.posexplode("vertices").alias("vertex", "xy"))
    lon, lat = to_lon_lat("xy[0]", "xy[1]", cfg.projection)
    return vertices.select("layer", "code", "region", F.col("polygon").cast("int"),
                           F.col("ring").cast("int"), F.col("vertex").cast("int"),
                           lon.alias("lon"), lat.alias("lat"))


def boundaries_lon_lat(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Both layers as (layer, region, multipolygon in longitude and latitude), order kept."""
    parts = [read_layer(spark, data_dir, layer) for layer in LAYERS]
    layers = parts[0].unionByName(parts[1])
    return layers.select("layer", "region",
                         geometry_to_lon_lat("geometry", cfg.projection).alias("geometry"))


def boundary_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Council and SA2 boundaries in longitude and latitude, for maps of the report.

    Writes ``regional_council.geojson`` and ``sa2.geojson`` into ``out_dir``: one
    MultiPolygon feature per row with the single property ``region``. Without
    ``out_dir`` the folder is the session's ``netscope.export.dir`` or, failing that,
    a new folder under the session's shared checkpoint folder. Returns the
    reprojected rows.
    """
    out = boundaries_lon_lat(spark, data_dir, cfg)
    target = out_dir or spark.conf.get("netscope.export.dir", None)
    if not target:
        target = f"{checkpoint_root(spark)}/boundary_export/{uuid.uuid4().hex}"
    for layer in LAYERS:
        write_geojson(out.filter(F.col("layer") == layer), f"{target.rstrip('/')}/{layer}.geojson")
    return out


# DuckDB statements stating what the reports above return.

SCAN_BOUNDARIES_SQL = """
SELECT 'sa2' AS layer, CAST(CAST(SA22018_V1 AS DOUBLE) AS BIGINT) AS code, SA22018__1 AS region, geometry FROM sa2_layer
UNION ALL
SELECT 'regional_council', CAST(CAST(REGC2018_V1 AS DOUBLE) AS BIGINT), REGC2018_1, geometry FROM council_layer"""

SA2_LOOKUP_SQL = """
SELECT CAST(CAST(SA22018_V1 AS DOUBLE) AS BIGINT) AS code, max(SA22018__1) AS region FROM sa2_layer GROUP BY ALL"""
