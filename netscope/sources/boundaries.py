"""Boundary layer readers.

A layer is a table of regions with a code, a name and a multipolygon geometry in
projected metres (polygons, rings, vertices, x/y). Layers are read from Parquet
tables or from newline-delimited GeoJSON features (Polygon or MultiPolygon).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.sources.tables import stored_schema, table_path

# Table name and (code, name) fields of each boundary layer.
LAYER_FIELDS = {
    "sa2": ("sa2_layer", "SA22018_V1", "SA22018__1"),
    "regional_council": ("council_layer", "REGC2018_V1", "REGC2018_1"),
}

MULTIPOLYGON = "array<array<array<array<double>>>>"
POLYGON = "array<array<array<double>>>"


def read_layer(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    """A boundary layer as (layer, code_text, region, geometry); fails on a missing field."""
    table, code, name = LAYER_FIELDS[layer]
    path = table_path(data_dir, table)
    raw = spark.read.schema(stored_schema(spark, path)).parquet(path)
    for field in (code, name, "geometry"):
        if field not in raw.columns:
            raise ValueError(f"{table}: missing column {field}")
    return raw.select(
        F.lit(layer).alias("layer"),
        F.col(code).cast("string").alias("code_text"),
        F.col(name).cast("string").alias("region"),
        F.col("geometry").cast(MULTIPOLYGON).alias("geometry"),
    )


def read_geojson_features(spark: SparkSession, path: str, layer: str, code_field: str,
                          name_field: str) -> DataFrame:
    """Newline-delimited GeoJSON features as a layer; Polygons are wrapped as MultiPolygons."""
    lines = spark.read.text(path).filter(F.length(F.trim("value")) > 0)
    kind = F.get_json_object("value", "$.geometry.type")
    coords = F.get_json_object("value", "$.geometry.coordinates")
    geometry = (F.when(kind == "MultiPolygon", F.from_json(coords, MULTIPOLYGON))
                .when(kind == "Polygon", F.array(F.from_json(coords, POLYGON))))
    return lines.select(
        F.lit(layer).alias("layer"),
        F.get_json_object("value", f"$.properties.{code_field}").alias("code_text"),
        F.get_json_object("value", f"$.properties.{name_field}").alias("region"),
        geometry.alias("geometry"),
    )


def convert_layers(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write ``<folder>/<layer>.geojson`` as the boundary tables of ``out_dir``.

    The files hold one feature a line, in projected metres, with the code and name of a region as
    properties named like the fields of the tables.
    """
    for layer, (table, code, name) in LAYER_FIELDS.items():
        rows = read_geojson_features(spark, f"{folder.rstrip('/')}/{layer}.geojson", layer, code, name)
        rows.select(F.col("code_text").alias(code), F.col("region").alias(name), "geometry").write.mode("overwrite").parquet(
            table_path(out_dir, table))
