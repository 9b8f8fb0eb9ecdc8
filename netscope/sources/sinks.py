"""Report writers: CSV, Parquet and GeoJSON.

Spark writes a folder of part files at each path. Reports are small after
aggregation; ``single_file=True`` coalesces such a table to one part file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """CSV with a header, columns in table order, missing values left empty."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", True).option("emptyValue", "").csv(path)


def write_parquet(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).parquet(path)


def keys_as_text(df: DataFrame, keys: Sequence[str], missing: str = "nan") -> DataFrame:
    """Cast key columns to text, writing ``missing`` for null keys."""
    return df.select(*[
        F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(missing)).alias(c) if c in keys
        else F.col(f"`{c}`") for c in df.columns
    ])


def geojson_features(df: DataFrame, geometry: str = "geometry",
                     properties: Sequence[str] = ("region",)) -> DataFrame:
    """One GeoJSON MultiPolygon Feature (as JSON text in ``value``) per row."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[F.col(p) for p in properties]).alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), F.col(geometry).alias("coordinates")).alias("geometry"),
    )
    return df.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def write_geojson(df: DataFrame, path: str, properties: Sequence[str] = ("region",),
                  mode: str = "overwrite") -> None:
    """Newline-delimited GeoJSON: each line is a Feature with the given properties."""
    geojson_features(df, properties=properties).write.mode(mode).text(path)
