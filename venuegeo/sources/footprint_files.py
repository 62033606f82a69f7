"""Building footprints from whole GeoJSON feature collections, one file per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegeo.functions import geometry as geo
from venuegeo.session import cut_lineage
from venuegeo.sources.readers import Loaded

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_COLLECTION = "array<struct<crs:struct<properties:struct<name:string>>,features:array<string>>>"
_FEATURE = "properties struct<capture_dates_range:string>, geometry struct<type:string,coordinates:string>"


def _position(numbers: Column, degrees: Column) -> Column:
    x, y = F.get(numbers, F.lit(0)), F.get(numbers, F.lit(1))
    return F.struct(F.when(degrees, geo.mercator_x(x)).otherwise(x).alias("x"), F.when(degrees, geo.mercator_y(y)).otherwise(y).alias("y"))


def footprint_layer(files: DataFrame) -> Loaded:
    """Polygons of all usable files ``(file_id, body)`` as Mercator multipolygons; other files and features are quarantined.

    A file is split into the texts of its features first.  These are then dealt out and parsed one by one, so a file with a large part of
    all features does not keep one task busy.  Coordinates are degrees unless the file's ``crs`` says Web Mercator; heights are dropped."""
    # Within brackets, anything before or after the object makes another list or none.
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), _COLLECTION, _STRICT)
    split = files.select("file_id", listed.alias("l")).select("file_id", F.when(F.size("l") == 1, F.get("l", F.lit(0))).alias("f"))
    split = split.select("file_id", F.coalesce(~F.col("f.crs.properties.name").endswith("EPSG::3857"), F.lit(True)).alias("degrees"),
                         F.col("f.features").isNotNull().alias("usable"), F.posexplode_outer("f.features").alias("at", "text"))
    split = cut_lineage(split.repartition("file_id", "at"))
    parsed = split.select("file_id", "degrees", "usable", (F.col("at") + 1).cast("long").alias("feature_no"),
                          F.from_json("text", _FEATURE).alias("f"))
    kind, coordinates = F.col("f.geometry.type"), F.col("f.geometry.coordinates")
    parts = F.when(kind == "Polygon", F.array(F.from_json(coordinates, "array<array<array<double>>>"))).when(
        kind == "MultiPolygon", F.from_json(coordinates, "array<array<array<array<double>>>>"))
    read = parsed.select("file_id", "feature_no", "degrees", "usable", F.col("f.properties.capture_dates_range").alias("capture_dates_range"),
                         parts.alias("parts"))
    geom = F.transform("parts", lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: _position(p, F.col("degrees")))))
    rows = read.where("parts is not null").select("file_id", "feature_no", "capture_dates_range", geom.alias("geom"))
    reason = F.when(~F.col("usable"), "not one JSON object with features").otherwise("no polygon")
    rejected = read.where("parts is null and (not usable or feature_no is not null)")
    return Loaded(rows, rejected.select("file_id", "feature_no", reason.alias("reason")))
