"""Loaders for the raw layers.

Each loader reads one stored table, validates it and reprojects coordinates
to Mercator (EPSG:3857), where all distances and areas are measured.
Loaders that can reject rows return a :class:`Loaded` pair: the usable rows
and a quarantine of ``(key, reason)`` rows, so that nothing is dropped
silently.  Only columns the caller selects reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegeo.functions import geometry as geo
from venuegeo.functions.text import parse_decimal
from venuegeo.session import cut_lineage, ship_package


@dataclass
class Loaded:
    """Usable rows plus the quarantine of rejected rows with a reason."""

    rows: DataFrame
    quarantine: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of the data folder (``<data_dir>/<name>.parquet``).

    Also makes sure the executors can import this package, since most jobs
    reading tables go on to run pandas UDFs."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether an optional table is present in the data folder."""
    return _path_exists(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def write_completed(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end; a stopped write leaves no mark."""
    return _path_exists(spark, f"{path}/_SUCCESS")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


# --------------------------------------------------------------------------
# Point layers
# --------------------------------------------------------------------------

def venue_layer(bars: DataFrame) -> DataFrame:
    """Mapped bars with their point in Mercator as ``x``, ``y``.

    Attributes pass through untouched: no trimming, case change or Unicode
    normalisation, and repeated exports stay separate rows."""
    return bars.select(
        "ogc_fid", "osm_id", "name", "address",
        geo.mercator_x(F.col("geom.x")).alias("x"),
        geo.mercator_y(F.col("geom.y")).alias("y"),
    )


def certificate_layer(certs: DataFrame, *extra: str) -> DataFrame:
    """Certificates with the Mercator point of ``(lon, lat)``; both NULL when
    either coordinate is missing."""
    has_point = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return certs.select(
        "cert_id", *extra,
        F.when(has_point, geo.mercator_x("lon")).alias("x"),
        F.when(has_point, geo.mercator_y("lat")).alias("y"),
    )


# --------------------------------------------------------------------------
# Building footprints
# --------------------------------------------------------------------------

def building_layer(buildings: DataFrame) -> Loaded:
    """Validate footprints and promote them all to multipolygons.

    A footprint is valid when every ring has at least four vertices and is
    closed (first vertex equals last).  Self-intersection is not checked.
    The ``geom`` column keeps degrees; see :func:`mercator_buildings`."""
    def ring_ok(ring):
        return (F.size(ring) >= 4) & (F.get(ring, 0) == F.get(ring, F.size(ring) - 1))

    rings = F.flatten(F.col("geom"))
    short = F.exists(rings, lambda r: F.size(r) < 4)
    open_ring = F.exists(rings, lambda r: ~ring_ok(r))
    reason = (F.when(F.size("geom") == 0, F.lit("no parts"))
              .when(F.exists(F.col("geom"), lambda p: F.size(p) == 0), F.lit("part without rings"))
              .when(short, F.lit("ring with fewer than 4 vertices"))
              .when(open_ring, F.lit("ring not closed")))
    checked = buildings.select("building_id", "geom", reason.alias("reason"))
    valid = checked.where(F.col("reason").isNull()).select(
        "building_id",
        F.lit("MultiPolygon").alias("geom_type"),
        F.size("geom").alias("n_parts"),
        F.aggregate(F.col("geom"), F.lit(0), lambda acc, p: acc + F.size(p) - 1).alias("n_holes"),
        F.aggregate(F.col("geom"), F.lit(0), lambda acc, p: acc + F.aggregate(
            p, F.lit(0), lambda a2, r: a2 + F.size(r))).alias("n_vertices"),
        "geom",
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select("building_id", "reason")
    return Loaded(valid, quarantine)


def mercator_buildings(buildings: DataFrame) -> DataFrame:
    """``building_id`` and the footprint reprojected vertex by vertex."""
    return buildings.select("building_id", geo.multipolygon_to_mercator("geom").alias("geom"))


# --------------------------------------------------------------------------
# Licence feed (one GeoJSON Feature per text line)
# --------------------------------------------------------------------------

_FEATURE_SCHEMA = (
    "type:string, "
    "properties:struct<LICENSE_NO:string,TRADE_NAME:string,APPLICANT:string,CLASS:string,STATUS:string>, "
    "geometry:struct<type:string,coordinates:string>"
)


def spread(rows: DataFrame) -> DataFrame:
    """The same rows, stored in many files: for tables of few bytes, which Spark reads in one task, whose rows take long to parse.

    They are stored since Spark would otherwise parse them before it deals them out, in order to filter them."""
    return cut_lineage(rows.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism))


def licence_layer(features: DataFrame) -> Loaded:
    """Parse licence lines into typed rows with a ``points`` multipoint.

    A line is usable when it is one valid JSON object whose geometry is a Point of
    exactly two numbers or a MultiPoint of such pairs.  Other lines go to
    the quarantine with their ``line_no`` and a reason.  Identical lines
    stay separate rows."""
    # Within brackets, anything before or after the object makes another list or none.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), "feature", F.lit("]")), f"array<struct<{_FEATURE_SCHEMA}>>", strict)
    parsed = features.select("line_no", listed.alias("l"), F.try_parse_json("feature").alias("v")).select(
        "line_no", F.when((F.size("l") == 1) & F.col("v").isNotNull(), F.get("l", F.lit(0))).alias("f"),
        F.schema_of_variant(F.try_variant_get("v", "$.geometry.coordinates", "variant")).alias("kind"))
    gtype = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    def pair_ok(a):
        return (F.size(a) == 2) & F.forall(a, lambda v: v.isNotNull())

    def to_pt(a):
        return F.struct(F.get(a, 0).alias("x"), F.get(a, 1).alias("y"))

    as_point = F.from_json(coords, "array<double>")
    as_multi = F.from_json(coords, "array<array<double>>")
    point_ok = (gtype == "Point") & F.coalesce(pair_ok(as_point), F.lit(False))
    multi_ok = (gtype == "MultiPoint") & F.coalesce(
        (F.size(as_multi) > 0) & F.forall(as_multi, lambda a: a.isNotNull() & pair_ok(a)), F.lit(False))
    texts = F.coalesce(F.col("kind").rlike("STRING|BOOLEAN|OBJECT"), F.lit(False))
    reason = (F.when(F.col("f").isNull(), F.lit("malformed json"))
              .when(F.col("f.geometry").isNull() | gtype.isNull(), F.lit("null geometry"))
              .when(~gtype.isin("Point", "MultiPoint"), F.lit("unsupported geometry type"))
              .when(texts | ~(point_ok | multi_ok), F.lit("bad coordinates")))
    staged = parsed.select("line_no", "f", reason.alias("reason"), gtype.alias("gtype"), coords.alias("c"))
    rows = staged.where(F.col("reason").isNull()).select(
        "line_no",
        F.col("f.properties.LICENSE_NO").alias("license_no"),
        F.col("f.properties.TRADE_NAME").alias("trade_name"),
        F.col("f.properties.APPLICANT").alias("applicant"),
        F.col("f.properties.CLASS").alias("license_class"),
        F.col("f.properties.STATUS").alias("status"),
        F.when(F.col("gtype") == "Point", F.array(to_pt(F.from_json("c", "array<double>"))))
         .otherwise(F.transform(F.from_json("c", "array<array<double>>"), to_pt)).alias("points"),
    )
    quarantine = staged.where(F.col("reason").isNotNull()).select("line_no", "reason")
    return Loaded(rows, quarantine)


# --------------------------------------------------------------------------
# Coordinate requests and nearest-bar request locations
# --------------------------------------------------------------------------

def coordinate_requests(requests: DataFrame) -> Loaded:
    """Rows whose text ``lat``/``lon`` are decimal numbers in range.

    Values are trimmed of surrounding white space; exponents are allowed.
    Extra columns are dropped; repeated coordinates stay separate rows."""
    lat = parse_decimal("lat")
    lon = parse_decimal("lon")
    staged = requests.select("id", lat.alias("lat_v"), lon.alias("lon_v"),
                             F.col("lat").alias("lat_t"), F.col("lon").alias("lon_t"))
    reason = (F.when(F.col("lat_t").isNull() | F.col("lon_t").isNull(), F.lit("missing coordinate"))
              .when(F.col("lat_v").isNull() | F.col("lon_v").isNull(), F.lit("not a number"))
              .when((F.col("lat_v") < -90) | (F.col("lat_v") > 90), F.lit("latitude out of range"))
              .when((F.col("lon_v") < -180) | (F.col("lon_v") > 180), F.lit("longitude out of range")))
    staged = staged.withColumn("reason", reason)
    rows = staged.where(F.col("reason").isNull()).select(
        "id", F.col("lat_v").alias("lat"), F.col("lon_v").alias("lon"))
    quarantine = staged.where(F.col("reason").isNotNull()).select("id", "reason")
    return Loaded(rows, quarantine)


def request_locations(requests: DataFrame) -> Loaded:
    """Validate raw ``lon,lat`` request parameters into two numbers.

    Valid text has exactly one comma and a plain decimal on each side
    (trimmed), in range.  No part of invalid text is used.  A request
    delivered twice (same ``request_id``) is kept once."""
    loc = F.col("location")
    parts = F.split(loc, ",", -1)
    lon = parse_decimal(F.get(parts, 0), allow_exponent=False)
    lat = parse_decimal(F.get(parts, 1), allow_exponent=False)
    n_commas = F.length(loc) - F.length(F.regexp_replace(loc, ",", ""))
    staged = requests.select("request_id", "requested_at", "received_at", loc.alias("location"),
                             n_commas.alias("n_commas"))
    staged = staged.withColumn("lon", F.when(F.col("n_commas") == 1, lon)) \
                   .withColumn("lat", F.when(F.col("n_commas") == 1, lat))
    reason = (F.when(loc.isNull(), F.lit("missing location"))
              .when(F.col("n_commas") != 1, F.lit("not exactly one comma"))
              .when(F.col("lon").isNull() | F.col("lat").isNull(), F.lit("not a number"))
              .when((F.col("lon") < -180) | (F.col("lon") > 180), F.lit("longitude out of range"))
              .when((F.col("lat") < -90) | (F.col("lat") > 90), F.lit("latitude out of range")))
    staged = staged.withColumn("reason", reason)
    rows = staged.where(F.col("reason").isNull()).select(
        "request_id", "lon", "lat", "requested_at", "received_at")
    quarantine = staged.where(F.col("reason").isNotNull()).select("request_id", "reason")
    return Loaded(rows, quarantine)
