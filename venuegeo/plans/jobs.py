"""Named jobs over a folder of raw tables.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the raw
tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that store a
layer, a CSV or a quarantine write it under the session's checkpoint folder
(``spark.checkpoint.dir``) unless an output folder is passed, and return
what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuegeo.config import CapacityParams, LOAD_SENTINELS, USE_EXCLUDE_TERMS, USE_INCLUDE_TERMS
from venuegeo.functions import geometry as geo
from venuegeo.functions.text import clean_int, keyword_match
from venuegeo.operators import geocode, linkage, nearest, sizing, tessellation
from venuegeo.operators.spatial import point_in_polygon_join, polygon_distance_join
from venuegeo.plans.capacity import CapacityBuild, canonical_buildings, licence_names
from venuegeo.session import scratch_path
from venuegeo.sources import readers, sinks
from venuegeo.sources.footprint_files import footprint_layer
from venuegeo.sources.shapefiles import shapefile_layer
from venuegeo.sources.store import VersionedTable, state_folder

# Location used by the single-point nearest-bar jobs (degrees).
DEFAULT_LOCATION = (-79.4, 37.075)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


# --------------------------------------------------------------------------
# Loading and validating layers
# --------------------------------------------------------------------------

def bar_layer_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mapped bars in Mercator, stored as the venue layer."""
    bars = readers.venue_layer(readers.read_table(spark, data_dir, "bar_points"))
    return sinks.write_table(bars, _out(spark, out_dir, "venue_layer"))


def bar_shapefile_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mapped bars from all usable point shapefiles, stored as a Mercator layer; other sets quarantined."""
    loaded = shapefile_layer(readers.read_table(spark, data_dir, "shapefile_parts"))
    root = _out(spark, out_dir, "shapefile_layer")
    sinks.write_table(loaded.quarantine, f"{root}/quarantine")
    return sinks.write_table(loaded.rows, f"{root}/layer")


def footprint_collection_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Footprints from all usable feature collections, stored as a Mercator layer; other files and features quarantined."""
    loaded = footprint_layer(readers.read_table(spark, data_dir, "footprint_files"))
    root = _out(spark, out_dir, "footprint_layer")
    sinks.write_table(loaded.quarantine, f"{root}/quarantine")
    return sinks.write_table(loaded.rows, f"{root}/layer")


def bar_map_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a new map export changes in the stored bar layer, bar by bar."""
    return map_changes(readers.venue_layer(readers.read_table(spark, data_dir, "bar_points")), bar_shapefile_load(spark, data_dir))


def map_changes(stored: DataFrame, export: DataFrame) -> DataFrame:
    """``status`` of every ``osm_id`` in either layer, with what differs.

    Of several rows with one id, the greatest ``ogc_fid`` or the last record of the greatest export layer counts.  Outer spaces do not
    matter, and an empty text equals NULL."""
    def latest(rows: DataFrame, side: str, *order: str) -> DataFrame:
        texts = [F.nullif(F.trim(c), F.lit("")).alias(c) for c in ("name", "address")]
        best = F.max_by(F.struct(*texts, "x", "y"), F.struct(*order))
        return rows.where("osm_id is not null").groupBy("osm_id").agg(best.alias(side))

    both = latest(stored, "old", "ogc_fid").join(latest(export, "new", "layer", "record_no"), "osm_id", "full")
    found = F.col("old").isNotNull() & F.col("new").isNotNull()
    moved = F.floor(geo.point_distance("old.x", "old.y", "new.x", "new.y")).cast("long")
    changes = both.select("osm_id", "old", "new", *[(found & ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))).alias(f"{c}_changed")
                                                    for c in ("name", "address")], moved.alias("moved_by"))
    changed = F.col("name_changed") | F.col("address_changed") | F.coalesce(F.col("moved_by") >= 1, F.lit(False))
    status = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "missing").when(changed, "changed").otherwise("same")
    return changes.select("osm_id", status.alias("status"), "name_changed", "address_changed", "moved_by")


def certificate_layer_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Certificates with Mercator points, stored as the certificate layer."""
    certs = readers.certificate_layer(readers.read_table(spark, data_dir, "occupancy_certs"),
                                      "trading_as", "occupancy_load")
    return sinks.write_table(certs, _out(spark, out_dir, "certificate_layer"))


def building_layer_to_mercator(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every footprint reprojected vertex by vertex, stored as a layer."""
    merc = readers.mercator_buildings(readers.read_table(spark, data_dir, "building_shapes"))
    return sinks.write_table(merc, _out(spark, out_dir, "building_layer_mercator"))


def building_layer_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid footprints promoted to multipolygons; invalid ones quarantined."""
    loaded = readers.building_layer(readers.read_table(spark, data_dir, "building_shapes"))
    root = _out(spark, out_dir, "building_layer")
    sinks.write_table(loaded.quarantine, f"{root}/quarantine")
    layer = sinks.write_table(loaded.rows, f"{root}/layer")
    return layer.select("building_id", "geom_type", "n_parts", "n_holes", "n_vertices")


def licence_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed licence layer from raw GeoJSON lines; unusable lines quarantined."""
    loaded = readers.licence_layer(readers.read_table(spark, data_dir, "licence_features"))
    root = _out(spark, out_dir, "licence_layer")
    sinks.write_table(loaded.quarantine, f"{root}/quarantine")
    return sinks.write_table(loaded.rows, f"{root}/layer")


def licence_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature texts that occur on more than one line: first line and copies."""
    lines = readers.read_table(spark, data_dir, "licence_features")
    return lines.groupBy("feature").agg(F.min("line_no").alias("line_no"),
                                        F.count(F.lit(1)).alias("n_copies")) \
        .where(F.col("n_copies") > 1).select("line_no", "n_copies")


def coord_csv_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coordinate requests with usable lat and lon; others quarantined."""
    loaded = readers.coordinate_requests(readers.read_table(spark, data_dir, "coord_requests"))
    sinks.write_table(loaded.quarantine, f"{_out(spark, out_dir, 'coord_requests')}/quarantine")
    return loaded.rows


def query_location_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated request locations, one per request id; others quarantined."""
    loaded = readers.request_locations(readers.read_table(spark, data_dir, "query_points"))
    sinks.write_table(loaded.quarantine, f"{_out(spark, out_dir, 'request_locations')}/quarantine")
    return loaded.rows.dropDuplicates(["request_id"]).select("request_id", "lon", "lat", "requested_at")


# --------------------------------------------------------------------------
# Certificates
# --------------------------------------------------------------------------

def certificate_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of certificates equal in every column but ``cert_id``."""
    certs = readers.read_table(spark, data_dir, "occupancy_certs")
    others = [c for c in certs.columns if c != "cert_id"]
    return certs.groupBy(*others).agg(F.min("cert_id").alias("cert_id"),
                                      F.count(F.lit(1)).alias("n_copies")).select("cert_id", "n_copies")


def occupancy_load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official whole-number load of every certificate, or NULL."""
    certs = readers.read_table(spark, data_dir, "occupancy_certs")
    return certs.select("cert_id", clean_int("occupancy_load", LOAD_SENTINELS).alias("official_load"))


def certificate_use_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certificates whose stated use is alcohol-related (or not stated)."""
    certs = readers.read_table(spark, data_dir, "occupancy_certs")
    return certs.where(keyword_match("description_of_occupancy", USE_INCLUDE_TERMS, USE_EXCLUDE_TERMS)) \
        .select("cert_id")


def certificate_sites_by_trade_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct certificate locations of each trade name as a sorted multipoint.

    Points are made distinct per trade name first (a partial aggregation),
    so a crowded address contributes one point, not one per certificate."""
    certs = readers.read_table(spark, data_dir, "occupancy_certs")
    counts = certs.groupBy("trading_as").agg(F.count(F.lit(1)).alias("n_certs"))
    pts = certs.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()) \
        .select("trading_as", F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")).alias("p")) \
        .distinct()
    sites = pts.groupBy("trading_as").agg(F.sort_array(F.collect_list("p")).alias("sites"))
    joined = counts.join(sites, counts["trading_as"].eqNullSafe(sites["trading_as"]), "left") \
        .select(counts["trading_as"], "n_certs", "sites")
    empty = F.array().cast("array<struct<x:double,y:double>>")
    return joined.select("trading_as", "n_certs", F.coalesce("sites", empty).alias("sites"))


def certificate_voronoi_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voronoi cell area of every distinct certificate point."""
    certs = readers.certificate_layer(readers.read_table(spark, data_dir, "occupancy_certs"))
    cells = tessellation.extent_cells(tessellation.sites_of(certs))
    return cells.select(
        "site_x", "site_y", "n_certs", tessellation.cell_area("cell").alias("cell_area"))


# --------------------------------------------------------------------------
# Buildings
# --------------------------------------------------------------------------

def building_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per polygon part with its planar Mercator area."""
    merc = readers.mercator_buildings(readers.read_table(spark, data_dir, "building_shapes"))
    parts = merc.select("building_id", F.posexplode("geom").alias("part_index", "part"))
    return parts.select("building_id", F.col("part_index").cast("int").alias("part_index"),
                        F.size("part").alias("n_rings"), geo.part_area("part").alias("area"))


def building_area_sqft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole square feet of every footprint."""
    merc = readers.mercator_buildings(readers.read_table(spark, data_dir, "building_shapes"))
    return merc.select("building_id", sizing.area_sqft(geo.multipolygon_area("geom")).alias("sq_footage"))


def building_identical_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical id of every footprint stored more than once."""
    return canonical_buildings(readers.read_table(spark, data_dir, "building_shapes"))


def bar_in_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (bar, footprint) pair where the footprint contains the bar."""
    venues = readers.venue_layer(readers.read_table(spark, data_dir, "bar_points"))
    merc = readers.mercator_buildings(readers.read_table(spark, data_dir, "building_shapes"))
    return point_in_polygon_join(venues.select("ogc_fid", "x", "y"), merc).select("ogc_fid", "building_id")


def bar_building_near_pairs(spark: SparkSession, data_dir: str, radius: float = 50.0) -> DataFrame:
    """Every (bar, footprint) pair within ``radius`` with the distance."""
    venues = readers.venue_layer(readers.read_table(spark, data_dir, "bar_points"))
    merc = readers.mercator_buildings(readers.read_table(spark, data_dir, "building_shapes"))
    return polygon_distance_join(venues.select("ogc_fid", "x", "y"), merc, radius) \
        .select("ogc_fid", "building_id", "distance")


# --------------------------------------------------------------------------
# Premises
# --------------------------------------------------------------------------

def _build(spark: SparkSession, data_dir: str) -> CapacityBuild:
    return CapacityBuild.from_folder(spark, data_dir)


def premises_subdivision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area of each certificate's part of every building containing it."""
    return _build(spark, data_dir).cert_premises.select("cert_id", "building_id", "premises_area")


def certificates_outside_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certificates with a point that lies in no building."""
    b = _build(spark, data_dir)
    inside = b.site_buildings.select(F.col("site_x").alias("x"), F.col("site_y").alias("y")).distinct()
    certs = b.cert_points.where(F.col("x").isNotNull()).select("cert_id", "x", "y")
    return certs.join(inside, ["x", "y"], "left_anti").select("cert_id", "x", "y")


def premises_floor_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole square feet of each premises adjusted by the floors occupied."""
    cp = _build(spark, data_dir).cert_premises
    return cp.select("cert_id", "building_id",
                     sizing.floor_adjust(sizing.area_sqft("premises_area"), "floors_occupied")
                     .alias("sq_footage"))


def premises_capacity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped area, occupancy and reconciliation of every certificate's premises."""
    p = CapacityParams()
    cp = _build(spark, data_dir).cert_premises
    rows = cp.select("cert_id", "building_id", "trading_as",
                     sizing.floor_adjust(sizing.area_sqft("premises_area"), "floors_occupied").alias("sq_footage"),
                     clean_int("occupancy_load", p.load_sentinels).alias("official_load"))
    rows = rows.withColumn("sq_footage", sizing.cap_area("sq_footage", "trading_as", p.area_cap,
                                                         p.cap_exempt_names))
    rows = rows.withColumn("occupancy", sizing.occupancy_estimate(
        "sq_footage", "official_load", p.usable_share, p.sqft_per_person))
    rev, avg = sizing.reconcile("sq_footage", "official_load", "occupancy", p.sqft_per_person)
    return rows.select("cert_id", "building_id", "sq_footage", "occupancy",
                       rev.alias("reverse_calc"), avg.alias("average_calc"))


def premises_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certificates merged per trade name and premises with attribute maxima."""
    return _build(spark, data_dir).merged.select(
        "trading_as", "site_x", "site_y", "building_id", "issue_date", "floors_occupied",
        "occupancy_load", "description_of_occupancy", "address")


def premises_polygon_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every premises as a polygon in Mercator units, stored, with its area and perimeter."""
    polygons = _build(spark, data_dir).premises_polygons
    return sinks.write_table(polygons, _out(spark, out_dir, "premises_polygons"), part_by="building_id")


def premises_use_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged premises whose maximum description is alcohol-related."""
    return _build(spark, data_dir).merged_in_use.select("trading_as", "site_x", "site_y", "building_id")


# --------------------------------------------------------------------------
# Bars and licences
# --------------------------------------------------------------------------

def _venues_and_licences(spark: SparkSession, data_dir: str):
    venues = readers.venue_layer(readers.read_table(spark, data_dir, "bar_points"))
    return venues, licence_names(readers.read_table(spark, data_dir, "licence_features"))


def bar_licence_near_pairs(spark: SparkSession, data_dir: str, radius: float = 50.0) -> DataFrame:
    """Bar and licence pairs within ``radius``, by the nearest licence point."""
    venues, lic = _venues_and_licences(spark, data_dir)
    return linkage.near_licences(venues, lic, radius).select("ogc_fid", "line_no", "distance")


def bar_licence_trade_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near bar and licence pairs with a close trade name."""
    venues, lic = _venues_and_licences(spark, data_dir)
    return linkage.trade_name_pairs(venues, lic)


def bar_licence_applicant_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, licences at any distance with an applicant close to its name."""
    venues, lic = _venues_and_licences(spark, data_dir)
    return linkage.applicant_match_counts(venues, lic)


def bar_licence_flag(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     strict: bool = False) -> DataFrame:
    """Licence flag of every bar, stored on the venue layer."""
    venues, lic = _venues_and_licences(spark, data_dir)
    flag = linkage.licence_flag(venues, lic, strict=strict)
    stored = sinks.write_table(venues.join(flag, "ogc_fid"),
                               _out(spark, out_dir, "venue_layer_flagged"))
    return stored.select("ogc_fid", "liquor_license")


def licence_flag_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, which test of the default licence rule set its flag, with the
    number of licences behind each test, for auditing the permissive rule."""
    venues, lic = _venues_and_licences(spark, data_dir)
    return linkage.licence_flag_reasons(venues, lic)


def bar_licence_flag_strict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Licence flag needing a nearby licence for both name tests, ignoring case."""
    return bar_licence_flag(spark, data_dir, out_dir, strict=True)


def bar_address_patch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bar addresses after the optional override table, stored on the layer."""
    venues = readers.venue_layer(readers.read_table(spark, data_dir, "bar_points"))
    fixes = readers.read_table(spark, data_dir, "address_fixes") \
        if readers.table_exists(spark, data_dir, "address_fixes") else None
    stored = sinks.write_table(linkage.address_patch(venues, fixes),
                               _out(spark, out_dir, "venue_layer_patched"))
    return stored.select("ogc_fid", "address")


def bar_name_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative bar per exact name (NULL names form one group)."""
    bars = readers.read_table(spark, data_dir, "bar_points")
    return bars.groupBy("name").agg(F.min("ogc_fid").alias("ogc_fid"), F.count(F.lit(1)).alias("n_rows"))


def bar_place_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most specific place containing every bar, NULL when none does."""
    bars = readers.read_table(spark, data_dir, "bar_points") \
        .select("ogc_fid", F.col("geom.x").alias("lon"), F.col("geom.y").alias("lat"))
    bounds = readers.read_table(spark, data_dir, "place_bounds")
    labels = geocode.label_points(bars, bounds, keys=("ogc_fid",))
    return bars.select("ogc_fid").join(labels.select("ogc_fid", "place", "level"), "ogc_fid", "left")


# --------------------------------------------------------------------------
# Matching, sizing and publishing
# --------------------------------------------------------------------------

CANDIDATE_COLUMNS = ("name", "ogc_fid", "osm_id", "site_x", "site_y", "building_id", "trading_as",
                     "street", "certificate_street", "addr_dist", "name_dist", "rank")


def bar_premises_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near, similarly named bar and premises pairs with their rank."""
    return _build(spark, data_dir).candidates.select(*CANDIDATE_COLUMNS)


def bar_premises_rank_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-ranked candidates per bar name, ties included."""
    c = _build(spark, data_dir).candidates
    return c.where(F.col("rank") == 1).select("name", "ogc_fid", "site_x", "site_y", "building_id",
                                              "trading_as", "addr_dist", "name_dist")


def bar_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-one matches consolidated per bar name and premises, by name."""
    best = _build(spark, data_dir).best
    return best.select("name", "site_x", "site_y", "building_id", "liquor_license", "x", "y",
                       "issue_date", "floors_occupied", "occupancy_load", "description_of_occupancy",
                       "address", "osm_id").orderBy(F.col("name").asc_nulls_last())


def match_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area, occupancy and reconciled area of every best match."""
    return _build(spark, data_dir).sized.select(
        "name", "site_x", "site_y", "building_id", "x", "y", "liquor_license", "occupancy_load",
        "official_load", "sq_footage", "occupancy", "reverse_calc", "average_calc")


def unmatched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose name is NULL or matched no premises."""
    return _build(spark, data_dir).unmatched.select("ogc_fid", "name")


def bar_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest differently named bars of every named bar."""
    venues = readers.venue_layer(readers.read_table(spark, data_dir, "bar_points"))
    return nearest.differently_named_neighbours(venues, k)


def bar_area_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched and appended rows with missing areas filled from neighbours."""
    return _build(spark, data_dir).imputed.select(
        "name", "x", "y", "liquor_license", "site_x", "site_y", "building_id", "ogc_fid",
        "sq_footage", "occupancy", "reverse_calc", "average_calc")


def bar_capacity_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """One published row per bar name."""
    return _build(spark, data_dir).final


def venue_capacity_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the published bar capacity table."""
    return sinks.write_table(_build(spark, data_dir).final, _out(spark, out_dir, "bar_capacity"))


#: Gaps are filled from bars with known areas, and bars without premises keep their licence flag.
KNOWN_AREAS = CapacityParams(fill_from_known=True, carry_licence=True)
CAPACITY_INPUTS = ["bar_points", "occupancy_certs", "building_shapes", "licence_features", "address_fixes"]


def _capacity_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> VersionedTable:
    return VersionedTable(spark, store_dir or state_folder(spark, "capacity-store", data_dir, CAPACITY_INPUTS))


def bar_area_mean_of_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area and occupancy of every matched or appended bar, gaps filled with the mean of the five nearest known areas."""
    rows = CapacityBuild.from_folder(spark, data_dir, KNOWN_AREAS).imputed
    whole = {"sq_footage": "sq_footage", "occupancy": "occupancy", "average_calc": "avg_sq_footage"}
    return rows.select(F.coalesce("bar_fid", "ogc_fid").alias("ogc_fid"), "name", "site_x", "site_y", "building_id",
                       *[F.col(c).cast("long").alias(name) for c, name in whole.items()])


def capacity_table_known_areas(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the bar capacity table from known areas and make it the current version of the stored table.

    Without a ``store_dir``, the store belongs to the input tables as they are now."""
    final = CapacityBuild.from_folder(spark, data_dir, KNOWN_AREAS).final
    rows = final.withColumns({c: F.col(c).cast("long") for c in ("avg_sq_footage", "occupancy")})
    return _capacity_store(spark, data_dir, store_dir).publish(rows, "x", "y")


ANSWER_LABELS = {"name": "Name", "square_footage": "Square Footage", "expected_full_occupancy": "Expected Full Occupancy",
                 "distance": "Distance From Location (Meters)", "liquor_license": "Liquor License"}


def capacity_answers_from_store(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                                out_dir: str | None = None, k: int = 5) -> DataFrame:
    """The ``k`` bars of the stored capacity table nearest every request, with all published fields.

    The table is built only if the store has none yet.  Answers are also written as labelled JSON objects; requests that get no
    answer go to a quarantine with the reason."""
    store = _capacity_store(spark, data_dir, store_dir)
    published = store.read()
    if published is None:
        published = capacity_table_known_areas(spark, data_dir, store.root)
    root = _out(spark, out_dir, "capacity_answers")
    loaded = readers.request_locations(readers.read_table(spark, data_dir, "query_points"))
    at_pole = F.abs("lat") == 90
    poles = loaded.rows.where(at_pole).select("request_id", F.lit("latitude without a Mercator value").alias("reason"))
    sinks.write_table(loaded.quarantine.unionByName(poles), f"{root}/quarantine")
    requests = loaded.rows.where(~at_pole).dropDuplicates(["request_id"])
    answers = sinks.write_table(nearest.answers_from_table(requests, published, k), f"{root}/answers")
    sinks.write_table(sinks.json_records(answers, ANSWER_LABELS, keep=("request_id", "rank")), f"{root}/json")
    return answers


def capacity_answer(spark: SparkSession, store_dir: str, lon: float, lat: float, k: int = 5) -> DataFrame:
    """The ``k`` stored bars nearest one location, as labelled JSON objects; reads only the files around it."""
    published = VersionedTable(spark, store_dir).read()
    if published is None:
        raise FileNotFoundError(f"no capacity table has been published in {store_dir}")
    found = nearest.nearest_in_table(published, lon, lat, k).withColumnsRenamed(
        {"avg_sq_footage": "square_footage", "occupancy": "expected_full_occupancy"})
    return sinks.json_records(found, ANSWER_LABELS, keep=("rank",))


def all_bars_listing(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Every row of the published table (built first when no path is given)."""
    if table_path is None:
        table_path = _out(spark, None, "bar_capacity")
        venue_capacity_build(spark, data_dir, table_path)
    return spark.read.parquet(table_path)


def bar_capacity_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published capacity summed per most specific gazetteer place.

    Each published bar is labelled by the place containing its point (NULL
    when none does); per place the report gives the number of bars, of
    licensed bars, of bars with a known occupancy, and the summed occupancy
    and floor area.  Aggregation is partial before the shuffle, so a place
    holding a large share of the bars costs one row per task."""
    final = _build(spark, data_dir).final
    bounds = readers.read_table(spark, data_dir, "place_bounds")
    labels = geocode.label_points(final.select("x", "y"), bounds, x="x", y="y", keys=("x", "y"))
    labelled = final.join(labels.select("x", "y", "place", "level"), ["x", "y"], "left")
    return labelled.groupBy("place", "level").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count(F.when(F.col("liquor_license"), True)).alias("n_licensed"),
        F.count("occupancy").alias("n_with_occupancy"),
        F.sum("occupancy").alias("total_occupancy"),
        F.sum("avg_sq_footage").alias("total_sq_footage"),
    )


def nearest_bars_with_capacity(spark: SparkSession, data_dir: str,
                               location: tuple[float, float] = DEFAULT_LOCATION, k: int = 5) -> DataFrame:
    """The ``k`` published bars nearest a location with their capacity."""
    final = _build(spark, data_dir).final
    return nearest.nearest_published(final, location[0], location[1], k)


def nearest_bars_to_point(spark: SparkSession, data_dir: str,
                          location: tuple[float, float] = DEFAULT_LOCATION, k: int = 5) -> DataFrame:
    """The ``k`` mapped bars nearest one location, with truncated distance."""
    venues = readers.venue_layer(readers.read_table(spark, data_dir, "bar_points"))
    return nearest.nearest_to_point(venues, location[0], location[1], k)


def nearest_bars_batch(spark: SparkSession, data_dir: str, k: int = 5,
                       out_dir: str | None = None) -> DataFrame:
    """The ``k`` nearest bars for every valid request location."""
    requests = query_location_parse(spark, data_dir, out_dir)
    venues = readers.venue_layer(readers.read_table(spark, data_dir, "bar_points"))
    return nearest.nearest_batch(requests, venues, k)


def nearest_bars_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-bar answers as one labelled JSON object per row."""
    answers = nearest_bars_batch(spark, data_dir)
    return sinks.json_records(answers, {"name": "Name", "distance": "Distance From Location (Meters)"},
                              keep=("request_id", "rank"))


# --------------------------------------------------------------------------
# Reverse geocoding
# --------------------------------------------------------------------------

def _coords(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return coord_csv_scan(spark, data_dir, out_dir)


def reverse_geocode_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label valid coordinates with their place; write ``lat,lon,place`` CSV."""
    root = _out(spark, out_dir, "reverse_geocode")
    coords = _coords(spark, data_dir, root)
    bounds = readers.read_table(spark, data_dir, "place_bounds")
    labelled = geocode.reverse_geocode(coords, bounds).select("lat", "lon", "place")
    sinks.write_csv(labelled, f"{root}/places_csv")
    return sinks.read_csv(spark, f"{root}/places_csv", "lat double, lon double, place string")


def reverse_geocode_with_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request with its place, NULL for misses."""
    coords = _coords(spark, data_dir)
    bounds = readers.read_table(spark, data_dir, "place_bounds")
    return geocode.reverse_geocode(coords, bounds, keep_unmatched=True).select("id", "lat", "lon", "place")


def _resume(spark: SparkSession, data_dir: str, out_dir: str | None):
    """The cache outlives the run: it lies in ``out_dir`` or in a folder that belongs to the
    stored answers and boundaries as they are, so a later run finds the answers of this one, and replaced
    tables take effect."""
    root = _out(spark, out_dir, "geocode_resume")
    folder = out_dir.rstrip("/") if out_dir else state_folder(spark, "geocode-cache", data_dir, ["geocode_cache", "place_bounds"])
    cache_path = f"{folder}/cache.parquet"
    if not readers.write_completed(spark, cache_path):
        seed = readers.read_table(spark, data_dir, "geocode_cache")
        seed.write.mode("overwrite").parquet(cache_path)
    coords = _coords(spark, data_dir, root)
    bounds = readers.read_table(spark, data_dir, "place_bounds")
    cache = geocode.resume_geocoding(spark, coords, bounds, cache_path)
    return root, coords, cache


def reverse_geocode_resume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resume geocoding from the stored answers; write ``lat,lon,place`` CSV."""
    root, coords, cache = _resume(spark, data_dir, out_dir)
    answers = geocode.answer_from_cache(coords, cache).select("lat", "lon", "place")
    sinks.write_csv(answers, f"{root}/places_csv")
    return sinks.read_csv(spark, f"{root}/places_csv", "lat double, lon double, place string")


def geocode_cache_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The answer cache after a resumed run."""
    _, _, cache = _resume(spark, data_dir, out_dir)
    return cache.select("lat", "lon", "place")
