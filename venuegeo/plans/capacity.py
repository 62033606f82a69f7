"""The venue capacity build, from raw layers to the published table.

Steps, each a DataFrame built from the previous ones:

1. Flag licences and patch addresses on the bar layer.
2. Split buildings among certificate sites (Voronoi cells clipped to
   footprints) to get premises.
3. Merge certificates per trade name and premises, **then** filter by use.
4. Pair bars with near, similarly named premises; rank per bar name; keep
   and consolidate rank one.
5. Size each match: area, official or estimated occupancy, reconciliation.
6. Append unmatched bars; fill missing areas from the five nearest
   differently named bars.
7. Publish one row per bar name in degrees.

Intermediate results that several later steps read are stored under the
session's checkpoint folder, which cuts lineage and makes each step restart
from files after an executor loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegeo.config import CapacityParams
from venuegeo.functions import geometry as geo
from venuegeo.functions.text import clean_int, keyword_match
from venuegeo.operators import linkage, sizing, tessellation
from venuegeo.operators.spatial import knn_join, point_in_polygon_join, polygon_distance_join
from venuegeo.session import cut_lineage, sent_if_small, settled
from venuegeo.sources import readers

CERT_ATTRS = ("trading_as", "issue_date", "floors_occupied", "occupancy_load",
              "description_of_occupancy", "address")


@dataclass
class CapacityBuild:
    """Lazily built stages of the capacity job over one set of raw tables."""

    bars: DataFrame
    certificates: DataFrame
    buildings: DataFrame
    licences: DataFrame
    address_fixes: DataFrame | None = None
    params: CapacityParams = field(default_factory=CapacityParams)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str,
                    params: CapacityParams | None = None) -> "CapacityBuild":
        fixes = readers.read_table(spark, data_dir, "address_fixes") \
            if readers.table_exists(spark, data_dir, "address_fixes") else None
        return cls(
            bars=readers.read_table(spark, data_dir, "bar_points"),
            certificates=readers.read_table(spark, data_dir, "occupancy_certs"),
            buildings=readers.read_table(spark, data_dir, "building_shapes"),
            licences=readers.read_table(spark, data_dir, "licence_features"),
            address_fixes=fixes,
            params=params or CapacityParams(),
        )

    # ---------------------------------------------------------------- layers
    @cached_property
    def venues(self) -> DataFrame:
        return readers.venue_layer(self.bars)

    @cached_property
    def licence_rows(self) -> DataFrame:
        return licence_names(self.licences)

    @cached_property
    def flagged_venues(self) -> DataFrame:
        """Venue layer with the licence flag and patched addresses."""
        p = self.params
        flag = linkage.licence_flag(self.venues, self.licence_rows, p.licence_radius, p.licence_max_cost)
        patched = linkage.address_patch(self.venues, self.address_fixes)
        return cut_lineage(patched.join(flag, "ogc_fid"))

    @cached_property
    def cert_points(self) -> DataFrame:
        return readers.certificate_layer(self.certificates, *CERT_ATTRS)

    @cached_property
    def building_geoms(self) -> DataFrame:
        """Mercator footprints with the canonical id of identical copies."""
        canonical = cut_lineage(canonical_buildings(self.buildings).select("building_id", "canonical_id"))
        return readers.mercator_buildings(self.buildings).join(sent_if_small(canonical), "building_id") \
            .select("building_id", "canonical_id", "geom")

    # --------------------------------------------------------------- premises
    @cached_property
    def sites(self) -> DataFrame:
        return cut_lineage(tessellation.sites_of(self.cert_points))

    @cached_property
    def site_buildings(self) -> DataFrame:
        """Distinct (site, building) pairs where the footprint contains the site."""
        hits = point_in_polygon_join(self.sites.select("site_x", "site_y"), self.building_geoms, x="site_x", y="site_y")
        return cut_lineage(hits)

    @property
    def shapes(self) -> DataFrame:
        """``site_x, site_y, building_id, geom, cell``: the parts of each premises, one row per site and canonical
        footprint, since identical copies share them."""
        canon = self.site_buildings.where(F.col("building_id") == F.col("canonical_id"))
        return self._shapes_of(canon.select("site_x", "site_y", "building_id"))

    def _shapes_of(self, premises: DataFrame) -> DataFrame:
        """Footprint and cell of each ``site_x, site_y, building_id``."""
        # Each site takes its footprints' ids along, so that cells are moved only once, to the footprints.
        inside = premises.groupBy("site_x", "site_y").agg(F.collect_list("building_id").alias("buildings"))
        cells = self._cells_of(inside).select("site_x", "site_y", F.explode("buildings").alias("building_id"), "cell")
        return cells.join(readers.mercator_buildings(self.buildings), "building_id") \
            .select("site_x", "site_y", "building_id", "geom", "cell")

    def _cells_of(self, wanted: DataFrame) -> DataFrame:
        """Voronoi cells of the distinct ``wanted`` sites among all sites, beside the other columns of ``wanted``.

        The region of the cells holds all footprints around a site, so it cuts none of them."""
        box = geo.multipolygon_bbox("geom")
        used = readers.mercator_buildings(self.buildings).select(box.alias("b")).select("b.*")
        every = self.sites.select(F.col("site_x").alias("minx"), F.col("site_y").alias("miny"),
                                  F.col("site_x").alias("maxx"), F.col("site_y").alias("maxy")).unionByName(used)
        region = every.agg(F.min("minx") - 1, F.min("miny") - 1, F.max("maxx") + 1, F.max("maxy") + 1).first()
        marked = self.sites.select("site_x", "site_y").join(wanted.withColumn("wanted", F.lit(True)), ["site_x", "site_y"], "left")
        marked = marked.withColumn("wanted", F.col("wanted").isNotNull())
        return tessellation.voronoi_cells(marked, tuple(region), "wanted").drop("wanted")

    @cached_property
    def premises(self) -> DataFrame:
        """``site_x, site_y, building_id, canonical_id, premises_area``."""
        inside = self.site_buildings

        def areas() -> DataFrame:
            return self.shapes.select("site_x", "site_y", F.col("building_id").alias("canonical_id"),
                                      tessellation.clipped_area("geom", "cell").alias("premises_area"))
        return settled(lambda: inside.join(settled(areas, part_by="canonical_id"), ["site_x", "site_y", "canonical_id"]))

    @cached_property
    def premises_polygons(self) -> DataFrame:
        """The premises themselves: ``site_x, site_y, building_id, geom, area, perimeter``, one row per site and
        canonical footprint."""
        return self.shapes.select("site_x", "site_y", "building_id", tessellation.clipped_polygon("geom", "cell").alias("p")) \
            .select("site_x", "site_y", "building_id", "p.*")

    @cached_property
    def cert_premises(self) -> DataFrame:
        """One row per (certificate, containing building) with the premises."""
        certs = self.cert_points.where(F.col("x").isNotNull())
        prem = self.premises.select("site_x", "site_y", "building_id", "canonical_id", "premises_area")
        return certs.join(prem, (certs["x"] == prem["site_x"]) & (certs["y"] == prem["site_y"]))

    @cached_property
    def merged(self) -> DataFrame:
        """Certificates merged per trade name and premises (canonical
        footprint), with independent maxima of each attribute.

        Maxima are taken per trade name and site first, a partial
        aggregation that shrinks a crowded address to one row per tenant
        before any join; every certificate at a site shares its premises."""
        certs = self.cert_points.where(F.col("x").isNotNull())
        per_site = certs.groupBy("trading_as", F.col("x").alias("site_x"), F.col("y").alias("site_y")).agg(
            *[F.max(c).alias(c) for c in CERT_ATTRS if c != "trading_as"])
        prem = self.site_buildings.select("site_x", "site_y", F.col("canonical_id").alias("building_id")) \
            .distinct()
        return per_site.join(prem, ["site_x", "site_y"])

    @cached_property
    def merged_in_use(self) -> DataFrame:
        p = self.params
        return self.merged.where(keyword_match("description_of_occupancy", p.include_terms,
                                               p.exclude_terms, keep_null=True))

    # ------------------------------------------------------------ candidates
    @cached_property
    def similar(self) -> DataFrame:
        """Bars and similarly named premises of the footprints near them.

        Only bar points meet footprints, and names are compared before any polygon is joined to a pair."""
        p = self.params
        bars = self.flagged_venues.where(F.col("name").isNotNull())
        in_use = self.merged_in_use.withColumnRenamed("address", "cert_address")

        def found() -> DataFrame:
            near = cut_lineage(polygon_distance_join(bars.select("x", "y").distinct(), readers.mercator_buildings(self.buildings),
                                                     p.premises_radius).select("x", "y", "building_id").distinct())
            named = bars.select("name", "x", "y").join(near, ["x", "y"]).select("name", "building_id").distinct()
            merged = cut_lineage(in_use, part_by="site_x")
            pairs = named.join(merged.select("trading_as", "building_id").distinct(), "building_id") \
                .where(linkage.name_cost_bound("name", "trading_as", p.premises_max_cost))
            close = cut_lineage(pairs.withColumn("name_dist", linkage.name_cost("name", "trading_as"))
                                .where(F.col("name_dist") <= p.premises_max_cost), part_by="building_id")
            here = bars.join(near, ["x", "y"]).join(close, ["name", "building_id"])
            return here.join(merged, ["trading_as", "building_id"])
        return settled(found, part_by="building_id")

    @cached_property
    def similar_shapes(self) -> DataFrame:
        """Footprint and cell of the premises in :attr:`similar`."""
        named = self.similar.select("site_x", "site_y", "building_id").distinct()
        canon = self.site_buildings.where(F.col("building_id") == F.col("canonical_id")).select("site_x", "site_y", "building_id")
        return settled(lambda: self._shapes_of(canon.join(named, ["site_x", "site_y", "building_id"], "left_semi")))

    @cached_property
    def candidates(self) -> DataFrame:
        """Near, similarly named bar and premises pairs, ranked per bar name."""
        p = self.params
        near = self.similar.join(self.similar_shapes, ["site_x", "site_y", "building_id"])
        # The site lies in its premises, so only bars farther from it need the distance to the polygon.
        far = geo.point_distance(F.col("x"), F.col("y"), F.col("site_x"), F.col("site_y")) > p.premises_radius - 1e-6
        distance = tessellation.clipped_distance("x", "y", F.when(far, F.col("geom")), F.when(far, F.col("cell")))
        near = near.select("*", far.alias("_far"), distance.alias("_distance")) \
            .where(~F.col("_far") | (F.col("_distance") <= p.premises_radius)).drop("geom", "cell", "_far", "_distance")
        pairs = linkage.street_columns(near).withColumn("description", F.lower("description_of_occupancy"))
        return cut_lineage(linkage.rank_candidates(pairs), part_by="name")

    @cached_property
    def best(self) -> DataFrame:
        """Consolidated rank-one matches with the premises area."""
        b = linkage.best_matches(self.candidates)
        area = self.similar_shapes.select("site_x", "site_y", "building_id",
                                          tessellation.clipped_area("geom", "cell").alias("premises_area"))
        return b.join(area, ["site_x", "site_y", "building_id"])

    @cached_property
    def sized(self) -> DataFrame:
        p = self.params
        rows = self.best.withColumn("official_load", clean_int("occupancy_load", p.load_sentinels))
        return sizing.size_rows(rows, "premises_area", "floors_occupied", "official_load", "name",
                                p.area_cap, p.cap_exempt_names, p.usable_share, p.sqft_per_person)

    # -------------------------------------------------------- gaps and output
    @cached_property
    def unmatched(self) -> DataFrame:
        return linkage.unmatched(self.flagged_venues, self.candidates.select("name"))

    @cached_property
    def grouped(self) -> DataFrame:
        """Sized matches plus unmatched bars (name and point only), each with
        a deterministic row key."""
        matched = self.sized.select(
            "name", "x", "y", "liquor_license", "site_x", "site_y", "building_id", "sq_footage",
            "occupancy", "reverse_calc", "average_calc", "bar_fid", F.lit(None).cast("long").alias("ogc_fid"))
        carried = ["liquor_license"] if self.params.carry_licence else []
        extra = self.unmatched.select("name", "x", "y", "ogc_fid", *carried)
        rows = matched.unionByName(extra, allowMissingColumns=True)
        key = F.struct("x", "y", "site_x", "site_y", "building_id", "ogc_fid", "name")
        return cut_lineage(rows.withColumn("row_key", key))

    @cached_property
    def imputed(self) -> DataFrame:
        """Missing ``average_calc`` filled with the sum of the five nearest
        differently named rows' values divided by five, summed over rows of
        one name; occupancy then follows for rows with no measured area.  With
        ``fill_from_known``, each row takes the mean of the nearest known values."""
        p = self.params
        g = self.grouped
        targets = g.where(F.col("average_calc").isNull() & F.col("name").isNotNull()) \
            .select(F.col("row_key").alias("qid"), F.col("name").alias("qname"),
                    F.col("x").alias("qx"), F.col("y").alias("qy"))
        cands = g.where(F.col("name").isNotNull()).select(
            F.col("row_key").alias("cid"), F.col("name").alias("cname"), F.col("x").alias("cx"),
            F.col("y").alias("cy"), F.col("average_calc").alias("cval"))
        if p.fill_from_known:
            cands = cands.where("cval is not null")
        nn = knn_join(targets, cands, p.neighbours,
                      order=[F.col("distance"), F.col("cname"), F.col("cid")],
                      eligible=F.col("cname") != F.col("qname"))
        if p.fill_from_known:
            fill = nn.groupBy(F.col("qid").alias("row_key")).agg(F.avg("cval").alias("_fill"))
        else:
            fill = nn.groupBy(F.col("qname").alias("name")).agg(F.sum("cval").alias("_s")) \
                .select("name", sizing._div(F.col("_s"), p.neighbours).alias("_fill"))
        out = g.join(fill, "row_key" if p.fill_from_known else "name", "left").withColumn(
            "average_calc", F.when(F.col("average_calc").isNull(), F.col("_fill"))
            .otherwise(F.col("average_calc")).cast("int")).drop("_fill")
        est = sizing.occupancy_estimate("average_calc", F.lit(None).cast("int"),
                                        p.usable_share, p.sqft_per_person)
        return out.withColumn("occupancy", F.when(F.col("sq_footage").isNull(), est)
                              .otherwise(F.col("occupancy")).cast("int"))

    @cached_property
    def final(self) -> DataFrame:
        """One row per bar name (NULL names form one row): area, occupancy,
        point in degrees and licence flag, taken from the row with the
        smallest row key."""
        pick = F.min(F.struct("row_key", "average_calc", "occupancy", "x", "y", "liquor_license"))
        one = self.imputed.groupBy("name").agg(pick.alias("_r"))
        return one.select(
            "name",
            F.col("_r.average_calc").alias("avg_sq_footage"),
            F.col("_r.occupancy").alias("occupancy"),
            geo.lon_from_mercator(F.col("_r.x")).alias("x"),
            geo.lat_from_mercator(F.col("_r.y")).alias("y"),
            F.col("_r.liquor_license").alias("liquor_license"),
        )


def licence_names(lines: DataFrame) -> DataFrame:
    """Names and points of all usable licence lines, stored: several steps read them, and lines take long to parse."""
    return settled(lambda: readers.licence_layer(readers.spread(lines)).rows.select("line_no", "trade_name", "applicant", "points"))


def canonical_buildings(buildings: DataFrame) -> DataFrame:
    """``building_id``, ``canonical_id`` (smallest id with an equal ``geom``)
    and ``n_identical`` for every footprint.

    Grouping is on a 64-bit hash of the geometry together with the geometry
    itself, so equal footprints meet in one task without a sort on the
    nested value, and a hash collision cannot merge different shapes."""
    keyed = buildings.select("building_id", "geom", F.xxhash64("geom").alias("_h"))
    groups = keyed.groupBy("_h", "geom").agg(F.min("building_id").alias("canonical_id"),
                                             F.count(F.lit(1)).alias("n_identical"))
    return keyed.join(groups, ["_h", "geom"]).select("building_id", "canonical_id", "n_identical")
