"""Record linkage between bars, licences and certificate premises.

Links are equi-joins wherever possible: spatial links use the grid joins of
:mod:`venuegeo.operators.spatial`; the one link with no spatial bound (bar
name against licence applicant at any distance) compares blocks of distinct
strings, where character counts rule out nearly all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuegeo.functions.close_names import close_pairs
from venuegeo.functions.text import (edit_cost_free_delete, edit_cost_free_insert, first_field,
                                     free_insert_cost_bound)
from venuegeo.operators.spatial import radius_join


# --------------------------------------------------------------------------
# Bars and licences
# --------------------------------------------------------------------------

def licence_points(licences: DataFrame) -> DataFrame:
    """One row per licence point in Mercator, with the licence attributes."""
    from venuegeo.functions import geometry as geo
    return licences.select("line_no", "trade_name", "applicant", F.explode("points").alias("p")) \
        .select("line_no", "trade_name", "applicant",
                geo.mercator_x(F.col("p.x")).alias("lx"), geo.mercator_y(F.col("p.y")).alias("ly"))


def near_licences(venues: DataFrame, licences: DataFrame, radius: float = 50.0) -> DataFrame:
    """Bar and licence pairs at most ``radius`` apart; a multipoint licence
    counts by its nearest member.  Columns: ``ogc_fid``, ``name``,
    ``line_no``, ``trade_name``, ``applicant``, ``distance``."""
    pts = licence_points(licences)
    pairs = radius_join(venues.select("ogc_fid", "name", "x", "y"), pts, radius,
                        left_xy=("x", "y"), right_xy=("lx", "ly"))
    return pairs.groupBy("ogc_fid", "name", "line_no", "trade_name", "applicant") \
        .agg(F.min("distance").alias("distance"))


def _chars(col) -> "F.Column":
    s = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(s, ""), lambda c: c != "")


def ordered_char_pairs(strings: DataFrame, col: str = "t") -> DataFrame:
    """``(col, pair)`` for every ordered pair of characters ``a``, ``b``
    that occur in that order in the string (``a`` before some later ``b``);
    ``pair`` is ``a`` followed by ``b``.  At most the square of the number
    of distinct characters per string, built within the row."""
    arr = _chars(col)
    distinct = F.array_distinct(arr)
    first = lambda c: F.array_position(arr, c)
    last = lambda c: F.size(arr) - F.array_position(F.reverse(arr), c) + 1
    pairs = F.flatten(F.transform(distinct, lambda a: F.transform(
        F.filter(distinct, lambda b: first(a) < last(b)), lambda b: F.concat(a, b))))
    return strings.select(col, F.explode(F.array_distinct(pairs)).alias("pair"))


# Strings of either side that one task compares at a time.
BLOCK = 4096


def _compared(max_cost: int, summed: bool):
    """Function of a block of sources and one of targets that returns their matches, or sums of ``n`` by source."""
    def compared(sources: pa.Table, targets: pa.Table) -> pa.Table:
        s, t = sources["s"].to_pylist(), targets["t"].to_pylist()
        parts = list(close_pairs(s, t, max_cost))
        i, j, cost = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*parts) if parts else ((), (), ())))
        if summed:
            n = np.zeros(len(s), np.int64)
            np.add.at(n, i, targets["n"].to_numpy()[j])
            return pa.table({"s": sources["s"], "n": n}).filter(pa.array(np.bincount(i, minlength=len(s)) > 0))
        return pa.table({"s": sources["s"].take(pa.array(i)), "t": targets["t"].take(pa.array(j)),
                         "cost": pa.array(cost, pa.int32())})
    return compared


def free_insert_matches(sources: DataFrame, targets: DataFrame, max_cost: int,
                        src: str = "src", tgt: str = "tgt", weight: str | None = None) -> DataFrame:
    """Distinct ``(src, tgt, cost)`` with ``len(src) - LCS(src, tgt) <= max_cost``
    for sources longer than ``max_cost`` characters.

    With ``weight``, a whole-number column of the targets, the result is ``(src, weight)`` instead: its sum over all
    matching target rows, for each source that has any.  So common names make no row for each of their matches.

    Both sides are dealt into blocks of about :data:`BLOCK` strings, and every two blocks meet in one task, which
    rules out nearly all pairs by their characters (see :func:`close_pairs`).  The strings moved are few; the number of
    tasks follows the number of pairs, not their bytes.
    Shorter sources match every non-NULL target and are left to the caller,
    who can count them without pairs."""
    s = sources.select(F.col(src).alias("s")).where(F.length("s") > max_cost).distinct()
    t = targets.where(F.col(tgt).isNotNull()).groupBy(F.col(tgt).alias("t")) \
        .agg(F.sum(F.col(weight) if weight else F.lit(1)).cast("long").alias("n"))
    rows, columns = (max(1, math.ceil(side.count() / BLOCK)) for side in (s, t))
    tasks = min(rows * columns, 4096)

    def dealt(side: DataFrame, key: str, own: int, other: int, block) -> DataFrame:
        mine, theirs = F.pmod(F.xxhash64(key), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return side.select("*", mine.alias("_own"), theirs.alias("_other")).withColumn("_block", block.cast("long")) \
            .drop("_own", "_other").repartition(tasks, "_block")

    left = dealt(s, "s", rows, columns, F.col("_own") * columns + F.col("_other"))
    right = dealt(t, "t", columns, rows, F.col("_other") * columns + F.col("_own"))
    pairs = left.groupBy("_block").cogroup(right.groupBy("_block")).applyInArrow(
        _compared(max_cost, weight is not None), "s string, n long" if weight else "s string, t string, cost int")
    if weight:
        return pairs.groupBy(F.col("s").alias(src)).agg(F.sum("n").alias(weight))
    return pairs.select(F.col("s").alias(src), F.col("t").alias(tgt), "cost")


def applicant_match_counts(venues: DataFrame, licences: DataFrame, max_cost: int = 4,
                           col: str = "applicant") -> DataFrame:
    """Per bar row, the number of licence lines at any distance whose
    ``col`` is within ``max_cost`` of the bar name (free insertions, exact
    case).  NULL names or values never match; every bar row appears."""
    targets = licences.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("tgt")) \
        .agg(F.count(F.lit(1)).alias("n"))
    total = targets.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_all"))
    long_hits = free_insert_matches(venues.select(F.col("name").alias("src")), targets, max_cost, weight="n") \
        .withColumnRenamed("n", "n_long")
    names = venues.select("ogc_fid", "name")
    out = names.join(long_hits, names["name"] == long_hits["src"], "left").crossJoin(F.broadcast(total))
    n = (F.when(F.col("name").isNull(), F.lit(0))
         .when(F.length("name") <= max_cost, F.col("n_all"))
         .otherwise(F.coalesce("n_long", F.lit(0))))
    return out.select("ogc_fid", n.cast("long").alias("n_matches"))


def trade_name_pairs(venues: DataFrame, licences: DataFrame, radius: float = 50.0,
                     max_cost: int = 4) -> DataFrame:
    """Near bar and licence pairs whose trade name is within ``max_cost`` of
    the bar name (free insertions, exact case)."""
    near = near_licences(venues, licences, radius)
    scored = near.withColumn("score", edit_cost_free_insert("name", "trade_name"))
    return scored.where(F.col("score") <= max_cost).select("ogc_fid", "line_no", "score")


def licence_flag(venues: DataFrame, licences: DataFrame, radius: float = 50.0, max_cost: int = 4,
                 strict: bool = False) -> DataFrame:
    """``ogc_fid``, ``liquor_license`` for every bar row; never NULL.

    Default rule: a nearby licence with a close trade name, or a licence at
    any distance with a close applicant (``AND`` binds before ``OR`` in the
    original rule).  ``strict`` needs the licence nearby for both tests and
    compares lower-cased text."""
    if strict:
        near = near_licences(venues, licences, radius)
        lname = F.lower("name")
        hit = (edit_cost_free_insert(lname, F.lower("trade_name")) <= max_cost) | \
              (edit_cost_free_insert(lname, F.lower("applicant")) <= max_cost)
        flagged = near.where(F.coalesce(hit, F.lit(False))).select("ogc_fid").distinct()
    else:
        by_trade = trade_name_pairs(venues, licences, radius, max_cost).select("ogc_fid")
        by_applicant = applicant_match_counts(venues, licences, max_cost) \
            .where(F.col("n_matches") > 0).select("ogc_fid")
        flagged = by_trade.unionByName(by_applicant).distinct()
    flagged = flagged.withColumn("_hit", F.lit(True))
    return venues.select("ogc_fid").join(flagged, "ogc_fid", "left") \
        .select("ogc_fid", F.coalesce("_hit", F.lit(False)).alias("liquor_license"))


def licence_flag_reasons(venues: DataFrame, licences: DataFrame, radius: float = 50.0,
                         max_cost: int = 4) -> DataFrame:
    """Which part of the default rule set each bar's licence flag.

    One row per bar row: ``n_trade_name`` nearby licences with a close
    trade name, ``n_applicant`` licences at any distance with a close
    applicant, the two tests as booleans and ``liquor_license`` (either
    test).  Both counts come from the same pair-free joins as the flag."""
    by_trade = trade_name_pairs(venues, licences, radius, max_cost) \
        .groupBy("ogc_fid").agg(F.count(F.lit(1)).alias("n_trade_name"))
    by_applicant = applicant_match_counts(venues, licences, max_cost) \
        .withColumnRenamed("n_matches", "n_applicant")
    out = venues.select("ogc_fid", "name").join(by_trade, "ogc_fid", "left") \
        .join(by_applicant, "ogc_fid", "left")
    n_trade = F.coalesce("n_trade_name", F.lit(0)).cast("long")
    n_app = F.coalesce("n_applicant", F.lit(0)).cast("long")
    return out.select(
        "ogc_fid", "name", n_trade.alias("n_trade_name"), n_app.alias("n_applicant"),
        (n_trade > 0).alias("by_trade_name"), (n_app > 0).alias("by_applicant"),
        ((n_trade > 0) | (n_app > 0)).alias("liquor_license"))


# --------------------------------------------------------------------------
# Address overrides
# --------------------------------------------------------------------------

def address_patch(venues: DataFrame, fixes: DataFrame | None, key: str = "osm_id",
                  col: str = "address") -> DataFrame:
    """Overwrite ``col`` from ``fixes`` where ``key`` matches.

    With several overrides the greatest non-NULL value wins; if all are
    NULL the address becomes NULL (a matched NULL overwrites).  Without an
    override table the venues are returned unchanged."""
    if fixes is None:
        return venues
    best = fixes.groupBy(key).agg(F.max(col).alias("_new"), F.lit(True).alias("_matched"))
    out = venues.join(best, key, "left")
    patched = F.when(F.col("_matched"), F.col("_new")).otherwise(F.col(col))
    return out.withColumn(col, patched).drop("_new", "_matched").select(*venues.columns)


# --------------------------------------------------------------------------
# Bar to premises candidates, ranking and consolidation
# --------------------------------------------------------------------------

def name_cost(name, trading_as) -> "F.Column":
    """Cost from the lower-cased bar name to the lower-cased trade name with
    free deletions: ``len(trading_as) - LCS``."""
    return edit_cost_free_delete(F.lower(name), F.lower(trading_as))


def name_cost_bound(name, trading_as, max_cost: int) -> "F.Column":
    """Lossless pre-check of :func:`name_cost`, from the lengths alone."""
    return free_insert_cost_bound(F.lower(trading_as), F.lower(name), max_cost)


def rank_candidates(pairs: DataFrame, key: str = "name") -> DataFrame:
    """Standard rank per ``key`` by street distance (NULLs last), then name
    distance."""
    w = Window.partitionBy(key).orderBy(F.col("addr_dist").asc_nulls_last(),
                                        F.col("name_dist").asc_nulls_last())
    return pairs.withColumn("rank", F.rank().over(w))


def street_columns(pairs: DataFrame, bar_addr: str = "address",
                   cert_addr: str = "cert_address") -> DataFrame:
    street = first_field(F.col(bar_addr))
    cstreet = first_field(F.col(cert_addr))
    return pairs.withColumn("street", street).withColumn("certificate_street", cstreet) \
        .withColumn("addr_dist", F.levenshtein(F.lower("street"), F.lower("certificate_street")))


def best_matches(ranked: DataFrame) -> DataFrame:
    """Rank-one candidates consolidated per bar name, premises, licence flag
    and bar point, with independent maxima of their attributes and the least ``ogc_fid`` as ``bar_fid``."""
    top = ranked.where(F.col("rank") == 1)
    return top.groupBy("name", "site_x", "site_y", "building_id", "liquor_license", "x", "y").agg(
        F.max("issue_date").alias("issue_date"),
        F.max("floors_occupied").alias("floors_occupied"),
        F.max("occupancy_load").alias("occupancy_load"),
        F.max("description").alias("description_of_occupancy"),
        F.max("street").alias("address"),
        F.max("osm_id").alias("osm_id"),
        F.min("ogc_fid").alias("bar_fid"),
    )


def unmatched(venues: DataFrame, matched_names: DataFrame) -> DataFrame:
    """Bar rows whose name is NULL or has no match."""
    return venues.join(matched_names.select("name").distinct(), "name", "left_anti")
