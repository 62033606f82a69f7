"""Sizing rules: floor area, occupancy and gap filling.

Every step stores a whole number before the next begins, as the rules were
designed: a double rounds half to even when it becomes an integer, a decimal
rounds half away from zero, and integer division truncates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegeo.config import SQFT_PER_UNIT


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def area_sqft(area) -> Column:
    """Planar area to whole square feet, halves to even."""
    return F.bround(_c(area) * F.lit(SQFT_PER_UNIT), 0).cast("int")


def floor_adjust(sqft, floors) -> Column:
    """Quarter the area for part of a building ('part' anywhere, any case),
    then take 1.5 times it (half away from zero) for several floors (',', '&'
    or 'and' anywhere, any case).  Both can apply; NULL floors change
    nothing."""
    low = F.lower(_c(floors))
    part = F.coalesce(F.contains(low, F.lit("part")), F.lit(False))
    q = F.when(part, _div(_c(sqft), 4)).otherwise(_c(sqft))
    multi = F.coalesce(F.contains(low, F.lit(",")) | F.contains(low, F.lit("&"))
                       | F.contains(low, F.lit("and")), F.lit(False))
    return F.when(multi, F.round(q.cast("decimal(20,0)") * F.lit(1.5).cast("decimal(2,1)"), 0)) \
        .otherwise(q).cast("int")


def _div(a: Column, n: int) -> Column:
    """Integer division truncating toward zero."""
    a = a.cast("long")
    return F.when(a >= 0, F.floor(a / F.lit(n))).otherwise(-F.floor(-a / F.lit(n))).cast("long")


def cap_area(sqft, key, cap: int = 10000, exempt=("DC Star",)) -> Column:
    """Cap the area unless the key is NULL or exempt."""
    s = _c(sqft)
    k = _c(key)
    hit = (s > cap) & k.isNotNull() & ~k.isin(*exempt)
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(cap)).otherwise(s).cast("int")


def occupancy_estimate(sqft, official, usable: float = 0.5, per_person: int = 15) -> Column:
    """The official load when known, else ``round(area * usable / per_person)``
    in exact decimal arithmetic."""
    est = F.round(_c(sqft).cast("decimal(20,0)") * F.lit(str(usable)).cast("decimal(4,2)")
                  / F.lit(per_person).cast("decimal(10,0)"), 0)
    return F.coalesce(_c(official), est.cast("int")).cast("int")


def reconcile(sqft, official, occupancy, per_person: int = 15) -> tuple[Column, Column]:
    """Where an official load exists: ``reverse_calc = occupancy * 2 *
    per_person`` and ``average_calc = (area + reverse_calc) div 2``.  Both are
    NULL for a load too large to give a whole number of 32 bits."""
    rev = F.when(_c(official).isNotNull(), _c(occupancy).cast("long") * (2 * per_person)).try_cast("int")
    avg = F.when(rev.isNotNull(), _div(_c(sqft).cast("long") + rev, 2)).cast("int")
    return rev, avg


def size_rows(df: DataFrame, area: str, floors: str, load_value: str, cap_key: str,
              cap: int = 10000, exempt=("DC Star",), usable: float = 0.5, per_person: int = 15) -> DataFrame:
    """Apply area, floor, cap, occupancy and reconciliation rules in order.

    ``area`` is the planar area (or, if already whole square feet, pass a
    column named ``sq_footage`` and ``area=None``)."""
    s = area_sqft(area) if area else F.col("sq_footage")
    out = df.withColumn("sq_footage", s)
    out = out.withColumn("sq_footage", floor_adjust("sq_footage", floors))
    out = out.withColumn("sq_footage", cap_area("sq_footage", cap_key, cap, exempt))
    out = out.withColumn("occupancy", occupancy_estimate("sq_footage", load_value, usable, per_person))
    rev, avg = reconcile("sq_footage", load_value, "occupancy", per_person)
    return out.withColumn("reverse_calc", rev).withColumn("average_calc", avg)
