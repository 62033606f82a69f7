"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Tables written so far by the innermost :func:`settled` step.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; where a session sets none, a
    folder beside its warehouse, which executors share as well."""
    root = (spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "-checkpoints")
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks of the step
    at hand, never the steps before it."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    written = _WRITTEN.get()
    if written is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Store the table that ``build`` returns, then delete those that :func:`stored` wrote on the way to it.

    Nothing else may read the tables of ``build`` afterwards."""
    written: list[str] = []
    outer = _WRITTEN.set(written)
    try:
        result = build()
    finally:
        _WRITTEN.reset(outer)
    result = stored(result, name)
    context = result.sparkSession.sparkContext
    for path in written:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """``df``, stored with a unique number for each row as ``_row``.

    Numbers follow the ``order``, if there is one.  They are stored because Spark would deal out others each
    time that it reads the rows anew."""
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), name)


def join_ids(df: DataFrame, ids: DataFrame, key: str, how: str, limit: int = 1_000_000) -> DataFrame:
    """Join ``df`` with a stored table of few columns on ``key``.

    Up to ``limit`` rows (some tens of MB) it goes to all executors and ``df`` stays
    where it is; beyond that both sides are shuffled."""
    small = ids.limit(limit + 1).count() <= limit
    return df.join(F.broadcast(ids) if small else ids, key, how)


def join_lists(df: DataFrame, lists: DataFrame, key: str, how: str) -> DataFrame:
    """Join ``df`` (inner or left) with a stored table that holds a list of any length for some of its keys.

    The lists are never sent to all executors, only their keys: rows without a list stay where they are."""
    keys = lists.select(key)
    met = join_ids(df, keys, key, "left_semi").join(lists.hint("shuffle_merge"), key).select(
        *df.columns, *[c for c in lists.columns if c != key])
    if how == "inner":
        return met
    return met.unionByName(join_ids(df, keys, key, "left_anti"), allowMissingColumns=True)
