"""Sinks: stored tables, CSV exports and JSON record exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegeo.session import write_once

# Labels keep their outer spaces.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_table(df: DataFrame, path: str, mode: str = "overwrite", part_by: str | None = None) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` and return the stored table; for ``part_by`` see :func:`write_once`.

    Reading the stored copy back cuts the lineage: later steps start from
    the files, so a lost executor does not recompute upstream work."""
    write_once(df, path, mode, part_by)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, columns=None) -> None:
    """Write a headed CSV folder with the given columns (default: all)."""
    cols = list(columns) if columns else df.columns
    df.select(*cols).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headed CSV folder written by :func:`write_csv`."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def json_records(df: DataFrame, labels: dict, out_col: str = "json", keep=()) -> DataFrame:
    """One JSON object per row with columns renamed to display labels.

    ``labels`` maps a column (or Column) to its label, in output order.
    NULL values are written as ``null`` rather than omitted."""
    fields = [(F.col(c) if isinstance(c, str) else c).alias(label) for c, label in labels.items()]
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(*keep, body.alias(out_col))
