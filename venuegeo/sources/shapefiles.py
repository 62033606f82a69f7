"""Point shapefiles, stored as one row per component file, read into one Mercator layer.

The components of a set meet by name; each set is then checked and read in one task, which the format bounds to a few gigabytes.
Records leave it in blocks."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegeo.config import EARTH_RADIUS
from venuegeo.sources.readers import Loaded

NEEDED = ("shp", "shx", "dbf", "prj")
FIELDS = ("osm_id", "name", "address", "all_tags")
#: How the coordinate systems that can be read begin, and whether their numbers are degrees.
SYSTEMS = {b'GEOGCS["GCS_WGS_1984"': True, b'PROJCS["WGS_1984_Web_Mercator': False}
ENCODINGS = {"utf-8": "utf-8", "utf8": "utf-8", "iso-8859-1": "latin-1", "": "latin-1"}
BLOCK = 1 << 14
LAYER = "layer string, record_no long, osm_id string, name string, address string, all_tags string, x double, y double"


def _number(data: bytes, at: int, kind: str) -> int:
    return int(np.frombuffer(data, kind, 1, at)[0])


def problem_of(parts: dict[str, bytes]) -> str | None:
    """Why a set of components cannot be read."""
    for name in ("shp", "shx"):
        # The header of 100 bytes holds the length of the file in 16-bit words.
        if len(parts[name]) < 100 or len(parts[name]) < 2 * _number(parts[name], 24, ">i4"):
            return f"{name} cut short"
    table = parts["dbf"]
    if len(table) < 33 or len(table) < _number(table, 8, "<u2") + _number(table, 4, "<u4") * _number(table, 10, "<u2"):
        return "dbf cut short"
    if not parts["prj"].startswith(tuple(SYSTEMS)):
        return "unknown coordinate system"
    if parts["prj"].count(b"[") != parts["prj"].count(b"]"):
        return "prj cut short"
    if (2 * _number(parts["shx"], 24, ">i4") - 100) // 8 != _number(table, 4, "<u4"):
        return "different numbers of shapes and records"
    return None


def _points(parts: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Mercator coordinates of all shapes; NaN for null shapes."""
    shapes = np.frombuffer(parts["shp"], np.uint8)
    offsets = np.frombuffer(parts["shx"], ">i4", offset=100, count=2 * ((2 * _number(parts["shx"], 24, ">i4") - 100) // 8))
    starts = offsets[::2].astype(np.int64) * 2 + 8
    kinds = shapes[starts[:, None] + np.arange(4)].copy().view("<i4").ravel() if len(starts) else np.zeros(0, np.int32)
    real = np.flatnonzero(kinds != 0)
    found = np.full((len(starts), 2), np.nan)
    if len(real):
        found[real] = shapes[starts[real, None] + np.arange(4, 20)].copy().view("<f8")
    x, y = found.T
    if next(degrees for start, degrees in SYSTEMS.items() if parts["prj"].startswith(start)):
        x, y = EARTH_RADIUS * np.radians(x), EARTH_RADIUS * np.log(np.tan(np.pi / 4 + np.radians(y) / 2))
    return x, y


def _columns(table: bytes) -> dict[str, tuple[int, int]]:
    """Where each field begins and ends within a record; the first byte marks deleted ones."""
    found, at, place = {}, 32, 1
    while table[at] != 0x0D:
        size = table[at + 16]
        found[table[at:at + 11].split(b"\0")[0].decode("latin-1").lower()] = (place, place + size)
        at, place = at + 32, place + size
    return found


def _texts(records: np.ndarray, span: tuple[int, int] | None, encoding: str) -> list[str | None]:
    if span is None:
        return [None] * len(records)
    # A character that the width of the field has cut in two is left out.
    return [bytes(r).rstrip(b"\0").decode(encoding, "ignore").strip(" ") or None for r in records[:, span[0]:span[1]]]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("layer", pa.string()), ("record_no", pa.int64()), *[(f, pa.string()) for f in FIELDS],
                        ("x", pa.float64()), ("y", pa.float64()), ("reason", pa.string())])
    for batch in batches:
        for row in range(batch.num_rows):
            layer = batch.column("layer")[row].as_py()
            files = {name: batch.column(name)[row].as_py() for name in (*NEEDED, "cpg")}
            wrong = [name for name in NEEDED if len(files[name]) != 1]
            parts = {name: base64.b64decode(bodies[0]) for name, bodies in files.items() if bodies}
            encoding = ENCODINGS.get(parts.get("cpg", b"").decode("latin-1").strip().lower())
            reason = f"not exactly one {wrong[0]}" if wrong else problem_of(parts) or (None if encoding else "unknown text encoding")
            if reason:
                yield pa.RecordBatch.from_pylist([{"layer": layer, "reason": reason}], schema)
                continue
            table, (x, y) = parts["dbf"], _points(parts)
            size, width = _number(table, 4, "<u4"), _number(table, 10, "<u2")
            rows = np.frombuffer(table, np.uint8, size * width, _number(table, 8, "<u2")).reshape(size, width)
            columns = _columns(table)
            for start in range(0, size, BLOCK):
                kept = start + np.flatnonzero(rows[start:start + BLOCK, 0] != ord("*"))
                yield pa.record_batch([
                    pa.array([layer] * len(kept), pa.string()), pa.array(kept + 1),
                    *[pa.array(_texts(rows[kept], columns.get(f), encoding), pa.string()) for f in FIELDS],
                    pa.array(x[kept], from_pandas=True), pa.array(y[kept], from_pandas=True), pa.nulls(len(kept), pa.string())], schema=schema)


def shapefile_layer(files: DataFrame) -> Loaded:
    """Records of all usable sets in ``files(file_name, body)``, bodies in Base64; other sets are quarantined by ``layer``.

    A set is usable with exactly one .shp, .shx, .dbf and .prj, none cut short, in degrees or Web Mercator.  Texts are UTF-8 or ISO-8859-1
    as the .cpg says, else ISO-8859-1.  Deleted records are left out but counted in ``record_no``; null shapes have no point."""
    name = F.col("file_name")
    named = files.select(F.regexp_replace(name, r"\.[^.]*$", "").alias("layer"), F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)).alias("part"), "body")
    sets = named.groupBy("layer").agg(*[F.collect_list(F.when(F.col("part") == p, F.col("body"))).alias(p) for p in (*NEEDED, "cpg")])
    found = sets.mapInArrow(_records, LAYER + ", reason string")
    return Loaded(found.where("reason is null").drop("reason"), found.where("reason is not null").select("layer", "reason"))
