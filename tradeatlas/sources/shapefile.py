"""Parallel decoding of polygon shapefiles into a boundary table.

A boundary file set is a ``.shp`` (geometry), a ``.dbf`` (attributes) and an
optional ``.cpg`` (text encoding of the attributes) sharing one stem.  Files
are read with Spark's binary file source; sets are grouped by stem and each
set is decoded by one task, following the published ESRI Shapefile Technical
Description (1998) and the dBASE table layout.  Only null and polygon shapes
are read.  Rings of a polygon record are split into outer rings (clockwise)
and holes (anticlockwise); each hole joins the outer ring that contains it.
Geometry is emitted as GeoJSON text.  dBASE text fields are space padded, so
trailing spaces of names do not survive the format.
"""

from __future__ import annotations

import json
import struct

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCAN_SCHEMA = ("stem string, source_file string, record_no bigint, admin string, geometry string")
FOLDER_SCHEMA = ("folder_id bigint, source_file string, record_no bigint, admin string, geometry string, "
                 "missing string")
NULL_SHAPE, POLYGON = 0, 5


def _signed_area(ring) -> float:
    return sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(ring, ring[1:])) / 2.0


def _contains(ring, point) -> bool:
    x, y = point
    inside = False
    for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
        if (y0 > y) != (y1 > y) and x < (x1 - x0) * (y - y0) / (y1 - y0) + x0:
            inside = not inside
    return inside


def polygon_geojson(rings) -> str | None:
    """GeoJSON text for a list of closed rings in shapefile orientation."""
    if not rings:
        return None
    outers = [[r] for r in rings if _signed_area(r) <= 0]
    holes = [r for r in rings if _signed_area(r) > 0]
    for hole in holes:
        # An island in a lake has its own holes: the smallest ring around a hole is its home.
        around = [poly for poly in outers if _contains(poly[0], hole[0])]
        home = max(around, key=lambda poly: _signed_area(poly[0]), default=None)
        if home is None:
            outers.append([hole])
        else:
            home.append(hole)
    coords = [[[list(p) for p in ring] for ring in poly] for poly in outers]
    if len(coords) == 1:
        return json.dumps({"type": "Polygon", "coordinates": coords[0]}, separators=(",", ":"))
    return json.dumps({"type": "MultiPolygon", "coordinates": coords}, separators=(",", ":"))


def decode_shp(data: bytes) -> list[str | None]:
    """GeoJSON text (or None) of every record of a polygon shapefile, in file order."""
    out, pos = [], 100
    while pos + 8 <= len(data):
        length = struct.unpack(">i", data[pos + 4:pos + 8])[0] * 2
        body = data[pos + 8:pos + 8 + length]
        pos += 8 + length
        shape = struct.unpack("<i", body[:4])[0]
        if shape == NULL_SHAPE:
            out.append(None)
            continue
        if shape != POLYGON:
            raise ValueError(f"unsupported shape type {shape}")
        n_parts, n_points = struct.unpack("<2i", body[36:44])
        parts = list(struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts])) + [n_points]
        xy = struct.unpack(f"<{2 * n_points}d", body[44 + 4 * n_parts:44 + 4 * n_parts + 16 * n_points])
        points = list(zip(xy[0::2], xy[1::2]))
        out.append(polygon_geojson([points[a:b] for a, b in zip(parts, parts[1:])]))
    return out


def decode_dbf(data: bytes, encoding: str = "latin-1") -> list[dict | None]:
    """Records of a dBASE table as dicts of stripped text; None for deleted ones."""
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields, pos = [], 32
    while data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\0")[0].decode("ascii")
        fields.append((name, data[pos + 16]))
        pos += 32
    rows = []
    for i in range(n_records):
        rec = data[header_len + i * record_len:header_len + (i + 1) * record_len]
        if rec[:1] == b"*":
            rows.append(None)
            continue
        values, off = {}, 1
        for name, width in fields:
            values[name] = rec[off:off + width].decode(encoding).rstrip(" ") or None
            off += width
        rows.append(values)
    return rows


def _missing(files: dict[str, bytes]) -> list[str]:
    return [ext for ext in ("shp", "dbf") if ext not in files]


def _features(files: dict[str, bytes]) -> dict:
    """Columns of the records that are not deleted, in file order."""
    encoding = files.get("cpg", b"latin-1").decode("ascii").strip() or "latin-1"
    shapes = decode_shp(files["shp"])
    attrs = decode_dbf(files["dbf"], encoding)
    kept = [(a.get("ADMIN"), s) for a, s in zip(attrs, shapes, strict=True) if a is not None]
    return {"record_no": range(len(kept)), "admin": [a for a, _ in kept], "geometry": [s for _, s in kept]}


def _decode_set(pdf: pd.DataFrame) -> pd.DataFrame:
    files = {ext: bytes(content) for ext, content in zip(pdf["ext"], pdf["content"])}
    stem = pdf["stem"].iat[0]
    if missing := _missing(files):
        raise ValueError(f"boundary file set {stem} has no .{' and no .'.join(missing)} file")
    name = stem.rsplit("/", 1)[-1] + ".shp"
    return pd.DataFrame({"stem": stem, "source_file": name, **_features(files)})


def _decode_folder(pdf: pd.DataFrame) -> pd.DataFrame:
    present = pdf[pdf["content"].notna()]
    files = {ext: bytes(content) for ext, content in zip(present["ext"], present["content"])}
    folder = pdf["folder_id"].iat[0]
    if missing := _missing(files):
        return pd.DataFrame({"folder_id": [folder], "source_file": None, "record_no": None, "admin": None,
                             "geometry": None, "missing": ", ".join(missing)})
    name = present["file_name"][present["ext"] == "shp"].iat[0]
    return pd.DataFrame({"folder_id": folder, "source_file": name, **_features(files), "missing": None})


def delivered_boundaries(data_files: DataFrame) -> DataFrame:
    """Boundary features of delivered folders, each with one file set, decoded in parallel.

    ``record_no`` is the feature's place in its folder, without deleted records.  A folder
    that lacks its .shp or .dbf file gives one row, with only ``missing`` filled, which
    names the file's extension; the other folders are read all the same.
    """
    ext = F.lower(F.regexp_extract("file_name", r"\.([^.]+)$", 1))
    # Other files are listed without their bytes, so no folder goes unreported.
    files = data_files.select("folder_id", "file_name", ext.alias("ext"),
                              F.when(ext.isin("shp", "dbf", "cpg"), F.col("content")).alias("content"))
    return files.groupBy("folder_id").applyInPandas(_decode_folder, FOLDER_SCHEMA)


def scan_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """(feature_id, source_file, admin, geometry) of every boundary file set below ``folder``.

    feature_id numbers features in file order across files taken by path; the
    offsets come from per-file counts, so no step orders all features at once.
    Records marked deleted are skipped with their shapes.  A set without its .shp
    or .dbf file stops the scan.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{[sS][hH][pP],[dD][bB][fF],[cC][pP][gG]}").load(folder)
             .select(F.regexp_replace("path", r"\.[^./]+$", "").alias("stem"),
                     F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).alias("ext"),
                     "content"))
    decoded = files.groupBy("stem").applyInPandas(_decode_set, SCAN_SCHEMA)
    counts = decoded.groupBy("stem").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("stem").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("stem",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return decoded.join(offsets, "stem").select(
        (F.col("offset") + F.col("record_no")).alias("feature_id"), "source_file", "admin",
        "geometry")
