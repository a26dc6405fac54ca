"""Boundary features: validation of GeoJSON geometry text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POLYGON = "struct<coordinates:array<array<array<double>>>>"
_MULTI = "struct<coordinates:array<array<array<array<double>>>>>"


def _ring_ok(ring: Column) -> Column:
    def position_ok(p):
        return ((F.size(p) >= 2) & p[0].between(-180.0, 180.0) & p[1].between(-90.0, 90.0))
    return ((F.size(ring) >= 4) & (ring[0] == ring[F.size(ring) - 1])
            & F.forall(ring, position_ok))


def _polygon_ok(rings: Column) -> Column:
    return (F.size(rings) >= 1) & F.forall(rings, _ring_ok)


def geometry_ok(geometry: Column) -> Column:
    """A GeoJSON Polygon or MultiPolygon with closed rings of >= 4 positions in degrees."""
    kind = F.get_json_object(geometry, "$.type")
    poly = F.from_json(geometry, _POLYGON)["coordinates"]
    multi = F.from_json(geometry, _MULTI)["coordinates"]
    ok = (F.when(kind == "Polygon", _polygon_ok(poly))
          .when(kind == "MultiPolygon", (F.size(multi) >= 1) & F.forall(multi, _polygon_ok)))
    return F.coalesce(ok, F.lit(False))


def validated_boundaries(shapes: DataFrame) -> DataFrame:
    """(feature_id, admin, geometry, geometry_ok), all rows kept, text unchanged."""
    return shapes.select("feature_id", "admin", "geometry",
                         geometry_ok(F.col("geometry")).alias("geometry_ok"))
