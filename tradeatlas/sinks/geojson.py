"""GeoJSON export of map tables.

Every map row becomes one Feature whose properties are ADMIN, exports,
exports_log, note and custom_color (nulls kept as JSON null) and whose
geometry is the boundary's GeoJSON text.  Executors build the features; each
panel's FeatureCollection is assembled from its own bounded set of features
(at most one per boundary feature) and written to its own file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_json(map_ord: Column, props: Column, geometry: Column) -> Column:
    """One Feature object as JSON text; geometry text that is not JSON becomes null."""
    parses = F.get_json_object(geometry, "$.type").isNotNull()
    geom = F.when(parses, geometry).otherwise(F.lit("null"))
    props_json = F.to_json(props, {"ignoreNullFields": "false"})
    id_json = F.regexp_extract(F.to_json(F.struct(map_ord.cast("string").alias("id"))),
                               r'^\{"id":(.*)\}$', 1)
    return F.concat(F.lit('{"type":"Feature","id":'), id_json, F.lit(',"properties":'),
                    props_json, F.lit(',"geometry":'), geom, F.lit("}"))


def map_features_json(map_rows: DataFrame, shapes: DataFrame, key: str = "panel_id") -> DataFrame:
    """(key, map_ord, feature) from map rows and (feature_id, geometry)."""
    rows = map_rows.join(shapes.select("feature_id", "geometry"), "feature_id", "left")
    props = F.struct(F.col("admin").alias("ADMIN"), "exports", "exports_log", "note",
                     "custom_color")
    return rows.select(key, "map_ord",
                       feature_json(F.col("map_ord"), props, F.col("geometry")).alias("feature"))


def write_collections(features: DataFrame, path: str, key: str = "panel_id") -> None:
    """Write one FeatureCollection file per ``key``, features in map_ord order."""
    maps = features.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("map_ord", "feature"))).alias("fs"))
    text = F.concat(F.lit('{"type":"FeatureCollection","features":['),
                    F.array_join(F.transform("fs", lambda f: f["feature"]), ","), F.lit("]}"))
    (maps.select(key, text.alias("value")).repartition(key)
     .write.mode("overwrite").partitionBy(key).text(path))
