"""Map regions: loading features and joining panel values to them.

A region is a map feature keyed by ``feature_id``; its ``iso-a3`` property
joins it to panel rows on ``iso_code``.  Several features share the
placeholder code ``-99``, which never matches data.  Regions without data
are kept with a null value, and data without a region is not shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.scale import colour_stop, log_position
from fieldlens.operators.histogram import with_bounds
from fieldlens.plans.panel import WHOLE_WORLD, check_measure

PLACEHOLDER_CODE = "-99"


def _prop(key: str) -> Column:
    return F.try_element_at(F.col("properties"), F.lit(key))


def load_features(features: DataFrame) -> DataFrame:
    """Keyed regions with code, name, continent and geometry size.

    Coordinates stay JSON text until here; they are parsed with native
    JSON functions and measured with higher-order array functions.
    """
    coords = F.col("geometry.coordinates")
    gtype = F.col("geometry.type")
    polygon = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")

    def ring_points(rings: Column) -> Column:
        return F.aggregate(rings, F.lit(0).cast("bigint"), lambda acc, ring: acc + F.size(ring))

    points = (
        F.when(gtype == "Polygon", ring_points(polygon))
        .when(gtype == "MultiPolygon",
              F.aggregate(multi, F.lit(0).cast("bigint"), lambda acc, poly: acc + ring_points(poly)))
    )
    polygons = F.when(gtype == "Polygon", F.lit(1)).when(gtype == "MultiPolygon", F.size(multi))
    return features.select(
        "feature_id",
        _prop("iso-a3").alias("iso_a3"),
        _prop("name").alias("name"),
        _prop("continent").alias("continent"),
        gtype.alias("geometry_type"),
        polygons.cast("int").alias("polygons"),
        points.cast("bigint").alias("points"),
    )


def _region_keys(features: DataFrame) -> DataFrame:
    return features.select("feature_id", _prop("iso-a3").alias("iso_a3"), _prop("name").alias("name"),
                           _prop("continent").alias("continent"))


def _join_code(regions: DataFrame, data: DataFrame) -> DataFrame:
    """Left join of regions to data rows on code; the placeholder code never matches."""
    code = F.when(F.col("iso_a3") != PLACEHOLDER_CODE, F.col("iso_a3"))
    keyed = regions.withColumn("_code", code)
    return keyed.join(data, keyed["_code"] == data["iso_code"], "left")


def region_snapshot(panel: DataFrame, features: DataFrame, day, measure: str, continent: str = WHOLE_WORLD) -> DataFrame:
    """Every region (of a continent, or all) with a measure on one day and its log colour position.

    The scale bounds are the smallest and largest positive values in the
    result, taken as one scalar aggregate, so no cross join is needed.
    ``day`` is a date (or a date column expression).
    """
    check_measure(measure)
    regions = _region_keys(features)
    data = panel.where(F.col("date") == F.lit(day).cast("date"))
    if continent != WHOLE_WORLD:
        regions = regions.where(F.col("continent") == continent)
        data = data.where(F.col("continent") == continent)
    data = data.select("iso_code", F.col(measure).alias("value"))
    joined = _join_code(regions, data).select("feature_id", "iso_a3", "name", "value")
    scaled = with_bounds(joined, joined.where(F.col("value") > 0), "value")
    placed = scaled.select(
        "feature_id", "iso_a3", "name", "value", log_position("value", F.col("_lo"), F.col("_hi")).alias("position")
    )
    return placed.withColumn("stop", colour_stop(F.col("position")))


def region_snapshot_all_days(panel: DataFrame, features: DataFrame, measure: str) -> DataFrame:
    """The whole-world snapshot of a measure for every (feature, panel date).

    Every feature needs a row for every date, with or without data.  The
    distinct dates form one sorted array, built with per-task partial sets
    and bounded by the number of days the panel covers, as a lazy scalar
    subquery; each feature explodes it, so the grid needs no cross join and
    an outlying date adds one day, not a calendar span.  Per-date scale
    bounds join back on the date.
    """
    check_measure(measure)
    regions = _region_keys(features).select("feature_id", "iso_a3")
    days = panel.select(F.array_sort(F.collect_set("date"))).scalar()
    grid = regions.select("feature_id", "iso_a3", F.explode(days).alias("date"))
    data = panel.select("iso_code", "date", F.col(measure).alias("value"))
    code = F.when(F.col("iso_a3") != PLACEHOLDER_CODE, F.col("iso_a3"))
    joined = (
        grid.withColumn("iso_code", code)
        .join(data, ["iso_code", "date"], "left")
        .select("feature_id", "date", "value")
    )
    bounds = joined.where(F.col("value") > 0).groupBy("date").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    with_bounds = joined.join(bounds, "date", "left")
    position = log_position("value", F.col("lo"), F.col("hi"))
    return with_bounds.select(
        "feature_id", "date", "value", position.alias("position"), colour_stop(position).alias("stop")
    )


def write_snapshots_by_date(snapshots: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the per-day snapshots partitioned by date, so a day's map reads one folder."""
    snapshots.repartition("date").write.mode(mode).partitionBy("date").parquet(path)


def unmatched_codes(panel: DataFrame, features: DataFrame) -> DataFrame:
    """Codes found only in the panel (data_only) or only on the map (map_only)."""
    data = panel.groupBy(F.col("iso_code").alias("code")).agg(F.count(F.lit(1)).alias("data_rows"))
    codes = _region_keys(features).where(F.col("iso_a3").isNotNull() & (F.col("iso_a3") != PLACEHOLDER_CODE))
    mapped = codes.groupBy(F.col("iso_a3").alias("code")).agg(F.count(F.lit(1)).alias("features"))
    both = data.join(mapped, "code", "full_outer")
    side = F.when(F.col("features").isNull(), F.lit("data_only")).otherwise(F.lit("map_only"))
    return both.where(F.col("features").isNull() | F.col("data_rows").isNull()).select(
        "code",
        side.alias("side"),
        F.coalesce("features", F.lit(0)).cast("bigint").alias("features"),
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
    )
