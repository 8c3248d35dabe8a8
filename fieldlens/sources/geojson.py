"""Map features from GeoJSON files of any size.

A file holds one ``FeatureCollection``, possibly wrapped in a JavaScript
assignment (``var map = {...};``).  It is read in pieces that end at a closing
brace, so that one file spreads over many tasks.  Running totals of quotes and
braces tell which pieces belong to a feature; only these meet again, and each
feature is parsed on its own.  Properties are read as a text map and coordinates
are kept as JSON text, since polygons and multipolygons nest to different depths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.operators.numbering import LINE, keep_lines

FEATURE_SCHEMA = (
    "struct<type: string, id: string, properties: map<string, string>, "
    "geometry: struct<type: string, coordinates: string>>"
)
#: Text before an object (other members, whose strings may hold braces), then the object.
FIRST_OBJECT = r'(?s)^(?:[^"{]++|"(?:[^"\\]++|\\.)*+")*+(\{.*)$'


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def _running_total(pieces: DataFrame, value: Column, output: str) -> DataFrame:
    """Add ``output``, the sum of ``value`` from the file's start up to and including each piece.

    Every block of a file is summed on its own; one line per block carries over.
    """
    pieces = pieces.withColumn("_value", value.cast("long"))
    blocks = pieces.groupBy("file", "block").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("file", "block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    so_far = F.sum("_value").over(Window.partitionBy("file", "block").orderBy(LINE).rowsBetween(Window.unboundedPreceding, 0))
    return pieces.join(before, ["file", "block"]).withColumn(output, F.col("_before") + so_far).drop("_value", "_before")


def _objects(pieces: DataFrame) -> DataFrame:
    """(file, number, text) of every object directly inside the files' outermost one, in order from 0."""
    bare = F.regexp_replace("value", r"(?s)\\.", "")
    quotes = _count(bare, '"')
    pieces = _running_total(pieces, quotes, "quotes")
    # a piece may begin or end inside a string that holds a brace
    opened = F.when((F.col("quotes") - quotes) % 2 == 1, F.lit('"')).otherwise(F.lit(""))
    outside = F.regexp_replace(F.concat(opened, bare), r'"[^"]*("|\z)', "")
    closes = F.col("quotes") % 2 == 0
    pieces = _running_total(pieces, _count(outside, "{") - closes.cast("int"), "depth")
    ends = (closes & (F.col("depth") == 1)).cast("int")
    pieces = _running_total(pieces, ends, "ended").withColumn("number", F.col("ended") - ends)
    in_order = F.array_sort(F.collect_list(F.struct("block", LINE, "value")))
    text = F.concat(F.array_join(F.transform(in_order, lambda piece: piece["value"]), "}"), F.lit("}"))
    return pieces.groupBy("file", "number").agg(text.alias("text"))


def read_geojson_features(spark: SparkSession, path: str, id_property: str = "id") -> DataFrame:
    """(feature_id, properties, geometry) for every feature of the files at ``path``.

    The feature's ``id`` is used when present, else the ``id_property`` property,
    else the file name and the feature's place among the objects of its collection.
    """
    pieces = spark.read.text(path, lineSep="}").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    objects = _objects(keep_lines(pieces))
    # the first text begins with the brace of the collection itself
    inner = F.when(F.col("number") == 0, F.regexp_replace("text", r"^[^{]*\{", "")).otherwise(F.col("text"))
    features = objects.select("file", "number", F.from_json(F.regexp_extract(inner, FIRST_OBJECT, 1), FEATURE_SCHEMA).alias("f"))
    untyped = F.col("f.type").isNull() & (F.col("f.properties").isNotNull() | F.col("f.geometry").isNotNull())
    fallback = F.concat_ws("#", F.element_at(F.split("file", "/"), -1), F.col("number").cast("string"))
    feature_id = F.coalesce(F.col("f.id"), F.try_element_at(F.col("f.properties"), F.lit(id_property)), fallback)
    return features.where((F.col("f.type") == "Feature") | untyped).select(
        feature_id.alias("feature_id"), F.col("f.properties").alias("properties"), F.col("f.geometry").alias("geometry")
    )
