"""Feature encoding: frequency indexes, feature arrays, categorical slots, splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.columns import as_column
from fieldlens.operators.numbering import number_in_order

# VectorIndexer's rule: a slot with at most this many distinct values is categorical.
DEFAULT_MAX_CATEGORIES = 21

# Most distinct values of a categorical column whose index is broadcast.
BROADCAST_VALUES = 50_000


def frequency_index(df: DataFrame, column: str) -> DataFrame:
    """(value, count, index): index 0 for the most frequent value, ties by value.

    Values are counted with a partial aggregate. The distinct ones are ordered in
    ranges side by side, so a column with a value for every row can be indexed too.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    ranked = number_in_order(counts, [F.desc("count"), F.asc("value")], "index")
    return ranked.select("value", "count", F.col("index").cast("double").alias("index"))


def apply_index(df: DataFrame, column: str, index: DataFrame, out: str) -> DataFrame:
    """Add ``out``, the index of ``column``'s value.

    The index has one row per distinct value. Up to ``BROADCAST_VALUES`` of
    them are broadcast, so the table itself is not shuffled; a larger index
    is joined by a shuffle, in which adaptive execution splits a hot value.
    """
    lookup = index.select(F.col("value").alias("_value"), F.col("index").alias(out))
    values = lookup.limit(BROADCAST_VALUES + 1).collect()
    if len(values) <= BROADCAST_VALUES:
        lookup = F.broadcast(df.sparkSession.createDataFrame(values, lookup.schema))
    return df.join(lookup, df[column] == lookup["_value"], "left").drop("_value")


def feature_array(columns: list[str]) -> Column:
    """The listed columns as one array<double> feature value."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def slot_categories(df: DataFrame, features: str = "features", max_categories: int = DEFAULT_MAX_CATEGORIES) -> DataFrame:
    """(slot, value, category) for every slot with at most ``max_categories`` values.

    Value 0.0 gets category 0 when present; the others follow in ascending
    order.  Distinct (slot, value) pairs are reduced before any ordering, so
    only categorical slots' few values are ranked.
    """
    pairs = df.select(F.posexplode(features).alias("slot", "value")).distinct()
    sizes = pairs.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= max_categories)
    categorical = pairs.join(sizes.select("slot"), "slot", "left_semi")
    order = Window.partitionBy("slot").orderBy((F.col("value") != F.lit(0.0)).asc(), F.asc("value"))
    return categorical.select(
        F.col("slot").cast("int").alias("slot"),
        "value",
        (F.row_number().over(order) - 1).cast("int").alias("category"),
    )


def hash_uniform(key: str | Column, seed: int) -> Column:
    """A repeatable uniform number in [0, 1) from a row key and a seed.

    It depends only on the key and seed, never on partitioning or labels.
    """
    h = F.xxhash64(F.lit(seed), as_column(key))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def split_side(key: str | Column, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42) -> Column:
    """``train`` or ``test`` by a hash of the key; weights are normalised."""
    train, test = weights
    if train < 0 or test < 0 or train + test <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    share = train / (train + test)
    return F.when(hash_uniform(key, seed) < F.lit(share), F.lit("train")).otherwise(F.lit("test"))
