"""Connected components by repeated contraction, on joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.storage import store


def _pairs(left, right, links: DataFrame) -> DataFrame:
    return (
        links.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
        .filter("a <> b")
        .distinct()
    )


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has long columns ``a`` and ``b``; null ends and self-links count
    as no link. Returns ``node`` and ``component``; nodes without a link are
    absent. Every round lets each node join its neighbour of lowest rank, ranks
    being hashes drawn anew, which removes a constant share of the nodes however
    long the chains are. A node's neighbours are never gathered: the minimum is
    aggregated map-side and joins start from stored tables, whose hot keys
    adaptive execution splits.
    """
    links = store(_pairs(F.col("a"), F.col("b"), links), f"{folder}/links-0")
    hops: list[DataFrame] = []
    while not links.isEmpty():
        seed = len(hops)
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(
            links.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        rank = F.xxhash64("other", F.lit(seed))
        best = ends.groupBy("node").agg(F.min_by("other", rank).alias("other"), F.min(rank).alias("rank"))
        joined = F.when(F.col("rank") < F.xxhash64("node", F.lit(seed)), F.col("other")).otherwise(F.col("node"))
        hop = store(best.select("node", joined.alias("to")), f"{folder}/hop-{seed}")
        hops.append(hop)
        left = hop.select(F.col("node").alias("a"), F.col("to").alias("left"))
        right = hop.select(F.col("node").alias("b"), F.col("to").alias("right"))
        links = store(
            _pairs(F.col("left"), F.col("right"), links.join(left, "a").join(right, "b")),
            f"{folder}/links-{seed + 1}",
        )
    if not hops:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = hops[-1]
    for step, hop in reversed(list(enumerate(hops[:-1]))):
        onward = roots.select(F.col("node").alias("to"), F.col("to").alias("root"))
        roots = store(
            hop.join(onward, "to", "left").select("node", F.coalesce("root", "to").alias("to")),
            f"{folder}/roots-{step}",
        )
    smallest = store(roots.groupBy("to").agg(F.min("node").alias("component")), f"{folder}/smallest")
    return roots.join(smallest, "to").select("node", "component")
