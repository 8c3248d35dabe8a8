"""Find vectors of other labels that score almost as high as an anchor's positives."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.llm.storage import new_folder, store

#: Dimensions whose bits make up one byte, and so one entry of an anchor's table.
GROUP = 8
#: Anchors and candidates scored at once; their tables stay in the processor's cache.
ANCHORS_AT_ONCE = 64
#: Longest quantised vector, squared: a hundred times any inner product still fits a 64-bit integer.
MOST_SQUARED = 2.0**56


def _quantise(scale: int) -> Callable:
    def quantise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = [np.floor(scale * np.asarray(x, np.float64)).astype(np.int32).tobytes() for x in batch["embedding"]]
            yield batch.drop(columns="embedding").assign(vector=whole)

    return quantise


def _matrix(packed: pd.Series) -> np.ndarray:
    """Vectors as rows, filled up with zeros to whole groups of dimensions."""
    rows = np.stack([np.frombuffer(x, np.int32) for x in packed]).astype(np.int64)
    return np.pad(rows, ((0, 0), (0, -rows.shape[1] % GROUP)))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of dimensions and each byte, the sum of the anchors' components that its bits choose."""
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    return np.stack([bits @ anchors[:, k : k + GROUP].T for k in range(0, anchors.shape[1], GROUP)])


def bit_planes(candidates: np.ndarray) -> np.ndarray:
    """The candidates' bits, highest plane (the sign) first, as bytes of one group of dimensions each."""
    planes = int(max(candidates.max(initial=0), -1 - candidates.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((candidates >> k & 1).astype(np.uint8), axis=1) for k in range(planes - 1, -1, -1)])


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of candidates (rows) and anchors, by looking up each byte of each plane and shifting."""
    tables = subset_sums(anchors)
    total = np.zeros((planes.shape[1], len(anchors)), np.int64)
    found = np.empty_like(total)
    for number, plane in enumerate(planes):
        total <<= 1
        for table, chosen in zip(tables, plane.T, strict=True):
            np.take(table, chosen, axis=0, out=found, mode="clip")
            # in two's complement the sign plane counts negatively
            np.subtract(total, found, out=total) if number == 0 else np.add(total, found, out=total)
    return total


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame, count: int) -> Iterator[tuple]:
    """The best rows of the same label for each anchor."""
    by_label = dict(list(rows.groupby("label")))
    for label, group in anchors.groupby("label"):
        if label not in by_label:
            continue
        others = by_label[label]
        ids, planes = others["vec_id"].to_numpy(), bit_planes(_matrix(others["vector"]))
        for k in range(0, len(group), ANCHORS_AT_ONCE):
            some = group.iloc[k : k + ANCHORS_AT_ONCE]
            for anchor, score in zip(some["vec_id"], scores(_matrix(some["vector"]), planes).T, strict=True):
                best = np.argsort(-score, kind="stable")[: count + 1]
                best = best[ids[best] != anchor][:count]
                yield from ((anchor, ids[j], score[j]) for j in best)


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame, count: int, percent: tuple[int, int]) -> Iterator[tuple]:
    """For each anchor and positive, the best rows of other labels within the wanted share of its score."""
    ids, labels, planes = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), bit_planes(_matrix(rows["vector"]))
    for k in range(0, len(anchors), ANCHORS_AT_ONCE):
        some = anchors.iloc[k : k + ANCHORS_AT_ONCE]
        found = scores(_matrix(some["vector"]), planes).T
        for anchor, label, positives, score in zip(some["vec_id"], some["label"], some["positives"], found, strict=True):
            other = np.flatnonzero(labels != label)
            order = other[np.argsort(-score[other], kind="stable")]
            falling = -100 * score[order]
            for positive in positives:
                least, most = (share * int(positive["score"]) for share in percent)
                first = int(np.searchsorted(falling, -most))
                for j in order[first : min(first + count, int(np.searchsorted(falling, -least, "right")))]:
                    yield anchor, positive["vec_id"], ids[j], positive["score"], score[j]


def _search(anchors: DataFrame, vectors: DataFrame, blocks: tuple[int, int], find: Callable, columns: list[str]) -> DataFrame:
    """Apply ``find`` to every block of anchors with every block of vectors of the same length."""
    def search(some: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = find(some, rows.sort_values("vec_id")) if len(some) and len(rows) else []
        return pd.DataFrame(list(found), columns=columns).astype("int64")

    def block(number: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(number))

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))

    size = F.length("vector").alias("size")
    left = anchors.select("*", size, block(blocks[0], 1).alias("anchor_block")).select("*", every(blocks[1]).alias("row_block"))
    right = vectors.select("*", size, block(blocks[1], 2).alias("row_block")).select("*", every(blocks[0]).alias("anchor_block"))
    keys = ["size", "anchor_block", "row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, ", ".join(f"{c} long" for c in columns))


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    anchor_rows: int = 2048,
    block_rows: int = 8192,
) -> DataFrame:
    """Mine hard negatives for the ``anchors``, a condition on the columns of ``embeddings``.

    Components become whole numbers, floor(``scale`` * x), and a row's score is its
    exact inner product with the anchor. An anchor's positives are the ``positives``
    best other rows of its label. For each of them, the negatives are the
    ``negatives`` best rows of other labels whose score is between the two
    ``percent`` of the positive's; a positive below zero has none. Higher scores
    come first, then smaller ids. Every anchor meets every row: blocks of
    ``anchor_rows`` with blocks of ``block_rows``, whose best rows are then merged.

    ``embeddings`` needs ``vec_id``, ``label`` (a whole number) and ``embedding``;
    other columns are ignored. Rows without an id or label, or whose vector is null,
    empty, longer than 2^28 / ``scale`` or has null or non-finite components take no
    part. Of rows that share an id, the one with the smallest label and vector
    counts. Vectors of different lengths are not compared.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.
    """
    folder = new_folder(embeddings.sparkSession, "hard-negatives")
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    )
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
    fits = F.coalesce(squared < MOST_SQUARED / scale**2, F.lit(False)) & ~F.isnan(squared)  # null and NaN carry over to the sum
    one_each = rows.where(usable & fits).groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row"))
    vectors = store(
        one_each.select("vec_id", "row.*").mapInPandas(_quantise(scale), "vec_id long, label long, is_anchor boolean, vector binary"),
        f"{folder}/vectors",
    )
    chosen = vectors.where("is_anchor").drop("is_anchor")
    vectors = vectors.drop("is_anchor")
    blocks = max(1, -(-chosen.count() // anchor_rows)), max(1, -(-vectors.count() // block_rows))

    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    found = _search(chosen, vectors, blocks, lambda a, b: _positives(a, b, positives), ["anchor_id", "positive_id", "score"])
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= positives)
    packed = ranked.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("vec_id"), "score")).alias("positives")
    )
    with_positives = store(chosen.join(packed, "vec_id"), f"{folder}/anchors")

    result = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    hard = _search(with_positives, vectors, blocks, lambda a, b: _negatives(a, b, negatives, percent), result)
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        hard.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
