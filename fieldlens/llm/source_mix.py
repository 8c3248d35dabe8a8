"""Mix sources to target weights, block by block, without drifting from the targets."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import re
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.running_totals import add_start
from fieldlens.llm.storage import in_order, new_folder, store
from fieldlens.llm.word_hash import mix
from fieldlens.llm.worker_memory import released

WORD = r"[^\x20\x09-\x0D]+"
#: From this many slots on, draws follow the normal curve; numpy draws exactly below.
DRAWN_EXACTLY = 10**9


def source_targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Share the total size by weight, no source above ``most`` times its own size.

    What a capped source cannot take goes to the others by weight, until none is
    above its cap.
    """
    caps = [most * size for size in sizes]
    targets = [0.0] * len(sizes)
    left, open_sources = float(sum(sizes)), set(range(len(sizes)))
    while open_sources:
        weight = sum(weights[k] for k in open_sources)
        full = {k for k in open_sources if left * weights[k] / weight >= caps[k]}
        if not full:
            for k in open_sources:
                targets[k] = left * weights[k] / weight
            break
        for k in full:
            targets[k] = caps[k]
        left -= sum(caps[k] for k in full)
        open_sources -= full
    return targets


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of 0 to ``size`` - 1, computed for single indexes.

    A four-round Feistel network permutes the next power of four; results beyond
    ``size`` are permuted again until they fall inside.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(4, dtype=np.uint64) + np.uint64(key % 2**63))
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(size)]
    return out.astype(np.int64)


def draw_without_return(counts: np.ndarray, wanted: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``wanted`` slots each source gets when all are drawn from ``counts``.

    Above ``DRAWN_EXACTLY`` slots each source's number follows the normal curve that
    the exact one then has to less than a slot in its width.
    """
    left = int(counts.sum())
    if left < DRAWN_EXACTLY:
        return rng.multivariate_hypergeometric(counts, wanted, method="marginals")
    part = np.zeros_like(counts)
    for k, own in enumerate(counts.tolist()):
        share = own / max(1, left)
        spread = math.sqrt(max(0.0, wanted * share * (1 - share) * (1 - wanted / max(1, left))))
        drawn = round(wanted * share + spread * rng.standard_normal())
        part[k] = min(own, wanted, max(0, wanted - (left - own), drawn))
        wanted, left = wanted - int(part[k]), left - own
    return part


def shard_counts(slots: np.ndarray, shard: int, shards: int, shard_slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Source counts of one output shard and how many slots each source filled before it.

    Counts are multinomial draws conditioned on the totals ``slots``, so all
    shards together take exactly those. Halving the range of shards again and
    again gives any shard its counts without looking at the others.
    """
    before, counts, low, high = np.zeros_like(slots), slots.copy(), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        part = draw_without_return(counts, (middle - low) * shard_slots, np.random.default_rng([seed, low, high]))
        if shard < middle:
            counts, high = part, middle
        else:
            before, counts, low = before + part, counts - part, middle
    return before, counts


def _drawer(sizes: np.ndarray, wanted: np.ndarray, block_words: int, shards: int, shard_slots: int, seed: int) -> Callable:
    blocks = -(-sizes // block_words)
    rounds, rest = np.divmod(wanted, np.maximum(1, sizes))
    slots = rounds * blocks - (-rest // block_words)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in released(batches):
            for shard in batch["id"]:
                before, counts = shard_counts(slots, int(shard), shards, shard_slots, seed)
                parts = []
                for source in np.flatnonzero(counts).tolist():
                    slot = before[source] + np.arange(counts[source])
                    copy, place = np.divmod(slot, blocks[source])
                    block = np.empty(len(slot), np.int64)
                    words = np.full(len(slot), block_words, np.int64)
                    full_blocks = sizes[source] // block_words
                    for turn in np.unique(copy).tolist():
                        own = copy == turn
                        # the last turn takes whole blocks first and a part of one more at the end
                        among = int(blocks[source] if turn < rounds[source] else full_blocks)
                        inside = own & (place < among)
                        block[inside] = permute(place[inside], among, hash((seed, source, turn)))
                        block[own & (place >= among)] = among
                        if turn == rounds[source]:
                            words[own & (place == rest[source] // block_words)] = rest[source] % block_words
                    parts.append(pd.DataFrame({"source_no": source, "block": block, "copy": copy, "words": words}))
                if parts:
                    mixed = pd.concat(parts, ignore_index=True)
                    mixed = mixed.iloc[np.random.default_rng([seed, int(shard)]).permutation(len(mixed))]
                    yield mixed.assign(shard=shard, place=np.arange(len(mixed)))[
                        ["shard", "place", "source_no", "block", "copy", "words"]
                    ]

    return draw


class Mixture:
    """The plan of a mix: which blocks of which source fill each output shard.

    ``docs`` (needs ``doc_id``, ``text``, ``source``) are packed source by source,
    in doc_id order, into blocks of ``block_words`` words; a word is a run of
    characters other than white space. ``weights`` repeat over the sources in code
    point order, null last. Sources together keep their total size. The same
    input and ``seed`` always give the same mix. Null or empty texts have size 0
    and are never taken; a null doc_id sorts first; repeated rows count each.
    ``row_number`` names a column that tells the rows apart; ``pieces`` carry it.

    Sources are categories: their sizes and targets are held on the driver, and
    more than ``max_sources`` are an error.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: tuple[float, ...] = (1, 2, 3),
        most: float = 3.0,
        block_words: int = 512,
        shard_slots: int = 4096,
        seed: int = 0,
        max_sources: int = 100_000,
        row_number: str | None = None,
    ) -> None:
        spark = docs.sparkSession
        self.folder = new_folder(spark, "source-mix")
        size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
        number = [F.col(row_number).alias("row_number")] if row_number else []
        sized = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"),
            F.xxhash64("text").alias("text_hash"), *number,
        )
        # rows that share a doc_id keep their order however the input is partitioned
        ordered = store(in_order(sized, "source", "doc_id", "text_hash").drop("text_hash"), f"{self.folder}/sizes")
        totals = ordered.groupBy("source").agg(F.sum("size").alias("size")).limit(max_sources + 1).collect()
        if len(totals) > max_sources:
            raise ValueError(f"more than {max_sources} distinct sources")
        totals.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
        sizes = [row["size"] for row in totals]
        targets = source_targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], most)
        plan = [(row["source"], k, row["size"], targets[k]) for k, row in enumerate(totals)]
        sources = spark.createDataFrame(plan, "source string, source_no int, source_size long, target double")
        same = ordered["source"].eqNullSafe(sources["source"])
        self.docs = add_start(
            ordered.join(F.broadcast(sources), same).drop(sources["source"]), "size", "source_no"
        )
        wanted = np.minimum(np.rint(targets).astype(np.int64), (most * np.array(sizes, np.int64)).astype(np.int64))
        sizes = np.array(sizes, np.int64)
        rounds, rest = np.divmod(wanted, np.maximum(1, sizes))
        slots = int((rounds * -(-sizes // block_words) - (-rest // block_words)).sum())
        shards = -(-slots // shard_slots)
        self.blocks = store(
            spark.range(0, shards, numPartitions=max(1, min(shards, 10_000))).mapInPandas(
                _drawer(sizes, wanted, block_words, shards, shard_slots, seed),
                "shard long, place long, source_no int, block long, copy long, words long",
            ),
            f"{self.folder}/blocks",
        )
        block = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)))
        names = ["position", *(["row_number"] if row_number else [])]
        pieces = self.docs.filter("size > 0").select(*names, "source_no", "start", "size", block.alias("block"))
        begin = F.greatest(F.col("start"), F.col("block") * block_words)
        end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("words"))
        self.pieces = (
            pieces.join(self.blocks, ["source_no", "block"])
            .select(*names, "copy", (begin - F.col("start")).alias("begin"), (end - F.col("start")).alias("end"))
            .filter("begin < end")
        )

    def taken(self) -> DataFrame:
        """One row per document: doc_id, source, size, source_size, target, taken (words, repeats counted)."""
        taken = self.pieces.groupBy("position").agg(F.sum(F.col("end") - F.col("begin")).alias("taken"))
        return self.docs.join(taken, "position", "left").select(
            "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
        )


def _cut(text: str, pieces: list[tuple[int, int]], size: int) -> str:
    """The words of ``text`` from each begin to its end, with the white space between them."""
    merged: list[list[int]] = []
    for begin, end in sorted(pieces):
        if merged and merged[-1][1] == begin:
            merged[-1][1] = end
        else:
            merged.append([begin, end])
    if merged == [[0, size]]:
        return text
    words = [m.span() for m in re.finditer(WORD, text)]
    return "\n".join(text[words[begin][0] : words[end - 1][1]] for begin, end in merged)


def _cutter(text_at: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            row, pieces, sizes = batch.columns
            columns = row.flatten()
            rows = zip(columns[text_at].to_pylist(), pieces.to_pylist(), sizes.to_pylist(), strict=True)
            text = [_cut(t, [(p["begin"], p["end"]) for p in taken], size) for t, taken, size in rows]
            columns[text_at] = pa.array(text, columns[text_at].type)
            yield pa.RecordBatch.from_arrays(columns, [field.name for field in row.type])

    return cut


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of a :class:`Mixture`, each as often as it was taken, with the columns of ``docs``.

    A document taken repeatedly gives one row per copy; where only some of its
    blocks were taken, its text is cut to their words. ``n_chars``, if present,
    follows the text. Every row counts on its own, also without a ``doc_id`` or
    with one that other rows share.
    """
    folder = new_folder(docs.sparkSession, "mixed-documents")
    # the columns of docs stay inside "row", apart from those added here
    rows = store(docs.select(F.monotonically_increasing_id().alias("row_number"), F.struct("*").alias("row")), f"{folder}/rows")
    keys = rows.select("row_number", "row.doc_id", "row.text", "row.source")
    pieces = Mixture(keys, row_number="row_number", **options).pieces
    copies = pieces.groupBy("row_number", "copy").agg(F.collect_list(F.struct("begin", "end")).alias("pieces"))
    size = F.regexp_count("row.text", F.lit(WORD))
    taken = rows.join(copies.drop("copy"), "row_number").select("row", "pieces", size.alias("size"))
    mixed = taken.mapInArrow(_cutter(docs.columns.index("text")), docs.schema)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed
