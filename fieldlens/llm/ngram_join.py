"""Find documents that share most of their word n-grams (Jaccard similarity join)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.llm.components import connected_components
from fieldlens.llm.signature_tree import linked_sets
from fieldlens.llm.storage import new_folder, store
from fieldlens.llm.word_hash import WHITE_SPACE, WordHasher, distinct, mix, multipliers
from fieldlens.llm.worker_memory import released

#: Min-hash values that form one band key.
BAND_ROWS = 3
#: Bands whose groups are searched first, before the labels can spare work.
FIRST_BANDS = 3


def band_count(similarity: float, miss_rate: float) -> int:
    """Bands needed for a pair at the threshold to share none of them at ``miss_rate`` or less."""
    if similarity >= 1:
        return FIRST_BANDS
    return max(FIRST_BANDS, math.ceil(math.log(miss_rate) / math.log(1 - similarity**BAND_ROWS)))


def shingle_sets(hasher: WordHasher, column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted distinct n-gram hashes; a shorter text is one n-gram."""
    weights = multipliers(words)
    for _, hashes, bounds in hasher.slices(column):
        grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            grams += hashes[i : i + len(grams)] * weights[i]
        grams = mix(grams)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - begin >= words:
                yield distinct(grams[begin : end - words + 1])
            elif end > begin:
                short = (hashes[begin:end] * weights[: end - begin]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(end - begin)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _band_keys(grams: np.ndarray, factors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    upper = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(upper), 2048):
        np.minimum(least, (upper[i : i + 2048, None] * factors).min(axis=0), out=least)
    rows = least.astype(np.uint64).reshape(-1, BAND_ROWS)
    return mix((rows * weights).sum(axis=1, dtype=np.uint64) + np.arange(len(rows), dtype=np.uint64))


def _signer(words: int, bands: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        factors = (multipliers(bands * BAND_ROWS, 3) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        weights = multipliers(BAND_ROWS, 2)
        for batch in released(batches):
            size, first, second, keys = [], [], [], []
            for grams in shingle_sets(hasher, batch.column(1), words):
                size.append(len(grams))
                first.append(grams.sum(dtype=np.uint64))
                second.append(np.bitwise_xor.reduce(grams * (grams | np.uint64(1))))
                if len(grams):
                    keys.append(_band_keys(grams, factors, weights))
            counts = np.array(size, np.int64)
            offsets = np.concatenate([[0], np.cumsum((counts > 0) * bands)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts),
                    pa.array(np.array(first, np.uint64).view(np.int64)),
                    pa.array(np.array(second, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64))),
                ],
                ["doc_id", "n_shingles", "sum_hash", "xor_hash", "bands"],
            )

    return sign


def _set_packer(words: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in released(batches):
            grams = [g.tobytes() for g in shingle_sets(hasher, batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary())], ["doc", "grams"])

    return pack


def _link_finder(threshold: Fraction) -> Callable:
    def find(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc")
        sets = [np.frombuffer(x, np.uint64) for x in group["grams"]]
        # two parts meet here only for the pairs between them
        sides = group["part"].to_numpy() if (group["low"] < group["high"]).any() else None
        left, right = linked_sets(sets, group["label"].to_numpy(), threshold, sides)
        docs = group["doc"].to_numpy()
        return pd.DataFrame({"a": docs[left], "b": docs[right]})

    return find


def _search(members: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Run the signature-tree join for every pair of parts (bucket, low, high) of ``members``."""
    return (
        members.join(sets, "doc")
        .groupBy("bucket", "low", "high")
        .applyInPandas(_link_finder(threshold), "a long, b long")
    )


def _largest_kin(members: DataFrame) -> DataFrame:
    """The largest set of rows of each bucket that need not meet each other, where there are others."""
    return (
        members.groupBy("bucket", "rows", "kin").agg(F.count("*").alias("n"))
        .groupBy("bucket", "rows")
        .agg(
            F.max_by("kin", F.struct("n", "kin")).alias("main"),
            F.max("n").alias("main_rows"),
            F.count("*").alias("kins"),
        )
        .filter("kins > 1").select("bucket", "main", "main_rows", (F.col("rows") - F.col("main_rows")).alias("other_rows"))
    )


def _pairs_of_parts(members: DataFrame, largest: DataFrame, group_rows: int) -> DataFrame:
    """Deal every bucket over parts and list the pairs of parts in which each document is searched.

    Rows of the same ``kin`` need not meet. So the parts of a bucket's largest kin
    meet only those of the other rows, which meet each other too. Two documents of
    different kin meet in exactly one pair.
    """
    whole = F.col("rows") <= group_rows
    in_main = F.col("kin").eqNullSafe(F.col("main"))
    main_parts = F.ceil(F.col("main_rows") / group_rows)
    other_parts = F.ceil(F.col("other_rows") / group_rows)
    number = F.xxhash64("doc", "bucket")
    zero = F.lit(0).cast("long")
    part = F.when(whole, zero).when(in_main, other_parts + F.pmod(number, main_parts)).otherwise(F.pmod(number, other_parts))
    last = F.when(whole, zero).when(in_main, other_parts - 1).otherwise(other_parts + main_parts - 1)
    return (
        members.join(largest, "bucket")
        .select("bucket", "doc", "label", part.alias("part"), F.explode(F.sequence(zero, last)).alias("met"))
        .select("bucket", "doc", "label", "part", F.least("part", "met").alias("low"), F.greatest("part", "met").alias("high"))
    )


def _sharing_rare_grams(crowd: DataFrame, sets: DataFrame, threshold: Fraction, folder: str) -> DataFrame:
    """Buckets of documents that share one of their rarest n-grams, in place of overfull ones.

    With each document's n-grams ordered from rare to frequent, the first one that a
    linked pair shares stands so early that enough others can follow it: in the
    smaller set among the first that ``leads`` marks, in the larger among those
    kept here. So every link is found, while documents that share a template, but
    too little for a link, don't meet: their own n-grams come first.
    """
    size = F.expr("int(length(grams) div 8)")
    grams = crowd.join(sets, "doc").select(
        "doc", "label", size.alias("size"),
        F.explode(F.transform(F.sequence(F.lit(1), size), lambda k: F.xxhash64(F.substring("grams", k * 8 - 7, F.lit(8))))).alias("bucket"),
    )
    shared = grams.groupBy("bucket").agg(F.count("*").alias("documents")).filter("documents > 1")
    # counted from the frequent end, where n-grams without a partner need no place
    place = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("documents"), F.desc("bucket")))
    num, den = threshold.numerator, threshold.denominator
    early = store(
        grams.join(shared, "bucket").withColumn("place", place).filter(F.col("place") * den >= F.col("size") * num)
        .select("bucket", "doc", "label", (F.col("place") * (num + den) >= F.col("size") * 2 * num).alias("leads")),
        f"{folder}/rare-grams",
    )
    # n-grams of the same documents make one bucket
    buckets = (
        early.groupBy("bucket")
        .agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64("doc", "leads")).alias("same"),
             F.min("label").alias("least"), F.max("label").alias("most"), F.bool_or("leads").alias("led"))
        .filter("least < most and led").groupBy("rows", "same").agg(F.min("bucket").alias("bucket"))
    )
    return early.join(buckets, "bucket").select("bucket", "doc", "rows", "label", F.when(F.col("leads"), F.col("label")).alias("kin"))


def _remaining_searches(labelled: DataFrame, sets: DataFrame, threshold: Fraction, group_rows: int, folder: str) -> DataFrame:
    """All searches that can still link documents of different labels, as (bucket, low, high) with their rows."""
    members = labelled.withColumn("kin", F.col("label"))
    largest = store(_largest_kin(members), f"{folder}/largest")
    overfull = largest.filter(F.col("other_rows") > group_rows)
    searches = _pairs_of_parts(members, largest.filter(F.col("other_rows") <= group_rows), group_rows)
    if overfull.isEmpty():
        return searches
    crowd = store(labelled.join(overfull, "bucket", "left_semi").select("doc", "label").distinct(), f"{folder}/crowd")
    rare = _sharing_rare_grams(crowd, sets, threshold, folder)
    return searches.unionByName(_pairs_of_parts(rare, _largest_kin(rare), group_rows))


def similar_documents(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-9,
    group_rows: int = 1000,
) -> DataFrame:
    """Group documents whose sets of word n-grams have Jaccard ``similarity`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest doc_id reachable over links). Words are runs of
    characters other than white space, A-Z lower-cased; a text with fewer than
    ``words`` words is one n-gram. A null or empty text has no n-grams and stays
    alone; a null doc_id links with nothing; rows that share a doc_id count as
    one document.

    Signature trees do the join: documents are leaves with a bitmap of their
    n-grams, inner nodes hold OR-combined bitmaps and size ranges, and a dual
    traversal drops node pairs whose largest possible overlap is too small.
    Min-hash bands decide which documents meet in a tree, so that a pair at the
    threshold is missed at ``miss_rate`` at most. Identical sets join as one
    leaf. A bucket beyond ``group_rows`` documents is dealt over several trees,
    other ones in each band. Afterwards all of a bucket is dealt over parts of that
    size and two parts at a time are searched, except pairs within the largest
    component: large groups of near copies stay whole without comparing all their
    pairs. Where more than ``group_rows`` documents of a bucket are outside that
    component, as with a template that many texts share without being similar
    enough, its documents meet by their rarest n-grams instead.
    """
    folder = new_folder(docs.sparkSession, "ngram-join")
    threshold = Fraction(str(similarity))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = store(
        texts.mapInArrow(
            _signer(words, band_count(similarity, miss_rate)),
            "doc_id long, n_shingles long, sum_hash long, xor_hash long, bands array<long>",
        ),
        f"{folder}/signed",
    )
    same_set = ["n_shingles", "sum_hash", "xor_hash"]
    classes = store(
        signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("doc")),
        f"{folder}/classes",
    )
    leaves = signed.withColumn("doc", F.col("doc_id")).join(classes, [*same_set, "doc"])
    keys = store(leaves.select("doc", F.posexplode("bands").alias("band", "bucket")).distinct(), f"{folder}/keys")
    shared = keys.groupBy("bucket").agg(F.count("*").alias("rows")).filter("rows > 1")
    members = store(keys.join(shared, "bucket"), f"{folder}/members")
    sets = store(
        texts.join(members.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(
            _set_packer(words), "doc long, grams binary"
        ),
        f"{folder}/sets",
    )

    parts = F.ceil(F.col("rows") / group_rows)
    own_part = F.pmod(F.xxhash64("doc", "bucket"), parts)
    first = members.filter(F.col("band") < FIRST_BANDS).select(
        "bucket", "doc", F.col("doc").alias("label"), *(own_part.alias(name) for name in ("part", "low", "high"))
    )
    links = store(_search(first, sets, threshold), f"{folder}/links-first")
    labels = store(connected_components(links, f"{folder}/first"), f"{folder}/labels")

    labelled = members.join(labels.withColumnRenamed("node", "doc"), "doc", "left").select(
        "bucket", "doc", "rows", F.coalesce("component", "doc").alias("label")
    )
    rest = _remaining_searches(labelled, sets, threshold, group_rows, folder)
    links = links.unionAll(store(_search(rest, sets, threshold), f"{folder}/links-rest"))
    found = connected_components(links, f"{folder}/all")
    groups = store(
        classes.join(found.withColumnRenamed("node", "doc"), "doc", "left")
        .select(*same_set, F.coalesce("component", "doc").alias("component_id")),
        f"{folder}/groups",
    )
    return signed.join(groups, same_set, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of similar ones.

    Columns stay as they are; ``options`` go to :func:`similar_documents`.
    """
    copies = similar_documents(docs, **options).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
