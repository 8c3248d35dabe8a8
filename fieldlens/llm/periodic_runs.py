"""Find stretches of text that repeat themselves at once, and collapse them to one copy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.batches import slices_by_bytes

SLICE_BYTES = 4 << 20


def lyndon_groups(word: list[int]) -> tuple[list[int], list[int]]:
    """Length of the longest Lyndon word that starts at each place, and a number for that word.

    This is the grouping phase of Baier's suffix sorter. Suffixes start in groups
    by first word; groups are taken from the highest to the lowest, and each of
    their suffixes lengthens the nearest lower suffix before it, which moves to a
    group of its own kind. When no group is left, suffixes are grouped by the
    Lyndon words they start with. A group is numbered by its first rank, so that
    moving suffixes to the upper end of their group keeps all numbers in order.
    """
    size = len(word)
    group_size, first_of, members = [0] * size, [0] * size, [[]] * size
    length, before = [1] * size, [-1] * size
    places: dict[int, list[int]] = {}
    for place, value in enumerate(word):
        places.setdefault(value, []).append(place)
    group, rank = [0] * size, 0
    for value in sorted(places):
        found = places[value]
        group_size[rank], members[rank], first_of[rank + len(found) - 1] = len(found), found, rank
        for place in found:
            group[place] = rank
        rank += len(found)
    while rank:
        rank = first_of[rank - 1]
        longer: dict[int, int] = {}
        own = 0
        for place in members[rank]:
            if group[place] != rank:
                continue
            own = length[place]
            lower = place - 1
            while lower >= 0 and group[lower] >= rank:
                lower = before[lower]
            before[place] = lower
            if lower >= 0:
                longer[lower] = longer.get(lower, 0) + 1
        moving: dict[tuple[int, int], list[int]] = {}
        for place, copies in longer.items():
            length[place] += copies * own
            moving.setdefault((copies, group[place]), []).append(place)
        for copies, old in sorted(moving, reverse=True):
            moved = moving[copies, old]
            end = old + group_size[old]
            new = end - len(moved)
            group_size[old] -= len(moved)
            group_size[new], members[new], first_of[end - 1] = len(moved), moved, new
            if new > old:
                first_of[new - 1] = old
            for place in moved:
                group[place] = new
    return length, group


def _extended_roots(word: list[int], lengths: list[int], groups: list[int], copies: int, least: int) -> Iterator[tuple[int, int, int]]:
    """Extend each chain of equal neighbouring Lyndon words to the run around it."""
    length, group = np.array(lengths, np.int64), np.array(groups, np.int64)
    place, size = np.arange(len(word)), len(word)
    following = place + length
    again = np.zeros(size, bool)
    inside = following < size
    again[inside] = group[following[inside]] == group[inside]
    earlier = place - length
    opens = (earlier < 0) | (group[earlier] != group)
    for start in np.flatnonzero(again & opens).tolist():
        period = lengths[start]
        end = start + period
        while end < size and groups[end] == groups[start]:
            end += period
        while end < size and word[end] == word[end - period]:
            end += 1
        while start and word[start - 1] == word[start - 1 + period]:
            start -= 1
        if end - start >= max(least, copies * period):
            yield start, end - start, period


def runs_of(word: list[int], copies: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """All runs of ``word`` as (start, length, smallest period), sorted by start and period.

    Under the usual or the reversed order of words, a run of ``copies`` periods, at
    least three, holds equal Lyndon words side by side, so both orders are grouped.
    """
    found: set[tuple[int, int, int]] = set()
    for order in (word, [-value for value in word]):
        found.update(_extended_roots(word, *lyndon_groups(order), copies, least))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repetitive_parts(word: np.ndarray, gram: int) -> list[tuple[int, int]]:
    """Stretches of which every ``gram`` words in a row stand elsewhere in the text as well."""
    if len(word) <= gram:
        return []
    grams = np.zeros(len(word) - gram + 1, np.uint64)
    for k in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + word[k : k + len(grams)].astype(np.uint64)
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    if not same.any():
        return []
    repeated = np.zeros(len(grams) + 2, np.int8)
    repeated[order[1:][same] + 1] = 1
    repeated[order[:-1][same] + 1] = 1
    edges = np.flatnonzero(np.diff(repeated))
    return [(a, b + gram - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)]


def text_runs(text: str, copies: int, least: int) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text and the text without the repeats in them."""
    words = text.encode().split()  # bytes split at ASCII white space alone
    numbers: dict[bytes, int] = {}
    word = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    # this many of a run's words in a row stand there again one period on, so no run leaves these parts
    gram = min(max(least, copies * period) - period for period in range(1, max(2, least)))
    found = []
    for begin, end in _repetitive_parts(word, gram):
        found += [(begin + start, length, period) for start, length, period in runs_of(word[begin:end].tolist(), copies, least)]
    if found:
        kept = np.ones(len(words), bool)
        for start, length, period in found:
            kept[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(kept).tolist()]
    return sorted(found, key=lambda run: (run[0], run[2])), b" ".join(words).decode()


def _finder(copies: int, least: int) -> Callable:
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, 1, SLICE_BYTES):
                results = [text_runs(text or "", copies, least) for text in part.column(1).to_pylist()]
                runs = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found, _ in results]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(runs, pa.list_(run_type)), pa.array([text for _, text in results], pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    return find


def collapse_runs(docs: DataFrame, copies: int = 4, least_words: int = 6) -> DataFrame:
    """Find the periodic runs of every text and drop all but their first period.

    A run is a stretch of words equal to those ``period`` words before them, which
    no neighbouring word extends; it counts from ``copies`` periods and
    ``least_words`` words on. Words stand between ASCII white space and are
    compared as they are. Runs may overlap; a word goes if any run repeats it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: doc_id, runs (array of start, length and period in words,
    by start and period) and collapsed (the words that stay, between single
    spaces). Null, empty and blank texts have no runs and an empty text; null and
    repeated doc_ids keep their rows. Each text is handled whole, in one task.
    """
    if copies < 3:
        raise ValueError("a run needs at least three copies")
    columns = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _finder(copies, least_words), f"doc_id long, {columns}"
    )


def _stronger(a: Column, b: Column) -> Column:
    """-1 where run ``a`` has more copies than ``b``, or as many and comes first; else 1, or 0 for the same run."""
    more = a["length"] * b["period"] - b["length"] * a["period"]
    return F.coalesce(*[F.nullif(F.signum(x).cast("int"), F.lit(0)) for x in (-more, a["start"] - b["start"], a["period"] - b["period"])], F.lit(0))


def run_summary(found: DataFrame) -> DataFrame:
    """One line per document of :func:`collapse_runs`, with digests to compare results by.

    Returns doc_id, n_runs, the run with most copies (start, length, period and
    exponent_milli, thousandths of its copies; null without one), runs_sha256 (of
    all runs as lines ``start,length,period``) and collapsed_sha256.
    """
    best = F.get(F.array_sort("runs", _stronger), F.lit(0))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
