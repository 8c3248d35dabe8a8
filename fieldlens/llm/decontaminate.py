"""Find benchmark items that stand, whole or slightly edited, in documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.word_hash import PUNCTUATION, WordHasher, mix, multipliers
from fieldlens.llm.worker_memory import released

#: Words of the exact runs that mark where a window may start.
SEED_WORDS = 3
FILTER_BITS = 22
#: Random walks tried first and at most; each doubling halves the misses or better.
FIRST_REPEATS, MOST_REPEATS = 64, 4096


def _row_codes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for i, weight in enumerate(multipliers(length, 4)):
        total += words[i : i + count] * weight
    return mix(total)


def _runs(words: np.ndarray) -> np.ndarray:
    """Hash of the ``SEED_WORDS`` words from each position on."""
    return _row_codes(words, SEED_WORDS)


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some stretch of ``text``, and where it starts."""
    cost = np.zeros(len(text) + 1, np.int64)
    start = np.arange(len(text) + 1)
    steps = np.arange(len(text) + 1)
    for n, word in enumerate(item, 1):
        change = cost[:-1] + (text != word)
        drop = cost[1:] + 1
        best = np.concatenate([[n], np.minimum(change, drop)])
        origin = np.concatenate([[0], np.where(change <= drop, start[:-1], start[1:])])
        # extra words of the text: carry the cheapest cell to its left along
        packed = np.minimum.accumulate((best - steps) * (len(text) + 1) + origin)
        cost, start = packed // (len(text) + 1) + steps, packed % (len(text) + 1)
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end])


class PassageIndex:
    """Benchmark items behind locality-sensitive hashing of their edit-distance embedding.

    A random walk reads a window word by word and, depending on the word, stays
    or moves on at each step; strings a few edits apart give outputs that mostly
    agree (the CGK embedding). Each of several walks is sampled at ``sampled``
    steps, and a window meets an item when one sample agrees. Walks are added until
    ``recall`` of the items are found again after as many edits as allowed.
    """

    def __init__(self, items: list[tuple[int, str | None]], max_edits: float, min_words: int, recall: float, sampled: int):
        hasher = WordHasher(PUNCTUATION)
        texts = pa.array([text for _, text in items], pa.string())
        words = [h[a:b] for _, h, bounds in hasher.slices(texts) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        kept = [(item, w) for (item, _), w in zip(items, words, strict=True) if len(w) >= min_words]
        self.ids = [item for item, _ in kept]
        self.lengths = [len(w) for _, w in kept]
        self.words = [w for _, w in kept]
        self.length = np.array([len(w) for w in self.words], np.int64)
        # so few edits that a run of SEED_WORDS words stays whole
        self.edits = np.minimum((self.length * max_edits).astype(np.int64), -(-(self.length - 2) // SEED_WORDS) - 1)
        # with too few words for edits, an item counts where all its words stand in a row
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for (item, _), w in zip(items, words, strict=True):
            if 0 < len(w) < min_words:
                self.short[len(w)][int(_row_codes(w, len(w))[0])].append(len(self.ids))
                self.ids.append(item)
                self.lengths.append(len(w))
        runs = [_runs(w) for w in self.words] or [np.zeros(0, np.uint64)]
        code = np.concatenate(runs)
        order = np.argsort(code, kind="stable")
        self.run_code = code[order]
        self.run_item = np.repeat(np.arange(len(kept)), [len(r) for r in runs[: len(kept)]])[order]
        self.run_at = np.concatenate([np.arange(len(r)) for r in runs])[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[code >> np.uint64(64 - FILTER_BITS)] = True
        self.sampled = sampled
        self._hash_items(FIRST_REPEATS)
        while self.measured_recall() < recall and self.repeats < MOST_REPEATS:
            self._hash_items(2 * self.repeats)

    def _hash_items(self, repeats: int) -> None:
        """Put every item under its keys of ``repeats`` walks."""
        self.repeats = repeats
        self.tables: dict[int, set[int]] = defaultdict(set)
        for k, w in enumerate(self.words):
            for key in self._keys(w[None, :])[0].tolist():
                self.tables[key].add(k)

    def measured_recall(self, trials: int = 500) -> float:
        """Share of up to ``trials`` items, evenly spread, that are found in texts with as many edits as allowed."""
        chosen = np.flatnonzero(self.edits > 0)
        chosen = chosen[:: max(1, -(-len(chosen) // trials))]
        if not len(chosen):
            return 1.0
        rng = np.random.default_rng(len(chosen))
        texts = []
        for k in chosen.tolist():
            words = self.words[k].tolist()
            for kind in rng.integers(0, 3, self.edits[k]).tolist():
                place = int(rng.integers(0, len(words)))
                # a word is replaced, dropped or put in
                words[place : place + (kind < 2)] = rng.integers(1, 2**63, int(kind != 1)).tolist()
            around = rng.integers(1, 2**63, (2, 20)).tolist()
            texts.append(np.array([*around[0], *words, *around[1]], np.uint64))
        found = self.find(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
        return sum((text, k) in found for text, k in enumerate(chosen.tolist())) / len(chosen)

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        """One key for each window (row) and repeat."""
        rows, length = windows.shape
        steps = 3 * length
        rng = np.random.default_rng([length, self.repeats, self.sampled])
        sampled = np.sort(rng.integers(0, steps, (self.repeats, self.sampled)), axis=1)
        walk = multipliers(self.repeats, 5)[None, :]
        padded = np.concatenate([windows, np.zeros((rows, 1), np.uint64)], axis=1)
        at = np.zeros((rows, self.repeats), np.int64)
        keys = np.full((rows, self.repeats), length, np.uint64) + walk
        for step in range(int(sampled.max()) + 1):
            word = np.take_along_axis(padded, at, axis=1)
            taken = (sampled == step).sum(axis=1)
            for _ in range(int(taken.max())):
                keys = np.where(taken > 0, mix(keys * walk + word), keys)
                taken = taken - 1
            move = mix(word + walk * np.uint64(2 * step + 1)) >> np.uint64(63)
            at = np.minimum(at + move.astype(np.int64), length)
        return keys

    def _windows(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Rows (text, first word, length) where enough runs of an item stand in line.

        An item of n words with k edits keeps at least n - 2 - 3k of its runs,
        shifted by k words at most, so no window within reach is left out.
        """
        runs = _runs(words)
        at = np.flatnonzero(self.filter[runs >> np.uint64(64 - FILTER_BITS)])
        low, high = np.searchsorted(self.run_code, runs[at], "left"), np.searchsorted(self.run_code, runs[at], "right")
        count = high - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        if not len(at):
            return np.zeros((0, 3), np.int64)
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        text = np.searchsorted(bounds, at, "right") - 1
        whole = at + SEED_WORDS <= bounds[text + 1]
        item, begin, text = self.run_item[entry][whole], (at - self.run_at[entry])[whole], text[whole]
        # a line number for each (text, item, begin), with room for every shift between two items
        span = len(words) + 4 * int(self.length.max())
        line, votes = np.unique((text * len(self.words) + item) * (2 * span) + begin + span, return_counts=True)
        text, item = np.divmod(line // (2 * span), len(self.words))
        begin, reach = line % (2 * span) - span, self.edits[item]
        total = np.concatenate([[0], np.cumsum(votes)])
        near = total[np.searchsorted(line, line + 2 * reach, "right")] - total[:-1]
        enough = near >= np.maximum(1, self.length[item] - (SEED_WORDS - 1) - SEED_WORDS * reach)
        # of the begins within reach of each other, the one with most runs stands for all
        best = np.zeros(len(line), np.int64)
        for k in np.flatnonzero(enough).tolist():
            last = np.searchsorted(line, line[k] + 2 * reach[k], "right")
            best[k] = k + int(np.argmax(votes[k:last]))
        best = np.unique(best[enough])
        return np.unique(np.stack([text, begin, self.length[item]], axis=1)[best], axis=0)

    def _find_short(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """First places of the items that are too short for edits."""
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for length, items in self.short.items():
            codes = _row_codes(words, length)
            at = np.flatnonzero(np.isin(codes, np.array(list(items), np.uint64)))
            text = np.searchsorted(bounds, at, "right") - 1
            inside = at + length <= bounds[text + 1]
            for k, place in zip(text[inside].tolist(), at[inside].tolist(), strict=True):
                for item in items[int(codes[place])]:
                    found.setdefault((k, item), (0, place - int(bounds[k])))
        return found

    def find(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """Best (edits, first word) for each (text, item) within the allowed edits."""
        found = self._find_short(words, bounds)
        if not self.words:
            return found
        verified: dict[tuple[int, int], int] = {}
        windows = self._windows(words, bounds)
        for length in np.unique(windows[:, 2]).tolist():
            own = windows[windows[:, 2] == length]
            at = own[:, 1, None] + np.arange(length)
            inside = (at >= bounds[own[:, 0]][:, None]) & (at < bounds[own[:, 0] + 1][:, None])
            cut = np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))
            for (text, begin, _), keys in zip(own.tolist(), self._keys(cut).tolist(), strict=True):
                for item in set().union(*(self.tables.get(k, ()) for k in keys)):
                    reach = int(self.edits[item])
                    if begin <= verified.get((text, item), -1):
                        continue  # the stretch verified last covers this window
                    verified[text, item] = begin + reach
                    low = max(int(bounds[text]), begin - reach)
                    high = min(int(bounds[text + 1]), begin + length + 2 * reach)
                    edits, start = edit_distance(self.words[item], words[low:high])
                    place = (edits, low + start - int(bounds[text]))
                    if edits <= reach and place < found.get((text, item), (edits + 1, 0)):
                        found[text, item] = place
        return found


def _passes(benchmark: DataFrame, max_edits: float, min_words: int, recall: float, sampled: int, items_per_pass: int):
    """One index for every ``items_per_pass`` items, so that its size is bounded."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null").toLocalIterator()
    while items := [tuple(row) for row in islice(rows, items_per_pass)]:
        yield PassageIndex(items, max_edits, min_words, recall, sampled)


def _finder(index: PassageIndex) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION)
        for batch in released(batches):
            docs, items, begins, lengths, edits = [], [], [], [], []
            for first, words, bounds in hasher.slices(batch.column(1)):
                for (text, item), (cost, begin) in index.find(words, bounds).items():
                    docs.append(batch.column(0)[first + text].as_py())
                    items.append(index.ids[item])
                    begins.append(begin)
                    lengths.append(index.lengths[item])
                    edits.append(cost)
            columns = [pa.array(x, pa.int64()) for x in (docs, items, begins, lengths, edits)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "item_words", "edits"])

    return find


def _cleaner(index: PassageIndex, text_at: int) -> Callable:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION)
        for batch in released(batches):
            keep = np.ones(len(batch), bool)
            for first, words, bounds in hasher.slices(batch.column(text_at)):
                for text, _ in index.find(words, bounds):
                    keep[first + text] = False
            yield batch.filter(pa.array(keep))

    return clean


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edits: float = 0.2,
    min_words: int = 8,
    recall: float = 0.99,
    sampled: int = 4,
    items_per_pass: int = 20_000,
) -> DataFrame:
    """List every benchmark item found in a document, however often the document repeats it.

    An item counts as found where ``max_edits`` word edits for each of its words,
    or fewer, turn it into a stretch of the text; case and punctuation don't
    matter. Candidates come from an edit-distance embedding with
    locality-sensitive hashing, all are verified exactly. Hashes are added until
    ``recall`` of the passages with as many edits as allowed are found, as measured
    on edited copies of the items; exact copies are always found.

    Returns ``doc_id``, ``item_id``, ``first_word`` (from 0), ``item_words`` and
    ``edits``, one row per document row and item; documents without a finding
    have none. Null texts and items without a word match nothing; items with fewer
    than ``min_words`` words only match unedited. Benchmarks beyond ``items_per_pass`` items take more passes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, first_word long, item_words long, edits long"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _passes(benchmark, max_edits, min_words, recall, sampled, items_per_pass):
        found = found.unionAll(texts.mapInArrow(_finder(index), schema))
    return found


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edits: float = 0.2,
    min_words: int = 8,
    recall: float = 0.99,
    sampled: int = 4,
    items_per_pass: int = 20_000,
) -> DataFrame:
    """Keep the documents in which :func:`benchmark_passages` finds nothing, with all their columns."""
    for index in _passes(benchmark, max_edits, min_words, recall, sampled, items_per_pass):
        docs = docs.mapInArrow(_cleaner(index, docs.columns.index("text")), docs.schema)
    return docs
