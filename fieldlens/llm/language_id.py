"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.llm.worker_memory import released

UNKNOWN = "und"


#: No letter has a code point from here on.
LETTERS_END = 0x40000


def letter_table() -> np.ndarray:
    """Whether each code point up to ``LETTERS_END`` is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(LETTERS_END + 1))), bool, LETTERS_END + 1)


def _gram_counts(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters, as integers, with their counts.

    Text is lower-cased; everything between letters becomes one word break (0),
    which takes part in longer n-grams but not alone.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters[np.minimum(points, LETTERS_END)]
    if not is_letter.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    marked = np.concatenate([[0], np.where(is_letter, points, 0), [0]]).astype(np.uint64)
    marked = marked[np.concatenate([[True], (marked[1:] != 0) | (marked[:-1] != 0)])]
    shift = np.uint64(21)
    pairs = (marked[:-1] << shift) | marked[1:]
    triples = (pairs[:-1] << shift) | marked[2:]
    # the length in the top bit pair keeps "a" apart from a break followed by "a"
    grams = np.sort(np.concatenate([marked[marked != 0] | np.uint64(1 << 63), pairs | np.uint64(1 << 62), triples]))
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.diff(first, append=len(grams))


@dataclass
class Profiles:
    """The most frequent n-grams of every language with their ranks.

    ``ranks[i, k]`` is the rank of ``grams[i]`` in ``languages[k]``, or
    ``length`` where it is not among the most frequent.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    length: int

    def predict(self, text: str | None, letters: np.ndarray) -> tuple[str, float]:
        """The language at the smallest out-of-place distance and a score from 0 to 1.

        N-grams of equal count share their mean rank, so that short texts do not
        depend on an arbitrary order.
        """
        grams, counts = _gram_counts(text, letters)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        order = np.argsort(-counts, kind="stable")[: self.length]
        grams, counts = grams[order], counts[order]
        first = np.searchsorted(-counts, -counts, "left")
        last = np.searchsorted(-counts, -counts, "right")
        rank = (first + last - 1) / 2
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[at] == grams
        distance = np.abs(self.ranks[at[known]] - rank[known, None]).sum(axis=0) + (~known).sum() * self.length
        best = int(np.argmin(distance))
        return self.languages[best], float(1 - distance[best] / (len(grams) * self.length))


def _counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of every language inside one partition."""
    counts: dict[str, dict[int, int]] = {}
    letters = letter_table()
    for batch in released(batches):
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            own = counts.setdefault(lang, {})
            for gram, n in zip(*(x.tolist() for x in _gram_counts(text, letters)), strict=True):
                own[gram] = own.get(gram, 0) + n
    for lang, own in counts.items():
        grams = np.fromiter(own.keys(), np.uint64, len(own)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(own), pa.string()), pa.array(grams), pa.array(list(own.values()), pa.int64())],
            ["lang", "gram", "n"],
        )


def fit_profiles(labelled: DataFrame, length: int = 400, sample: int = 4000, max_languages: int = 10_000) -> Profiles:
    """Learn one profile per non-null ``lang`` from the ``text`` of ``labelled``.

    About ``sample`` rows of each language are read, chosen by a hash of the text;
    rows with null text teach nothing. Only the profiles, ``length`` n-grams for
    each language, come to the driver; more than ``max_languages`` distinct
    values of ``lang`` are an error.
    """
    labelled = labelled.filter("lang is not null and text is not null").select("lang", "text")
    sizes = labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(sizes) > max_languages:
        raise ValueError(f"more than {max_languages} distinct languages")
    share = labelled.sparkSession.createDataFrame(
        [(row["lang"], sample / row["count"]) for row in sizes], "lang string, share double"
    )
    chosen = (
        labelled.join(F.broadcast(share), "lang")
        .filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("share") * 1_000_003)
        .select("lang", "text")
    )
    counts = chosen.mapInArrow(_counter, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(by_count) - 1).filter(F.col("rank") < length).collect()
    languages = sorted({row["lang"] for row in top})
    grams = np.unique(np.array([row["gram"] for row in top], np.int64).view(np.uint64))
    ranks = np.full((len(grams), len(languages)), length, np.float64)
    for row in top:
        at = np.searchsorted(grams, np.int64(row["gram"]).view(np.uint64))
        ranks[at, languages.index(row["lang"])] = row["rank"]
    return Profiles(languages, grams, ranks, length)


def _predictor(profiles: Profiles, text_at: int) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in released(batches):
            found = [profiles.predict(text, letters) for text in batch.column(text_at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    return predict


def predict_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, 1 for a text ranked exactly like its profile).

    Only ``text`` decides. A null text, or one without any letter, gives ``und``
    with score 0, as does every text when nothing was learned. Existing columns
    named ``lang_pred`` or ``score`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(
        _predictor(profiles, docs.columns.index("text")), f"{columns}, lang_pred string, score double"
    )
