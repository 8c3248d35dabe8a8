"""Grade the severity of toxic language by ordinal regression on the words of a text."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.storage import new_folder, store

WORD = re.compile(r"\w+")


def text_words(text: str | None) -> set[str]:
    """The distinct words of a text, lower-cased."""
    return set(WORD.findall((text or "").lower()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Cumulative-link model: P(grade > k) = sigmoid(sum of word weights - thresholds[k]).

    All thresholds share the word weights and ascend, so that higher grades are
    never more likely than lower ones are to be passed.
    """

    weights: dict[str, float]
    thresholds: np.ndarray

    def passed(self, text: str | None) -> np.ndarray:
        """Probability that the grade exceeds 0, 1, and so on."""
        return _sigmoid(sum(self.weights.get(word, 0.0) for word in text_words(text)) - self.thresholds)


def fit_weights(rows: np.ndarray, words: np.ndarray, grades: np.ndarray, n_words: int, penalty: float, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the penalised likelihood of ``grades`` by adaptive gradient steps.

    ``rows`` and ``words`` list which document has which word. Returns the word
    weights and one ascending threshold below each grade from 1 on.
    """
    levels = int(grades.max(initial=0))
    above = (grades[:, None] > np.arange(levels)).mean(axis=0)
    first = np.log((1 - above + 1e-3) / (above + 1e-3))
    # the first threshold, then the logarithms of the gaps between them
    free = np.concatenate([np.zeros(n_words), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, steps + 1):
        gaps = np.exp(free[n_words + 1 :])
        thresholds = free[n_words] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows, free[:n_words][words], len(grades))
        edge = _sigmoid(np.concatenate([[-np.inf], thresholds, [np.inf]])[None, :] - score[:, None])
        low, high = edge[np.arange(len(grades)), grades], edge[np.arange(len(grades)), grades + 1]
        likelihood = np.maximum(high - low, 1e-12)
        slope_low, slope_high = low * (1 - low) / likelihood, high * (1 - high) / likelihood
        by_threshold = np.bincount(grades, slope_high, levels + 1)[:levels] - np.bincount(grades, slope_low, levels + 1)[1:]
        by_gap = np.cumsum(by_threshold[::-1])[::-1]
        by_word = np.bincount(words, (slope_low - slope_high)[rows], n_words)
        gradient = np.concatenate([by_word, by_gap[:1], by_gap[1:] * gaps]) / len(grades)
        gradient[:n_words] -= penalty * free[:n_words]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        free += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return free[:n_words], free[n_words] + np.concatenate([[0], np.cumsum(np.exp(free[n_words + 1 :]))])


def _passage_key(text: str) -> int:
    """Smallest checksum of three successive words: near copies mostly agree on it, other texts hardly ever."""
    words = WORD.findall(text.lower())
    return min(zlib.crc32(" ".join(words[k : k + 3]).encode()) for k in range(max(1, len(words) - 2)))


def _word_lister(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        words = [sorted(text_words(text)) for text in texts]
        yield pa.RecordBatch.from_arrays([pa.array(map(_passage_key, texts), pa.int64()), batch.column(0), pa.array(words, pa.list_(pa.string()))], ["passage", "grade", "words"])


def fit_severity(
    labelled: DataFrame, sample: int = 20_000, features: int = 2000, deviations: float = 3.0, penalty: float = 1e-5
) -> SeverityModel:
    """Fit the model to ``text`` and ``grade`` (0 for clean, higher for worse).

    About ``sample`` labelled rows are used, chosen by a hash of the text; rows
    without text or grade teach nothing. Copies and near copies of a text mostly
    teach once, so that a wrong label on many copies stays one wrong label.
    Up to ``features`` words get a weight: those whose count in severe texts is
    ``deviations`` standard deviations or more from what chance would give.
    Without any labelled row above grade 0 nothing is severe.
    """
    labelled = labelled.filter("text is not null and grade is not null").select("grade", "text")
    total = labelled.count()
    chosen = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < 1_000_003 * min(1.0, sample / max(1, total)))
    listed = store(
        chosen.select(F.col("grade").cast("int").alias("grade"), "text")
        .mapInArrow(_word_lister, "passage long, grade int, words array<string>")
        .groupBy("passage").agg(F.min_by(F.struct("grade", "words"), F.xxhash64("words", "grade")).alias("text"))
        .select("text.*"),
        f"{new_folder(labelled.sparkSession, 'severity')}/sample",
    )
    severe = F.sum((F.col("grade") > 0).cast("int"))
    sizes = listed.agg(F.count("*").alias("n"), severe.alias("severe")).first()
    if not sizes["severe"]:
        return SeverityModel({}, np.array([40.0]))
    share = sizes["severe"] / sizes["n"]
    surprise = (F.col("severe") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    counts = listed.select("grade", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), severe.alias("severe"))
    vocabulary = [r["word"] for r in counts.filter(F.abs(surprise) >= deviations).orderBy(F.desc(F.abs(surprise)), "word").limit(features).collect()]
    index = {word: k for k, word in enumerate(vocabulary)}
    rows, words, grades = [], [], []
    for k, row in enumerate(listed.mapInArrow(_picker(index), "grade int, words array<int>").toLocalIterator()):
        grades.append(row["grade"])
        rows += [k] * len(row["words"])
        words += row["words"]
    weights, thresholds = fit_weights(np.array(rows, np.int64), np.array(words, np.int64), np.array(grades), len(vocabulary), penalty)
    return SeverityModel(dict(zip(vocabulary, weights.tolist(), strict=True)), thresholds)


def _picker(index: dict[str, int]) -> Callable:
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [[index[w] for w in words if w in index] for words in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, pa.list_(pa.int32()))], ["grade", "words"])

    return pick


def _grader(model: SeverityModel) -> Callable:
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = np.array([model.passed(text) for text in batch.column(1).to_pylist()])
            passed = passed.reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(passed.sum(axis=1)),
                    pa.array((passed >= 0.5).sum(axis=1).astype(np.int32)),
                    pa.array(passed[:, 0] >= 0.5),
                ],
                ["doc_id", "severity", "grade", "toxic"],
            )

    return grade


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Grade every text: doc_id, severity (expected grade), grade (median grade) and toxic (grade above 0).

    One row per input row; a null or empty text is graded by the thresholds alone.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _grader(model), "doc_id long, severity double, grade int, toxic boolean"
    )
