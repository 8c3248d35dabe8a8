"""Periodic runs against a search through all periods, over made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from fieldlens.llm.periodic_runs import collapse_runs, lyndon_groups, run_summary, runs_of, text_runs


def all_periods(word, copies=4, least=6):
    found = []
    for period in range(1, len(word) // copies + 1):
        start = 0
        while start + period < len(word):
            end = start
            while end + period < len(word) and word[end] == word[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(word[k] == word[k + q] for k in range(start, start + length - q)) for q in range(1, period))
            if length >= max(least, copies * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def some_words(rng):
    size, letters = rng.randrange(30), rng.choice([1, 2, 2, 3])
    word = [rng.randrange(letters) for _ in range(size)]
    return (word[: rng.randrange(1, 6)] * 30)[:size] + word[:3] if rng.random() < 0.5 else word


def test_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(500):
        word = some_words(rng)
        lengths, groups = lyndon_groups(word)
        for i, length in enumerate(lengths):
            lyndon = [n for n in range(1, len(word) - i + 1) if all(word[i : i + n] < word[k : i + n] for k in range(i + 1, i + n))]
            assert length == max(lyndon)
        roots = [tuple(word[i : i + n]) for i, n in enumerate(lengths)]
        assert len(set(zip(roots, groups, strict=True))) == len(set(roots)) == len(set(groups))


@pytest.mark.parametrize(("copies", "least"), [(4, 6), (3, 3), (5, 1)])
def test_runs_match_all_periods(copies, least):
    rng = random.Random(2)
    for _ in range(1500):
        word = some_words(rng)
        assert runs_of(word, copies, least) == all_periods(word, copies, least)
        assert text_runs(" ".join(map(str, word)), copies, least)[0] == all_periods(word, copies, least)


def test_texts_collapse_to_one_period(spark):
    long_text = "so it goes on " * 40_000 + "end"
    texts = [None, "", " \t\n", "one", "a a a a a", "A a a a a a a b", "x y\u00a0z  " * 5, "é ü\t" * 9 + "é", "a b c d a b c d", long_text]
    rows = [(k, text, 7) for k, text in enumerate(texts)] + [(3, "one", 8), (None, "b b b b b b", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    expected = [
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "one"), (3, [], "one"), (4, [], "a a a a a"), (5, [(1, 6, 1)], "A a b"),
        (6, [(0, 10, 2)], "x y\u00a0z"), (7, [(0, 19, 2)], "é ü"), (8, [], "a b c d a b c d"), (9, [(0, 160_000, 4)], "so it goes on end"),
        (None, [(0, 6, 1)], "b"),
    ]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert collapse_runs(docs.limit(0)).collect() == []


def test_summary_names_the_run_with_most_copies(spark):
    rng = random.Random(5)
    texts = ["a a a a a a a b b b b b b b c", "a b a b a b a b c d c d c d c d e", "plain text"]
    texts += [" ".join(map(str, some_words(rng) + some_words(rng))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in run_summary(collapse_runs(docs)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        runs = all_periods(words)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert row.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
