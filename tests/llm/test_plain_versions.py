"""Corpus operators against plain versions of their definitions, over small made-up rows."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from fieldlens.llm import chat_turns, decontaminate, language_id, source_mix, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, grade int, score double"


def documents(spark, rows):
    return spark.createDataFrame([(*row, 7, 0.5) for row in rows], DOCUMENTS)


def edited(rng, words, edits, vocabulary):
    words = list(words)
    for kind in rng.integers(0, 3, edits):
        place = int(rng.integers(0, len(words)))
        words[place : place + (kind < 2)] = [f"w{rng.integers(0, vocabulary)}"] * int(kind != 1)
    return words


def fewest_edits(item, text):
    """Word edits between ``item`` and the stretch of ``text`` nearest to it."""
    cost = [0] * (len(text) + 1)
    for n, word in enumerate(item, 1):
        above, cost[0] = cost[0], n
        for k, other in enumerate(text, 1):
            above, cost[k] = cost[k], min(above + (word != other), cost[k] + 1, cost[k - 1] + 1)
    return min(cost)


def test_benchmark_passages_match_a_search_of_every_place(spark):
    rng = np.random.default_rng(8)
    items = {k: [f"w{x}" for x in rng.integers(0, 90, 8 + 2 * k)] for k in range(16)}
    texts = {}
    for k in range(48):
        around = [[f"w{x}" for x in rng.integers(0, 90, n)] for n in rng.integers(0, 40, 2)]
        own = items[k % 16]
        # from unedited to more edits than allowed
        texts[k] = [*around[0], *edited(rng, own, int(rng.integers(0, len(own) // 4 + 2)), 90), *around[1]]
    expected = {}
    for (doc, text), (item, words) in product(texts.items(), items.items()):
        edits = fewest_edits(words, text)
        if edits <= len(words) // 5:
            expected[doc, item] = edits
    docs = documents(spark, [(k, " ".join(words), "en", "a") for k, words in texts.items()])
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in items.items()], "item_id long, text string")
    found = decontaminate.benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in found} == expected
    assert 20 < len(expected) < 48


def test_hashes_are_added_until_recall_is_reached(monkeypatch):
    rng = np.random.default_rng(9)
    items = [(k, " ".join(f"w{x}" for x in rng.integers(0, 3000, 50))) for k in range(150)]
    monkeypatch.setattr(decontaminate, "FIRST_REPEATS", 1)
    few = decontaminate.PassageIndex(items, 0.2, 8, 0.0, 4)
    enough = decontaminate.PassageIndex(items, 0.2, 8, 0.95, 4)
    assert few.repeats == 1 and few.measured_recall() < 0.8
    assert enough.repeats > 8 and enough.measured_recall() >= 0.95


def letter_grams(text):
    """N-grams of one to three letters, in the order that breaks ties between equal counts."""
    marked = "\0" + "".join(c if c.isalpha() else "\0" for c in text.lower()) + "\0"
    while "\0\0" in marked:
        marked = marked.replace("\0\0", "\0")
    grams = Counter((0, c) for c in marked if c != "\0")
    grams.update((4 - n, marked[k : k + n]) for n in (3, 2) for k in range(len(marked) - n + 1))
    return grams


def test_languages_match_plain_rank_distances(spark):
    rng = np.random.default_rng(4)
    letters = {"aa": "abcdeilmn", "bb": "abcdorstu", "cc": "ñéxyzabcd"}
    rows = [(k, " ".join("".join(rng.choice(list(letters[la]), 3)) for _ in range(9)) + ", 12!", la, "a") for k, la in enumerate(list(letters) * 12)]
    length = 150
    ranks = {}
    for la in letters:
        grams = sum((letter_grams(text) for _, text, own, _ in rows[:18] if own == la), Counter())
        ranks[la] = {gram: k for k, gram in enumerate(sorted(grams, key=lambda g: (-grams[g], g))[:length])}
    profiles = language_id.fit_profiles(documents(spark, rows[:18]), length=length)
    for row in language_id.predict_language(documents(spark, rows[18:]), profiles).collect():
        grams = letter_grams(row.text)
        counts = sorted(grams.values(), reverse=True)
        # equal counts share their mean rank
        place = {n: counts.index(n) + (counts.count(n) - 1) / 2 for n in set(counts)}
        distance = {la: sum(abs(own.get(g, length) - place[n]) if any(g in r for r in ranks.values()) else length for g, n in grams.items()) for la, own in ranks.items()}
        best = min(distance, key=lambda la: (distance[la], la))
        assert len(grams) <= length and row.lang_pred == best
        assert row.score == pytest.approx(1 - distance[best] / (len(grams) * length))


def test_word_weights_are_the_most_likely_ones():
    rng = np.random.default_rng(5)
    has = rng.random((300, 6)) < 0.3
    grades = np.clip(np.rint(has @ np.array([2.0, 1, 0, 0, -1, 0]) + rng.normal(size=300) * 0.8), 0, 2).astype(int)
    rows, words = np.nonzero(has)
    penalty = 0.01
    weights, thresholds = toxicity.fit_weights(rows, words, grades, 6, penalty)

    def likelihood(parameters):
        passed = 1 / (1 + np.exp(parameters[6:][None, :] - (has @ parameters[:6])[:, None]))
        edges = np.concatenate([np.ones((300, 1)), passed, np.zeros((300, 1))], axis=1)
        own = edges[np.arange(300), grades] - edges[np.arange(300), grades + 1]
        return np.log(own).mean() - penalty / 2 * (parameters[:6] ** 2).sum()

    best = np.concatenate([weights, thresholds])
    assert thresholds[0] < thresholds[1]
    for k, step in product(range(8), (-0.1, 0.1)):
        moved = best.copy()
        moved[k] += step
        assert likelihood(moved) < likelihood(best)


def test_severity_of_odd_rows(spark):
    # "fleptard" is a made-up insult
    rows = [(k, f"plain text number {k} " + "fleptard" * (k % 4 == 0), "en", "a") for k in range(80)]
    labelled = documents(spark, rows).drop("grade").selectExpr("*", "int(doc_id % 4 = 0) as grade", "'x' as words", "1L as passage")
    model = toxicity.fit_severity(labelled)
    odd = [(1, None, None, None), (2, "", "en", "a"), (3, "fleptard", "en", "a"), (3, "fleptard", "en", "a"), (None, "Fleptard! " * 5000, "en", "a"), (4, "¡¿ \x00", "en", "a")]
    found = toxicity.grade_severity(documents(spark, odd), model).collect()
    assert sorted((r.doc_id or 0, r.toxic) for r in found) == [(0, True), (1, False), (2, False), (3, True), (3, True), (4, False)]
    assert toxicity.grade_severity(documents(spark, []), model).collect() == []
    untaught = toxicity.fit_severity(labelled.limit(0))
    assert not any(r.toxic for r in toxicity.grade_severity(documents(spark, odd), untaught).collect())


def test_roles_match_the_best_of_all_paths(spark):
    # made-up chats of single lines, most without a known speaker
    rng = np.random.default_rng(6)
    lines = ["Is it so?", "Yes.", "User: what else?", "Assistant: nothing", "Q: when?", "word " * 60, "Be polite."]
    model = chat_turns.TurnModel()
    chats = {k: [(str(rng.choice(lines)), (None, None, None, "bot", "human", "stranger")[rng.integers(0, 6)]) for _ in range(rng.integers(1, 7))] for k in range(25)}
    rows = [(k, n, role, text) for k, chat in chats.items() for n, (text, role) in enumerate(chat)]
    found = {}
    for r in sorted(chat_turns.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()):
        found.setdefault(r.conv_id, []).append(r.role)
    for k, chat in chats.items():
        steps = [chat_turns.split_lines(text, role)[0] for text, role in chat]

        def score(path, steps=steps):
            total, before = 0.0, None
            for state, (name, marked, line) in zip(path, steps, strict=True):
                if before is None:
                    total += max(np.log(model.start) + model.move(True, marked)[:, state])
                else:
                    total += model.move(True, marked)[before, state]
                total, before = total + model.emit(name, marked, line)[state], state
            return total

        best = max(score(path) for path in product(range(3), repeat=len(chat)))
        assert score([chat_turns.ROLES.index(role) for role in found[k]]) == pytest.approx(best)


@pytest.mark.parametrize("sizes", [[100, 200, 300], [5, 1000, 1000, 1], [0, 10, 10], [1, 1, 500, 1, 1], [7], []])
def test_targets_follow_from_pouring_words_bit_by_bit(sizes):
    weights = [1 + k % 3 for k in range(len(sizes))]
    # raise one level for all sources until all words are placed
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        poured = sum(min(3 * size, weight * level) for size, weight in zip(sizes, weights, strict=True))
        low, high = (low, level) if poured >= sum(sizes) else (level, high)
    expected = [min(3 * size, weight * high) for size, weight in zip(sizes, weights, strict=True)]
    assert source_mix.source_targets(sizes, weights) == pytest.approx(expected, abs=1e-6)
