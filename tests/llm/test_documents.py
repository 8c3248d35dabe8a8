"""Corpus operators on documents, against plain versions over small made-up rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fieldlens.llm import decontaminate, language_id, license_scan, ngram_join, source_mix, token_files, toxicity
from fieldlens.llm.queries import tokenizer_path
from fieldlens.llm.storage import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, rank int"


def table(spark, rows):
    """Documents (doc_id, text, lang, source) with further columns whose names the operators use themselves."""
    full = [(i, t, la, s, len(t or ""), 0.5, 1) for i, t, la, s in rows]
    return spark.createDataFrame(full, SCHEMA)


def some_text(seed, words, vocabulary=400):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{k}" for k in rng.integers(0, vocabulary, words))


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up rows: nulls, empty and very long texts, copies, near copies and a repeated id."""
    base = some_text(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    return [
        (1, base, "en", "a"), (2, base, "en", None), (3, near, None, "b"), (4, base.upper(), "de", "a"),
        (5, None, "en", "a"), (6, "", None, None), (7, " \t\n", "en", "c"), (8, "one two", "en", "b"),
        (9, "One  two", "en", "b"), (10, some_text(2, 30_000, 5000), "en", "a"), (11, "!!! 123", "en", "a"),
        (None, "no id at all", "en", "c"), (12, "twice", "en", "c"), (12, "twice", "en", "c"),
    ]


def jaccard_groups(rows, words, similarity):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for i, t, *_ in rows if i is not None}
    sets = {i: {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set() for i, w in split.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_similar_documents_match_all_pairs(spark, odd_rows):
    rows = [*odd_rows, *((100 + k, some_text(k // 5, 60) + f" x{k}", "en", "a") for k in range(40))]
    found = ngram_join.similar_documents(table(spark, rows), words=3, similarity=0.9).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == jaccard_groups(rows, 3, 0.9)


def test_large_group_of_near_copies_stays_whole(spark):
    words = some_text(5, 300).split()
    rows = [(k, " ".join(words[:k] + [f"new{k}"] + words[k + 1 :]), "en", "a") for k in range(120)]
    found = ngram_join.similar_documents(table(spark, rows), group_rows=10).collect()
    assert {r.component_id for r in found} == {0}
    assert ngram_join.keep_one_of_each(table(spark, rows)).columns == [f.split()[0] for f in SCHEMA.split(", ")]


def test_documents_below_the_threshold_are_searched_in_bounded_groups(spark, monkeypatch):
    link_finder = ngram_join._link_finder

    def bounded_finder(threshold):
        find = link_finder(threshold)

        def bounded(group):
            assert len(group) <= 80, f"{len(group)} documents in one search"
            return find(group)

        return bounded

    monkeypatch.setattr(ngram_join, "_link_finder", bounded_finder)
    # one template with an own ending for each text (similarity about 0.7), and a near copy of every tenth text
    template = some_text(5, 200, 5000)
    rows = [(k, f"{template} {some_text(1000 + k, 42, 5000)}", "en", "a") for k in range(300)]
    rows += [(1000 + k, rows[k][1] + " end", "en", "a") for k in range(0, 300, 10)]
    found = ngram_join.similar_documents(table(spark, rows), group_rows=25).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i, *_ in rows}


def test_searches_grow_with_the_documents_of_a_template(spark, monkeypatch):
    searched = []
    search = ngram_join._search

    def counted(members, sets, threshold):
        searched.append(members.count())
        return search(members, sets, threshold)

    monkeypatch.setattr(ngram_join, "_search", counted)
    template = some_text(6, 100, 5000)
    copied = {}
    for count in (300, 1200):
        rows = [(k, f"{template} {some_text(5000 + k, 18 + k % 7, 5000)}", "en", "a") for k in range(count)]
        rows += [(10_000 + k, "begin " + rows[k][1], "en", "a") for k in range(0, count, 7)]
        found = ngram_join.similar_documents(table(spark, rows), similarity=0.85, group_rows=20).collect()
        assert {r.doc_id: r.component_id for r in found} == {i: i % 10_000 for i, *_ in rows}
        copied[count] = searched[-1]
    assert copied[1200] < 6 * copied[300]


def test_edited_benchmark_items_are_found(spark):
    items = [(k, some_text(100 + k, 40)) for k in range(30)] + [(98, None), (99, "too short")]
    rows = []
    for k, (_, text) in enumerate(items[:30]):
        words = text.split()
        words[10] = "edited"
        del words[25]
        rows.append((k, f"{some_text(200 + k, 50)} {' '.join(words) if k % 2 else text.upper()}. {some_text(300 + k, 50)}", "en", "a"))
    rows += [(1000 + k, some_text(400 + k, 200), "en", "a") for k in range(30)] + [(2000, None, "en", "a"), (2001, "", "en", "a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_passages(table(spark, rows), benchmark).collect()}
    assert set(found) <= {(k, k) for k in range(30)}
    assert all((k, k) in found and found[k, k].edits == 0 and found[k, k].first_word == 50 for k in range(0, 30, 2))
    assert len(found) >= 28 and all(r.edits <= 2 for r in found.values())
    kept = decontaminate.drop_contaminated(table(spark, rows), benchmark)
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {doc for doc, _ in found}


def test_short_benchmark_items_match_word_for_word(spark):
    items = [(1, "Who  wrote it?"), (2, "yes"), (3, ""), (4, None), (5, "who wrote it"), (6, some_text(1, 7))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = [(1, "He asked who wrote IT, twice: who wrote it", "en", "a"), (2, "who wrote", "en", "a"), (3, "it yes", "en", "a"),
            (4, "who wrote", "en", "a"), (5, "it", "en", "a"), (6, "x " + some_text(1, 7), "en", "a"), (7, some_text(1, 6), "en", "a"), (8, None, "en", "a")]
    found = decontaminate.benchmark_passages(table(spark, docs), benchmark).collect()
    expected = [(1, 1, 2, 3, 0), (1, 5, 2, 3, 0), (3, 2, 1, 1, 0), (6, 6, 1, 7, 0)]
    assert sorted(map(tuple, found)) == expected
    assert {r.doc_id for r in decontaminate.drop_contaminated(table(spark, docs), benchmark).collect()} == {2, 4, 5, 7, 8}


def test_draws_vary_at_every_size():
    for total in (10**6, 10**12):
        counts = np.array([total // 2, total // 3, total // 6, 5, 0])
        wanted = int(counts.sum()) // 4
        draws = np.array([source_mix.draw_without_return(counts, wanted, np.random.default_rng(k)) for k in range(400)])
        assert (draws.sum(axis=1) == wanted).all() and (draws >= 0).all() and (draws <= counts).all()
        share = counts[0] / counts.sum()
        spread = (wanted * share * (1 - share) * 0.75) ** 0.5
        assert 0.85 < draws[:, 0].std() / spread < 1.15 and abs(draws[:, 0].mean() - wanted * share) < spread / 4


def test_languages_of_held_out_texts(spark, odd_rows):
    syllables = {"xx": ["ba", "do", "ki", "mu"], "yy": ["stra", "eng", "ich", "olt"], "zz": ["éau", "oui", "que", "ñe"]}
    rng = np.random.default_rng(3)
    rows = [(k, " ".join("".join(rng.choice(syllables[la], 3)) for _ in range(30)), la, "a") for k, la in enumerate(list(syllables) * 40)]
    profiles = language_id.fit_profiles(table(spark, rows[:60]))
    found = {r.doc_id: r for r in language_id.predict_language(table(spark, rows[60:]), profiles).collect()}
    assert all(found[i].lang_pred == la and 0 <= found[i].score <= 1 for i, _, la, _ in rows[60:])
    odd = {r.doc_id: r.lang_pred for r in language_id.predict_language(table(spark, odd_rows), profiles).collect()}
    assert all(odd[i] == "und" for i in (5, 6, 7, 11)) and odd[1] != "und"
    nothing = language_id.fit_profiles(table(spark, []))
    assert {r.lang_pred for r in language_id.predict_language(table(spark, odd_rows), nothing).collect()} == {"und"}


@pytest.mark.parametrize("labelled", [True, False])
def test_texts_with_letters_stay_in_the_corpus(spark, odd_rows, labelled):
    docs = table(spark, [(i, t, la if labelled else None, s) for i, t, la, s in odd_rows])
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.schema == docs.schema
    rest = [c for c in docs.columns if c != "lang"]
    assert sorted(map(str, kept.select(rest).collect())) == sorted(str(r) for r in docs.select(rest).filter("doc_id is null or doc_id not in (5, 6, 7, 11)").collect())
    named = {r.doc_id: r.lang for r in docs.collect()}
    for row in kept.collect():      # only rows without a language get one
        assert row.lang == named[row.doc_id] if named[row.doc_id] or not labelled else row.lang in ("en", "de")


def test_more_languages_than_allowed_are_an_error(spark):
    rows = [(k, some_text(k, 5), f"l{k}", "a") for k in range(3)]
    assert language_id.fit_profiles(table(spark, rows), max_languages=3).languages == ["l0", "l1", "l2"]
    with pytest.raises(ValueError, match="more than 2 distinct languages"):
        language_id.fit_profiles(table(spark, rows), max_languages=2)


def test_token_files_hold_the_tokenizers_ids(spark, odd_rows):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = ["a  b   c ", "x\n\n y", " lead", "<|endoftext|> inside", "don't stop    é́ 12,5", "tail \n", "a\r\n b"]
    rows = [*odd_rows, *((50 + k, t, "en", "a") for k, t in enumerate(texts))]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    path = new_folder(spark, "tokens") + "/files"
    token_files.write_token_files(table(spark, rows), path, token_files.read_tokenizer(tokenizer_path()))
    found = sorted(token_files.token_file_contents(spark, path).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text, *_) in zip(found, sorted(rows, key=lambda r: r[0] or 0), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), checksum)
        start += len(ids)


def test_forgotten_words_are_encoded_again(monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 60)
    encoder = token_files.TextEncoder(token_files.read_tokenizer(tokenizer_path()))
    plain = Tokenizer.from_file(tokenizer_path())
    for seed in range(12):
        texts = [some_text(seed, 40, 30), some_text(seed, 40), "", some_text(seed + 1, 25, 90)]
        ids, offsets = encoder.encode(pa.array(texts), 0)
        expected = [[*plain.encode(text, add_special_tokens=False).ids, 0] for text in texts]
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == expected
        assert len(encoder.known) <= 60


def test_license_phrases_match_a_plain_search(spark, odd_rows):
    texts = [
        "Under the MIT License, or the mit-license. CC BY", "GNU General Public\nLicense v3", "mit licensed",
        "Licensed under the Apache License, Version 2.0.", "licensed under apache license version 2 0 here",
    ]
    rows = [*odd_rows, *((50 + k, t, "en", "a") for k, t in enumerate(texts))]
    found = license_scan.scan_licenses(table(spark, rows)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for doc_id, text, *_ in rows:
        words = re.findall(license_scan.WORD, (text or "").lower())
        places = [
            (k, label) for phrase, label in license_scan.PHRASES.items() for k in range(len(words))
            if words[k : k + len(phrase.split())] == phrase.split()
        ]
        row = by_id[doc_id]
        expected = (len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None)
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == expected
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
    assert by_id[53].labels == "apache,apache-2.0" == by_id[54].labels


def test_mix_meets_its_targets(spark, odd_rows):
    rows = [*odd_rows, *((100 + k, some_text(k, 5 + k * 7 % 300), "en", f"s{k % 7}") for k in range(300))]
    mix = source_mix.Mixture(table(spark, rows), block_words=64, shard_slots=16)
    taken = mix.taken().collect()
    assert len(taken) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in taken)
    sums, target = Counter(), {}
    for r in taken:
        sums[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(sums[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in taken))
    again = source_mix.Mixture(table(spark, rows).repartition(3), block_words=64, shard_slots=16).taken()
    assert sorted(map(str, again.collect())) == sorted(map(str, taken))


def test_mixed_documents_have_the_taken_words(spark):
    rows = [(k, some_text(k, 20 + k), "en", f"s{k % 3}") for k in range(60)]
    docs = table(spark, rows)
    taken = {r.doc_id: r.taken for r in source_mix.Mixture(docs, block_words=16).taken().collect()}
    words = Counter()
    for r in source_mix.mix_documents(docs, block_words=16).collect():
        words[r.doc_id] += len(r.text.split())
        assert r.n_chars == len(r.text)
    assert words == Counter({k: n for k, n in taken.items() if n})


def test_rows_without_an_id_of_their_own_are_mixed(spark):
    rows = [(None if k % 3 else 7, some_text(k, 20 + k), "en", f"s{k % 2}") for k in range(30)] + [(7, "twice the same", "en", "s0")] * 2
    docs = table(spark, rows).selectExpr("*", "'big' as size", "array(1) as pieces", "doc_id as row_number")
    expected = source_mix.Mixture(docs, block_words=16).taken().collect()
    found = source_mix.mix_documents(docs, block_words=16).collect()
    words = Counter()
    for r in found:
        words[r.doc_id, r.source] += len(r.text.split())
        assert (r["size"], r.pieces, r.row_number) == ("big", [1], r.doc_id)
        assert any(set(r.text.split()) <= set(text.split()) for i, text, *_ in rows if i == r.doc_id)
    taken = Counter()
    for r in expected:
        taken[r.doc_id, r.source] += r.taken
    assert words == taken and len(taken) == 4


def test_toxic_words_are_learned(spark):
    # made-up insults
    rude = ["grumblewort", "snozzle", "fleptard"]
    rows = [(k, f"{some_text(k, 40)} u{k}unique " + (" ".join(rude) if k % 5 == 0 else ""), int(k % 5 == 0) * (1 + k % 2)) for k in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.fit_severity(frame.filter("doc_id < 200"))
    assert model.thresholds[0] < model.thresholds[1]
    found = {r.doc_id: r for r in toxicity.grade_severity(frame, model).collect()}
    assert all(found[i].toxic == (grade > 0) for i, _, grade in rows[200:])
    assert not toxicity.fit_severity(frame.filter("grade = 0")).passed("snozzle")[0] > 0.5


def test_empty_documents_table(spark):
    empty = table(spark, [])
    benchmark = spark.createDataFrame([(1, some_text(1, 20))], "item_id long, text string")
    assert ngram_join.similar_documents(empty).collect() == []
    assert decontaminate.benchmark_passages(empty, benchmark).collect() == []
    assert license_scan.scan_licenses(empty).collect() == []
    assert source_mix.Mixture(empty).taken().collect() == []
