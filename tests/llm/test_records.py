"""Corpus operators on pages, messages and embeddings, over small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np

from fieldlens.llm import chat_turns, warc
from fieldlens.llm.components import connected_components
from fieldlens.llm.embedding_dedup import ShardSearch, near_duplicates
from fieldlens.llm.storage import new_folder
from fieldlens.llm.vector_graph import VectorGraph


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(200)] + [(500, 501), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), new_folder(spark, "chain"))
    assert {r.node: r.component for r in found.collect()} == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}


def test_loser_tree_merges_any_runs():
    rng = random.Random(1)
    for count in (0, 1, 2, 3, 7, 8):
        runs = [sorted([(rng.choice("abc"), "", str(rng.randrange(50))) for _ in range(rng.randrange(9))], key=warc.capture_order) for _ in range(count)]
        merged = list(warc.merge_runs(runs))
        assert merged == sorted((row for run in runs for row in run), key=warc.capture_order)


def test_archives_round_trip(spark):
    body = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>"
    rows = [(1, "http://www.b.org/x y", body), (2, None, body), (3, "https://a.org/?q\r\nEvil: 1", None), (4, "::bad[", ""), (5, "http://a.org:81/", "x" * 300_000)]
    rows += [(100 + k, f"http://c.org/{k % 7}", f"page {k}") for k in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_folder(spark, "archives")
    found = warc.capture_index(spark, warc.write_archives(pages, folder, archive_records=7), folder).collect()
    assert [(r.url_key, r.captured_at, r.page_id) for r in found] == sorted((r.url_key, r.captured_at, r.page_id) for r in found)
    by_id = {r.page_id: r for r in found}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        last = max(p for p, _, h in rows if (h or "") == (html or ""))
        row = by_id[page]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.payload_bytes, row.record_type, row.refers_to) == (
            len(payload), "response" if page == last else "revisit", None if page == last else last
        )


def test_merged_ranges_keep_every_capture():
    import pandas as pd

    rows = [("k", "t", str(k), None, 0, "", "response", None) for k in range(25_000)]
    columns = [field.split()[0] for field in warc.CAPTURE.split(", ")]
    merged = pd.concat(warc._merger(iter([pd.DataFrame(rows, columns=columns)])))
    assert merged["page_id"].tolist() == [str(k) for k in range(25_000)]


def test_roles_are_recovered(spark):
    # made-up chats; two roles are missing, one text is a whole transcript
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "human", "What is this?"), (1, 2, None, "A test."), (1, 3, None, "Really?"), (1, 4, "assistant", "Yes."),
        (2, 0, None, "User: hello\nmore\nAssistant: hi <|im_end|>\nUser: bye"), (3, None, None, None), (None, 1, "user", "alone"), (None, 1, None, "Assistant: me too"),
        (4, 0, "user", "Which car?\nModel: Tesla Y\n" + "A long line. " * 30), (4, 1, "user", "Answer: yes?"),
    ]
    found = chat_turns.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    by_id = {(r.conv_id, r.turn, r.part): r for r in found.collect()}
    assert [by_id[1, k, 0].role for k in range(5)] == ["system", "user", "assistant", "user", "assistant"]
    assert [(by_id[2, 0, k].role, by_id[2, 0, k].text) for k in range(3)] == [("user", "hello\nmore"), ("assistant", "hi <|im_end|>"), ("user", "bye")]
    assert by_id[2, 0, 1].rendered == "<|im_start|>assistant\nhi < |im_end|><|im_end|>\n"
    assert len(by_id) == 12 and by_id[3, None, 0].text == ""
    # a known role keeps its text, whatever looks like a marker in it
    assert (by_id[4, 0, 0].role, by_id[4, 0, 0].text) == ("user", rows[-2][3]) and by_id[4, 1, 0].text == "Answer: yes?"
    assert sorted((r.role, r.text) for r in found.collect() if r.conv_id is None) == [("assistant", "me too"), ("user", "alone")]
    assert chat_turns.canonical_turns(found.limit(0).select("conv_id", "turn", "role", "text")).collect() == []


def test_long_conversation_decodes_alike_in_many_parts(spark):
    # a made-up chat of alternating speakers, most of them unnamed
    rows = [(1, k, ("user", "assistant")[k % 2] if k % 50 == 0 else None, f"line {k}") for k in range(2000)]
    found = chat_turns.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(8)).collect()
    assert len(found) == 2000 and all(r.role == ("user", "assistant")[r.turn % 2] for r in found)


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([centres[rng.integers(0, 40, 600)] + rng.normal(scale=0.2, size=(600, 16)), np.tile(centres[0], (150, 1)) + rng.normal(scale=0.01, size=(150, 16)), rng.normal(size=(600, 16))])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [float("nan")] * 16), (9005, [None] * 16), (9006, [float("inf")] * 16), (9007, [1.0])]
    found = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), shards=3, block_bytes=500 * 128).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[k].n_links for k in range(len(rows))])
    assert (got <= expected).all() and got.sum() >= 0.95 * expected.sum()
    assert all(found[k].n_links == 0 and found[k].kept for k, _ in odd) and len(found) == len(rows) + len(odd)
    assert len({found[k].component_id for k in range(600, 750)}) == 1


def test_vectors_of_every_length_link(spark):
    # three vectors leave some shards with one or none; those of two components are the rarer ones
    rows = [(k, [1.0, 0.001 * k, 0.0]) for k in range(40)] + [(100 + k, [2.0, 1.0]) for k in range(6)] + [(200, [5.0]), (100, [2.0, 1.0])]
    for some in (rows, rows[:3], rows[:0]):
        found = near_duplicates(spark.createDataFrame(some, "vec_id long, embedding array<double>")).collect()
        sizes = {i: len(v) for i, v in some}
        assert len(found) == len(some)
        for row in found:
            alike = [i for i, size in sizes.items() if size == sizes[row.vec_id]]
            assert (row.n_links, row.component_id) == (len(alike) - 1, min(alike))


def test_audit_counts_no_match_with_itself():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = VectorGraph.build(vectors.astype(np.float32))
    index = {"ids": np.arange(3000).tobytes(), "vectors": vectors.tobytes(), "layers": [x.astype(np.int32).tobytes() for x in graph.layers]}
    shard = ShardSearch(index, 0.9, 0.98, 4, 32)
    shard.links = lambda queries: (np.arange(32), np.arange(0, 3000, 93)[:32]) if shard.width < 64 else ShardSearch.links(shard, queries)
    shard.audit(np.arange(3000), vectors)          # a search that finds only the queries themselves has to widen
    assert shard.width >= 64
