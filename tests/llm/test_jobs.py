"""The jobs over whole tables and the corpus pipeline, on small tables made up for the test."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from fieldlens.llm import queries
from fieldlens.sources.tables import read_table

COLUMNS = {
    "benchmark_leaks": "doc_id item_id first_word item_words edits",
    "ngram_components": "doc_id n_shingles component_id",
    "document_languages": "doc_id held_out lang_pred score",
    "token_stream": "doc_id start n_tokens ids_crc32",
    "source_mixture": "doc_id size source_size target taken",
    "license_notices": "doc_id n_words n_base first_word last_word base_labels labels score",
    "toxicity_grades": "doc_id severity grade toxic",
    "chat_transcripts": "conv_id turn role text rendered",
    "page_captures": "page_id payload_bytes payload_digest record_type refers_to",
    "embedding_groups": "vec_id n_links component_id kept",
    "url_verdicts": "page_id host path rule verdict",
}
#: Table and number of its rows for jobs that return one row for each.
ONE_EACH = {
    "documents": ["ngram_components", "document_languages", "token_stream", "source_mixture", "license_notices", "toxicity_grades"],
    "pages": ["page_captures", "url_verdicts"],
    "embeddings": ["embedding_groups"],
}


def words(seed, count):
    return " ".join(f"wort{x}" for x in np.random.default_rng(seed).integers(0, 4000, count))


ITEM = words(900, 30)
COPIES = {60: 3, 61: 3, 62: 4}      # copy: original
LEAKS = {70, 71}
SILENT = {80, 81, 82}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {k: words(k, 90) for k in range(60)}
    texts |= {copy: texts[original] + " end" * (copy == 61) for copy, original in COPIES.items()}
    texts |= {k: f"{words(k, 40)} {ITEM} {words(k + 500, 40)}" for k in LEAKS}
    texts |= dict(zip(SILENT, (None, "", "12 + 3 = 15"), strict=True))
    # a grade column of its own must not disturb the grading
    docs = [(k, text, ("de", "en", None)[k % 3], f"s{k % 2}", len(text or ""), "A") for k, text in texts.items()]
    written = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long, grade string"),
        "benchmark": ([(1, ITEM), (2, None)], "item_id long, text string"),
        "labels": ([(k, k % 2, int(k % 9 == 0)) for k in range(60)], "doc_id long, quality int, toxic int"),
        "conversations": ([(1, 0, "user", "Hello"), (1, 1, None, "Good day")], "conv_id long, turn long, role string, text string"),
        "pages": ([(k, (None, "http://a.net/x", "http://b.org/fr/")[k % 3], "<p>") for k in range(9)], "page_id long, url string, html string"),
        "embeddings": ([(k, [1.0, float(k % 2)], 0) for k in range(9)], "vec_id long, embedding array<float>, label int"),
    }
    for name, (rows, schema) in written.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", COLUMNS)
def test_jobs_return_their_columns(spark, tables, name):
    found = getattr(queries, name)(spark, tables)
    assert set(COLUMNS[name].split()) <= set(found.columns)
    rows = found.collect()
    for table, jobs in ONE_EACH.items():
        if name in jobs:
            assert len(rows) == read_table(spark, tables, table).count()
    if name == "document_languages":
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
        assert {r.doc_id for r in rows if r.lang_pred == "und"} == SILENT
    if name == "benchmark_leaks":
        assert {(r.doc_id, r.item_id, r.first_word, r.edits) for r in rows} == {(k, 1, 40, 0) for k in LEAKS}
    if name == "ngram_components":
        assert {r.doc_id: r.component_id for r in rows if r.component_id != r.doc_id} == COPIES


def test_stages_drop_what_they_should_and_nothing_else(spark, tables):
    docs = read_table(spark, tables, "documents")
    ids = {r.doc_id for r in docs.collect()}
    for (_, stage), dropped in zip(corpus_pipeline.STAGES, [SILENT, set(COPIES), LEAKS], strict=False):
        docs = stage(spark, docs, tables)
        kept = {r.doc_id for r in docs.collect()}
        if dropped == set(COPIES):      # any one document of a group may stay
            groups = [{3, 60, 61}, {4, 62}]
            assert all(len(group & kept) == 1 for group in groups) and ids - kept <= set.union(*groups)
        else:
            assert ids - kept == dropped
        ids = kept


def test_pipeline_numbers_all_tokens_it_writes(spark, tables):
    rows = sorted(corpus_pipeline.run(spark, tables).collect(), key=lambda r: r.start)
    assert {r.doc_id for r in rows} <= set(range(60)) | set(COPIES)
    assert len({r.doc_id for r in rows}) > 40
    position = 0
    for row in rows:
        assert row.start == position and row.n_tokens > 0
        position += row.n_tokens
