"""Jobs over whole tables: each takes a session and the folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.chat_turns import canonical_turns
from fieldlens.llm.decontaminate import benchmark_passages
from fieldlens.llm.embedding_dedup import near_duplicates
from fieldlens.llm.language_id import fit_profiles, predict_language
from fieldlens.llm.license_scan import scan_licenses
from fieldlens.llm.ngram_join import similar_documents
from fieldlens.llm.source_mix import Mixture
from fieldlens.llm.storage import new_folder
from fieldlens.llm.token_files import read_tokenizer, token_file_contents, write_token_files
from fieldlens.llm.toxicity import fit_severity, grade_severity
from fieldlens.llm.url_filter import judge_urls
from fieldlens.llm.warc import capture_index, write_archives
from fieldlens.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Which sites to crawl: host, path and verdict.
URL_RULES = """VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)"""


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the place and the number of edits."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def ngram_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of 90% shared three-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), words=3, similarity=0.9)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = fit_profiles(docs.filter(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in ORC files, described from the files."""
    path = f"{new_folder(spark, 'token-files')}/tokens"
    write_token_files(read_table(spark, folder, "documents"), path, read_tokenizer(tokenizer_path()))
    return token_file_contents(spark, path)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 takes from every document."""
    return Mixture(read_table(spark, folder, "documents")).taken()


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document: 0 for clean, 1 for toxic, 2 for toxic text of low quality."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    grade = F.col("toxic") * (2 - F.coalesce("quality", F.lit(1)))
    return grade_severity(docs, fit_severity(docs.join(labels.select("doc_id", grade.alias("grade")), "doc_id")))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as canonical turns with their speakers."""
    return canonical_turns(read_table(spark, folder, "conversations"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """All pages as web archives with deduplicated payloads, listed from their global index."""
    work = new_folder(spark, "archives")
    archives = write_archives(read_table(spark, folder, "pages"), work)
    captures = capture_index(spark, archives, work)
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more, linked and grouped."""
    return near_duplicates(read_table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the url of every page is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages"), spark.sql(URL_RULES))
