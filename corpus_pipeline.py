"""From raw documents to token files: the stages of the training corpus, in order.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame that is
written to Parquet; the next stage starts from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.decontaminate import drop_contaminated
from fieldlens.llm.language_id import UNKNOWN, fit_profiles, predict_language
from fieldlens.llm.ngram_join import keep_one_of_each
from fieldlens.llm.queries import tokenizer_path
from fieldlens.llm.source_mix import mix_documents
from fieldlens.llm.storage import new_folder, store
from fieldlens.llm.token_files import read_tokenizer, token_file_contents, write_token_files
from fieldlens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without any letter.

    Languages are learned from the rows that name theirs in ``lang``. Every text
    with a letter is nearest to one of them and stays, whichever it is; a row that
    names none gets that one as its ``lang``. Where no row names a language, texts
    with letters stay as they are. All other columns keep their values.
    """
    profiles = fit_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # names of their own keep the columns of docs apart from the prediction
    names = ["text" if name == "text" else f"own_{k}" for k, name in enumerate(docs.columns)]
    predicted = predict_language(docs.toDF(*names), profiles).filter(F.col("lang_pred") != UNKNOWN)
    lang = names[docs.columns.index("lang")]
    return predicted.withColumn(lang, F.coalesce(lang, "lang_pred")).select(*names).toDF(*docs.columns)


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return keep_one_of_each(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain items of the benchmark table."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that their sources reach the target weights."""
    return mix_documents(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return where each document stands in them."""
    path = f"{new_folder(spark, 'corpus')}/tokens"
    write_token_files(docs, path, read_tokenizer(tokenizer_path()))
    return token_file_contents(spark, path)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", no_near_copies),
    ("benchmark decontamination", no_benchmark_items),
    ("source mix", weighted_sources),
    ("token files", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs, work = read_table(spark, folder, "documents"), new_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, folder), f"{work}/stage-{number}")
    return docs
