"""Find licence notices in documents by diagonal voting, in plain DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that count wherever their words stand next to each other, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual notices, of which a copy may lack or change some words, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit-notice",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit-grant",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
}

#: Stands for the document itself, so that one without any match keeps its row.
WHOLE_TEXT = "whole text"


def word_pairs(words: Column) -> Column:
    """Hash of each word with its successor; the last word has none."""
    return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of each template: gram, at (its place), pairs (in the template), label, exact."""
    known = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for text, label in notices.items()]
    rows = F.array(*[F.struct(F.lit(t).alias("template"), F.lit(n).alias("label"), F.lit(e).alias("exact")) for t, n, e in known])
    words = spark.range(1).select(F.explode(rows).alias("t")).select("t.*", F.split("template", " ").alias("words"))
    pairs = F.size("words") - 1
    grams = words.select("template", "label", "exact", pairs.alias("pairs"), F.posexplode(F.slice(word_pairs(F.col("words")), 1, pairs)).alias("at", "gram"))
    return grams.unionByName(
        spark.range(1).select(
            F.lit(WHOLE_TEXT).alias("template"), F.lit("").alias("label"), F.lit(False).alias("exact"),
            F.lit(0).alias("pairs"), F.lit(0).alias("at"), F.xxhash64(F.lit(WHOLE_TEXT)).alias("gram"),
        )
    )


def _labels(found: Column) -> Column:
    """The distinct labels of the spans that are ``found``, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",")


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    shift: int = 3,
    coverage: float = 0.7,
) -> DataFrame:
    """Label the licence phrases and notices of every document.

    All pairs of successive words are joined with the word pairs of the
    templates. Matches of one template at one distance between both places lie on
    a diagonal. A phrase is found where its diagonal is complete. For notices,
    diagonals up to ``shift`` apart are merged, which bridges missing and added
    words; a notice is found where ``coverage`` of its pairs matched within a
    stretch of about its length.

    ``docs`` needs ``doc_id`` and ``text``. Words are runs of a-z, digits and
    non-ASCII characters after lower-casing; templates have at most 64 words.
    Returns one row per input row: doc_id, n_words, n_base (places of phrases),
    first_word and last_word (first and last place, from 0; null without one),
    base_labels, labels (with those of notices; distinct, sorted, joined by
    commas) and score (largest share of a template found, 0 to 1). Null and empty
    texts have no words and empty labels; null or repeated doc_ids keep their rows.
    """
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"),
    )
    grams = words.select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"),
        F.posexplode(F.concat(word_pairs(F.col("words")), F.array(F.xxhash64(F.lit(WHOLE_TEXT))))).alias("place", "gram"),
    )
    matches = grams.join(F.broadcast(_templates(docs.sparkSession, phrases, notices)), "gram").repartition("row")
    document = ["row", "doc_id", "n_words"]
    template = ["template", "label", "exact", "pairs"]
    diagonal = F.when(F.col("template") == WHOLE_TEXT, 0).otherwise(F.col("place") - F.col("at"))
    votes = matches.groupBy(*document, *template, diagonal.alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, at)")).alias("found")
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("exact"), 0).otherwise(shift)
    spans = (
        votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(along))
        .groupBy(*document, *template, "span")
        .agg(F.bit_or("found").alias("found"), F.min("diagonal").alias("begin"), F.max("diagonal").alias("end"))
        .withColumn("share", F.when(F.col("pairs") > 0, F.bit_count("found") / F.col("pairs")).otherwise(0.0))
    )
    is_phrase = F.col("exact") & (F.col("share") == 1)
    in_place = F.col("end") - F.col("begin") <= F.greatest(F.lit(shift), F.col("pairs") * (1 - coverage))
    is_notice = ~F.col("exact") & (F.col("share") >= coverage) & in_place
    return (
        spans.groupBy(*document)
        .agg(
            F.count_if(is_phrase).alias("n_base"),
            F.min(F.when(is_phrase, F.col("begin"))).cast("long").alias("first_word"),
            F.max(F.when(is_phrase, F.col("begin"))).cast("long").alias("last_word"),
            _labels(is_phrase).alias("base_labels"),
            _labels(is_phrase | is_notice).alias("labels"),
            F.max("share").alias("score"),
        )
        .drop("row")
    )
