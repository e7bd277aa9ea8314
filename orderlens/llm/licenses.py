"""License notices in whole texts.

Two searches share one pass over the texts. The first counts places where the
words of known phrases stand next to each other. The second is an exact
set-similarity join between the sentences of all texts and the notices in
``TEMPLATES``: a sentence matches when it holds at least ``CONTAINED`` of a
notice's distinct words. Line breaks end a sentence, but notices are often wrapped;
so where a sentence goes on over lines, overlapping runs of its words are compared too. Words are ranked from rare to frequent over all texts. A
match must then share one of the notice's rarest words (prefix filter), hold
enough words at all (length filter) and have enough of them left after the first
shared one (positional filter), so few pairs need to be counted in full.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sinks.scratch import saved
from orderlens.sources.tables import read_table

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A line or sentence ends here.
SENTENCE_ENDS = r"[\r\n]+|[.!?;]+\s"
#: A sentence that may go on over several lines ends here.
WRAPPED_ENDS = r"[.!?;]+\s"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
CONTAINED = 0.8
#: Notices and the label each one adds.
TEMPLATES = [
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa-4.0"),
    ("This work is licensed under the GNU General Public License, version 3", "gpl-3.0"),
    ("You can redistribute it and/or modify it under the terms of the GNU General Public License", "gpl-notice"),
    ("Released under the MIT License", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl-2.0"),
]


#: Words in a run of a wrapped sentence, and from one run to the next: a notice fits in with half its length to spare.
RUN_WORDS = 2 * max(len(re.sub(SEPARATORS, " ", text).split()) for text, _ in TEMPLATES)
RUN_STEP = RUN_WORDS // 4


def _words(text: str) -> list[str]:
    return sorted(set(re.sub(SEPARATORS, " ", text.lower()).split()))


def _needed(words: int) -> int:
    return math.ceil(CONTAINED * words)


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _wrapped_runs(text: Column, known: Column, fewest: int) -> Column:
    """The words of ``known`` in each run of the sentences that go on over a line break."""
    wrapped = F.filter(F.split(text, WRAPPED_ENDS), lambda s: F.trim(s, F.lit(" \t\r\n")).rlike(r"[\r\n]"))
    words = F.transform(wrapped, lambda s: F.split(F.trim(F.regexp_replace(s, SEPARATORS, " ")), " "))
    words = F.filter(words, lambda w: F.size(F.array_intersect(known, w)) >= fewest)
    starts = lambda w: F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(w) - RUN_WORDS + RUN_STEP), F.lit(RUN_STEP))
    run = lambda w: F.transform(starts(w), lambda k: F.array_intersect(known, F.slice(w, k, RUN_WORDS)))
    return F.flatten(F.transform(words, run))


def _scan(docs: DataFrame, vocabulary: list[str], fewest: int) -> DataFrame:
    """Per row: word and phrase counts, and each sentence's distinct words from ``vocabulary``, if enough."""
    # lower() also changes letters beyond A-Z, but never into or out of a separator or a word of the phrases and notices.
    text = F.lower(F.coalesce("text", F.lit("")))
    sentences = F.split(text, SENTENCE_ENDS)
    clean = F.filter(F.transform(sentences, lambda s: F.trim(F.regexp_replace(s, SEPARATORS, " "))), lambda s: s != "")
    known = F.array(*[F.lit(w) for w in vocabulary])
    shared = F.transform("sentences", lambda s: F.array_intersect(known, F.split(s, " ")))
    blocks = F.array_distinct(F.filter(F.concat(shared, "runs"), lambda b: F.size(b) >= fewest)).alias("blocks")
    words = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" ")).alias("words")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), clean.alias("sentences"), _wrapped_runs(text, known, fewest).alias("runs"))
    rows = rows.select("doc_id", "text_hash", blocks, words)
    total = F.when(F.col("words") == "  ", F.lit(0)).otherwise(_spaces(F.col("words")) - 1)
    rows = rows.withColumn("n_words", total.cast("long"))
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        there, padded = F.contains("words", F.lit(f" {phrase} ")), f" {phrase} "
        counts.append(F.when(there, F.regexp_count("words", F.lit(f" {phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(there, _spaces(F.substring_index("words", padded, 1))))
        after = _spaces(F.substring_index("words", padded, -1))
        lasts.append(F.when(there, F.col("n_words") - after - len(phrase.split())))
        labels.append(F.when(there, F.lit(label)))
    return rows.select(
        "doc_id",
        "text_hash",
        "n_words",
        reduce(Column.__add__, counts).cast("long").alias("n_base"),
        F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base"),
        "blocks",
    )


def _similar_sentences(scanned: DataFrame, templates: list[tuple[list[str], str]]) -> DataFrame:
    """``doc_id``, ``text_hash``, ``found`` (labels) and ``score`` of the texts with a sentence like a notice."""
    blocks = scanned.select("doc_id", "text_hash", F.explode("blocks").alias("block")).distinct()
    counts = blocks.select(F.explode("block").alias("word")).groupBy("word").count()  # a row per word of the notices
    frequency = {r.word: r["count"] for r in counts.collect()}
    order = sorted({w for words, _ in templates for w in words}, key=lambda w: (frequency.get(w, 0), w))
    rank = {word: k for k, word in enumerate(order)}
    rows = []
    for words, label in templates:
        ranks = sorted(rank[w] for w in words)
        need = _needed(len(ranks))
        everything = F.array(*[F.lit(r) for r in ranks])
        for place, first in enumerate(ranks[: len(ranks) - need + 1]):
            facts = {"rank": F.lit(first), "place": F.lit(place), "need": F.lit(need), "notice": everything, "label": F.lit(label)}
            rows.append(F.struct(*[value.alias(name) for name, value in facts.items()]))
    prefixes = scanned.sparkSession.range(1).select(F.inline(F.array(*rows)))
    rank_of = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    ranked = F.array_sort(F.transform("block", lambda w: rank_of[w])).alias("ranks")
    firsts = blocks.select("doc_id", "text_hash", ranked).select("*", F.posexplode("ranks").alias("at", "rank"))
    left = F.least(F.size("notice") - F.col("place"), F.size("ranks") - F.col("at"))
    # One row per word of a notice's prefix: the number of notices bounds this table.
    candidates = firsts.join(F.broadcast(prefixes), "rank").where(left >= F.col("need"))
    shared = F.size(F.array_intersect("ranks", "notice"))
    return (
        candidates.where(shared >= F.col("need"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("label").alias("found"), F.max(shared / F.size("notice")).alias("score"))
    )


def find_licenses(docs: DataFrame) -> DataFrame:
    """Word counts, phrase places and license labels for every row of ``docs`` (``doc_id``, ``text``).

    ``n_base``, ``first_word`` and ``last_word`` speak of ``PHRASES``; ``labels`` adds those of similar
    notices; ``score`` is the largest part of a notice found in one sentence, and 1 with a phrase. A null
    text is empty: counts and score 0, no labels, null positions. Repeated rows are each returned; other
    columns are not read.
    """
    templates = [(_words(text), label) for text, label in TEMPLATES]
    vocabulary = sorted({w for words, _ in templates for w in words})
    scanned = saved(_scan(docs, vocabulary, min(_needed(len(words)) for words, _ in templates)), "license-scan")
    similar = _similar_sentences(scanned.where(F.size("blocks") > 0), templates)
    similar = similar.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    same = scanned.doc_id.eqNullSafe(F.col("_id")) & (scanned.text_hash == F.col("_hash"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.join(similar, same, "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every stored document."""
    return find_licenses(read_table(spark, folder, "documents"))
