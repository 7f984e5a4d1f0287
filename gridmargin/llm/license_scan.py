"""License notices in text: fixed phrases, and a similarity join against notice templates.

The join finds every block of text that holds at least a given share of a
template's distinct words, within one and a half times as many words.  A block
is a line, or the words around a line break, because notices are often
wrapped.  Words are ordered by how rare they are in the whole corpus.  A block that reaches the threshold must hold one of
the template's few rarest words (prefix), must be long enough (length), and
must still have enough words left after the first match (position); only
blocks that pass are compared in full.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of digits, ASCII letters and all non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices as projects print them, with the identifier of the license they name.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "all rights reserved no part of this publication may be reproduced": "proprietary",
}

LOOSENESS = 1.5  # length of a stretch that can be a notice, in distinct words of its template

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text in order, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(WORD), F.lit(0))


def phrase_places(found: Column, phrase: str, label: str) -> Column:
    """(place, label) wherever a phrase's words stand one after the other in an array of words."""
    parts = phrase.split()
    return F.filter(
        F.transform(found, lambda w, i: F.when(
            (w == parts[0]) & (F.slice(found, i + 1, len(parts)) == F.array(*map(F.lit, parts))),
            F.struct(i.cast("long").alias("place"), F.lit(label).alias("label")))),
        lambda place: place.isNotNull())


def phrase_matches(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per row the number of words and, as an array (place, label), where phrases stand."""
    text = F.coalesce(F.col("text"), F.lit(""))
    any_phrase = "(?i)" + "|".join(GAP.join(p.split()) for p in phrases)
    found = F.col("found")
    places = F.array_sort(F.flatten(F.array(*(
        phrase_places(found, phrase, label) for phrase, label in phrases.items()))))
    return (docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                        F.when(text.rlike(any_phrase), words(text)).otherwise(F.array().cast("array<string>"))
                        .alias("found"))
            .select("doc_id", "n_words", places.alias("places")))


def any_word(vocabulary: list[str]) -> str:
    """Pattern of any of some words, as whole words; of nothing when there are none."""
    inside = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    return f"(?i)(?<!{inside})(?:{'|'.join(vocabulary)})(?!{inside})" if vocabulary else "(?!)"


def word_frequencies(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often each word of a small vocabulary occurs in all texts."""
    counts = (docs.select(F.explode(F.regexp_extract_all("text", F.lit(any_word(vocabulary)), F.lit(0))).alias("word"))
              .groupBy("word").count().groupBy(F.lower("word").alias("word")).agg(F.sum("count").alias("n")))
    return dict.fromkeys(vocabulary, 0) | {r.word: r.n for r in counts.collect()}  # one row per word


def around_breaks(docs: DataFrame, reach: int) -> DataFrame:
    """Blocks (doc_id, block) of up to ``reach`` words on either side of every line break.

    They go on over further breaks, so a notice of up to ``reach`` + 1 words
    is whole in one of them however it is wrapped.
    """
    tokens = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(WORD + r"|\n"), F.lit(0))
    # One break between words: then every second token at least is a word.
    single = F.filter("tokens", lambda w, i: (w != "\n") | (F.get("tokens", i + 1) != "\n"))
    some = lambda start, n: F.filter(F.slice("tokens", start, n), lambda w: w != "\n")
    before = lambda i: F.reverse(some(F.greatest(i + 1 - 2 * reach, F.lit(1)), F.least(i, F.lit(2 * reach))))
    after = lambda i: some(i + 2, F.lit(2 * reach))
    blocks = F.filter(F.transform("tokens", lambda w, i: F.when(
        w == "\n", F.concat(F.reverse(F.slice(before(i), 1, reach)), F.slice(after(i), 1, reach)))),
        lambda block: block.isNotNull())
    return (docs.where(F.contains("text", F.lit("\n"))).select("doc_id", tokens.alias("tokens"))
            .select("doc_id", single.alias("tokens")).select("doc_id", F.explode(blocks).alias("block")))


def similar_blocks(docs: DataFrame, templates: dict[str, str] = TEMPLATES, threshold: float = 0.9) -> DataFrame:
    """Templates of which a block holds at least ``threshold`` of the words close together.

    Returns (doc_id, label, containment).
    """
    spark = docs.sparkSession
    vocabulary = sorted({w for t in templates for w in t.split()})
    frequency = word_frequencies(docs, vocabulary)
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency[w], w)))}
    prefixes = []
    for template, label in templates.items():
        ordered = sorted(set(template.split()), key=order.get)
        needed = math.ceil(threshold * len(ordered) - 1e-9)
        prefixes += [(w, i, label, ordered, needed) for i, w in enumerate(ordered[:len(ordered) - needed + 1])
                     if frequency[w]]
    starts = spark.createDataFrame(
        prefixes, "word string, place int, label string, template array<string>, needed int")
    rare = sorted({p[0] for p in prefixes})
    first_words = any_word(rare)
    rank = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))

    texts = docs.where(F.col("text").rlike(first_words))
    lines = (texts.select("doc_id", F.explode(F.split("text", "\n")).alias("block"))
             .where(F.col("block").rlike(first_words)).select("doc_id", words(F.col("block")).alias("block")))
    wrapped = around_breaks(texts, max(len(t.split()) for t in templates) - 1)
    blocks = lines.unionAll(wrapped.where(F.arrays_overlap("block", F.array(*map(F.lit, rare)).cast("array<string>"))))
    # Only words of the templates can match, each with its place in the block; the rarest come first.
    places = F.filter(F.transform("block", lambda w, i: F.when(
        w.isin(vocabulary), F.struct(i.alias("place"), w.alias("word")))), lambda x: x.isNotNull())
    known = F.array_sort(F.transform(F.array_distinct("places.word"), lambda w: F.struct(
        rank[w].alias("rank"), w.alias("word"))))
    tokens = blocks.select("doc_id", places.alias("places")).select("doc_id", "places", known.alias("known"))
    met = (tokens.select("*", F.posexplode("known").alias("at", "token"))
           .join(F.broadcast(starts), F.col("token.word") == F.col("word"))  # as small as the templates
           .where((F.size("known") >= F.col("needed"))
                  & (F.size("known") - F.col("at") >= F.col("needed") - F.col("place")))
           .where(F.size(F.array_intersect(F.col("known.word"), F.col("template"))) >= F.col("needed")))
    # The words must stand close together: within a stretch somewhat longer than the template.
    own = F.filter("places", lambda x: F.array_contains("template", x["word"]))
    reach = F.ceil(F.size("template") * LOOSENESS)
    shared = F.array_max(F.transform("own", lambda x: F.size(F.array_distinct(F.transform(
        F.filter("own", lambda y: (y["place"] >= x["place"]) & (y["place"] < x["place"] + reach)),
        lambda y: y["word"])))))
    return (met.withColumn("own", own).withColumn("shared", shared).where(F.col("shared") >= F.col("needed"))
            .withColumn("containment", F.col("shared") / F.size("template"))
            .groupBy("doc_id", "label").agg(F.max("containment").alias("containment")))


def scan(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """License notices of every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``places`` (place and label of every
    fixed phrase) and ``notices`` (label and containment of templates found in
    a line or across line breaks).  A null text is empty; rows that share a
    ``doc_id`` share their notices.
    """
    notices = (similar_blocks(docs, threshold=threshold)
               .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("label", "containment")))
                                      .alias("notices")))  # at most one per template
    return (phrase_matches(docs).join(notices, "doc_id", "left")
            .withColumn("notices", F.coalesce("notices", F.array().cast(notices.schema["notices"].dataType))))
