"""Find licences named or quoted in texts.

Two ways add up. Phrases such as "apache license" are looked up word by word.
Notices of known licences are found as word sets: a text is cut into overlapping
blocks of words, and a block holds a notice if it has enough of its words.
The words of a notice are ordered from the rarest to the most frequent in the
corpus. A block that has enough of them has at least one of the first few
(prefix), can't have fewer words than are needed (length), and from its first
match on there must be enough words left (position); only blocks that pass
these tests are compared in full, and no block that holds a notice is missed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.llm.quality_rules import let

#: Words of lowered text: letters and digits of ASCII and all characters beyond it.
#: The separators are listed one by one, which Java's patterns test several times as fast as ranges.
WORD = "[^" + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isdigit() and not chr(code).islower()) + "]+"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of the notices that these licences ask to be kept in files.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "gpl": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
}
#: Share of a notice's different words that a block must have.
LEAST_SHARE = 0.8
#: Words of a block; each begins half a block after the one before.
BLOCK_WORDS = 64


def words_of(notice: str) -> list[str]:
    return re.findall(WORD, notice.lower())


def all_words() -> Column:
    return F.coalesce(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def word_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """How often each of these few words stands in all texts."""
    found = docs.select(F.explode(all_words()).alias("word")).where(F.col("word").isin(words))
    return dict.fromkeys(words, 0) | {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}


def phrase_places(words: Column, phrase: str, label: str) -> Column:
    """Array of (place, label) for each place where the words of the phrase stand one after another."""
    first, *others = phrase.split()

    def stands_at(i: Column) -> Column:
        test = F.lit(True)
        for k, other in enumerate(others, 1):
            test = test & F.get(words, i + k).eqNullSafe(F.lit(other))
        return test

    starts = F.filter(F.transform(words, lambda word, i: F.when(word == first, i)), lambda i: i.isNotNull())
    return F.transform(F.filter(starts, stands_at), lambda i: F.struct(i.alias("place"), F.lit(label).alias("label")))


def notice_share(words: Column, label: str, ordered: list[str], needed: int, known: list[str], block_words: int) -> Column:
    """(label, share): the largest share of the notice's words that one block has, null if no block passes the tests.

    ordered has the notice's words, rarest first; known has all words that matter.
    """
    step = block_words // 2
    prefix = ordered[: len(ordered) - needed + 1]
    notice = F.array(*map(F.lit, ordered))
    starts = F.filter(F.transform(words, lambda word, i: F.when(word.isin(prefix), F.floor(i / step).cast("int"))), lambda k: k.isNotNull())
    blocks = F.array_distinct(F.flatten(F.transform(starts, lambda k: F.array(F.greatest(k - 1, F.lit(0)), k))))

    def share(block: Column) -> Column:
        first = F.array_position(F.transform(notice, lambda word: F.array_contains(block, word)), True)
        may_match = (F.size(block) >= needed) & (first > 0) & (len(ordered) - first + 1 >= needed)
        return F.when(may_match, F.size(F.array_intersect(notice, block)) / len(ordered))

    within = lambda k: F.filter(F.slice(words, k * step + 1, block_words), lambda word: word.isin(known))
    best = F.array_max(F.transform(blocks, lambda k: let(within(k), share)))
    return F.struct(F.lit(label).alias("label"), best.alias("share"))


def order_words(notice: str, frequencies: Mapping[str, int], least_share: float) -> tuple[list[str], int]:
    """The notice's different words, rarest first, and how many of them a block needs."""
    ordered = sorted(set(words_of(notice)), key=lambda word: (frequencies[word], word))
    return ordered, math.ceil(least_share * len(ordered))


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    least_share: float = LEAST_SHARE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Licences of each document: phrases with their places, and notices quoted closely enough.

    Adds n_words, n_base (places of phrases), first_word and last_word (the
    first and last of these places, counted in words), base_labels, labels
    and score (the largest share of a notice in a block, 1 where a phrase is
    found, else 0). Passages of up to half a block lie in one block as a whole.
    A null text has no words. Each row is judged by itself, so repeated rows
    get equal results; other columns stay, but for those named like new ones.
    """
    new = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    known = sorted({word for notice in notices.values() for word in words_of(notice)})
    frequencies = word_frequencies(docs, sorted({*known, *" ".join(phrases).split()}))
    ordered = {label: order_words(notice, frequencies, least_share) for label, notice in notices.items()}

    # Each match needs one of these words; texts without any are only counted.
    hints = {min(phrase.split(), key=frequencies.get) for phrase in phrases}
    hints = hints.union(*(words[: len(words) - needed + 1] for words, needed in ordered.values()))
    hinted = F.arrays_overlap("found", F.array(*map(F.lit, sorted(hints))))
    places = F.concat(*[phrase_places(F.col("words"), phrase, label) for phrase, label in phrases.items()])
    shares = F.array(*[notice_share(F.col("words"), label, words, needed, known, block_words) for label, (words, needed) in ordered.items()])
    nothing = F.array().cast("array<string>")
    scanned = (
        docs.select("text", F.struct(*[c for c in docs.columns if c not in new]).alias("document"))
        .withColumn("found", all_words())
        .withColumn("n_words", F.size("found").cast("long"))
        .withColumn("words", F.when(hinted, F.col("found")))
        .withColumn("places", F.when(F.col("words").isNotNull(), places))
        .withColumn("notices", F.when(F.col("words").isNotNull(), F.filter(shares, lambda one: one["share"] >= least_share)))
    )
    labels = lambda column: F.coalesce(F.transform(column, lambda one: one["label"]), nothing)
    joined = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    return (
        scanned.withColumn("n_base", F.when(F.col("places").isNotNull(), F.size("places")).otherwise(0).cast("long"))
        .withColumn("first_word", F.array_min(F.transform("places", lambda one: one["place"])).cast("long"))
        .withColumn("last_word", F.array_max(F.transform("places", lambda one: one["place"])).cast("long"))
        .withColumn("base_labels", joined(labels("places")))
        .withColumn("labels", joined(F.concat(labels("places"), labels("notices"))))
        .withColumn("score", F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda one: one["share"])), F.lit(0.0))))
        .select("document.*", *new)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
