"""Licence notices in texts: fixed phrases, and blocks that resemble a notice.

Resemblance is an exact set-similarity join. A block of text matches a notice when
it holds a given share of the notice's distinct words, and all that name the licence. Words are ordered from rare
to frequent over the whole corpus; if block and notice share enough words, their
rarest ones, the prefixes, must meet. Length and positional filters drop pairs that
cannot reach the share, and the rest are verified. Everything runs on DataFrame
functions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening sentences of widely used notices, with their labels.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ofl", "Permission is hereby granted, free of charge, to any person obtaining a copy of this Font Software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)

#: Words that tell one licence from another: a block must hold all of these that its notice has.
NAMES = frozenset(("apache", "mit", "gnu", "mozilla", "creative", "commons", "attribution", "cc", "by", "nc",
                   "noncommercial", "sharealike", "noderivatives", "font"))

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BLOCK_END = r"(?<=[.!?;])\s+|\n\s*\n"


def _words(text: Column) -> Column:
    """Lower-case words joined by single blanks, with one at either end."""
    return F.lower(F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), _BETWEEN, " "))


def _plain_words(text: str) -> list[str]:
    return sorted(set("".join(c.lower() if c.isalnum() else " " for c in text).split()))


def _phrase_starts(words: Column, phrase: str) -> Column:
    first, *rest = phrase.split(" ")
    def starts(word: Column, at: Column) -> Column:
        here = word == first
        for k, other in enumerate(rest, start=1):
            here = here & (F.get(words, at + k) == other)
        return F.when(here, at)
    return F.filter(F.transform(words, starts), lambda x: x.isNotNull())


def _table(spark, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of literals that needs no Python on the executors."""
    names = [c.split()[0] for c in schema.split(", ")]
    values = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row))) for row in rows))
    return spark.range(1).select(F.inline(values))


def rivals(sets: list[tuple[str, list[str]]], containment: float) -> list[list[int]]:
    """For each notice, those of other licences whose words nearly include its own, so that both match one text."""
    return [[j for j, (other, more) in enumerate(sets) if other != label and len(set(words) & set(more)) >= containment * len(words)]
            for label, words in sets]


def similar_notices(texts: DataFrame, notices: tuple[tuple[str, str], ...], containment: float) -> DataFrame:
    """``h1``, ``h2`` (identity of a text), ``label`` and ``share`` of each matching notice.

    ``texts`` has h1, h2, text and words (see ``_words``). Where a block matches two notices
    of which one nearly includes the other, the one with more words in the block counts.
    """
    sets = [(label, _plain_words(text)) for label, text in notices]
    vocabulary = sorted({w for _, words in sets for w in words})
    known = F.array(*map(F.lit, vocabulary))
    counts = dict(texts.select(F.explode(F.array_intersect(F.split("words", " "), known)).alias("word"))
                  .groupBy("word").count().collect())
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    index, least, against = [], {}, rivals(sets, containment)
    for number, (label, words) in enumerate(sets):
        order = sorted(rank[w] for w in words)
        need = ceil(containment * len(order) - 1e-9)
        least[number] = need
        names = F.array(*(F.lit(rank[w]) for w in words if w in NAMES)).cast("array<int>")
        other = F.array(*map(F.lit, against[number])).cast("array<int>")
        index += [(r, at, number, label, len(order), need, order, names, other) for at, r in enumerate(order[: len(order) - need + 1])]
    entries = _table(texts.sparkSession, index, "word, at, notice, label, size, need, ranks, names, rivals")

    rare = sorted({row[0] for row in index})
    by_rank = sorted(rank, key=rank.get)
    pattern = " (?:" + "|".join(by_rank[r] for r in rare) + ") "
    blocks = (texts.where(F.col("words").rlike(pattern))
              .select("h1", "h2", F.posexplode(F.split("text", _BLOCK_END)).alias("block", "part"))
              .select("h1", "h2", "block", _words(F.col("part")).alias("part")).where(F.col("part").rlike(pattern)))
    ranks = F.create_map(*(x for w, r in rank.items() for x in (F.lit(w), F.lit(r))))
    held = F.array_sort(F.transform(F.array_intersect(F.split("part", " "), known), lambda w: F.element_at(ranks, w)))
    blocks = blocks.select("h1", "h2", "block", held.alias("held"))
    prefix = F.slice("held", 1, F.greatest(F.size("held") - min(least.values()) + 1, F.lit(0)))
    pairs = (blocks.select("h1", "h2", "block", "held", F.posexplode(prefix).alias("place", "word")).join(F.broadcast(entries), "word")
             .where(F.size("held") >= F.col("need"))
             .where(F.least(F.size("held") - F.col("place"), F.col("size") - F.col("at")) >= F.col("need"))
             .dropDuplicates(["h1", "h2", "block", "notice"]))
    common = F.size(F.array_intersect("held", "ranks"))
    named = F.size(F.array_except("names", "held")) == 0
    match = F.struct("notice", "label", "rivals", common.alias("common"), (common / F.col("size")).alias("share"))
    matches = pairs.where((common >= F.col("need")) & named).groupBy("h1", "h2", "block").agg(F.collect_list(match).alias("m"))
    closest = F.filter("m", lambda x: ~F.exists("m", lambda y: F.array_contains(x["rivals"], y["notice"]) & (y["common"] > x["common"])))
    return matches.select("h1", "h2", F.explode(closest).alias("x")).select("h1", "h2", "x.label", "x.share")


def scan(df: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, containment: float = 0.8,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence labels of every row of ``df``.

    Returns ``key``, ``n_words``, the places of the fixed phrases (``n_base``, and
    their smallest and largest first word as ``first_word`` and ``last_word``, null if
    there are none), ``base_labels``, ``labels`` (those of notices too; distinct, sorted,
    joined by commas) and ``score``: 1 for a phrase, else the largest share of a
    notice's words that one block holds, or 0 below ``containment``. A null text is
    empty. Blocks end at sentence ends and blank lines. ``notices`` is a short fixed list.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(F.col(key).alias("key"), body.alias("text"), F.xxhash64(body).alias("h1"), F.xxhash64(F.lit(1), body).alias("h2"),
                     _words(body).alias("words"))
    found = (similar_notices(rows.drop("key"), notices, containment).groupBy("h1", "h2")
             .agg(F.collect_set("label").alias("similar"), F.max("share").alias("share")))
    any_phrase = F.lit(False)
    for phrase in PHRASES:
        any_phrase = any_phrase | F.contains(F.col("words"), F.lit(f" {phrase} "))
    blanks = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit("")))
    split = F.split(F.trim("words"), " ")
    places = rows.select("key", "h1", "h2", F.greatest(blanks - 1, F.lit(0)).cast("long").alias("n_words"),
                         F.when(any_phrase, split).alias("w"))
    places = places.select("key", "h1", "h2", "n_words", *(
        F.coalesce(_phrase_starts(F.col("w"), phrase), F.array().cast("array<int>")).alias(f"p{i}") for i, phrase in enumerate(PHRASES)))
    starts = F.concat(*(f"p{i}" for i in range(len(PHRASES))))
    base = F.filter(F.array(*(F.when(F.size(f"p{i}") > 0, F.lit(label)) for i, label in enumerate(PHRASES.values()))),
                    lambda x: x.isNotNull())
    none = F.array().cast("array<string>")
    return (places.join(found, ["h1", "h2"], "left")
            .select(F.col("key").alias(key), "n_words", F.size(starts).cast("long").alias("n_base"),
                    F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
                    F.array_join(F.array_sort(base), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union(base, F.coalesce("similar", none))), ",").alias("labels"),
                    F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))
