"""Find licence notices in text, also when their wording differs a little.

Short phrases are matched word for word. Whole notices are templates: a text
block has a notice if it contains enough of the template's distinct words. That
is a set-similarity join of blocks with templates, and it is exact. Template
words are put in one order, from rare to frequent in the corpus. A block with
enough of them must contain one of the template's first few, so only these rare
words are joined on. The first common word at place i leaves the template's
words from i on to be found, which a block of too few known words cannot do.

All steps are column expressions. Template words, a few hundred, are the only
thing that tasks and driver share.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.quality_rules import let
from cohortcast.llm.stages import stored

#: Label and words of phrases that name a licence.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
#: Label and wording of notices, from one-liners to the openings of full texts.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc", "Licensed under CC BY"),
    ("cc", "This work is licensed under a Creative Commons Attribution"),
    ("reserved", "All rights reserved"),
)
#: Share of a template's distinct words that a block must contain.
CONTAINMENT = 0.9

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN, text.translate(str.maketrans(UPPER, LOWER))) if w]


def known_words(docs: DataFrame, vocabulary: Iterable[str], doc_id: str, text: str) -> DataFrame:
    """Per document a unique ``row``, ``doc``, ``n_words`` and the ``known``
    words: place (``at``) and ``word`` of those in ``vocabulary``."""
    chosen = list(vocabulary)
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    place = lambda w, i: F.when(w.isin(chosen), F.struct(i.alias("at"), w.alias("word")))
    found = let(F.array_remove(F.split(lower, BETWEEN), ""), lambda w: F.struct(F.size(w).alias("n"), F.array_compact(F.transform(w, place)).alias("known")))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc"), found.alias("found"))
    return stored(rows.select("row", "doc", F.col("found.n").cast("long").alias("n_words"), "found.known"), "known-words")


def _phrase_places(label: str, phrase: str) -> Column:
    """``at`` and ``label`` of every place where the phrase's words follow each other."""
    first, *others = _words(phrase)

    def begins(x: Column, k: Column) -> Column:
        here = x["word"] == first
        for j, word in enumerate(others, 1):
            after = F.get("known", k + j)
            here = here & F.coalesce((after["word"] == word) & (after["at"] == x["at"] + j), F.lit(False))
        return F.when(here, F.struct(x["at"].cast("long").alias("at"), F.lit(label).alias("label")))

    return F.array_compact(F.transform("known", begins))


def find_notices(rows: DataFrame, notices: Iterable[tuple[str, str]], containment: float) -> DataFrame:
    """Join the blocks of ``rows`` (see :func:`known_words`) with the notices.

    For a template of m words, a block is 2m words long and one starts every
    m words, so a notice always lies within a block. Returns ``row``,
    ``start`` and ``end`` of a block, ``label``, and the ``share`` of the
    template's distinct words in it, which is ``containment`` or more.
    """
    counts = rows.select(F.explode(F.array_distinct(F.col("known.word"))).alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in counts.collect()}  # one row per template word
    heads, rare = [], set()
    for template, (label, text) in enumerate(notices):
        words = _words(text)
        ordered = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
        needed = math.ceil(len(ordered) * containment - 1e-9)
        for i, word in enumerate(ordered[: len(ordered) - needed + 1]):
            rest = F.array(*map(F.lit, ordered[i:]))
            named = {"head": word, "template": template, "label": label, "words": len(words), "size": len(ordered), "needed": needed}
            heads.append(F.struct(*(F.lit(v).alias(k) for k, v in named.items()), rest.alias("rest")))
            rare.add(word)
    index = rows.sparkSession.range(1).select(F.inline(F.array(*heads)))
    reach = 2 * max(len(_words(text)) for _, text in notices)

    # Each rare word takes the known words around it along, as many as a block can hold.
    around = lambda k: F.slice("known", F.greatest(F.lit(1), k + 1 - reach), F.lit(2 * reach))
    near = F.array_compact(F.transform("known", lambda x, k: F.when(x["word"].isin(sorted(rare)), F.struct(x["at"].alias("at"), x["word"].alias("head"), around(k).alias("near")))))
    met = rows.select("row", F.inline(near)).join(F.broadcast(index), "head")
    block = F.expr("at DIV words")
    blocks = met.withColumn("block", F.explode(F.array(block, F.greatest(block - 1, F.lit(0))))).withColumn("start", F.col("block") * F.col("words"))
    inside = F.filter("near", lambda x: (x["at"] >= F.col("start")) & (x["at"] < F.col("start") + 2 * F.col("words")))
    held = blocks.withColumn("held", F.array_distinct(F.transform(inside, lambda x: x["word"]))).where(F.size("held") >= F.col("needed"))
    common = held.withColumn("common", F.size(F.array_intersect("held", "rest"))).where("common >= needed")
    end = (F.col("start") + 2 * F.col("words")).alias("end")
    return common.groupBy("row", "start", end, "label").agg(F.max(F.col("common") / F.col("size")).alias("share"))


def scan_licenses(
    docs: DataFrame,
    notices: Iterable[tuple[str, str]] = NOTICES,
    phrases: Iterable[tuple[str, str]] = PHRASES,
    containment: float = CONTAINMENT,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find licence phrases and notices in every text.

    Returns ``doc_id``, ``n_words``, ``phrases`` (``at`` and ``label``, by
    place) and ``notices`` (``start``, ``end``, ``label`` and ``share``, by
    place; ends are exclusive and may lie beyond the text). Places count words
    from 0. Words are runs of digits, letters and non-ASCII characters, with
    A-Z in lower case. Null counts as empty; texts without a find have empty
    arrays. One row per input row, repeated ids included; other columns are
    left out.
    """
    notices, phrases = list(notices), list(phrases)
    rows = known_words(docs, sorted({w for _, t in (*notices, *phrases) for w in _words(t)}), doc_id, text)
    found = find_notices(rows, notices, containment).groupBy("row")
    found = stored(found.agg(F.sort_array(F.collect_list(F.struct("start", "end", "label", "share"))).alias("notices")), "notices")
    placed = rows.select("row", "doc", "n_words", F.array_sort(F.concat(*(_phrase_places(*p) for p in phrases))).alias("phrases")).join(found, "row", "left")
    none = F.array().cast("array<struct<start:bigint,end:bigint,label:string,share:double>>")
    return placed.select(F.col("doc").alias(doc_id), "n_words", "phrases", F.coalesce("notices", none).alias("notices"))


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: phrases, the labels they and the notices give, and how
    much of a notice was found at best (1 with a phrase)."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named, noticed = F.col("phrases.label"), F.col("notices.label")
    n = F.size("phrases").cast("long")
    return scan_licenses(docs).select(
        "doc_id", "n_words", n.alias("n_base"), F.array_min("phrases.at").alias("first_word"), F.array_max("phrases.at").alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, noticed)).alias("labels"),
        F.when(n > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )
