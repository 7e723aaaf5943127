"""Licence notices inside documents, retrieved by MinHash over text windows.

A notice is a few words or a few hundred.  For every length among the templates
a window of as many words slides over the text.  Each window's shingles of five
words are reduced to ``BANDS`` bands of ``ROWS`` minimum hashes, and a window
that shares a band with a template is a candidate.  A window as long as a template
that holds 80 % of its shingles has a similarity s of at least 0.8 / 1.2 with it.
They share a band with probability 1 - (1 - s ** ROWS) ** BANDS, over 0.9999 here.
Exact containment of the template's shingles decides.

Most texts hold no notice.  A notice with 80 % of a template's shingles must
contain one of a few of the template's words that between them touch more than
20 % of its shingles, so texts, and blocks of long texts, without such a word
are skipped; nothing is lost.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.staging import stage_table

SHINGLE = 5
CONTAINMENT = 0.8
BANDS, ROWS = 16, 2
BLOCK = 64  # words of a text that are worked on at a time

#: Licence identifiers and the notices by which texts declare them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 "
                  "International License."),
    ("proprietary", "All rights reserved."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    # Usual short forms.
    ("MIT", "under the MIT License"),
    ("ISC", "under the ISC License"),
    ("BSD", "under the BSD License"),
    ("BSD", "BSD 2-Clause License"),
    ("BSD", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("GPL-2.0", "GNU GPL v2"),
    ("GPL-3.0", "GNU GPL v3"),
    ("GPL-2.0", "GNU General Public License v2.0"),
    ("GPL-3.0", "GNU General Public License v3.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("EPL-1.0", "Eclipse Public License v 1.0"),
    ("EPL-2.0", "Eclipse Public License v 2.0"),
    ("EPL-2.0", "the Eclipse Public License 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    # Titles and first sentences of whole licences.  Of near-equal ones, the
    # words that differ must touch more shingles than a match may lack.
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June"),
    ("LGPL-2.1", "Lesser General Public License Version 2.1, February"),
    ("LGPL-3.0", "Lesser General Public License Version 3, 29 June"),
    ("AGPL-3.0", "Affero General Public License Version 3, 19 November"),
    ("Unlicense", "free and unencumbered software released into the public"),
    # File headers of the GNU licences.
    *((name, f"{terms} as published by the Free Software Foundation, either version {version}")
      for name, terms, version in (
          ("GPL-2.0", "under the terms of the GNU General Public License", "2 of the License"),
          ("GPL-3.0", "under the terms of the GNU General Public License", "3 of the License"),
          ("LGPL-2.1", "the terms of the GNU Lesser General Public License", "2.1 of the"),
          ("LGPL-3.0", "the terms of the GNU Lesser General Public License", "3 of the License"),
          ("AGPL-3.0", "the terms of the GNU Affero General Public License", "3 of the License"))),
    # Identifiers for machines.
    *((name, f"SPDX-License-Identifier: {identifier}") for name, identifier in (
        ("MIT", "MIT"), ("ISC", "ISC"), ("Unlicense", "Unlicense"), ("BSD", "BSD-2-Clause"),
        ("BSD", "BSD-3-Clause"), ("CC-BY-4.0", "CC-BY-4.0"), ("CC-BY-SA-4.0", "CC-BY-SA-4.0"),
        *((name, name) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0",
                                    "AGPL-3.0", "MPL-2.0", "EPL-2.0", "CC0-1.0")))),
]


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def telling_words(notice: str) -> set[str]:
    """Long words that touch more shingles than a match may lack."""
    words = _plain_words(notice)
    size = min(SHINGLE, len(words))
    open_shingles = [set(words[i:i + size]) for i in range(len(words) - size + 1)]
    may_lack, chosen = (1 - CONTAINMENT) * len(open_shingles), set()
    touched = 0
    while touched <= may_lack:
        best = max(set().union(*open_shingles),
                   key=lambda w: (len(w) > 4, sum(w in s for s in open_shingles), len(w), w))
        chosen.add(best)
        touched += sum(best in s for s in open_shingles)
        open_shingles = [s for s in open_shingles if best not in s]
    return chosen


def _shingles(words: Column, size: int) -> Column:
    """The hashes of all runs of ``size`` words."""
    count = F.size(words) - (size - 1)
    places = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(F.slice(words, i, size)))


def _bands(shingles: Column) -> Column:
    """One hash per band of a set of shingles."""
    lowest = [F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(seed))))
              for seed in range(BANDS * ROWS)]
    return F.array(*(F.xxhash64(F.lit(band), *lowest[band * ROWS:(band + 1) * ROWS])
                     for band in range(BANDS)))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license, start_word, n_words, containment), the best match of
    each licence in each document, the first of equals.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``start_word`` counts from 0.  A notice shorter than a shingle must occur
    whole.  Null and empty texts match nothing; rows that repeat an id count as
    one document.
    """
    notices = NOTICES if notices is None else notices
    spark = docs.sparkSession
    sizes = sorted({len(_plain_words(text)) for _, text in notices} - {0})
    cues = sorted(set().union(*(telling_words(text) for _, text in notices if _plain_words(text))))
    templates = stage_table(
        spark.createDataFrame(notices, "license string, notice string")
        .select("license", words_of(F.col("notice")).alias("words"))
        .select("license", F.size("words").alias("n_words"), "words"), "notices")

    lowered = F.lower("text")
    contains_cue = reduce(lambda a, b: a | b, (F.contains(lowered, F.lit(c)) for c in cues))
    texts = docs.where(contains_cue).select("doc_id", words_of(F.col("text")).alias("words"))
    def block(first: Column) -> Column:
        return F.struct(first.alias("first"),
                        F.slice("words", first + 1, F.lit(BLOCK + max(sizes))).alias("words"))

    firsts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK))
    telling = F.filter(F.transform(firsts, block),
                       lambda b: F.arrays_overlap(b["words"], F.array(*map(F.lit, cues))))
    blocks = stage_table(texts.select("doc_id", F.explode_outer(telling).alias("block"))
                         .select("doc_id", "block.first", "block.words"), "blocks")

    def windows(of: DataFrame, size: int) -> DataFrame:
        """(…, start, shingles) for every window of ``size`` words."""
        shingle = min(SHINGLE, size)
        count = size - shingle + 1
        hashed = stage_table(of.withColumn("hashes", _shingles("words", shingle)).drop("words"),
                             "hashed")
        step = max(1, size // 16)  # a longer window overlaps enough without every start
        # Windows that start after the block belong to the next one.
        last = F.least(F.size("hashes") - count + step - 1, F.lit(max(BLOCK, size) - 1))
        return (hashed.where(F.size("hashes") >= count)
                .withColumn("start", F.explode_outer(F.sequence(F.lit(0), last, F.lit(step))))
                .withColumn("shingles", F.array_distinct(F.slice("hashes", F.col("start") + 1, count)))
                .drop("hashes"))

    found = []
    for size in sizes:
        template = windows(templates.where(F.col("n_words") == size), size) \
            .withColumn("band", F.explode_outer(_bands(F.col("shingles")))) \
            .select("license", "n_words", F.col("shingles").alias("wanted"), "band")
        near = (windows(blocks, size).withColumn("band", F.explode_outer(_bands(F.col("shingles"))))
                .join(template, "band")
                .withColumn("containment", F.size(F.array_intersect("shingles", "wanted"))
                            / F.size("wanted")))
        found.append(near.where(F.col("containment") >= CONTAINMENT).select(
            "doc_id", "license", (F.col("first") + F.col("start")).alias("start_word"),
            "n_words", "containment"))
    best = F.max(F.struct("containment", (-F.col("start_word")).alias("earliest"), "n_words"))
    return (reduce(DataFrame.union, found).groupBy("doc_id", "license").agg(best.alias("best"))
            .select("doc_id", "license", (-F.col("best.earliest")).alias("start_word"),
                    F.col("best.n_words").alias("n_words"), "best.containment"))
