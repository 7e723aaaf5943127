"""Benchmark passages inside training documents, found by winnowing.

A window of ``WINDOW`` words that also occurs in a benchmark item is a leak.
Comparing every window of every document would move the whole corpus.  Instead
both sides keep a few fingerprints: the hash of every ``GRAM`` consecutive
words, reduced to the lowest one among each ``WINDOW - GRAM + 1`` neighbours.
Two texts that share a window share the grams in it and so keep the same one:
every shared window is guaranteed to be found.  Documents with a common
fingerprint are then extended: each of their windows is looked up.

Everything is built from DataFrame functions.  Fingerprints meet in one
equi-join; Spark broadcasts the benchmark's side where it is small enough.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.staging import stage_table

WINDOW = 13  # words that count as copied
GRAM = 7     # words in a fingerprint; a quarter of all positions are kept
#: Between words: ASCII that is neither a digit nor a lower-case letter.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, with only A to Z lower-cased; none for null."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), lambda w: w != "")


def _with_later(values: Column, step: int, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with the one ``step`` places on.  The last ones have
    no such partner and are cut off by the caller."""
    return F.zip_with(values, F.slice(values, F.lit(step + 1), F.greatest(F.size(values), F.lit(1))),
                      join)


def winnowed(texts: DataFrame, words: str) -> DataFrame:
    """Adds ``kept``: the fingerprints of an array column of words.

    Hashes of seven words, and minima over seven of those, are built by
    doubling: from one to two, from two to four, and from four to seven.  Each
    step is a projection of its own, which keeps Spark from repeating it.
    """
    out = texts.withColumn("kept", F.transform(words, lambda w: F.xxhash64(w)))
    for step in (1, 2, 3):
        out = out.withColumn("kept", _with_later(F.col("kept"), step, lambda a, b: F.xxhash64(a, b)))
    grams = F.greatest(F.size("kept") - (GRAM - 1), F.lit(0))
    out = out.withColumn("kept", F.slice("kept", F.lit(1), grams))
    for step in (1, 2, 3):
        out = out.withColumn("kept", _with_later(F.col("kept"), step, lambda a, b: F.least(a, b)))
    windows = F.greatest(F.size("kept") - (WINDOW - GRAM), F.lit(0))
    return out.withColumn("kept", F.array_distinct(F.slice("kept", F.lit(1), windows)))


def _runs_of(words: str, length: int) -> Column:
    """Two hashes of every run of ``length`` words, with the run's first place.

    Together they have 128 bits, so that equal hashes mean equal words.
    """
    count = F.size(words) - (length - 1)
    places = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(
        i.alias("start"), F.xxhash64(F.slice(words, i, length)).alias("key"),
        F.xxhash64(F.slice(words, i, length), F.lit(length)).alias("key2")))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, words, length): the items' words and the length of their windows.

    An item of fewer words than a window is one window by itself; an item
    without words has none and disappears.
    """
    return (benchmark.select("item_id", words_of(F.col("text")).alias("words"))
            .where(F.size("words") > 0)
            .withColumn("length", F.least(F.size("words"), F.lit(WINDOW))))


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Word counts of all documents, the windows they share with items, and the items'.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns (doc_id, n_words),
    (doc_id, start, length, key, key2), where ``start`` counts words from 1 and
    the two keys name the window, and (key, key2, length, item_id).
    """
    items = stage_table(benchmark_windows(benchmark), "benchmark-items")
    # At most WINDOW - 1 small numbers; usually there are none.
    short = [r["length"] for r in items.where(F.col("length") < WINDOW)
             .select("length").distinct().orderBy("length").collect()]
    marks = (winnowed(items.where(F.col("length") == WINDOW), "words")
             .select(F.explode_outer("kept").alias("mark")))
    for length in short:
        marks = marks.union(items.where(F.col("length") == length)
                            .select(F.explode_outer(_runs_of("words", length)["key"])))
    marks = marks.where("mark is not null").distinct().withColumn("shared", F.lit(1))

    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    kept = winnowed(texts, "words")
    for length in short:  # short items have no fingerprint: their runs are looked up whole
        kept = kept.withColumn("kept", F.concat("kept", _runs_of("words", length)["key"]))
    counts = stage_table(
        kept.select("doc_id", F.size("words").alias("n_words"),
                    F.explode_outer("kept").alias("mark"))
        .join(marks, "mark", "left").groupBy("doc_id")
        .agg(F.max("n_words").cast("long").alias("n_words"), F.max("shared").alias("shared")),
        "word-counts")

    windows = None
    for length in [*short, WINDOW]:
        own = (items.where(F.col("length") == length)
               .select(F.explode_outer(_runs_of("words", length)).alias("run"), "length", "item_id")
               .select("run.key", "run.key2", "length", "item_id"))
        windows = own if windows is None else windows.union(own)
    # A table of its own has a known size: Spark broadcasts it while it is small,
    # and moves the texts only beyond that.
    shared = stage_table(counts.where("shared = 1").select("doc_id"), "shared")
    suspects = stage_table(
        docs.select("doc_id", "text").join(shared, "doc_id", "left_semi")
        .select("doc_id", words_of(F.col("text")).alias("words")), "suspects")
    runs = None
    for length in [*short, WINDOW]:
        own = (suspects.select("doc_id", F.explode_outer(_runs_of("words", length)).alias("run"))
               .select("doc_id", "run.start", F.lit(length).alias("length"), "run.key", "run.key2"))
        runs = own if runs is None else runs.union(own)
    distinct = windows.select("key", "key2", "length").distinct()
    return (counts.select("doc_id", "n_words"),
            stage_table(runs.join(distinct, ["key", "key2", "length"]), "overlaps"),
            stage_table(windows.distinct(), "benchmark-windows"))


def contamination(docs: DataFrame, benchmark: DataFrame, one_in: int = 20) -> DataFrame:
    """How much of each document is benchmark text.

    Returns doc_id, n_words, n_hit (words inside a shared window), items (the
    sorted ids, as strings, of the items with shared windows) and contaminated:
    whether at least one word ``one_in`` this many is hit.  Null and empty texts have
    no words and are clean.  Rows that repeat an id count as one document.
    """
    counts, overlaps, windows = find_overlaps(docs, benchmark)
    places = overlaps.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("at"))
    hit = places.select("doc_id", F.size(F.array_distinct(F.flatten(F.transform(
        "at", lambda w: F.sequence(w["start"], w["start"] + w["length"] - 1))))).alias("n_hit"))
    items = (overlaps.select("doc_id", "key", "key2", "length").distinct()
             .join(windows, ["key", "key2", "length"])
             .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string")))
                                    .alias("items")))
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0)).cast("long")
    return (counts.join(hit, "doc_id", "left").join(items, "doc_id", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (n_hit * one_in >= F.col("n_words")))
                    .alias("contaminated")))
