"""Balanced shards of indivisible groups, by best-fit-decreasing bin packing.

Groups are taken from the largest to the smallest, and each goes into the bin with
the tightest remaining capacity that holds it.  Groups of the same size are placed
together: the tightest bin takes as many as fit, then the next.  So the plan needs
only how many groups there are of each size, and sizes are told apart to one part
in ``PRECISION``.  That list stays short however many groups there are; every group
finds its bin from its size and its number among those of that size.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.staging import number_within, stage_table

PRECISION = 4096

#: Groups of about one size: (size, how many), largest first.
Sizes = list[tuple[int, int]]


def best_fit_decreasing(sizes: Sizes, capacity: int) -> list[list[tuple[int, int]]]:
    """For each size the (bin, how many) that take its groups, in order.  A group
    above ``capacity`` gets a bin of its own."""
    room: list[tuple[int, int]] = []   # (remaining capacity, bin), ordered
    placed, bins = [], 0
    for size, count in sizes:
        taken = []
        while count:
            fits = bisect_left(room, (size, -1))
            if fits < len(room):
                left, at = room.pop(fits)
            else:
                left, at, bins = max(capacity, size), bins, bins + 1
            number = min(count, left // size)
            taken.append((at, number))
            insort(room, (left - number * size, at))
            count -= number
        placed.append(taken)
    return placed


def even_bins(sizes: Sizes, most: int) -> list[list[tuple[int, int]]]:
    """At most ``most`` bins with the smallest capacity that suffices."""
    total = sum(size * count for size, count in sizes)
    low, high = max([-(-total // most), *(size for size, _ in sizes)]), total
    best = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        placed = best_fit_decreasing(sizes, middle)
        if max((at for taken in placed for at, _ in taken), default=0) < most:
            best, high = placed, middle
        else:
            low = middle + 1
    return best


def _size_class(size: Column) -> Column:
    """``size`` rounded down to a number of as many digits as ``PRECISION``."""
    digits = F.length(F.bin(size)) - F.lit(PRECISION.bit_length())
    unit = F.pow(F.lit(2.0), F.greatest(digits, F.lit(0))).cast("long")
    return F.floor(size / unit).cast("long") * unit


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A row's
    size is its UTF-8 bytes plus one (a null text has none).  Rows with equal
    texts stay together, null texts with empty ones, so a shard can exceed the
    even share only where one group does.  Slots count from 0 without gaps.  An
    empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stage_table(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.xxhash64(text, F.lit(1)).alias("key2")), "shard-rows")
    groups = stage_table(
        rows.groupBy("key", "key2").agg(F.sum("size").alias("size"))
        .withColumn("class", _size_class(F.col("size"))), "shard-groups")
    counted = groups.groupBy("class").agg(
        F.count(F.lit(1)).alias("count"), F.sum("size").alias("size")).orderBy(F.desc("class")).collect()
    # Groups of a class count with their mean size.
    plan = even_bins([(-(-r["size"] // r["count"]), r["count"]) for r in counted], shards)
    ranges = []
    for row, taken in zip(counted, plan):
        first = 0
        for at, number in taken:
            ranges.append((row["class"], first, first + number, at))
            first += number
    spark = docs.sparkSession
    bins = spark.createDataFrame(ranges, "class long, first long, behind long, shard int")
    numbered = number_within(groups, ["class"], ["key", "key2"], "rank",
                             max((r["count"] for r in counted), default=0))
    homes = (numbered.join(F.broadcast(bins), "class")
             .where((F.col("first") <= F.col("rank")) & (F.col("rank") < F.col("behind")))
             .select("key", "key2", "shard"))
    placed = stage_table(rows.join(homes, ["key", "key2"])
                         .select("doc_id", "size", "text_crc32", "shard"), "shard-placed")
    fullest = placed.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    return number_within(placed, ["shard"], ["doc_id", "text_crc32"], "slot", fullest,
                         rows_per_bucket=16_384) \
        .select("doc_id", "size", "text_crc32", "shard", "slot")
