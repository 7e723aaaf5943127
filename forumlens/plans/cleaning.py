"""Clean copies of the five tables, and everything that had to be changed.

Items are the rows of one Id; further rows with that Id are copies.  Three problems
are looked for:

* ``copies``: several rows have the item's Id.  One is kept, the first in the order of
  its columns.
* ``date``: the item's date names no real day and time.  It becomes null.
* ``post``: the item belongs to a post that doesn't exist or that has this problem
  itself.  The item is left out.

All other values stay as they are, so cleaning the clean tables finds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.dates import moment_text
from forumlens.session import fresh_work_dir, stage_table
from forumlens.sources.tables import load_tables, table_path

DATES = {"posts": "CreationDate", "users": "CreationDate", "comments": "CreationDate",
         "votes": "CreationDate", "badges": "Date"}
OWNING_POST = {"posts": "ParentId", "comments": "PostId", "votes": "PostId"}


def _repeated_ids(table: DataFrame) -> DataFrame:
    return stage_table(table.where("Id is not null").groupBy("Id").count().where("count > 1")
                       .select("Id"), "repeated-ids")


def _one_row_an_id(table: DataFrame, repeated: DataFrame) -> DataFrame:
    """Only the rows of repeated ids are sorted; the others stay where they are."""
    order = Window.partitionBy("Id").orderBy(*(F.col(f"`{c}`") for c in table.columns))
    first = (table.join(repeated, "Id", "left_semi").withColumn("_copy", F.row_number().over(order))
             .where("_copy = 1").select(table.columns))
    return (table.join(repeated, "Id", "left_anti").select(table.columns)
            .unionByName(stage_table(first, "kept-copies")))


def _missing_posts(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids that items name as their post though no post has them.

    Each id is looked up once, however many items name it."""
    named = reduce(DataFrame.unionAll, (tables[name].select(F.col(column).alias("Id"))
                                        for name, column in OWNING_POST.items()))
    return stage_table(named.where("Id is not null").distinct()
                       .join(tables["posts"].select("Id"), "Id", "left_anti"), "missing-posts")


def lost_posts(posts: DataFrame, missing: DataFrame) -> DataFrame:
    """Ids of the posts under a missing one, at any depth.

    A post under a reply points to that reply.  Every round moves the pointer to where
    the reply's own points, so a chain of n replies takes about log2(n) rounds.  Posts
    that lead in a circle never reach a missing one and aren't lost.
    """
    replies = posts.where("ParentId is not null").select("Id", F.col("ParentId").alias("Up"))
    with_replies = stage_table(replies.select("Up").distinct()
                               .join(replies.select(F.col("Id").alias("Up")), "Up", "left_semi"),
                               "replies-with-replies")
    pointers = stage_table(
        replies.join(missing.withColumnRenamed("Id", "Up"), "Up", "left_semi")
        .select("Id", "Up", F.lit(True).alias("lost"))
        .unionAll(replies.join(with_replies, "Up", "left_semi")
                  .select("Id", "Up", F.lit(False).alias("lost"))), "reply-chains")
    unsettled, before = pointers.where("not lost").count(), None
    # A round that settles nothing has only circles left.
    while unsettled and unsettled != before:
        above = pointers.select(F.col("Id").alias("Up"), F.col("Up").alias("next"),
                                F.col("lost").alias("above"))
        moved = (pointers.where("not lost").join(above, "Up")
                 .select("Id", F.col("next").alias("Up"), F.col("above").alias("lost")))
        pointers = stage_table(pointers.where("lost").unionAll(moved), "reply-chains")
        unsettled, before = pointers.where("not lost").count(), unsettled
    return pointers.where("lost").select("Id")


def _unreadable(date: str) -> Column:
    return F.col(date).isNotNull() & moment_text(date).isNull()


def clean_dump(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Writes clean tables to the new folder ``out`` and returns (Table, Id, Problem).

    ``out/<table>.parquet`` holds each clean table and ``out/left_out/<table>.parquet``
    the items that were left out, with all their columns as they were.  The problems
    are stored in ``out/problems.parquet``.
    """
    repeated = {name: _repeated_ids(table) for name, table in tables.items()}
    items = {name: _one_row_an_id(table, repeated[name]) for name, table in tables.items()}
    missing = _missing_posts(items)
    gone = stage_table(missing.unionAll(lost_posts(items["posts"], missing)), "unusable-posts")

    found = []

    def report(name: str, rows: DataFrame, problem: str) -> None:
        found.append(rows.select(F.lit(name).alias("Table"), "Id", F.lit(problem).alias("Problem")))

    for name, table in items.items():
        date, kept = DATES[name], table
        report(name, repeated[name], "copies")
        report(name, table.where(_unreadable(date)), "date")
        if name in OWNING_POST:
            unusable = gone.withColumnRenamed("Id", OWNING_POST[name])
            left_out = table.join(unusable, OWNING_POST[name], "left_semi").select(table.columns)
            left_out.write.parquet(table_path(f"{out}/left_out", name))
            report(name, left_out, "post")
            kept = table.join(unusable, OWNING_POST[name], "left_anti").select(table.columns)
        (kept.withColumn(date, F.when(~_unreadable(date), F.col(date)))
         .write.parquet(table_path(out, name)))
    problems = reduce(DataFrame.unionAll, found)
    problems.write.parquet(f"{out}/problems.parquet")
    return problems.sparkSession.read.schema(problems.schema).parquet(f"{out}/problems.parquet")


# --- jobs ------------------------------------------------------------------

def clean_dump_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes to a new folder under the shared checkpoint folder."""
    return clean_dump(load_tables(spark, tables_dir), fresh_work_dir(spark, "clean-tables"))
