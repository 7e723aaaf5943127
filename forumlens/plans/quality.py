"""Data-quality reports over the five tables.

Every report reads each table once: per-column checks are folded into one
aggregate (or one explode) per table rather than one scan per column, and
per-value checks are pre-aggregated so a hot key is collapsed before it is
shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from forumlens.functions.dates import valid_date
from forumlens.schemas import DATE_COLUMNS
from forumlens.sources.tables import load_tables

QUESTION, ANSWER = 1, 2


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- missing values ---------------------------------------------------------

def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, exact '' values and exact 'NA' texts.

    One aggregate per table computes every column's counts; ``stack`` then
    turns that single row into one row per column.
    """
    out = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        entries = []
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            is_text = isinstance(field.dataType, StringType)
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            aggs.append((F.count_if(c == F.lit("")) if is_text else F.lit(0).cast("long")).alias(f"e{i}"))
            aggs.append((F.count_if(c == F.lit("NA")) if is_text else F.lit(0).cast("long")).alias(f"a{i}"))
            entries.append(f"'{field.name}', n{i}, e{i}, a{i}")
        one_row = df.agg(*aggs)
        stacked = one_row.selectExpr(
            f"'{table}' AS Table", "__rows AS Rows",
            f"stack({len(entries)}, {', '.join(entries)}) AS (Column, Nulls, Empties, NaTexts)")
        out.append(stacked.select("Table", "Column", "Rows", "Nulls", "Empties", "NaTexts"))
    return _union(out)


# --- unreadable dates -------------------------------------------------------

def unparsable_dates(tables: dict[str, DataFrame],
                     date_columns: dict[str, tuple[str, ...]] = DATE_COLUMNS) -> DataFrame:
    """Every non-null date text that is not a valid date, once per table,
    column and row Id."""
    out = []
    for table, cols in date_columns.items():
        df = tables[table]
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("Column"), F.col(c).alias("Value"))
                                    for c in cols])).alias("p")
        bad = (df.select("Id", pairs).select("Id", "p.Column", "p.Value")
               .where(F.col("Value").isNotNull() & valid_date("Value").isNull()))
        out.append(bad.select(F.lit(table).alias("Table"), "Column", "Id", "Value"))
    return _union(out).dropDuplicates(["Table", "Column", "Id", "Value"])


# --- repeated ids -----------------------------------------------------------

def row_fingerprints(df: DataFrame) -> list:
    """Two independent 64-bit hashes of a whole row.

    Spark's hashes skip null fields, so a mask of which fields are null is
    hashed too: rows that differ only in where their nulls are still differ.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    null_mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return [F.xxhash64(null_mask, *cols), F.xxhash64(F.lit("second"), null_mask, *cols)]


def repeated_ids(df: DataFrame, table: str, exact: bool = False) -> DataFrame:
    """Ids held by more than one row, with copies and whether they are equal.

    By default, rows of one Id are equal when both whole-row fingerprints
    agree (two independent 64-bit hashes: a false "equal" needs a collision
    in both).  Only the Id, a count and four longs are shuffled -- never the
    rows themselves, whose text columns can be very large -- and the partial
    aggregate combines copies before the shuffle.  ``exact`` compares the
    smallest and largest whole row per Id instead, which shuffles rows.
    """
    if exact:
        row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
        agg = df.groupBy("Id").agg(F.count(F.lit(1)).alias("Copies"),
                                   F.min(row).alias("lo"), F.max(row).alias("hi"))
        same = F.col("lo").eqNullSafe(F.col("hi"))
    else:
        h1, h2 = row_fingerprints(df)
        agg = (df.select("Id", h1.alias("h1"), h2.alias("h2")).groupBy("Id")
               .agg(F.count(F.lit(1)).alias("Copies"),
                    F.min("h1").alias("lo1"), F.max("h1").alias("hi1"),
                    F.min("h2").alias("lo2"), F.max("h2").alias("hi2")))
        same = (F.col("lo1") == F.col("hi1")) & (F.col("lo2") == F.col("hi2"))
    return (agg.where(F.col("Copies") > 1)
            .select(F.lit(table).alias("Table"), "Id", "Copies", same.alias("Identical")))


def repeated_rows_report(tables: dict[str, DataFrame], exact: bool = False) -> DataFrame:
    """Repeated Ids of every table."""
    return _union([repeated_ids(df, name, exact) for name, df in tables.items()])


# --- references -------------------------------------------------------------

# Each reference: (source table, source column, target table).
REFERENCES = (
    ("comments", "PostId", "posts"),
    ("votes", "PostId", "posts"),
    ("posts", "ParentId", "posts"),
    ("posts", "AcceptedAnswerId", "posts"),
    ("posts", "OwnerUserId", "users"),
    ("posts", "LastEditorUserId", "users"),
    ("comments", "UserId", "users"),
    ("votes", "UserId", "users"),
    ("badges", "UserId", "users"),
)


def orphan_references(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Per reference, rows with a non-null value and rows whose value names
    no existing post or user.

    Values are counted per (reference, value) first -- the hot post collapses
    to one row -- and each target's ids are joined once for all references
    that point at it.
    """
    results = []
    for target in sorted({t for _, _, t in references}):
        sources = []
        for table in sorted({s for s, _, t in references if t == target}):
            cols = [c for s, c, t in references if s == table and t == target]
            refs = F.explode(F.array(*[F.struct(F.lit(f"{table}.{c}").alias("Source"),
                                                F.col(c).alias("v")) for c in cols])).alias("r")
            sources.append(tables[table].select(refs).select("r.Source", "r.v"))
        values = (_union(sources).where(F.col("v").isNotNull())
                  .groupBy("Source", "v").agg(F.count(F.lit(1)).alias("n")))
        ids = tables[target].select(F.col("Id").alias("v")).distinct().withColumn("hit", F.lit(True))
        joined = values.join(ids, "v", "left")
        results.append(joined.groupBy("Source").agg(
            F.sum("n").alias("Checked"),
            F.coalesce(F.sum(F.when(F.col("hit").isNull(), F.col("n"))), F.lit(0)).alias("Orphans"))
            .select("Source", F.lit(f"{target}.Id").alias("Target"), "Checked", "Orphans"))
    checked = _union(results)
    # References with no non-null value at all still get a row of zeros.
    names = [(f"{s}.{c}", f"{t}.Id") for s, c, t in references]
    spark = next(iter(tables.values())).sparkSession
    every = spark.createDataFrame(names, "Source string, Target string")
    return (every.join(checked, ["Source", "Target"], "left")
            .select("Source", "Target",
                    F.coalesce("Checked", F.lit(0).cast("long")).alias("Checked"),
                    F.coalesce("Orphans", F.lit(0).cast("long")).alias("Orphans")))


# --- per-user activity ------------------------------------------------------

def user_activity_counts(users: DataFrame, posts: DataFrame, comments: DataFrame,
                         badges: DataFrame) -> DataFrame:
    """Per user: questions, answers, distinct comments and distinct badges.

    Each activity is aggregated per user id before the join, and repeated
    comment or badge rows are removed by Id first so copies count once.
    """
    per_posts = (posts.where(F.col("OwnerUserId").isNotNull())
                 .groupBy(F.col("OwnerUserId").alias("Id"))
                 .agg(F.count_if(F.col("PostTypeId") == QUESTION).alias("Questions"),
                      F.count_if(F.col("PostTypeId") == ANSWER).alias("Answers")))
    per_comments = (comments.select("Id", "UserId").dropDuplicates(["Id"])
                    .where(F.col("UserId").isNotNull())
                    .groupBy(F.col("UserId").alias("Id")).agg(F.count(F.lit(1)).alias("Comments")))
    per_badges = (badges.select("Id", "UserId").dropDuplicates(["Id"])
                  .groupBy(F.col("UserId").alias("Id")).agg(F.count(F.lit(1)).alias("Badges")))
    zero = F.lit(0).cast("long")
    return (users.select("Id")
            .join(per_posts, "Id", "left")
            .join(per_comments, "Id", "left")
            .join(per_badges, "Id", "left")
            .select("Id",
                    F.coalesce("Questions", zero).alias("Questions"),
                    F.coalesce("Answers", zero).alias("Answers"),
                    F.coalesce("Comments", zero).alias("Comments"),
                    F.coalesce("Badges", zero).alias("Badges")))


# --- jobs ------------------------------------------------------------------

def missing_value_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_value_profile(load_tables(spark, tables_dir))


def unparsable_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unparsable_dates(load_tables(spark, tables_dir))


def repeated_rows_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_rows_report(load_tables(spark, tables_dir))


def orphan_references_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_references(load_tables(spark, tables_dir))


def user_activity_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ("users", "posts", "comments", "badges"))
    return user_activity_counts(t["users"], t["posts"], t["comments"], t["badges"])

