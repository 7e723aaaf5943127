"""Site activity over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.dates import date_day
from forumlens.sources.tables import load_tables


def _month(text: str):
    return F.substring(date_day(text), 1, 7)


def monthly_active_users(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Per calendar month (``YYYY-MM`` of a valid date), the distinct user ids
    that posted, commented or voted with a user id that month, and how many
    did each.

    Every activity row becomes a (month, user, kind) triple, reduced to one
    row per month and user with a flag per kind (``max`` ignores repeats, so
    no separate de-duplication is needed).  The partial aggregate collapses a
    very active user, such as the system account, before the shuffle.
    """
    acts = [
        posts.select(_month("CreationDate").alias("Month"), F.col("OwnerUserId").alias("UserId"),
                     F.lit("post").alias("kind")),
        comments.select(_month("CreationDate").alias("Month"), "UserId", F.lit("comment").alias("kind")),
        votes.select(_month("CreationDate").alias("Month"), "UserId", F.lit("vote").alias("kind")),
    ]
    triples = (reduce(lambda a, b: a.unionByName(b), acts)
               .where(F.col("Month").isNotNull() & F.col("UserId").isNotNull()))
    per_user = triples.groupBy("Month", "UserId").agg(
        F.max(F.col("kind") == "post").alias("p"), F.max(F.col("kind") == "comment").alias("c"),
        F.max(F.col("kind") == "vote").alias("v"))
    return per_user.groupBy("Month").agg(
        F.count(F.lit(1)).alias("ActiveUsers"), F.count_if("p").alias("Posters"),
        F.count_if("c").alias("Commenters"), F.count_if("v").alias("Voters"))


def monthly_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ("posts", "comments", "votes"))
    return monthly_active_users(t["posts"], t["comments"], t["votes"])
