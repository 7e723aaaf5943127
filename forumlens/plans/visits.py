"""What users do over time: visits, posting around awards, and reputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.dates import date_day, moment_millis, moment_text
from forumlens.sources.tables import load_tables

#: Reputation that a vote gives the post's owner, by vote type: up, accepted, down.
VOTE_POINTS = {2: 10, 1: 15, 3: -2}

DAY_MILLIS = 86_400_000


def activity_sessions(posts: DataFrame, comments: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Every user's visits: posts and comments that follow each other with pauses
    of at most ``pause_minutes``.  Actions without a user or a readable moment are
    left out, and repeated comments count once."""
    def actions(of: DataFrame, user: str, is_post: int) -> DataFrame:
        return of.where(F.col(user).isNotNull()).select(
            F.col(user).alias("UserId"), moment_text("CreationDate").alias("at"),
            moment_millis("CreationDate").alias("millis"), F.lit(is_post).alias("post"))

    done = (actions(posts, "OwnerUserId", 1)
            .unionByName(actions(comments.select("Id", "UserId", "CreationDate").dropDuplicates(["Id"]),
                                 "UserId", 0))
            .where("at is not null"))
    # An action at the very end of a window still belongs to it.
    visit = F.session_window(F.timestamp_millis("millis"), f"{pause_minutes} minutes")
    return (done.groupBy("UserId", visit)
            .agg(F.min("at").alias("VisitStart"),
                 ((F.max("millis") - F.min("millis")) / 60_000).alias("Minutes"),
                 F.sum("post").alias("Posts"), (F.count(F.lit(1)) - F.sum("post")).alias("Comments"))
            .select("UserId", "VisitStart", "Minutes", "Posts", "Comments"))


def posting_around_badges(badges: DataFrame, posts: DataFrame, days: int = 30) -> DataFrame:
    """Per badge name: its awards, and the winners' posts in the ``days`` before
    (the moment of the award included) and after each award.

    Awards and posts of a user are sorted together and counted by frames of time,
    so no award is paired with a post.  Time is split into stretches of ``days``; a
    post is copied to the stretches beside its own, so even a user who posts all
    the time is spread over many tasks.
    """
    span = days * DAY_MILLIS
    stretch = F.floor(F.col("millis") / span)
    awards = (badges.dropDuplicates(["Id"])
              .select("UserId", "Name", moment_millis("Date").alias("millis")).where("millis is not null"))
    awarded = awards.select("UserId", "millis", "Name", F.lit(0).alias("post"), stretch.alias("stretch"))
    posted = (posts.select(F.col("OwnerUserId").alias("UserId"), moment_millis("CreationDate").alias("millis"))
              .where("UserId is not null and millis is not null")
              .join(awards.select("UserId").distinct(), "UserId", "left_semi")
              .select("UserId", "millis", F.lit(None).cast("string").alias("Name"), F.lit(1).alias("post"),
                      F.explode(F.sequence(stretch - 1, stretch + 1)).alias("stretch")))
    near = Window.partitionBy("UserId", "stretch").orderBy("millis")

    def posts_in(first: int, last: int) -> Column:
        return F.coalesce(F.sum("post").over(near.rangeBetween(first, last)), F.lit(0))

    return (awarded.unionByName(posted)
            .select("Name", "post", posts_in(1 - span, 0).alias("before"), posts_in(1, span).alias("after"))
            .where("post = 0").groupBy("Name")
            .agg(F.count(F.lit(1)).alias("Awards"), F.sum("before").alias("PostsBefore"),
                 F.sum("after").alias("PostsAfter")))


def reputation_history(votes: DataFrame, posts: DataFrame,
                       points: dict[int, int] | None = None) -> DataFrame:
    """Each user's points per day from votes on their posts, and their sum so far.

    Votes are summed per post and day before they meet the post's owner, so a post
    with very many votes is at most one row a day.
    """
    points = VOTE_POINTS if points is None else points
    worth = F.element_at(F.create_map(*(F.lit(x) for pair in points.items() for x in pair)),
                         F.col("VoteTypeId").cast("int"))
    daily = (votes.where(F.col("VoteTypeId").isin(*points)).dropDuplicates(["Id"])
             .groupBy("PostId", date_day("CreationDate").alias("Day"))
             .agg(F.sum(worth.cast("long")).alias("points")).where("Day is not null"))
    owners = posts.where(F.col("OwnerUserId").isNotNull()).select(
        F.col("Id").alias("PostId"), F.col("OwnerUserId").alias("UserId"))
    so_far = Window.partitionBy("UserId").orderBy("Day").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.join(owners, "PostId").groupBy("UserId", "Day").agg(F.sum("points").alias("Points"))
            .withColumn("Reputation", F.sum("Points").over(so_far)))


# --- jobs ------------------------------------------------------------------

def activity_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_sessions(**load_tables(spark, tables_dir, ("posts", "comments")))


def posting_around_badges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posting_around_badges(**load_tables(spark, tables_dir, ("badges", "posts")))


def reputation_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reputation_history(**load_tables(spark, tables_dir, ("votes", "posts")))
