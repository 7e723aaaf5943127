"""Streaming forms of the five report answers.

Each answer is split in two:

* ``*_updates(stream)`` -- the smallest running aggregate the answer needs
  (rows per year, views per owner, comment scores per post, badge counts per
  year and name, negative votes per post and period), as a streaming
  DataFrame for ``maintain_aggregate``;
* ``*_answer(current, ...)`` -- the answer from the aggregate's current
  values, with the same code as the batch query.  The static tables (users,
  posts) are joined when the answer is read, so a late-arriving post or
  user is never missed.

``*_stream(...)`` runs the update query until everything present has been
processed (resuming from ``work_dir`` if it ran before) and returns the
answer.  For a query that keeps running, start ``maintain_aggregate`` with
``available_now=False`` and read ``current_state`` whenever an answer is
needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.dates import date_year
from forumlens.functions.periods import (
    AFTER,
    AFTER_YEARS,
    BEFORE,
    DURING,
    DURING_YEARS,
    NEGATIVE_VOTE_TYPES,
    vote_period,
)
from forumlens.plans.badges import top_badge_from_counts
from forumlens.plans.comments import top_questions_from_totals
from forumlens.plans.posts import top_users_from_totals
from forumlens.plans.votes import top_titled_posts
from forumlens.session import fresh_work_dir
from forumlens.sources.tables import read_table
from forumlens.streaming.incremental import current_state, maintain_aggregate, stream_table

# Key columns of each running aggregate.
KEYS = {
    "posts_per_year": ["Year"],
    "top_badge_per_year": ["Year", "Name"],
    "top_users_by_views": ["OwnerUserId"],
    "top_questions_by_comment_score": ["PostId"],
    "negative_votes_by_period": ["PostId"],
}


def _run(spark: SparkSession, updates: DataFrame, keys: list[str], work_dir: str,
         snapshot_every: int | None = 100) -> DataFrame:
    out = f"{work_dir.rstrip('/')}/state"
    maintain_aggregate(updates, f"{work_dir.rstrip('/')}/checkpoint", out, keys=keys,
                       snapshot_every=snapshot_every)
    return current_state(spark, out, keys)


# --- posts per year ---------------------------------------------------------

def posts_per_year_updates(posts: DataFrame) -> DataFrame:
    return (posts.select(date_year("CreationDate").alias("Year"))
            .groupBy("Year").agg(F.count(F.lit(1)).alias("TotalNumber")))


def posts_per_year_answer(current: DataFrame) -> DataFrame:
    return current.select("Year", "TotalNumber")


def posts_per_year_stream(spark: SparkSession, posts_source: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts per creation year over a stream of posts files."""
    updates = posts_per_year_updates(stream_table(spark, posts_source, "posts",
                                                  max_files_per_trigger))
    return posts_per_year_answer(_run(spark, updates, KEYS["posts_per_year"], work_dir))


# --- leading badge per year -------------------------------------------------

def top_badge_per_year_updates(badges: DataFrame) -> DataFrame:
    return (badges.select("Name", date_year("Date").alias("Year"))
            .where(F.col("Year").isNotNull())
            .groupBy("Year", "Name").agg(F.count(F.lit(1)).alias("Count")))


def top_badge_per_year_answer(current: DataFrame) -> DataFrame:
    return top_badge_from_counts(current)


def top_badge_per_year_stream(spark: SparkSession, badges_source: str, work_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Each year's leading badge and its share over a stream of awards."""
    updates = top_badge_per_year_updates(stream_table(spark, badges_source, "badges",
                                                      max_files_per_trigger))
    return top_badge_per_year_answer(_run(spark, updates, KEYS["top_badge_per_year"], work_dir))


# --- most viewed askers -----------------------------------------------------

def top_users_by_views_updates(posts: DataFrame) -> DataFrame:
    return (posts.where((F.col("PostTypeId") == 1) & F.col("OwnerUserId").isNotNull())
            .groupBy("OwnerUserId")
            .agg(F.count(F.lit(1)).alias("Questions"), F.sum("ViewCount").alias("TotalViews")))


def top_users_by_views_answer(current: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    return top_users_from_totals(current, users, k)


def top_users_by_views_stream(spark: SparkSession, posts_source: str, users: DataFrame,
                              work_dir: str, k: int = 10,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``k`` most viewed askers over a stream of posts."""
    updates = top_users_by_views_updates(stream_table(spark, posts_source, "posts",
                                                      max_files_per_trigger))
    current = _run(spark, updates, KEYS["top_users_by_views"], work_dir)
    return top_users_by_views_answer(current, users, k)


# --- best comment scores ----------------------------------------------------

def top_questions_by_comment_score_updates(comments: DataFrame) -> DataFrame:
    return comments.groupBy("PostId").agg(F.sum("Score").alias("CommentsTotalScore"))


def top_questions_by_comment_score_answer(current: DataFrame, posts: DataFrame,
                                          users: DataFrame, k: int = 10) -> DataFrame:
    return top_questions_from_totals(current, posts, users, k)


def top_questions_by_comment_score_stream(spark: SparkSession, comments_source: str,
                                          posts: DataFrame, users: DataFrame, work_dir: str,
                                          k: int = 10,
                                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``k`` questions with the best comment totals over a stream of comments."""
    updates = top_questions_by_comment_score_updates(
        stream_table(spark, comments_source, "comments", max_files_per_trigger))
    current = _run(spark, updates, KEYS["top_questions_by_comment_score"], work_dir)
    return top_questions_by_comment_score_answer(current, posts, users, k)


# --- negative votes by period -----------------------------------------------

def negative_votes_by_period_updates(votes: DataFrame) -> DataFrame:
    period = vote_period("CreationDate", DURING_YEARS, AFTER_YEARS)
    return (votes.where(F.col("VoteTypeId").isin(list(NEGATIVE_VOTE_TYPES)))
            .select("PostId", period.alias("p"))
            .groupBy("PostId")
            .agg(F.count_if(F.col("p") == BEFORE).alias("BeforeCOVIDVotes"),
                 F.count_if(F.col("p") == DURING).alias("DuringCOVIDVotes"),
                 F.count_if(F.col("p") == AFTER).alias("AfterCOVIDVotes"),
                 F.count(F.lit(1)).alias("Votes")))


def negative_votes_by_period_answer(current: DataFrame, posts: DataFrame, k: int = 20) -> DataFrame:
    return top_titled_posts(posts, current.where(F.col("DuringCOVIDVotes") > 0), k)


def negative_votes_by_period_stream(spark: SparkSession, votes_source: str, posts: DataFrame,
                                    work_dir: str, k: int = 20,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The negative-vote ranking over a stream of votes against posts."""
    updates = negative_votes_by_period_updates(stream_table(spark, votes_source, "votes",
                                                            max_files_per_trigger))
    current = _run(spark, updates, KEYS["negative_votes_by_period"], work_dir)
    return negative_votes_by_period_answer(current, posts, k)


# --- jobs over a table folder: the table file is the stream's only input ---

def _src(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet*"


def posts_per_year_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_per_year_stream(spark, _src(tables_dir, "posts"),
                                 fresh_work_dir(spark, "posts-per-year-stream"))


def top_badge_per_year_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_badge_per_year_stream(spark, _src(tables_dir, "badges"),
                                     fresh_work_dir(spark, "top-badge-stream"))


def top_users_by_views_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_users_by_views_stream(spark, _src(tables_dir, "posts"),
                                     read_table(spark, tables_dir, "users"),
                                     fresh_work_dir(spark, "top-users-stream"))


def top_questions_by_comment_score_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_questions_by_comment_score_stream(
        spark, _src(tables_dir, "comments"), read_table(spark, tables_dir, "posts"),
        read_table(spark, tables_dir, "users"), fresh_work_dir(spark, "top-questions-stream"))


def negative_votes_by_period_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_votes_by_period_stream(spark, _src(tables_dir, "votes"),
                                           read_table(spark, tables_dir, "posts"),
                                           fresh_work_dir(spark, "negative-votes-stream"))
