"""Questions about votes: negative votes around the 2019-2021 window."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.dates import date_day, date_year
from forumlens.functions.periods import (
    AFTER,
    AFTER_YEARS,
    BEFORE,
    DURING,
    DURING_YEARS,
    NEGATIVE_VOTE_TYPES,
    vote_period,
)
from forumlens.operators.relational import conditional_pivot, top_k
from forumlens.sources.tables import read_table

PERIOD_COLUMNS = ((BEFORE, "BeforeCOVIDVotes"), (DURING, "DuringCOVIDVotes"),
                  (AFTER, "AfterCOVIDVotes"))

RESULT_COLUMNS = ("Title", "Date", "PostId", "BeforeCOVIDVotes", "DuringCOVIDVotes",
                  "AfterCOVIDVotes", "Votes")


def label_vote_periods(votes: DataFrame, during_years: Iterable[int] = DURING_YEARS,
                       after_years: Iterable[int] = AFTER_YEARS) -> DataFrame:
    """Every vote with its period: 'before', 'during' or 'after'."""
    return votes.withColumn("VoteDate", vote_period("CreationDate", during_years, after_years))


def negative_votes_per_post_period(votes: DataFrame,
                                   vote_types: Iterable[int] = NEGATIVE_VOTE_TYPES,
                                   during_years: Iterable[int] = DURING_YEARS,
                                   after_years: Iterable[int] = AFTER_YEARS) -> DataFrame:
    """Counted votes per (PostId, period); periods without votes have no row."""
    counted = votes.where(F.col("VoteTypeId").isin(list(vote_types)))
    return (counted.select("PostId", vote_period("CreationDate", during_years, after_years)
                           .alias("VoteDate"))
            .groupBy("PostId", "VoteDate").agg(F.count(F.lit(1)).alias("Total")))


def votes_by_period_wide(votes: DataFrame,
                         vote_types: Iterable[int] = NEGATIVE_VOTE_TYPES,
                         during_years: Iterable[int] = DURING_YEARS,
                         after_years: Iterable[int] = AFTER_YEARS) -> DataFrame:
    """Per voted-on post id, counted votes before, during and after, and their
    sum.

    The type filter is pushed into the Parquet scan and the three periods are
    one conditional aggregate, so each post yields exactly one row however
    its votes spread over the periods, and the hot post is reduced map-side.
    """
    counted = (votes.where(F.col("VoteTypeId").isin(list(vote_types)))
               .select("PostId", vote_period("CreationDate", during_years, after_years)
                       .alias("period")))
    wide = conditional_pivot(counted, ["PostId"], "period", PERIOD_COLUMNS)
    return wide.withColumn("Votes", F.col("BeforeCOVIDVotes") + F.col("DuringCOVIDVotes")
                           + F.col("AfterCOVIDVotes"))


def negative_votes_all_posts(posts: DataFrame, votes: DataFrame,
                             vote_types: Iterable[int] = NEGATIVE_VOTE_TYPES,
                             during_years: Iterable[int] = DURING_YEARS,
                             after_years: Iterable[int] = AFTER_YEARS) -> DataFrame:
    """Every titled post with votes during the window, with its four counts.

    ``DuringCOVIDVotes > 0`` is applied to the per-post aggregate before the
    join, so only posts with votes in the window meet the posts table.
    """
    wide = votes_by_period_wide(votes, vote_types, during_years, after_years)
    return join_titled_posts(posts, wide.where(F.col("DuringCOVIDVotes") > 0))


def join_titled_posts(posts: DataFrame, wide: DataFrame) -> DataFrame:
    """Attach Title and Date to per-post counts, keeping titled posts only."""
    titled = (posts.where(F.col("Title").isNotNull() & (F.col("Title") != F.lit("")))
              .select(F.col("Id").alias("PostId"), "Title",
                      date_day("CreationDate").alias("Date")))
    return wide.join(titled, "PostId", "inner").select(*RESULT_COLUMNS)


def ranking() -> list:
    """Most votes during the window first, then most votes overall, then the
    smaller post id (a total order, so ties never depend on partitioning)."""
    return [F.desc("DuringCOVIDVotes"), F.desc("Votes"), F.asc("PostId")]


def top_titled_posts(posts: DataFrame, wide: DataFrame, k: int) -> DataFrame:
    """The first ``k`` titled posts of per-post counts, details attached last.

    The ranking runs on narrow rows (post id and counts, semi-joined with
    the ids of titled posts); only the ``k`` winners then fetch their Title
    and Date, joined against a broadcast of those ``k`` rows -- a side whose
    size is bounded by ``k`` -- so no title text is shuffled.
    """
    titled_ids = (posts.where(F.col("Title").isNotNull() & (F.col("Title") != F.lit("")))
                  .select(F.col("Id").alias("PostId")))
    winners = top_k(wide.join(titled_ids, "PostId", "left_semi"), k, ranking())
    details = posts.select(F.col("Id").alias("PostId"), "Title",
                           date_day("CreationDate").alias("Date"))
    return top_k(details.join(F.broadcast(winners), "PostId", "inner").select(*RESULT_COLUMNS),
                 k, ranking())


def negative_votes_by_period(posts: DataFrame, votes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` titled posts with the most negative votes in 2019-2021,
    with their counts before, during and after."""
    return negative_votes_custom_period(posts, votes, k=k)


def negative_votes_custom_period(posts: DataFrame, votes: DataFrame,
                                 vote_types: Iterable[int] = NEGATIVE_VOTE_TYPES,
                                 during_years: Iterable[int] = DURING_YEARS,
                                 after_years: Iterable[int] = AFTER_YEARS,
                                 k: int = 20) -> DataFrame:
    """``negative_votes_by_period`` with the vote types, the during and after
    years and the row limit as parameters."""
    wide = votes_by_period_wide(votes, vote_types, during_years, after_years)
    return top_titled_posts(posts, wide.where(F.col("DuringCOVIDVotes") > 0), k)


def distinct_votes(votes: DataFrame) -> DataFrame:
    """Votes with exact repeated rows removed (nulls compare equal)."""
    return votes.distinct()


def negative_vote_share_per_year(votes: DataFrame,
                                 vote_types: Iterable[int] = NEGATIVE_VOTE_TYPES) -> DataFrame:
    """Per vote year (null included): all votes, negative votes, their share."""
    return (votes.select(date_year("CreationDate").alias("Year"),
                         F.col("VoteTypeId").isin(list(vote_types)).alias("neg"))
            .groupBy("Year")
            .agg(F.count(F.lit(1)).alias("Votes"), F.count_if("neg").alias("NegativeVotes"))
            .withColumn("Share", F.col("NegativeVotes") / F.col("Votes")))


def vote_type_counts_per_year(votes: DataFrame) -> DataFrame:
    """Votes per year (null included) and vote type."""
    return (votes.select(date_year("CreationDate").alias("Year"), "VoteTypeId")
            .groupBy("Year", "VoteTypeId").agg(F.count(F.lit(1)).alias("Votes")))


BOUNTY_START = 8


def bounty_outcomes(votes: DataFrame, posts: DataFrame) -> DataFrame:
    """Per year of bounty start (vote type 8 with a valid date): bounties,
    distinct bountied posts, their total BountyAmount, and the bounties
    whose post is a question with an accepted answer, with that share.

    Bounties are few next to all votes; the type filter reaches the scan and
    the posts side is cut to questions with an accepted answer.  The join
    meets one row per year and post, however many bounties a post drew.
    Distinct posts are counted by first aggregating per (year, post)
    -- a shuffle spread over posts -- rather than with a distinct count,
    which would gather a whole year's post ids in one task.
    """
    bounties = (votes.where(F.col("VoteTypeId") == BOUNTY_START)
                .select("PostId", "BountyAmount", date_year("CreationDate").alias("Year"))
                .where(F.col("Year").isNotNull()))
    answered = (posts.where((F.col("PostTypeId") == 1) & F.col("AcceptedAnswerId").isNotNull())
                .select(F.col("Id").alias("PostId"), F.lit(True).alias("answered")))
    per_post = (bounties.groupBy("Year", "PostId")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("BountyAmount").alias("amount"))
                .join(answered, "PostId", "left")
                .withColumn("a", F.col("answered").isNotNull()))
    zero = F.lit(0).cast("long")
    return (per_post.groupBy("Year")
            .agg(F.sum("n").alias("Bounties"),
                 F.count(F.lit(1)).alias("Posts"),
                 F.coalesce(F.sum("amount"), zero).alias("TotalAmount"),
                 F.coalesce(F.sum(F.when(F.col("a"), F.col("n"))), zero).alias("Answered"))
            .withColumn("AnsweredShare", F.col("Answered") / F.col("Bounties")))


# --- jobs ------------------------------------------------------------------

def _pv(spark, root):
    return read_table(spark, root, "posts"), read_table(spark, root, "votes")


def negative_votes_by_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_votes_by_period(*_pv(spark, tables_dir))


def negative_votes_all_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_votes_all_posts(*_pv(spark, tables_dir))


def negative_votes_custom_period_job(spark: SparkSession, tables_dir: str,
                                     vote_types: Iterable[int] = (3,),
                                     during_years: Iterable[int] = (2014, 2015, 2016),
                                     after_years: Iterable[int] = (2017, 2018),
                                     k: int = 50) -> DataFrame:
    """The custom-window ranking; by default down votes only, during
    2014-2016 and after 2017-2018, top 50."""
    return negative_votes_custom_period(*_pv(spark, tables_dir), vote_types=vote_types,
                                        during_years=during_years, after_years=after_years, k=k)


def votes_by_period_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return votes_by_period_wide(read_table(spark, tables_dir, "votes"))


def negative_votes_per_post_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_votes_per_post_period(read_table(spark, tables_dir, "votes"))


def label_vote_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_vote_periods(read_table(spark, tables_dir, "votes"))


def distinct_votes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_votes(read_table(spark, tables_dir, "votes"))


def negative_vote_share_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_vote_share_per_year(read_table(spark, tables_dir, "votes"))


def bounty_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bounty_outcomes(read_table(spark, tables_dir, "votes"),
                           read_table(spark, tables_dir, "posts"))


def vote_type_counts_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_type_counts_per_year(read_table(spark, tables_dir, "votes"))
