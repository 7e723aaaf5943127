"""Top-k answers for which an estimate would do.

Both are counted exactly: the partial aggregate keeps one counter for each item
and input partition, and only counters are shuffled, in a single scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.periods import NEGATIVE_VOTE_TYPES
from forumlens.operators.relational import top_k
from forumlens.plans.badges import top_badge_per_year
from forumlens.sources.tables import read_table


def approx_top_negative_voted_posts(votes: DataFrame, k: int = 20,
                                    vote_types: Iterable[int] = NEGATIVE_VOTE_TYPES) -> DataFrame:
    """The ``k`` post ids with the most negative votes, all dates counted;
    ties go to the smaller id."""
    counts = (votes.where(F.col("VoteTypeId").isin(list(vote_types)) & F.col("PostId").isNotNull())
              .groupBy("PostId").agg(F.count(F.lit(1)).cast("double").alias("EstimatedVotes")))
    return top_k(counts, k, [F.desc("EstimatedVotes"), F.asc("PostId")])


def approx_top_badge_per_year(badges: DataFrame) -> DataFrame:
    """Each year's most awarded badge name and its share of the year."""
    return top_badge_per_year(badges)


def approx_top_negative_voted_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_negative_voted_posts(read_table(spark, tables_dir, "votes"))


def approx_top_badge_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_badge_per_year(read_table(spark, tables_dir, "badges"))
