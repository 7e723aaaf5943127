"""Alerts about posts that draw a burst of negative votes, while votes arrive.

The stream keeps, for each post and day, which negative votes were cast; a vote
that arrives twice counts once, and a late one counts on its own day.  After every
batch the bursts that its votes brought about are written as alerts under
``alerts/batch=<id>``.  A batch that is run again after a stop finds the same bursts
and replaces its own folder, so no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.dates import date_day
from forumlens.functions.periods import NEGATIVE_VOTE_TYPES
from forumlens.session import fresh_work_dir
from forumlens.streaming.incremental import (
    BATCH, UPDATES, current_state, maintain_aggregate, stream_table)

KEYS = ["PostId", "Day"]


def daily_negative_votes(votes: DataFrame) -> DataFrame:
    """Different negative votes per post and day."""
    return (votes.where(F.col("VoteTypeId").isin(list(NEGATIVE_VOTE_TYPES)))
            .select("PostId", date_day("CreationDate").alias("Day"), "Id").where("Day is not null")
            .groupBy(*KEYS).agg(F.size(F.collect_set("Id")).cast("long").alias("Votes")))


def vote_bursts(daily: DataFrame, days: int = 7, least: int = 5) -> DataFrame:
    """The days on which a post's votes of the last ``days`` days reach ``least``, and
    how many they are then."""
    until = Window.partitionBy("PostId").orderBy(F.unix_date(F.to_date("Day")))
    return (daily.select("PostId", "Day", F.sum("Votes").over(until.rangeBetween(1 - days, 0)).alias("week"),
                         F.coalesce(F.sum("Votes").over(until.rangeBetween(-days, -1)), F.lit(0)).alias("before"))
            .where((F.col("week") >= least) & (F.col("before") < least))
            .select("PostId", "Day", F.col("week").alias("Votes")))


def vote_burst_stream(spark: SparkSession, votes_source: str, work_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Bursts over all votes that have arrived; alerts are stored batch by batch.

    Started again with the same ``work_dir``, it goes on where it stopped.
    """
    work = work_dir.rstrip("/")
    state = f"{work}/state"

    def alert(batch_id: int) -> None:
        touched = spark.read.parquet(f"{state}/{UPDATES}/{BATCH}={batch_id}").select("PostId").distinct()
        now, before = (
            vote_bursts(current_state(spark, state, KEYS, snapshot_before=batch_id, last_batch=last)
                        .join(touched, "PostId", "left_semi"))
            for last in (batch_id, batch_id - 1))
        (now.join(before, KEYS, "left_anti")
         .write.mode("overwrite").parquet(f"{work}/alerts/{BATCH}={batch_id}"))

    maintain_aggregate(daily_negative_votes(stream_table(spark, votes_source, "votes", max_files_per_trigger)),
                       f"{work}/checkpoint", state, keys=KEYS, after_batch=alert)
    return vote_bursts(current_state(spark, state, KEYS))


def vote_burst_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_burst_stream(spark, f"{tables_dir.rstrip('/')}/votes.parquet*",
                             fresh_work_dir(spark, "vote-bursts"))
