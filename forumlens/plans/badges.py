"""Questions about badges: which were awarded most, year by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.dates import date_year
from forumlens.operators.relational import relocate_after, share_of_group
from forumlens.sources.tables import read_table

GOLD, SILVER, BRONZE = 1, 2, 3


def badge_counts(badges: DataFrame, keep_null_year: bool = False) -> DataFrame:
    """Rows per exact badge Name and award Year (repeated rows each count).

    Years and names are few, so the map-side partial aggregate shrinks every
    input partition to at most (years x names) rows before the shuffle, no
    matter how one badge or year dominates.
    """
    dated = badges.select("Name", date_year("Date").alias("Year"))
    if not keep_null_year:
        dated = dated.where(F.col("Year").isNotNull())
    return dated.groupBy("Year", "Name").agg(F.count(F.lit(1)).alias("Count"))


def badge_share_per_year(badges: DataFrame) -> DataFrame:
    """Every badge's count, its year's total and its share of that total."""
    return (share_of_group(badge_counts(badges), ["Year"], "Count",
                           total_col="CountTotal", share_col="Share")
            .select("Year", "Name", "Count", "CountTotal", "Share"))


def top_badge_from_counts(counts: DataFrame) -> DataFrame:
    """Reduce (Year, Name, Count) rows to each year's leading badge.

    The winner is the smallest struct (~Count, Name) -- bitwise negation
    reverses the count order without overflow -- so the highest count wins
    and ties go to the smallest name in code-point order (Spark compares
    strings by their UTF-8 bytes, which orders them by code point).
    """
    lead = F.min(F.struct(F.bitwise_not(F.col("Count")).alias("k"), F.col("Name").alias("n")))
    per_year = counts.groupBy("Year").agg(lead.alias("lead"), F.sum("Count").alias("total"))
    return per_year.select(
        "Year",
        F.col("lead.n").alias("Name"),
        (F.bitwise_not(F.col("lead.k")) / F.col("total")).alias("MaxPercentage"))


def top_badge_per_year(badges: DataFrame) -> DataFrame:
    """Each year's most awarded badge and its share of the year's awards."""
    return top_badge_from_counts(badge_counts(badges))


def badge_year_max_rows(badges: DataFrame) -> DataFrame:
    """Every badge that reaches its year's highest count, ties all kept.

    Matching on (Year, Count) rather than on the share alone keeps a share
    from matching the maximum of a different year.
    """
    counts = badge_counts(badges)
    per_year = counts.groupBy("Year").agg(F.max("Count").alias("Count"),
                                          F.sum("Count").alias("CountTotal"))
    return (counts.join(per_year, ["Year", "Count"], "inner")
            .select("Year", "Name", (F.col("Count") / F.col("CountTotal")).alias("MaxPercentage")))


def badge_counts_relocated(badges: DataFrame) -> DataFrame:
    """Badges per Name and Year, null Year included, with Year after Count."""
    counts = badge_counts(badges, keep_null_year=True).select("Year", "Name", "Count")
    return relocate_after(counts, "Year", "Count")


def badges_per_user(badges: DataFrame) -> DataFrame:
    """Gold, silver and bronze badge counts per awarded user id."""
    cls = F.col("Class")
    return badges.groupBy("UserId").agg(
        F.count_if(cls == GOLD).alias("Gold"),
        F.count_if(cls == SILVER).alias("Silver"),
        F.count_if(cls == BRONZE).alias("Bronze"),
        F.count(F.lit(1)).alias("Total"))


# --- jobs ------------------------------------------------------------------

def top_badge_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_badge_per_year(read_table(spark, tables_dir, "badges"))


def badge_share_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return badge_share_per_year(read_table(spark, tables_dir, "badges"))


def badge_year_max_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return badge_year_max_rows(read_table(spark, tables_dir, "badges"))


def badge_counts_relocated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return badge_counts_relocated(read_table(spark, tables_dir, "badges"))


def badges_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return badges_per_user(read_table(spark, tables_dir, "badges"))
