"""Questions about posts and the users who ask them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.dates import date_day, date_year, text_prefix
from forumlens.operators.relational import select_by_position, top_k, top_rows_per_group
from forumlens.sources.tables import read_table

QUESTION = 1
ANSWER = 2

# Owners whose totals are broadcast: at most this many small rows.
PROLIFIC_OWNERS = 1000


def _questions(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == QUESTION)


# --- posts per year ---------------------------------------------------------

def posts_per_year(posts: DataFrame) -> DataFrame:
    """Posts per creation year; null and invalid dates form one null group.

    Few distinct years exist, so the partial aggregate before the shuffle
    leaves a handful of rows per input partition.
    """
    return (posts.select(date_year("CreationDate").alias("Year"))
            .groupBy("Year").agg(F.count(F.lit(1)).alias("TotalNumber")))


def posts_per_year_prefix(posts: DataFrame) -> DataFrame:
    """Posts per first four characters of the date text, junk included."""
    return (posts.select(text_prefix("CreationDate", 1, 4).alias("Year"))
            .groupBy("Year").agg(F.count(F.lit(1)).alias("TotalNumber")))


def posts_per_year_and_type(posts: DataFrame) -> DataFrame:
    """Posts per creation year and post type."""
    return (posts.select(date_year("CreationDate").alias("Year"), "PostTypeId")
            .groupBy("Year", "PostTypeId")
            .agg(F.count(F.lit(1)).alias("TotalNumber")))


def normalize_post_dates(posts: DataFrame) -> DataFrame:
    """Each post's date text with its parsed year and day (null if invalid)."""
    return posts.select("Id", "CreationDate",
                        date_year("CreationDate").alias("Year"),
                        date_day("CreationDate").alias("Date"))


# --- projections ------------------------------------------------------------

# 1-based positions of OwnerUserId, Title, CommentCount and ViewCount in the
# export's posts layout, in the order the report lists them.
EXPORT_POSITIONS = (8, 12, 15, 6)


def posts_by_position(posts: DataFrame, positions=EXPORT_POSITIONS) -> DataFrame:
    """Columns of posts taken by their position in the export layout."""
    return select_by_position(posts, positions)


def posts_without_body(posts: DataFrame) -> DataFrame:
    """Every posts column except the heavy HTML Body."""
    return posts.drop("Body")


def complete_question_views(posts: DataFrame) -> DataFrame:
    """Owner and view count of questions where both are known."""
    return (_questions(posts)
            .select("OwnerUserId", "ViewCount")
            .dropna(how="any"))


# --- views per user ---------------------------------------------------------

def _views_per_owner(posts: DataFrame) -> DataFrame:
    """Question count and summed views per owner id (partial aggregation
    collapses an owner with very many questions before the shuffle)."""
    return (_questions(posts).where(F.col("OwnerUserId").isNotNull())
            .groupBy("OwnerUserId")
            .agg(F.count(F.lit(1)).alias("Questions"),
                 F.sum("ViewCount").alias("TotalViews")))


def question_views_per_user(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Question count and total views for every user who asked a question.

    Aggregating before the join keeps the join input at one row per owner.
    """
    per_owner = _views_per_owner(posts)
    return (users.select("Id", "DisplayName")
            .join(per_owner, F.col("Id") == F.col("OwnerUserId"), "inner")
            .select("Id", "DisplayName", "Questions", "TotalViews"))


def top_users_from_totals(totals: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known users with the highest ``TotalViews`` from per-owner
    totals (``OwnerUserId``, ``TotalViews``); names attached to the winners
    only, against a broadcast of at most ``k`` rows."""
    order = [F.desc_nulls_last("TotalViews"), F.asc("Id")]
    # An inner join on the (unique) user ids, not a semi-join: Catalyst would
    # push a semi-join below the per-owner aggregate, shuffling raw question
    # rows by owner -- one task for a very prolific owner.
    known = (totals.select(F.col("OwnerUserId").alias("Id"), "TotalViews")
             .join(users.select("Id"), "Id", "inner"))
    winners = top_k(known, k, order)
    named = users.select("Id", "DisplayName").join(F.broadcast(winners), "Id", "inner")
    return top_k(named.select("Id", "DisplayName", "TotalViews"), k, order)


def top_users_by_views(users: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users whose questions drew the most views.

    Nulls sort last and ties go to the smaller user Id.
    """
    return top_users_from_totals(_views_per_owner(posts), users, k)


def question_view_totals_per_row(posts: DataFrame) -> DataFrame:
    """Every owned question beside its owner's total question views.

    The questions of the ``PROLIFIC_OWNERS`` owners who asked most meet a
    broadcast of as many totals where they lie.  Only the others are shuffled
    by owner, and none of those owners has more than a small share of the rows.
    """
    owned = (_questions(posts).where(F.col("OwnerUserId").isNotNull())
             .select("Id", "OwnerUserId", "ViewCount"))
    totals = owned.groupBy("OwnerUserId").agg(F.sum("ViewCount").alias("TotalViews"),
                                              F.count(F.lit(1)).alias("Questions"))
    prolific = F.broadcast(top_k(totals, PROLIFIC_OWNERS, [F.desc("Questions"), F.asc("OwnerUserId")]))
    columns = ["Id", "OwnerUserId", "ViewCount", "TotalViews"]
    in_place = owned.join(prolific, "OwnerUserId", "inner").select(columns)
    others = owned.join(prolific, "OwnerUserId", "left_anti")
    return in_place.unionByName(others.join(totals, "OwnerUserId", "inner").select(columns))


def top_question_per_user(posts: DataFrame) -> DataFrame:
    """Each owner's most viewed question; null views rank last, ties to the
    smaller Id.  ``min_by`` over a struct key is an ordinary aggregate, so a
    prolific owner is reduced per partition before the shuffle.  Bitwise
    negation reverses the view order without the overflow of ``-x``."""
    owned = _questions(posts).where(F.col("OwnerUserId").isNotNull())
    best = F.min_by(F.struct("Id", "Title", "ViewCount"),
                    F.struct(F.col("ViewCount").isNull(),
                             F.bitwise_not(F.col("ViewCount")), F.col("Id")))
    return (owned.groupBy("OwnerUserId").agg(best.alias("b"))
            .select("OwnerUserId", F.col("b.Id").alias("PostId"),
                    F.col("b.Title").alias("Title"), F.col("b.ViewCount").alias("ViewCount")))


def top_users_by_views_per_year(users: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """For each question year, the ``k`` users with the most views that year."""
    per = (_questions(posts).where(F.col("OwnerUserId").isNotNull())
           .select(date_year("CreationDate").alias("Year"), F.col("OwnerUserId").alias("Id"),
                   "ViewCount")
           .where(F.col("Year").isNotNull())
           .groupBy("Year", "Id").agg(F.sum("ViewCount").alias("TotalViews")))
    # Rank narrow rows of known users, then attach names to the winners only
    # (at most k per four-digit year, a bounded broadcast).
    known = per.join(users.select("Id"), "Id", "inner")
    winners = top_rows_per_group(known, ["Year"],
                                 [F.desc_nulls_last("TotalViews"), F.asc("Id")],
                                 n=k, rank_col="Rank")
    return (users.select("Id", "DisplayName").join(F.broadcast(winners), "Id", "inner")
            .select("Year", "Rank", "Id", "DisplayName", "TotalViews"))


def top_posts_by_score(posts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-scored posts, ties to the smaller Id."""
    return top_k(posts.select("Id", "PostTypeId", "Score", "Title"), k,
                 [F.desc_nulls_last("Score"), F.asc("Id")])


def top_users_by_reputation(users: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` users with the highest reputation, ties to the smaller Id."""
    return top_k(users.select("Id", "DisplayName", "Reputation", "Location"), k,
                 [F.desc_nulls_last("Reputation"), F.asc("Id")])


# --- jobs over a table folder ----------------------------------------------

def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def posts_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_per_year(_t(spark, tables_dir, "posts"))


def posts_per_year_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_per_year_prefix(_t(spark, tables_dir, "posts"))


def posts_per_year_and_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_per_year_and_type(_t(spark, tables_dir, "posts"))


def normalize_post_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_post_dates(_t(spark, tables_dir, "posts"))


def select_by_position_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_by_position(_t(spark, tables_dir, "posts"))


def posts_without_body_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_without_body(_t(spark, tables_dir, "posts"))


def complete_question_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_question_views(_t(spark, tables_dir, "posts"))


def question_views_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_views_per_user(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "posts"))


def top_users_by_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_users_by_views(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "posts"))


def question_view_totals_per_row_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_view_totals_per_row(_t(spark, tables_dir, "posts"))


def top_question_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_question_per_user(_t(spark, tables_dir, "posts"))


def top_users_by_views_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_users_by_views_per_year(_t(spark, tables_dir, "users"),
                                       _t(spark, tables_dir, "posts"))


def top_posts_by_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_posts_by_score(_t(spark, tables_dir, "posts"))


def top_users_by_reputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_users_by_reputation(_t(spark, tables_dir, "users"))
