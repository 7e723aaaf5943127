"""Questions about comments: which questions drew the best-scored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.dates import date_year
from forumlens.operators.relational import top_k, top_rows_per_group
from forumlens.sources.tables import read_table

QUESTION = 1


def comment_score_totals(comments: DataFrame) -> DataFrame:
    """Summed Score per commented PostId; nulls skipped, null if all are.

    The hot post with a large share of all comments is reduced by the
    partial aggregate in every input partition before the shuffle.
    """
    return comments.groupBy("PostId").agg(F.sum("Score").alias("CommentsTotalScore"))


def comment_score_per_question(comments: DataFrame, posts: DataFrame,
                               users: DataFrame) -> DataFrame:
    """Comment totals with question and author details, for every commented
    question whose owner is a known user.

    Aggregate first (one row per post), then two equi-joins; the optimizer
    adds ``IsNotNull`` filters on the join keys and adaptive execution picks
    broadcast or sort-merge joins from the sizes it measures.
    """
    totals = comment_score_totals(comments)
    questions = (posts.where(F.col("PostTypeId") == QUESTION)
                 .select(F.col("Id").alias("PostId"), "OwnerUserId", "Title",
                         "CommentCount", "ViewCount", "CreationDate"))
    owners = users.select(F.col("Id").alias("OwnerUserId"), "DisplayName",
                          "Reputation", "Location")
    return (totals.join(questions, "PostId", "inner")
            .join(owners, "OwnerUserId", "inner"))


def top_questions_from_totals(totals: DataFrame, posts: DataFrame, users: DataFrame,
                              k: int = 10) -> DataFrame:
    """The ``k`` best (PostId, CommentsTotalScore) rows that are questions of
    known owners, with question and author details attached last.

    The ranking runs on narrow rows (post id, owner id, total); only the
    ``k`` winners fetch Title, counts, name, reputation and location, each
    detail join against a broadcast of at most ``k`` rows.  No text column
    is shuffled.
    """
    order = [F.desc_nulls_last("CommentsTotalScore"), F.asc("PostId")]
    questions = (posts.where(F.col("PostTypeId") == QUESTION)
                 .select(F.col("Id").alias("PostId"), "OwnerUserId"))
    owner_ids = users.select(F.col("Id").alias("OwnerUserId"))
    winners = top_k(totals.join(questions, "PostId", "inner")
                    .join(owner_ids, "OwnerUserId", "inner"), k, order)
    post_details = posts.select(F.col("Id").alias("PostId"), "Title", "CommentCount", "ViewCount")
    user_details = users.select(F.col("Id").alias("OwnerUserId"), "DisplayName", "Reputation",
                                "Location")
    with_post = post_details.join(F.broadcast(winners), "PostId", "inner")
    with_user = user_details.join(F.broadcast(with_post), "OwnerUserId", "inner")
    return top_k(with_user, k, order).select(
        "Title", "CommentCount", "ViewCount", "CommentsTotalScore", "DisplayName",
        "Reputation", "Location")


def top_questions_by_comment_score(comments: DataFrame, posts: DataFrame,
                                   users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` questions with the highest comment score totals."""
    return top_questions_from_totals(comment_score_totals(comments), posts, users, k)


def comment_score_per_question_rows(comments: DataFrame, posts: DataFrame,
                                    users: DataFrame) -> DataFrame:
    """All qualifying questions, with their post Id, without a row limit."""
    return comment_score_per_question(comments, posts, users).select(
        "PostId", "Title", "CommentCount", "ViewCount", "CommentsTotalScore",
        "DisplayName", "Reputation", "Location")


def top_questions_by_comment_score_per_year(comments: DataFrame, posts: DataFrame,
                                            users: DataFrame, k: int = 10) -> DataFrame:
    """Per question-creation year, the ``k`` questions with the best totals.

    Ranked on narrow rows (year, post, owner, total); Title and DisplayName
    are attached to the winners only -- at most ``k`` per four-digit year,
    so the broadcast side has a fixed upper size.
    """
    questions = (posts.where(F.col("PostTypeId") == QUESTION)
                 .select(F.col("Id").alias("PostId"), "OwnerUserId",
                         date_year("CreationDate").alias("Year"))
                 .where(F.col("Year").isNotNull()))
    owner_ids = users.select(F.col("Id").alias("OwnerUserId"))
    narrow = (comment_score_totals(comments).join(questions, "PostId", "inner")
              .join(owner_ids, "OwnerUserId", "inner"))
    winners = top_rows_per_group(narrow, ["Year"],
                                 [F.desc_nulls_last("CommentsTotalScore"), F.asc("PostId")],
                                 n=k, rank_col="Rank")
    titles = posts.select(F.col("Id").alias("PostId"), "Title")
    names = users.select(F.col("Id").alias("OwnerUserId"), "DisplayName")
    with_title = titles.join(F.broadcast(winners), "PostId", "inner")
    return (names.join(F.broadcast(with_title), "OwnerUserId", "inner")
            .select("Year", "Rank", "PostId", "Title", "CommentsTotalScore", "DisplayName"))


def comment_totals_with_question(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Every commented post id with its total, question fields looked up.

    A left join keeps post ids that are answers, other page types or
    missing posts, with null question fields.
    """
    questions = (posts.where(F.col("PostTypeId") == QUESTION)
                 .select(F.col("Id").alias("PostId"), "OwnerUserId", "Title",
                         "CommentCount", "ViewCount"))
    return (comment_score_totals(comments).join(questions, "PostId", "left")
            .select("PostId", "CommentsTotalScore", "OwnerUserId", "Title",
                    "CommentCount", "ViewCount"))


def owner_comments_null_safe(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post, the comments its own owner wrote; an unknown commenter
    matches an unknown owner.

    Comments are first counted per (PostId, UserId), so the join sees one
    row per commenter and post; the join keys include the never-null PostId,
    so null user ids spread over all partitions instead of one.
    """
    per_commenter = comments.groupBy("PostId", "UserId").agg(F.count(F.lit(1)).alias("n"))
    owned = posts.select(F.col("Id").alias("PId"), "OwnerUserId")
    same_post = owned["PId"] == per_commenter["PostId"]
    same_person = owned["OwnerUserId"].eqNullSafe(per_commenter["UserId"])
    joined = owned.join(per_commenter, same_post & same_person, "inner")
    return joined.select(F.col("PId").alias("PostId"), "OwnerUserId",
                         F.col("n").alias("OwnerComments"))


def dedupe_comments_by_id(comments: DataFrame) -> DataFrame:
    """One row per comment Id (rows with equal Id are identical copies)."""
    return comments.dropDuplicates(["Id"])


def comment_count_reconciliation(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts whose stored CommentCount differs from the distinct comments
    present (a null CommentCount always differs)."""
    actual = (comments.select("Id", "PostId").dropDuplicates(["Id"])
              .groupBy("PostId").agg(F.count(F.lit(1)).alias("Actual")))
    return (posts.select(F.col("Id").alias("PostId"), "CommentCount")
            .join(actual, "PostId", "left")
            .withColumn("Actual", F.coalesce(F.col("Actual"), F.lit(0).cast("long")))
            .where(~F.col("CommentCount").eqNullSafe(F.col("Actual")))
            .select("PostId", "CommentCount", "Actual"))


# --- jobs ------------------------------------------------------------------

def _cpu(spark, root):
    return (read_table(spark, root, "comments"), read_table(spark, root, "posts"),
            read_table(spark, root, "users"))


def top_questions_by_comment_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_questions_by_comment_score(*_cpu(spark, tables_dir))


def comment_score_per_question_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_score_per_question_rows(*_cpu(spark, tables_dir))


def top_questions_by_comment_score_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_questions_by_comment_score_per_year(*_cpu(spark, tables_dir))


def comment_totals_with_question_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_totals_with_question(read_table(spark, tables_dir, "comments"),
                                        read_table(spark, tables_dir, "posts"))


def owner_comments_null_safe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_comments_null_safe(read_table(spark, tables_dir, "posts"),
                                    read_table(spark, tables_dir, "comments"))


def dedupe_comments_by_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_comments_by_id(read_table(spark, tables_dir, "comments"))


def comment_count_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_count_reconciliation(read_table(spark, tables_dir, "posts"),
                                        read_table(spark, tables_dir, "comments"))
