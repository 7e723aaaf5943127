"""How accounts, questions and disapproval develop over time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.dates import date_year, valid_date
from forumlens.functions.periods import DURING_YEARS, NEGATIVE_VOTE_TYPES
from forumlens.operators.relational import full_outer_merge, group_aggregate, join_with_suffixes
from forumlens.plans.answers import ANSWER, QUESTION, clock_seconds
from forumlens.sources.tables import load_tables, read_table

# The end of a date text whose clock time, if any, exists.
_REAL_CLOCK = r"^.{10}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?\z"


def quartiles(score: Column) -> Column:
    """Approximate quartiles in bounded memory; ranks are off by 1/10000 at most."""
    at = F.percentile_approx(score, [0.25, 0.5, 0.75], 10000)
    return F.struct(at[0].alias("LowerQuartile"), at[1].alias("Median"), at[2].alias("UpperQuartile"))


def answer_score_distribution(posts: DataFrame,
                              summary: Callable[[Column], Column] = quartiles) -> DataFrame:
    """Per year of creation: its answers and a summary of their scores.

    ``summary`` makes an aggregate struct of the score column; its fields
    become the columns after ``Answers``.
    """
    dated = (posts.where(F.col("PostTypeId") == ANSWER)
             .select(date_year("CreationDate").alias("Year"), "Score")
             .where(F.col("Year").isNotNull()))
    found = group_aggregate(
        dated, ["Year"], "Score",
        lambda score: F.struct(F.count(F.lit(1)).alias("Answers"), summary(score).alias("of")), "s")
    return found.select("Year", "s.Answers", "s.of.*")


def edit_latency_per_year(posts: DataFrame) -> DataFrame:
    """Per question-creation year: the exact median hours to the last edit.

    Edits without a readable moment, or before their question, are ``Ignored``.
    The middle is first looked for among whole hours, then among the moments
    of that hour, so no task ever holds all of a year's questions.
    """
    def moment(text: str) -> Column:
        return F.when(F.col(text).rlike(_REAL_CLOCK), clock_seconds(text))

    edited = (posts.where((F.col("PostTypeId") == QUESTION) & F.col("LastEditDate").isNotNull())
              .select(F.when(moment("CreationDate").isNotNull(), date_year("CreationDate")).alias("Year"),
                      F.round(moment("LastEditDate") - moment("CreationDate"), 6).alias("wait"))
              .where(F.col("Year").isNotNull())
              .withColumn("wait", F.when(F.col("wait") >= 0, F.col("wait"))))
    waits = (edited.groupBy("Year", "wait").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("hour", F.floor(F.col("wait") / 3600)))
    hours = waits.groupBy("Year", "hour").agg(F.sum("n").alias("n"))
    totals = hours.groupBy("Year").agg(
        F.coalesce(F.sum(F.when(F.col("hour").isNotNull(), F.col("n"))), F.lit(0)).alias("EditedQuestions"),
        F.coalesce(F.sum(F.when(F.col("hour").isNull(), F.col("n"))), F.lit(0)).alias("Ignored"))
    # The two middle ranks, equal for an odd count.
    low, high = F.expr("(EditedQuestions + 1) div 2"), F.expr("EditedQuestions div 2 + 1")
    up_to = F.sum("n").over(Window.partitionBy("Year").orderBy("hour"))
    middle = (hours.where("hour is not null").withColumn("before", up_to - F.col("n"))
              .join(totals, "Year")
              .where(((F.col("before") < low) & (low <= F.col("before") + F.col("n")))
                     | ((F.col("before") < high) & (high <= F.col("before") + F.col("n"))))
              .select("Year", "hour", "before", low.alias("low"), high.alias("high")))
    rank = F.col("before") + F.sum("n").over(Window.partitionBy("Year", "hour").orderBy("wait"))
    median = (waits.join(middle, ["Year", "hour"]).withColumn("rank", rank).groupBy("Year")
              .agg(((F.min(F.when(F.col("rank") >= F.col("low"), F.col("wait")))
                     + F.min(F.when(F.col("rank") >= F.col("high"), F.col("wait")))) / 7200)
                   .alias("MedianHours")))
    return (totals.join(median, "Year", "left")
            .select("Year", "EditedQuestions", "Ignored", "MedianHours",
                    F.col("MedianHours").cast("long").alias("WholeHours")))


def negative_vote_peaks(votes: DataFrame) -> DataFrame:
    """Each post's negative votes by year, and on the rows of 2019-2021 the
    highest of those years (0 on other rows).  A post has one row a year by
    the time the window sees it."""
    yearly = (votes.where(F.col("VoteTypeId").isin(list(NEGATIVE_VOTE_TYPES)))
              .groupBy("PostId", date_year("CreationDate").alias("Year"))
              .agg(F.count(F.lit(1)).alias("Votes")))
    during = F.col("Year").isin([str(y) for y in DURING_YEARS])
    peak = F.max(F.when(during, F.col("Votes"))).over(Window.partitionBy("PostId"))
    return yearly.withColumn("PeakDuringCOVID", F.when(during, peak).otherwise(F.lit(0)))


def deleted_account_content(users: DataFrame, posts: DataFrame, comments: DataFrame,
                            votes: DataFrame, badges: DataFrame) -> DataFrame:
    """Every user id without an account, with the number of things it left.

    Repeated comments, votes and badges count once.
    """
    def left_by(table: DataFrame, user: str, name: str, count: Column) -> DataFrame:
        return (table.where(F.col(user).isNotNull())
                .groupBy(F.col(user).alias("UserId")).agg(count.alias(name)))

    rows, items = F.count(F.lit(1)), F.count_distinct("Id")
    content = full_outer_merge([
        left_by(posts, "OwnerUserId", "Posts", rows),
        left_by(posts, "LastEditorUserId", "Edits", rows),
        left_by(comments, "UserId", "Comments", items),
        left_by(votes, "UserId", "Votes", items),
        left_by(badges, "UserId", "Badges", items)], "UserId", fill=0)
    return content.join(users.select(F.col("Id").alias("UserId")), "UserId", "left_anti")


def question_outcomes_by_account_age(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Questions answered, closed and scored, by the age in days of the
    asker's account (negative where the question is older)."""
    questions = posts.where(F.col("PostTypeId") == QUESTION).select(
        "Id", "OwnerUserId", "CreationDate", "ClosedDate", "Score")
    asked = join_with_suffixes(questions, users.select("Id", "CreationDate"),
                               [("OwnerUserId", "Id")], ("Asked", "Joined"))
    age = F.date_diff(valid_date("CreationDateAsked"), valid_date("CreationDateJoined"))
    answered = (posts.where((F.col("PostTypeId") == ANSWER) & F.col("ParentId").isNotNull())
                .select(F.col("ParentId").alias("Id")).distinct().withColumn("answered", F.lit(True)))
    return (asked.withColumn("AccountAgeDays", age.cast("long"))
            .where(F.col("AccountAgeDays").isNotNull())
            .join(answered, "Id", "left")
            .groupBy("AccountAgeDays").agg(
                F.count(F.lit(1)).alias("Questions"), F.count("answered").alias("Answered"),
                F.count(valid_date("ClosedDate")).alias("Closed"), F.sum("Score").alias("TotalScore")))


def user_retention_by_signup_year(users: DataFrame, posts: DataFrame, comments: DataFrame,
                                  votes: DataFrame) -> DataFrame:
    """Of the users who joined in a year, how many posted, commented or voted
    in that year and each later one."""
    joined = (users.select(F.col("Id").alias("UserId"), date_year("CreationDate").alias("SignupYear"))
              .where(F.col("SignupYear").isNotNull()).distinct())
    acts = (posts.select(F.col("OwnerUserId").alias("UserId"), "CreationDate")
            .unionByName(comments.select("UserId", "CreationDate"))
            .unionByName(votes.select("UserId", "CreationDate"))
            .select("UserId", date_year("CreationDate").alias("Year"))
            .where(F.col("UserId").isNotNull() & F.col("Year").isNotNull()).distinct())
    active = (acts.join(joined, "UserId").where(F.col("Year") >= F.col("SignupYear"))
              .groupBy("SignupYear", "Year").agg(F.count(F.lit(1)).alias("ActiveUsers")))
    cohorts = joined.groupBy("SignupYear").agg(F.count(F.lit(1)).alias("Users"))
    return active.join(cohorts, "SignupYear").select(
        "SignupYear", "Year", "Users", "ActiveUsers",
        (F.col("ActiveUsers") / F.col("Users")).alias("Retention"))


# --- jobs ------------------------------------------------------------------

def answer_score_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_score_distribution(read_table(spark, tables_dir, "posts"))


def edit_latency_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edit_latency_per_year(read_table(spark, tables_dir, "posts"))


def negative_vote_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_vote_peaks(read_table(spark, tables_dir, "votes"))


def deleted_account_content_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deleted_account_content(**load_tables(spark, tables_dir))


def question_outcomes_by_account_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_outcomes_by_account_age(**load_tables(spark, tables_dir, ("posts", "users")))


def user_retention_by_signup_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention_by_signup_year(
        **load_tables(spark, tables_dir, ("users", "posts", "comments", "votes")))
