"""Questions about answers: acceptance, tags, answer counts and how soon the
first answer arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.dates import date_day, date_year, valid_date
from forumlens.operators.relational import top_rows_per_group
from forumlens.sources.tables import read_table

QUESTION, ANSWER = 1, 2

# Tags are stored as "<tag1><tag2>..."; each tag is the text between brackets.
TAG_PATTERN = r"<([^<>]+)>"


def _questions(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == QUESTION)


def answer_acceptance_per_year(posts: DataFrame) -> DataFrame:
    """Per question-creation year: questions, those whose accepted answer is
    an existing post, and that share.

    Most questions have no accepted answer; joining them on a null key would
    send them all to one partition.  So only non-null ids meet the post ids
    (a semi-join), and the per-year counts of both sides meet at the end.
    """
    dated = (_questions(posts)
             .select(date_year("CreationDate").alias("Year"), "AcceptedAnswerId")
             .where(F.col("Year").isNotNull()))
    totals = dated.groupBy("Year").agg(F.count(F.lit(1)).alias("Questions"))
    ids = posts.select(F.col("Id").alias("AcceptedAnswerId"))
    accepted = (dated.where(F.col("AcceptedAnswerId").isNotNull())
                .join(ids, "AcceptedAnswerId", "left_semi")
                .groupBy("Year").agg(F.count(F.lit(1)).alias("Accepted")))
    return (totals.join(accepted, "Year", "left")
            .select("Year", "Questions",
                    F.coalesce("Accepted", F.lit(0).cast("long")).alias("Accepted"))
            .withColumn("Share", F.col("Accepted") / F.col("Questions")))


def tag_counts_per_year(posts: DataFrame) -> DataFrame:
    """Per question-creation year and tag, the questions carrying the tag
    (a tag repeated within one question counts once)."""
    tags = F.array_distinct(F.regexp_extract_all(F.col("Tags"), F.lit(TAG_PATTERN), 1))
    return (_questions(posts)
            .select(date_year("CreationDate").alias("Year"), F.explode(tags).alias("Tag"))
            .where(F.col("Year").isNotNull())
            .groupBy("Year", "Tag").agg(F.count(F.lit(1)).alias("Questions")))


def answer_count_reconciliation(posts: DataFrame) -> DataFrame:
    """Questions whose stored AnswerCount differs from the answers present
    (answer rows whose ParentId is the question; a null count always differs)."""
    actual = (posts.where((F.col("PostTypeId") == ANSWER) & F.col("ParentId").isNotNull())
              .groupBy(F.col("ParentId").alias("PostId")).agg(F.count(F.lit(1)).alias("Actual")))
    return (_questions(posts).select(F.col("Id").alias("PostId"), "AnswerCount")
            .join(actual, "PostId", "left")
            .withColumn("Actual", F.coalesce(F.col("Actual"), F.lit(0).cast("long")))
            .where(~F.col("AnswerCount").eqNullSafe(F.col("Actual")))
            .select("PostId", "AnswerCount", "Actual"))


def unanswered_questions_per_year(posts: DataFrame) -> DataFrame:
    """Per question-creation year: questions, those with no answer row
    present, and those whose stored AnswerCount is 0."""
    answered = (posts.where((F.col("PostTypeId") == ANSWER) & F.col("ParentId").isNotNull())
                .select(F.col("ParentId").alias("Id")).distinct().withColumn("has", F.lit(True)))
    q = (_questions(posts)
         .select("Id", date_year("CreationDate").alias("Year"), "AnswerCount")
         .where(F.col("Year").isNotNull())
         .join(answered, "Id", "left"))
    return q.groupBy("Year").agg(
        F.count(F.lit(1)).alias("Questions"),
        F.count_if(F.col("has").isNull()).alias("Unanswered"),
        F.count_if(F.col("AnswerCount") == 0).alias("StoredUnanswered"))


def question_tags(posts: DataFrame) -> DataFrame:
    """(question Id, Tag) for every tag of every question, each tag once."""
    tags = F.array_distinct(F.regexp_extract_all(F.col("Tags"), F.lit(TAG_PATTERN), 1))
    return _questions(posts).select("Id", F.explode(tags).alias("Tag"))


def top_answerers_per_tag(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per tag, the ``k`` users whose answers on questions carrying the tag
    have the highest total Score (then more answers, then the smaller id).

    Answers are first summed per (question, answerer), so a question with
    very many answers is one row per answerer before it meets the tags.
    """
    per_question = (posts.where((F.col("PostTypeId") == ANSWER) & F.col("ParentId").isNotNull()
                                & F.col("OwnerUserId").isNotNull())
                    .groupBy(F.col("ParentId").alias("Id"), F.col("OwnerUserId").alias("UserId"))
                    .agg(F.count(F.lit(1)).alias("a"), F.sum("Score").alias("s")))
    per_tag = (per_question.join(question_tags(posts), "Id", "inner")
               .groupBy("Tag", "UserId")
               .agg(F.sum("a").alias("Answers"), F.sum("s").alias("Score")))
    ranked = top_rows_per_group(per_tag, ["Tag"],
                                [F.desc("Score"), F.desc("Answers"), F.asc("UserId")],
                                n=k, rank_col="Rank")
    return ranked.select("Tag", "Rank", "UserId", "Answers", "Score")


def question_close_rate_per_year(posts: DataFrame) -> DataFrame:
    """Per question-creation year: questions, those with a valid ClosedDate,
    and that share."""
    q = (_questions(posts)
         .select(date_year("CreationDate").alias("Year"),
                 valid_date("ClosedDate").isNotNull().alias("closed"))
         .where(F.col("Year").isNotNull()))
    return (q.groupBy("Year")
            .agg(F.count(F.lit(1)).alias("Questions"), F.count_if("closed").alias("Closed"))
            .withColumn("Share", F.col("Closed") / F.col("Questions")))


def clock_seconds(text: Column | str) -> Column:
    """Seconds since 1970-01-01 of a valid date text, its clock time
    included and read without any time zone; null for invalid text.
    A date-only text is midnight."""
    t = F.col(text) if isinstance(text, str) else text
    day = valid_date(t)

    def part(start: int, length: int) -> Column:
        return F.coalesce(F.substring(t, start, length).try_cast("int"), F.lit(0))

    fraction = F.coalesce(F.concat(F.lit("0"), F.substring(t, 20, 12)).try_cast("double"), F.lit(0.0))
    return F.when(day.isNotNull(),
                  F.unix_date(day).cast("double") * 86400
                  + part(12, 2) * 3600 + part(15, 2) * 60 + part(18, 2) + fraction)


def first_answer_delay_per_year(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per question-creation year: answered questions, and the mean and
    median hours from a question to its first answer.

    The first answer is the earliest valid-dated one that isn't older than its
    question; answers dated before their question are ignored.
    The median is ``percentile_approx`` with the given accuracy: its rank
    error is at most 1/accuracy of the year's count, in bounded memory.

    Of later days only a question's first answer of each matters, so a question
    with very many answers meets its list of days.  Single answers are looked at
    on the day of the question alone.
    """
    answers = (posts.where((F.col("PostTypeId") == ANSWER) & F.col("ParentId").isNotNull())
               .select(F.col("ParentId").alias("Id"), clock_seconds("CreationDate").alias("a"),
                       date_day("CreationDate").alias("day")).where(F.col("day").isNotNull()))
    q = (_questions(posts)
         .select("Id", date_year("CreationDate").alias("Year"), date_day("CreationDate").alias("asked"),
                 clock_seconds("CreationDate").alias("q"))
         .where(F.col("Year").isNotNull()))
    later = answers.groupBy("Id", "day").agg(F.min("a").alias("a"))
    same_day = answers.withColumnRenamed("day", "asked")
    hours = (q.join(later, "Id").where(F.col("day") > F.col("asked")).select("Id", "Year", "q", "a")
             .unionByName(q.join(same_day, ["Id", "asked"]).where(F.col("a") >= F.col("q"))
                          .select("Id", "Year", "q", "a"))
             .groupBy("Id", "Year", "q").agg(F.min("a").alias("a"))
             .select("Year", ((F.col("a") - F.col("q")) / 3600).alias("h")))
    return hours.groupBy("Year").agg(
        F.count(F.lit(1)).alias("AnsweredQuestions"),
        F.avg("h").alias("MeanHours"),
        F.percentile_approx("h", 0.5, accuracy).alias("MedianHours"))


# --- jobs ------------------------------------------------------------------

def answer_acceptance_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_acceptance_per_year(read_table(spark, tables_dir, "posts"))


def tag_counts_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_counts_per_year(read_table(spark, tables_dir, "posts"))


def answer_count_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_count_reconciliation(read_table(spark, tables_dir, "posts"))


def unanswered_questions_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unanswered_questions_per_year(read_table(spark, tables_dir, "posts"))


def top_answerers_per_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_answerers_per_tag(read_table(spark, tables_dir, "posts"))


def question_close_rate_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_close_rate_per_year(read_table(spark, tables_dir, "posts"))


def first_answer_delay_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_answer_delay_per_year(read_table(spark, tables_dir, "posts"))
