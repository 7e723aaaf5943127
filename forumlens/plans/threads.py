"""Whole discussions, and the tags that go together in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.plans.answers import ANSWER, QUESTION, TAG_PATTERN
from forumlens.sources.tables import load_tables, read_table


def question_threads(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One row for every question, each of its answers and each comment on
    them.  Repeated comments give one row; what belongs to no question is left
    out."""
    none = F.lit(None)
    body = [F.col("Body").alias("Text"), F.col("OwnerUserId").alias("UserId"), "Score", "CreationDate"]
    questions = posts.where((F.col("PostTypeId") == QUESTION) & F.col("Id").isNotNull())
    ids = questions.select(F.col("Id").alias("QuestionId"))
    answers = (posts.where(F.col("PostTypeId") == ANSWER)
               .join(ids, F.col("ParentId") == F.col("QuestionId"), "left_semi"))
    # Where a comment on each post belongs: ids only.
    places = (ids.select(F.col("QuestionId").alias("PostId"), "QuestionId", none.cast("long").alias("AnswerId"))
              .unionByName(answers.select(F.col("Id").alias("PostId"), F.col("ParentId").alias("QuestionId"),
                                          F.col("Id").alias("AnswerId"))))
    return (questions.select(F.col("Id").alias("QuestionId"), none.cast("long").alias("AnswerId"),
                             none.cast("long").alias("CommentId"), "Title", *body)
            .unionByName(answers.select(F.col("ParentId").alias("QuestionId"), F.col("Id").alias("AnswerId"),
                                        none.cast("long").alias("CommentId"),
                                        none.cast("string").alias("Title"), *body))
            .unionByName(comments.dropDuplicates(["Id"]).join(places, "PostId").select(
                "QuestionId", "AnswerId", F.col("Id").alias("CommentId"),
                none.cast("string").alias("Title"), "Text", "UserId", "Score", "CreationDate")))


def related_tags(posts: DataFrame) -> DataFrame:
    """Every two tags used on the same question: how many questions carry
    both, and which share that is of those carrying either."""
    tags = F.array_sort(F.array_distinct(F.regexp_extract_all("Tags", F.lit(TAG_PATTERN), F.lit(1))))
    tagged = posts.where(F.col("PostTypeId") == QUESTION).select(tags.alias("tags"))
    used = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    # A question has a handful of tags, so its pairs are few.
    pairs = (tagged.select("tags", F.posexplode("tags").alias("at", "TagA"))
             .select("TagA", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("TagB"))
             .groupBy("TagA", "TagB").agg(F.count(F.lit(1)).alias("Questions")))
    return (pairs.join(used.select(F.col("tag").alias("TagA"), F.col("n").alias("QuestionsA")), "TagA")
            .join(used.select(F.col("tag").alias("TagB"), F.col("n").alias("QuestionsB")), "TagB")
            .select("TagA", "TagB", "Questions", "QuestionsA", "QuestionsB",
                    (F.col("Questions") / (F.col("QuestionsA") + F.col("QuestionsB") - F.col("Questions")))
                    .alias("Overlap")))


# --- jobs ------------------------------------------------------------------

def question_threads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_threads(**load_tables(spark, tables_dir, ("posts", "comments")))


def related_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_tags(read_table(spark, tables_dir, "posts"))
