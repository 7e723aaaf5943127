"""Who answers whom: a ranking of users, and suggestions for open questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.plans.answers import ANSWER, QUESTION, TAG_PATTERN
from forumlens.session import stage_table
from forumlens.sources.tables import load_tables, read_table

STEPS_PER_JOB = 6    # steps of the ranking between two stored states


def answer_links(posts: DataFrame) -> DataFrame:
    """(AskerId, UserId, Answers) for every two users of whom one answered the
    other.  Answers are counted per question first, so a question with very many
    answers is a short list when it meets its asker."""
    answers = (posts.where((F.col("PostTypeId") == ANSWER) & F.col("OwnerUserId").isNotNull())
               .groupBy("ParentId", F.col("OwnerUserId").alias("UserId"))
               .agg(F.count(F.lit(1)).alias("n")))
    askers = posts.where((F.col("PostTypeId") == QUESTION) & F.col("OwnerUserId").isNotNull()).select(
        F.col("Id").alias("ParentId"), F.col("OwnerUserId").alias("AskerId"))
    return (answers.join(askers, "ParentId").where("AskerId != UserId")
            .groupBy("AskerId", "UserId").agg(F.sum("n").alias("Answers")))


def expert_ranking(posts: DataFrame, damping: float = 0.85, error: float = 1e-4) -> DataFrame:
    """Every user who answered or was answered, ranked by whose questions they answer.

    A user passes ``damping`` of their rank on to those who answer them, in
    proportion to the answers; ranks sum to 1.  What users pass on whom nobody
    answered goes to all alike.  That share is equal for everyone, so it only
    scales the ranks: they are worked out without it and then divided by their sum.

    Each step carries what the last one moved one link further, and that shrinks
    by at least 1 - ``damping`` a step.  The loop ends when all that is still on
    its way can't change any rank by more than ``error`` of its value.

    What users hold meets their links by a shuffle, never by a broadcast: with many
    steps, the driver would gather every user again and again.
    """
    links = answer_links(posts)
    share = F.col("Answers") / F.sum("Answers").over(Window.partitionBy("AskerId"))
    # No id is null here.  Saying so lets a step's sums and the next step use one shuffle.
    links = stage_table(links.withColumn("passed", damping * share), "answer-links").where("UserId is not null")
    received = links.groupBy("UserId").agg(F.sum("Answers").alias("Answers"))
    users = (links.select(F.col("AskerId").alias("UserId")).distinct()
             .join(received, "UserId", "full").select("UserId", F.coalesce("Answers", F.lit(0)).alias("Answers")))
    moving = users.select("UserId", F.lit(1.0).alias("weight"))
    ranks = moving
    while True:
        steps = []
        for _ in range(STEPS_PER_JOB):
            moving = (links.join(moving.withColumnRenamed("UserId", "AskerId").hint("shuffle_hash"), "AskerId")
                      .groupBy("UserId").agg(F.sum(F.col("passed") * F.col("weight")).alias("weight")))
            steps.append(moving.withColumn("last", F.lit(len(steps) == STEPS_PER_JOB - 1)))
        ranks = ranks.withColumn("last", F.lit(False))
        for step in steps:
            ranks = ranks.unionByName(step)
        state = stage_table(ranks.groupBy("UserId").agg(
            F.sum("weight").alias("weight"), F.sum(F.when(F.col("last"), F.col("weight"))).alias("moving")),
            "ranks")
        total, left = state.agg(F.sum("weight"), F.sum("moving")).first()
        ranks = state.select("UserId", "weight")
        # No unscaled rank is below 1.
        if (left or 0.0) * damping / (1 - damping) <= error:
            return users.join(ranks.hint("shuffle_hash"), "UserId").select(
                "UserId", "Answers", (F.col("weight") / F.lit(total or 1.0)).alias("Rank"))
        moving = state.where("moving is not null").select("UserId", F.col("moving").alias("weight"))


def suggest_answerers(posts: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """For every open question without an answer, the ``k`` users whose answers on
    its tags scored best in total.

    A user's score for a question is the sum of their scores for its tags, so it is
    worked out once for each set of tags, not for each question.  A set keeps one
    user more than asked for, because the asker may be among them.
    """
    tags = F.array_sort(F.array_distinct(F.regexp_extract_all("Tags", F.lit(TAG_PATTERN), F.lit(1))))
    questions = posts.where(F.col("PostTypeId") == QUESTION).select(
        "Id", "OwnerUserId", "ClosedDate", tags.alias("tags"))
    answers = posts.where((F.col("PostTypeId") == ANSWER) & F.col("ParentId").isNotNull())
    given = (answers.where(F.col("OwnerUserId").isNotNull())
             .groupBy(F.col("ParentId").alias("Id"), F.col("OwnerUserId").alias("UserId"))
             .agg(F.sum("Score").alias("score")))
    by_tag = stage_table(
        given.join(questions.select("Id", "tags"), "Id")
        .select("UserId", "score", F.explode("tags").alias("tag"))
        .groupBy("tag", "UserId").agg(F.sum("score").alias("score"))
        .join(users.select(F.col("Id").alias("UserId")), "UserId"), "tag-scores")
    answered = answers.select(F.col("ParentId").alias("Id")).distinct()
    open_ones = stage_table(
        questions.where("ClosedDate is null and size(tags) > 0").join(answered, "Id", "left_anti")
        .select("Id", "OwnerUserId", "tags"), "open-questions")
    sets = stage_table(open_ones.select("tags").distinct()
                       .withColumn("SetId", F.monotonically_increasing_id()), "tag-sets")
    best = Window.partitionBy("SetId").orderBy(F.desc("TagScore"), "UserId")
    suited = (_best_candidates(sets, by_tag, k + 1).withColumn("place", F.row_number().over(best))
              .where(F.col("place") <= k + 1)
              .groupBy("SetId").agg(F.array_sort(F.collect_list(F.struct("place", "UserId", "TagScore")))
                                    .alias("suited")))
    others = F.filter("suited", lambda s: ~s["UserId"].eqNullSafe(F.col("OwnerUserId")))
    return (open_ones.join(sets.join(suited, "SetId"), "tags")
            .select(F.col("Id").alias("QuestionId"), F.posexplode(F.slice(others, 1, k)).alias("at", "s"))
            .select("QuestionId", (F.col("at") + 1).cast("long").alias("Place"), "s.UserId", "s.TagScore"))


def _best_candidates(sets: DataFrame, by_tag: DataFrame, k: int) -> DataFrame:
    """(SetId, UserId, TagScore) of users who may be among the ``k`` best for a set
    of tags, all of the ``k`` best included.

    The ``k`` best of each single tag come first; the ``k``-th best total among them
    is a bar that the best for the set must reach.  Who reaches it has at least an
    equal part of it on one of the tags, so only users with such a score are
    totalled, not everyone who ever answered on one of the tags.
    """
    wanted = sets.select("SetId", F.size("tags").alias("n"), F.explode("tags").alias("tag"))
    scored = by_tag.where("score > 0")

    def totals(candidates: DataFrame) -> DataFrame:
        return (candidates.distinct().join(wanted.select("SetId", "tag"), "SetId")
                .join(by_tag, ["tag", "UserId"])
                .groupBy("SetId", "UserId").agg(F.sum("score").alias("TagScore")).where("TagScore > 0"))

    order = Window.partitionBy("tag").orderBy(F.desc("score"), "UserId")
    leaders = stage_table(scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k),
                          "tag-leaders")
    bars = (totals(wanted.join(leaders, "tag").select("SetId", "UserId")).groupBy("SetId")
            .agg(F.get(F.sort_array(F.collect_list("TagScore"), asc=False), F.lit(k - 1)).alias("bar")))
    # Scores meet by their number of binary digits, so low ones aren't looked at.
    digits = F.length(F.bin("score"))
    parts = (wanted.join(bars, "SetId", "left")
             .withColumn("part", F.expr("(coalesce(bar, 1) + n - 1) div n"))
             .join(leaders.where("place = 1").select("tag", F.col("score").alias("top")), "tag")
             .where("part <= top")
             .select("SetId", "tag", "part", F.explode(F.sequence(F.length(F.bin("part")), F.length(F.bin("top"))))
                     .alias("digits")))
    return totals(parts.join(scored.withColumn("digits", digits), ["tag", "digits"])
                  .where("score >= part").select("SetId", "UserId"))


def answer_communities(posts: DataFrame, rounds: int = 20, settled: float = 0.001) -> DataFrame:
    """Groups of users who mostly answer each other's questions.

    Everyone starts as a group of their own.  In each round, users join the group to
    which most of their answers, given and received, lead; a tie goes to the smallest
    group id, and the present group counts like one answer.  Only about half of the
    users move in a round, chosen by a hash that changes from round to round, so that
    two users never keep swapping groups.  It ends after ``rounds``, or when two
    rounds in a row moved at most the share ``settled``.  The same posts always give
    the same groups.  A group is named by its smallest member.
    """
    links = answer_links(posts)
    both = stage_table(
        links.unionByName(links.select(F.col("UserId").alias("AskerId"), F.col("AskerId").alias("UserId"),
                                       "Answers"))
        .groupBy(F.col("AskerId").alias("OtherId"), "UserId").agg(F.sum("Answers").alias("Answers")),
        "answer-ties")
    groups = stage_table(both.select("UserId").distinct().withColumn("label", F.col("UserId")), "labels")
    users, quiet = groups.count(), 0
    for number in range(rounds):
        own = groups.select("UserId", "label", F.lit(1).cast("long").alias("Answers"))
        pull = (both.join(groups.withColumnRenamed("UserId", "OtherId"), "OtherId")
                .select("UserId", "label", "Answers").unionByName(own)
                .groupBy("UserId", "label").agg(F.sum("Answers").alias("n"))
                .groupBy("UserId").agg(F.min(F.struct((-F.col("n")).alias("n"), "label"))["label"].alias("best")))
        may_move = F.pmod(F.xxhash64("UserId", F.lit(number)), F.lit(2)) == 0
        moved = stage_table(groups.join(pull, "UserId").select(
            "UserId", F.when(may_move, F.col("best")).otherwise(F.col("label")).alias("label"),
            (may_move & (F.col("best") != F.col("label"))).alias("moved")), "labels")
        quiet = quiet + 1 if moved.where("moved").count() <= settled * users else 0
        groups = moved.drop("moved")
        if quiet == 2:
            break
    named = groups.groupBy("label").agg(F.min("UserId").alias("CommunityId"), F.count(F.lit(1)).alias("Members"))
    return groups.join(named, "label").select("UserId", "CommunityId", "Members")


# --- jobs ------------------------------------------------------------------

def expert_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expert_ranking(read_table(spark, tables_dir, "posts"))


def suggest_answerers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggest_answerers(**load_tables(spark, tables_dir, ("posts", "users")))


def answer_communities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_communities(read_table(spark, tables_dir, "posts"))
