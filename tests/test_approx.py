"""The top-k answers against brute force."""

from pyspark.sql import functions as F

from forumlens.plans import approx
from forumlens.plans.badges import top_badge_per_year
from forumlens.sources.tables import read_table


def test_top_negative_voted_posts_are_exact(spark, data_root):
    votes = read_table(spark, f"{data_root}/odd", "votes")
    got = approx.approx_top_negative_voted_posts(votes).collect()
    brute = (votes.where(F.col("VoteTypeId").isin(3, 4, 12) & F.col("PostId").isNotNull())
             .groupBy("PostId").count().orderBy(F.desc("count"), "PostId").limit(20).collect())
    assert [(r.PostId, r.EstimatedVotes) for r in got] == [(r.PostId, float(r["count"])) for r in brute]


def test_top_negative_voted_posts_break_ties_and_skip_nulls(spark):
    votes = spark.createDataFrame(
        [(9, 3), (9, 4), (7, 12), (7, 3), (8, 3), (8, 2), (8, 2), (None, 3), (None, 3), (None, 3)],
        "PostId long, VoteTypeId long")
    got = approx.approx_top_negative_voted_posts(votes, k=2).collect()
    assert [tuple(r) for r in got] == [(7, 2.0), (9, 2.0)]


def test_top_badge_per_year_equals_the_report_answer(spark, data_root):
    badges = read_table(spark, f"{data_root}/odd", "badges")
    assert sorted(approx.approx_top_badge_per_year(badges).collect()) == \
        sorted(top_badge_per_year(badges).collect())
