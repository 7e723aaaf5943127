"""Invariants that hold between the answers, on the table copy with nulls,
repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from forumlens.plans import badges, comments, posts, quality, votes
from forumlens.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, data_root):
    return load_tables(spark, f"{data_root}/odd")


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_posts_per_year_sums_to_row_count(t):
    n = t["posts"].count()
    assert _total(posts.posts_per_year(t["posts"]), "TotalNumber") == n
    assert _total(posts.posts_per_year_prefix(t["posts"]), "TotalNumber") == n
    by_type = posts.posts_per_year_and_type(t["posts"]).groupBy("Year").agg(F.sum("TotalNumber").alias("n"))
    assert sorted(map(tuple, by_type.collect()), key=str) == sorted(
        map(tuple, posts.posts_per_year(t["posts"]).collect()), key=str)


def test_vote_counts_sum_up(t):
    counted = t["votes"].where(F.col("VoteTypeId").isin(3, 4, 12)).count()
    wide = votes.votes_by_period_wide(t["votes"])
    assert _total(wide, "Votes") == counted
    assert wide.where("BeforeCOVIDVotes + DuringCOVIDVotes + AfterCOVIDVotes != Votes").count() == 0
    assert _total(votes.negative_votes_per_post_period(t["votes"]), "Total") == counted
    assert _total(votes.vote_type_counts_per_year(t["votes"]), "Votes") == t["votes"].count()
    assert votes.label_vote_periods(t["votes"]).count() == t["votes"].count()


def test_badge_shares_sum_to_one_per_year(t):
    sums = badges.badge_share_per_year(t["badges"]).groupBy("Year").agg(F.sum("Share").alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in sums.collect())
    assert _total(badges.badge_counts_relocated(t["badges"]), "Count") == t["badges"].count()
    per_user = badges.badges_per_user(t["badges"])
    assert per_user.where("Gold + Silver + Bronze > Total").count() == 0


def test_rankings_are_prefixes_of_their_full_tables(t):
    full = posts.question_views_per_user(t["users"], t["posts"])
    first = full.orderBy(F.desc_nulls_last("TotalViews"), "Id").limit(10).select("Id", "DisplayName", "TotalViews")
    assert first.collect() == posts.top_users_by_views(t["users"], t["posts"]).collect()

    rows = comments.comment_score_per_question_rows(t["comments"], t["posts"], t["users"])
    head = rows.orderBy(F.desc_nulls_last("CommentsTotalScore"), "PostId").limit(10).drop("PostId")
    assert head.collect() == comments.top_questions_by_comment_score(
        t["comments"], t["posts"], t["users"]).collect()

    every = votes.negative_votes_all_posts(t["posts"], t["votes"])
    top = every.orderBy(F.desc("DuringCOVIDVotes"), F.desc("Votes"), "PostId").limit(20)
    assert top.collect() == votes.negative_votes_by_period(t["posts"], t["votes"]).collect()


def test_deduplication_laws(t):
    distinct_ids = t["votes"].select("Id").distinct().count()
    once = votes.distinct_votes(t["votes"])
    assert once.count() == distinct_ids
    assert votes.distinct_votes(once).count() == distinct_ids
    assert comments.dedupe_comments_by_id(t["comments"]).count() == \
        t["comments"].select("Id").distinct().count()


def test_quality_report_bounds(t):
    profile = quality.missing_value_profile(t)
    assert profile.count() == 22 + 13 + 8 + 6 + 6
    assert profile.where("Nulls + Empties + NaTexts > Rows").count() == 0
    refs = quality.orphan_references(t)
    assert refs.count() == 9
    assert refs.where("Orphans < 0 OR Orphans > Checked").count() == 0


def test_answers_do_not_depend_on_partitioning(t):
    shuffled = {k: v.repartition(7) for k, v in t.items()}
    assert votes.negative_votes_by_period(shuffled["posts"], shuffled["votes"]).collect() == \
        votes.negative_votes_by_period(t["posts"], t["votes"]).collect()
    assert sorted(badges.top_badge_per_year(shuffled["badges"]).collect()) == \
        sorted(badges.top_badge_per_year(t["badges"]).collect())


def test_repeated_rows_report_tells_copies_from_different_rows(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (2, None, "a"), (2, "a", None), (3, "x", "y"),
         (4, "b", "c"), (4, "b", "c"), (4, "b", "d")], "Id bigint, p string, q string")
    expected = [("t", 1, 2, True), ("t", 2, 2, False), ("t", 4, 3, False)]
    assert sorted(tuple(r) for r in quality.repeated_ids(df, "t").collect()) == expected
    assert sorted(tuple(r) for r in quality.repeated_ids(df, "t", exact=True).collect()) == expected


def test_repeated_rows_fingerprints_agree_with_whole_rows(t):
    by_hash = sorted(map(tuple, quality.repeated_rows_report(t).collect()))
    by_rows = sorted(map(tuple, quality.repeated_rows_report(t, exact=True).collect()))
    assert by_hash == by_rows and len(by_hash) > 0
