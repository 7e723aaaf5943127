"""The five report answers on hand-built edge cases, rows in order."""

import pytest

from forumlens.plans.badges import top_badge_per_year
from forumlens.plans.comments import top_questions_by_comment_score
from forumlens.plans.posts import posts_per_year, top_users_by_views
from forumlens.plans.votes import negative_votes_by_period
from tests.fixtures import edge_tables


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def test_posts_per_year_keeps_the_unreadable_date_as_null(t):
    got = sorted(posts_per_year(t["posts"]).collect(), key=lambda r: (r.Year is None, r.Year))
    assert [tuple(r) for r in got] == [
        ("2018", 1), ("2019", 2), ("2020", 2), ("2021", 2), ("2022", 1), (None, 1)]


def test_top_users_by_views_never_merges_equal_names(t):
    got = [tuple(r) for r in top_users_by_views(t["users"], t["posts"]).collect()]
    assert got == [(1, "Ann", 100), (2, "Bo", 100), (3, "Cy", 40), (4, "Ann", 30),
                   (6, "Ed", None)]


def test_top_users_by_views_returns_fewer_rows_without_padding(t):
    assert top_users_by_views(t["users"], t["posts"], k=3).count() == 3
    assert top_users_by_views(t["users"], t["posts"], k=50).count() == 5


def test_top_badge_per_year_breaks_ties_by_name(t):
    got = sorted(tuple(r) for r in top_badge_per_year(t["badges"]).collect())
    assert got == [("2019", "Teacher", 2 / 3), ("2020", "Editor", 0.5), ("2021", "Critic", 0.5)]


def test_top_questions_by_comment_score_keeps_nulls(t):
    got = [tuple(r) for r in
           top_questions_by_comment_score(t["comments"], t["posts"], t["users"]).collect()]
    assert got == [
        ("Visa, transit", 2, 100, 7, "Ann", 100, "Oslo"),
        ('Say "hi"', 1, 100, 7, "Bo", 50, ""),
        ("Rail pass", 1, None, 2, "Ann", 100, "Oslo"),
        ("Ferry", 1, 40, 1, "Cy", 10, None),
    ]


def test_negative_votes_by_period_collapses_periods_per_post(t):
    got = [tuple(r) for r in negative_votes_by_period(t["posts"], t["votes"]).collect()]
    assert got == [
        ("Visa, transit", "2018-03-01", 10, 1, 2, 1, 4),
        ("Rail pass", "2019-01-01", 11, 0, 2, 0, 2),
        ('Say "hi"', "2019-12-31", 12, 2, 1, 0, 3),
    ]
