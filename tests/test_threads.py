"""Threads and tag pairs worked out by hand from rows made up for the tests."""

from forumlens.plans import threads
from forumlens.schemas import TABLES


def _table(spark, name, *rows):
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_a_thread_holds_its_answers_and_all_comments(spark):
    posts = _table(spark, "posts", dict(Id=1, PostTypeId=1, Title="Q", Body="q", OwnerUserId=5, Score=2),
                   dict(Id=2, PostTypeId=2, ParentId=1, Title="", Body=None), dict(Id=3, PostTypeId=2, ParentId=99),
                   dict(Id=4, PostTypeId=4), dict(Id=5, PostTypeId=1, Body=""))
    twice = dict(Id=1, PostId=1, Text="c", UserId=6)
    comments = _table(spark, "comments", twice, twice, dict(Id=2, PostId=2, Text=""),
                      dict(Id=3, PostId=3), dict(Id=4, PostId=4), dict(Id=5))
    got = threads.question_threads(posts, comments).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted([
        (1, None, None, "Q", "q", 5, 2, None), (1, 2, None, None, None, None, None, None),
        (5, None, None, None, "", None, None, None), (1, None, 1, None, "c", 6, None, None),
        (1, 2, 2, None, "", None, None, None)], key=str)


def test_tags_that_share_questions(spark):
    tags = ["<b><a>", "<a><b><a>", "<a>", "<B><a>", "", None, "<><c>"]
    posts = _table(spark, "posts", *[dict(Id=i, PostTypeId=1, Tags=t) for i, t in enumerate(tags)],
                   dict(Id=50, PostTypeId=2, Tags="<a><c>"))
    assert sorted(tuple(r) for r in threads.related_tags(posts).collect()) == [
        ("B", "a", 1, 1, 4, 0.25), ("a", "b", 2, 4, 2, 0.5)]
