"""Cleaning small tables made up for the tests."""

import random

from forumlens.plans import cleaning
from forumlens.schemas import TABLES
from forumlens.sources.tables import load_tables


def _tables(spark, **rows):
    return {name: spark.createDataFrame(
        [tuple(row.get(c) for c in schema.names) for row in rows.get(name, [])], schema)
        for name, schema in TABLES.items()}


def _found(problems):
    return sorted(map(tuple, problems.collect()))


def test_every_problem_is_mended_and_reported(spark, tmp_path):
    out = str(tmp_path / "clean")
    copy = dict(Id=3, PostId=1, CreationDate="2020-01-01T24:00:00", Text="twice")
    problems = cleaning.clean_dump(_tables(
        spark,
        posts=[dict(Id=1, CreationDate="2020-01-01"), dict(Id=2, ParentId=9, Body="answer"),
               dict(Id=3, ParentId=1), dict(Id=4, ParentId=2, CreationDate="")],
        users=[dict(Id=1, CreationDate="2020-02-30")],
        comments=[copy, copy, dict(Id=4, PostId=4, CreationDate="soon", Text="lost"), dict(Id=5)],
        votes=[dict(Id=1, PostId=7), dict(Id=2, PostId=3, UserId=99)],
        badges=[dict(Id=1, Date="2020-01-01T00:00:00.5"), dict(Id=2, Date="2020-01-01 00:00:00")],
    ), out)
    assert _found(problems) == [
        ("badges", 2, "date"), ("comments", 3, "copies"), ("comments", 3, "date"),
        ("comments", 4, "date"), ("comments", 4, "post"), ("posts", 2, "post"), ("posts", 4, "date"),
        ("posts", 4, "post"), ("users", 1, "date"), ("votes", 1, "post")]
    clean = load_tables(spark, out)
    assert sorted(r["Id"] for r in clean["posts"].collect()) == [1, 3]
    assert sorted(map(tuple, clean["comments"].select("Id", "CreationDate", "Text").collect())) == [
        (3, None, "twice"), (5, None, None)]
    assert [(r["Id"], r["UserId"]) for r in clean["votes"].collect()] == [(2, 99)]
    assert sorted((r["Id"], r["Date"]) for r in clean["badges"].collect()) == [
        (1, "2020-01-01T00:00:00.5"), (2, None)]
    left_out = load_tables(spark, f"{out}/left_out", ("posts", "comments"))
    assert [(r["CreationDate"], r["Text"]) for r in left_out["comments"].collect()] == [("soon", "lost")]
    assert {r["Id"]: r["Body"] for r in left_out["posts"].collect()} == {2: "answer", 4: None}
    assert _found(cleaning.clean_dump(clean, str(tmp_path / "again"))) == []


def test_posts_under_a_missing_one_are_lost_at_any_depth(spark):
    rng = random.Random(7)
    parents = {i: i + 1 for i in range(40)}                     # a chain that ends at no post
    parents |= {i: i + 1 for i in range(100, 140)} | {140: 120}  # one that ends in a circle
    parents |= {200: 200, 201: None}
    parents |= {i: rng.choice([None, 999, *range(300, 340)]) for i in range(300, 340)}

    def lost(post):
        seen = set()
        while post is not None and post not in seen:
            if post not in parents:
                return True
            seen.add(post)
            post = parents[post]
        return False

    posts = spark.createDataFrame(list(parents.items()), "Id long, ParentId long")
    missing = spark.createDataFrame([(40,), (999,)], "Id long")
    got = sorted(r["Id"] for r in cleaning.lost_posts(posts, missing).collect())
    assert got == sorted(filter(lost, parents))


def test_empty_tables_have_no_problems(spark, tmp_path):
    assert _found(cleaning.clean_dump(_tables(spark), str(tmp_path / "clean"))) == []
