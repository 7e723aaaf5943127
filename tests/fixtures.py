"""Small hand-built tables with the awkward cases: equal display names, null
view counts, ties, a malformed date, votes on both sides of the window and a
post with no title.  The rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.schemas import BADGES, COMMENTS, POSTS, USERS, VOTES


def _frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = schema.names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def edge_tables(spark: SparkSession) -> dict[str, DataFrame]:
    users = [
        dict(Id=1, DisplayName="Ann", Reputation=100, Location="Oslo"),
        dict(Id=2, DisplayName="Bo", Reputation=50, Location=""),
        dict(Id=3, DisplayName="Cy", Reputation=10, Location=None),
        dict(Id=4, DisplayName="Ann", Reputation=5, Location="Lima"),
        dict(Id=5, DisplayName="Di", Reputation=1, Location="Rome"),
        dict(Id=6, DisplayName="Ed", Reputation=7, Location="Bern"),
    ]
    posts = [
        dict(Id=10, PostTypeId=1, CreationDate="2018-03-01T10:00:00.000", ViewCount=100,
             OwnerUserId=1, Title="Visa, transit", CommentCount=2),
        dict(Id=11, PostTypeId=1, CreationDate="2019-01-01T00:00:00.000", ViewCount=None,
             OwnerUserId=1, Title="Rail pass", CommentCount=1),
        dict(Id=12, PostTypeId=1, CreationDate="2019-12-31T23:59:59.997", ViewCount=100,
             OwnerUserId=2, Title='Say "hi"', CommentCount=1),
        dict(Id=13, PostTypeId=2, CreationDate="2020-06-15T08:00:00.000", ViewCount=None,
             OwnerUserId=2, Title="", CommentCount=1),
        dict(Id=14, PostTypeId=1, CreationDate="2020-07-01T12:00:00.000", ViewCount=500,
             OwnerUserId=None, Title="Orphan", CommentCount=1),
        dict(Id=15, PostTypeId=1, CreationDate="2021-02-02T09:30:00.000", ViewCount=40,
             OwnerUserId=3, Title="Ferry", CommentCount=1),
        dict(Id=16, PostTypeId=1, CreationDate="2021-05-05T05:05:05.000", ViewCount=30,
             OwnerUserId=4, Title=None, CommentCount=0),
        dict(Id=17, PostTypeId=1, CreationDate="2022-08-08T08:08:08.000", ViewCount=None,
             OwnerUserId=6, Title="Bus", CommentCount=0),
        dict(Id=18, PostTypeId=2, CreationDate="unknown", ViewCount=None,
             OwnerUserId=5, Title="", CommentCount=0),
    ]
    comments = [dict(Id=i, PostId=p, Score=s) for i, (p, s) in enumerate(
        [(10, 3), (10, 4), (11, 2), (11, None), (12, 7), (13, 9), (14, 8), (15, 1), (99, 5)])]
    badges = [dict(Id=i, UserId=1, Name=n, Date=d, Class=3, TagBased=False) for i, (n, d) in enumerate([
        ("Teacher", "2019-06-01"), ("Teacher", "2019-06-01"), ("Student", "2019-06-01"),
        ("Student", "2020-06-01"), ("Editor", "2020-06-01"), ("Critic", "2021-06-01"),
        ("Critic", "2021-06-01"), ("Editor", "2021-06-01"), ("Teacher", "2021-06-01"),
        ("Scholar", None)])]
    votes = [dict(Id=i, PostId=p, VoteTypeId=t, CreationDate=d) for i, (p, t, d) in enumerate([
        (10, 3, "2018-12-31"), (10, 3, "2019-01-01"), (10, 4, "2021-12-31"), (10, 12, "2022-01-01"),
        (10, 2, "2020-05-05"), (11, 3, "2020-01-01"), (11, 3, "2020-01-01"), (12, 3, "2020-03-03"),
        (12, 3, "2023-01-01"), (12, 3, None), (13, 3, "2020-07-07"), (15, 3, "2022-02-02"),
        (16, 3, "2021-06-06"), (99, 3, "2020-01-01")])]
    return {
        "users": _frame(spark, USERS, users),
        "posts": _frame(spark, POSTS, posts),
        "comments": _frame(spark, COMMENTS, comments),
        "badges": _frame(spark, BADGES, badges),
        "votes": _frame(spark, VOTES, votes),
    }
