"""Expected rows worked out by hand from small tables made up for the tests."""

from pyspark.sql import functions as F

from forumlens.plans import lifecycle
from forumlens.schemas import TABLES


def _table(spark, name, *rows):
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(x is None, x) for x in r])


def test_answer_scores_by_year_with_own_summary(spark):
    posts = _table(spark, "posts", *[
        dict(Id=i, PostTypeId=t, CreationDate=d, Score=s) for i, (t, d, s) in enumerate([
            (2, "2020-01-01", 1), (2, "2020-01-01", 1), (2, "2020-02-01", 5), (2, "2020-03-01", 9),
            (2, "2021-01-01", None), (2, "2021-02-30", 7), (1, "2020-01-01", 100)])])
    assert _rows(lifecycle.answer_score_distribution(posts)) == [
        ("2020", 4, 1, 1, 5), ("2021", 1, None, None, None)]
    best = lifecycle.answer_score_distribution(posts, lambda s: F.struct(F.max(s).alias("Best")))
    assert best.columns == ["Year", "Answers", "Best"]
    assert _rows(best) == [("2020", 4, 9), ("2021", 1, None)]


def test_edit_latency_is_the_exact_median(spark):
    def asked(i, created, edited, kind=1):
        return dict(Id=i, PostTypeId=kind, CreationDate=created, LastEditDate=edited)

    posts = _table(
        spark, "posts",
        asked(1, "2020-01-01T00:00:00.000", "2020-01-01T01:30:00.000"),
        asked(2, "2020-01-01", "2020-01-01T04:00:00"),
        asked(3, "2020-01-01", "2020-01-01T00:00:00"),
        asked(4, "2020-01-01", "2020-03-01"),
        asked(5, "2020-01-02", "2020-01-01"), asked(6, "2020-01-01", "2020-01-01T25:00:00"),
        asked(7, "2020-01-01", None), asked(8, "2020-01-01T24:00:00", "2020-03-01"),
        asked(9, "2021-01-01", "2021-01-01T00:20:00"), asked(10, "2021-01-01", "2021-01-01T00:40:00"),
        asked(11, "2021-01-01", "2021-01-01T00:40:00"), asked(12, "2022-01-01", "junk"),
        asked(13, "2020-01-01", "2020-01-09", kind=2))
    (a, b, c) = _rows(lifecycle.edit_latency_per_year(posts))
    assert a == ("2020", 4, 2, 2.75, 2)
    assert b == ("2021", 3, 0, 2400 / 3600, 0)
    assert c == ("2022", 0, 1, None, None)


def test_peaks_stand_on_the_rows_of_their_years_only(spark):
    votes = _table(spark, "votes", *[dict(Id=1, PostId=p, VoteTypeId=t, CreationDate=d) for p, t, d in [
        (1, 3, "2018-01-01"), (1, 3, "2018-01-02"), (1, 4, "2018-01-03"), (1, 3, "2019-01-01"),
        (1, 12, "2021-01-01"), (1, 3, "2021-01-01"), (1, 3, None), (1, 3, "N/A"), (1, 2, "2020-01-01"),
        (2, 3, "2022-01-01")]])
    assert _rows(lifecycle.negative_vote_peaks(votes)) == [
        (1, "2018", 3, 0), (1, "2019", 1, 2), (1, "2021", 2, 2), (1, None, 2, 0), (2, "2022", 1, 0)]


def test_content_of_deleted_accounts(spark):
    comment = dict(Id=1, UserId=8)
    got = lifecycle.deleted_account_content(
        users=_table(spark, "users", dict(Id=1)),
        posts=_table(spark, "posts", dict(Id=1, OwnerUserId=1, LastEditorUserId=9),
                     dict(Id=2, OwnerUserId=7), dict(Id=3, OwnerUserId=7, LastEditorUserId=7), dict(Id=4)),
        comments=_table(spark, "comments", comment, comment, dict(Id=2, UserId=1), dict(Id=3)),
        votes=_table(spark, "votes", dict(Id=1, UserId=7)),
        badges=_table(spark, "badges", dict(Id=1, UserId=6), dict(Id=2, UserId=6)))
    assert got.columns == ["UserId", "Posts", "Edits", "Comments", "Votes", "Badges"]
    assert _rows(got) == [(6, 0, 0, 0, 0, 2), (7, 2, 1, 0, 1, 0), (8, 0, 0, 1, 0, 0), (9, 0, 1, 0, 0, 0)]


def test_outcomes_by_account_age(spark):
    users = _table(spark, "users", dict(Id=1, CreationDate="2020-01-01T23:00:00"), dict(Id=2, CreationDate="?"))
    posts = _table(
        spark, "posts",
        dict(Id=1, PostTypeId=1, OwnerUserId=1, CreationDate="2020-01-02T01:00:00", Score=3, ClosedDate="2021-01-01"),
        dict(Id=2, PostTypeId=1, OwnerUserId=1, CreationDate="2020-01-02", Score=-1, ClosedDate="N/A"),
        dict(Id=3, PostTypeId=1, OwnerUserId=1, CreationDate="2019-12-31"),
        dict(Id=4, PostTypeId=1, OwnerUserId=2, CreationDate="2020-01-02", Score=9),
        dict(Id=5, PostTypeId=1, CreationDate="2020-01-02", Score=9),
        dict(Id=6, PostTypeId=2, ParentId=1), dict(Id=7, PostTypeId=2, ParentId=1))
    assert _rows(lifecycle.question_outcomes_by_account_age(posts, users)) == [
        (-1, 1, 0, 0, None), (1, 2, 1, 1, 2)]


def test_retention_counts_each_user_once_a_year(spark):
    users = _table(spark, "users", dict(Id=1, CreationDate="2019-05-01"), dict(Id=2, CreationDate="2019-06-01"),
                   dict(Id=3, CreationDate="2020-01-01"), dict(Id=4, CreationDate=None))
    got = lifecycle.user_retention_by_signup_year(
        users,
        _table(spark, "posts", dict(Id=1, OwnerUserId=1, CreationDate="2019-07-01"),
               dict(Id=2, OwnerUserId=3, CreationDate="2019-07-01"), dict(Id=3, OwnerUserId=4, CreationDate="2020-07-01")),
        _table(spark, "comments", dict(Id=1, UserId=1, CreationDate="2019-08-01"),
               dict(Id=2, UserId=2, CreationDate="2021-08-01"), dict(Id=3, UserId=2, CreationDate="bad")),
        _table(spark, "votes", dict(Id=1, UserId=1, CreationDate="2021-08-01"), dict(Id=2, CreationDate="2021-08-01")))
    assert _rows(got) == [("2019", "2019", 2, 1, 0.5), ("2019", "2021", 2, 2, 1.0)]
