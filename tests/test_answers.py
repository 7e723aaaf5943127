"""The first-answer delay against a brute-force computation on rows the test
builds (with an invalid date, an answer to a missing question and a
question with several answers)."""

import math

from forumlens.plans.answers import clock_seconds, first_answer_delay_per_year
from forumlens.schemas import POSTS


def _posts(spark, rows):
    names = POSTS.names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], POSTS)


def test_clock_seconds_reads_time_without_zone(spark):
    df = spark.createDataFrame([("1970-01-02T01:00:30.500",), ("1970-01-02",),
                                ("2019-02-30T00:00:00.000",), (None,)], "d string")
    got = [r.s for r in df.select(clock_seconds("d").alias("s")).collect()]
    assert got == [86400 + 3600 + 30.5, 86400.0, None, None]


def test_first_answer_delay_matches_brute_force(spark):
    rows = [
        dict(Id=1, PostTypeId=1, CreationDate="2020-01-01T00:00:00.000"),
        dict(Id=2, PostTypeId=2, ParentId=1, CreationDate="2020-01-01T06:00:00.000"),
        dict(Id=3, PostTypeId=2, ParentId=1, CreationDate="2020-01-01T03:00:00.000"),
        dict(Id=4, PostTypeId=1, CreationDate="2020-12-31T23:00:00.000"),
        dict(Id=5, PostTypeId=2, ParentId=4, CreationDate="2021-01-01T01:00:00.000"),
        dict(Id=6, PostTypeId=1, CreationDate="2020-05-05T00:00:00.000"),
        dict(Id=7, PostTypeId=2, ParentId=6, CreationDate="junk"),
        dict(Id=8, PostTypeId=2, ParentId=99, CreationDate="2020-05-05T00:00:00.000"),
        dict(Id=9, PostTypeId=1, CreationDate="2021-03-01T00:00:00.000"),
        dict(Id=10, PostTypeId=2, ParentId=9, CreationDate="2021-03-02T00:00:00.000"),
        dict(Id=11, PostTypeId=1, CreationDate="unknown"),
        dict(Id=12, PostTypeId=2, ParentId=11, CreationDate="2021-03-02T00:00:00.000"),
    ]
    got = {r.Year: (r.AnsweredQuestions, r.MeanHours, r.MedianHours)
           for r in first_answer_delay_per_year(_posts(spark, rows)).collect()}
    # 2020: question 1 (first answer after 3 h) and question 4 (2 h); 2021: question 9 (24 h).
    assert set(got) == {"2020", "2021"}
    n, mean, median = got["2020"]
    assert n == 2 and math.isclose(mean, 2.5) and median == 2.0
    assert got["2021"] == (1, 24.0, 24.0)


def test_answers_older_than_their_question_are_ignored(spark):
    rows = [(1, 1, None, "2020-05-01T12:00:00.000"), (2, 2, 1, "2019-01-01T00:00:00.000"),
            (3, 2, 1, "2020-05-01T15:00:00.000")]
    posts = spark.createDataFrame(
        rows, "Id long, PostTypeId long, ParentId long, CreationDate string")
    row = first_answer_delay_per_year(posts).first()
    assert (row["AnsweredQuestions"], row["MeanHours"]) == (1, 3.0)
