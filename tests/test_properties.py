"""Property tests: random small inputs checked against plain-Python
computations of the same answer."""

import datetime as dt
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from forumlens.functions.dates import date_day, date_year
from forumlens.operators.compare import table_diff

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

ROW = st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.sampled_from([None, "", "a", "b"]))


@SETTINGS
@given(left=st.lists(ROW, max_size=12), right=st.lists(ROW, max_size=12))
def test_table_diff_equals_counter_difference(spark, left, right):
    schema = "k bigint, v string"
    got = {(r.k, r.v): (r.Side, r.Copies)
           for r in table_diff(spark.createDataFrame(left, schema),
                               spark.createDataFrame(right, schema)).collect()}
    lc, rc = Counter(left), Counter(right)
    expected = {}
    for key in set(lc) | set(rc):
        d = lc[key] - rc[key]
        if d:
            expected[key] = ("left" if d > 0 else "right", abs(d))
    assert got == expected


_SHAPE = re.compile(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?", re.ASCII)


def _python_day(text):
    if text is None or not _SHAPE.fullmatch(text):
        return None
    try:
        dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None
    return text[:10]


DATE_TEXT = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, rest: f"{y:04d}-{m:02d}-{d:02d}{rest}",
              st.integers(1, 2999), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", "T10:11:12", "T10:11:12.5", "T10:11:12.", "T1:2:3", " ", "Z"])),
    st.text(alphabet="0123456789-T:./ ", max_size=24),
)


@SETTINGS
@given(texts=st.lists(DATE_TEXT, min_size=1, max_size=20))
def test_date_validation_equals_python_calendar(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [(r.y, r.day) for r in df.select(date_year("d").alias("y"), date_day("d").alias("day")).collect()]
    expected = [(None, None) if _python_day(t) is None else (t[:4], t[:10]) for t in texts]
    assert got == expected


@pytest.fixture(scope="module")
def odd_rows(spark, data_root):
    from forumlens.sources.tables import read_table
    posts = read_table(spark, f"{data_root}/odd", "posts")
    votes = read_table(spark, f"{data_root}/odd", "votes")
    return (posts, votes,
            {r.Id: (r.Title, r.CreationDate) for r in posts.select("Id", "Title", "CreationDate").collect()},
            [(r.PostId, r.VoteTypeId, r.CreationDate)
             for r in votes.select("PostId", "VoteTypeId", "CreationDate").collect()])


@SETTINGS
@given(types=st.sets(st.sampled_from([2, 3, 4, 5, 12]), min_size=1),
       start=st.integers(2011, 2024), span=st.integers(1, 4), after=st.integers(0, 3),
       k=st.integers(1, 30))
def test_custom_period_ranking_equals_brute_force(odd_rows, types, start, span, after, k):
    from forumlens.plans.votes import negative_votes_custom_period

    posts, votes, post_info, vote_rows = odd_rows
    during = list(range(start, start + span))
    after_years = list(range(start + span, start + span + after))
    got = [tuple(r) for r in negative_votes_custom_period(
        posts, votes, vote_types=sorted(types), during_years=during,
        after_years=after_years, k=k).collect()]

    counts = {}
    for post, vtype, date in vote_rows:
        if vtype not in types:
            continue
        day = _python_day(date)
        year = int(day[:4]) if day else None
        period = "d" if year in during else "a" if year in after_years else "b"
        c = counts.setdefault(post, {"b": 0, "d": 0, "a": 0})
        c[period] += 1
    rows = []
    for post, c in counts.items():
        if post in post_info and post_info[post][0] not in (None, "") and c["d"] > 0:
            title, created = post_info[post]
            rows.append((title, _python_day(created), post, c["b"], c["d"], c["a"],
                         c["b"] + c["d"] + c["a"]))
    rows.sort(key=lambda r: (-r[4], -r[6], r[2]))
    assert got == rows[:k]
