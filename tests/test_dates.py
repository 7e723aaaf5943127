"""Date text validation."""

import pytest

from forumlens.functions.dates import date_day, date_year, text_prefix
from forumlens.functions.periods import vote_period

CASES = [
    ("2019-02-28", "2019", "2019-02-28"),
    ("2020-02-29T10:00:00", "2020", "2020-02-29"),
    ("2019-12-31T23:59:59.997", "2019", "2019-12-31"),
    ("2019-02-30T08:00:00.000", None, None),   # no such day
    ("0000-00-00T00:00:00.000", None, None),
    ("2021-02-29", None, None),                 # not a leap year
    ("31/12/2019 10:00", None, None),
    ("2019-1-01", None, None),
    ("2019-01-01T10:00", None, None),           # seconds are required
    ("2019-01-01T10:00:00.", None, None),       # a fraction needs digits
    ("2019-01-01\n", None, None),               # trailing line break
    (" 2019-01-01", None, None),
    ("", None, None),
    ("N/A", None, None),
    (None, None, None),
]


def test_year_and_day(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "d string")
    got = df.select("d", date_year("d").alias("y"), date_day("d").alias("day")).collect()
    assert [tuple(r) for r in got] == [tuple(c) for c in CASES]


@pytest.mark.parametrize("text,period", [
    ("2018-12-31T23:59:59.999", "before"), ("2019-01-01", "during"), ("2021-12-31", "during"),
    ("2022-06-01", "after"), ("2023-01-01", "before"), (None, "before"),
    ("2019-02-30", "before"), ("junk", "before"),
])
def test_vote_period(spark, text, period):
    row = spark.createDataFrame([(text,)], "d string").select(vote_period("d").alias("p")).first()
    assert row.p == period


def test_text_prefix_counts_characters(spark):
    df = spark.createDataFrame([("2019-01",), ("ab",), ("",), (None,), ("ÅÉÎØ-x",)], "d string")
    got = [r.p for r in df.select(text_prefix("d", 1, 4).alias("p")).collect()]
    assert got == ["2019", "ab", "", None, "ÅÉÎØ"]
