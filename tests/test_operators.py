"""Relational operators and table comparison."""

import pytest
from pyspark.sql import functions as F

from forumlens.operators.compare import SchemaMismatch, table_diff, table_diff_coerced
from forumlens.operators.relational import (
    conditional_pivot,
    join_null_safe,
    relocate_after,
    select_by_position,
    top_k,
    top_rows_per_group,
)

SCHEMA = "a bigint, b string, c double"


def _diff_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


def test_table_diff_counts_copies_and_matches_nulls(spark):
    left = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, None, 1.0), (3, "z", 2.0)], SCHEMA)
    right = spark.createDataFrame([(1, "x", None), (2, None, 1.0), (2, None, 1.0), (4, "w", 0.0)], SCHEMA)
    got = _diff_rows(table_diff(left, right))
    assert got == _diff_rows(spark.createDataFrame(
        [(1, "x", None, "left", 1), (2, None, 1.0, "right", 1), (3, "z", 2.0, "left", 1),
         (4, "w", 0.0, "right", 1)], SCHEMA + ", Side string, Copies bigint"))


def test_table_diff_swapping_sides_swaps_side(spark):
    left = spark.createDataFrame([(1, "x", 1.0), (1, "x", 1.0), (2, "y", None)], SCHEMA)
    right = spark.createDataFrame([(1, "x", 1.0), (5, None, None)], SCHEMA)
    ab = {(r.a, r.b, r.c): (r.Side, r.Copies) for r in table_diff(left, right).collect()}
    ba = {(r.a, r.b, r.c): (r.Side, r.Copies) for r in table_diff(right, left).collect()}
    flip = {"left": "right", "right": "left"}
    assert ab.keys() == ba.keys()
    assert all(ba[k] == (flip[s], n) for k, (s, n) in ab.items())


def test_table_diff_ignores_column_order_and_is_empty_for_equal_bags(spark):
    left = spark.createDataFrame([(1, "x", 1.0), (1, "x", 1.0)], SCHEMA)
    right = left.select("c", "a", "b")
    assert table_diff(left, right).count() == 0


def test_table_diff_rejects_mismatched_schemas(spark):
    left = spark.createDataFrame([(1, "x", 1.0)], SCHEMA)
    with pytest.raises(SchemaMismatch):
        table_diff(left, left.withColumn("a", F.col("a").cast("double")))
    with pytest.raises(SchemaMismatch):
        table_diff(left, left.withColumnRenamed("b", "bb"))


def test_table_diff_coerced_widens_integers_only(spark):
    left = spark.createDataFrame([(1, "x", 1.0), (2, "y", 2.0)], SCHEMA)
    right = left.withColumn("a", F.col("a").cast("double")).where("a = 1")
    got = table_diff_coerced(left, right)
    assert dict(got.dtypes)["a"] == "double"
    assert [tuple(r) for r in got.collect()] == [(2.0, "y", 2.0, "left", 1)]
    with pytest.raises(SchemaMismatch):
        table_diff_coerced(left, left.withColumn("b", F.lit(1)))


def test_select_by_position_and_relocate(spark):
    df = spark.createDataFrame([(1, "x", 1.0)], SCHEMA)
    assert select_by_position(df, [3, 1]).columns == ["c", "a"]
    with pytest.raises(IndexError):
        select_by_position(df, [4])
    assert relocate_after(df, "a", "c").columns == ["b", "c", "a"]


def test_conditional_pivot_gives_zero_for_absent_categories(spark):
    df = spark.createDataFrame([(1, "p"), (1, "p"), (1, "q"), (2, "q")], "k bigint, cat string")
    got = sorted(tuple(r) for r in conditional_pivot(df, ["k"], "cat", [("p", "P"), ("q", "Q"), ("r", "R")]).collect())
    assert got == [(1, 2, 1, 0), (2, 0, 1, 0)]


def test_join_null_safe_matches_null_to_null(spark):
    left = spark.createDataFrame([(1, None), (2, 5)], "p bigint, u bigint")
    right = spark.createDataFrame([(1, None), (2, None), (2, 5)], "q bigint, v bigint")
    got = sorted(tuple(r) for r in join_null_safe(left, right, [("p", "q"), ("u", "v")]).collect())
    assert got == [(1, None, 1, None), (2, 5, 2, 5)]


def test_top_k_and_top_rows_per_group_are_deterministic(spark):
    df = spark.createDataFrame([(g, i, i % 3) for g in range(3) for i in range(10)], "g int, i int, v int")
    firsts = [tuple(r) for r in top_k(df, 4, [F.desc("v"), F.asc("i"), F.asc("g")]).collect()]
    assert firsts == [(0, 2, 2), (1, 2, 2), (2, 2, 2), (0, 5, 2)]
    per = top_rows_per_group(df, ["g"], [F.desc("v"), F.asc("i")], n=2, rank_col="r")
    assert sorted(tuple(r) for r in per.collect()) == sorted(
        (g, i, 2, r) for g in range(3) for r, i in ((1, 2), (2, 5)))


def test_join_with_suffixes_keeps_both_clashing_columns(spark):
    from forumlens.operators.relational import join_with_suffixes
    posts = spark.createDataFrame([(10, 1, "2020"), (11, 2, "2021")], "Id bigint, Owner bigint, Date string")
    users = spark.createDataFrame([(1, "2010", "Ann")], "Id bigint, Date string, Name string")
    out = join_with_suffixes(posts, users, [("Owner", "Id")], (".post", ".user"))
    # The right-hand key is dropped, so the left's Id does not clash.
    assert out.columns == ["Id", "Owner", "Date.post", "Date.user", "Name"]
    assert [tuple(r) for r in out.collect()] == [(10, 1, "2020", "2010", "Ann")]


def test_group_aggregate_with_builtin_and_pandas_reducers(spark):
    import pandas as pd

    from forumlens.operators.relational import group_aggregate

    @F.pandas_udf("long")
    def total(values: pd.Series) -> int:
        return int(values.sum())

    df = spark.createDataFrame([(1, 3), (1, 4), (2, 5), (2, None)], "k bigint, v bigint")
    builtin = sorted(tuple(r) for r in group_aggregate(df, ["k"], "v", F.sum, "s").collect())
    pandas = sorted(tuple(r) for r in group_aggregate(df, ["k"], "v", total, "s").collect())
    assert builtin == pandas == [(1, 7), (2, 5)]


def test_full_outer_merge_of_splits_equals_the_pivot(spark):
    from forumlens.operators.relational import full_outer_merge

    rows = [(1, "before"), (1, "during"), (1, "during"), (2, "after"), (3, "during")]
    df = spark.createDataFrame(rows, "PostId bigint, period string")
    splits = [df.where(F.col("period") == p).groupBy("PostId").agg(F.count(F.lit(1)).alias(name))
              for p, name in (("before", "B"), ("during", "D"), ("after", "A"))]
    merged = full_outer_merge(splits, "PostId", fill=0).select("PostId", "B", "D", "A")
    pivot = conditional_pivot(df, ["PostId"], "period", [("before", "B"), ("during", "D"), ("after", "A")])
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, pivot.collect())) == \
        [(1, 1, 2, 0), (2, 0, 0, 1), (3, 0, 1, 0)]


def test_table_diff_coerced_refuses_two_integer_types(spark):
    left = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(SchemaMismatch):
        table_diff_coerced(left, spark.createDataFrame([(1,)], "a long"))
