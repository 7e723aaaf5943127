"""Relational operators the queries are built from.

Each one is a thin composition of built-in DataFrame operations that keeps
Catalyst in charge: top-k stays an ``orderBy`` directly under a ``limit`` so
the planner uses a per-partition bounded sort (``TakeOrderedAndProject``),
ranking per group is a ``row_number`` filter the planner turns into a
``WindowGroupLimit`` before the shuffle, and pivots are single conditional
aggregates with partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_by_position(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Keep the columns at the given 1-based positions, in the given order."""
    names = df.columns
    for p in positions:
        if not 1 <= p <= len(names):
            raise IndexError(f"column position {p} outside 1..{len(names)}")
    return df.select(*[F.col(f"`{names[p - 1]}`") for p in positions])


def relocate_after(df: DataFrame, column: str, after: str) -> DataFrame:
    """Move ``column`` so that it directly follows ``after``."""
    rest = [c for c in df.columns if c != column]
    at = rest.index(after) + 1
    order = rest[:at] + [column] + rest[at:]
    return df.select(*[F.col(f"`{c}`") for c in order])


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in a total order.

    Callers pass an order that ends in a unique key, so ties never make the
    result depend on partitioning.
    """
    return df.orderBy(*order).limit(k)


def top_rows_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                       n: int = 1, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of every group under ``order``.

    ``row_number() <= n`` lets the planner insert a per-partition group limit
    before the shuffle, so at most ``n`` rows per group and input partition
    cross the network even when one group is very large.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    rank = rank_col or "__rank"
    out = df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
    return out if rank_col else out.drop(rank)


def share_of_group(counts: DataFrame, group: Sequence[str], count_col: str,
                   total_col: str = "CountTotal", share_col: str = "Share") -> DataFrame:
    """Add each row's group total and its share of it.

    The totals are an aggregate joined back on the group key, so no single
    window partition has to hold a whole group.
    """
    totals = counts.groupBy(*group).agg(F.sum(count_col).alias(total_col))
    return (counts.join(totals, list(group), "inner")
            .withColumn(share_col, F.col(count_col) / F.col(total_col)))


def conditional_pivot(df: DataFrame, key: Sequence[str], category: Column | str,
                      values: Iterable[tuple[object, str]],
                      measure: Column | None = None) -> DataFrame:
    """One column per category value, counting rows (or summing ``measure``).

    ``values`` pairs each category value with its output column name.  Absent
    categories give 0, never null.  This is one aggregate over the input, so
    a post with rows in several categories still yields a single row.
    """
    cat = F.col(category) if isinstance(category, str) else category
    aggs = []
    for value, name in values:
        if measure is None:
            aggs.append(F.count_if(cat == F.lit(value)).alias(name))
        else:
            aggs.append(F.coalesce(F.sum(F.when(cat == F.lit(value), measure)),
                                   F.lit(0)).alias(name))
    return df.groupBy(*key).agg(*aggs)


def join_null_safe(left: DataFrame, right: DataFrame,
                   pairs: Sequence[tuple[str, str]], how: str = "inner") -> DataFrame:
    """Equi-join where a null key matches a null key.

    Spark plans ``<=>`` as an ordinary hash key, so the join still shuffles
    on all key columns; callers should include a non-null column among the
    keys so that null keys do not all land in one partition.
    """
    cond = None
    for lk, rk in pairs:
        c = left[lk].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def join_with_suffixes(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]],
                       suffixes: tuple[str, str] = ("_left", "_right"),
                       how: str = "inner") -> DataFrame:
    """Equi-join that keeps both copies of clashing non-key columns.

    Columns present on both sides (other than the join keys) get the two
    suffixes; the right-hand key columns are dropped, so each key appears
    once under its left-hand name.
    """
    lkeys = [lk for lk, _ in on]
    rkeys = [rk for _, rk in on]
    clash = (set(left.columns) - set(lkeys)) & (set(right.columns) - set(rkeys))
    l2 = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    r2 = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    r_renamed = {rk: f"__key{i}" for i, rk in enumerate(rkeys)}
    r2 = r2.withColumnsRenamed(r_renamed)
    cond = None
    for lk, rk in on:
        c = l2[lk] == r2[r_renamed[rk]]
        cond = c if cond is None else cond & c
    return l2.join(r2, cond, how).drop(*r_renamed.values())


def group_aggregate(df: DataFrame, by: Sequence[str], column: str, reducer,
                    name: str | None = None) -> DataFrame:
    """Reduce ``column`` within each group with the caller's reducer.

    ``reducer`` is either a function from a Column to an aggregate Column
    (``F.sum``, ``F.max``, ...), which stays inside generated code with
    partial aggregation, or a grouped-aggregate pandas UDF for logic Spark
    has no built-in for (it receives one group's values as a Series).
    """
    out = name or column
    return df.groupBy(*by).agg(reducer(F.col(column)).alias(out))


def full_outer_merge(frames: Sequence[DataFrame], key: str, fill: object | None = None) -> DataFrame:
    """Full outer join of several frames on one key column, the key merged.

    Every key present in any frame gets one row; columns of frames that
    lack the key are null, or ``fill`` when given.  When the frames are
    splits of one table, a single conditional aggregate
    (``conditional_pivot``) gives the same rows with one shuffle instead of
    one per join, and is what the queries use.
    """
    merged = frames[0]
    for other in frames[1:]:
        merged = merged.join(other, key, "full")
    if fill is not None:
        merged = merged.fillna(fill, subset=[c for c in merged.columns if c != key])
    return merged
