"""Comparing two tables as bags of rows.

Both sides are stacked with a +1 / -1 marker and summed per distinct row
value: one shuffle, with partial aggregation collapsing repeated rows before
it, and grouping treats nulls as equal.  A row value whose sum is not zero
has a different number of copies on the two sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FLOATING = (FloatType, DoubleType)

_SIDE = "__side"


class SchemaMismatch(ValueError):
    """The two tables do not have the same column names and types."""


def _aligned(left: DataFrame, right: DataFrame) -> tuple[list[str], dict[str, DataType], dict[str, DataType]]:
    lt = {f.name: f.dataType for f in left.schema.fields}
    rt = {f.name: f.dataType for f in right.schema.fields}
    if set(lt) != set(rt) or len(lt) != len(left.columns) or len(rt) != len(right.columns):
        raise SchemaMismatch(
            f"column names differ: left {sorted(lt)} vs right {sorted(rt)}")
    return list(left.columns), lt, rt


def widen_to_common_types(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast both sides so that integer-versus-floating columns become double.

    Any other type difference raises ``SchemaMismatch``.
    """
    cols, lt, rt = _aligned(left, right)
    lsel, rsel = [], []
    for c in cols:
        a, b = lt[c], rt[c]
        q = f"`{c}`"
        if a == b:
            lsel.append(F.col(q))
            rsel.append(F.col(q))
        elif (isinstance(a, _INTEGRAL) and isinstance(b, _FLOATING)
              or isinstance(a, _FLOATING) and isinstance(b, _INTEGRAL)):
            lsel.append(F.col(q).cast(DoubleType()).alias(c))
            rsel.append(F.col(q).cast(DoubleType()).alias(c))
        else:
            raise SchemaMismatch(f"column {c}: {a.simpleString()} vs {b.simpleString()}")
    return left.select(*lsel), right.select(*rsel)


def bag_difference_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every distinct row value with (left copies - right copies) != 0.

    Columns are matched by name and must agree in type.  The result has the
    left table's columns plus ``__diff``.
    """
    cols, lt, rt = _aligned(left, right)
    for c in cols:
        if lt[c] != rt[c]:
            raise SchemaMismatch(
                f"column {c}: {lt[c].simpleString()} vs {rt[c].simpleString()}")
    q = [F.col(f"`{c}`") for c in cols]
    stacked = (left.select(*q, F.lit(1).cast("long").alias(_SIDE))
               .unionByName(right.select(*q, F.lit(-1).cast("long").alias(_SIDE))))
    return (stacked.groupBy(*q).agg(F.sum(_SIDE).alias("__diff"))
            .where(F.col("__diff") != 0))


def table_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows whose number of copies differs, with ``Side`` and ``Copies``.

    ``Side`` is 'left' when the left table has more copies, else 'right';
    ``Copies`` is the absolute difference.  An empty result means the two
    tables are equal as bags, ignoring row and column order.
    """
    diff = bag_difference_counts(left, right)
    return diff.select(
        *[F.col(f"`{c}`") for c in left.columns],
        F.when(F.col("__diff") > 0, F.lit("left")).otherwise(F.lit("right")).alias("Side"),
        F.abs(F.col("__diff")).alias("Copies"))


def table_diff_coerced(left: DataFrame, right: DataFrame) -> DataFrame:
    """``table_diff`` after widening integer-versus-double columns to double."""
    l2, r2 = widen_to_common_types(left, right)
    return table_diff(l2, r2)
