"""Intermediate tables and gapless numbering shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.session import fresh_work_dir


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs the tasks it was running,
    not the work before them.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive rows of at most ``most`` in all, or one row."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop - start
        start = stop


def number_within(df: DataFrame, keys: list[str], identity: list[str], name: str,
                  largest_group: int, rows_per_bucket: int = 4096) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... without gaps inside each group of ``keys``.

    A group may hold most of the table, so no task sees a whole one: rows are
    dealt into buckets by the hash of ``identity`` (the columns that tell rows
    apart), numbered inside their bucket, and shifted by the number of rows in
    the buckets before.  ``df`` is read twice and should be a stored table.
    """
    buckets = max(1, -(-largest_group // rows_per_bucket))
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*identity), F.lit(buckets)))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*identity)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    shifts = (bucketed.groupBy(*keys, "_bucket").count()
              .select(*keys, "_bucket",
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift")))
    return (bucketed.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(shifts, [*keys, "_bucket"])
            .withColumn(name, F.col("_shift") + F.col("_inside"))
            .drop("_bucket", "_inside", "_shift"))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and text of every stored document."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")


def in_fold(identity: str, folds: int, fold: int) -> Column:
    """Whether the checksum of an id's text falls in ``fold`` of ``folds``."""
    return F.crc32(F.col(identity).cast("string").cast("binary")) % folds == fold
