"""Every state a table has been in, kept as versions of its rows.

A history holds the table's columns, ``FromExport`` and ``ToExport``: the exports
in which a version began and, unless it still holds, in which it was last seen.
The rows of export n are those with FromExport <= n and ToExport null or >= n.

Applying an export writes a folder of its own with the versions that hold now and
those that just ended; earlier folders stay as they are.  A list names the folders
of finished exports, so what a stopped run left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def _applied(spark: SparkSession, history: str) -> list[Row]:
    """(number, folder) of every export applied so far, in order."""
    try:
        listed = spark.read.schema("number long, folder string").parquet(f"{history}/applied")
        return listed.orderBy("number").collect()   # one row an export
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All versions of all rows."""
    folders = [row["folder"] for row in _applied(spark, history)]
    return (spark.read.parquet(f"{history}/{folders[-1]}/current")
            .unionByName(spark.read.parquet(*(f"{history}/{folder}/ended" for folder in folders))))


def rows_at(spark: SparkSession, history: str, number: int) -> DataFrame:
    """The table as export ``number`` had it."""
    held = (F.col("FromExport") <= number) & F.coalesce(F.col("ToExport") >= number, F.lit(True))
    return read_history(spark, history).where(held).drop("FromExport", "ToExport")


def apply_export(export: DataFrame, history: str, number: int, key: str = "Id") -> None:
    """Adds export ``number`` to the history stored in the folder ``history``.

    ``key`` names a row and occurs once in an export.  Values are compared exactly;
    null equals null and nothing else.  Exports are applied in rising order.  One
    that was applied before is skipped, so a stopped series can start from the
    beginning again.
    """
    spark, applied = export.sparkSession, _applied(export.sparkSession, history)
    if applied and number <= applied[-1]["number"]:
        return
    row = F.struct(*(F.col(f"`{c}`") for c in export.columns))
    arriving = export.select(F.col(f"`{key}`").alias("key"), row.alias("new"))
    if applied:
        current = spark.read.parquet(f"{history}/{applied[-1]['folder']}/current")
        last = applied[-1]["number"]
    else:
        current = export.limit(0).withColumn("FromExport", F.lit(number).cast("long"))
        last = number
    both = (current.select(F.col(f"`{key}`").alias("key"), row.alias("old"), "FromExport")
            .join(arriving, "key", "full")
            .withColumn("same", F.col("old").eqNullSafe(F.col("new"))))
    folder, none = f"{number}-{uuid.uuid4().hex}", F.lit(None).cast("long").alias("ToExport")
    (both.where("new is not null")
     .select("new.*", F.when(F.col("same"), F.col("FromExport")).otherwise(number).alias("FromExport"), none)
     .write.parquet(f"{history}/{folder}/current"))
    (both.where("old is not null and not same")
     .select("old.*", "FromExport", F.lit(last).cast("long").alias("ToExport"))
     .write.parquet(f"{history}/{folder}/ended"))
    (spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1)
     .write.mode("append").parquet(f"{history}/applied"))
