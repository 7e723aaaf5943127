"""Stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files; the CSV conversion job writes
directories).  Tables are read with their declared schema, so no footer is
sampled for inference, and every job projects only the columns it uses so
the Parquet scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the five tables from a table folder, with its declared schema.

    Only the declared columns are kept, so partition folders of a converted
    table (its ingestion batches) do not leak into queries.
    """
    schema = TABLES[name]
    return (spark.read.schema(schema).parquet(table_path(root, name))
            .select(*[f"`{c}`" for c in schema.names]))


def load_tables(spark: SparkSession, root: str,
                names: tuple[str, ...] | list[str] = tuple(TABLES)) -> dict[str, DataFrame]:
    """Lazily bind the named tables; nothing is read until an action runs."""
    return {name: read_table(spark, root, name) for name in names}


def register_views(spark: SparkSession, root: str,
                   names: tuple[str, ...] | list[str] = tuple(TABLES)) -> None:
    """Register the tables as temporary views under their own names."""
    for name, df in load_tables(spark, root, names).items():
        df.createOrReplaceTempView(name)
