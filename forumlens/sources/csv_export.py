"""Ingesting the site's gzip CSV export into stored tables.

The export writes one folder of gzip CSV files per table, each file with a
header of column names; fields holding a comma, quote or line break are
double-quoted with quotes doubled, and nulls are written as ``NA``.

Reading rules:

* columns are found by their header name, not their position, file by file;
* in number columns ``NA``, an empty field and ``""`` are null, anything else
  must be a whole number;
* in text columns ``NA`` (quoted or not) is null and an empty field is ``''``;
  all other text is kept exactly (line breaks, blanks, backslashes, Unicode);
* boolean columns read ``true`` / ``false`` in any letter case;
* a record whose fields do not fit their types goes to a quarantine table
  with the reason, instead of the table.

Conversion runs as a Structured Streaming query over the names of the export's
files, with an ``availableNow`` trigger.  The checkpoint records which files
each micro-batch took; every batch is written under its own ``batch=<id>``
folder with overwrite, so a restart after a stop re-runs the unfinished
batch in place and never loses or repeats rows.  Gzip files are not
splittable, so each file is one task; exports with many files spread over
the cluster, and a batch takes a few files for every core.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from forumlens.schemas import TABLES
from forumlens.sources.tables import read_table, table_path

CORRUPT = "_corrupt_record"
REASON = "Reason"
RAW = "Raw"

# Each batch is persisted while its table and quarantine rows are written, so
# a few files a core keep every core busy and the footprint of a batch small.
FILES_PER_CORE = 4
HEADERS_AT_ONCE = 16   # small jobs that each read the first line of a file

# What the file-listing source returns; only the path is ever read.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",   # quoted fields may hold line breaks
    "quote": '"',
    "escape": '"',         # quotes inside fields are doubled
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    # Check every file's header against the columns it is read with.
    "enforceSchema": "false",
}


def _literal_path(path: str) -> str:
    """A path as Spark's readers take it, with pattern characters escaped."""
    return "".join("\\" + c if c in "\\*?[]{}" else c for c in path)


def files_by_header(spark: SparkSession, files: list[str],
                    columns: list[str]) -> dict[str, list[str]]:
    """The files under each distinct header line, line ending included.

    Only the start of each file is read: a task that is asked for one line stops
    there.  Empty files are left out; any other must name every one of ``columns``
    in its first line.
    """
    def first_line(path: str) -> str | None:
        line = spark.read.option("lineSep", "\n").text(_literal_path(path)).head()
        return line and line["value"]

    groups = defaultdict(list)
    files = sorted(set(files))   # a stream lists files under escaped paths repeatedly
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for path, line in zip(files, pool.map(first_line, files)):
            if line is None:
                continue
            if not set(columns) <= set(header_names(line)):
                raise ValueError(f"export header lacks some of the columns {columns} in {path}")
            groups[line].append(path)
    return dict(groups)


def header_names(line: str) -> list[str]:
    return next(csv.reader([line.rstrip("\r")]), [])


def raw_schema(header: list[str]) -> StructType:
    """Every header column as text, plus the corrupt-record column."""
    return StructType([StructField(c, StringType(), True) for c in header]
                      + [StructField(CORRUPT, StringType(), True)])


def _number(raw: Column) -> tuple[Column, Column]:
    missing = raw.isNull() | raw.isin("NA", "")
    value = F.when(~missing, raw.try_cast(LongType()))
    bad = ~missing & value.isNull()
    return value, bad


def _boolean(raw: Column) -> tuple[Column, Column]:
    missing = raw.isNull() | raw.isin("NA", "")
    low = F.lower(raw)
    value = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    bad = ~missing & value.isNull()
    return value, bad


def _text(raw: Column) -> Column:
    return F.when(raw == F.lit("NA"), F.lit(None).cast(StringType())).otherwise(
        F.coalesce(raw, F.lit("")))


def typed_records(raw: DataFrame, schema: StructType) -> DataFrame:
    """Apply a declared schema by column name to raw text records.

    The result has the declared columns in declared order, ``Reason`` (null
    for a good record, else why the record does not fit), ``Raw`` (for a bad
    record, those columns as read) and the corrupt-record text.
    """
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"export header lacks columns {missing}")
    cols, problems = [], []
    for f in schema.fields:
        r = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            cols.append(_text(r).alias(f.name))
            continue
        value, bad = _boolean(r) if isinstance(f.dataType, BooleanType) else _number(r)
        kind = "true or false" if isinstance(f.dataType, BooleanType) else "a whole number"
        cols.append(value.alias(f.name))
        problems.append(F.when(bad, F.concat(F.lit(f"{f.name}: not {kind}: "), r)))
    malformed = F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed record"))
    reason = F.concat_ws("; ", malformed, *problems)
    fields = F.struct(*[F.col(f"`{f.name}`") for f in schema.fields])
    return raw.select(*cols, F.when(reason != "", reason).alias(REASON),
                      F.when(reason != "", fields).alias(RAW), F.col(CORRUPT))


def read_files(spark: SparkSession, files: list[str], table: str) -> DataFrame:
    """Typed records of export files, whatever the column order of each.

    Files are read together with the others of the same header line, whose
    ending also tells how records end, so line breaks in texts stay as written.
    """
    schema = TABLES[table]
    parts = [typed_records(spark.createDataFrame([], raw_schema(schema.names)), schema)]
    for line, group in (files_by_header(spark, files, schema.names) if files else {}).items():
        reader = spark.read.schema(raw_schema(header_names(line)))
        ending = "\r\n" if line.endswith("\r") else "\n"
        raw = reader.options(**CSV_OPTIONS, lineSep=ending).csv([_literal_path(f) for f in group])
        parts.append(typed_records(raw, schema))
    return reduce(DataFrame.unionByName, parts)


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Batch read of one table's export folder into typed records."""
    files = spark.read.format("binaryFile").load(path).select("path").collect()
    return read_files(spark, [f["path"] for f in files], table)


def _write_batch(table: str, out_root: str):
    schema = TABLES[table]
    names = [f"`{f.name}`" for f in schema.fields]
    stored, quarantine = table_path(out_root, table), table_path(out_root, f"{table}_quarantine")

    def write(files: DataFrame, batch_id: int) -> None:
        paths = [f["path"] for f in files.collect()]
        batch = read_files(files.sparkSession, paths, table).persist()
        try:
            good = batch.where(F.col(REASON).isNull()).select(*names)
            bad = batch.where(F.col(REASON).isNotNull()).select(REASON, RAW, CORRUPT)
            # Overwriting this batch's own folder makes a re-run idempotent.
            good.write.mode("overwrite").parquet(f"{stored}/batch={batch_id}")
            bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        finally:
            batch.unpersist()
    return write


def ingest_table(spark: SparkSession, export_path: str, out_root: str, table: str,
                 checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Convert one table's CSV export into ``out_root/<table>.parquet``.

    Quarantined records go to ``out_root/<table>_quarantine.parquet`` with
    their raw fields and ``Reason``.  Safe to stop and restart with the same
    ``checkpoint``.  A batch takes ``FILES_PER_CORE`` files for every core
    unless ``max_files_per_trigger`` says otherwise.  Returns the stored table.
    """
    at_once = max_files_per_trigger or FILES_PER_CORE * spark.sparkContext.defaultParallelism
    files = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
             .option("maxFilesPerTrigger", str(at_once)).load(export_path).select("path"))
    query = (files.writeStream
             .foreachBatch(_write_batch(table, out_root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_table(spark, out_root, table)


def convert_export(spark: SparkSession, export_dir: str, out_root: str,
                   checkpoint_root: str, tables=tuple(TABLES),
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Convert the export folders ``export_dir/<table>/`` of all five tables.

    Each table has its own checkpoint under ``checkpoint_root``, so a run
    that stops part-way resumes with the unfinished tables and batches.
    Returns one row per table with its stored and quarantined row counts.
    """
    rows = []
    for table in tables:
        stored = ingest_table(spark, f"{export_dir.rstrip('/')}/{table}", out_root, table,
                              f"{checkpoint_root.rstrip('/')}/{table}", max_files_per_trigger)
        q = spark.read.parquet(table_path(out_root, f"{table}_quarantine"))
        sides = (stored.select(F.lit(1).alias("s"), F.lit(0).alias("q"))
                 .unionByName(q.select(F.lit(0).alias("s"), F.lit(1).alias("q"))))
        rows.append(sides.agg(F.lit(table).alias("Table"),
                              F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("Rows"),
                              F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("Quarantined")))
    return reduce(lambda a, b: a.unionByName(b), rows)
