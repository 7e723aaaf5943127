"""Keeping an aggregate current over a stream, and reading it back.

A streaming ``groupBy`` keeps one running value per key in Spark's state
store (no watermark: a late row still counts, so nothing is dropped for
lateness).  In update mode each micro-batch emits the keys it changed with
their new values; ``foreachBatch`` writes them under ``updates/batch=<id>``
with overwrite, so a batch that is re-run after a stop replaces its own
output and the checkpoint guarantees each input file is counted once.  The
current answer is, per key, the row from the newest batch -- a plain
aggregate (``max_by`` over the batch id) that runs in parallel.

So that reading the answer does not slow down as a long-running stream
accumulates batches, every ``snapshot_every`` batches the full current state
is written once under ``snapshots/batch=<id>`` and a one-row pointer names
it.  A reader then takes that snapshot plus only the later update folders
(partition pruning skips the rest).  A stop between the snapshot and the
pointer leaves the previous pointer, which is still correct.

Large keyed state (one entry per post) should use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), set before the query
first starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens.schemas import TABLES

BATCH = "batch"
UPDATES = "updates"
SNAPSHOTS = "snapshots"
POINTER = "snapshot_pointer"


def stream_table(spark: SparkSession, path: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or glob) of one table's rows, read as a stream.

    Files are found recursively without partition inference, so a converted
    table's ``batch=<id>`` folders are read as plain rows of the table.
    """
    reader = spark.readStream.schema(TABLES[table]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _write_updates(out_path: str, keys: Sequence[str] | None, snapshot_every: int | None,
                   after_batch=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/{UPDATES}/{BATCH}={batch_id}")
        if keys and snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            spark = batch.sparkSession
            # Build only on an earlier snapshot: after a stop, this batch's
            # own snapshot may already exist and is about to be replaced.
            full = current_state(spark, out_path, keys, snapshot_before=batch_id)
            full.write.mode("overwrite").parquet(f"{out_path}/{SNAPSHOTS}/{BATCH}={batch_id}")
            (spark.createDataFrame([(batch_id,)], f"{BATCH} long")
             .write.mode("overwrite").parquet(f"{out_path}/{POINTER}"))
        if after_batch is not None:
            after_batch(batch_id)
    return write


def maintain_aggregate(aggregate: DataFrame, checkpoint: str, out_path: str,
                       available_now: bool = True,
                       processing_time: str | None = None,
                       keys: Sequence[str] | None = None,
                       snapshot_every: int | None = 100,
                       after_batch=None) -> StreamingQuery:
    """Run a streaming aggregate, writing each batch's changed keys.

    With ``available_now`` the query processes everything present and
    stops (waited for here); otherwise it keeps running on
    ``processing_time`` and the caller owns the returned query.  Given the
    aggregate's ``keys``, a full snapshot is written every
    ``snapshot_every`` batches.  ``after_batch(batch_id)``, if given, runs
    once a batch's output is written -- for example to refresh a stored
    answer; it should overwrite what it writes so a re-run batch is harmless.
    """
    # An empty seed batch makes the state readable before any row arrives.
    spark = aggregate.sparkSession
    (spark.createDataFrame([], aggregate.schema).write.mode("overwrite")
     .parquet(f"{out_path}/{UPDATES}/{BATCH}=-1"))
    writer = (aggregate.writeStream.outputMode("update")
              .foreachBatch(_write_updates(out_path, keys, snapshot_every, after_batch))
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def _latest_snapshot(spark: SparkSession, out_path: str) -> int | None:
    """The batch id of the newest complete snapshot, if any (one row)."""
    try:
        row = spark.read.parquet(f"{out_path}/{POINTER}").first()
    except AnalysisException:
        return None
    return None if row is None else int(row[0])


def current_state(spark: SparkSession, out_path: str, keys: Sequence[str],
                  snapshot_before: int | None = None, last_batch: int | None = None) -> DataFrame:
    """The newest value of every key written by ``maintain_aggregate``.

    ``snapshot_before`` ignores a snapshot taken at or after that batch, and
    ``last_batch`` all updates after that one.
    """
    written = spark.read.parquet(f"{out_path}/{UPDATES}")
    if last_batch is not None:
        written = written.where(F.col(BATCH) <= last_batch)
    snapshot = _latest_snapshot(spark, out_path)
    if snapshot is not None and snapshot_before is not None and snapshot >= snapshot_before:
        snapshot = None
    if snapshot is not None:
        base = (spark.read.parquet(f"{out_path}/{SNAPSHOTS}/{BATCH}={snapshot}")
                .withColumn(BATCH, F.lit(snapshot)))
        later = written.where(F.col(BATCH) > snapshot)
        written = base.unionByName(later.withColumn(BATCH, F.col(BATCH).cast("int")))
    values = [c for c in written.columns if c not in keys and c != BATCH]
    latest = F.max_by(F.struct(*[F.col(f"`{c}`") for c in values]), F.col(BATCH)).alias("v")
    return (written.groupBy(*keys).agg(latest)
            .select(*keys, *[F.col(f"v.`{c}`").alias(c) for c in values]))
