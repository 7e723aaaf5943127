"""Large lookup tables as sorted arrays in files that workers map into memory.

Spark sums the rows of each key and sorts them by ranges of keys; each range
becomes one file per column in the shared checkpoint folder.  A worker reads
only the pages that its own keys touch, whatever the size of the table.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.session import fresh_work_dir


def _save(uri: str, values: np.ndarray) -> None:
    """Writes an array whole or not at all, so that a repeated task does no harm."""
    place = urlparse(uri)
    if place.scheme in ("", "file"):
        path = unquote(place.path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        own = f"{path}.{uuid.uuid4().hex}"
        with open(own, "wb") as out:
            np.save(out, values)
        os.replace(own, path)
    else:
        buffer = io.BytesIO()
        np.save(buffer, values)
        store, path = FileSystem.from_uri(uri)
        with store.open_output_stream(path) as out:
            out.write(buffer.getbuffer())


@lru_cache(maxsize=None)
def _mapped(uri: str) -> np.ndarray:
    place = urlparse(uri)
    if place.scheme in ("", "file"):
        return np.load(unquote(place.path), mmap_mode="r")
    # A store without mapped files: the copy has no name and ends with the worker.
    store, path = FileSystem.from_uri(uri)
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(path) as source:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


class SortedArrays(NamedTuple):
    """A stored table.  ``rows`` counts the keys of each file; ``totals`` holds each
    column's sum and ``times`` how often its values 1, 2, 3 and 4 occur."""

    folder: str
    step: int
    rows: np.ndarray
    totals: dict[str, int]
    times: dict[str, np.ndarray]

    def file(self, shard: int, name: str) -> np.ndarray:
        return _mapped(f"{self.folder}/{shard}-{name}.npy")

    def find(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        """Every column's value for each key, 0 where it's missing, and the key's
        ``place`` among all keys, -1 where it's missing.  ``keys`` are sorted."""
        out = {name: np.zeros(len(keys), np.int64) for name in self.totals}
        out["place"] = np.full(len(keys), -1)
        cuts = np.searchsorted(keys // self.step, np.arange(len(self.rows) + 1))
        before = np.cumsum(self.rows) - self.rows
        for shard in np.flatnonzero((np.diff(cuts) > 0) & (self.rows > 0)):
            stored, own = self.file(shard, "key"), keys[cuts[shard]:cuts[shard + 1]]
            at = np.minimum(np.searchsorted(stored, own), len(stored) - 1)
            known = np.flatnonzero(stored[at] == own)
            out["place"][cuts[shard] + known] = before[shard] + at[known]
            for name in self.totals:
                out[name][cuts[shard] + known] = self.file(shard, name)[at[known]]
        return out


def store_sorted(rows: DataFrame, limit: int, shards: int, purpose: str) -> SortedArrays:
    """Sums ``rows`` by ``key`` (long, from 0 to below ``limit``) and stores them.

    The other columns are positive counts.  Keys should be spread evenly.
    """
    names = [c for c in rows.columns if c != "key"]
    folder, step = fresh_work_dir(rows.sparkSession, purpose), -(-limit // shards) or 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts = None, []
        for batch in batches:
            owners = batch.column("shard").to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(owners)) + 1), len(owners)]
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                if owners[start] != shard and parts:
                    yield finish(shard, parts)
                    parts = []
                shard = owners[start]
                parts.append([batch.column(c).to_numpy()[start:end] for c in ("key", *names)])
        if parts:
            yield finish(shard, parts)

    def finish(shard: int, parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        found = []
        for name, values in zip(("key", *names), map(np.concatenate, zip(*parts))):
            small = np.int64 if name == "key" else np.min_scalar_type(values.max())
            _save(f"{folder}/{shard}-{name}.npy", values.astype(small))
            found.append((shard, name, len(values), 0 if name == "key" else int(values.sum()),
                          [int((values == n).sum()) for n in (1, 2, 3, 4)]))
        return pa.RecordBatch.from_arrays(
            [pa.array(column) for column in zip(*found)], ["shard", "name", "rows", "total", "times"])

    stored = rows.withColumn("shard", F.expr(f"cast(key div {step} as int)"))
    listed = (stored.repartition(shards, "shard").groupBy("shard", "key")
              .agg(*(F.sum(c).alias(c) for c in names)).sortWithinPartitions("shard", "key")
              .mapInArrow(write, "shard int, name string, rows long, total long, times array<long>")
              .collect())   # one row per file
    counts, totals = np.zeros(shards, np.int64), dict.fromkeys(names, 0)
    times = {name: np.zeros(4, np.int64) for name in names}
    for shard, name, n, total, few in listed:
        counts[shard] = n
        if name != "key":
            totals[name] += total
            times[name] += few
    return SortedArrays(folder, step, counts, totals, times)
