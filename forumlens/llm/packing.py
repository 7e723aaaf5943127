"""Token sequences of a fixed length, filled from few-document patterns.

Documents are tokenized, closed with an end token, and cut only where they are
longer than a sequence.  How many pieces of each length exist is a histogram
with one entry per possible length, however large the corpus.  The driver
works on that histogram alone: it lists patterns of up to three lengths that
fill a sequence exactly, fits how often to repeat each by non-negative least
squares, rounds, and packs what is left by best fit.  The result says which
ranks of each length go where, and every piece finds its own place from its
length and rank.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.byte_tokens import ByteEncoder, Vocabulary
from forumlens.llm.staging import number_within, stage_table

END_TOKEN = 2
SHARES = (1.0, 0.9, 0.75, 0.5, 0.0)   # of the fitted repeats, rounded down


def token_ids(encoder: ByteEncoder, text: str | None) -> bytes:
    """A document's ids, the end token last, as unsigned 32-bit integers."""
    return array("I", [*encoder.ids(text or ""), END_TOKEN]).tobytes()


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter."""
    start = 0
    while start < length:
        size = (length - start) % capacity or capacity
        yield start, size
        start += size


def tokenized_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int,
                     keep_ids: bool) -> DataFrame:
    """One row per piece of every document: doc_id, piece, start, length,
    ids_crc32 and, if asked for, the ids."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(shared.value)
        for batch in batches:
            rows, buffers = [], []
            for at, text in enumerate(batch.column("text")):
                ids = token_ids(encoder, text.as_py())
                for piece, (start, size) in enumerate(cut(len(ids) // 4, capacity)):
                    own = ids[4 * start:4 * (start + size)]
                    rows.append((at, piece, start, size, zlib.crc32(own)))
                if keep_ids:
                    buffers.append(ids)
            at, piece, start, size, checksum = np.array(rows, np.int64).reshape(-1, 5).T
            columns = {"doc_id": batch.column("doc_id").take(pa.array(at)),
                       "piece": pa.array(piece.astype(np.int32)), "start": pa.array(start),
                       "length": pa.array(size), "ids_crc32": pa.array(checksum)}
            if keep_ids:
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.frombuffer(b"".join(buffers), "<i4")))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * keep_ids)


def fill_patterns(histogram: np.ndarray) -> list[tuple[int, ...]]:
    """Patterns of two or three present lengths that fill a sequence exactly.

    ``histogram[n]`` counts pieces of length n; the last index is the capacity.
    """
    capacity = len(histogram) - 1
    present = np.flatnonzero(histogram[:capacity])
    patterns = [(capacity - n, n) for n in present if 2 * n <= capacity and histogram[capacity - n]]
    for n in present[present <= capacity // 3]:
        second = present[(present >= n) & (2 * present <= capacity - n)]
        third = capacity - n - second
        patterns += [(int(c), int(b), int(n)) for b, c in zip(second, third) if histogram[c]]
    return [tuple(map(int, p)) for p in patterns]


def fit_repeats(histogram: np.ndarray, patterns: list[tuple[int, ...]],
                columns: int = 64, rounds: int = 24) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares.

    Works on an active set.  Each round adds the patterns that the present
    misfit favours most, no two sharing a length, and refits the set by
    projected gradient steps; most patterns stay at zero.
    """
    parts = np.array([p + (0,) * (3 - len(p)) for p in patterns], np.int64).reshape(-1, 3)
    target = histogram.astype(float)
    target[0] = 0
    repeats, active = np.zeros(len(parts)), np.zeros(0, np.int64)

    def covered(at: np.ndarray) -> np.ndarray:
        total = np.bincount(parts[at].ravel(), np.repeat(repeats[at], 3), len(target))
        total[0] = 0
        return total

    for _ in range(rounds if len(parts) else 0):
        misfit = target - covered(active)
        misfit[0] = 0
        gain = misfit[parts].sum(axis=1) / np.sqrt((parts > 0).sum(axis=1))
        taken, added = set(), []
        for p in np.argsort(-gain)[:40 * columns]:
            own = set(parts[p].tolist()) - {0}
            if gain[p] > 0.5 and not own & taken:
                taken |= own
                added.append(p)
                repeats[p] += max(0.0, misfit[list(own)].min())
        if not added:
            break
        active = np.union1d(active, added)
        steepest = 3 * np.bincount(parts[active].ravel())[1:].max()
        for _ in range(60):
            misfit = target - covered(active)
            misfit[0] = 0
            step = misfit[parts[active]].sum(axis=1) / steepest
            repeats[active] = np.maximum(0, repeats[active] + step)
    return repeats


def best_fit(left: dict[int, int], capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """(pattern, repeats) packing every counted length, largest first, each gap
    taking the longest piece that fits.  Equal sequences are made together, so
    the work follows the number of lengths, not of pieces."""
    lengths = sorted(n for n, count in left.items() if count)
    while lengths:
        pattern, gap, used = [], capacity, {}
        at = len(lengths)
        while at:
            n = lengths[at - 1]
            spare = left[n] - used.get(n, 0)
            if n <= gap and spare:
                fits = min(spare, gap // n)
                pattern += [n] * fits
                used[n] = used.get(n, 0) + fits
                gap -= fits * n
            at = min(at - 1, bisect_right(lengths, gap))
        times = min(left[n] // count for n, count in used.items())
        yield tuple(pattern), times
        for n, count in used.items():
            left[n] -= times * count
            if not left[n]:
                lengths.remove(n)


def fill_sequences(histogram: np.ndarray, patterns: list[tuple[int, ...]],
                   times: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(pattern, repeats) placing every piece: first the patterns, most repeated
    first and as often as asked and possible, then the rest by best fit."""
    left = {int(n): int(histogram[n]) for n in np.flatnonzero(histogram)}
    chosen: list[tuple[tuple[int, ...], int]] = []
    for p in np.argsort(-times, kind="stable")[:np.count_nonzero(times)]:
        possible = min([int(times[p])] + [left[n] // patterns[p].count(n) for n in patterns[p]])
        if possible:
            chosen.append((patterns[p], possible))
            for n in patterns[p]:
                left[n] -= possible
    return chosen + list(best_fit(left, len(histogram) - 1))


def plan_sequences(histogram: np.ndarray) -> pd.DataFrame:
    """Where the ranks of each length go.

    Fitted repeats can't all be met once they are whole numbers, and pieces that
    patterns use up are missing where best fit needs them.  So several shares of
    the fitted repeats are tried, none at all among them, and the plan with the
    fewest sequences is taken: it never needs more than best fit alone.

    One row (length, first_rank, ranks, first_sequence, offset) says that the
    pieces of that length with those ranks take one place each in as many
    consecutive sequences, at that offset.
    """
    capacity = len(histogram) - 1
    patterns = fill_patterns(histogram)
    repeats = fit_repeats(histogram, patterns)
    plans = [fill_sequences(histogram, patterns, times) for times in
             (np.floor(repeats + 0.5), *(np.floor(share * repeats) for share in SHARES))]
    chosen = min(plans, key=lambda plan: sum(times for _, times in plan))
    rows, next_rank, sequence = [], dict.fromkeys(range(capacity + 1), 0), 0
    for pattern, times in chosen:
        offset = 0
        for n in pattern:
            rows.append((n, next_rank[n], times, sequence, offset))
            next_rank[n] += times
            offset += n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first_rank", "ranks", "first_sequence", "offset"])


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024,
                   keep_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    ``vocabulary`` is byte-level.
    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset,
    and the piece's ``ids`` unless ``keep_ids`` is off.  A null or empty text is
    just its end token.  Repeated rows are packed once each; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stage_table(tokenized_pieces(docs, vocabulary, capacity, keep_ids), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most one row a length
        histogram[length] = count
    plan = plan_sequences(histogram)
    shared = spark.sparkContext.broadcast(
        {int(n): part.sort_values("first_rank").to_numpy(np.int64)
         for n, part in plan.groupby("length")})

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        for n in np.unique(length):
            at, part = length == n, shared.value[int(n)]
            row = part[np.searchsorted(part[:, 1], rank[at], side="right") - 1]
            out[at] = np.stack([row[:, 3] + rank[at] - row[:, 1], row[:, 4]], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    ranked = number_within(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "rank",
                           int(histogram.max()))
    return (ranked.withColumn("place", place("length", "rank"))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))
