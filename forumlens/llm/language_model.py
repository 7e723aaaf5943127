"""How likely texts are under a word-pair model of the corpus.

The model is interpolated modified Kneser-Ney over words and the word before
them.  Spark counts words and pairs over all training texts; the counts are kept
as sorted arrays that workers map into memory.  A word is known by its hash and
gets its place in the sorted hashes as a number; a pair is two such numbers.

A seen pair gives up a discount of its count, which is shared out by how many
different words each word follows.  Words never seen get a small share too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.sorted_arrays import SortedArrays, store_sorted
from forumlens.llm.staging import slices

SLICE_BYTES = 4 << 20      # text worked on at a time
SHARD_BYTES = 16 << 20      # training text per file of counts
WORD_BITS = 32              # of a word's number in a pair's key
END = xxhash.xxh64_intdigest(b" ") >> 1   # no word holds a blank


class Model(NamedTuple):
    """``words``: count by hash.  ``pairs``: count by the numbers of two words.
    ``contexts``, by a word's number: how many words follow it once, twice and more
    often (``one``, ``two``, ``many``), and how many come ``before`` it."""

    words: SortedArrays
    pairs: SortedArrays
    contexts: SortedArrays


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, an end token after each text, and where each
    text starts.  ASCII letters are lower-cased, words split at ASCII white space."""
    found, starts, total = [], [], 0
    for text in texts:
        words = text.lower().split() if text else []
        own = np.empty(len(words) + 1, np.uint64)
        own[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        own[:-1] >>= np.uint64(1)
        own[-1] = END
        found.append(own)
        starts.append(total)
        total += len(own)
    return np.concatenate(found).view(np.int64), np.array(starts)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches of bounded size with their word hashes and starts."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        for start, length in slices(sizes, SLICE_BYTES):
            part = batch.slice(start, length)
            yield part, *word_hashes(part.column("text").cast(pa.binary()).to_pylist())


def _counted(keys: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        list(map(pa.array, np.unique(keys, return_counts=True))), ["key", "count"])


def _pairs_of(numbers: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """Each word's key with the word before it; a text's first follows an end token."""
    before = np.concatenate([[end], numbers[:-1]])
    before[starts] = end
    return before << WORD_BITS | numbers


def learn_model(texts: DataFrame) -> Model:
    """Counts words and pairs in column ``text`` of every row; null is empty."""
    spark, texts = texts.sparkSession, texts.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 2 + size // SHARD_BYTES

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, _ in _texts(batches):
            yield _counted(hashes)

    words = store_sorted(texts.mapInArrow(count_words, "key long, count long"), 1 << 63, shards, "words")
    distinct = int(words.rows.sum())
    if distinct >= 1 << WORD_BITS - 1:
        raise ValueError(f"{distinct} different words don't fit numbers of {WORD_BITS - 1} bits")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = words.find(np.array([END]))["place"][0]
        for _, hashes, starts in _texts(batches):
            own, at = np.unique(hashes, return_inverse=True)
            yield _counted(_pairs_of(words.find(own)["place"][at], starts, end))

    pairs = store_sorted(texts.mapInArrow(count_pairs, "key long, count long"),
                         max(distinct, 1) << WORD_BITS, shards, "pairs")

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                if pairs.rows[shard]:
                    keys, counts = pairs.file(shard, "key"), pairs.file(shard, "count")
                    first, after = np.asarray(keys >> WORD_BITS), np.asarray(keys & (1 << WORD_BITS) - 1)
                    own, starts = np.unique(first, return_index=True)
                    followed = [np.add.reduceat(few.astype(np.int64), starts)
                                for few in (counts == 1, counts == 2, counts > 2)]
                    yield _contexts(own, *followed, np.zeros(len(own), np.int64))
                    own, times = np.unique(after, return_counts=True)
                    yield _contexts(own, *[np.zeros(len(own), np.int64)] * 3, times)

    contexts = store_sorted(
        spark.range(0, shards, 1, shards).mapInArrow(
            count_contexts, "key long, one long, two long, many long, before long"),
        max(distinct, 1), shards, "contexts")
    return Model(words, pairs, contexts)


def _contexts(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        list(map(pa.array, columns)), ["key", "one", "two", "many", "before"])


def discounts(times: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2 and more give up, from how many are 1, 2, 3 and 4."""
    if not times.all():
        return np.array([0, 0.5, 1.0, 1.5])   # too few counts to estimate from
    share = times[0] / (times[0] + 2 * times[1])
    found = [n - (n + 1) * share * times[n] / times[n - 1] for n in (1, 2, 3)]
    return np.array([0, *np.clip(found, 0.01, (0.99, 1.99, 2.99))])


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Log-probabilities, base 10, of every text.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.  Returns
    doc_id, n_tokens (words and one end), n_known (tokens seen in training),
    base_score (single words with half a count added to each) and score (the model).
    Null and empty texts are one end token.  Repeated rows are scored once each; an
    empty table gives an empty result.
    """
    words, pairs, contexts = model
    total, distinct = words.totals["count"], int(words.rows.sum())
    give_pair, give_word = discounts(pairs.times["count"]), discounts(contexts.times["before"])
    kinds = contexts.totals["before"]
    rare = contexts.times["before"][:2]
    # What all words together give up goes to every word alike, one unseen included.
    spare = (give_word[1:] @ [*rare, distinct - rare.sum()] / kinds if kinds else 1.0) / (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = words.find(np.array([END]))["place"][0]
        for part, hashes, starts in _texts(batches):
            own, at = np.unique(hashes, return_inverse=True)
            known = words.find(own)
            seen = known["place"] >= 0
            context = {name: np.zeros(len(own)) for name in contexts.totals}
            order = np.flatnonzero(seen)    # hashes and numbers have the same order
            for name, values in contexts.find(known["place"][order]).items():
                if name != "place":
                    context[name][order] = values
            single = context["before"]
            lower = (single - give_word[np.minimum(single, 3).astype(int)]) / max(kinds, 1) + spare
            held = give_pair[1:] @ [context["one"], context["two"], context["many"]]
            numbers = known["place"][at]
            keys = _pairs_of(numbers, starts, end)
            keys[(numbers < 0) | (keys < 0)] = -1
            distinct_keys, pair_at = np.unique(keys, return_inverse=True)
            together = pairs.find(distinct_keys)["count"][pair_at]
            # The word before each, as a position in ``own``; a text follows an end token.
            before = np.concatenate([at[-1:], at[:-1]])
            before[starts] = at[-1]
            times = known["count"][before]
            likely = np.where(
                times > 0,
                (together - give_pair[np.minimum(together, 3)] + held[before] * lower[at])
                / np.maximum(times, 1), lower[at])
            base = np.log10((known["count"] + 0.5) / (total + 0.5 * (distinct + 1)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff([*starts, len(at)])),
                 *(pa.array(np.add.reduceat(x, starts)) for x in
                   (seen[at].astype(np.int64), base[at], np.log10(likely)))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
