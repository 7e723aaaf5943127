"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the two are linked; how often a pair is linked tells which tokens of one
vocabulary take the place of which in the other.

The work is done on Arrow columns, many documents at a time: token lists are
flattened beside the index of their document, running sums within each document
give every token's end, and a hash join on (document, end) finds the links.
Each task counts its pairs, and Spark adds the counts up.

One of two linked tokens is always the end of the other, so the number of pairs
that can ever be linked is fixed by the vocabularies.  The table of counts stays
as small at any corpus size and is sent to every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.byte_tokens import ByteEncoder, Vocabulary, token_bytes
from forumlens.llm.staging import slices, stage_table

SLICE_BYTES = 1 << 19    # text worked on at a time; a longer text is worked on alone
END_BITS = 40            # of a join key; the document's index takes the higher ones
SEPARATORS = (",", "|", ";")


class Alignment(NamedTuple):
    """``documents``: one row per document; ``pairs``: how often the tokens ``a``
    and ``b`` are linked in the whole corpus."""

    documents: DataFrame
    pairs: DataFrame


class Tokens:
    """Flattened tokens of some documents in one tokenizer."""

    def __init__(self, lists: list[list[int]], entries: pa.Array) -> None:
        nested = pa.array(lists, pa.large_list(pa.int32()))
        self.ids = pc.list_flatten(nested)
        self.parents = pc.list_parent_indices(nested)
        self.starts = nested.offsets.to_numpy()     # of each document, and the end
        self.bytes = entries.take(self.ids)
        running = pc.cumulative_sum(pc.binary_length(self.bytes).cast(pa.int64()))
        totals = np.concatenate([[0], running.to_numpy()])[self.starts]
        self.sizes = np.diff(totals)                # bytes of each document
        self.ends = pc.subtract(running, pa.array(totals[:-1]).take(self.parents))

    def spelled(self) -> memoryview:
        """The bytes of all tokens in a row."""
        return memoryview(self.bytes.buffers()[2] or b"").cast("B")

    def keyed(self, name: str) -> pa.Table:
        """Document-end keys with the place of each token."""
        keys = pc.add(pc.shift_left(self.parents.cast(pa.int64()), END_BITS), self.ends)
        return pa.table({"key": keys, name: pa.array(np.arange(len(self.ids)))})


def _faithful(tokens: Tokens, texts: list[bytes]) -> np.ndarray:
    """Which documents' tokens spell the text with a space before it."""
    spelled, at, same = tokens.spelled(), 0, np.zeros(len(texts), bool)
    for n, (text, size) in enumerate(zip(texts, tokens.sizes)):
        own = spelled[at:at + size]
        same[n] = size == len(text) + 1 and own[:1] == b" " and own[1:] == text
        at += size
    return same


def _group_digests(a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray,
                   digits: pa.Array) -> list[str]:
    """SHA-256 of each document's groups, written ``a1,a2|b1;a3|b2,b3``.

    ``last_a`` and ``last_b`` are the places of the tokens that close a group.
    Every id is looked up together with the separator behind it; in their final
    order, the looked-up strings are the text.
    """
    shut_a, shut_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    shut_a[last_a] = shut_b[last_b] = 1
    group_a, group_b = np.cumsum(shut_a) - shut_a, np.cumsum(shut_b) - shut_b
    first_b = np.concatenate([[0], last_b + 1])[group_a]
    codes = np.empty(len(a.ids) + len(b.ids), np.int64)
    codes[np.arange(len(a.ids)) + first_b] = 3 * a.ids.to_numpy() + shut_a
    codes[np.arange(len(b.ids)) + last_a[group_b] + 1] = 3 * b.ids.to_numpy() + 2 * shut_b
    written = digits.take(pa.array(codes))
    offsets = np.frombuffer(written.buffers()[1], np.int64)[a.starts + b.starts]
    text = memoryview(written.buffers()[2] or b"")
    return [hashlib.sha256(text[start:max(start, end - 1)]).hexdigest()
            for start, end in zip(offsets, offsets[1:])]


def _piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> pa.Array:
    """The bytes that each piece stands for."""
    return pa.array([
        bytes([int(pieces.id_to_piece(n)[3:5], 16)]) if pieces.is_byte(n)
        else pieces.id_to_piece(n).replace("▁", " ").encode()
        for n in range(pieces.get_piece_size())], pa.large_binary())


def _digits(size: int) -> pa.Array:
    return pa.array([f"{n}{mark}" for n in range(size) for mark in SEPARATORS], pa.large_string())


def _linked_documents(docs: DataFrame, vocabulary: Vocabulary, piece_model: bytes) -> DataFrame:
    """Counts, digest and linked ids (two lists of equal length) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, model = shared.value
        encoder = ByteEncoder(own)
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        entries_a = pa.array(sorted(ranks := token_bytes(own), key=ranks.get), pa.large_binary())
        entries_b = _piece_bytes(pieces)
        digits = _digits(max(len(entries_a), len(entries_b)))
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            for start, length in slices(sizes, SLICE_BYTES):
                yield work(batch.slice(start, length), encoder, pieces, entries_a, entries_b, digits)

    def work(batch: pa.RecordBatch, encoder: ByteEncoder,
             pieces: sentencepiece.SentencePieceProcessor,
             entries_a: pa.Array, entries_b: pa.Array, digits: pa.Array) -> pa.RecordBatch:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        lists_a = [encoder.ids(" " + text) if text else [] for text in texts]
        lists_b = pieces.encode(texts, num_threads=1)
        a, b = Tokens(lists_a, entries_a), Tokens(lists_b, entries_b)
        stored = [text.encode() for text in texts]
        faithful = _faithful(a, stored) & _faithful(b, stored) & np.array([bool(t) for t in texts])
        if not faithful.all():
            a, b = (Tokens([ids if ok else [] for ids, ok in zip(lists, faithful)], entries)
                    for lists, entries in ((lists_a, entries_a), (lists_b, entries_b)))
        links = a.keyed("a").join(b.keyed("b"), "key", join_type="inner", use_threads=False)
        at_a, at_b = np.sort(links["a"].to_numpy()), np.sort(links["b"].to_numpy())
        offsets = np.searchsorted(at_a, a.starts)
        digests = _group_digests(a, b, at_a, at_b, digits)
        listed = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens.ids.take(pa.array(at)))
                  for tokens, at in ((a, at_a), (b, at_b))]
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_a": pa.array(np.diff(a.starts)),
            "n_b": pa.array(np.diff(b.starts)), "n_links": pa.array(np.diff(offsets)),
            "groups_sha256": pa.array([d if ok else "" for d, ok in zip(digests, faithful)]),
            "a": listed[0], "b": listed[1]})

    return docs.select("doc_id", "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, "
               "a array<int>, b array<int>")


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch.column("a")).to_numpy()
        for start, length in slices(sizes, SLICE_BYTES):
            part = batch.slice(start, length)
            pairs = pa.table({name: pc.list_flatten(part.column(name)) for name in ("a", "b")})
            counted = pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
            yield from counted.rename_columns(["a", "b", "count"]).combine_chunks().to_batches()


def align_tokenizers(docs: DataFrame, vocabulary: Vocabulary, piece_model: bytes) -> Alignment:
    """Links between a byte-level tokenizer (a) and a piece tokenizer (b).

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.  The
    first reads each text with a space before it, which the second adds itself.

    ``documents``: doc_id, n_a and n_b tokens, n_links, n_best (links whose pair is
    the most frequent of its b token, ties included), count_sum (the links' corpus
    counts) and groups_sha256 (of the groups of tokens between shared ends).  Null
    and empty texts, and texts that a tokenizer can't spell out again, have no
    tokens and an empty digest.  Repeated rows count once each.  Empty tables give
    empty results.  Memory follows the longest text.
    """
    linked = stage_table(_linked_documents(docs, vocabulary, piece_model), "token-links")
    pairs = stage_table(
        linked.select("a", "b").mapInArrow(_pair_counts, "a int, b int, count long")
        .groupBy("a", "b").agg(F.sum("count").alias("count")), "token-pairs")
    counts = pairs.toArrow()    # bounded by the vocabularies, see above
    a, b, count = (counts[name].to_numpy().astype(np.int64) for name in ("a", "b", "count"))
    best = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(best, b, count)
    keys = a << 32 | b
    order = np.argsort(keys)
    shared = docs.sparkSession.sparkContext.broadcast(
        (keys[order], count[order], (count == best[b])[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, leads = shared.value
        for batch in batches:
            sizes = pc.list_value_length(batch.column("a")).to_numpy()
            for start, length in slices(sizes, SLICE_BYTES):
                part = batch.slice(start, length)
                own_a, own_b = (pc.list_flatten(part.column(name)).to_numpy().astype(np.int64)
                                for name in ("a", "b"))
                at = np.searchsorted(known, own_a << 32 | own_b)
                ends = np.cumsum(sizes[start:start + length])
                sums = [np.diff(np.concatenate([[0], np.cumsum(x[at])])[ends], prepend=0)
                        if len(at) else np.zeros(length, np.int64)
                        for x in (leads.astype(np.int64), times)]
                kept = part.drop_columns(["a", "b"])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, *map(pa.array, sums)], [*kept.schema.names, "n_best", "count_sum"])

    return Alignment(linked.mapInArrow(
        score, "doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, "
               "n_best long, count_sum long"), pairs)
