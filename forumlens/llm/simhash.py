"""Near-duplicate documents: fingerprints a few bits apart.

A document's fingerprint has a bit set where most of its word shingles' hashes
have it, so texts that share most shingles get fingerprints that differ in few
bits.  Pairs within a distance are found with vantage-point trees: a node
splits fingerprints by their distance to one of them, and the triangle
inequality says which can have a neighbour across the boundary; only those go
to both sides.  Every close pair therefore meets in some leaf, however the
data are spread, and no leaf is compared with another.

The upper tree is built from a bounded sample and deals fingerprints into
shards; each shard grows its own lower tree.  A shard reports a spanning set of
links, not all pairs, so a large group of near copies stays cheap to store.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.components import component_labels, connected_components
from forumlens.llm.staging import stage_table

HASH_SEED = 42
SAMPLE_FINGERPRINTS = 20_000   # the upper tree's sample; a fixed bound at any size
SHARD_FINGERPRINTS = 1 << 18   # fingerprints that one shard should hold: two megabytes
LEAF_FINGERPRINTS = 512        # compared with each other directly
CHOICE_FINGERPRINTS = 2048     # looked at to choose a vantage point


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text.

    ASCII letters are lower-cased and words split at ASCII white space.  A
    text with fewer words than a shingle is one shingle; one without words, or
    null, has fingerprint zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=">u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(octets), 255):  # 255 ones still fit a byte
        ones += np.add.reduce(np.unpackbits(octets[start:start + 255], axis=1), dtype=np.uint8)
    majority = np.packbits(2 * ones > len(octets))
    return int(majority.view(">i8")[0])


class Node(NamedTuple):
    """Fingerprints up to ``near`` bits from ``vantage`` go left, others right."""

    vantage: np.uint64
    near: int
    left: "Node | int"
    right: "Node | int"


def _split(prints: np.ndarray, radius: int, vantage: np.uint64, near: int) -> tuple:
    """Members of both sides; those that may have neighbours across are in both."""
    distance = np.bitwise_count(prints ^ vantage)
    over = radius // 2
    return distance <= near + over, distance > near - (radius - over)


def _choose(prints: np.ndarray, radius: int, rng: np.random.Generator) -> tuple | None:
    """A vantage point and boundary that shrink both sides, or None."""
    best, over = None, radius // 2
    if len(prints) > CHOICE_FINGERPRINTS:
        prints = rng.choice(prints, CHOICE_FINGERPRINTS, replace=False)
    for vantage in rng.choice(prints, min(2, len(prints)), replace=False):
        # How many lie up to each distance, from below zero to beyond 64.
        up_to = np.cumsum(np.bincount(np.bitwise_count(prints ^ vantage) + radius, minlength=65 + 2 * radius))
        near = np.arange(65)
        left, right = up_to[near + over + radius], len(prints) - up_to[near + over]
        larger = np.maximum(left, right)
        cost = np.where(larger < 0.9 * len(prints), left + right + larger, np.inf)
        at = int(np.argmin(cost))
        if np.isfinite(cost[at]) and (best is None or cost[at] < best[0]):
            best = cost[at], vantage, at
    return best and best[1:]


def build_tree(sample: np.ndarray, radius: int, leaf_size: float) -> tuple[Node | int, int]:
    """The upper tree over a sample, with numbered leaves, and their number."""
    rng, leaves = np.random.default_rng(7), [0]

    def grow(prints: np.ndarray) -> Node | int:
        choice = _choose(prints, radius, rng) if len(prints) > leaf_size else None
        if choice is None:
            leaves[0] += 1
            return leaves[0] - 1
        left, right = _split(prints, radius, *choice)
        return Node(*choice, grow(prints[left]), grow(prints[right]))

    return grow(sample), leaves[0]


def route(tree: Node | int, prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, positions) for every leaf that some of ``prints`` reach."""
    todo = [(tree, np.arange(len(prints)))]
    while todo:
        node, at = todo.pop()
        if not len(at):
            continue
        if isinstance(node, Node):
            left, right = _split(prints[at], radius, node.vantage, node.near)
            todo += [(node.left, at[left]), (node.right, at[right])]
        else:
            yield node, at


def _leaf_labels(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a leaf the first position reachable in the leaf."""
    label = np.arange(len(prints))
    for start in range(0, len(prints), LEAF_FINGERPRINTS):
        block = prints[start:start + LEAF_FINGERPRINTS]
        i, j = np.nonzero(np.bitwise_count(block[:, None] ^ prints[None, start:]) <= radius)
        own = label[start + i] != label[start + j]
        if own.any():
            members = np.arange(len(prints))
            label = component_labels(len(prints), np.concatenate([members, start + i[own]]),
                                     np.concatenate([label, start + j[own]]))
    return label


def close_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first position reachable over close pairs.

    Each leaf names one link per member, and all links are joined at the end.
    """
    rng, links = np.random.default_rng(7), [np.zeros((2, 0), np.int64)]
    todo = [np.arange(len(prints))]
    while todo:
        at = todo.pop()
        choice = _choose(prints[at], radius, rng) if len(at) > LEAF_FINGERPRINTS else None
        if choice is not None:
            left, right = _split(prints[at], radius, *choice)
            todo += [at[left], at[right]]
            continue
        label = _leaf_labels(prints[at], radius)
        member = np.flatnonzero(label != np.arange(len(at)))
        if len(member):
            links.append(np.stack([at[member], at[label[member]]]))
    return component_labels(len(prints), *np.concatenate(links, axis=1))


def fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs`` (doc_id, text)."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprints(F.col("text").cast("binary")).alias("fingerprint"))


def link_fingerprints(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the ``id`` of fingerprints up to ``max_bits`` apart.

    ``classes`` has one row per distinct fingerprint.  The links connect
    exactly what all close pairs would connect.
    """
    total = classes.count()
    fraction = min(1.0, SAMPLE_FINGERPRINTS / max(total, 1))
    # Hash order makes the sample the same in every run.
    sample = (classes.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000))
                            < int(fraction * 1_000_000) + 1)
              .select("fingerprint").limit(2 * SAMPLE_FINGERPRINTS).toPandas()["fingerprint"])
    prints = np.sort(sample.to_numpy(np.int64)).view(np.uint64)
    tree, _ = build_tree(prints, max_bits, SHARD_FINGERPRINTS * max(fraction, 1e-9))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for shard, at in route(tree, own, max_bits):
                yield batch.iloc[at].assign(shard=shard)

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id")
        ids = shard["id"].to_numpy()
        label = close_groups(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), max_bits)
        member = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[member], "b": ids[label[member]]})

    dealt = classes.select("id", "fingerprint").mapInPandas(
        deal, "id long, fingerprint long, shard int")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    ``component_id`` is the lowest doc_id reachable over fingerprints up to
    ``max_bits`` apart.  Null and empty texts share fingerprint zero and are
    linked like any others.  Rows that repeat an id are kept; a row without an
    id gets the group of its fingerprint.
    """
    prints = stage_table(fingerprint_documents(docs, shingle_words), "fingerprints")
    classes = stage_table(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-classes")
    groups = connected_components(link_fingerprints(classes.where("id is not null"), max_bits))
    grouped = (classes.join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(grouped, "fingerprint", "left")
            .select("doc_id", "fingerprint", "component_id"))
