"""Near-duplicate embeddings through spherical-cap filters.

A filter is a direction; it catches the vectors inside a cap around it.  Two
vectors at a high cosine fall into many caps together, unrelated ones hardly
ever, so only vectors that share a cap are compared.  Directions form a random
product code: the space, rotated at random, is cut in two halves, each with its
own code words, and every pair of words is a filter.  That makes millions of
filters from a few hundred words, and a vector's filters are decoded from the
two short lists of its inner products.

The filters of one code lie unevenly, and some vectors fall into none.  So there
are several codes, each with its own rotation, and a pair's chances in them are
independent.  The smaller the caps, the more codes it takes: their number is set
so that a pair at the lowest linked cosine misses them all with a probability of
at most ``MISSED``, however many vectors there are.

The number of filters follows the number of vectors, so a cap stays small.
Where one is crowded all the same, its members are dealt into blocks and every
two blocks meet in a task of their own.  Exact copies travel as one vector with
a weight, pairs that share several caps are counted in the first only, and a
task reports counts and a spanning set of links rather than pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.components import component_labels, connected_components
from forumlens.llm.staging import stage_table

CAP_SHARE = 192       # vectors of one label that a cap should catch
CAPS_PER_VECTOR = 3   # caps of one code that a vector falls into, on average
MISSED = 0.001        # chance that two vectors at the lowest linked cosine share no cap
TRIALS = 2000         # random pairs by which a code's own chance is measured
MOST_WORDS = 4096     # so that a cap's number fits 32 bits
SLICE = 512           # vectors whose caps are listed at a time
BLOCK = 1024          # members of one cap that are compared at a time


class ProductCodes:
    """The filters for one dimension: pairs of lists of code words and a threshold."""

    def __init__(self, dimension: int, vectors: int, cosine: float, seed: int = 11) -> None:
        self._rng = np.random.default_rng([seed, dimension])
        self.dimension, self.half = dimension, (dimension + 1) // 2
        chance = min(0.2, CAP_SHARE / max(vectors, 1))
        self._set_share(chance)
        # In few dimensions the products have no such tail, and caps must be wider.
        while (missed := self._missed_by_one(cosine)) > 0.9:
            chance = min(2 * chance, (1 + chance) / 2)
            self._set_share(chance)
        needed = max(1, int(np.ceil(np.log(MISSED) / np.log(missed))))
        self.codes = self.codes[:needed] + [self._code() for _ in range(needed - len(self.codes))]

    def _set_share(self, chance: float) -> None:
        """Four codes of which each filter catches this share of all vectors."""
        self.words = min(MOST_WORDS, max(4, int(np.ceil((CAPS_PER_VECTOR / chance) ** 0.5))))
        # The sum of the two products is near normal with variance 2 / dimension.
        self.threshold = NormalDist().inv_cdf(1 - chance) * (2 / self.dimension) ** 0.5
        self.codes = [self._code() for _ in range(4)]

    def _code(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A rotation and the code words of both halves."""
        rotation = np.linalg.qr(self._rng.normal(size=(self.dimension, self.dimension)))[0]
        halves = [self._rng.normal(size=(self.words, size))
                  for size in (self.half, self.dimension - self.half)]
        return rotation, *(words / np.maximum(np.linalg.norm(words, axis=1), 1e-12)[:, None]
                           for words in halves)

    def _missed_by_one(self, cosine: float) -> float:
        """The chance, rather too high than too low, that two vectors at this
        cosine share no cap of one code."""
        one, other = self._rng.normal(size=(2, TRIALS, self.dimension))
        one /= np.linalg.norm(one, axis=1)[:, None]
        other -= (one * other).sum(axis=1)[:, None] * one
        other /= np.maximum(np.linalg.norm(other, axis=1), 1e-12)[:, None]
        other = cosine * one + max(0.0, 1 - cosine ** 2) ** 0.5 * other
        missed = 0
        for at in range(len(self.codes)):
            part = slice(at, None, len(self.codes))
            missed += sum(not np.intersect1d(a, b, assume_unique=True).size for a, b in zip(
                self._decode_one(at, one[part]), self._decode_one(at, other[part])))
        return (missed + 2 * (missed + 1) ** 0.5) / TRIALS

    def _decode_one(self, at: int, units: np.ndarray) -> Iterator[np.ndarray]:
        rotation, *words = self.codes[at]
        turned = units @ rotation
        first = turned[:, :self.half] @ words[0].T
        second = turned[:, self.half:] @ words[1].T
        for a, b in zip(first, second):
            i = np.flatnonzero(a >= self.threshold - b.max())
            j = np.flatnonzero(b >= self.threshold - a.max())
            x, y = np.nonzero(a[i, None] + b[None, j] >= self.threshold)
            yield (at * self.words + i[x]) * self.words + j[y]

    def decode(self, units: np.ndarray) -> Iterator[np.ndarray]:
        """For each unit vector the numbers of all filters above the threshold, in order."""
        for caps in zip(*(self._decode_one(at, units) for at in range(len(self.codes)))):
            yield np.concatenate(caps).astype(np.int64)


@cache
def product_codes(dimension: int, vectors: int, cosine: float) -> ProductCodes:
    """The filters, made once in every process."""
    return ProductCodes(dimension, vectors, cosine)


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``keys``, one frame per key, whatever the batches' ends."""
    kept = None
    for batch in batches:
        rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        if not len(rows):
            continue
        values = rows[keys].to_numpy()
        ends = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        starts = np.concatenate([[0], ends])
        for start, end in zip(starts[:-1], starts[1:]):
            yield rows.iloc[start:end]
        kept = rows.iloc[starts[-1]:]
    if kept is not None:
        yield kept


def _packed(vectors: np.ndarray) -> list[bytes]:
    """Each vector's numbers, in single precision where that loses nothing."""
    with np.errstate(over="ignore"):
        singles = vectors.astype(np.float32)
    exact = (singles == vectors).all(axis=1)
    return [(single if same else double).tobytes()
            for single, double, same in zip(singles, vectors, exact)]


def _unpacked(packed: pd.Series, dimension: int) -> np.ndarray:
    return np.stack([np.frombuffer(v, np.float32 if len(v) == 4 * dimension else np.float64)
                     for v in packed]).astype(np.float64)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1)[:, None]  # squares stay finite
    return scaled / np.linalg.norm(scaled, axis=1)[:, None]


def _compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame | None:
    """Counts and links among one cap's members, or between two of its blocks."""
    ids, weight = rows["id"].to_numpy(), rows["copies"].to_numpy()
    units = _units(_unpacked(rows["vector"], rows["dimension"].iloc[0]))
    near = np.triu(units @ units.T >= cosine, 1)
    block, (low, high) = rows["block"].to_numpy(), rows[["low", "high"]].to_numpy()[0]
    if low != high:  # each block is compared with itself elsewhere
        near &= block[:, None] != block[None, :]
    if not near.any():
        return None
    involved = np.flatnonzero(near.any(axis=0) | near.any(axis=1))
    earlier = [np.frombuffer(caps, np.uint32) for caps in rows["earlier"].iloc[involved]]
    member = np.repeat(involved, [len(e) for e in earlier])
    cap = np.concatenate(earlier)
    order = np.argsort(cap, kind="stable")
    cap, member = cap[order], member[order]
    for together in np.split(member, np.flatnonzero(np.diff(cap)) + 1):
        if len(together) > 1:  # an earlier cap has counted these pairs
            near[np.ix_(together, together)] = False
    i, j = np.nonzero(near)
    links = np.bincount(i, weight[j], len(ids)) + np.bincount(j, weight[i], len(ids))
    root = component_labels(len(ids), i, j)
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found].astype(np.int64),
                         "root": ids[root[found]]})


def link_embeddings(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors``.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label``; other columns are ignored.  Vectors are linked if their labels
    are equal and not null, their lengths are equal, and their cosine, in
    double precision, is at least ``cosine``.  ``n_links`` counts the others
    linked directly and ``component_id`` is the lowest vec_id reachable.  A
    vector that is null, empty or zero, or has a null or non-finite component,
    links with nothing.  Every link found is real; one is missed with a
    probability of at most ``MISSED``, where two vectors share no cap.
    """
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    typed = vectors.select("vec_id", F.col("label").cast("string").alias("label"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
    rows = stage_table(
        typed.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding")),
        "vectors")
    classes = stage_table(
        rows.where("embedding is not null").groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    sizes = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimension, same in batch.groupby(batch["embedding"].map(len)):
                for first in range(0, len(same), SLICE):
                    part = same.iloc[first:first + SLICE]
                    vectors = np.stack(part["embedding"].to_list()).astype(np.float64)
                    caps = [c.astype(np.uint32) for c in
                            product_codes(dimension, sizes, cosine).decode(_units(vectors))]
                    at = np.repeat(np.arange(len(part)), [len(c) for c in caps])
                    yield pd.DataFrame({
                        "cap": np.concatenate(caps).astype(np.int64),
                        "label": part["label"].to_numpy()[at], "dimension": dimension,
                        "id": part["id"].to_numpy()[at], "copies": part["copies"].to_numpy()[at],
                        "vector": pd.Series(_packed(vectors), dtype=object).to_numpy()[at],
                        "earlier": [c[:n].tobytes() for c in caps for n in range(len(c))]})

    key = ["label", "dimension", "cap"]
    caught = stage_table(classes.select("id", "label", "copies", "embedding").mapInPandas(
        decode, "cap long, label string, dimension int, id long, copies long, "
                "vector binary, earlier binary"), "caps")
    crowded = caught.groupBy(*key).count().where(F.col("count") > BLOCK) \
        .select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    dealt = (caught.join(crowded, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other"))
             .withColumn("high", F.greatest("block", "other")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in _runs(batches, [*key, "low", "high"]):
            if len(run) > 1 and (found := _compare(run, cosine)) is not None:
                yield found

    order = [*key, "low", "high"]
    found = stage_table(
        dealt.select(*order, "block", "id", "copies", "vector", "earlier")
        .repartition(*order).sortWithinPartitions(*order)
        .mapInPandas(compare, "id long, links long, root long"), "vector-links")
    groups = connected_components(found.select("id", "root"))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.join(linked, "id", "left").join(groups.toDF("id", "component"), "id", "left")
             .select("label", "embedding",
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(known, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
