"""Shards against plain best-fit-decreasing, one group at a time."""

import random
from collections import Counter

import pytest

from forumlens.llm import sharding


def plain_bins(sizes, capacity):
    """Remaining room of every bin after packing the sizes one by one."""
    room = []
    for size in sorted(sizes, reverse=True):
        fits = [r for r in room if r >= size]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) - size)
        else:
            room.append(max(capacity, size) - size)
    return sorted(room)


@pytest.mark.parametrize("seed", range(8))
def test_equal_sizes_are_placed_as_if_one_by_one(seed):
    rng = random.Random(seed)
    sizes = [int(1 + 40 * rng.paretovariate(1.2)) for _ in range(300)]
    capacity = max(sum(sizes) // 7, 60)
    counted = sorted(Counter(sizes).items(), reverse=True)
    placed = sharding.best_fit_decreasing(counted, capacity)
    used = Counter()
    for (size, count), taken in zip(counted, placed):
        assert sum(number for _, number in taken) == count
        for at, number in taken:
            used[at] += size * number
    assert sorted(max(capacity, u) - u if u <= capacity else 0 for u in used.values()) == \
        plain_bins(sizes, capacity)


@pytest.mark.parametrize("precision", [4, 4096])
def test_shards_are_nearly_equal_and_keep_copies_together(spark, documents, monkeypatch, precision):
    monkeypatch.setattr(sharding, "PRECISION", precision)
    rng = random.Random(1)
    texts = ["é" * int(5 * rng.paretovariate(1.5)) + str(i) for i in range(2000)]
    texts += ["the same text"] * 300 + [None, ""] * 5
    rows = sharding.assign_shards(documents(texts), shards=8).collect()
    assert len(rows) == len(texts)
    filled, homes = Counter(), {}
    for r in rows:
        text = texts[r["doc_id"] - 1] or ""
        assert r["size"] == len(text.encode()) + 1
        filled[r["shard"]] += r["size"]
        homes.setdefault(text, set()).add(r["shard"])
    assert set(filled) == set(range(8)) and all(len(h) == 1 for h in homes.values())
    assert max(filled.values()) - min(filled.values()) < (0.01 if precision > 4 else 0.1) * sum(filled.values()) / 8
    for shard in range(8):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(
            range(sum(r["shard"] == shard for r in rows)))


def test_empty_table(documents):
    assert sharding.assign_shards(documents([])).collect() == []
