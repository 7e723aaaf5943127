"""How tightly sequences are packed, and texts that are hard to encode."""

import numpy as np
import pytest

from forumlens.llm import packing
from forumlens.llm.queries import read_vocabulary


def best_fit_count(lengths, capacity):
    """Sequences that plain best fit needs, longest piece first."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= n]
        if fitting:
            gaps.remove(min(fitting))
            gaps.append(min(fitting) - n)
        else:
            gaps.append(capacity - n)
    return len(gaps)


@pytest.mark.parametrize("seed", range(12))
def test_never_more_sequences_than_best_fit(seed):
    rng, capacity = np.random.default_rng(seed), 128
    lengths = np.minimum(1 + rng.gamma(1 + seed % 4, 12, 40 * (1 + seed)).astype(int), capacity)
    histogram = np.bincount(lengths, minlength=capacity + 1)
    plan = packing.plan_sequences(histogram)
    assert (plan.groupby("length")["ranks"].sum() == histogram[histogram > 0]).all()
    assert (plan.first_sequence + plan.ranks).max() <= best_fit_count(lengths, capacity)


def test_very_long_blank_run_is_packed(spark, documents):
    texts = [" " * 1_200_000 + "end", "short", None]
    rows = packing.pack_documents(documents(texts), read_vocabulary(), keep_ids=False).collect()
    # Each blank is a token, the last one but for the word's is followed by " end".
    assert sum(r["length"] for r in rows if r["doc_id"] == 1) == 1_200_000 - 1 + 1 + 1
    assert {r["doc_id"] for r in rows} == {1, 2, 3}
