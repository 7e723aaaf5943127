"""The word-pair model against a plain version with dictionaries."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from forumlens.llm import language_model, sorted_arrays

END = None   # the end token of the plain version


def plain_tokens(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [re.sub("[A-Z]", lambda letter: letter[0].lower(), w) for w in words] + [END]


class PlainModel:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            tokens = plain_tokens(text)
            self.words.update(tokens)
            self.pairs.update(zip([END, *tokens], tokens))
        self.before = Counter(w for _, w in self.pairs)
        self.pair_gives = self.discounts(self.pairs)
        self.word_gives = self.discounts(self.before)

    @staticmethod
    def discounts(counts):
        n = Counter(counts.values())
        if not all(n[k] for k in (1, 2, 3, 4)):
            return 0.5, 1.0, 1.5
        y = n[1] / (n[1] + 2 * n[2])
        raw = 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]
        return tuple(min(max(d, 0.01), k - 0.01) for k, d in enumerate(raw, 1))

    def lower(self, word):
        kinds = len(self.pairs)
        spare = sum(self.word_gives[min(c, 3) - 1] for c in self.before.values()) / kinds
        own = self.before[word]
        return (own - (self.word_gives[min(own, 3) - 1] if own else 0)) / kinds + spare / (len(self.words) + 1)

    def probability(self, before, word):
        if not self.words[before]:
            return self.lower(word)
        follow = [c for (v, _), c in self.pairs.items() if v == before]
        own = self.pairs[before, word]
        seen = own - self.pair_gives[min(own, 3) - 1] if own else 0
        held = sum(self.pair_gives[min(c, 3) - 1] for c in follow)
        return (seen + held * self.lower(word)) / sum(follow)


@pytest.fixture
def texts():
    rng = random.Random(3)
    return [" ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(40)))
            for _ in range(60)] + [None, "", " \t\n", "W1 w1\x0bW1", "ß É é", "W1 " * 3000]


@pytest.mark.parametrize("shard_bytes", [200, 1 << 20])
def test_scores_equal_the_plain_model(documents, texts, monkeypatch, shard_bytes):
    monkeypatch.setattr(language_model, "SHARD_BYTES", shard_bytes * 10)
    monkeypatch.setattr(language_model, "SLICE_BYTES", 500)
    model = language_model.learn_model(documents(texts).repartition(3))
    plain = PlainModel(texts)
    assert model.words.totals["count"] == sum(plain.words.values())
    unseen = ["w1 never W2", "never never", "w3"]
    rows = {r["doc_id"]: r for r in
            language_model.score_texts(documents(texts + unseen), model).collect()}
    total, distinct = sum(plain.words.values()), len(plain.words)
    for n, text in enumerate(texts + unseen, 1):
        tokens = plain_tokens(text)
        base = sum(math.log10((plain.words[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        score = sum(math.log10(plain.probability(*pair)) for pair in zip([END, *tokens], tokens))
        assert rows[n]["n_tokens"] == len(tokens)
        assert rows[n]["n_known"] == sum(plain.words[t] > 0 for t in tokens)
        assert rows[n]["base_score"] == pytest.approx(base, rel=1e-9)
        assert rows[n]["score"] == pytest.approx(score, rel=1e-9)


def test_probabilities_sum_to_one(texts):
    plain = PlainModel(texts)
    for before in ("w1", "w2", END):
        whole = sum(plain.probability(before, w) for w in [*plain.words, "never"])
        assert whole == pytest.approx(1)


def test_nothing_to_learn_from_and_nothing_to_score(documents):
    model = language_model.learn_model(documents([]))
    rows = language_model.score_texts(documents(["one word", None]), model).collect()
    assert [r["n_known"] for r in rows] == [0, 0] and all(r["score"] == 0 for r in rows)
    assert language_model.score_texts(documents([]), model).collect() == []


def test_sorted_arrays_find_every_key(spark):
    rows = [(7 * n % 1000, n) for n in range(1, 1000)] * 2
    stored = sorted_arrays.store_sorted(
        spark.createDataFrame(rows, "key long, count long"), 1000, 7, "numbers")
    found = stored.find(np.arange(-1, 1001))
    expected = dict(rows)
    assert found["count"].tolist() == [2 * expected.get(k, 0) for k in range(-1, 1001)]
    places = found["place"][found["place"] >= 0]
    assert places.tolist() == list(range(999)) and found["place"][1] == -1
