"""Document quality by attention over passages (multiple-instance learning).

Labels say whether a document is good, not which part makes it so.  Every
passage of a text is encoded as a small vector, a gated attention layer weighs
the passages, and the weighted mean decides.  Encoder, attention and decision
are learned together from document labels alone.

A passage's features describe its texture, in any language: kinds of
characters, repetition of words, and hashed pairs of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_BYTES = 512
BYTE_PAIRS = 64            # hashed pairs of neighbouring bytes
TRAINING_DOCUMENTS = 6000  # the most labelled documents that the driver learns from
TRAINING_PASSAGES = 256    # of each training document; scoring reads every passage

_KINDS = 10


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, 9)                 # control characters
    kinds[ord("a"):ord("z") + 1] = 0
    kinds[ord("A"):ord("Z") + 1] = 1
    kinds[ord("0"):ord("9") + 1] = 2
    kinds[32], kinds[10] = 3, 4
    kinds[[ord(c) for c in ".,;:'\"()-"]] = 5
    kinds[[ord(c) for c in "!?"]] = 6
    kinds[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 7
    kinds[128:] = 8
    return kinds


_KIND = _kind_of_byte()
FEATURES = _KINDS + BYTE_PAIRS + 3


def passage_features(text: str | None) -> np.ndarray:
    """One row of features per passage; an empty or null text has one passage."""
    data = (text or "").encode("utf-8", "replace")
    count = max(1, -(-len(data) // PASSAGE_BYTES))
    octets = np.frombuffer(data, np.uint8)
    passage = np.arange(len(octets)) // PASSAGE_BYTES
    kinds = np.bincount(passage * _KINDS + _KIND[octets], minlength=count * _KINDS)
    pair = (octets[:-1].astype(np.int64) * 31 + octets[1:]) * 40503 // 64 % BYTE_PAIRS
    pairs = np.bincount(passage[1:] * BYTE_PAIRS + pair, minlength=count * BYTE_PAIRS)
    out = np.zeros((count, FEATURES), np.float32)
    size = np.maximum(1, np.bincount(passage, minlength=count))[:, None]
    out[:, :_KINDS] = np.sqrt(kinds.reshape(count, -1) / size)
    out[:, _KINDS:_KINDS + BYTE_PAIRS] = np.sqrt(pairs.reshape(count, -1) / size)
    seen: set[bytes] = set()
    for at in range(count):
        words = data[at * PASSAGE_BYTES:(at + 1) * PASSAGE_BYTES].split()
        if words:
            own = set(words)
            out[at, -3] = len(own) / len(words)
            out[at, -2] = len(own - seen) / len(own)
            out[at, -1] = min(1.0, len(words) / 100)
            seen |= own
    return out


class AttentionModel:
    """Gated attention over encoded passages, trained by Adam."""

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.weights = {"encode": draw(FEATURES, hidden), "shift": np.zeros(hidden),
                        "tanh": draw(hidden, gate), "sigmoid": draw(hidden, gate),
                        "attend": draw(gate, 1), "decide": draw(hidden, 1), "bias": np.zeros(1)}

    def _forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, {}
        f["x"] = (passages - self.mean) / self.scale
        f["h"] = np.maximum(0, f["x"] @ w["encode"] + w["shift"])
        f["t"] = np.tanh(f["h"] @ w["tanh"])
        f["s"] = 1 / (1 + np.exp(-f["h"] @ w["sigmoid"]))
        logit = (f["t"] * f["s"]) @ w["attend"]
        f["doc"] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(passages))))
        weight = np.exp(logit - np.maximum.reduceat(logit, starts)[f["doc"]])
        f["a"] = weight / np.add.reduceat(weight, starts)[f["doc"]]
        f["z"] = np.add.reduceat(f["a"] * f["h"], starts)
        f["p"] = 1 / (1 + np.exp(-np.clip(f["z"] @ w["decide"] + w["bias"], -30, 30)))
        return f

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """The probability of the good label for each document's passages."""
        if not documents:
            return np.zeros(0)
        starts = np.cumsum([0] + [len(d) for d in documents[:-1]])
        return self._forward(np.concatenate(documents), starts)["p"][:, 0]

    def _gradients(self, f: dict[str, np.ndarray], starts: np.ndarray,
                   labels: np.ndarray) -> dict[str, np.ndarray]:
        w, doc = self.weights, f["doc"]
        error = (f["p"] - labels[:, None]) / len(labels)
        dz = error @ w["decide"].T
        dh = f["a"] * dz[doc]
        da = (f["h"] * dz[doc]).sum(axis=1, keepdims=True)
        dlogit = f["a"] * (da - np.add.reduceat(f["a"] * da, starts)[doc])
        dgate = dlogit @ w["attend"].T
        dt, ds = dgate * f["s"] * (1 - f["t"] ** 2), dgate * f["t"] * f["s"] * (1 - f["s"])
        dh = (dh + dt @ w["tanh"].T + ds @ w["sigmoid"].T) * (f["h"] > 0)
        return {"encode": f["x"].T @ dh, "shift": dh.sum(axis=0), "tanh": f["h"].T @ dt,
                "sigmoid": f["h"].T @ ds, "attend": (f["t"] * f["s"]).T @ dlogit,
                "decide": f["z"].T @ error, "bias": error.sum(axis=0)}

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, epochs: int = 12,
            batch: int = 64, rate: float = 0.01, seed: int = 5) -> "AttentionModel":
        rng = np.random.default_rng(seed)
        everything = np.concatenate(documents)
        self.mean, self.scale = everything.mean(axis=0), everything.std(axis=0) + 0.01
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(documents))
            for at in range(0, len(order), batch):
                own = order[at:at + batch]
                parts = [documents[i] for i in own]
                starts = np.cumsum([0] + [len(d) for d in parts[:-1]])
                gradients = self._gradients(
                    self._forward(np.concatenate(parts), starts), starts, labels[own])
                step += 1
                for k, g in gradients.items():
                    g = g + 1e-4 * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    pace = rate * (1 - epoch / epochs) / (1 - 0.9 ** step)
                    self.weights[k] -= pace * first[k] / (
                        np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return self


def _spread(passages: np.ndarray) -> np.ndarray:
    """At most ``TRAINING_PASSAGES`` of a document's passages, evenly spaced."""
    if len(passages) <= TRAINING_PASSAGES:
        return passages
    return passages[np.linspace(0, len(passages) - 1, TRAINING_PASSAGES).astype(int)]


def learn_quality(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0/1).

    It learns from ``TRAINING_DOCUMENTS`` labelled documents at most, chosen by
    the hash of their ids, and from ``TRAINING_PASSAGES`` of each, so what the driver
    holds is bounded; executors compute the features.  Null labels teach
    nothing; without any labels the model scores every text by chance.
    """
    chosen = (labels.where("quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id", F.lit("train")), "doc_id").limit(TRAINING_DOCUMENTS))

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([_spread(passage_features(t)).ravel() for t in texts])

    rows = (docs.join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", features("text").alias("features"))
            .toPandas().sort_values("doc_id"))
    model = AttentionModel()
    if len(rows):
        parts = [np.asarray(f, np.float32).reshape(-1, FEATURES) for f in rows["features"]]
        model.fit(parts, rows["quality"].to_numpy(float))
    return model


def quality_of(docs: DataFrame, model: AttentionModel, text: str = "text") -> Column:
    """The score, 0 to 1, of a text column; null and empty texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = [shared.value.score([passage_features(t) for t in texts.iloc[i:i + 256]])
                   for i in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return score(docs[text])
