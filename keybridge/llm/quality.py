"""A quality classifier learned from trusted good texts and unlabelled web texts alone.

No bad example is needed. The risk on bad texts is what the unlabelled texts show beyond their share of
good ones (the class prior, which is estimated first). On finite data that difference can turn negative
and the model would overfit; the non-negative estimator then takes a step back from that part instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from keybridge.llm.columns import add_columns

#: Most trusted and most unlabelled texts that the model is fitted to.
SAMPLE = 12_000

_LETTERS = bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B))
_CLASSES = np.zeros((9, 256))
for _k, _bytes in enumerate((*_LETTERS, b"0123456789", b" \t", b"\n\r", b".,;:'\"-()?", b"!", b"#$%&*+/<=>@\\^_`{|}~[]")):
    _CLASSES[_k, list(_bytes)] = 1
_CLASSES[8, 0x80:] = 1


def describe(text: bytes) -> np.ndarray:
    """What a text looks like, whatever its language: kinds of characters, word lengths and repetition."""
    data = np.frombuffer(text, dtype=np.uint8)
    size = max(1, len(data))
    shares = _CLASSES @ np.bincount(data, minlength=256) / size
    words = text.split()
    count = max(1, len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) if words else np.zeros(1, np.int64)
    different = len(set(words))
    lines = [x for x in text.split(b"\n") if x]
    again = sum(a == b for a, b in zip(words, words[1:], strict=False))
    upper = sum(map(bytes.isupper, words))
    rare = lambda x: np.log(x + 1e-3)  # a small share of something odd tells as much as a large one
    return np.array(
        [
            *map(rare, shares), np.log1p(len(words)), lengths.mean(), lengths.std(), rare(again / count), rare(upper / count),
            different / count ** 0.85, rare(1 - len(set(lines)) / max(1, len(lines))), np.log1p(size / max(1, len(lines))),
            rare((lengths > 25).mean()), float(not words),
        ],
        dtype=np.float32,
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class Model:
    """A network with one hidden layer over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        return _sigmoid(self._forward(np.clip((x - self.mean) / self.scale, -8, 8))[1])

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.weights
        hidden = np.tanh(x @ a + b)
        return hidden, hidden @ c + d[0]

    def gradient(self, x: np.ndarray, target: float, weight: float) -> tuple[float, list[np.ndarray]]:
        """Mean logistic loss of calling all of x `target` (1 or -1), times weight, and its gradient."""
        hidden, out = self._forward(x)
        loss = np.logaddexp(0, -target * out)
        slope = -target * _sigmoid(-target * out) * weight / len(x)
        inner = np.outer(slope, self.weights[2]) * (1 - hidden**2)
        return float(loss.mean() * weight), [x.T @ inner, inner.sum(axis=0), hidden.T @ slope, np.array([slope.sum()])]


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, seed: int = 7) -> Model:
    """Minimises the non-negative risk: prior * R(good as good) + max(0, R(unlabelled as bad) - prior * R(good as bad))."""
    both = np.concatenate((good, unlabelled)).astype(np.float64)
    rng, width = np.random.default_rng(seed), 24
    model = Model(both.mean(axis=0), both.std(axis=0) + 1e-6, [
        rng.normal(0, 1 / np.sqrt(both.shape[1]), (both.shape[1], width)), np.zeros(width), rng.normal(0, 1 / np.sqrt(width), width), np.zeros(1),
    ])
    good, unlabelled = (np.clip((x - model.mean) / model.scale, -8, 8) for x in (good, unlabelled))
    first, second = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    for step in range(1, steps + 1):
        p, u = (x[rng.integers(0, len(x), 512)] for x in (good, unlabelled))
        _, as_good = model.gradient(p, 1, prior)
        risk_u, u_bad = model.gradient(u, -1, 1)
        risk_p, p_bad = model.gradient(p, -1, prior)
        if risk_u - risk_p >= 0:
            slopes = [a + b - c for a, b, c in zip(as_good, u_bad, p_bad, strict=True)]
        else:
            slopes = [c - b for b, c in zip(u_bad, p_bad, strict=True)]
        rate = 0.01 if step < steps * 0.7 else 0.002
        for w, g, m, v in zip(model.weights, slopes, first, second, strict=True):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled.

    A model that tells the two samples apart is fitted to one half of each. Among the texts it finds most
    typical of the good ones, hardly any are bad; how much rarer they are in the other half of the
    unlabelled texts than in that of the good ones is the share.
    """
    apart = fit(good[::2], unlabelled[::2], 0.5, steps=1500)
    p, u = apart.score(good[1::2]), apart.score(unlabelled[1::2])
    ratios = []
    for t in np.quantile(p, np.linspace(0, 0.5, 11)):
        share = (p >= t).mean()
        margin = 1 / np.sqrt(max(1, len(p))) + 1 / np.sqrt(max(1, len(u)))
        ratios.append(((u >= t).mean() + margin / 4) / share)
    return float(np.clip(min(ratios), 0.05, 0.98))


def train(docs: DataFrame, trusted: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE) -> Model | None:
    """A model from the documents that may_learn admits; trusted: the ids of good ones, the others are unlabelled.

    At most `sample` documents of either kind are used, chosen by a hash of their ids. None if either kind
    has fewer than four. Null texts count as empty; documents without an id teach nothing.
    """
    known = trusted.select(id_column).distinct().withColumn("_good", F.lit(True))
    ids = docs.where(may_learn & F.col(id_column).isNotNull()).select(id_column).distinct().join(known, id_column, "left")
    first = lambda part: part.orderBy(F.xxhash64(id_column), id_column).limit(sample)
    picked = first(ids.where("_good")).union(first(ids.where("_good is null")))  # at most 2 * sample ids, so safe to broadcast
    rows = docs.select(id_column, text_column).join(F.broadcast(picked), id_column).select(text_column, "_good")

    def step(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array([describe(t).tolist() for t in texts], pa.list_(pa.float32()))]

    found = add_columns(rows, text_column, step, T.StructType().add("features", T.ArrayType(T.FloatType()))).select("_good", "features").toPandas()
    good, unlabelled = (found["features"][found["_good"].notna() == kind].to_list() for kind in (True, False))
    if len(good) < 4 or len(unlabelled) < 4:
        return None
    good, unlabelled = (np.stack(sorted(x, key=tuple)).astype(np.float64) for x in (good, unlabelled))
    rng = np.random.default_rng(len(good))
    good, unlabelled = rng.permutation(good), rng.permutation(unlabelled)
    return fit(good, unlabelled, estimate_prior(good, unlabelled))


def score(docs: DataFrame, model: Model | None, text_column: str = "text") -> DataFrame:
    """docs with column score, from 0 to 1: how likely each whole text is good. Without a model every text gets 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(texts: list[bytes]) -> list[pa.Array]:
        if shared.value is None:
            return [pa.array(np.full(len(texts), 0.5))]
        return [pa.array(shared.value.score(np.stack([describe(t) for t in texts]).astype(np.float64)))]

    return add_columns(docs, text_column, step, T.StructType().add("score", "double"))
