"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Nobody confirms that a text is harmless, so the classifier learns from positive
and unlabelled examples: the risk on negatives is what remains of the risk on
unlabelled texts after the positives' share, given by the class prior, is
taken off. Where that estimate falls below zero, the model overfits, and the
step goes the other way (non-negative risk). The model is linear on words and
word beginnings: whether a text has them, has them repeatedly, and whether they
make up a notable part of it. A beginning that clean texts use in passing can
mark toxic ones by its density.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 20
LEVELS = 3  # present, repeated, dense
DENSE = 0.01  # the part of a text's words from which on a repeated one is dense
_WORD = re.compile(r"[^\W_]+")
STEMS = (3, 5)


def _ids(word: str) -> list[int]:
    """The ids of a word and of its beginnings, which stand in for its inflected forms."""
    keys = (word, *(f"{word[:n]}-" for n in STEMS))
    return [zlib.crc32(x.encode("utf-8", "replace")) & ((1 << BITS) - 1) for x in keys]


class WordIds(dict):
    """The ids that each word adds to a text's, kept for words seen before; bounded in size."""

    def __init__(self, used: np.ndarray | None = None, most: int = 500_000):
        super().__init__()
        self.used, self.most = used, most

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.most:
            self.clear()
        ids = self[word] = tuple(i for i in set(_ids(word)) if self.used is None or self.used[i])
        return ids

    def of(self, text: str | None) -> np.ndarray:
        """The distinct ids of a text, case folded, once for each level they reach; without those that the model has no weight for."""
        found = _WORD.findall((text or "").lower())
        times: dict[int, int] = {}
        for word, n in Counter(found).items():
            for i in self[word]:
                times[i] = times.get(i, 0) + n
        ids, n = np.fromiter(times, np.int64, len(times)), np.fromiter(times.values(), np.int64, len(times))
        repeated = n > 1
        return np.concatenate([ids, ids[repeated] + (1 << BITS), ids[repeated & (n >= DENSE * len(found))] + (2 << BITS)])


def _flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows in one array, and the row of each."""
    return np.concatenate([np.empty(0, np.int64), *rows]), np.repeat(np.arange(len(rows)), [len(x) for x in rows])


def fit(
    positive: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    epochs: int = 40,
    batch: int = 1000,
    rate: float = 0.02,
    decay: float = 3e-3,
    seed: int = 5,
) -> tuple[np.ndarray, float]:
    """Weights by word id and the intercept of a logistic model with the least non-negative risk.

    Words found in fewer than five positives, or in fewer than 1% of them, get
    no weight. Steps shrink to nothing towards the end. Without positives or unlabelled rows the model is the prior.
    """
    prior = min(max(prior, 1e-4), 0.5)
    weights, start = np.zeros(LEVELS << BITS, np.float32), float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return weights, start
    seen = np.bincount(_flat(positive)[0], minlength=LEVELS << BITS)
    used = np.flatnonzero(seen >= max(min(5, len(positive)), 0.01 * len(positive)))
    place = np.full(LEVELS << BITS, -1, np.int64)
    place[used] = np.arange(len(used))
    narrow = lambda rows: [x[x >= 0] for x in (place[r] for r in rows)]
    positive, unlabelled = narrow(positive), narrow(unlabelled)

    rng = np.random.default_rng(seed)
    w = np.zeros(len(used) + 1)
    w[-1] = start
    m, v, step = np.zeros_like(w), np.zeros_like(w), 0
    steps = max(1, -(-len(unlabelled) // batch))
    for _ in range(epochs):
        for pick_u in np.array_split(rng.permutation(len(unlabelled)), steps):
            pick_p = rng.integers(0, len(positive), min(len(positive), batch))
            grads, risk = [], 0.0
            for rows, pick, sign in ((positive, pick_p, 1), (unlabelled, pick_u, 0)):
                ids, at = _flat([rows[i] for i in pick])
                p = 1 / (1 + np.exp(-np.clip(np.bincount(at, w[ids], len(pick)) + w[-1], -30, 30)))
                grad = lambda per_row, ids=ids, at=at: np.append(np.bincount(ids, per_row[at], len(used)), per_row.sum()) / len(per_row)
                if sign:  # as a positive, and as the negative it must not be counted as
                    grads += [prior * grad(p - 1), -prior * grad(p)]
                    risk += prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
                else:
                    grads += [grad(p)]
                    risk -= np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
            g = grads[0] + grads[1] + grads[2] if risk >= 0 else -(grads[1] + grads[2])
            g[:-1] += decay * w[:-1]
            step += 1
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            w -= rate * (1 - step / (epochs * steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights[used] = w[:-1]
    return weights, float(w[-1])


def _sample_ids(documents: DataFrame, ids: DataFrame, doc_id: str, most: int) -> list[np.ndarray]:
    """Word ids of ``most`` documents at most whose id is in ``ids``, picked by a hash of the id."""
    picked = ids.distinct().orderBy(F.xxhash64("id"), "id").limit(most)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = WordIds()
        for batch in batches:
            yield pd.DataFrame({"words": [np.sort(ids.of(x)).astype(np.int32).tobytes() for x in batch["text"]]})

    found = documents.join(F.broadcast(picked), documents[doc_id] == picked["id"]).select("text").mapInPandas(read, "words binary")
    return [np.frombuffer(r["words"], np.int32).astype(np.int64) for r in found.toLocalIterator()]


def scored(
    documents: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    most_positive: int = 4000,
    most_unlabelled: int = 12000,
) -> DataFrame:
    """One row per document: id and ``score``, the chance that its text is toxic.

    ``labels`` has (doc_id, toxic). Only rows with toxic 1 are used as examples;
    the share of ones among the labels is the class prior. The model is fitted
    on at most ``most_positive`` toxic documents and ``most_unlabelled`` of all
    documents, both picked by a hash of the id. A null text counts as empty. Repeated
    rows are scored one by one. Other columns are ignored.
    """
    known = labels.select(F.col(doc_id).alias("id"), "toxic").where("id is not null and toxic is not null")
    share = known.agg(F.avg("toxic").alias("p")).first()["p"]
    docs = documents.select(doc_id, "text")
    positive = _sample_ids(docs, known.where("toxic = 1").select("id"), doc_id, most_positive)
    unlabelled = _sample_ids(docs, docs.select(F.col(doc_id).alias("id")).where("id is not null"), doc_id, most_unlabelled)
    weights, start = fit(positive, unlabelled, share if share is not None else 0.01)
    model = documents.sparkSession.sparkContext.broadcast((weights, start))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w, b = model.value
        ids = WordIds((w.reshape(LEVELS, -1) != 0).any(axis=0))
        for batch in batches:
            logits = np.array([w[np.sort(ids.of(x))].sum(dtype=float) + b for x in batch["text"]])
            yield pd.DataFrame({doc_id: batch[doc_id], "score": 1 / (1 + np.exp(-np.clip(logits, -30, 30)))})

    return docs.mapInPandas(score, f"`{doc_id}` {docs.schema[doc_id].dataType.simpleString()}, score double")
