"""Score texts with a hierarchical Pitman-Yor language model.

Words are dishes. Each word has a restaurant, which seats a customer for every
token that follows the word; each of its tables sends a customer to the
restaurant that all words share, whose tables draw from a uniform base. How many
tables the customers of a dish take is sampled by Gibbs sweeps: a sweep draws
the number of each pair of words anew, given the tables of all others as the
sweep before left them. A pair seen once has one table and needs no draw. The
tables are averaged over the last sweeps.

Texts are kept in chunks of a bounded number of tokens. A chunk asks for each of
its words and pairs once, so a frequent one costs one row per chunk.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import WordHashes, mixed
from tickwise.sources.sinks import materialize

CHUNK_TOKENS = 1_000_000
LEAF, ROOT = (0.8, 10.0), (0.6, 10.0)  # discount and strength of each level
BURN_IN, SAMPLES = 3, 4
EXACT = 200  # customers of a dish up to which the number of their tables is drawn from its exact distribution

END = b"\n"


def _pack(a: np.ndarray) -> bytes:
    return zlib.compress(a.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), kind)


def _chunks(docs: DataFrame) -> DataFrame:
    """Documents (doc, train, text) as chunks: each token as the place of its pair, with the word before it, in the chunk's own list of pairs."""
    id_type = docs.schema["doc"].dataType.simpleString()

    def chunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, rows, held = WordHashes(), [], 0

        def made() -> pd.DataFrame:
            ids, train, parts = zip(*rows, strict=True)
            lengths = np.array([len(x) for x in parts])
            found, place = np.unique(np.concatenate(parts), return_inverse=True)
            before = np.roll(place, 1)  # a text's first word follows the end of another
            before[np.cumsum(lengths) - lengths] = np.searchsorted(found, np.uint64(known[END]))
            pairs, cells = np.unique(before * len(found) + place, return_inverse=True)
            learned = np.repeat(np.array(train, bool), lengths)
            return pd.DataFrame(
                {
                    "docs": [list(ids)],
                    "train": [list(train)],
                    "lengths": [lengths],
                    "cells": [_pack(cells.astype(np.int32))],
                    "words": [_pack(found)],
                    "pairs": [_pack(np.diff(pairs, prepend=0))],
                    "counts": [_pack(np.bincount(cells[learned], minlength=len(pairs)).astype(np.int32))],
                }
            )

        for batch in batches:
            for doc, train, text in zip(batch["doc"].astype(object).where(batch["doc"].notna(), None), batch["train"], batch["text"], strict=True):
                rows.append((doc, bool(train), known.of([*(text or "").encode("utf-8", "replace").lower().split(), END])))
                held += len(rows[-1][2])
                if held >= CHUNK_TOKENS:
                    yield made()
                    rows, held = [], 0
        if rows:
            yield made()

    columns = "cells binary, words binary, pairs binary, counts binary"
    return docs.mapInPandas(chunk, f"docs array<{id_type}>, train array<boolean>, lengths array<long>, {columns}")


def _pairs(row: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's words, the places of both words of each pair, and how often the pair is learned from."""
    found = _unpack(row.words, np.int64)
    before, word = np.divmod(np.cumsum(_unpack(row.pairs, np.int64)), len(found))
    return found, before, word, _unpack(row.counts, np.int32)


@functools.cache
def _seatings(discount: float) -> np.ndarray:
    """Log weight of all ways to seat n customers of one dish at t tables, by n and t (generalised Stirling numbers)."""
    ways = np.full((EXACT + 1, EXACT + 2), -np.inf)
    ways[1, 1] = 0
    for n in range(1, EXACT):
        t = np.arange(1, n + 1)
        ways[n + 1, 1 : n + 2] = np.logaddexp(ways[n, : n + 1], np.append(ways[n, 1 : n + 1] + np.log(n - discount * t), -np.inf))
    return ways


def _expected_tables(counts: np.ndarray, weight: np.ndarray, discount: float) -> np.ndarray:
    """Saddle point of the number of tables that many customers of a dish take when a new one has the given weight."""
    low, high = np.full(len(counts), -700.0), np.zeros(len(counts))
    for _ in range(60):
        y = (low + high) / 2
        more = np.log(weight) + np.log(-np.expm1(y)) + (discount - 1) * y > np.log(counts)
        low, high = np.where(more, y, low), np.where(more, high, y)
    return -weight / discount * np.expm1(discount * high)


def _seated(counts: np.ndarray, opening: Callable[[np.ndarray, np.ndarray], np.ndarray], discount: float, keys: np.ndarray) -> np.ndarray:
    """Draw how many tables the customers of each dish take.

    ``opening(rows, own)`` is the weight of a further table of these rows' dishes
    beside ``own`` tables. The draw depends on ``keys`` alone, not on a row's place.
    """
    tables, ways = (counts > 0).astype(np.int64), _seatings(discount)
    draw = (keys >> np.uint64(11)) / 2.0**53
    for n in np.unique(counts[(counts > 1) & (counts <= EXACT)]):
        rows = np.flatnonzero(counts == n)
        weights = ways[n, 1 : n + 1] + np.cumsum(np.log(opening(rows[:, None], np.arange(n))), axis=1)
        below = np.cumsum(np.exp(weights - weights.max(axis=1, keepdims=True)), axis=1)
        tables[rows] += (below[:, :-1] <= draw[rows, None] * below[:, -1:]).sum(axis=1)
    rows = np.flatnonzero(counts > EXACT)
    if len(rows):
        rest = counts[rows] - 1
        chance = np.clip(_expected_tables(rest, opening(rows, np.ones(len(rows))), discount) / rest, 0, 1)
        tables[rows] += [np.random.default_rng(k).binomial(n, p) for k, n, p in zip(keys[rows].tolist(), rest.tolist(), chance.tolist(), strict=True)]
    return tables


def _keys(seed: int, *hashes: pd.Series) -> np.ndarray:
    """A scrambled key per row."""
    key = np.zeros(len(hashes[0]), np.uint64)
    for h in hashes:
        key = mixed(key ^ h.to_numpy(np.int64).view(np.uint64), seed)
    return key


def _total(table: DataFrame, *columns: str) -> list[int]:
    return [x or 0 for x in table.agg(*[F.sum(c) for c in columns]).first()]


def scored(documents: DataFrame, training: Column, doc_id: str = "doc_id", seed: int = 3) -> DataFrame:
    """One row per document: id, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``training`` tells which rows the model learns from (null: not). A text's
    tokens are its words, A-Z case folded, and one end. ``score`` is the model's
    log10 probability of the text, ``base_score`` that of add-one smoothed word
    counts. A null text is empty: its only token is the end. Repeated rows are
    counted and scored each. Without training rows all words are unknown.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    (d1, a1), (d0, a0) = LEAF, ROOT
    docs = documents.select(F.col(doc_id).alias("doc"), F.coalesce(training, F.lit(False)).alias("train"), "text")
    chunks = materialize(spark, _chunks(docs).withColumn("chunk", F.monotonically_increasing_id()), "language-model-chunks")

    def listed_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                found, before, word, counts = _pairs(row)
                yield pd.DataFrame({"before": found[before], "word": found[word], "chunk": row.chunk, "place": np.arange(len(word), dtype=np.int32), "own": counts})

    def listed_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                found, before, word, counts = _pairs(row)
                count = lambda at, by=None, n=len(found): np.bincount(at, by, n).astype(np.int64)
                once = counts == 1
                yield pd.DataFrame({"word": found, "n": count(word, counts), "tables": count(before[once]), "sent": count(word[once])})

    # Pairs that a chunk cannot answer for itself: those seen in training, but not once and there.
    packed = chunks.select("chunk", "words", "pairs", "counts")
    same = "over (partition by before, word)"
    asked = packed.mapInPandas(listed_pairs, "before long, word long, chunk long, place int, own int").select(
        "*", F.expr(f"sum(own) {same}").alias("n"), F.expr(f"chunk = min(chunk) {same}").alias("first")
    )
    asked = materialize(spark, asked.where("n > 1 or n = 1 and own = 0"), "language-model-pairs")

    # Tables by word: those in its own restaurant, and those of others that sent it to the shared one. Here, of pairs seen once.
    again = asked.where("n > 1 and own = 1")
    single = (
        packed.mapInPandas(listed_words, "word long, n long, tables long, sent long")
        .unionByName(again.selectExpr("before as word", "0L as n", "-1L as tables", "0L as sent"))
        .unionByName(again.selectExpr("word", "0L as n", "0L as tables", "-1L as sent"))
        .groupBy("word")
        .agg(*[F.sum(c).alias(c) for c in ("n", "tables", "sent")])
        .where("n > 0")
    )
    single = materialize(spark, single, "language-model-words")
    n_words, (n_train,) = single.count(), _total(single, "n")
    base = 1 / (n_words + 1)

    def words_of(pairs: DataFrame, shared: int, sweep: int) -> DataFrame:
        """The words with their tables, and with the tables that each takes in the shared restaurant, where all have ``shared``."""

        def seat(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                weight = np.float64((a0 + d0 * shared) * base)
                root = _seated(batch["sent"].to_numpy(), lambda rows, own: np.broadcast_to(weight, np.broadcast_shapes(np.shape(rows), np.shape(own))), d0, _keys(seed + sweep, batch["word"]))
                yield batch.assign(root=root)

        counted = (
            single.unionByName(pairs.selectExpr("before as word", "0L as n", "tables", "0L as sent"))
            .unionByName(pairs.selectExpr("word", "0L as n", "0L as tables", "tables as sent"))
            .groupBy("word")
            .agg(*[F.sum(c).alias(c) for c in ("n", "tables", "sent")])
        )
        return materialize(spark, counted.mapInPandas(seat, "word long, n long, tables long, sent long, root long"), "language-model-words")

    # To begin with, one table for each pair.
    pairs = asked.where("first and n > 1").selectExpr("before", "word", "n", "1L as tables", "0L as kept")
    words, history = words_of(pairs, n_words, 0), []
    for sweep in range(1, BURN_IN + SAMPLES + 1):
        sent, shared = _total(words, "sent", "root")

        def seat(batches: Iterator[pd.DataFrame], sent: int = sent, shared: int = shared, sweep: int = sweep) -> Iterator[pd.DataFrame]:
            for batch in batches:
                own, there, elsewhere, root = (batch[c].to_numpy(float) for c in ("tables", "there", "elsewhere", "root"))

                def opening(rows: np.ndarray, more: np.ndarray) -> np.ndarray:
                    arrived = elsewhere[rows] - own[rows] + more
                    chance = (arrived - d0 * np.minimum(root[rows], arrived) + (a0 + d0 * shared) * base) / (a0 + sent - own[rows] + more)
                    return (a1 + d1 * (there[rows] - own[rows] + more)) * chance

                tables = _seated(batch["n"].to_numpy(), opening, d1, _keys(seed + sweep, batch["before"], batch["word"]))
                kept = batch["kept"] + (tables if sweep > BURN_IN else 0)
                yield pd.DataFrame({"before": batch["before"], "word": batch["word"], "n": batch["n"], "tables": tables, "kept": kept})

        drawn = pairs.join(words.selectExpr("word as before", "tables as there"), "before").join(words.selectExpr("word", "sent as elsewhere", "root"), "word")
        pairs = materialize(spark, drawn.mapInPandas(seat, "before long, word long, n long, tables long, kept long"), "language-model-pairs")
        words = words_of(pairs, shared, sweep)
        if sweep > BURN_IN:
            history.append(words)

    def chance(arrived: Column | float, root: Column | float, sent: int, shared: int) -> Column | float:
        return (arrived - d0 * root + (a0 + d0 * shared) * base) / (a0 + sent)

    # Averages over the last sweeps: a word's tables, its probability in the shared restaurant, and a pair's customers less the discount.
    totals = [_total(w, "sent", "root") for w in history]
    unknown = float(np.mean([chance(0, 0, *t) for t in totals]))
    each = [w.select("word", "n", "tables", chance(F.col("sent"), F.col("root"), *t).alias("p")) for w, t in zip(history, totals, strict=True)]
    averaged = functools.reduce(DataFrame.unionByName, each).groupBy("word").agg(F.max("n").alias("n"), F.avg("tables").alias("tables"), F.avg("p").alias("p"))
    seated = pairs.selectExpr("before", "word", f"n - {d1}D * kept / {SAMPLES} as seated")

    def asked_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                found = _unpack(row.words, np.int64)
                yield pd.DataFrame({"chunk": row.chunk, "place": np.arange(len(found), dtype=np.int32), "word": found})

    of_words = chunks.select("chunk", "words").mapInPandas(asked_words, "chunk long, place int, word long").join(averaged, "word")
    of_pairs = asked.where("n > 1").join(seated, ["before", "word"]).select("chunk", "place", "seated")
    of_pairs = of_pairs.unionByName(asked.where("n = 1").select("chunk", "place", F.lit(1 - d1).alias("seated")))
    answers = of_words.select("chunk", "place", "n", "tables", "p").unionByName(of_pairs, allowMissingColumns=True)
    id_type = docs.schema["doc"].dataType.simpleString()
    result = f"doc {id_type}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def score(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(chunk.itertuples(index=False))
        cells, lengths = _unpack(row.cells, np.int32), np.asarray(row.lengths)
        found, before, word, own = _pairs(row)
        n, tables, p = np.zeros(len(found)), np.zeros(len(found)), np.full(len(found), unknown)
        customers = np.where(own == 1, 1 - d1, 0.0)
        if len(answers):
            for_pair = answers["seated"].notna()
            customers[answers["place"][for_pair]] = answers["seated"][for_pair]
            told = answers[~for_pair]
            n[told["place"]], tables[told["place"]], p[told["place"]] = told["n"], told["tables"], told["p"]
        # A word is followed as often as it occurs: the end is followed by a first word.
        scores = np.log10((customers + (a1 + d1 * tables[before]) * p[word]) / (a1 + n[before]))
        counts, starts = n[word][cells], np.cumsum(lengths) - lengths
        total = lambda x: np.add.reduceat(x, starts)
        return pd.DataFrame(
            {
                "doc": pd.Series(list(row.docs), dtype=object),
                "training": list(row.train),
                "n_tokens": lengths,
                "n_known": total((counts > 0).astype(np.int64)),
                "train_tokens": n_train,
                "base_score": total(np.log10((counts + 1) / (n_train + n_words + 1))),
                "score": total(scores[cells]),
            }
        )

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(score, result).withColumnRenamed("doc", doc_id)
