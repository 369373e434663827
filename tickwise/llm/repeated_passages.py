"""Remove passages that stand earlier in the corpus.

Every window of 20 words is looked up by its hash, and the words of those that
stand earlier go. Shorter repeats are left alone. ``factors`` tells where
the repeated passages come from: it joins neighbouring windows whose first
places follow each other as well.

Windows are narrowed down by anchors: of each window's five-word groups, the one
with the smallest hash. Equal windows have equal anchors, so only windows whose
anchor occurs twice in the corpus are looked up at all. Whole copies of an earlier
text go without any lookup. Each lookup answers with
the one place where a window stands first, so however many documents share a
passage, no task gets more than a row of it from each other task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.text import rolling, word_hashes

GROUP = 5
TASK_ROWS = 200_000  # windows that a task hands over at once


def _anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each five-word group, and for each window the place of its smallest one."""
    groups = rolling(hashes, GROUP)
    if len(hashes) < window:
        return groups, np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(groups, window - GROUP + 1)
    return groups, runs.argmin(axis=1) + np.arange(len(runs))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _marks(places: np.ndarray | None, n: int) -> np.ndarray:
    """Which of ``n`` places are listed."""
    out = np.zeros(n, bool)
    if places is not None:
        out[places[places < n]] = True
    return out


def _with_unique_places(documents: DataFrame, window: int, doc_id: str, copies: bool) -> DataFrame:
    """(doc, version, text, first, unique): each document with the places of its anchors that stand nowhere else.

    ``version`` is a hash of the text and ``first`` tells whether no smaller id has
    the same text. Without ``copies``, only such documents get places, and whole
    copies don't count as elsewhere.
    """
    docs = documents.select(F.col(doc_id).alias("doc"), F.xxhash64("text").alias("version"), "text")
    id_type = docs.schema["doc"].dataType.simpleString()

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for text in batch["text"]:
                groups, at = _anchors(word_hashes(_bytes(text)), window)
                places.append(np.unique(at))
                found.append(groups[places[-1]])
            row = np.repeat(np.arange(len(batch)), [len(x) for x in places[1:]])
            made = batch[["doc", "version"]].iloc[row].reset_index(drop=True)
            yield made.assign(anchor=np.concatenate(found).astype(np.int64), place=np.concatenate(places).astype(np.int32))

    # Plain minima and maxima are combined before the shuffle, so a passage that all documents share is one row per task.
    unique = (
        docs.where("doc is not null and text is not null")
        .mapInPandas(anchors, f"anchor long, doc {id_type}, version long, place int")
        .groupBy("anchor")
        .agg(*[f(c).alias(f"{name}_{c}") for c in ("doc", "version", "place") for name, f in (("min", F.min), ("max", F.max))])
        .where("min_version = max_version and min_place = max_place" + " and min_doc = max_doc" * copies)
        .groupBy(F.col("min_doc").alias("doc"), F.col("min_version").alias("version"))
        .agg(F.collect_list("min_place").alias("unique"))
    )
    firsts = docs.where("doc is not null and text is not null").groupBy("version").agg(F.min("doc").alias("doc")).withColumn("first", F.lit(True))
    places = firsts.join(unique, ["doc", "version"], "full" if copies else "left")
    return docs.join(places, ["doc", "version"], "left").select("doc", "version", "text", F.coalesce("first", F.lit(False)).alias("first"), "unique")


def _shared_starts(hashes: np.ndarray, unique: np.ndarray | None, window: int) -> np.ndarray:
    """Where the windows start whose anchor stands elsewhere too."""
    groups, at = _anchors(hashes, window)
    return np.flatnonzero(~_marks(unique, len(groups))[at])


def _windows(parted: DataFrame, window: int, repeats: bool) -> DataFrame:
    """(window, doc, version, start, own): the windows that may stand elsewhere; ``own`` is where the document has the same words first.

    Without ``repeats``, only the first place within the document is listed, and whole copies of earlier texts are left out.
    """

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0

        def made() -> pd.DataFrame:
            docs, versions, found, starts, own = zip(*rows, strict=True)
            row = np.repeat(np.arange(len(rows)), [len(x) for x in found])
            made = pd.DataFrame({"doc": docs, "version": versions}).iloc[row].reset_index(drop=True)
            return made.assign(window=np.concatenate(found).astype(np.int64), start=np.concatenate(starts).astype(np.int32), own=np.concatenate(own).astype(np.int32))

        for batch in batches:
            for doc, version, text, unique, usable in batch.itertuples(index=False, name=None):
                if not usable:
                    continue
                hashes = word_hashes(_bytes(text))
                starts = _shared_starts(hashes, unique, window)
                if not len(starts):
                    continue
                found, first, which = np.unique(rolling(hashes, window)[starts], return_index=True, return_inverse=True)
                rows.append((doc, version, found[which], starts, starts[first][which]) if repeats else (doc, version, found, starts[first], starts[first]))
                held += len(rows[-1][2])
                if held >= TASK_ROWS:
                    yield made()
                    rows, held = [], 0
        if rows:
            yield made()

    id_type = parted.schema["doc"].dataType.simpleString()
    # Rows are left out by the function: a filter would keep Spark from shuffling the texts once for both of their readers.
    usable = F.col("doc").isNotNull() & F.col("text").isNotNull() & (F.col("first") | F.lit(repeats))
    return parted.select("doc", "version", "text", "unique", usable.alias("usable")).mapInPandas(windows, f"window long, doc {id_type}, version long, start int, own int")


def _first_places(windows: DataFrame) -> DataFrame:
    """(window, ref, ref_version, ref_start): where each window stands first."""
    return windows.groupBy("window").agg(
        F.min("doc").alias("ref"), F.min_by("version", "doc").alias("ref_version"), F.min_by("own", "doc").alias("ref_start")
    )


def factors(documents: DataFrame, window: int = 20, doc_id: str = "doc_id") -> DataFrame:
    """The long factors of each document: id, ``start``, ``n_words``, and ``ref``, ``ref_start``, where the same words stand first.

    A factor ends where the first place of the next window lies elsewhere, so a
    longer copy from a later place can be cut into several factors. Starts count words from 0. Neighbouring factors overlap where the words
    across their boundary stand together elsewhere.
    """
    windows = _windows(_with_unique_places(documents, window, doc_id, True), window, True).distinct()
    rows = windows.join(_first_places(windows), "window").where("doc != ref or start != ref_start").select("doc", "start", "ref", "ref_start")
    each = Window.partitionBy("doc").orderBy("start", "ref", "ref_start")
    follows = (
        (F.col("start") == F.lag("start").over(each) + 1)
        & F.col("ref").eqNullSafe(F.lag("ref").over(each))
        & (F.col("ref_start") == F.lag("ref_start").over(each) + 1)
    )
    return (
        rows.withColumn("new", F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1))
        .withColumn("factor", F.sum("new").over(each))
        .groupBy("doc", "factor")
        .agg(F.min("start").alias("start"), (F.count("*") + (window - 1)).alias("n_words"), F.min("ref").alias("ref"), F.min("ref_start").alias("ref_start"))
        .select(F.col("doc").alias(doc_id), "start", "n_words", "ref", "ref_start")
    )


def without_repeats(documents: DataFrame, window: int = 20, doc_id: str = "doc_id") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    A word goes if it lies in a window of ``window`` words that also starts
    earlier: in a document with a smaller id, or further up in the same one.
    Windows are judged on the input. A null text has no words. Rows without an
    id keep all words and take none from others. Rows that repeat an id and its
    text stand in the same place, so they lose nothing to each other. If rows
    share an id but not the text, any of them can be the one that keeps a passage
    they share. Other columns are ignored.
    """
    parted = _with_unique_places(documents, window, doc_id, False)
    id_type = parted.schema["doc"].dataType.simpleString()
    firsts = (
        _first_places(_windows(parted, window, False))
        .groupBy(F.col("ref").alias("doc"), F.col("ref_version").alias("version"))
        .agg(F.collect_list("ref_start").alias("firsts"))
    )

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, has_id, first, text, unique, firsts in batch.itertuples(index=False, name=None):
                data = _bytes(text)
                found = data.split()
                if has_id and first:
                    starts = _shared_starts(word_hashes(data), unique, window)
                else:  # every window of a whole copy stands earlier
                    starts = np.arange(max(0, len(found) - window + 1) if has_id else 0)
                edges = np.zeros(len(found) + window + 1, np.int64)
                edges[starts] = 1
                edges[_marks(firsts, len(edges))] = 0
                edges[window:] -= edges[:-window].copy()
                left = np.flatnonzero(np.cumsum(edges[: len(found)]) == 0)
                kept = found if len(left) == len(found) else [found[i] for i in left]
                rows.append((doc, len(found), len(found) - len(left), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["doc", "n_words", "n_removed", "kept"], dtype=object)

    return (
        parted.join(firsts, ["doc", "version"], "left")
        .select("doc", F.col("doc").isNotNull().alias("has_id"), "first", "text", "unique", "firsts")
        .mapInPandas(remove, f"doc {id_type}, n_words long, n_removed long, kept string")
        .withColumnRenamed("doc", doc_id)
    )
