"""Fingerprints of texts whose likeness shows how much of two texts is alike, by context-triggered piecewise hashing.

A rolling hash over the last eight bytes cuts a text where it falls below a
limit, so an edit moves no cut but those next to it. Each chunk becomes one
character, and a fingerprint is the row of them. Each level halves the limit and
so doubles the mean length of the chunks. A fingerprint has the finest level that
gives no more than 64 chunks and the two levels above, since two texts can only
be compared at a level that both have.

The characters come from a block of 20,480, so unlike chunks hardly ever get the
same one, and Spark's ``levenshtein`` can compare fingerprints without Python.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNKS = 64
LEVELS = 3
FINEST = 2
SYMBOLS, FIRST_SYMBOL = 20_480, 0x4E00
PARTS = 64  # of the rows that share an id too frequent for one task

_BYTES = np.random.default_rng(8).integers(0, 1 << 32, 256, dtype=np.uint32)
_FACTOR = 0x9E3779B1


def _rolled(data: bytes) -> np.ndarray:
    """A hash of each byte and the seven before it; fewer at the start."""
    h, factor = _BYTES[np.frombuffer(data, np.uint8)], _FACTOR
    for back in (1, 2, 4):
        longer = h.copy()
        longer[back:] += h[:-back] * np.uint32(factor)
        h, factor = longer, factor * factor % (1 << 32)
    return h


def fingerprint(text: bytes) -> str:
    """``level:chunks:chunks:chunks``, from the finest level up. The empty text has no chunks."""
    h = _rolled(text)
    level, cuts = FINEST, np.flatnonzero(h < (1 << 32) >> FINEST)
    made = []
    while len(made) < LEVELS:
        if made or len(cuts) < CHUNKS:
            ends = [*(cuts + 1).tolist(), len(text)]
            starts = [0, *ends[:-1]]
            made.append("".join(chr(FIRST_SYMBOL + xxhash.xxh3_64_intdigest(text[a:b]) % SYMBOLS) for a, b in zip(starts, ends, strict=True) if a < b))
        level += 1
        cuts = cuts[h[cuts] < (1 << 32) >> level]
    return ":".join([str(level - LEVELS), *made])


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: one less the edit distance at the finest level that both have.

    Equal fingerprints give 1. Without a common level, their texts differ too much in length, which gives 0.
    """
    level = lambda x: F.split(x, ":")[0].cast("int")
    finest = F.greatest(level(one), level(other))
    at = lambda x: F.coalesce(F.get(F.split(x, ":"), finest - level(x) + 1), F.lit(""))
    a, b = at(one), at(other)
    longer = F.greatest(F.length(a), F.length(b))
    apart = F.abs(level(one) - level(other)) >= LEVELS
    return F.when(one == other, 1.0).when(apart | (longer == 0), 0.0).otherwise(1 - F.levenshtein(a, b) / longer)


def fingerprints(documents: DataFrame, text: str = "text") -> DataFrame:
    """All rows with the column ``fingerprint``; a null text counts as empty."""
    docs = documents.drop("fingerprint")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(fingerprint=[fingerprint((t or "").encode("utf-8", "replace")) for t in batch[text]])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInPandas(run, f"{schema}, fingerprint string")


def _with_places(docs: DataFrame) -> DataFrame:
    """Adds ``place``: a part of the descending order by id and hash that fits into a task, numbered along that order."""
    n = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx("doc", [i / n for i in range(1, n)], 10 * n)).first()[0] or []
    frequent = sorted({float(a) for a, b in zip(found, found[1:], strict=False) if a == b})
    limits = sorted({float(x) for x in found} | {float(np.nextafter(x, np.inf)) for x in frequent}) or [0.0]
    cut = Bucketizer(splits=[-np.inf, *limits, np.inf], inputCol="number", outputCol="bucket", handleInvalid="keep")
    bucketed = cut.transform(docs.withColumn("number", F.col("doc").cast("double")))
    shared = F.col("doc").isNull() | F.col("number").isin(frequent)
    part = F.when(shared, PARTS - 1 - F.shiftrightunsigned("hash", 58)).otherwise(0)
    order = F.when(F.col("doc").isNull(), len(limits) + 2).otherwise(len(limits) + 1 - F.col("bucket"))
    return bucketed.withColumn("place", (order * PARTS + part).cast("long")).drop("number", "bucket")


def edited_by_next(documents: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Fingerprints of each text, of the next document's, and of the text with its second half taken from the next one.

    Gives (doc, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    next_fingerprint). The next document has the next lower number as its id;
    after the last comes the first. The last floor(n / 2) of n characters are
    replaced by as many from the start of the next text, or by all of it if it
    is shorter. A null text counts as empty. Rows without an id come last, and
    rows that share an id are ordered by a hash of their text. Other columns are
    ignored. An empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    placed = _with_places(documents.select(F.col(doc_id).alias("doc"), text.alias("text"), F.xxhash64(text).alias("hash")))
    # The first document of each place also goes to the place before, whose last document needs it.
    firsts = placed.groupBy("place").agg(F.max(F.struct("doc", "hash")).alias("first"))
    along = Window.orderBy("place")  # one row per place
    before = F.coalesce(F.lag("place").over(along), F.max("place").over(along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    firsts = firsts.select("place", "first", before.alias("visits"))
    stays, visits = (F.struct(F.col(x).alias("place"), F.lit(x == "visits").alias("guest")) for x in ("place", "visits"))
    places = F.when(F.struct("doc", "hash").eqNullSafe(F.col("first")), F.array(stays, visits)).otherwise(F.array(stays))
    sent = placed.join(F.broadcast(firsts), "place").select("doc", "text", "hash", F.explode(places).alias("at")).select("doc", "text", "hash", "at.*")
    dealt = sent.repartition("place").sortWithinPartitions("place", "guest", F.col("doc").desc_nulls_last(), F.col("hash").desc())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the document that still waits for its next one
        for batch in batches:
            out = []
            for doc, new, place, guest in zip(batch["doc"].astype(object).where(batch["doc"].notna(), None), batch["text"], batch["place"], batch["guest"], strict=True):
                if guest and last is None:
                    continue
                here = (place, doc, new, fingerprint(new.encode("utf-8", "replace")))
                if last is not None:
                    _, was, old, own = last
                    half = len(old) // 2
                    edited = (old[: len(old) - half] + new[:half]).encode("utf-8", "replace")
                    out.append((was, len(old), hashlib.sha256(edited).hexdigest(), own, fingerprint(edited), here[3]))
                last = None if guest else here
            yield pd.DataFrame(out, columns=["doc", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"])

    id_type = dealt.schema["doc"].dataType.simpleString()
    wanted = dealt.select("doc", "text", "place", "guest")
    return wanted.mapInPandas(run, f"doc {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string")
