"""Find benchmark items inside documents: size-partitioned MinHash search, then exact containment.

An item counts as contained when at least ``threshold`` of its distinct
five-word shingles (case folded) occur in the document. Items are partitioned
by the size of their shingle set. In a partition of items with up to ``u``
shingles, an item's sketch holds the ``k`` shingles with the smallest hashes,
with ``k`` one more than the number of shingles such an item may miss. So a
document that contains the item holds some of its sketch, whatever the length
of the document, and no contained item is overlooked. Only the pairs found by
their sketches are verified, on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import let, window_hashes, words

SHINGLE = 5


def _shingle_hashes(text: Column) -> Column:
    return window_hashes(words(F.lower(text)), SHINGLE)


def _shingles(text: Column) -> Column:
    """The distinct shingles of a text as strings."""

    def runs(a: Column) -> Column:
        starts = F.slice(a, F.lit(1), F.greatest(F.size(a) - (SHINGLE - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.array_join(F.slice(a, i + 1, SHINGLE), " "))

    return F.array_distinct(let(words(F.lower(text)), runs))


def item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """(item, n_shingles, need, sketch): the sketch hashes and how many of them a containing document must hold."""
    sized = items.withColumn("hashes", F.array_sort(F.array_distinct(_shingle_hashes(F.col("text"))))).withColumn(
        "n_shingles", F.size("hashes")
    )
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.col("n_shingles").cast("double"))))
    sketch_size = F.floor(largest * (1 - threshold) + 1e-9) + 1
    may_miss = F.floor(F.col("n_shingles") * (1 - threshold) + 1e-9)
    return (
        sized.where("n_shingles > 0")
        .withColumn("k", F.least(F.col("n_shingles"), sketch_size).cast("int"))
        .select("item", "n_shingles", (F.col("k") - may_miss).alias("need"), F.slice("hashes", F.lit(1), F.col("k")).alias("sketch"))
    )


def contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
) -> DataFrame:
    """One row per document and benchmark item it contains.

    Columns: the document's id, the item's id, ``n_matched`` and ``n_shingles``
    (long) and ``containment`` (their quotient). Rows of ``documents`` with
    equal ids count as one document with the texts of all of them, and the same
    holds for items. A null or short text (under five words) contains nothing
    and is contained in nothing; rows without an id are left out. Other columns
    are ignored.
    """
    docs = documents.select(F.col(doc_id).alias("doc"), F.col("text")).where("doc is not null and text is not null")
    items = benchmark.select(F.col(item_id).alias("item"), F.col("text")).where("item is not null and text is not null")
    sketches = item_sketches(items, threshold)

    found = (
        docs.select("doc", F.explode(_shingle_hashes(F.col("text"))).alias("hash"))
        .join(sketches.select("item", "need", F.explode("sketch").alias("hash")), "hash")
        .groupBy("doc", "item", "need")
        .agg(F.count_distinct("hash").alias("hits"))
        .where("hits >= need")
        .select("doc", "item")
        .distinct()
    )
    found = found.checkpoint()

    item_shingles = items.select("item", F.explode(_shingles(F.col("text"))).alias("shingle")).distinct()
    sizes = item_shingles.groupBy("item").agg(F.count("*").alias("n_shingles"))
    matched = (
        docs.join(found.select("doc").distinct(), "doc", "left_semi")
        .select("doc", F.explode(_shingles(F.col("text"))).alias("shingle"))
        .join(item_shingles, "shingle")
        .join(found, ["doc", "item"], "left_semi")
        .groupBy("doc", "item")
        .agg(F.count_distinct("shingle").alias("n_matched"))
    )
    return (
        matched.join(sizes, "item")
        .where(F.col("n_matched") >= threshold * F.col("n_shingles"))
        .select(
            F.col("doc").alias(doc_id),
            F.col("item").alias(item_id),
            "n_matched",
            "n_shingles",
            (F.col("n_matched") / F.col("n_shingles")).alias("containment"),
        )
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.75, doc_id: str = "doc_id") -> DataFrame:
    """The documents, all columns kept, that contain no benchmark item."""
    hit = contained_items(documents, benchmark, threshold, doc_id).select(F.col(doc_id).alias("_hit")).distinct()
    return documents.join(hit, documents[doc_id] == F.col("_hit"), "left_anti")
