"""Mix the sources of a corpus to target weights by Pareto order sampling.

Each source gets a share of the mix in words. Its documents are first taken
whole as often as the share allows; the rest of the share is filled by an order
sample: every document draws a uniform number u, is ranked by the odds of u
divided by the odds of its inclusion probability, and the first documents by
rank that fit the words still wanted are taken once more. Inclusion odds grow
with a document's length unless the caller prefers otherwise. Draws come from
the document's id, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.text import words

RANK_BUCKETS = 4096
EVEN_WORDS = 200  # a document of this length has inclusion odds of one before its source's share counts


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """(source, source_size, target): each source's words in the mix.

    ``sizes`` has one row per source with its ``source_size``. Sources by code
    point, null last, get the weights in turn and share the sum of all sizes.
    No target exceeds ``most`` times its source; what lies above is shared
    among the others by weight until none is above. For a common level ``x``
    the targets are ``min(weight * x, most * size)``, so the level is found by
    ordering sources by ``size / weight`` and filling them up in that order.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    # Sources that fill up first stand first. One is capped if, with all before it full, the level still exceeds its own.
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    ranked = (
        weighed.withColumn("place", F.row_number().over(fill))
        .withColumn("total", F.sum("source_size").over(every))
        .withColumn("full_before", F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most)
        .withColumn("weight_from", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("total") - F.col("full_before")) / F.col("weight_from"))
        .withColumn("capped", F.col("level") * F.col("weight") > most * F.col("source_size"))
        .withColumn("common", F.min(F.when(~F.col("capped"), F.struct("place", "level"))).over(every))
    )
    target = F.when(F.col("capped"), most * F.col("source_size")).otherwise(F.col("weight") * F.col("common.level"))
    return ranked.select("source", "source_size", target.cast("double").alias("target"))


def with_ranks(sized: DataFrame, seed: int = 17, doc_id: str = "doc_id") -> DataFrame:
    """The rows with their ``rank`` within their source, and its ``bucket``.

    The odds that a source's share gives to all its documents alike don't change
    their order, so they are left out: any source spreads over all buckets.
    """
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    rank = draw / (1 - draw) * (1 - F.col("liking")) / F.col("liking")
    return sized.withColumn("rank", rank).withColumn("bucket", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BUCKETS).cast("int"))


def mixed(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most: float = 3.0,
    seed: int = 17,
    doc_id: str = "doc_id",
    preference: Column | None = None,
) -> DataFrame:
    """One row per document: id, source, size, source_size, target and ``copies``, how often the mix holds it.

    A source's expected copies are its target over its size. Within a source,
    the odds of the extra copy are in proportion to a document's number of
    words (2 to 19,800 count), or to ``p / (1 - p)`` for the numbers p that the column
    ``preference`` gives (0.01 to 0.99; null: 0.5). A null or blank text has
    size 0 and is never taken. Repeated rows are documents of their own with
    the same draw. Other columns are ignored.
    """
    asked = F.lit(None).cast("double") if preference is None else F.coalesce(preference.cast("double"), F.lit(0.5))
    sized = documents.select(
        F.col(doc_id), F.col("source"), F.size(words(F.col("text"))).cast("long").alias("size"), asked.alias("asked"), F.monotonically_increasing_id().alias("row")
    ).checkpoint()
    by_length = F.when(F.col("size") > 0, F.col("size") / (F.col("size") + EVEN_WORDS)).otherwise(0.5)
    sized = sized.withColumn("liking", F.least(F.greatest(F.coalesce("asked", by_length), F.lit(0.01)), F.lit(0.99))).drop("asked")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = targets.withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
    targets = (
        targets.withColumn("whole", F.least(F.floor(F.col("ratio") + 1e-12), F.lit(int(most))))
        .withColumn("left", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .withColumnRenamed("source", "s")
        .checkpoint()
    )

    ranked = with_ranks(sized.join(targets, F.col("source").eqNullSafe(F.col("s"))), seed, doc_id)
    # Words by rank up to each document: first over the buckets of a source, then within each bucket.
    per_bucket = ranked.groupBy("s", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        F.col("s").alias("s2"), F.col("bucket").alias("b2"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("s", "bucket").orderBy("rank", doc_id).rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        ranked.withColumn("upto", F.sum("size").over(within))
        .join(offsets, F.col("s").eqNullSafe(F.col("s2")) & (F.col("bucket") == F.col("b2")))
        .withColumn("upto", F.col("upto") + F.col("offset"))
        .withColumn("extra", (F.col("size") > 0) & (F.col("upto") <= F.col("left")))
        .select(doc_id, "row", "source", "size", "source_size", "target", "whole", "left", "extra")
        .checkpoint()
    )
    # The last place of a source goes to the document whose size comes nearest to the words still wanted.
    wanted = placed.groupBy("source", "left").agg(F.coalesce(F.sum(F.when(F.col("extra"), F.col("size"))), F.lit(0)).alias("got"))
    wanted = wanted.select(F.col("source").alias("s"), (F.col("left") - F.col("got")).alias("open"))
    last = (
        placed.where("not extra and size > 0")
        .join(wanted, F.col("source").eqNullSafe(F.col("s")))
        .where(F.abs(F.col("open") - F.col("size")) < F.col("open"))
        .groupBy("s")
        .agg(F.min(F.struct(F.abs(F.col("open") - F.col("size")).alias("miss"), F.col(doc_id).alias("id"), "row")).alias("best"))
        .select("s", F.col("best.row").alias("last"))
    )
    is_last = F.coalesce(F.col("row") == F.col("last"), F.lit(False))
    copies = F.col("whole") + F.when(F.col("extra") | is_last, 1).otherwise(0)
    return (
        placed.join(last, F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0).cast("int"))
        .select(doc_id, "source", "size", "source_size", "target", "copies")
    )


def mixed_documents(documents: DataFrame, doc_id: str = "doc_id", **settings) -> DataFrame:
    """The documents of the mix, all columns kept, each as often as the mix holds it.

    Rows that share an id, or have none, are all taken as often as the most taken of them.
    """
    mix = mixed(documents, doc_id=doc_id, **settings).groupBy(F.col(doc_id).alias("id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    d, m = documents.alias("d"), mix.alias("m")
    taken = d.join(m, F.col(f"d.{doc_id}").eqNullSafe(F.col("m.id"))).select(F.struct("d.*").alias("row"), F.explode(F.sequence(F.lit(1), F.col("m.copies"))))
    return taken.select("row.*")
