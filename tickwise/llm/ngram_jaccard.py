"""Group documents whose five-word shingle sets are alike, by prefix filters under several token orders.

Put the tokens of all sets into one global order. Two sets with a Jaccard
similarity of at least ``t`` share all but ``n - ceil(t * n)`` tokens of each, so
the first ``n - ceil(t * n) + k`` tokens of both hold ``k`` common ones at least.
That is so for every order, and a pair must pass the filter under all of them
before its sets are compared. The orders put frequent tokens last and differ in
how they break ties.

Links are searched in two passes, so that large groups of copies cost a number
of comparisons in proportion to their size. The first compares each set with
the first one and the preceding one that share one of its foremost tokens, and
joins what is linked, then with the sets that have most links by then. The second searches all remaining pairs, those whose sets
belong to different groups so far; a shared token counts only if enough tokens
follow it in both sets.

The holders of a frequent token are dealt into parts, more of them the more
frequent it is, so that none of them outgrows a task. In the first pass, each
part's first set is also compared with the token's first one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.text import mixed, shingle_set, word_hashes
from tickwise.sources.sinks import materialize

SHINGLE = 5
SKETCH_BITS = 22
ORDERS = 3
HEAD = 4
HUBS = 2
SLICES = 64
PART_LEVEL = 6  # each level doubles how often a token occurs
MARKS, MARKS_EACH = 1 << 25, 1 << 15  # bits that mark documents, and how many of them one row of a bitmap holds


def _sets(texts: pd.Series) -> Iterator[np.ndarray]:
    for text in texts:
        yield shingle_set(word_hashes((text or "").encode("utf-8", "replace").lower()), SHINGLE)


def _set_id(tokens: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        return int(mixed(np.array([mixed(tokens, 9).sum() + np.uint64(len(tokens))]), 4)[0].astype(np.int64))


def _buckets(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _pack(counts: np.ndarray) -> bytes:
    """32-bit counts, compressed; bytes of the same rank stand together, since most counts are small."""
    return zlib.compress(counts.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view(np.int32)[:, 0]


def _marked(documents: DataFrame, doc_id: str, chosen: DataFrame) -> DataFrame:
    """``documents`` with ``_marked``: true where the id is one of ``chosen`` (doc), and for a few others.

    A bitmap of bounded size tells. Unlike a join, this moves no texts between tasks.
    """

    def bit(doc: Column) -> Column:
        return F.pmod(F.xxhash64(doc), F.lit(MARKS))

    own = bit(documents[doc_id])
    rows = chosen.groupBy(F.floor(bit(F.col("doc")) / MARKS_EACH).alias("_row"))
    bitmap = rows.agg(F.bitmap_construct_agg(bit(F.col("doc")) % MARKS_EACH).alias("_bits"))
    byte = F.conv(F.hex(F.substring(bitmap["_bits"], (F.floor(own % MARKS_EACH / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    found = documents.join(F.broadcast(bitmap), F.floor(own / MARKS_EACH) == bitmap["_row"], "left")
    marked = F.coalesce(F.getbit(byte.cast("int"), (own % 8).cast("int")) == 1, F.lit(False))
    return found.select(*[documents[f"`{c}`"] for c in documents.columns], marked.alias("_marked"))


def _common(size: int) -> int:
    """How many tokens the prefixes of similar sets share at least, by the size of the smaller set."""
    return size // 20 + 1


def _prefix(tokens: np.ndarray, levels: np.ndarray, order: int, percent: int, common: int = 1) -> np.ndarray:
    """The tokens of which similar sets share ``common``: rare ones first, ties in an order of their own."""
    size = len(tokens) - -(-percent * len(tokens) // 100) + common
    return tokens[np.lexsort((mixed(tokens, order), levels[_buckets(tokens)]))[:size]]


def _parts(tokens: np.ndarray, levels: np.ndarray, node: int, part_level: int) -> np.ndarray:
    """The part of each token's holders that a set belongs to; 0 where the token is too rare to be dealt."""
    above = levels[_buckets(tokens)].astype(np.int64) - part_level
    return np.where(above > 0, 1 + (node & ((1 << np.maximum(above, 0)) - 1)), 0).astype(np.int32)


def _common_column() -> Column:
    return F.floor(F.least("size", "size2") / 20) + 1


def _in_reach(percent: int) -> Column:
    """Whether a shared token can be one of the first common ones of two similar sets: enough tokens must follow it in both."""
    follow = F.least(F.col("size") - F.col("place"), F.col("size2") - F.col("place2"))
    return (100 + percent) * (follow + _common_column() - 1) >= percent * (F.col("size") + F.col("size2"))


def alike(a: np.ndarray, b: np.ndarray, levels: np.ndarray, percent: int) -> bool:
    """Whether two sets link: by size, by the prefixes under the further orders, then exactly."""
    few, many = sorted((len(a), len(b)))
    if 100 * few < percent * many:
        return False
    for order in range(2, ORDERS + 1):
        if not np.intersect1d(_prefix(a, levels, order, percent), _prefix(b, levels, order, percent), True).size:
            return False
    shared = np.intersect1d(a, b, True).size
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def components(links: DataFrame) -> DataFrame:
    """(node, label) of all nodes of ``links`` (a, b): nodes that links connect get the same label, their smallest node."""
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    total = None
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.least("label", "near").alias("label"))
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("up"))
        labels = lower.join(up, "label").select("node", F.least("label", "up").alias("label")).checkpoint()
        # Labels only fall, so an equal sum means that none changed.
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now


def near_duplicates(documents: DataFrame, percent: int = 75, doc_id: str = "doc_id", part_level: int = PART_LEVEL) -> DataFrame:
    """One row per document: id, ``n_shingles`` (long) and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document itself
    included. Two documents link if their shingle sets have a Jaccard similarity
    of at least ``percent`` %. A-Z are case folded; a text with fewer than five
    words is one shingle; a null or blank text has none and links with nothing.
    Repeated rows are repeated in the result. A row without an id is part of the
    groups, but gives none its id. Other columns are ignored. Tokens above
    ``part_level`` are dealt into parts about as large as a token of that level;
    this changes how the work is spread, not the result.
    """
    groups = _groups(documents, percent, doc_id, part_level)
    return groups.select(F.col("doc").alias(doc_id), "n_shingles", "component_id")


def _groups(documents: DataFrame, percent: int, doc_id: str, part_level: int) -> DataFrame:
    """The rows of :func:`near_duplicates` with ``version``, a hash of the text."""
    docs = documents.select(F.col(doc_id).alias("doc"), "text", F.xxhash64("text").alias("version"))
    id_type = docs.schema["doc"].dataType.simpleString()

    columns = ["doc", "version", "n_shingles", "node", "sketch"]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << SKETCH_BITS, np.int32)
        for batch in batches:
            rows = []
            for doc, version, tokens in zip(batch["doc"], batch["version"], _sets(batch["text"]), strict=True):
                rows.append((doc, version, len(tokens), _set_id(tokens) if len(tokens) else None, None))
                places, times = np.unique(_buckets(tokens), return_counts=True)
                counts[places] += times.astype(np.int32)
            yield pd.DataFrame(rows, columns=columns, dtype=object)
        yield pd.DataFrame([(None, None, None, None, _pack(counts))], columns=columns, dtype=object)

    summary = docs.mapInPandas(summarize, f"doc {id_type}, version long, n_shingles long, node long, sketch binary").checkpoint()
    members = summary.where("sketch is null").drop("sketch")
    # The counts have a fixed size, whatever the corpus. They are added up in slices and reach the driver as levels of a byte each.
    chance = (members.agg(F.sum("n_shingles")).first()[0] or 0) / (1 << SKETCH_BITS)  # what rare tokens add up to in a bucket
    levels = np.zeros(1 << SKETCH_BITS, np.int8)
    slices = (
        summary.where("sketch is not null")
        .select("sketch")
        .rdd.flatMap(lambda r: enumerate(map(_pack, np.split(_unpack(r[0]), SLICES))))
        .reduceByKey(lambda a, b: _pack(_unpack(a) + _unpack(b)))
        .mapValues(lambda x: np.ceil(np.log2(np.maximum((_unpack(x) - chance) / (4 * np.sqrt(chance) + 4), 1))).astype(np.int8).tobytes())
    )
    for place, part in slices.collect():
        levels.reshape(SLICES, -1)[place] = np.frombuffer(part, np.int8)
    shared_levels = documents.sparkSession.sparkContext.broadcast(levels)

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            found, parts, nodes = [np.empty(0, np.uint64)], [np.empty(0, np.int32)], []
            for tokens in _sets(batch["text"]):
                node = _set_id(tokens) if len(tokens) else None
                if node is not None and node not in seen:
                    seen.add(node)
                    found.append(_prefix(tokens, shared_levels.value, 1, percent, _common(len(tokens))))
                    parts.append(_parts(found[-1], shared_levels.value, node, part_level))
                    nodes.append((node, len(tokens), len(found[-1])))
            node, size, times = np.array(nodes, np.int64).reshape(-1, 3).T
            place = np.concatenate([np.empty(0, np.int64), *map(np.arange, times)])
            yield pd.DataFrame(
                {
                    "token": np.concatenate(found).astype(np.int64),
                    "part": np.concatenate(parts),
                    "node": np.repeat(node, times),
                    "size": np.repeat(size, times).astype(np.int32),
                    "place": place.astype(np.int32),
                }
            )

    by_part = Window.partitionBy("token", "part")
    # A token's first set is the one with the fewest rarer tokens: among near copies, the one closest to what they have in common.
    placed = F.struct("place", "node", "size")
    shared = (
        docs.select("text")
        .mapInPandas(prefixes, "token long, part int, node long, size int, place int")
        .withColumn("first", F.min(placed).over(by_part))
        .withColumn("others", F.min("node").over(by_part) != F.max("node").over(by_part))
        .where("others or part > 0")
        .drop("others")
        .dropDuplicates(["token", "part", "node"])
        .withColumn("previous", F.lag(placed).over(by_part.orderBy("node")))
    )
    shared = materialize(documents.sparkSession, shared, "near-duplicate-prefixes")
    part_firsts = (
        shared.where("part > 0")
        .groupBy("token", "part")
        .agg(F.min(placed).alias("own"))
        .select("own.node", "own.size", F.min("own").over(Window.partitionBy("token")).alias("other"))
    )
    # The rarest tokens that a set shares at all; those that only it has come before them.
    foremost = shared.withColumn("rank", F.row_number().over(Window.partitionBy("node").orderBy("place"))).where(F.col("rank") <= HEAD)
    near = (
        foremost
        .select("node", "size", F.explode(F.array("first", "previous")).alias("other"))
        .union(part_firsts)
        .where((F.col("other.node") != F.col("node")) & (100 * F.least("size", "other.size") >= percent * F.greatest("size", "other.size")))
        .select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b"))
        .distinct()
    )

    def passing(pairs: DataFrame) -> DataFrame:
        """The pairs whose prefixes have enough tokens in common; this needs no texts."""
        one = pairs.join(shared.select(F.col("node").alias("a"), "token", "size"), "a")
        both = one.join(shared.select(F.col("node").alias("b"), "token", F.col("size").alias("size2")), ["b", "token"])
        counts = both.groupBy("a", "b").agg(F.count("*").alias("common"), F.first(_common_column()).alias("wanted"))
        return counts.where(F.col("common") >= F.col("wanted")).select("a", "b").checkpoint()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(_set_id(x), x.tobytes()) for x in _sets(batch["text"]) if len(x)]
            yield pd.DataFrame(rows, columns=["node", "tokens"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ok = [alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), shared_levels.value, percent) for x, y in zip(batch["x"], batch["y"], strict=True)]
            yield batch.loc[np.array(ok, bool), ["a", "b"]]

    def verified(pairs: DataFrame) -> DataFrame:
        needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        # Ids only narrow down which texts to read: several texts may share one, and others have none.
        holders = members.join(needed, "node", "left_semi").groupBy("node").agg(F.min("doc").alias("doc"))
        held = _marked(docs, "doc", holders).where("_marked").select("text")
        sets = held.mapInPandas(packed, "node long, tokens binary").join(needed, "node", "left_semi").dropDuplicates(["node"])
        left = sets.select(F.col("node").alias("a"), F.col("tokens").alias("x"))
        right = sets.select(F.col("node").alias("b"), F.col("tokens").alias("y"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInPandas(compare, "a long, b long").checkpoint()

    near = passing(near)
    links = verified(near)

    def between_groups(labels: DataFrame) -> DataFrame:
        """The shared tokens, with the group of their sets, that sets of several groups have."""
        labelled = shared.join(labels, "node", "left").select("token", "node", "size", "place", F.coalesce("label", "node").alias("label"))
        several = labelled.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
        return labelled.join(several, "token", "left_semi")

    # Copies of one text are often further from each other than from it. It has most links by now, so the sets that
    # share tokens with it and aren't in its group yet are compared with it before all pairs are searched.
    labelled = between_groups(components(links))
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    hubs = labelled.join(degrees, "node").groupBy("token").agg(F.max(F.struct("count", "node", "size", "label")).alias("hub"))
    to_hubs = (
        labelled.join(hubs, "token")
        .where((F.col("label") != F.col("hub.label")) & (100 * F.least("size", "hub.size") >= percent * F.greatest("size", "hub.size")))
        .groupBy("node", F.col("hub.node").alias("other"))
        .agg(F.count("*").alias("common"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("node").orderBy(F.desc("common"), "other")))
        .where(F.col("rank") <= HUBS)
        .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
        .distinct()
        .join(near, ["a", "b"], "left_anti")
    )
    to_hubs = passing(to_hubs)
    near = near.union(to_hubs)
    links = links.union(verified(to_hubs)).checkpoint()
    labelled = materialize(documents.sparkSession, between_groups(components(links)), "near-duplicate-labels")
    other = labelled.select("token", *[F.col(c).alias(f"{c}2") for c in ("node", "size", "place", "label")])
    rest = (
        labelled.join(other, "token")
        .where((F.col("label") != F.col("label2")) & (F.col("node") < F.col("node2")))
        .where((100 * F.col("size") >= percent * F.col("size2")) & (100 * F.col("size2") >= percent * F.col("size")))
        .where(_in_reach(percent))
        .groupBy(F.col("node").alias("a"), F.col("node2").alias("b"))
        .agg(F.count("*").alias("common"), F.first(_common_column()).alias("wanted"))
        .where(F.col("common") >= F.col("wanted"))
        .select("a", "b")
        .join(near, ["a", "b"], "left_anti")
    )
    labels = components(links.union(verified(rest.checkpoint())))

    grouped = members.join(labels, "node", "left").withColumn("group", F.coalesce("label", "node"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc").alias("smallest"))
    return grouped.join(smallest, "group", "left").select("doc", "version", "n_shingles", F.coalesce("smallest", "doc").alias("component_id"))


def one_of_each(documents: DataFrame, percent: int = 75, doc_id: str = "doc_id") -> DataFrame:
    """The documents, all columns kept, without those that have a near duplicate with a smaller id in their group.

    Of several texts under one id, each stays or goes by itself. Copies with the
    same id all stay, as do copies without an id if no row of their group has one.
    """
    groups = _groups(documents, percent, doc_id, PART_LEVEL)
    extra = groups.where(~F.col("component_id").eqNullSafe(F.col("doc"))).select(F.col("doc").alias("_extra"), F.col("version").alias("_version")).distinct()
    marked = _marked(documents, doc_id, extra.withColumnRenamed("_extra", "doc"))
    some = marked.where("_marked").drop("_marked")
    same = some[doc_id].eqNullSafe(F.col("_extra")) & (F.xxhash64(some["text"]) == F.col("_version"))
    return marked.where("not _marked").drop("_marked").unionByName(some.join(extra, same, "left_anti"))
