"""Document quality rules whose limits follow the corpus.

Every document gets a few counts. Their ratios are gathered in quantile
sketches per language and source: logarithmic bins with counts, which merge by
addition and give each quantile at most 2% above its value, in whatever order rows
arrive. A ratio far above the usual spread of its group fails the document, so
a source of tables or code isn't judged by the habits of prose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.text import SPACE, let, window_hashes, words

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BIN_BASE = 1.02
# The least limits of a group without spread, which would otherwise fail whatever differs at all.
LEAST_LIMITS = {"symbols_per_word": 0.3, "dup_line_share": 0.3, "chars_per_word": 15.0}


def repeated_words(found: Column, length: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of ``length`` words that occurs twice or more in the same text."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda s, i: F.when(i + 1 < F.size(starts), F.least(starts[i + 1] - s, F.lit(length))).otherwise(F.lit(length))
        )
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, x: a + x)

    def repeats(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            placed,
            lambda p: F.array_sort(
                F.transform(
                    F.filter(
                        p,
                        lambda x, j: ((j > 0) & (F.get(p, j - 1)["h"] == x["h"])) | F.coalesce(F.get(p, j + 1)["h"] == x["h"], F.lit(False)),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        return let(starts, covered)

    return let(
        window_hashes(found, length),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(repeats(h)),
    )


def document_counts(documents: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Per document its language, source and the counts that the rules use."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        documents.select(F.col(doc_id), F.col("lang"), F.col("source"), text.alias("text"))
        .withColumn("found", words(F.col("text")))
        .withColumn("lines", let(lines, lambda a: F.struct(F.size(a).alias("all"), F.size(F.array_distinct(a)).alias("distinct"))))
        .select(
            doc_id,
            "lang",
            "source",
            F.size("found").cast("long").alias("n_words"),
            F.length(F.array_join("found", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.col("lines.all") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
            F.col("lines.all").cast("long").alias("n_lines"),
            repeated_words(F.col("found")).alias("n_repeat_words"),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        )
    )


def _ratios() -> dict[str, Column]:
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "chars_per_word": per("word_chars", "n_words"),
    }


def group_sketches(counts: DataFrame) -> DataFrame:
    """(lang, source, measure, bin, n): the sketch of each ratio in each group; sum ``n`` by bin to merge groups."""
    pairs = F.explode(F.create_map(*[x for k, v in _ratios().items() for x in (F.lit(k), v)]))
    binned = F.when(F.col("value") > 1e-6, F.ceil(F.log(F.col("value")) / F.log(F.lit(BIN_BASE)))).otherwise(F.lit(-1000))
    return (
        counts.where("not base_failed")
        .select("lang", "source", pairs.alias("measure", "value"))
        .groupBy("lang", "source", "measure", binned.cast("int").alias("bin"))
        .agg(F.count("*").alias("n"))
    )


def _quantiles(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """The rows, median and 90% quantile of each merged sketch."""
    merged = sketches.groupBy(*keys, "measure", "bin").agg(F.sum("n").alias("n"))
    each = Window.partitionBy(*keys, "measure")
    ranked = merged.withColumn("upto", F.sum("n").over(each.orderBy("bin"))).withColumn("rows", F.sum("n").over(each))
    value = F.when(F.col("bin") == -1000, F.lit(0.0)).otherwise(F.pow(F.lit(BIN_BASE), F.col("bin")))
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("rows"), value))
    return ranked.groupBy(*keys, "measure").agg(F.first("rows").alias("rows"), at(0.5).alias("middle"), at(0.9).alias("high"))


def group_limits(sketches: DataFrame, min_rows: int = 200, spread: float = 3.0) -> DataFrame:
    """(lang, source, limits): the most that each ratio may be in each group.

    A limit lies above the 90% quantile by ``spread`` times that quantile's
    distance from the median. Where the two are equal, the limit is the quantile
    or the measure's least limit, whichever is higher. A group with fewer than ``min_rows`` documents uses the merged sketch of its
    language, and a language with fewer that of the corpus.
    """
    own = _quantiles(sketches, ["lang", "source"])
    by_lang = _quantiles(sketches, ["lang"]).select(F.col("lang").alias("l"), F.col("measure").alias("m"), F.struct("rows", "middle", "high").alias("wide"))
    overall = _quantiles(sketches, []).select(F.col("measure").alias("o"), F.struct("rows", "middle", "high").alias("all"))
    least = F.create_map(*[F.lit(x) for kv in LEAST_LIMITS.items() for x in kv])
    above = F.col("q.high") - F.col("q.middle")
    limit = F.when(above > 0, F.col("q.high") + spread * above).otherwise(F.greatest(F.col("q.high"), least[F.col("measure")]))
    joined = own.join(by_lang, F.col("lang").eqNullSafe(F.col("l")) & (F.col("measure") == F.col("m"))).join(overall, F.col("measure") == F.col("o"))
    chosen = (
        F.when(F.col("rows") >= min_rows, F.struct("rows", "middle", "high"))
        .when(F.col("wide.rows") >= min_rows, F.col("wide"))
        .otherwise(F.col("all"))
    )
    return (
        joined.withColumn("q", chosen)
        .withColumn("limit", limit)
        .groupBy("lang", "source")
        .agg(F.map_from_entries(F.collect_list(F.struct("measure", "limit"))).alias("limits"))
    )


def judged(documents: DataFrame, doc_id: str = "doc_id", min_rows: int = 200, spread: float = 3.0) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    ``kept`` is false for documents under 20 words or with over 30% of their
    words in repeated passages, and for those with a ratio above their group's
    limit. A null text counts as empty. A null language or source forms a group
    of its own; repeated rows are judged one by one. Other columns are ignored.
    """
    counts = document_counts(documents, doc_id).checkpoint()
    limits = group_limits(group_sketches(counts), min_rows, spread).select(F.col("lang").alias("l"), F.col("source").alias("s"), "limits")
    within = F.lit(True)
    for name, ratio in _ratios().items():
        within = within & (ratio <= F.coalesce(F.col("limits")[name], F.lit(float("inf"))))
    return (
        counts.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("kept", ~F.col("base_failed") & within)
        .select(doc_id, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    )
