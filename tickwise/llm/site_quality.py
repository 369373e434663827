"""Judge documents by their own text and by the sites they come from.

A logistic regression on the shape of the text gives each document's evidence.
The evidence is summed by host and by path within the host. Both levels are
shrunk by empirical Bayes: a path with few documents leans on its host, a host
with few on the corpus, and how strongly follows from how much hosts (or paths)
differ. A document's posterior joins its own evidence with that of its
neighbours, itself left out.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import let, words

SHAPE = ["symbols", "capitals", "digits", "stops", "blanks", "distinct_words", "distinct_lines", "chars_per_word", "log_words"]
_SURE = 1e-4


def text_shape(text: Column) -> Column:
    """A struct of ratios that describe how a text is written; defined for null and empty texts too."""
    text = F.coalesce(text, F.lit(""))

    def shape(t: Column) -> Column:
        size = F.greatest(F.length(t), F.lit(1))
        share = lambda others: F.length(F.regexp_replace(t, others, "")) / size
        found = let(words(t), lambda a: F.struct(F.size(a).alias("n"), F.size(F.array_distinct(a)).alias("d"), F.length(F.array_join(a, "")).alias("c")))
        lines = let(F.split(t, "\n"), lambda a: F.size(F.array_distinct(a)) / F.size(a))
        return let(
            found,
            lambda w: F.struct(
                share(r"[^#*$%&|<>{}\[\]=_~^\\/@+]+").alias("symbols"),
                share(r"[^A-Z]+").alias("capitals"),
                share(r"[^0-9]+").alias("digits"),
                share(r"[^.,;:!?]+").alias("stops"),
                (1 - w["c"] / size).alias("blanks"),
                (w["d"] / F.greatest(w["n"], F.lit(1))).alias("distinct_words"),
                lines.alias("distinct_lines"),
                F.least(w["c"] / F.greatest(w["n"], F.lit(1)), F.lit(50.0)).alias("chars_per_word"),
                F.log1p(w["n"].cast("double")).alias("log_words"),
            ),
        )

    return let(text, shape)


def evidence(shapes: DataFrame, labels: DataFrame, doc_id: str) -> DataFrame:
    """``shapes`` with ``own``, the chance that a document is good by its text alone.

    ``labels`` has (id, good). With labels of one kind only, or none, every
    document gets the smoothed share of good labels.
    """
    known = labels.where("label_id is not null and good is not null").groupBy("label_id").agg(F.max("good").cast("double").alias("good"))
    train = shapes.join(known, shapes[doc_id] == known["label_id"]).select("shape", "good")
    total = train.agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("good")).first()
    if not 0 < total["good"] < total["n"]:
        return shapes.withColumn("own", F.lit((total["good"] + 1) / (total["n"] + 2)))
    assembler = VectorAssembler(inputCols=SHAPE, outputCol="features")
    ready = assembler.transform(train.select("good", "shape.*"))
    model = LogisticRegression(labelCol="good", regParam=1e-4, maxIter=50).fit(ready)
    weights = model.coefficients.toArray().tolist()
    logit = F.lit(float(model.intercept))
    for name, weight in zip(SHAPE, weights, strict=True):
        logit = logit + F.col("shape")[name] * weight
    return shapes.withColumn("own", F.least(F.greatest(1 / (1 + F.exp(-logit)), F.lit(_SURE)), F.lit(1 - _SURE)))


def _strength() -> Column:
    """How many documents a parent's mean counts as for its groups, over a table of these.

    It has each group's documents and their summed evidence (``n``,
    ``good``) and its parent's (``parent_n``, ``parent_good``). By moments: what
    the groups' means differ from their own parent's mean, less what chance
    alone gives, is the variance of the prior.
    """
    mean = F.col("parent_good") / F.col("parent_n")
    noise, share = mean * (1 - mean), 1 - F.col("n") / F.col("parent_n")
    apart = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - mean, F.lit(2)) - noise * share)
    typical = F.sum(F.col("n") * noise) / F.sum("n")
    spread = F.greatest(F.coalesce(F.try_divide(apart, F.sum(F.col("n") * share)), F.lit(0.0)), typical * 1e-3)
    return F.least(F.greatest(typical / spread - 1, F.lit(1.0)), F.lit(1000.0))


def scored(
    documents: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    host: str = "source",
    path: str = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """One row per document: id, ``own``, ``site`` (its path's posterior), ``score`` and ``kept``.

    ``labels`` has (doc_id, quality), quality 1 for good documents; repeated
    labels count once, the better one. ``host`` and ``path`` name the columns of
    a document's site and of its part of the site; null is a site of its own. A
    null text counts as empty. Repeated rows are scored one by one. Other
    columns are ignored.
    """
    shapes = documents.select(
        F.col(doc_id), F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"), text_shape(F.col("text")).alias("shape")
    ).checkpoint()
    rated = evidence(shapes, labels.select(F.col(doc_id).alias("label_id"), F.col("quality").alias("good")), doc_id).drop("shape")

    paths = rated.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own").alias("good")).checkpoint()
    hosts = paths.groupBy(F.col("host").alias("h")).agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good")).checkpoint()
    total = hosts.agg(F.sum("host_n").alias("parent_n"), F.sum("host_good").alias("parent_good"))
    overall = hosts.withColumnsRenamed({"host_n": "n", "host_good": "good"}).join(F.broadcast(total))  # one row, as are the strengths
    overall = overall.agg((F.sum("good") / F.sum("n")).alias("mean"), _strength().alias("host_strength"))
    known = paths.join(hosts, F.col("host").eqNullSafe(F.col("h"))).drop("host")
    within = known.withColumnsRenamed({"host_n": "parent_n", "host_good": "parent_good"}).agg(_strength().alias("path_strength"))
    sites = known.withColumnsRenamed({"path": "p", "n": "path_n", "good": "path_good"}).join(F.broadcast(overall)).join(F.broadcast(within))
    odds = lambda p: F.log(p / (1 - p))
    host_mean = (F.col("host_good") - F.col("own") + F.col("host_strength") * F.col("mean")) / (F.col("host_n") - 1 + F.col("host_strength"))
    path_mean = (F.col("path_good") - F.col("own") + F.col("path_strength") * F.col("host_mean")) / (F.col("path_n") - 1 + F.col("path_strength"))
    return (
        rated.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
        .withColumn("host_mean", host_mean)
        .withColumn("site", F.least(F.greatest(path_mean, F.lit(_SURE)), F.lit(1 - _SURE)))
        .withColumn("score", 1 / (1 + F.exp(-(odds(F.col("own")) + odds(F.col("site")) - odds(F.col("mean"))))))
        .select(doc_id, "own", "site", "score", (F.col("score") >= threshold).alias("kept"))
    )


def good_documents(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", **settings) -> DataFrame:
    """The documents, all columns kept, that ``scored`` doesn't reject.

    Rows without an id stay. Rows that share an id go if any of them is rejected.
    """
    bad = scored(documents, labels, doc_id, **settings).where("not kept").select(F.col(doc_id).alias("_bad")).distinct()
    return documents.join(bad, documents[doc_id] == F.col("_bad"), "left_anti")
