"""From raw documents to token files: reject poor text, near duplicates and benchmark leaks, mix the sources, encode.

Each stage takes the documents that the stage before has kept and the folder of
the side tables; its result is stored as Parquet before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm import decontamination, ngram_jaccard, queries, site_quality, source_mixing
from tickwise.sources.sinks import materialize


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return site_quality.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_jaccard.one_of_each(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the sources to their target weights."""
    return source_mixing.mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; one row per document tells where it is and its checksum."""
    return queries.token_digests(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", free_of_benchmarks),
    ("source mixing", source_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
