"""The corpus operators applied, with production settings, to the tables of one folder.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    adaptive_rules,
    decontamination,
    fill_in_middle,
    ngram_jaccard,
    piecewise_hash,
    pitman_yor,
    repeated_passages,
    site_quality,
    source_mixing,
    token_files,
    toxicity,
    whitening,
)
from tickwise.sources.sinks import run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all sources at weights 5, 2, 1: how many words of each document it takes."""
    mix = source_mixing.mixed(_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def adaptive_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the verdict of the adaptive quality rules for each document."""
    return adaptive_rules.judged(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return decontamination.contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def site_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, judged by its text and its source; a source's languages are its paths."""
    return site_quality.scored(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's chance of being toxic; a fifth of the labels, picked by id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity.scored(_table(spark, tables_dir, "documents"), labels)
    return scores.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return ngram_jaccard.near_duplicates(_table(spark, tables_dir, "documents"))


def token_digests(documents: DataFrame) -> DataFrame:
    """Write all documents as token files in the shared folder and give the place and checksum of each, as read back."""
    spark = documents.sparkSession
    path = run_dir(spark, "token-files")
    token_files.write_token_files(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select(
        F.col("doc").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, read back."""
    return token_digests(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log probability; a seventh of the documents, picked by id, isn't learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = pitman_yor.scored(_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand earlier in the corpus, and a checksum of the words that are left."""
    kept = repeated_passages.without_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of its edited text, and how like they are to each other and to the next document's."""
    made = piecewise_hash.edited_by_next(_table(spark, tables_dir, "documents"))
    near = lambda other: piecewise_hash.likeness(F.col("fingerprint"), F.col(other))
    return made.select(
        F.col("doc").alias("doc_id"),
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        near("edited_fingerprint").alias("near_edited"),
        near("next_fingerprint").alias("near_next"),
    )


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut and reordered for fill-in-middle training, with checksums of the new text and of the old one rebuilt."""
    made = fill_in_middle.arranged(fill_in_middle.framed(_table(spark, tables_dir, "documents")))
    return fill_in_middle.with_digests(made).withColumnRenamed("doc", "doc_id")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding along the 16 main directions of the table, one row for each."""
    vectors = whitening.grid_vectors(_table(spark, tables_dir, "embeddings"))
    model = whitening.fit(vectors)
    columns = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns.format(vectors.schema["vec_id"].dataType.simpleString()))
    shares = F.array(*[F.lit(float(e / model.trace)) for e in model.values])
    rows = whitening.whitened(vectors, model).select("row", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        F.col("row").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
