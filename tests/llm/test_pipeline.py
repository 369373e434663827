"""The whole pipeline over a small folder of tables made up for the test, odd rows included."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.corpus import sentence


def test_each_stage_removes_what_it_is_for(spark, scratch_dir):
    rng = random.Random(11)
    leak = sentence(rng, 30)
    good = [sentence(rng, 60) for _ in range(60)]
    poor = ["!! ".join(sentence(rng, 40).upper().split()) for _ in range(20)]
    copies = [good[0], good[0] + " more"]
    made = [*good, *poor, *copies, f"{sentence(rng, 20)} {leak} {sentence(rng, 20)}", None, ""]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(made)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    kept, left = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns
        path = f"{scratch_dir}/{name.replace(' ', '-')}"
        kept.write.parquet(path)
        kept = spark.read.parquet(path)
        left[name] = {r["doc_id"] for r in kept.collect()}
    assert left["quality classifier"] & set(range(80)) == set(range(60))
    assert len(left["near duplicates"] & {0, 80, 81}) == 1 and left["near duplicates"] >= set(range(1, 60))
    assert left["benchmark decontamination"] == left["near duplicates"] - {82}
    assert left["source mixing"] <= left["benchmark decontamination"]
    written = corpus_pipeline.STAGES[-1][1](spark, kept, scratch_dir)
    assert written.count() == kept.count() and written.agg(F.min("start")).first()[0] == 0
