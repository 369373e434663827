"""Laws of the training jobs: sides that add up, and one split wherever the seed is the same."""

from pyspark.sql import functions as F
from tickwise.plans import training


def test_jobs_share_one_split(spark, data_root):
    tables = f"{data_root}/sf0.001"
    split = training.split_train_test(spark, tables)
    sides = {r["is_train"]: r["count"] for r in split.groupBy("is_train").count().collect()}
    compared = {r["model"]: r["rows"] for r in training.compare_models(spark, tables).collect()}
    assert compared == {"linear": sides[False], "forest": sides[False]}
    trained = training.train_volume_model(spark, tables).first()
    assert (trained["train_rows"], trained["test_rows"]) == (sides[True], sides[False]) and trained["iterations"] <= 10


def test_retraining_from_a_stored_feature_table(spark, data_root):
    tables = f"{data_root}/sf0.001"
    stored = training.stored_feature_table(spark, tables)
    got = training.retrain_volume_models(spark, tables, feature_table=stored)
    totals = [r["n"] for r in got.groupBy("model").agg(F.sum("rows").alias("n")).collect()]
    assert got.count() == 4 and totals == [training.complete_rows(spark.read.parquet(stored)).count()] * 2


def test_forest_sample_holds_out_a_fifth(spark, data_root):
    got = training.forest_sample_evaluation(spark, f"{data_root}/sf0.001").first()
    assert got["test_rows"] == 200 and got["train_rows"] == 800
