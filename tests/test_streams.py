"""Streaming jobs: staged deliveries, a stop and restart, and equality with the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from tests.conftest import normalized
from tickwise.plans import requests as Q
from tickwise.plans.features import merged_features
from tickwise.plans.ingest import build_price_table, symbol_directory
from tickwise.streaming import price_streams as PS
from tickwise.streaming.request_stream import request_answer_stream


def _stage_deliveries(spark, source_parquet, order_col, out_dir, pieces=4):
    """Write a table as ``pieces`` Parquet files in ``order_col`` order: first half, second half."""
    df = spark.read.parquet(source_parquet)
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col))).cache()
    first, second = os.path.join(out_dir, "in"), os.path.join(out_dir, "late")
    for piece in range(1, pieces + 1):
        target = first if piece <= pieces // 2 else second
        ranked.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.parquet(os.path.join(target, f"p{piece}"))
    return first, second


def _move_in(late_dir, in_dir):
    """Deliver the late files: copy their Parquet parts into the watched folder."""
    for piece in sorted(os.listdir(late_dir)):
        for name in os.listdir(os.path.join(late_dir, piece)):
            if name.endswith(".parquet"):
                with open(os.path.join(late_dir, piece, name), "rb") as src:
                    data = src.read()
                with open(os.path.join(in_dir, f"{piece}-{name}"), "wb") as dst:
                    dst.write(data)


def _flatten(in_dir):
    """Put the first delivered parts directly into the watched folder."""
    for piece in sorted(os.listdir(in_dir)):
        sub = os.path.join(in_dir, piece)
        if os.path.isdir(sub):
            for name in os.listdir(sub):
                if name.endswith(".parquet"):
                    with open(os.path.join(sub, name), "rb") as src:
                        data = src.read()
                    with open(os.path.join(in_dir, f"{piece}-{name}"), "wb") as dst:
                        dst.write(data)


@pytest.fixture()
def price_deliveries(spark, data_root, scratch_dir):
    first, second = _stage_deliveries(spark, f"{data_root}/odd/price_rows.parquet", "file_mtime", scratch_dir)
    _flatten(first)
    return first, second


def test_ingest_stream_equals_batch_after_restart(spark, data_root, scratch_dir, price_deliveries):
    src, late = price_deliveries
    tables_dir = f"{data_root}/odd"
    out, ck = f"{scratch_dir}/prices", f"{scratch_dir}/ck"
    PS.ingest_stream(spark, src, symbol_directory(spark, tables_dir), out, ck, files_per_batch=1).awaitTermination()
    _move_in(late, src)
    PS.ingest_stream(spark, src, symbol_directory(spark, tables_dir), out, ck, files_per_batch=1).awaitTermination()
    got = normalized(spark.read.parquet(out).collect())
    want = normalized(build_price_table(spark, tables_dir).collect())
    assert got == want


def test_feature_stream_equals_batch_after_restart(spark, data_root, scratch_dir, price_deliveries):
    src, late = price_deliveries
    tables_dir = f"{data_root}/odd"
    out, ck = f"{scratch_dir}/features", f"{scratch_dir}/ck"
    model = Q.LinearVolumeModel(1, "m", (2.0, 10.0), -5.0)
    PS.feature_update_stream(spark, src, out, ck, model=model).awaitTermination()
    _move_in(late, src)
    PS.feature_update_stream(spark, src, out, ck, model=model).awaitTermination()
    got = PS.current_features(spark, out)
    cols = ["Symbol", "Date", "Volume", "Adj_Close", "vol_moving_avg", "adj_close_rolling_med"]
    want = merged_features(spark, tables_dir).select(*cols)
    # both break ties at the latest delivery by the greatest value tuple
    assert got.count() == want.count() == got.select("Symbol", "Date").distinct().count()
    g = {(r[0], r[1]): r for r in normalized(got.select(*cols).collect())}
    w = {(r[0], r[1]): r for r in normalized(want.collect())}
    assert set(g) == set(w)
    mismatched = [k for k in g if g[k] != w[k]]
    assert not mismatched, mismatched[:5]
    preds = PS.current_predictions(spark, out)
    expected = got.where("vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL")
    assert preds.count() == expected.count()
    joined = preds.join(expected, ["Symbol", "Date"])
    bad = joined.where(F.abs(F.col("prediction") - (-5 + 2 * F.col("vol_moving_avg") + 10 * F.col("adj_close_rolling_med"))) > 1e-6)
    assert bad.count() == 0


def test_request_stream_equals_batch_after_restart(spark, data_root, scratch_dir):
    tables_dir = f"{data_root}/odd"
    src, late = _stage_deliveries(spark, f"{tables_dir}/predict_requests.parquet", "received_at", scratch_dir)
    _flatten(src)
    model = Q.registry_model(spark, tables_dir)
    out, ck = f"{scratch_dir}/answers", f"{scratch_dir}/ck"
    request_answer_stream(spark, src, model, out, ck).awaitTermination()
    _move_in(late, src)
    request_answer_stream(spark, src, model, out, ck).awaitTermination()
    got = normalized(spark.read.parquet(out).select("request_id", "status", "volume", "error").collect())
    want = normalized(Q.score_with_linear(Q.request_log(spark, tables_dir), model).collect())
    assert got == want


def test_a_delivery_in_one_file_is_typed_by_several_tasks(spark, data_root, scratch_dir):
    path = f"{scratch_dir}/delivery"
    spark.read.parquet(f"{data_root}/sf0.001/price_rows.parquet").coalesce(1).write.parquet(path)
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(smallest, "1b")  # else a delivery as small as this one stays together
    try:
        typed = PS.typed_lines(spark.read.parquet(path)).withColumn("task", F.spark_partition_id())
        assert typed.select("task").distinct().count() > 1
        assert typed.count() == spark.read.parquet(path).count()
    finally:
        spark.conf.unset(smallest)
