"""Reading per-symbol CSV folders, counting files, and single-file CSV export."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest

from tickwise.operators import prices as P
from tickwise.schemas import FEATURE_TABLE_SCHEMA
from tickwise.sources import sinks, tables

HEADER = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]

FILES = {
    "etfs/A.csv": [["2020-01-02", "1.5", "2", "1", "1.75", "1.7", "100"], ["2020-01-03", "n/a", "2", "1", "1.8", "1.8", "1.2e3"]],
    "etfs/BRK.B.csv": [["2020-01-02", "10", "11", "9", "10.5", "10.4", "123.9"]],
    "stocks/A.csv": [["2020-01-02", "1.5", "2", "1", "1.75", "1.7", "100"]],
    "stocks/P$Q.csv": [["01/02/2020", "3", "3", "3", "3", "3", "3000000000"]],
    "stocks/C+D.csv": [["2020-01-02", "4", "4", "4", "4", "4", "4"]],
    "stocks/X#.csv": [["2020-01-02", "5", "5", "5", "5", "5", "5"]],
    "stocks/A B.csv": [["2020-01-02", "6", "6", "6", "6", "6", "6"]],
    "stocks/_U.csv": [["2020-01-02", "7", "7", "7", "7", "7", "7"]],  # hidden by its leading underscore
}


def _stage(root, files, header=HEADER):
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(header)
            w.writerows(lines)


def test_csv_folders_read_as_raw_lines(spark, scratch_dir, caplog):
    _stage(scratch_dir, FILES)
    raw = tables.read_price_csv_folders(spark, scratch_dir)
    assert tables.hidden_price_files(spark, scratch_dir) == ["stocks/_U.csv"] and "stocks/_U.csv" in caplog.text
    got = sorted((r["source_path"], r["date"], r["volume"]) for r in raw.collect())
    want = sorted((p, line[0], line[6]) for p, lines in FILES.items() if "_U" not in p for line in lines)
    assert got == want
    assert raw.where("file_mtime IS NULL").count() == 0
    typed = {r["Symbol"]: r for r in P.type_price_lines(raw).collect()}
    assert set(typed) == {"A", "BRK.B", "P$Q", "C+D", "X#", "A B"}
    assert typed["P$Q"]["Date"] is None and typed["P$Q"]["Volume"] == 3000000000
    assert typed["BRK.B"]["Volume"] == 123


def test_reordered_columns_fail_the_read(spark, scratch_dir):
    _stage(scratch_dir, {"etfs/Z.csv": [["1", "2020-01-02", "1", "1", "1", "1", "1"]]}, header=["Open", "Date", *HEADER[2:]])
    with pytest.raises(Exception):
        tables.read_price_csv_folders(spark, scratch_dir, folders=("etfs",)).collect()


def test_file_counts(spark, scratch_dir):
    _stage(scratch_dir, FILES)
    os.makedirs(os.path.join(scratch_dir, "etfs", "nested"), exist_ok=True)
    with open(os.path.join(scratch_dir, "etfs", "nested", "N.csv"), "w") as fh:
        fh.write(",".join(HEADER) + "\n")
    got = {r["folder"]: r["files"] for r in tables.price_file_counts(spark, scratch_dir).collect()}
    assert got == {"etfs": 2, "stocks": 5}


def test_csv_export_round_trip(spark, scratch_dir):
    rows = [
        ("A", 'Name, with "quotes"', dt.date(2020, 1, 2), 0.1, 1e-7, 123456789.123, None, 1.0 / 3, 2**40, 2.5, None),
        ("B", "  spaced  ", None, 1.0, 2.0, 3.0, 4.0, 5.0, None, None, 0.30000000000000004),
        ("C", "line\nbreak", dt.date(1999, 12, 31), -0.0, 1e300, 5e-324, 7.0, 8.0, 0, 1.5, 2.5),
        ("D", None, dt.date(2021, 6, 30), 1.0, 1.0, 1.0, 1.0, 1.0, -5, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, FEATURE_TABLE_SCHEMA)
    out = f"{scratch_dir}/export.csv"
    back = sinks.export_csv(spark, df, out, f"{scratch_dir}/staging")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        assert fh.readline().strip() == ",".join(f.name for f in FEATURE_TABLE_SCHEMA.fields)
    again = sinks.export_csv(spark, df.limit(2), out, f"{scratch_dir}/staging2")
    assert again.count() == 2


def test_an_exported_file_is_read_back_in_parallel(spark, scratch_dir):
    rows = spark.range(20_000).selectExpr("concat('Name, ', id) as name", "if(id % 3 = 0, null, id / 7) as value")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        back = sinks.export_csv(spark, rows, f"{scratch_dir}/export.csv", f"{scratch_dir}/staging")
        assert back.rdd.getNumPartitions() > 4
        assert back.exceptAll(rows).isEmpty() and back.count() == 20_000
        broken = rows.unionByName(spark.createDataFrame([("two\nlines", 1.0), (None, None)], "name string, value double"))
        back = sinks.export_csv(spark, broken, f"{scratch_dir}/export.csv", f"{scratch_dir}/staging2")
        assert back.exceptAll(broken).isEmpty() and back.count() == 20_002
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_symbol_directory_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "symbols_valid_meta.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["Nasdaq Traded", "Symbol", "Security Name", "ETF"])
        # made-up directory lines, one symbol listed twice with differently written names
        w.writerows([["Y", "A", "Alpha Corp - Common Stock", "N"], ["Y", "A", "ALPHA CORP - COMMON STOCK ", "N"], ["N", "B.C", "Beta Fund", "Y"]])
    meta = tables.read_symbol_csv(spark, path)
    assert {"symbol", "security_name", "nasdaq_traded", "etf"} <= set(meta.columns)
    got = sorted(tuple(r) for r in P.security_names(meta).collect())
    assert got == [("A", "ALPHA CORP - COMMON STOCK "), ("A", "Alpha Corp - Common Stock"), ("B.C", "Beta Fund")]


def test_dated_snapshots_and_single_file_features(spark, scratch_dir, data_root):
    from tickwise.plans.features import run_features
    from tickwise.plans.ingest import build_price_table, run_ingest

    day = dt.date(2023, 5, 16)
    prices = build_price_table(spark, f"{data_root}/sf0.001")
    path = run_ingest(prices, scratch_dir, day)
    assert path.endswith("/2023-05-16-prices.parquet")
    assert run_ingest(prices, scratch_dir, day) == path  # a rerun the same day overwrites
    assert spark.read.parquet(path).count() == prices.count()
    out = run_features(spark, path, scratch_dir, day, files=1)
    assert out.endswith("/2023-05-16-features.parquet")
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 1
    assert spark.read.parquet(out).count() == prices.count()
