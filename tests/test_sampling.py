"""Sampling and splitting laws: reproducible, partition-independent, exact where promised."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tickwise.operators import sampling as S

SCHEMA = "k int, v double, s string"


def _rows(n=3000):
    rows = [(i, float(i % 17), f"s{i % 5}") for i in range(n)]
    rows += [(7, 7.0, "s2")] * 400  # a hot group of identical rows
    rows += [(None, None, None)] * 3  # rows of nulls
    return rows


def _frame(spark, rows, parts):
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_drop_incomplete(spark):
    df = spark.createDataFrame([(1, 1.0, "a"), (2, None, "b"), (3, float("nan"), "c"), (None, 1.0, "d")], SCHEMA)
    assert sorted(r["k"] for r in S.drop_incomplete(df).collect()) == [1]
    assert sorted(r["k"] for r in S.drop_incomplete(df, ["k"]).collect()) == [1, 2, 3]


def test_numbered_copies_spreads_big_groups(spark):
    rows = [(1, 1.0, "x")] * 50 + [(2, 2.0, "y")] * 3
    out = S.numbered_copies(spark.createDataFrame(rows, SCHEMA), block=8).collect()
    copies = sorted((r["k"], r["_copy"]) for r in out)
    assert copies == sorted([(1, i) for i in range(1, 51)] + [(2, i) for i in range(1, 4)])


def test_sample_fraction_laws(spark):
    rows = _rows()
    n, p = len(rows), 0.05
    a = _multiset(S.sample_fraction(_frame(spark, rows, 3), p, seed=7))
    b = _multiset(S.sample_fraction(_frame(spark, rows, 11), p, seed=7))
    assert a == b
    total = sum(a.values())
    assert abs(total - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    source = Counter(rows)
    assert all(c <= source[r] for r, c in a.items())
    # copies are drawn independently: some but not all of the 400 identical rows
    assert 0 < a[(7, 7.0, "s2")] < 400
    assert _multiset(S.sample_fraction(_frame(spark, rows, 3), p, seed=8)) != a


def test_split_train_test_laws(spark):
    rows = _rows()
    n = len(rows)
    a = S.split_train_test(_frame(spark, rows, 4), seed=3).collect()
    b = S.split_train_test(_frame(spark, rows, 9), seed=3).collect()
    assert Counter(tuple(r) for r in a) == Counter(tuple(r) for r in b)
    assert Counter(tuple(r)[:3] for r in a) == Counter(rows)
    train = sum(1 for r in a if r["is_train"])
    assert abs(train - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1


@pytest.mark.parametrize("n", [1000, 10])
def test_sample_n_laws(spark, n):
    rows = _rows()
    a = _multiset(S.sample_n(_frame(spark, rows, 5), n, seed=1))
    b = _multiset(S.sample_n(_frame(spark, rows, 2), n, seed=1))
    assert a == b and sum(a.values()) == n
    source = Counter(rows)
    assert all(c <= source[r] for r, c in a.items())


def test_sample_n_returns_everything_when_small(spark):
    rows = _rows(20)
    assert _multiset(S.sample_n(_frame(spark, rows, 3), 10_000, seed=1)) == Counter(rows)


@pytest.mark.parametrize("size", [0.2, 0.5, 0.013])
def test_split_exact_laws(spark, size):
    rows = _rows()
    a = S.split_exact(_frame(spark, rows, 4), size, seed=42).collect()
    b = S.split_exact(_frame(spark, rows, 7), size, seed=42).collect()
    assert Counter(tuple(r) for r in a) == Counter(tuple(r) for r in b)
    assert Counter(tuple(r)[:3] for r in a) == Counter(rows)
    assert sum(1 for r in a if r["is_test"]) == math.ceil(size * len(rows))


def test_split_exact_small_inputs(spark):
    for n in [0, 1, 2, 5]:
        rows = [(i, 1.0, "a") for i in range(n)]
        out = S.split_exact(spark.createDataFrame(rows, SCHEMA), 0.2, seed=42).collect()
        assert len(out) == n and sum(r["is_test"] for r in out) == math.ceil(0.2 * n)


@pytest.mark.parametrize("buckets", [4, 1 << 16])
def test_split_exact_takes_smallest_keys(spark, monkeypatch, buckets):
    # Few buckets make both bucket levels straddle the cut with many rows each.
    monkeypatch.setattr(S, "SPLIT_BUCKETS", buckets)
    rows = _rows(600)
    df = _frame(spark, rows, 5)
    cols = df.columns
    keyed = S.with_random_key(df, S.SALT_SPLIT_EXACT, 42).collect()
    ordered = sorted(keyed, key=lambda r: (r["_key"], tuple((x is not None, x) for x in r[:3]), r["_copy"]))
    cut = math.ceil(0.3 * len(rows))
    want = Counter((*tuple(r[c] for c in cols), i < cut) for i, r in enumerate(ordered))
    got = Counter(tuple(r) for r in S.split_exact(df, 0.3, seed=42).collect())
    assert got == want
