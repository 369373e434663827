"""Request parsing and validation over whole logs, checked against a plain-Python restatement."""

from __future__ import annotations

import math
import re
import unicodedata
from urllib.parse import unquote_plus

import pyarrow.parquet as pq
import pytest

from tickwise.plans import requests as Q

_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _param(query, name):
    if query is None:
        return None
    for piece in query.split("&"):
        key, eq, value = piece.partition("=")
        if unquote_plus(key, errors="replace") == name:
            return unquote_plus(value, errors="replace") if eq else ""
    return None


def _number(text):
    t = text.strip()
    t = "".join(str(unicodedata.digit(c)) if unicodedata.category(c) == "Nd" else c for c in t)
    if not _NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _expected(query, model):
    vol, med = _param(query, "vol_moving_avg"), _param(query, "adj_close_rolling_med")
    if not vol or not med:
        return vol, med, 400, None, Q.MISSING_VALUES
    v, m = _number(vol), _number(med)
    if v is None or m is None:
        return vol, med, 400, None, Q.NOT_FINITE
    p = model.intercept + model.coefficients[0] * v + model.coefficients[1] * m
    if not math.isfinite(p) or not -(2**63) <= math.trunc(p) < 2**63:
        return vol, med, 400, None, Q.OUT_OF_RANGE
    return vol, med, 200, math.trunc(p), None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_request_log_matches_python(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    model = Q.registry_model(spark, tables_dir)
    log = pq.read_table(f"{tables_dir}/predict_requests.parquet", columns=["request_id", "query"]).to_pylist()
    want = {r["request_id"]: _expected(r["query"], model) for r in log}
    parsed = {r["request_id"]: (r["vol_text"], r["med_text"]) for r in Q.parse_request_query(spark, tables_dir).collect()}
    answers = Q.score_with_linear(Q.request_log(spark, tables_dir), model).collect()
    assert len(answers) == len(want) == len(parsed)
    for r in answers:
        w = want[r["request_id"]]
        assert parsed[r["request_id"]] == w[:2], (r["request_id"], parsed[r["request_id"]], w)
        assert (r["status"], r["volume"], r["error"]) == w[2:], (r["request_id"], tuple(r), w)


def test_query_decoding_fuzz(spark):
    import random

    from pyspark.sql import functions as F

    from tickwise.functions.text import query_param

    rnd = random.Random(7)
    # made-up query fragments: names, separators, escapes (valid, invalid, multi-byte) and plain text
    atoms = ["vol_moving_avg", "adj_close_rolling_med", "=", "&", "+", "%", "%2", "%2B", "%3D", "%26", "%C3%A9",
             "%C3", "%E2%82", "%FF", "%G1", "１", "é", "1", "2.5", "-", " ", "x", "%41", "%7e"]
    queries = ["".join(rnd.choice(atoms) for _ in range(rnd.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(queries)), "i int, q string")
    got = df.select("i", query_param("q", "vol_moving_avg").alias("v"), query_param("q", "adj_close_rolling_med").alias("m"))
    for row in got.orderBy(F.col("i")).collect():
        q = queries[row["i"]]
        assert (row["v"], row["m"]) == (_param(q, "vol_moving_avg"), _param(q, "adj_close_rolling_med")), q
