"""Source mixing, token files and WARC records."""

import gzip
import os
import time
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tickwise.llm import source_mixing, token_files, warc_derivatives

from tests.llm.corpus import documents, no_documents, sentence, texts


def targets(sizes: list[int], weights: list[int], most: float) -> list[float]:
    full: set[int] = set()
    while True:
        left = sum(sizes) - sum(most * sizes[i] for i in full)
        rest = sum(w for i, w in enumerate(weights) if i not in full)
        out = [most * s if i in full else left * weights[i] / rest for i, s in enumerate(sizes)]
        above = {i for i, t in enumerate(out) if i not in full and t > most * sizes[i] + 1e-9}
        if not above:
            return out
        full |= above


def test_targets_are_capped_and_shared_again(spark):
    sizes = [10, 500, 40, 1000, 7, 7, 0]
    rows = [(f"s{i}", s) for i, s in enumerate(sizes[:-1])] + [(None, sizes[-1])]
    got = source_mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long")).orderBy(F.col("source").asc_nulls_last()).collect()
    assert np.allclose([r["target"] for r in got], targets(sizes, [5, 2, 1, 5, 2, 1, 5], 3.0))


def test_mix_comes_near_its_targets_and_repeats(spark):
    import random

    rng = random.Random(6)
    rows = [(i, sentence(rng, 5 + i % 40), ["a", "b", None][i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mixing.mixed(docs)
    taken = mix.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    for r in taken.collect():
        assert abs(r["taken"] - r["target"]) <= 5 and r["most"] <= 3
    again = source_mixing.mixed(docs.repartition(7))
    assert sorted(mix.select("doc_id", "copies").collect()) == sorted(again.select("doc_id", "copies").collect())


def test_a_source_without_extra_copies_spreads_over_the_rank_buckets(spark):
    # One source reaches its limit of three copies, one has no words; neither takes an extra copy.
    rows = [(i, "word", "a") for i in range(300)] + [(300 + i, "word " * 10, "b") for i in range(300)] + [(600 + i, "", "c") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "0.5D as liking")
    seen = source_mixing.with_ranks(docs).groupBy("source").agg(F.countDistinct("bucket").alias("n")).collect()
    assert len(seen) == 3 and all(r["n"] > 200 for r in seen)
    most = {r["source"]: r["n"] for r in source_mixing.mixed(docs.drop("liking")).groupBy("source").agg(F.max("copies").alias("n")).collect()}
    assert most["a"] == 3 and most["c"] == 0


def test_extra_copies_follow_the_inclusion_odds(spark):
    # Source "a" is thinned to a part of its words; its documents are short, middling and long.
    rows = [(i, "word " * (20, 200, 1000)[i % 3], "a") for i in range(6000)] + [(6000 + i, "word " * 1000, "b") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    share = lambda mix: {r["size"]: r["share"] for r in mix.where("source = 'a'").groupBy("size").agg(F.avg("copies").alias("share")).collect()}
    found = share(source_mixing.mixed(docs, weights=(1, 2)))
    odds = {n: p / (1 - p) for n, p in found.items()}
    assert 0 < found[20] < found[200] < found[1000] < 1
    assert abs(odds[200] / odds[20] / 10 - 1) < 0.35 and abs(odds[1000] / odds[200] / 5 - 1) < 0.35
    even = share(source_mixing.mixed(docs, weights=(1, 2), preference=F.lit(0.5)))
    assert max(even.values()) - min(even.values()) < 0.05


def test_the_last_place_goes_to_one_of_several_equal_rows(spark):
    rows = [(1, "word " * 10, "a")] * 300 + [(2 + i, "word " * 10, "b") for i in range(300)]
    mix = source_mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in mix.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= 5


def test_mixed_documents_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "some words here", "a", i, i, i, i) for i in range(9)], "doc_id long, text string, source string, _id long, _copies long, id long, row long")
    got = source_mixing.mixed_documents(docs)
    assert got.columns == docs.columns and got.count() == 9 and got.where("_id = doc_id and row = doc_id").count() == 9


def test_mix_of_odd_rows(spark):
    got = source_mixing.mixed_documents(documents(spark))
    assert got.columns == documents(spark).columns and got.where("text is null or trim(text) = ''").count() == 0
    assert source_mixing.mixed(documents(spark)).count() == len(texts())
    assert source_mixing.mixed(no_documents(spark)).count() == 0


def test_block_round_trip():
    rng = np.random.default_rng(7)
    for n in (1, 5, 1023, 1024, 1025, 40_000):
        ids = np.minimum(rng.geometric(0.01, n), 5000)
        freq = token_files.frequency_table(np.bincount(ids, minlength=5001))
        assert freq.sum() == 1 << token_files.SCALE
        assert (token_files.Decoder(freq).ids(token_files.encode_block(ids, freq), n) == ids).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(documents(spark), f"{scratch_dir}/files", path)
    got = {r["doc"]: r for r in token_files.read_token_files(spark, f"{scratch_dir}/files").collect()}
    start = 0
    for i, made in enumerate(Tokenizer.from_file(path).encode_batch([t or "" for t in texts()], add_special_tokens=False)):
        assert got[i]["start"] == start and np.frombuffer(got[i]["ids"], "<u4").tolist() == [*made.ids, 2]
        start += len(made.ids) + 1
    token_files.write_token_files(no_documents(spark), f"{scratch_dir}/none", path)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_unclosed_tags_end_the_text_in_linear_time():
    for opening in ("<p ", "<b ", "</x", "<!--", "<script "):
        start = time.process_time()
        assert warc_derivatives.page_text("<p>seen" + opening * 200_000) == "seen"
        assert time.process_time() - start < 5


def test_warc_records(spark, scratch_dir):
    # Responses made up for the test; the third is compressed, the fourth damaged.
    page = "<html><head><title>T &amp; U</title><script>var x='<p>';</script></head><body><p>One<b>two</b></p><!-- no --><p>Three</body>"
    http = lambda headers, payload: f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload
    blocks = [
        http("Content-Type: text/html; charset=latin-1\r\nX-A: b", page.encode()),
        http("Content-Type: image/png", b"\x89PNG"),
        http("Content-Type: text/html\r\nContent-Encoding: gzip", gzip.compress(page.encode())),
        http("Content-Type: text/html\r\nContent-Encoding: gzip", b"damaged"),
        None,
        b"",
    ]
    rows = [(f"<urn:uuid:{i}>", f"http://h/{i}", None, bytearray(b) if b is not None else None, "x") for i, b in enumerate(blocks)]
    records = warc_derivatives.derived_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, warc_type string"))
    got = records.collect()
    assert [r["refers_to"] for r in got if r["warc_type"] == "metadata"] == [r[0] for r in rows]
    assert {r["refers_to"]: r["block"] for r in got if r["warc_type"] == "conversion"} == {rows[i][0]: "T & U\nOnetwo\nThree" for i in (0, 2)}
    assert "http-header-x-a: b\r\n" in got[0]["block"]
    warc_derivatives.write_warc(records.coalesce(1), f"{scratch_dir}/warc")
    data = gzip.decompress(next(Path(scratch_dir, "warc").glob("part-*")).read_bytes())
    for r in got:
        head, _, data = data.partition(b"\r\n\r\n")
        size = int(head.rpartition(b"Content-Length: ")[2])
        assert f"Source-Payload-Digest: {r['source_payload_digest']}\r\n".encode() in head
        assert head.startswith(b"WARC/1.1\r\n") and data[:size].decode() == r["block"] and data[size : size + 4] == b"\r\n\r\n"
        data = data[size + 4 :]
    assert data == b""
