"""Rules and models: exact counts, and accuracy on rows that weren't learned from."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tickwise.llm import adaptive_rules, pitman_yor, site_quality, toxicity
from tickwise.llm.text import mixed

from tests.llm.corpus import documents, no_documents, sentence, texts


def test_rule_counts(spark):
    got = {r["doc_id"]: r for r in adaptive_rules.judged(documents(spark)).collect()}
    for i, t in enumerate(texts()):
        t = t or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", t)
        keys = [tuple(found[j : j + 8]) for j in range(len(found) - 7)]
        times = Counter(keys)
        repeated = len({j + k for j, key in enumerate(keys) if times[key] > 1 for k in range(8)})
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), repeated)
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_symbols"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == want
        failed = len(found) < 20 or 100 * repeated > 30 * len(found)
        assert got[i]["base_failed"] == failed and not (failed and got[i]["kept"])


def test_rules_follow_their_group(spark):
    rng = random.Random(2)
    plain = [(i, sentence(rng, 40), "en", "prose") for i in range(300)]
    tables = [(300 + i, sentence(rng, 40).replace(" ", " | "), "en", "tables") for i in range(300)]
    odd = [(600, sentence(rng, 40).replace(" ", " | "), "en", "prose")]
    got = adaptive_rules.judged(spark.createDataFrame(plain + tables + odd, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in got.where("not kept").collect()] == [600]


def test_groups_with_other_habits_have_other_limits(spark):
    rng = random.Random(9)
    text = lambda least, most: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(least, most))) for _ in range(40))
    rows = [(i, *((text(3, 6), "en", "short") if i % 2 else (text(7, 12), "en", "long"))) for i in range(600)]
    rows += [(600, text(7, 12), "en", "short"), (601, text(7, 12), "en", "long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    limits = adaptive_rules.group_limits(adaptive_rules.group_sketches(adaptive_rules.document_counts(docs)))
    found = {r["source"]: r["limits"]["chars_per_word"] for r in limits.collect()}
    assert 4.5 < found["short"] < 9 < found["long"] < 15
    kept = {r["doc_id"]: r["kept"] for r in adaptive_rules.judged(docs).collect()}
    assert not kept[600] and kept[601]


def test_language_model(spark):
    learned = F.col("doc_id") % 3 != 0
    got = {r["doc_id"]: r for r in pitman_yor.scored(documents(spark), learned).collect()}
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in texts()]
    counts = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), n)
        assert math.isclose(got[i]["base_score"], sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
        assert got[i]["score"] < 0


def test_language_model_beats_word_counts_on_new_text(spark):
    rng = random.Random(4)
    common = [[f"{x}{i}" for i in range(60)] for x in ("ka", "lo")]
    rows = [(i, " ".join(rng.choice(common[i % 2][: 1 + rng.randrange(60)]) + "xy"[i % 2] for _ in range(100))) for i in range(200)]
    got = pitman_yor.scored(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 0).where("not training")
    total = got.agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_language_model_learns_word_order(spark):
    rng = random.Random(6)
    ring = [f"{sentence(rng, 1)}x{i}ed" for i in range(150)]  # every word has one successor, and all end alike
    rows = [(i, " ".join(ring[(i * 7 + j) % 150] for j in range(60))) for i in range(200)]
    got = pitman_yor.scored(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 0).where("not training")
    total = got.agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1] / 4


def test_number_of_tables_follows_its_distribution():
    # Two customers: the second opens a table with weight 0.6 against 1 - 0.8. Many customers: 1 + 0.6 / 0.8 tables on average.
    keys = mixed(np.arange(40000, dtype=np.uint64))
    weight = lambda rows, own: np.full(np.broadcast_shapes(np.shape(rows), np.shape(own)), 0.6)
    for n, mean in ((1, 1), (2, 1.75), (200, 1.76), (5000, 1.75)):
        assert abs(pitman_yor._seated(np.full(len(keys), n), weight, 0.8, keys).mean() - mean) < 0.03


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    toxic = [i % 5 == 0 for i in range(600)]
    rows = [(i, sentence(rng, 30) + (" You are a vile fool, scram!" if t else " have a nice day")) for i, t in enumerate(toxic)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:300])], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.scored(docs, labels).collect()}
    assert all((got[i] >= 0.5) == toxic[i] for i in range(300, 600))
    assert 0 <= got[600] == got[601] < 0.5


def test_toxicity_tells_density_from_passing_use(spark):
    rng = random.Random(7)
    toxic = [i % 5 == 0 for i in range(600)]
    # Made up for the test: all texts have the word, toxic ones have it often.
    rows = [(i, sentence(rng, 60) + " krumpel" * (5 if t else 1)) for i, t in enumerate(toxic)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:300])], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.scored(docs, labels).collect()}
    above = [got[i] > got[j] for i in range(300, 600) for j in range(300, 600) if toxic[i] and not toxic[j]]
    assert sum(above) > 0.99 * len(above)


def test_site_quality_on_held_out_rows(spark):
    rng = random.Random(5)
    good = [i % 4 != 0 for i in range(400)]
    rows = [(i, sentence(rng, 40) if g else sentence(rng, 40).upper().replace(" ", "!! "), "en", f"s{i % 3}") for i, g in enumerate(good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good[:200])], "doc_id long, quality int")
    got = {r["doc_id"]: r["kept"] for r in site_quality.scored(docs, labels).collect()}
    assert got == dict(enumerate(good))


def test_alike_paths_lean_on_their_own_host(spark):
    # Two hosts that differ greatly, each with ten paths that don't: what tells paths apart is chance.
    groups = lambda apart: [(40.0, 40 * (m + apart * (-1) ** i), 400.0, 400 * m) for m in (0.2, 0.8) for i in range(10)]
    strength = lambda apart: spark.createDataFrame(groups(apart), "n double, good double, parent_n double, parent_good double").agg(site_quality._strength()).first()[0]
    assert strength(0.0) > 900 and strength(0.05) > 900
    # Paths that are 0.19 off their host's mean: variance 0.0361 * 10 / 9 less a fortieth of 0.16, against 0.16 in all.
    assert math.isclose(strength(0.19), 0.16 / (0.0361 / 0.9 - 0.16 / 40) - 1, rel_tol=1e-9)
    one_path_each = [(40.0, 8.0, 40.0, 8.0), (40.0, 32.0, 40.0, 32.0)]
    assert spark.createDataFrame(one_path_each, "n double, good double, parent_n double, parent_good double").agg(site_quality._strength()).first()[0] > 900


def test_rejected_documents_go_and_rows_without_an_id_stay(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 40) if i % 2 else "!! ".join(sentence(rng, 40).upper().split()), "en", "s") for i in range(200)]
    docs = spark.createDataFrame([*rows, (None, "X!! Y!!", "en", "s"), (1, rows[1][1], "en", "s")], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    kept = site_quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == sorted([-1, 1, *range(1, 200, 2)])


def test_odd_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, None), (2, None, 1), (None, 1, 1), (2, 0, 0)], "doc_id long, quality int, toxic int")
    for docs, n in ((documents(spark), len(texts())), (no_documents(spark), 0)):
        for known in (labels, labels.limit(0)):
            assert site_quality.scored(docs, known).count() == n
            assert toxicity.scored(docs, known).count() == n
    assert adaptive_rules.judged(no_documents(spark)).count() == 0
    assert pitman_yor.scored(no_documents(spark), F.lit(True)).count() == 0
