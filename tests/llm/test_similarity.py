"""Near duplicates, repeated passages and benchmark leaks against brute force."""

import random

from tickwise.llm import decontamination, ngram_jaccard, repeated_passages

from tests.llm.corpus import documents, no_documents, sentence, shingles, texts


def test_near_duplicate_groups_equal_those_of_all_pairs(spark):
    sets = [shingles(t) for t in texts()]
    group = list(range(len(sets)))
    for _ in sets:  # the smallest id spreads along the links
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = min(group[i], group[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_jaccard.near_duplicates(documents(spark)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = ngram_jaccard.one_of_each(documents(spark))
    assert kept.columns == documents(spark).columns
    assert {r["doc_id"] for r in kept.collect()} == set(group)


def test_repeated_rows_share_a_group(spark):
    twice = documents(spark).union(documents(spark))
    got = ngram_jaccard.near_duplicates(twice).collect()
    assert len(got) == 2 * len(texts()) and len({(r["doc_id"], r["component_id"]) for r in got}) == len(texts())


def test_dealing_out_frequent_tokens_changes_no_group(spark):
    plain, dealt = (ngram_jaccard.near_duplicates(documents(spark), part_level=level).collect() for level in (100, -2))
    assert sorted(plain, key=str) == sorted(dealt, key=str)


def test_links_of_rows_without_an_id_or_with_a_shared_one(spark):
    rng = random.Random(8)
    pairs = []
    for i in range(8):  # eight unlike texts under one id, each with a near copy that has its own
        found = sentence(rng, 60).split()
        pairs += [(100, " ".join(found)), (i, " ".join([*found[:-2], "new", "end"]))]
    found = sentence(rng, 100).split()
    last = [*found[:-10], *sentence(rng, 10).split()]
    chain = [(50, " ".join(found)), (None, " ".join(last)), (60, " ".join(sentence(rng, 10).split() + last[10:]))]
    got = ngram_jaccard.near_duplicates(spark.createDataFrame(pairs + chain, "doc_id long, text string")).collect()
    groups = sorted((str(r["doc_id"]), r["component_id"]) for r in got)
    assert groups == sorted([("100", i) for i in range(8)] + [(str(i), i) for i in range(8)] + [("50", 50), ("None", 50), ("60", 50)])


def removed(window: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for i, t in enumerate(texts()):
        found, gone = (t or "").encode().split(), set()
        for j in range(len(found) - window + 1):
            if (key := tuple(found[j : j + window])) in seen:
                gone.update(range(j, j + window))
            seen.add(key)
        out[i] = (len(found), len(gone), b" ".join(w for j, w in enumerate(found) if j not in gone).decode())
    return out


def test_words_of_earlier_passages_are_removed(spark):
    got = repeated_passages.without_repeats(documents(spark)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got} == removed(20)


def test_rows_that_share_an_id_but_not_the_text(spark):
    found = texts()
    rows = [(1, found[7]), (1, found[40] if len(found[40].split()) > 80 else found[-2]), (1, found[7]), (2, found[7]), (None, found[7]), (1, "short")]
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    lost = sorted((str(r["doc_id"]), r["n_words"], r["n_removed"]) for r in got)
    assert lost == sorted((str(i), len(t.split()), 80 if i == 2 else 0) for i, t in rows)


def test_factors_are_copies_of_earlier_words(spark):
    words = [(t or "").encode().split() for t in texts()]
    found = repeated_passages.factors(documents(spark)).collect()
    covered = {}
    for r in found:
        here, there = words[r["doc_id"]][r["start"] :][: r["n_words"]], words[r["ref"]][r["ref_start"] :][: r["n_words"]]
        assert here == there and r["n_words"] >= 20 and (r["ref"], r["ref_start"]) < (r["doc_id"], r["start"])
        covered.setdefault(r["doc_id"], set()).update(range(r["start"], r["start"] + r["n_words"]))
    assert {i: len(c) for i, c in covered.items()} == {i: n for i, (_, n, _) in removed(20).items() if n}


def test_benchmark_items_inside_documents(spark):
    found = texts()
    items = [" ".join(found[24].split()[28:60]), found[40], " ".join([*found[30].split()[:18], "x", "y"]), "too short", None, found[7][:200] + " q r s t u v w x y z a b c"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    sets = [shingles(t) if len((t or "").split()) >= 5 else set() for t in found]
    wanted = {
        (i, j) for j, item in enumerate(items) for i, s in enumerate(sets) if len((item or "").split()) >= 5 and len(s & shingles(item)) >= 0.75 * len(shingles(item))
    }
    got = decontamination.contained_items(documents(spark), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == wanted and len(wanted) > 3
    clean = decontamination.without_benchmark(documents(spark), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(found))) - {i for i, _ in wanted}


def test_empty_tables(spark):
    none = no_documents(spark)
    assert ngram_jaccard.near_duplicates(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
    assert decontamination.contained_items(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_texts_that_share_an_id_stay_or_go_by_themselves(spark):
    base, other = sentence(random.Random(11), 60), sentence(random.Random(12), 60)
    rows = [(1, base, "a"), (2, base + " more", "b"), (2, other, "c"), (None, base, "d"), (None, sentence(random.Random(13), 9), "e")]
    kept = ngram_jaccard.one_of_each(spark.createDataFrame(rows, "doc_id long, text string, node string"))
    assert sorted(r["node"] for r in kept.collect()) == ["a", "c", "e"]


def test_documents_are_marked_without_moving_their_texts(spark):
    docs = spark.createDataFrame([(i if i else None, "text", i) for i in range(3000)], "doc_id long, text string, _row long")
    chosen = docs.where("doc_id % 7 = 0 or doc_id is null").selectExpr("doc_id as doc")
    marked = ngram_jaccard._marked(docs, "doc_id", chosen)
    got = {r["_row"] for r in marked.where("_marked").collect()}
    assert got >= set(range(0, 3000, 7)) and len(got) < 440 and marked.count() == 3000
    plan = marked._jdf.queryExecution().optimizedPlan().toString()
    moved = marked.select("text", "_marked")._jdf.queryExecution().sparkPlan().toString()
    assert "strategy=broadcast" in plan and "BroadcastHashJoin" in moved
    assert not any(r["_marked"] for r in ngram_jaccard._marked(docs, "doc_id", chosen.limit(0)).collect())
