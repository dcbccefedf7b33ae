"""Near-copy groups, nearest vectors, fixity audit and language-model scores against brute force."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from edgewise.llm import context_mixing, fixity, nearest, ngram_join


def brute_groups(rows):
    sets = {}
    for key, text in rows:
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_near_copy_groups_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(3, 120))]
        for _ in range(rng.randrange(1, 9)):
            changed = [w if rng.random() > 0.015 else "X" for w in words]
            rows.append((len(rows) + 1, " ".join(changed)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  TWO"), (905, "one")]
    docs = spark.createDataFrame([*rows, (None, rows[0][1])], "doc_id long, text string")
    found = ngram_join.near_copy_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"]} == brute_groups(rows)
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_ROWS", 40)
    monkeypatch.setattr(nearest, "PART_ROWS", 30)
    vectors = np.random.default_rng(1).normal(0, 1, (200, 6)).round(1)
    vectors[50:120] = vectors[50]  # a vector that many rows repeat
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [1.0, None]), (302, [math.nan] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "id long, v array<double>").select("id", nearest.quantised(F.col("v")).alias("vec"))
    found = nearest.top_k(table, F.col("id") % 20 == 0, 7).collect()
    whole = np.floor(64 * vectors).astype(int)
    want = []
    for q in range(0, 200, 20):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:7]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want
    assert nearest.top_k(table.limit(0), F.lit(True), 7).count() == 0


def test_damage_is_located(spark, monkeypatch):
    monkeypatch.setattr(fixity, "SPAN", 100)
    monkeypatch.setattr(fixity, "FANOUT", 3)
    ours = [(a, 40 * i, f"record {i}") for a in "ab" for i in range(50)] + [("b", None, "x"), ("c", 0, None)]
    theirs = [(a, o, t + "!" if (a, o) == ("a", 400) else t) for a, o, t in ours if (a, o) != ("b", 0)] + [("b", 5000, "new")]
    schema = "archive string, offset long, content string"
    found = fixity.locate_damage(spark.createDataFrame(ours, schema), spark.createDataFrame(theirs, schema))
    assert sorted(map(tuple, found.collect())) == [("a", 400, "changed"), ("b", 0, "missing"), ("b", 5000, "added")]
    assert fixity.locate_damage(spark.createDataFrame([], schema), spark.createDataFrame([], schema)).count() == 0


def test_scores_of_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "DICTIONARY", 3)
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["the", "cat", "sat", "On", "mats"]) for _ in range(30)) for _ in range(40)] + [None, "", "qzx jjv wkq"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    rows = {r["id"]: r for r in context_mixing.score_texts(docs, F.col("id") < 30).collect()}
    counts = Counter(w for t in texts[:30] for w in [*t.lower().split(), None])
    total = sum(counts.values())
    for i, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        assert math.isclose(rows[i]["base_score"], base, rel_tol=1e-9)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(tokens), sum(t in counts for t in tokens))
    bits = lambda i: -rows[i]["score"] * math.log2(10) / len(texts[i])
    assert max(bits(i) for i in range(30, 40)) < 2 < 5 < bits(42)


def test_texts_without_any_known_word_have_scores(spark):
    english = [(i, "the cat sat on the mat") for i in range(5)]
    for train, asked in ((english, [(9, None)]), (english, [(9, "日本語のテキスト")]), ([], [(9, "new words"), (10, "")])):
        docs = spark.createDataFrame(train, "id int, text string").union(spark.createDataFrame(asked, "id int, text string"))
        rows = {r["id"]: r for r in context_mixing.score_texts(docs, F.col("id") < 9).collect()}
        assert len(rows) == len(train) + len(asked)
        assert all(rows[i]["score"] < 0 and rows[i]["base_score"] <= 0 for i, _ in asked)


def test_context_counts_stay_exact_for_any_number_of_contexts():
    rng = np.random.default_rng(3)
    keys = np.unique(rng.integers(0, 1 << 48, 600_000).astype(np.uint64))
    n = rng.integers(1, 9, len(keys))
    counts = context_mixing.RunCounts(keys, n, 5)(keys)
    assert (counts[8] == n).all()
    contexts, at = np.unique(keys >> np.uint64(8), return_inverse=True)
    assert (counts[0] == np.bincount(at, weights=n)[at]).all()


def test_mixer_learns_from_every_occurrence_of_every_run():
    rng = np.random.default_rng(5)
    keys = np.unique(rng.integers(0, 1 << 12, 9_000).astype(np.uint64))
    n = rng.integers(1, 4, len(keys))
    n[7] = 50_000
    mixer = context_mixing.Mixer()
    mixer.fit(keys, np.stack([context_mixing.RunCounts(keys, n, order)(keys) for order in range(1, context_mixing.ORDERS + 1)]), n)
    assert np.isclose(mixer.used[0].sum(), 8 * n.sum()) and np.isclose(mixer.used[1].sum(), 8 * n.sum())


def test_groups_get_only_the_costs_of_their_runs_in_an_agreed_order(spark):
    texts = spark.createDataFrame([(0, True, "abcab"), (0, False, "xyz"), (7, True, "abc"), (7, True, None)], "group long, known boolean, text string")
    grams = context_mixing._group_runs(texts).select("key").distinct()
    sent = context_mixing.group_costs(texts.repartition(3), grams.selectExpr("key", "double(key % 1000) AS cost"), n_parts=4)
    assert sent.columns == ["group", "part", "costs"]
    for group, members in {0: [b"abcab", b"xyz"], 7: [b"abc", b""]}.items():
        keys = np.unique(context_mixing.byte_runs(members)[0])
        order = context_mixing._dealt(keys, 4)[1]
        costs = [c for r in sent.where(f"group = {group}").orderBy("part").collect() for c in r["costs"]]
        assert costs == [float(k % 1000) for k in keys[order].tolist()]
