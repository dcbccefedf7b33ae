"""Spelling variants, compared with a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from edgewise.llm import spelling
from edgewise.llm.spelling import letter_runs, spelling_variants


def _is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w for t in texts for w in letter_runs(t))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if _is_near(v, w)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in form.items() if words[f] >= 5 * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def _texts() -> list[str | None]:
    rng = random.Random(7)
    stems = ["".join(rng.choices("aabcé", k=rng.randrange(6, 9))) for _ in range(25)]
    texts: list[str | None] = [None, "", "12 34", "ABCabc Ébcabc×÷ " * 5, "z" * 3000 + " " + "z" * 2999]
    for stem in stems:
        word, n = stem, 2000
        while n >= 5:
            texts.append(f"{word.title()}, " * n)
            at, n = rng.randrange(len(word)), n // rng.choice([2, 6])
            word = word[:at] + rng.choice(["", "a", "b", word[at] + "c"]) + word[at + 1 :]
    return texts + texts[3:5] * 5


def test_variants_equal_those_of_all_pairs(spark):
    texts = _texts()
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, word int").repartition(5)
    got = [tuple(r) for r in spelling_variants(docs).collect()]
    want = _expected(texts)
    assert len(got) == len(set(got)) and set(got) == want
    assert any(r[1] and r[2] != r[1] for r in want), "some chain of forms has more than one step"


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []


def test_nodes_with_one_number_are_noticed(spark, monkeypatch):
    words = spark.createDataFrame([(1, "abcdef", 5), (2, "abcxyz", 5)], "id bigint, word string, n bigint")
    places = spelling._places(words, 1)
    assert not spelling.has_shared_number(places, 1)
    assert spelling.has_shared_number(places.withColumn("through", F.lit(9)), 1)
    assert spelling.has_shared_number(places, spelling.node_numbers("abc", 1)[-1])
