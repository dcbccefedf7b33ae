"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Every word
is a path in a trie of all words, and backwards a path in a trie of the reversed words; the nodes of both are
numbered. A word with one letter skipped is then a pair of integers: the node before the letter and the node
of the rest. Words that differ in one letter have such a pair in common, and a word that lacks the letter has
the same pair at the place between the two parts. Near words meet under equal pairs, so no two words
are ever compared.

A node's number is computed from its parent's number and its letter, so all tasks agree on it without sharing a
trie. A count over all nodes proves that no number stands for two nodes; otherwise all are numbered anew.

At most one word per letter of the alphabet has the same skipped pair. These small groups are summed up by
windows and not expanded into pairs of words.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from edgewise.session import Stages

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS, MIN_COUNT, FORM_FACTOR = 6, 5, 5
BATCH_ROWS = 1 << 17
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def letter_runs(text: str | None) -> list[str]:
    """The runs of Latin letters in a text, with small letters for A-Z. Null has none."""
    return LETTERS.findall((text or "").encode().translate(_LOWER).decode())


def corpus_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: how often each run of letters occurs in all whole texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()
        for texts in itertools.chain((b.column("text").to_pylist() for b in batches), [None]):
            for value in texts or ():
                totals.update(letter_runs(value))
            if texts is None or len(totals) > BATCH_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(totals, pa.string()), pa.array(totals.values(), pa.int64())], ["word", "n"])
                totals.clear()

    read = docs.select(docs[f"`{text}`"].alias("text"))
    return read.mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def node_numbers(letters: str, root: int) -> list[int]:
    """The numbers of the trie nodes along a word, from the root on, as signed 64-bit integers."""
    numbers = [root]
    for letter in letters:
        x = (numbers[-1] ^ ord(letter)) * 0x9E3779B97F4A7C15 & 2**64 - 1
        x = (x ^ x >> 32) * 0xD6E8FEB86659FD93 & 2**64 - 1
        numbers.append((x ^ x >> 29) - 2**63)
    return numbers


def _places(words: DataFrame, root: int) -> DataFrame:
    """All places of all ``(id, word, n)``: before each letter, and behind the last, which has no letter.

    ``before`` and ``onward`` are the nodes of the letters before the place and, in the reversed trie, from
    it on; ``through`` and ``rest`` are the same for the place behind the letter. ``first`` is false within a run of equal
    letters, where skipping one letter or another gives the same word.
    """
    types = [pa.int64()] * 6 + [pa.int32(), pa.bool_()]
    names = ["id", "n", "before", "through", "onward", "rest", "letter", "first"]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for number, word, n in zip(*(batch.column(c).to_pylist() for c in ("id", "word", "n"))):
                ahead, back = node_numbers(word, root), node_numbers(word[::-1], root)[::-1]
                first = [a != b for a, b in zip(word, " " + word)]
                same = itertools.repeat(number), itertools.repeat(n)
                letters = [*map(ord, word), None]
                rows += zip(*same, ahead, [*ahead[1:], None], back, [*back[1:], None], letters, [*first, False])
                if len(rows) > BATCH_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    out = "id bigint, n bigint, before bigint, through bigint, onward bigint, rest bigint, letter int, first boolean"
    return words.select("id", "word", "n").mapInArrow(placed, out)


def has_shared_number(places: DataFrame, root: int) -> bool:
    """Whether one number stands for two nodes: it then has two parents or letters, or is the root's."""

    def node(ahead: bool, number: str, parent: str) -> Column:
        return F.struct(F.lit(ahead).alias("ahead"), F.col(number).alias("node"), F.struct(F.col(parent).alias("parent"), "letter").alias("from"))

    both = F.array(node(True, "through", "before"), node(False, "onward", "rest"))
    nodes = places.where("letter is not null").select(F.inline(both))
    froms = nodes.groupBy("ahead", "node").agg(F.min("from").alias("a"), F.max("from").alias("b"))
    return not froms.where((F.col("a") != F.col("b")) | (F.col("node") == root)).isEmpty()


def near_words(places: DataFrame) -> DataFrame:
    """``(id, n_near, best)``: how many near words a word has, and ``(n, -id)`` of its most frequent one.

    Words without near words are absent; of equally frequent ones the smallest id is best.
    """
    me = F.struct("n", (-F.col("id")).alias("minus_id"))
    skipped = places.where("letter is not null").select("id", "before", "rest", "first", me.alias("me"), F.lit(True).alias("skips"))
    between = places.select("id", "before", F.col("onward").alias("rest"), "first", me.alias("me"), F.lit(False).alias("skips"))
    pair = W.partitionBy("before", "rest")
    in_turn = pair.orderBy("skips", "id")
    others = [in_turn.rowsBetween(W.unboundedPreceding, -1), in_turn.rowsBetween(1, W.unboundedFollowing)]
    skips, first = F.col("skips"), F.col("first")
    shorter = F.when(~skips, F.col("me"))  # the word that lacks the letter
    longer = F.when(skips & first, F.col("me"))
    replaced = F.when(skips, F.col("me"))
    met = skipped.unionByName(between).select(
        "id",
        F.when(skips, F.count(replaced).over(pair) - 1 + F.when(first, F.count(shorter).over(pair)).otherwise(0))
        .otherwise(F.count(longer).over(pair))
        .alias("n_near"),
        F.when(skips, F.greatest(*(F.max(replaced).over(w) for w in others), F.when(first, F.max(shorter).over(pair))))
        .otherwise(F.max(longer).over(pair))
        .alias("best"),
    )
    return met.where("n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def spelling_variants(
    docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, form_factor: int = FORM_FACTOR
) -> DataFrame:
    """The words of all texts with the more common words that they are probably variants of.

    Returns ``(word, form, root, n, n_near, form_n)`` for every word of at least ``min_letters`` letters that occurs
    at least ``min_count`` times. ``form`` is its most frequent near word, the smallest of equally frequent ones, if that
    is at least ``form_factor`` times as frequent, else null. ``root`` is the end of the chain of forms.
    Texts may be null, empty, very long or repeated; other columns play no part.
    """
    if form_factor < 2:
        raise ValueError("form_factor must be at least 2, so that every chain of forms ends")
    counts = corpus_words(docs, text).where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count))
    with Stages(docs.sparkSession, "spelling") as stages:
        # Numbers that grow in the order of the words, so that the smaller of two numbers is the smaller word's.
        words = stages.save(counts.orderBy("word").withColumn("id", F.monotonically_increasing_id()))
        for root in itertools.count(1):
            places = stages.save(_places(words, root))
            if not has_shared_number(places, root):
                break
            stages.drop(places)
        near = stages.save(words.join(near_words(places), "id", "left"))
        stages.drop(places)
        is_variant = F.col("best.n") >= form_factor * F.col("n")
        forms = near.where(is_variant).select("id", (-F.col("best.minus_id")).alias("root"))
        # Each round doubles the steps that a root lies ahead; counts grow along a chain, so there are few.
        forms = stages.save(forms)
        while True:
            onward = forms.select(F.col("id").alias("root"), F.col("root").alias("next"))
            if forms.join(onward, "root", "left_semi").isEmpty():
                break
            before = forms
            forms = stages.save(forms.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root")))
            stages.drop(before)
        named = near.join(forms, "id", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            "root",
            F.when(is_variant, -F.col("best.minus_id")).alias("form"),
            F.when(is_variant, F.col("best.n")).alias("form_n"),
        )
        names = words.select("id", F.col("word").alias("name"))
        result = (
            named.join(names.toDF("form", "form_name"), "form", "left")
            .join(names.toDF("root", "root_name"), "root", "left")
            .select("word", F.col("form_name").alias("form"), F.coalesce("root_name", "word").alias("root"), "n", "n_near", "form_n")
        )
        return stages.keep(stages.save(result))
