"""License scans: label texts by the license notices they hold, exact or reworded.

Two kinds of find, both in built-in functions only:

* a phrase's words standing consecutively;
* an exact set-similarity join: a block of text matches a notice when it contains at least THRESHOLD of
  the notice's distinct words. Words are ordered by how many documents have them, rarest first. A
  matching block must hold one of the notice's first words in that order (prefix filter), enough words
  at all (length filter), and enough words after the first common one (positional filter). Only what
  passes is verified.

The notices are one-sentence notices, standard file headers, and paragraphs of the standard license texts.
They are sorted into classes by length. A block is a window of twice the longest notice of a class, and
windows overlap by half, so any passage as long as a notice lies within one. Licenses whose texts differ
by a word or two also need that difference to be there (MARKS), and so do short notices that name their license.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.8
SHORTEST = 14  # words in the longest notice of the first class; each further class has twice as many
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "licensed under a creative commons attribution noncommercial license": "cc-by-nc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution sharealike license": "cc-by-sa",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a "
    "compiled binary for any purpose commercial or non commercial and by any means": "unlicense",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
    "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
    "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
    "furnished to do so subject to the following conditions": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache "
    "org licenses license 2 0": "apache-2",
    "the gnu general public license is a free copyleft license for software and other kinds of works": "gpl-3",
    "the gnu affero general public license is a free copyleft license for software and other kinds of works specifically "
    "designed to ensure cooperation with the community in the case of network server software": "agpl",
    "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu "
    "general public license supplemented by the additional permissions listed below": "lgpl",
    **{
        f"this {what} is free software you can redistribute it and or modify it under the terms of the gnu {name} as published by "
        f"the free software foundation either version {version} of the license or at your option any later version": label
        for what, name, version, label in (
            ("program", "general public license", "2", "gpl-2"),
            ("program", "general public license", "3", "gpl-3"),
            ("library", "lesser general public license", "2 1", "lgpl"),
            ("program", "affero general public license", "3", "agpl"),
        )
    },
}
MARKS = {  # by label and first word of a notice: what a block has to hold, as a regular expression over its words
    ("mit", "released"): r"\bmit (\w+ )?licen[sc]e\b",
    ("apache-2", "licensed"): r"\bapache (\w+ ){0,4}2\b",
    ("apache-2", "you"): r"\bapache org licen[sc]es\b",
    ("mpl", "this"): r"\bmozilla public licen[sc]e\b",
    ("cc-by-nc", "licensed"): r"\b(noncommercial|non commercial|nc)\b",
    ("cc-by-sa", "licensed"): r"\battribution (sharealike|share alike)\b",
    ("gpl-2", "this"): r"\bgnu general public license\b.*\bversion 2\b",
    ("gpl-3", "this"): r"\bgnu general public license\b.*\b(version 3|v3)\b",
    ("gpl-3", "the"): r"\bgnu general public license is\b",
    ("lgpl", "this"): r"\b(lesser|library) general public license\b",
    ("agpl", "this"): r"\baffero general public license\b",
    ("agpl", "the"): r"\baffero general public license\b",
}
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _small(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL)


def _words(small: Column) -> Column:
    return F.array_remove(F.split(small, _SEPARATORS), "")


def _strings(values) -> Column:
    return F.array(*(F.lit(v) for v in values)).cast("array<string>")


def _places(small: Column, words: Column, phrase: list[str]) -> Column:
    """Where the phrase's words stand consecutively; texts that lack one of them aren't searched."""
    likely = F.size(words) >= len(phrase)
    for word in sorted(set(phrase), key=len, reverse=True):
        likely = likely & small.contains(word)

    def here(i: Column) -> Column:
        same = F.get(words, i) == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            same = same & (F.get(words, i + k) == word)
        return same

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - len(phrase), F.lit(0)))
    return F.when(likely, F.filter(starts, here)).otherwise(F.array().cast("array<int>"))


def _stride(notice: str) -> int:
    """The most words that a notice of the same class has."""
    return SHORTEST << max(0, math.ceil(math.log2(len(notice.split()) / SHORTEST)))


def containing_blocks(blocks: DataFrame, notices: dict[str, str], order: list[str], threshold: float) -> DataFrame:
    """The blocks (rows with ``stride`` and ``words``) that contain a notice: adds its ``label`` and ``containment``.

    ``order`` has all words of the notices, the rarest first. The notices are a parameter, so the
    joined table has as many rows as they have words.
    """
    rows = []
    for notice, label in notices.items():
        mark = MARKS.get((label, notice.split()[0]), "")
        own = sorted(set(notice.split()), key=order.index)
        need = math.ceil(threshold * len(own))
        rows += [(word, at, label, own, need, mark, _stride(notice)) for at, word in enumerate(own[: len(own) - need + 1])]
    prefixes = blocks.sparkSession.createDataFrame(rows, "word string, at int, label string, notice array<string>, need int, mark string, stride int")
    sorted_words = blocks.withColumn("block", F.array_join("words", " ")).withColumn("words", F.array_intersect(_strings(order), F.col("words")))
    hits = sorted_words.select("*", F.posexplode("words").alias("own_at", "word")).join(F.broadcast(prefixes), ["word", "stride"])
    left = F.least(F.size("notice") - F.col("at"), F.size("words") - F.col("own_at"))
    first = F.get(F.array_intersect("words", "notice"), F.lit(0)) == F.col("word")
    both = F.size(F.array_intersect("words", "notice"))
    return (
        hits.where((F.size("words") >= F.col("need")) & (left >= F.col("need")) & first)
        .where((both >= F.col("need")) & F.expr("block RLIKE mark"))
        .select(*blocks.columns, "label", (both / F.size("notice")).alias("containment"))
    )


def _blocks(read: DataFrame, notices: dict[str, str], order: list[str], threshold: float) -> DataFrame:
    """``(key, check, stride, words)``: the blocks that may contain a notice, by the notices' class."""
    classes: dict[int, list[tuple[list[str], list[str], int]]] = {}
    for notice in notices:
        own = sorted(set(notice.split()), key=order.index)
        need = math.ceil(threshold * len(own))
        classes.setdefault(_stride(notice), []).append((own[: len(own) - need + 1], own, need))

    def likely(small: Column) -> Column:
        """The classes that pass the prefix and length filters for a whole text, before it is cut into words."""
        return F.array_compact(F.array(*(
            F.when(reduce(or_, (
                reduce(or_, (small.contains(word) for word in first))
                & (reduce(add, (small.contains(word).cast("int") for word in own)) >= need)
                for first, own, need in some
            )), F.lit(stride))
            for stride, some in classes.items()
        )))

    small_once = F.array("small")  # a lambda's argument is worked out once, not once for each word
    wanted = F.create_map(*(x for stride, some in classes.items() for x in (F.lit(stride), _strings(sorted({w for first, _, _ in some for w in first})))))
    stride = F.col("stride")
    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains("wanted", F.get("words", i)))
    windows = F.transform(at, lambda i: F.floor(i / stride).cast("int"))
    return (
        read.withColumn("stride", F.explode(F.flatten(F.transform(small_once, likely))))
        .withColumn("words", _words(F.col("small"))).withColumn("wanted", wanted[stride]).where(F.arrays_overlap("words", "wanted"))
        .select("key", "check", "stride", "words", F.explode(F.array_union(windows, F.transform(windows, lambda w: F.greatest(w - 1, F.lit(0))))).alias("window"))
        .select("key", "check", "stride", F.slice("words", F.col("window") * stride + 1, 2 * stride).alias("words"))
    )


def find_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row for each row of ``docs``: its key, ``n_words``, ``places``, ``base_labels``, ``labels``, ``score``.

    ``places`` are the word numbers at which phrases start. ``score`` is 1 with a phrase, else the
    highest containment of a notice, else 0. Null and empty texts have no words and no labels. Rows
    may repeat, and their keys may be null: labels belong to a key together with its text.
    """
    read = docs.select(docs[f"`{key}`"].alias("key"), F.xxhash64(docs[f"`{text}`"]).alias("check"), _small(docs[f"`{text}`"]).alias("small"))
    texts = read.withColumn("words", _words(F.col("small")))

    vocabulary = sorted({w for notice in notices for w in notice.split()})
    known = texts.select(F.explode(F.array_intersect(_strings(vocabulary), "words")).alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in known.collect()}  # a row for each word of the notices at most
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))

    found = (
        containing_blocks(_blocks(read, notices, order, threshold), notices, order, threshold)
        .groupBy("key", "check")
        .agg(F.collect_set("label").alias("joined"), F.max("containment").alias("containment"))
        .withColumnsRenamed({"key": "found_key", "check": "found_check"})
    )

    by_label: dict[str, list[Column]] = {}
    for phrase, label in phrases.items():
        by_label.setdefault(label, []).append(_places(F.col("small"), F.col("words"), phrase.split()))
    placed = texts.select("key", "check", F.size("words").cast("long").alias("n_words"), *(F.concat(*c).alias(f"places{i}") for i, c in enumerate(by_label.values())))
    columns = [F.col(f"places{i}") for i in range(len(by_label))]
    base = F.array_compact(F.array(*(F.when(F.size(c) > 0, F.lit(label)) for c, label in zip(columns, by_label))))
    digest = placed.select("key", "check", "n_words", F.concat(*columns).alias("places"), F.array_sort(base).alias("base_labels"))
    joined = digest.join(found, F.col("key").eqNullSafe(F.col("found_key")) & (F.col("check") == F.col("found_check")), "left")
    return joined.select(
        F.col("key").alias(key),
        "n_words",
        "places",
        "base_labels",
        F.array_sort(F.array_union("base_labels", F.coalesce("joined", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``, its words, the places of license phrases, and its labels."""
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
