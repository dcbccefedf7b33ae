"""Language identification of whole texts, also where a text mixes languages.

The script of a word narrows its candidate languages. Each candidate scores the word by the
log-likelihood of its letter trigrams, and a Viterbi search with a penalty for each switch labels
spans of words. A document's language is the one that labels most of its letters.

Training counts hashed trigrams per language over all labelled texts; the counts are summed in Spark.
The model has BUCKETS numbers per language whatever the corpus, so it can go to every task.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
LEAST_SCRIPT_SHARE = 0.01
UNKNOWN = "und"
RUN_CHARS = 1 << 21
STEP_WORDS = 1 << 14
# First code points of Unicode's script ranges: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic
# scripts, Thai and its neighbours, Georgian, Ethiopic and others, Latin and Greek additions, kana,
# Han, Yi and others, Hangul, the rest.
SCRIPTS = np.array([0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1200, 0x1E00, 0x3040, 0x3400, 0xA000, 0xAC00, 0xD7B0])

SPANS = T.ArrayType(
    T.StructType([T.StructField("lang", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)


class Letters:
    """Finds words (runs of letters) in texts, and the hashed trigrams of their small letters."""

    def __init__(self) -> None:
        def every() -> Iterator[str]:
            return (chr(i) if not 0xD800 <= i < 0xE000 else " " for i in range(0x110000))

        self.is_letter = np.fromiter((c.isalpha() or unicodedata.combining(c) > 0 for c in every()), bool, 0x110000)
        self.small = np.fromiter((ord(s) if len(s := c.lower()) == 1 else ord(c) for c in every()), np.uint32, 0x110000)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Per letter its bucket; per word its first letter, script, text, start and end in the text."""
        codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
        inside = self.is_letter[codes]
        small = np.where(inside, self.small[codes], 0)
        at = np.flatnonzero(inside)
        mixed = small[at - 1] * np.uint32(0x9E3779B1) ^ small[at] * np.uint32(0x85EBCA77) ^ small[at + 1] * np.uint32(0xC2B2AE3D)
        buckets = ((mixed ^ mixed >> 15) * np.uint32(0x2C1B3C6D) >> 16).astype(np.int64)
        edges = np.flatnonzero(np.diff(inside)) + 1
        starts, ends = edges[::2], edges[1::2]
        firsts = np.concatenate([[0], np.cumsum(ends - starts)])[:-1]
        scripts = np.searchsorted(SCRIPTS, small[starts], "right") - 1
        begins = 1 + np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
        owners = np.searchsorted(begins, starts, "right") - 1
        return buckets, firsts, scripts, owners, starts - begins[owners], ends - begins[owners]


def _runs(texts: pa.Array) -> Iterator[list[str]]:
    size, run = 0, []
    for text in texts:
        value = text.as_py() or ""
        if run and size + len(value) > RUN_CHARS:
            yield run
            size, run = 0, []
        run.append(value)
        size += len(value)
    if run:
        yield run


@dataclass(frozen=True)
class Model:
    """``scores[bucket, language]`` are log-likelihoods; ``allowed[script, language]`` the candidates."""

    languages: tuple[str, ...]
    scores: np.ndarray
    allowed: np.ndarray


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Learn from all rows that have a text and a language. Without any, every prediction is ``und``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            codes, n = names.indices.to_numpy(), len(names.dictionary)
            counts, start = np.zeros((n, BUCKETS + len(SCRIPTS)), np.int64), 0
            for run in _runs(batch.column("text")):
                buckets, firsts, scripts, owners, *_ = letters(run)
                own = codes[start + owners]
                per_letter = np.repeat(own, np.diff(np.append(firsts, len(buckets))))
                width = counts.shape[1]
                counts += np.bincount(per_letter * width + buckets, minlength=counts.size).reshape(counts.shape)
                counts += np.bincount(own * width + BUCKETS + scripts, minlength=counts.size).reshape(counts.shape)
                start += len(run)
            row, column = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(row)), pa.array(column), pa.array(counts[row, column])], ["lang", "feature", "n"]
            )

    read = docs.select(docs[f"`{text}`"].alias("text"), docs[f"`{lang}`"].alias("lang")).dropna()
    sums = read.mapInArrow(counted, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    found = sums.toArrow().to_pandas()  # at most BUCKETS + len(SCRIPTS) rows per language
    languages = tuple(sorted(found["lang"].unique()))
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    counts[found["feature"], np.searchsorted(languages, found["lang"])] = found["n"]
    letters, words = counts[:BUCKETS] + 0.1, counts[BUCKETS:]
    allowed = words >= LEAST_SCRIPT_SHARE * np.maximum(words.sum(axis=0), 1)
    allowed[~allowed.any(axis=1)] = True
    return Model(languages, np.log(letters / letters.sum(axis=0)).astype(np.float32), allowed)


def viterbi(scores: np.ndarray, sizes: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best label of each word. ``scores`` has a row for each word, text after text.

    All texts advance together by one word a step, longest first, so a step is one array operation.
    """
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), "left")
    came_from = np.empty(scores.shape, np.uint8 if scores.shape[1] < 256 else np.uint16)
    best = np.zeros((len(sizes), scores.shape[1]), np.float32)
    stay = np.arange(scores.shape[1], dtype=came_from.dtype)
    for t in range(steps):
        n = active[t]
        top = best[:n].argmax(axis=1)
        switched = best[np.arange(n), top][:, None] - penalty
        switch = switched > best[:n]
        came_from[begins[:n] + t] = np.where(switch, top[:, None], stay)
        best[:n] = np.where(switch, switched, best[:n]) + scores[begins[:n] + t]
    labels = np.empty(len(scores), np.int64)
    state = best.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        rows = begins[:n] + t
        labels[rows] = state[:n]
        state[:n] = came_from[rows, state[:n]]
    return labels


def _word_scores(model: Model, buckets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Each word's log-likelihood in each language. Letters take a number per language for STEP_WORDS words at a time."""
    scores, ends = np.empty((len(firsts), len(model.languages)), np.float32), np.append(firsts, len(buckets))
    for a in range(0, len(firsts), STEP_WORDS):
        b = min(a + STEP_WORDS, len(firsts))
        scores[a:b] = np.add.reduceat(model.scores[buckets[ends[a] : ends[b]]], firsts[a:b] - firsts[a], axis=0)
    return scores


def _labelled_run(model: Model, letters: Letters, texts: list[str]) -> pa.StructArray:
    buckets, firsts, scripts, owners, starts, ends = letters(texts)
    if not len(firsts) or not model.languages:
        rows = [{"lang": UNKNOWN, "score": 0.0, "spans": []}] * len(texts)
        return pa.array(rows, pa.struct({"lang": pa.string(), "score": pa.float64(), "spans": _SPAN_TYPE}))
    scores = _word_scores(model, buckets, firsts)
    scores[~model.allowed[scripts]] -= 1000
    labels = viterbi(scores, np.bincount(owners, minlength=len(texts)))
    weights = np.zeros((len(texts), len(model.languages)))
    np.add.at(weights, (owners, labels), ends - starts)
    total, names = weights.sum(axis=1), np.array([*model.languages, UNKNOWN], object)
    best = np.where(total > 0, weights.argmax(axis=1), len(model.languages))
    share = np.where(total > 0, weights.max(axis=1) / np.maximum(total, 1), 0.0)
    new = np.flatnonzero((np.diff(owners, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    last = np.append(new[1:], len(owners)) - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(names[labels[new]], pa.string()), pa.array(starts[new]), pa.array(ends[last])], ["lang", "start", "end"]
    )
    offsets = pa.array(np.searchsorted(owners[new], np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(names[best], pa.string()), pa.array(share), pa.ListArray.from_arrays(offsets, spans)], ["lang", "score", "spans"]
    )


_SPAN_TYPE = pa.list_(pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()}))


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``language struct<lang,score,spans>`` for each whole text.

    ``score`` is the share of the letters that ``lang`` labels, and ``spans`` are the labelled stretches
    in code points. A text that is null or has no letter is ``und`` with score 0; ties go to the first
    language by name. A column ``language`` that is there already is replaced.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for batch in batches:
            start, texts = 0, batch.column("row").field(text) if text in keep else batch.column("text")
            for run in _runs(texts):
                rows = batch.column("row").slice(start, len(run))
                yield pa.RecordBatch.from_arrays([rows, _labelled_run(model, letters, run)], ["row", "language"])
                start += len(run)

    keep = [c for c in docs.columns if c != "language"]
    apart = [] if text in keep else [docs[f"`{text}`"].alias("text")]
    read = docs.select(F.struct(*(docs[f"`{c}`"] for c in keep)).alias("row"), *apart)
    language = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("spans", SPANS)])
    out = read.mapInArrow(labelled, T.StructType([read.schema["row"], T.StructField("language", language)]))
    return out.select(*(F.col("row")[c].alias(c) for c in keep), "language")


def fold_of(key: str) -> Column:
    """One of five folds, by a checksum of the key, to hold out documents from training."""
    return F.crc32(F.col(key).cast("string")) % 5


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document of ``documents``, learned from four of five folds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs.where(fold_of("doc_id") != 0))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold_of("doc_id") == 0).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.size("language.spans").cast("long").alias("n_spans"),
    )
