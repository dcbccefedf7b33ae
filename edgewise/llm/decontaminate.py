"""Benchmark decontamination: find test items in documents, also with a few edits.

Pigeonhole: an item with an error budget of k edits is cut into k + 1 pieces, one of which survives
any k edits unchanged. An automaton finds all exact piece hits in one pass over a text, and Myers'
bit-parallel distance then checks the place that a hit points to.

One replaced word can cost more edits than a short item has, so changed words have a budget of their own.
It works the same way on words: the pieces are runs of words, and the distance counts words.

The test items are a given set, small beside the corpus. They are read in blocks of bounded bytes, and
each block goes to the tasks with the code, so documents are never shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERROR_RATE = 0.04  # edits for each character of an item
CHANGED_WORDS = 3  # also allowed, however many edits they take,
WORDS_A_CHANGE = 5  # if the item has so many words for each of them
LEAST_CHARS = 40  # an altered shorter item is found by chance in clean text, so it has to be there exactly
BLOCK_CHARS = 4_000_000
_WORDS = re.compile(r"[^\W_]+")
# Thai to Myanmar, Khmer, Japanese and Chinese are written without blanks: each character counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_UNITS = re.compile(f"[{_UNSPACED}]|[^ {_UNSPACED}]+")

LEAKS = T.ArrayType(
    T.StructType([T.StructField("item_id", T.LongType()), T.StructField("distance", T.IntegerType()), T.StructField("start", T.LongType())])
)


def normalised(text: str) -> str:
    """Words in small letters with single blanks: punctuation, case and layout don't hide a leak."""
    return " ".join(_WORDS.findall(text.lower()))


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of an item with their offsets."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def units(text: str) -> tuple[list[str], list[int]]:
    """The words of a normalised text and where they start."""
    found = [(m[0], m.start()) for m in _UNITS.finditer(text)]
    return [w for w, _ in found], [at for _, at in found]


def position_masks(pattern: Sequence[str]) -> dict[str, int]:
    """For each character (or word) of a pattern, the bits of its positions."""
    masks: dict[str, int] = defaultdict(int)
    for i, part in enumerate(pattern):
        masks[part] |= 1 << i
    return dict(masks)


def best_match(masks: dict[str, int], size: int, text: Sequence[str]) -> tuple[int, int]:
    """The least edit distance of a pattern to any part of ``text``, and where that part ends.

    Myers' algorithm over characters or words; ``masks`` are the pattern's ``position_masks``.
    """
    plus, minus, score = (1 << size) - 1, 0, size
    best, end, top, full = size, 0, 1 << (size - 1), (1 << size) - 1
    for i, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        vertical = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(across | plus), plus & across
        score += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        plus, minus = (down | ~(vertical | up)) & full, up & vertical & full
        if score < best:
            best, end = score, i
    return best, end


@dataclass
class Item:
    key: int
    text: str
    masks: dict[str, int]
    edits: int
    words: dict[str, int]
    n_words: int
    changes: int


class Matcher:
    """Finds the items of one block in normalised texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, found = [], defaultdict(list)
        for key, text in items:
            words, starts = units(text)
            long = len(text) >= LEAST_CHARS
            edits = int(len(text) * ERROR_RATE) if long else 0
            changes = min(CHANGED_WORDS, len(words) // WORDS_A_CHANGE) if long else 0
            for offset, piece in pieces(text, edits):
                found[piece].append((len(self.items), offset, False))
            cuts = [len(words) * i // (changes + 1) for i in range(changes + 2)] if changes else []
            for first, end in zip(cuts, cuts[1:]):
                piece = text[starts[first] : starts[end - 1] + len(words[end - 1])]
                found[piece].append((len(self.items), first, True))
            self.items.append(Item(key, text, position_masks(text), edits, position_masks(words), len(words), changes))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        if found:
            self.automaton.make_automaton()

    def __call__(self, text: str) -> list[tuple[int, int, int]]:
        """``(item_id, distance, start)`` of each item in ``text``, at its best place."""
        best: dict[int, tuple[int, int]] = {}
        tried, words, starts = set(), None, []
        for last, (size, places) in self.automaton.iter(text) if self.items else ():
            for number, offset, by_words in places:
                item, at = self.items[number], last + 1 - size
                if best.get(item.key, (1,))[0] == 0:
                    continue
                if by_words:
                    if words is None:
                        words, starts = units(text)
                    word = bisect_left(starts, at)
                    if word == len(starts) or starts[word] != at:
                        continue
                    at = word
                start = at - offset
                if (number, start, by_words) in tried:
                    continue
                tried.add((number, start, by_words))
                match = self._by_words(item, text, words, starts, start) if by_words else self._by_edits(item, text, start)
                if match:
                    best[item.key] = min(best.get(item.key, match), match)
        return sorted((i, d, s) for i, (d, s) in best.items())

    @staticmethod
    def _by_edits(item: Item, text: str, start: int) -> tuple[int, int] | None:
        if text.startswith(item.text, max(0, start)):
            return (0, max(0, start)) if len(item.text) >= LEAST_CHARS or _bordered(text, start, start + len(item.text)) else None
        begin = max(0, start - item.edits)
        distance, end = best_match(item.masks, len(item.text), text[begin : start + len(item.text) + item.edits])
        return (distance, max(0, begin + end - len(item.text))) if distance <= item.edits else None

    @staticmethod
    def _by_words(item: Item, text: str, words: list[str], starts: list[int], start: int) -> tuple[int, int] | None:
        first, stop = max(0, start - item.changes), min(len(words), start + item.n_words + item.changes)
        if best_match(item.words, item.n_words, words[first:stop])[0] > item.changes:
            return None
        begin = starts[first]
        distance, end = best_match(item.masks, len(item.text), text[begin : starts[stop - 1] + len(words[stop - 1])])
        return distance, max(0, begin + end - len(item.text))


def _bordered(text: str, start: int, end: int) -> bool:
    """Whether a part of a text begins and ends where words do."""
    around = (text[max(0, at - 1) : at + 1] for at in (start, end))
    return all(len(pair) < 2 or " " in pair or len(_UNITS.findall(pair)) == 2 for pair in around)


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in items.select(items[f"`{key}`"].cast("long"), items[f"`{text}`"]).dropna().toLocalIterator():
        block.append((row[0], normalised(row[1])))
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _match(docs: DataFrame, text: str, items: list[tuple[int, str]]) -> DataFrame:
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(items)
        kind = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "start": pa.int64()}))
        names = ("item_id", "distance", "start")
        for batch in batches:
            found = [[dict(zip(names, m)) for m in matcher(normalised(t.as_py() or ""))] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, kind)], ["row", "leaks"])

    rest = [c for c in docs.columns if c != "leaks"]
    read = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), docs[f"`{text}`"].alias("text"))
    out = read.mapInArrow(matched, T.StructType([read.schema["row"], T.StructField("leaks", LEAKS)]))
    return out.select(*(F.col("row")[c].alias(c) for c in rest), F.concat(F.col("row")["leaks"], "leaks").alias("leaks"))


def find_leaks(
    docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add ``leaks array<struct<item_id,distance,start>>``: the test items within each whole text.

    ``distance`` counts edits and ``start`` characters of the normalised text. An item may differ by
    ERROR_RATE edits a character or by up to CHANGED_WORDS words; one of under LEAST_CHARS characters
    has to stand in the text exactly, between word borders. Null and empty texts leak nothing,
    items with a null key or text are left out, and repeated items are reported once. A column
    ``leaks`` that is there already is replaced.
    """
    found = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAKS))
    for block in _blocks(items, item_key, item_text):
        found = _match(found, text, [x for x in block if x[1]])
    return found


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test item of ``benchmark`` that a document of ``documents`` contains, as a pair of ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.inline("leaks"))
