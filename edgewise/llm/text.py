"""Helpers shared by the text operators: hashes of words and shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space as Unicode defines it; Java's own \s covers ASCII only.
_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+"
    r"|[" + _SPACE + r"]+(?![^" + _SPACE + r"])|[" + _SPACE + r"]+"
)
RUN_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20
_BASE = 0x5851F42D4C957F2D
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the MurmurHash3 finaliser)."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


# A value per byte; capital letters have those of the small ones, so hashes ignore the case of A-Z.
_VALUES = mix(np.arange(1, 257, dtype=_U))
_VALUES[65:91] = _VALUES[97:123]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), _U)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """64-bit hashes of the words that ASCII white space separates, case of A-Z ignored."""

    def __init__(self) -> None:
        self._grow(RUN_BYTES)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(_BASE, n + 2), _powers(pow(_BASE, -1, 2**64), n + 2)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words begin (one more entry at the end)."""
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        if len(data) >= len(self.up):
            self._grow(len(data))
        edges = np.flatnonzero(np.diff(_IS_SPACE[data]))  # a word is data[edge + 1 : next edge + 1]
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        sums = np.concatenate([[_U(0)], np.cumsum(_VALUES[data] * self.up[: len(data)], dtype=_U)])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts])
        sizes = np.array([len(t) for t in texts], np.int64)
        begins = 1 + np.concatenate([[0], np.cumsum(sizes + 1)])
        return hashes, np.searchsorted(starts, begins)


def runs(texts: pa.Array, most: int = RUN_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a column of texts into runs of at most ``most`` bytes (at least one text each); null is empty."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts.cast(pa.large_binary())):
        value = text.as_py() or b""
        if run and size + len(value) > most:
            yield start, run
            start, size, run = i, 0, []
        run.append(value)
        size += len(value)
    if run:
        yield start, run


def shingle_sets(hasher: WordHasher, texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words; a shorter text is one run."""
    words, begins = hasher(texts)
    factors = mix(np.arange(1, width + 1, dtype=_U)) | _U(1)
    n = max(0, len(words) - width + 1)
    windows = np.zeros(n, _U)
    for i in range(width):
        windows += words[i : i + n] * factors[i]
    windows = mix(windows)
    for a, b in zip(begins[:-1], begins[1:]):
        if b - a >= width:
            yield np.unique(windows[a : b - width + 1])
        elif b > a:
            yield mix(np.sum(words[a:b] * factors[: b - a], dtype=_U, keepdims=True) + _U(b - a))
        else:
            yield np.zeros(0, _U)


def split_words(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``(row, words, size)``: the columns to keep, the matches of SPLIT_PATTERN, the text's bytes."""
    source = F.coalesce(docs[f"`{text}`"], F.lit(""))
    return docs.select(
        F.struct(*(docs[f"`{c}`"] for c in keep), F.lit(0).alias("_")).alias("row"),
        F.regexp_extract_all(source, F.lit(SPLIT_PATTERN), F.lit(0)).alias("words"),
        F.octet_length(source).cast("long").alias("size"),
    )


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes], pa.ListArray]]:
    """Cut what ``split_words`` gives into blocks of bounded bytes (at least one text each).

    A block is its rows, its distinct words, and for each row the numbers of its words in order.
    """
    for batch in batches:
        rows, words = batch.column("row"), batch.column("words")
        ends = np.cumsum(batch.column("size").to_numpy(zero_copy_only=False))
        start = 0
        while start < len(rows):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            part = words.slice(start, stop - start)
            coded = part.flatten().dictionary_encode()
            sizes = pc.list_value_length(part).to_numpy(zero_copy_only=False)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            numbers = pa.ListArray.from_arrays(offsets, coded.indices)
            yield rows.slice(start, stop - start), coded.dictionary.cast(pa.binary()).to_pylist(), numbers
            start = stop
