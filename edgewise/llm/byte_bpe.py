"""Byte-level BPE encoding and decoding of whole documents.

Ranked merges are folded over the byte arrays of the distinct words of a block of documents: every
step merges, in each word, the leftmost pair of the lowest rank. Words of one length are folded
together as rows of a matrix. Decoding concatenates the pieces of the ids.

A block is a bounded run of documents of one partition. Nothing is shuffled, so a hot source or a
group of copies costs no more than other rows, and a lost executor costs its own partitions only.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewise.llm.text import split_words, word_blocks

NO_RANK = 2**31 - 1
STEP_ROWS = 1000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file of the driver's machine: ``base64(piece) rank`` per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(x[0]): int(x[1]) for x in map(bytes.split, lines) if x}


class Merges:
    """Which token two adjacent tokens merge into. Its rank is its id, so lower ids merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.whole = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        found = {
            ranks[piece[:i]] << 32 | ranks[piece[i:]]: rank
            for piece, rank in ranks.items()
            for i in range(1, len(piece))
            if piece[:i] in ranks and piece[i:] in ranks
        }
        self.pairs = np.array(sorted(found) or [-1], np.int64)
        self.ranks = np.array([found.get(k, NO_RANK) for k in self.pairs.tolist()], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_RANK)


def _fold(ids: np.ndarray, merges: Merges) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge the rows of ``ids`` until no pair has a rank; yield finished rows' numbers and ids."""
    rows = np.arange(len(ids))
    ranks = merges.rank(ids[:, :-1], ids[:, 1:])
    while len(rows):
        if ids.shape[1] == 1:
            yield rows, ids
            return
        at = ranks.argmin(axis=1)
        best = ranks[np.arange(len(rows)), at]
        more = best != NO_RANK
        if not more.all():
            yield rows[~more], ids[~more]
            rows, ids, ranks, at, best = rows[more], ids[more], ranks[more], at[more], best[more]
        n, line = len(rows), np.arange(len(rows))
        ids[line, at] = best
        stays = np.ones(ids.shape, bool)
        stays[line, at + 1] = False
        ids = ids[stays].reshape(n, ids.shape[1] - 1)
        stays = np.ones(ranks.shape, bool)
        stays[line, at] = False
        ranks = ranks[stays].reshape(n, ranks.shape[1] - 1)
        before, after = at > 0, at < ranks.shape[1]
        ranks[line[before], at[before] - 1] = merges.rank(ids[line[before], at[before] - 1], best[before])
        ranks[line[after], at[after]] = merges.rank(best[after], ids[line[after], at[after] + 1])


def encode_words(words: list[bytes], merges: Merges) -> pa.ListArray:
    """Token ids of each word. A word that has a rank itself is one token."""
    whole = np.array([merges.whole.get(w, -1) for w in words], np.int64)
    lengths = np.array([len(w) for w in words], np.int64)
    counts, found = np.ones(len(words), np.int64), [(np.flatnonzero(whole >= 0), whole[whole >= 0][:, None])]
    rest = np.flatnonzero(whole < 0)
    rest = rest[np.argsort(lengths[rest], kind="stable")]
    for group in np.split(rest, np.flatnonzero(np.diff(lengths[rest])) + 1):
        if len(group):
            data = np.frombuffer(b"".join(words[i] for i in group), np.uint8).reshape(len(group), -1)
            found += [(group[rows], ids) for rows, ids in _fold(merges.byte_ids[data], merges)]
    for rows, ids in found:
        counts[rows] = ids.shape[1]
    offsets = np.concatenate([[0], np.cumsum(counts)])
    values = np.empty(offsets[-1], np.int32)
    for rows, ids in found:
        values[offsets[rows][:, None] + np.arange(ids.shape[1])] = ids
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _joined(lists: pa.ListArray, numbers: pa.ListArray) -> pa.ListArray:
    """For each row of ``numbers``, the lists that its numbers name, one after another."""
    taken = lists.take(numbers.flatten())
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(taken).to_numpy(zero_copy_only=False))])
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(numbers).to_numpy(zero_copy_only=False))])
    return pa.ListArray.from_arrays(pa.array(ends[offsets], pa.int32()), taken.flatten())


def encode_documents(
    docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``token_ids array<int>``: the ids of each whole text, without special tokens.

    ``ranks`` must rank every single byte. ``keep`` names the columns to carry along, by default all;
    a column ``token_ids`` that is there already is replaced. A null text counts as empty and has no
    ids. Repeated rows and rows with null keys are encoded like any other.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = Merges(ranks)
        for rows, words, numbers in word_blocks(batches):
            ids = _joined(encode_words(words, merges), numbers)
            yield pa.RecordBatch.from_arrays([rows, ids], ["row", "token_ids"])

    keep = [c for c in (docs.columns if keep is None else keep) if c != "token_ids"]
    read = split_words(docs, text, keep)
    out = T.StructType([read.schema["row"], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return read.mapInArrow(encoded, out).select(*(F.col("row")[c].alias(c) for c in keep), "token_ids")


def decode_documents(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids") -> DataFrame:
    """Add ``decoded binary``: the pieces of each row's ids, one after another. Null ids give no bytes.

    An id without a piece fails the job. A column ``decoded`` that is there already is replaced.
    """
    by_rank = [b""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        by_rank[rank] = piece

    def concatenated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(by_rank, pa.large_binary())
        for batch in (b.slice(start, STEP_ROWS) for b in batches for start in range(0, len(b), STEP_ROWS)):
            lists = batch.column("row").field(ids) if ids in keep else batch.column("ids")
            taken = pieces.take(lists.flatten())
            data, ends = taken.buffers()[2], np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1]
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            offsets = ends[np.concatenate([[0], np.cumsum(sizes)])] if len(taken) else np.zeros(len(sizes) + 1)
            view = memoryview(data) if data is not None else b""
            decoded = pa.array([bytes(view[int(a) : int(b)]) for a, b in zip(offsets, offsets[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), decoded], ["row", "decoded"])

    keep = [c for c in tokens.columns if c != "decoded"]
    apart = [] if ids in keep else [tokens[f"`{ids}`"].alias("ids")]
    read = tokens.select(F.struct(*(tokens[f"`{c}`"] for c in keep)).alias("row"), *apart)
    out = T.StructType([read.schema["row"], T.StructField("decoded", T.BinaryType())])
    return read.mapInArrow(concatenated, out).select(*(F.col("row")[c].alias(c) for c in keep), "decoded")


def token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document, how many tokens it has, and digests of its ids and of their decoding.

    Reads ``documents`` whole. ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = read_ranks(path)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode_documents(encode_documents(docs, ranks, keep=["doc_id"]), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
