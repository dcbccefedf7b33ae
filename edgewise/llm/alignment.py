"""Alignment of two tokenizers' tokens: which tokens cover the same bytes, and which pairs usually do.

Both tokenizations of a text are lists of the byte offsets where their tokens end. The shorter list is looked up in
the longer by galloping search. Offsets that both have cut the tokens into groups, and the ranks found for two
neighbouring tokens give the range of tokens that overlap the second. Neither tokenizer joins a letter with
a later space, so this is done once for each distinct chunk between such places in a block of texts.

A pair of token ids counts once for each text that holds it linked, over the whole corpus. Texts are dealt into blocks
of bounded bytes. Each block sends its distinct pairs once, whatever the number of places, and gets their totals back,
so neither a pair that most texts share nor a hot source makes a large group.
"""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from edgewise.llm.chunks import cut, text_blocks
from edgewise.llm.lexicon import ByteBpe
from edgewise.session import Stages

SPACE_MARK = "▁"
STEP_CHUNKS = 1 << 18
STEP_DISTINCT = 1 << 15
NEW_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


class PieceBpe:
    """A sentencepiece model that puts a space before each text and keeps all others."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        keeps_spaces = self.model.decode_pieces(self.model.encode_as_pieces("a  b ")) == "a  b "
        if not keeps_spaces or any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
            raise ValueError("only models that keep all spaces and have no piece across words are supported")
        self.last_space = self.model.encode("a ")[len(self.model.encode("a")) :]  # the model has no tokens for ""
        is_byte = self.model.is_byte
        self.pieces = [bytes([int(p[3:5], 16)]) if is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]

    def encode(self, chunks: pa.Array) -> pa.ListArray:
        """Ids of chunks that begin with a space."""
        texts = chunks.to_pylist()
        ids = self.model.encode([t[1:] for t in texts], num_threads=1)
        return pa.array([self.last_space if t == " " else i for t, i in zip(texts, ids)], pa.list_(pa.int32()))


def gallop(shorter: list[int], longer: list[int]) -> list[int]:
    """For each of the ascending ``shorter``, how many of the ascending ``longer`` are smaller.

    Each search starts where the last one ended, doubles its steps until it has passed the value, and halves
    the last step.
    """
    ranks, at, n = [], 0, len(longer)
    for end in shorter:
        step = 1
        while at + step <= n and longer[at + step - 1] < end:
            at += step
            step *= 2
        at = bisect_left(longer, end, at, min(at + step, n))
        ranks.append(at)
    return ranks


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where two tokenizations of the same bytes end together, and which of their tokens overlap.

    Returns the positions of the common ends in each list, and the positions of both tokens of each link in order.
    """
    if len(ends_b) < len(ends_a):
        common_b, common_a, link_b, link_a = overlaps(ends_b, ends_a)
        return common_a, common_b, link_a, link_b
    ranks = np.array(gallop(ends_a.tolist(), ends_b.tolist()), np.int64)
    common = ends_b[ranks] == ends_a if len(ranks) else np.zeros(0, bool)
    first = np.concatenate([[0], (ranks + common)[:-1]]).astype(np.int64)[: len(ranks)]
    sizes = ranks - first + 1
    link_a = np.repeat(np.arange(len(ranks)), sizes)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
    return np.flatnonzero(common), ranks[common], link_a, link_b


def _joined(values: pa.Array, ends: np.ndarray, separator: str | bytes) -> pa.Array:
    """Join runs of strings, each up to one of ``ends``."""
    offsets = pa.array(np.concatenate([[0], ends]), pa.int64())
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, values), pa.scalar(separator, values.type))


class AlignedChunks:
    """The alignment of distinct chunks: per chunk its tokens, groups and links, and the distinct linked pairs."""

    def __init__(self, chunks: pa.Array, a: ByteBpe, b: PieceBpe, pieces_a: pa.Array, pieces_b: pa.Array):
        parts = [_aligned(chunks.slice(i, STEP_DISTINCT), a, b, pieces_a, pieces_b) for i in range(0, max(1, len(chunks)), STEP_DISTINCT)]
        good, sizes_a, sizes_b, n_groups, groups, n_links, pairs, numbers = zip(*parts)
        self.good, self.sizes, self.n_groups = np.concatenate(good), [np.concatenate(x) for x in (sizes_a, sizes_b)], np.concatenate(n_groups)
        self.groups = pa.concat_arrays(groups)
        self.pairs = np.unique(np.concatenate(pairs))
        numbers = np.concatenate([np.searchsorted(self.pairs, p).astype(np.int32)[n] for p, n in zip(pairs, numbers)])
        ends = np.concatenate([[0], np.cumsum(np.concatenate(n_links))])
        self.links = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers))


def _aligned(chunks: pa.Array, a: ByteBpe, b: PieceBpe, pieces_a: pa.Array, pieces_b: pa.Array) -> tuple:
    """For each chunk: whether both tokenizers give it back, its tokens of both, its groups, as text too, and its links; all distinct pairs, and each link's."""
    data = chunks.cast(pa.large_binary())
    ids = [a.encode(chunks), b.encode(chunks)]
    texts = [_joined(p.take(i.flatten()), i.offsets.to_numpy()[1:], b"") for i, p in zip(ids, (pieces_a, pieces_b))]
    good = pc.and_(pc.equal(texts[0], data), pc.equal(texts[1], data))
    ids = [pc.if_else(good, i, pa.scalar([], i.type)) for i in ids]
    sizes = [pc.list_value_length(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in ids]
    flat = [i.flatten() for i in ids]
    ends = [np.cumsum(pc.binary_length(p.take(f)).to_numpy(zero_copy_only=False)) for f, p in zip(flat, (pieces_a, pieces_b))]
    common_a, common_b, link_a, link_b = overlaps(*ends)
    chunk_of_a = np.repeat(np.arange(len(chunks)), sizes[0])
    n_groups, n_links = (np.bincount(chunk_of_a[x], minlength=len(chunks)) for x in (common_a, link_a))
    sides = [_joined(f.cast(pa.large_string()), c + 1, ",") for f, c in zip(flat, (common_a, common_b))]
    groups = _joined(pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())), np.cumsum(n_groups), ";")
    codes = flat[0].to_numpy()[link_a].astype(np.int64) << 32 | flat[1].to_numpy()[link_b]
    return good.to_numpy(zero_copy_only=False), *sizes, n_groups, groups, n_links, *np.unique(codes, return_inverse=True)


def _align_block(rows: pa.Array, texts: pa.Array, block: int, a: ByteBpe, b: PieceBpe, pieces: list[pa.Array], digest: bool) -> pa.RecordBatch:
    """One row per text. The first one also has what the block needs to know: its linked pairs and each chunk's links."""
    space = pa.scalar(" ", texts.type)
    chunks, numbers, offsets = cut(pc.binary_join_element_wise(pa.scalar("", texts.type), texts, space))
    found = AlignedChunks(chunks, a, b, *pieces)
    bad = np.add.reduceat(~found.good[numbers], offsets[:-1]) > 0 if len(texts) else np.zeros(0, bool)
    bad |= pc.binary_length(texts).to_numpy(zero_copy_only=False) == 0
    sizes = np.where(bad, 0, np.diff(offsets) - 1)  # the first chunk is the empty one before the added space
    used = np.repeat(~bad, np.diff(offsets))
    used[offsets[:-1]] = False
    numbers, offsets = numbers[used], np.concatenate([[0], np.cumsum(sizes)])
    sums = [np.diff(np.concatenate([[0], np.cumsum(v[numbers])])[offsets]) for v in (*found.sizes, found.n_groups)]
    groups, n_docs, start = [], np.zeros(len(found.pairs), np.int64), 0
    while start < len(rows):  # groups and links take many times the bytes of their texts, so only some texts at a time have them
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + STEP_CHUNKS, "right")) - 1)
        own = pa.array(numbers[offsets[start] : offsets[stop]])
        joined = _joined(found.groups.take(own), offsets[start + 1 : stop + 1] - offsets[start], ";")
        if digest:
            joined = pa.array([hashlib.sha256(g.as_buffer()).hexdigest() if len(g.as_buffer()) else "" for g in joined])
        groups.append(joined.cast(pa.string()))
        links = found.links.take(own)
        of_link = np.repeat(np.repeat(np.arange(stop - start), sizes[start:stop]), pc.list_value_length(links).to_numpy(zero_copy_only=False))
        text_pairs = np.unique(of_link * len(found.pairs) + links.flatten().to_numpy())
        n_docs += np.bincount(text_pairs % max(1, len(found.pairs)), minlength=len(found.pairs))
        start = stop
    pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (found.pairs >> 32, found.pairs & 0xFFFFFFFF, n_docs)], ["a", "b", "n"])

    def on_first_row(values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array([0] + [len(values)] * len(rows), pa.int32()), values)

    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(numbers, pa.int32()))
    columns = [rows, pa.array(np.full(len(rows), block)), *map(pa.array, sums), pa.concat_arrays(groups), lists]
    names = ["row", "block", "n_a", "n_b", "n_groups", "groups", "chunks", "pairs", "links"]
    return pa.RecordBatch.from_arrays([*columns, on_first_row(pairs), on_first_row(found.links)], names)


def _with_totals(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """Add up the pair totals over the links of each text of one block."""
    docs, totals = docs.combine_chunks(), totals.combine_chunks()
    links = next((x for x in (c.slice(i, 1).flatten() for c in docs["links"].chunks for i in range(len(c))) if len(x)), None)
    sums = []
    for column in ("total", "is_best"):
        if links is None:
            sums.append(np.zeros(len(docs), np.int64))
            continue
        of_pair = np.zeros(1 + max(pc.max(links.flatten()).as_py() or 0, pc.max(totals["number"]).as_py() or 0), np.int64)
        of_pair[totals["number"].to_numpy()] = totals[column].to_numpy()
        of_chunk = np.diff(np.concatenate([[0], np.cumsum(of_pair[links.flatten().to_numpy()])])[links.offsets.to_numpy() - links.offsets[0].as_py()])
        lists = docs["chunks"].combine_chunks()
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        so_far = np.concatenate([[0], np.cumsum(of_chunk[lists.flatten().to_numpy()])])
        sums.append(np.diff(so_far[np.concatenate([[0], np.cumsum(sizes)])]))
    kept = docs.select(["row", "n_a", "n_b", "n_groups", "groups"])
    return kept.append_column("count_sum", pa.array(sums[0])).append_column("n_best", pa.array(sums[1]))


def align_texts(docs: DataFrame, a: ByteBpe, b: PieceBpe, text: str = "text", keep: list[str] | None = None, digest: bool = False) -> DataFrame:
    """Align the tokens of two tokenizers in each whole text, with a space before it.

    Adds ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``, the links whose pair is linked in as many texts as any pair with
    the same first id; ``count_sum``, those numbers of texts over all links; and ``groups``, ids such as
    ``1,2|7;3|8,9`` in order. ``digest`` replaces each text's groups by their SHA-256 before they are moved.

    Null and empty texts, and those that a tokenizer cannot give back byte for byte, have zeros and no groups. ``keep``
    names the columns to carry along, by default all; columns of the new names are replaced. Repeated rows count each.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {i: piece for piece, i in a.pieces.items()}
        pieces = [pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary()), pa.array(b.pieces, pa.large_binary())]
        first_block = TaskContext.get().partitionId() << 32
        for n, (block, texts) in enumerate(text_blocks(batches)):
            yield _align_block(block.column("row"), texts, first_block + n, a, b, pieces, digest)

    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in NEW_COLUMNS]
    read = docs.select(F.struct(*(docs[f"`{c}`"] for c in keep), F.lit(0).alias("_")).alias("row"), docs[f"`{text}`"].alias("text"))
    counts = "n_a bigint, n_b bigint, n_groups bigint, groups string"
    block = f"block bigint, {counts}, chunks array<int>, pairs array<struct<a: int, b: int, n: int>>, links array<array<int>>"
    with Stages(docs.sparkSession, "alignment") as stages:
        stored = stages.save(read.mapInArrow(aligned, T.StructType([read.schema["row"], *T.StructType.fromDDL(block)])))
        asked = stored.select("block", F.posexplode("pairs").alias("number", "pair")).select("block", "number", "pair.*").where("n > 0")
        totals = asked.groupBy("a", "b").agg(F.sum("n").alias("total"))
        totals = totals.withColumn("is_best", (F.col("total") == F.max("total").over(W.partitionBy("a"))).cast("int"))
        answers = asked.join(totals, ["a", "b"]).select(F.col("block").alias("asker"), "number", "total", "is_best")
        out = T.StructType([stored.schema["row"], *T.StructType.fromDDL(f"{counts}, count_sum bigint, n_best bigint")])
        scored = stored.drop("pairs").groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(_with_totals, out)
        n_links = (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links")
        kept = [F.col("row")[c].alias(c) for c in keep]
        return stages.keep(stages.save(scored.select(*kept, "n_a", "n_b", "n_groups", n_links, "n_best", "count_sum", "groups")))


def alignment_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, how a byte-level and a sentencepiece vocabulary align, with a digest of the groups.

    Reads ``documents`` whole. ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` and defaults to
    the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        tokenizers = ByteBpe(a.read(), plain_specials=True), PieceBpe(b.read())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return align_texts(docs, *tokenizers, keep=["doc_id"], digest=True).withColumnRenamed("groups", "groups_sha256")
