"""Byte-level BPE by a lexicon of frequent words, with exact merges for all other words.

The most frequent words of the whole corpus are encoded once. They go into a minimal acyclic automaton over
bytes: words share the states of common beginnings and of common endings. Every arc has an output, and the
outputs along a word's path add up to the row of its ids. The automaton is one file of integers, which
Spark copies to every machine and all tasks of a machine map into memory. Words outside it are merged by rank,
so results never depend on which words are in the lexicon.

A word is what lies between two spaces, with the space before it. Documents are encoded where they lie;
only word counts are shuffled.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from edgewise.llm.byte_bpe import Merges, decode_documents, encode_words
from edgewise.llm.chunks import cut, spread, text_blocks
from edgewise.session import new_work_dir, write_bytes

LEXICON_WORDS = 1 << 17
LEXICON_BYTES = 64
TEXT_BYTES = 4 << 20
LONG_WORD = 256
SINGLE_WORD = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+$"
LAST_COMMON_LETTER = "\u024f"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves. All others have the letters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library.

    Its special strings are one token wherever they stand in a text, unless ``plain_specials`` asks to
    treat them like any other text.
    """

    def __init__(self, description: str, plain_specials: bool = False):
        spec = json.loads(description)
        model, before = spec["model"], spec["pre_tokenizer"]
        letters, vocab = byte_letters(), model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        made = [vocab[left + right] for left, right in pairs]
        supported = (
            model["type"] == "BPE"
            and spec["normalizer"] is None
            and before["type"] == "ByteLevel"
            and before["use_regex"]
            and not before["add_prefix_space"]
            and not model["ignore_merges"]
            and made == sorted(made)
            and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])
        )
        if not supported:
            raise ValueError("only plain byte-level BPE whose ids follow the order of its merges is supported")
        self.description = description
        self.pieces = {bytes(letters[c] for c in piece): i for piece, i in vocab.items()}
        self.pieces |= {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.specials = {} if plain_specials else {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.merged = {(vocab[left], vocab[right]): new for (left, right), new in zip(pairs, made)}
        self.merges = Merges({bytes([b]): vocab[c] for c, b in letters.items()})
        codes = {left << 32 | right: new for (left, right), new in self.merged.items()}
        self.merges.pairs = np.array(sorted(codes), np.int64)
        self.merges.ranks = np.array([codes[c] for c in sorted(codes)], np.int64)
        self.library_split = None

    def __getstate__(self):
        return self.__dict__ | {"library_split": None}

    def merge_long(self, word: bytes) -> list[int]:
        """Ids of one word: merge the pair of the lowest id, leftmost first, until no pair is left.

        Pairs wait in a heap and tokens in a linked list, so a long word takes little more than linear time.
        """
        ids, merged, n = self.merges.byte_ids[list(word)].tolist(), self.merged, len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(merged[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merged]
        heapq.heapify(waiting)
        while waiting:
            new, i, (left, right) = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j] = new, -1
            k, h = after[j], before[i]
            after[i] = k
            if k < n:
                before[k] = i
                if (new, ids[k]) in merged:
                    heapq.heappush(waiting, (merged[new, ids[k]], i, (new, ids[k])))
            if h >= 0 and (ids[h], new) in merged:
                heapq.heappush(waiting, (merged[ids[h], new], h, (ids[h], new)))
        return [i for i in ids if i >= 0]

    def split(self, chunk: str) -> list[str]:
        """The words of a chunk. Letters that Unicode may have added lately are left to the library's own tables."""
        if chunk in self.specials:
            return [chunk]
        if chunk.isascii() or max(chunk) <= LAST_COMMON_LETTER:
            return WORDS.findall(chunk)
        self.library_split = self.library_split or Tokenizer.from_str(self.description).pre_tokenizer.pre_tokenize_str
        return [chunk[a:b] for _, (a, b) in self.library_split(chunk)]

    def encode(self, chunks: pa.Array) -> pa.ListArray:
        """Ids of texts, or of chunks of texts as ``cut`` makes them."""
        single = pc.match_substring_regex(chunks, SINGLE_WORD).to_numpy(zero_copy_only=False)
        split = [self.split(c) for c in chunks.filter(pa.array(~single)).to_pylist()]
        sizes = np.ones(len(chunks), np.int64)
        sizes[~single] = [len(s) for s in split]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        parts = pa.array([w for s in split for w in s], chunks.type)
        coded = pa.concat_arrays([chunks.filter(pa.array(single)), parts]).dictionary_encode()
        numbers, is_single = np.empty(offsets[-1], np.int64), np.repeat(single, sizes)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        numbers[is_single], numbers[~is_single] = codes[: single.sum()], codes[single.sum() :]
        words = coded.dictionary.cast(pa.large_binary()).to_pylist()
        special = {s.encode(): [i] for s, i in self.specials.items()}
        apart = {i: special.get(w) or self.merge_long(w) for i, w in enumerate(words) if len(w) > LONG_WORD or w in special}
        ids = encode_words([b"-" if i in apart else w for i, w in enumerate(words)] if apart else words, self.merges)
        if apart:
            ids = pa.array([apart.get(i, x) for i, x in enumerate(ids.to_pylist())], ids.type)
        return spread(ids, numbers, offsets)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """``chunks.cut``, with every special string as a chunk of its own."""
        if self.specials:
            pattern = "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            found = pc.match_substring_regex(texts, pattern)
            if pc.any(found).as_py():
                parts = [re.split(f"({pattern})", t) if f else [t] for t, f in zip(texts.to_pylist(), found.to_pylist())]
                chunks, numbers, offsets = cut(pa.array([p for ps in parts for p in ps], pa.large_string()))
                return chunks, numbers, offsets[np.concatenate([[0], np.cumsum([len(ps) for ps in parts])])]
        return cut(texts)


def _automaton(words: list[bytes]) -> tuple[list[tuple[int, int, int, int]], list[bool]]:
    """The minimal automaton of sorted distinct words: arcs ``(state, byte, target, output)`` and final states.

    Words are added in order. A state is closed once no later word can pass it; a closed state
    with the same arcs as an earlier one is replaced by that one. State 0 is the start.
    """
    known: dict[tuple, int] = {}
    below, closed = [0], [None]  # for each state: the words that end in or after it, and its form

    def close(final: bool, arcs: list) -> int:
        form = (final, *arcs)
        if form not in known:
            known[form] = len(closed)
            closed.append(form)
            below.append(final + sum(below[target] for _, target in arcs))
        return known[form]

    path, last = [[False, []]], b""  # the open states along the last word

    def close_to(depth: int) -> None:
        while len(path) > depth + 1:
            state = close(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    for word in words:
        shared = len(os.path.commonprefix((last, word)))
        close_to(shared)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0], last = True, word
    close_to(0)
    closed[0] = (path[0][0], *path[0][1])
    arcs = []
    for state, (final, *out) in enumerate(closed):
        passed = int(final)
        for byte, target in out:
            arcs.append((state, byte, target, passed))
            passed += below[target]
    return arcs, [form[0] for form in closed]


class Lexicon:
    """Words with their ids, readable from one flat array of integers without loading it."""

    def __init__(self, flat: np.ndarray):
        sizes = flat[:3].tolist()
        self.keys, self.targets, self.outputs, self.final, self.starts, self.ids = np.split(
            flat[3:], np.cumsum([sizes[0], sizes[0], sizes[0], sizes[1], sizes[2]])
        )

    @staticmethod
    def build(encoded: dict[bytes, list[int]]) -> np.ndarray:
        words = sorted(encoded)
        arcs, final = _automaton(words)
        state, byte, target, output = np.array(arcs, np.int32).reshape(-1, 4).T
        ids = [encoded[w] for w in words]
        starts = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)])
        head = [len(arcs), len(final), len(starts)]
        flat = [head, state * 256 + byte, target, output, final, starts, [i for x in ids for i in x]]
        return np.concatenate([np.asarray(x, np.int32) for x in flat])

    def rows(self, words: pa.Array) -> np.ndarray:
        """The row of each word's ids, or -1 for words that are not in the lexicon. All words advance together."""
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False)
        rows, alive = np.full(len(words), -1), np.flatnonzero(sizes <= LEXICON_BYTES)
        data = np.frombuffer(b"".join(words.cast(pa.large_binary()).to_pylist()) + b"\0", np.uint8)
        at, left = (np.cumsum(sizes) - sizes)[alive], sizes[alive]
        states, sums = np.zeros(len(alive), np.int64), np.zeros(len(alive), np.int64)
        while len(alive) and len(self.keys):
            done = (left == 0) & (self.final[states] == 1)
            rows[alive[done]] = sums[done]
            keys = (states * 256 + data[at]).astype(np.int32)
            arcs = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            goes = (left > 0) & (self.keys[arcs] == keys)
            arcs = arcs[goes]
            alive, at, left = alive[goes], at[goes] + 1, left[goes] - 1
            states, sums = self.targets[arcs].astype(np.int64), sums[goes] + self.outputs[arcs]
        return rows

    def encode(self, chunks: pa.Array, bpe: ByteBpe) -> pa.ListArray:
        """Ids of each chunk, from the lexicon where it has the chunk, else by merging."""
        rows = self.rows(chunks)
        unseen = rows < 0
        merged = bpe.encode(chunks.filter(pa.array(unseen)))
        rows[unseen] = np.arange(len(merged)) + len(self.starts) - 1
        stored = pa.ListArray.from_arrays(pa.array(self.starts), pa.array(self.ids))
        return pa.concat_arrays([stored, merged]).take(pa.array(rows))


def frequent_words(docs: DataFrame, text: str = "text", most: int = LEXICON_WORDS) -> pa.Array:
    """The ``most`` most frequent words of up to LEXICON_BYTES bytes over all texts; ties go to the smaller word."""
    words = docs.select(F.explode(F.split(docs[f"`{text}`"], " ")).alias("word"))
    counts = words.where(F.octet_length("word") < LEXICON_BYTES).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(most).select("word").toArrow()
    return pa.array([" " + w for w in top["word"].to_pylist()], pa.large_string())


def share_lexicon(spark: SparkSession, words: pa.Array, bpe: ByteBpe) -> str:
    """Encode the words, compile them and give every machine the file. Returns the file's name.

    The file takes a few megabytes. It stays in the work folder, as machines that join later fetch it from there.
    """
    flat = Lexicon.build(dict(zip(words.cast(pa.large_binary()).to_pylist(), bpe.encode(words).to_pylist())))
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{new_work_dir(spark, 'lexicon')}/{name}"
    write_bytes(spark, path, flat.tobytes())
    spark.sparkContext.addFile(path)
    return name


def encode_texts(
    docs: DataFrame, bpe: ByteBpe, text: str = "text", keep: list[str] | None = None, lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """Add ``token_ids array<int>``: the ids of each whole text.

    ``keep`` names the columns to carry along, by default all; a column ``token_ids`` that is there already, in
    any case of letters, is replaced. A null text counts as empty and has no ids. Repeated rows and rows with
    null keys are encoded like any other. The texts are read twice, first to count words.
    """
    name = share_lexicon(docs.sparkSession, frequent_words(docs, text, lexicon_words), bpe)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(np.memmap(SparkFiles.get(name), np.int32, "r"))
        for block, texts in text_blocks(batches, TEXT_BYTES):
            chunks, numbers, offsets = bpe.cut(texts)
            ids = spread(lexicon.encode(chunks, bpe), numbers, offsets)
            yield pa.RecordBatch.from_arrays([block.column("row"), ids], ["row", "token_ids"])

    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() != "token_ids"]
    row = F.struct(*(docs[f"`{c}`"] for c in keep), F.lit(0).alias("_"))
    read = docs.select(row.alias("row"), docs[f"`{text}`"].alias("text"))
    out = T.StructType([read.schema["row"], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return read.mapInArrow(encoded, out).select(*(F.col("row")[c].alias(c) for c in keep), "token_ids")


def decode_texts(tokens: DataFrame, bpe: ByteBpe, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded string``: the text of each row's ids. Bytes that form no character become U+FFFD."""
    decoded = decode_documents(tokens, bpe.pieces, ids)
    return decoded.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))


@F.arrow_udf(T.StringType())
def ids_digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of each row's ids as little-endian unsigned 32-bit integers, in lowercase hex."""
    values = ids.flatten().to_numpy().astype("<u4")
    ends = np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)).tolist()
    return pa.array([hashlib.sha256(values[a:b]).hexdigest() for a, b in zip([0, *ends], ends)], pa.string())


def lexicon_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Per document, how many tokens it has, and digests of its ids and of their decoding.

    Reads ``documents`` whole. ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        bpe = ByteBpe(file.read())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode_texts(encode_texts(docs, bpe, keep=["doc_id"]), bpe).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_digest("token_ids").alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
