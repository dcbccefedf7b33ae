"""How much memory a task takes for many texts at once. Random words stand for texts; they are made up for the test."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from edgewise.llm.alignment import AlignedChunks, PieceBpe
from edgewise.llm.chunks import text_blocks
from edgewise.llm.language_id import Letters
from edgewise.llm.lexicon import TEXT_BYTES, ByteBpe


def _peak_mb(call: Callable[[], object]) -> float:
    tracemalloc.start()
    try:
        call()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_letter_tables_are_built_without_a_list_of_all_letters():
    assert _peak_mb(Letters) < 20


def test_texts_are_encoded_in_blocks_of_a_few_megabytes():
    batch = pa.RecordBatch.from_pydict({"text": ["word " * 20_000] * 100 + [None]})
    blocks = [texts for _, texts in text_blocks([batch], TEXT_BYTES)]
    assert [t for b in blocks for t in b.to_pylist()] == ["word " * 20_000] * 100 + [""]
    assert max(b.nbytes for b in blocks) < 5 << 20


def test_distinct_chunks_are_aligned_in_portions():
    folder, draw = os.environ["TOKENIZER_DIR"], random.Random(3)
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        tokenizers = ByteBpe(a.read(), plain_specials=True), PieceBpe(b.read())
    by_id = {i: piece for piece, i in tokenizers[0].pieces.items()}
    pieces = [pa.array(x, pa.large_binary()) for x in ([by_id.get(i, b"") for i in range(max(by_id) + 1)], tokenizers[1].pieces)]
    words = {" " + "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(150_000)}
    chunks = pa.array(sorted(words), pa.large_string())
    found = []
    assert _peak_mb(lambda: found.append(AlignedChunks(chunks, *tokenizers, *pieces))) < 50
    last = AlignedChunks(chunks.slice(len(chunks) - 10), *tokenizers, *pieces)
    assert found[0].groups[-10:].to_pylist() == last.groups.to_pylist()
    assert [found[0].pairs[x].tolist() for x in found[0].links[-10:].to_pylist()] == [last.pairs[x].tolist() for x in last.links.to_pylist()]
    assert np.all(found[0].good)
