"""Byte-level BPE by the lexicon, compared with the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from edgewise.llm.chunks import cut
from edgewise.llm.lexicon import ByteBpe, Lexicon, decode_texts, encode_texts

ODD_TEXTS = [
    "",
    " ",
    "  x   y\n \n z   q\t ok  ",
    "a <|endoftext|> b<|endoftext|><|endoftext|>  ",
    "<|endoftext|",
    "日本語のテキスト 混ざる　テスト。",
    "I'll we've 'S it's    x   y  z",
    "\x00\x1c a\x1f b \U0003fc3b ՘ 1२३",
    "ab" * 40_000,
    "the the the house, the house.\nThe end",
]


@pytest.fixture(scope="module")
def description() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_texts_are_encoded_and_decoded_like_the_library_does(spark, description):
    library, bpe = Tokenizer.from_str(description), ByteBpe(description)
    rows = [(i, text, "old") for i, text in enumerate([*ODD_TEXTS, None, ODD_TEXTS[-1]])] + [(None, "no key", "old")]
    docs = spark.createDataFrame(rows, "id int, text string, Token_IDs string").repartition(3)
    for lexicon_words in (0, 4, 1000):
        out = decode_texts(encode_texts(docs, bpe, lexicon_words=lexicon_words), bpe)
        assert out.columns == ["id", "text", "token_ids", "decoded"]
        got = out.collect()
        assert len(got) == len(rows)
        for row in got:
            ids = library.encode(row.text or "", add_special_tokens=False).ids
            assert (row.token_ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_special_strings_can_be_plain_text(description):
    library, bpe = Tokenizer.from_str(description), ByteBpe(description, plain_specials=True)
    library.encode_special_tokens = True
    text = "a <|endoftext|> b"
    assert bpe.encode(pa.array([text], pa.large_string())).to_pylist() == [library.encode(text).ids]


def test_an_empty_table_gives_an_empty_result(spark, description):
    docs = spark.createDataFrame([], "id int, text string")
    assert encode_texts(docs, ByteBpe(description)).collect() == []


def test_the_lexicon_finds_its_words_and_no_others():
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randrange(7))).encode(): [rng.randrange(9)] * rng.randrange(4) for _ in range(400)}
    lexicon = Lexicon(Lexicon.build(words))
    asked = [*words, b"abc", b"aaaaaaaaa", b"\xff", b"a" * 70]
    rows = lexicon.rows(pa.array(asked, pa.large_binary())).tolist()
    stored = [None if r < 0 else lexicon.ids[lexicon.starts[r] : lexicon.starts[r + 1]].tolist() for r in rows]
    assert stored == [words.get(w) for w in asked]


def test_words_with_common_ends_share_states():
    # Nine words over two letters need one state for each number of letters that are left.
    words = {bytes([a, b]): [1] for a in b"abc" for b in b"xyz"}
    lexicon = Lexicon(Lexicon.build(words))
    assert len(lexicon.final) == 3 and len(lexicon.keys) == 6


def test_chunks_put_together_again_are_the_texts():
    texts = [*ODD_TEXTS, "a b", "b a b"]
    chunks, numbers, offsets = cut(pa.array(texts, pa.large_string()))
    strings = np.array(chunks.to_pylist(), object)
    assert [("".join(strings[numbers[a:b]])) for a, b in zip(offsets, offsets[1:])] == texts
