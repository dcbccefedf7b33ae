"""Token alignment, compared with a plain walk over the bytes of each text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from edgewise.llm.alignment import PieceBpe, align_texts, gallop, overlaps
from edgewise.llm.lexicon import ByteBpe, byte_letters

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "The quick  brown\n fox   jumps \t over <|endoftext|> <s> the lazy dogs.  ",
    "日本語のテキスト 混ざる　テスト。ﬁ ñandú Übergröße naïve",
    "a▁b is not given back",
    "<unk> <0x41> \x00 x y 🙂🙂 aaaaaaaaaaaaaaaaaaaaaaa",
    "",
    None,
    " ",
    "  leading and   trailing   ",
    "The the The the " * 300,
    "zqxv" * 500,
]


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def _tokens(texts: list[str | None], files) -> list[tuple[list, list]]:
    """For each text, both lists of (id, bytes), or two empty ones."""
    library, model, letters = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1]), byte_letters()
    library.encode_special_tokens = True
    out = []
    for text in texts:
        a = [(i, bytes(letters[c] for c in library.id_to_token(i))) for i in library.encode(" " + (text or "")).ids]
        b = []
        for i in model.encode(text or ""):
            piece = model.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + (text or "")).encode()
        same = all(b"".join(piece for _, piece in x) == whole for x in (a, b))
        out.append((a, b) if text and same else ([], []))
    return out


def _expected(texts: list[str | None], files) -> list[tuple]:
    aligned, seen = [], Counter()
    for a, b in _tokens(texts, files):
        owner_a, owner_b = ([(n, i) for n, (i, piece) in enumerate(x) for _ in piece] for x in (a, b))
        links = sorted({(x, y) for x, y in zip(owner_a, owner_b)})
        ends = [set(np.cumsum([len(piece) for _, piece in x]).tolist()) for x in (a, b)]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]) if a else []:
            sides = (sorted(set(owner[start:end])) for owner in (owner_a, owner_b))
            groups.append("|".join(",".join(str(i) for _, i in side) for side in sides))
            start = end
        aligned.append((len(a), len(b), groups, [(x[1], y[1]) for x, y in links]))
        seen.update({(x[1], y[1]) for x, y in links})
    best: dict[int, int] = {}
    for (a, _), n in seen.items():
        best[a] = max(best.get(a, 0), n)
    return [
        (n_a, n_b, len(groups), len(links), sum(seen[x] == best[x[0]] for x in links), sum(seen[x] for x in links), ";".join(groups))
        for n_a, n_b, groups, links in aligned
    ]


def test_alignment_equals_a_walk_over_the_bytes(spark, files):
    texts = [*TEXTS, TEXTS[0], TEXTS[0]]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "id int, text string, N_Links int")
    want = _expected(texts, files)
    a, b = ByteBpe(files[0], plain_specials=True), PieceBpe(files[1])
    got = align_texts(docs.repartition(4), a, b)
    assert got.columns == ["id", "text", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert [tuple(r)[2:] for r in got.orderBy("id").collect()] == want
    digests = align_texts(docs, a, b, keep=["id"], digest=True).orderBy("id").collect()
    assert [r["groups"] for r in digests] == [hashlib.sha256(w[-1].encode()).hexdigest() if w[-1] else "" for w in want]
    assert [r["count_sum"] for r in digests] == [w[-2] for w in want]


def test_an_empty_table_gives_an_empty_result(spark, files):
    docs = spark.createDataFrame([], "id int, text string")
    assert align_texts(docs, ByteBpe(files[0], plain_specials=True), PieceBpe(files[1])).collect() == []


def test_galloping_search_finds_every_rank():
    rng = random.Random(3)
    for _ in range(200):
        longer = sorted(rng.sample(range(300), rng.randrange(120)))
        shorter = sorted(rng.sample(range(300), rng.randrange(40)))
        assert gallop(shorter, longer) == np.searchsorted(longer, shorter).tolist()


def test_overlaps_are_the_same_from_both_sides():
    a, b = np.array([2, 3, 7, 9, 12]), np.array([3, 5, 9, 10, 11, 12, 13][:-1])
    forth, back = overlaps(a, b), overlaps(b, a)
    assert [x.tolist() for x in forth] == [back[i].tolist() for i in (1, 0, 3, 2)]
    assert list(zip(*(x.tolist() for x in forth[2:]))) == [(0, 0), (1, 0), (2, 1), (2, 2), (3, 2), (4, 3), (4, 4), (4, 5)]
