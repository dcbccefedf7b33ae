"""Token counts under a unigram vocabulary, without building the tokens.

A text's best tokenisation is that of its words. The distinct words of a block of documents are
inserted in a trie, and the forward scores of the unigram model are computed once per trie node, so
words share the work for their common prefix; each word's end stores its token count. The trie is
walked depth first by taking the words in order, which keeps only the current path in memory.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewise.llm.byte_bpe import read_ranks
from edgewise.llm.text import split_words, word_blocks


def zipf_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities of a ranked vocabulary by Zipf's law."""
    total = sum(1 / (r + 1) for r in ranks.values())
    return {piece: -math.log((r + 1) * total) for piece, r in ranks.items()}


def count_tokens(words: list[bytes], scores: dict[bytes, float]) -> np.ndarray:
    """Tokens in the best-scored tokenisation of each word; among equal scores, the fewest tokens.

    ``scores`` must have every single byte, so that any word can be tokenised.
    """
    longest = max(map(len, scores), default=0)
    counts = np.zeros(len(words), np.int64)
    path, before = [(0.0, 0)], b""  # at each depth of the trie: the best score, and minus its tokens
    for number in sorted(range(len(words)), key=words.__getitem__):
        word = words[number]
        shared = len(os.path.commonprefix((before, word)))
        del path[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best = (-math.inf, 0)
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    so_far = path[start]
                    best = max(best, (so_far[0] + score, so_far[1] - 1))
            path.append(best)
        counts[number], before = -path[-1][1], word
    return counts


def with_token_counts(docs: DataFrame, scores: dict[bytes, float], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``n_words`` of each whole text; null counts as empty and has none.

    ``keep`` names the columns to carry along, by default all; columns of the new names are replaced.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, numbers in word_blocks(batches):
            each = count_tokens(words, scores)[numbers.flatten().to_numpy()]
            offsets = numbers.offsets.to_numpy()
            sums = np.concatenate([[0], np.cumsum(each)])[offsets]
            yield pa.RecordBatch.from_arrays([rows, pa.array(np.diff(sums)), pa.array(np.diff(offsets).astype(np.int64))], ["row", "n_tokens", "n_words"])

    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("n_tokens", "n_words")]
    read = split_words(docs, text, keep)
    out = T.StructType([read.schema["row"], T.StructField("n_tokens", T.LongType()), T.StructField("n_words", T.LongType())])
    return read.mapInArrow(counted, out).select(*(F.col("row")[c].alias(c) for c in keep), "n_tokens", "n_words")


def document_token_counts(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document of ``documents``, its words and its tokens under the ranked vocabulary.

    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_token_counts(docs, zipf_scores(read_ranks(path)), keep=["doc_id"])
