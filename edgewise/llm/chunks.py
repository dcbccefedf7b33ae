"""Cutting texts before their spaces, for tokenizers that never join a letter with the space after it.

Texts repeat the same chunks over and over, so whatever depends on one chunk alone is worked out once for
each distinct chunk of a block of texts and then looked up for every place where the chunk stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgewise.llm.text import BLOCK_BYTES

# A space after other white space belongs to the chunk before it: tokens may span both.
_LATER_SPACE = re.compile(r"(?<=\s) ")
_HAS_LATER_SPACE = r"[\s\pZ\x0b\x1c-\x1f\x{85}] "


def _unused_letter(texts: pa.Array) -> str:
    """A private-use letter that occurs in none of the texts."""
    return next(c for c in map(chr, range(0xF0000, 0xFFFFE)) if not pc.any(pc.match_substring(texts, c)).as_py())


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut each text before every space that follows something other than white space.

    Returns the distinct chunks, the chunks' numbers for all texts in order, and where each text's numbers
    begin (with one more entry at the end). An empty text is one empty chunk. ``texts`` holds no nulls.
    """
    stand_in = None
    odd = pc.match_substring_regex(texts, _HAS_LATER_SPACE)
    if pc.any(odd).as_py():
        stand_in = _unused_letter(texts)
        changed = [_LATER_SPACE.sub(stand_in, t) for t in texts.filter(odd).to_pylist()]
        texts = pc.replace_with_mask(texts, odd, pa.array(changed, texts.type))
    parts = pc.split_pattern(texts, " ")
    coded = parts.flatten().dictionary_encode()
    sizes = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    # All chunks but a text's first begin with a space, so a part may stand for two different chunks.
    n, firsts = len(coded.dictionary), offsets[:-1]
    keys = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + n
    keys[firsts] -= n
    seen = np.zeros(2 * n, bool)
    seen[keys] = True
    first, later = (coded.dictionary.filter(pa.array(s)) for s in (seen[:n], seen[n:]))
    chunks = pa.concat_arrays([first, pc.binary_join_element_wise(pa.scalar("", later.type), later, pa.scalar(" ", later.type))])
    if stand_in:
        chunks = pc.replace_substring(chunks, stand_in, " ")
    return chunks, (np.cumsum(seen) - 1)[keys], offsets


def text_blocks(batches: Iterator[pa.RecordBatch], most: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into blocks of at most ``most`` bytes (at least one row each); with each its texts, null as empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def spread(lists: pa.ListArray, numbers: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """For each text, the lists of its chunks one after another; ``numbers`` and ``offsets`` as ``cut`` gives them."""
    taken = lists.take(pa.array(numbers))
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(taken).to_numpy(zero_copy_only=False))])
    return pa.ListArray.from_arrays(pa.array(ends[offsets], pa.int32()), taken.flatten())
