"""Words of many texts at once, as numbers computed from their UTF-8 bytes.

Python objects per word would dominate the cost of reading a corpus. Here a
block of texts stays one byte array, and numpy finds and hashes all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are taken in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: Words are hashed in stretches of about this many bytes, which bounds the temporary arrays.
STRETCH_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15

BYTES = np.arange(256)
#: A-Z in lower case, all other bytes as they are.
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
LETTERS = ((LOWER >= 97) & (LOWER <= 122)) | (BYTES >= 128)
LETTERS_AND_DIGITS = LETTERS | ((BYTES >= 48) & (BYTES <= 57))


class Words(NamedTuple):
    """``ids`` (64-bit hashes), byte ``starts`` and ``ends``, and the index range of each text's words in ``bounds``."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yields rows with the bytes of their texts and each text's offsets; a null text is empty."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        held = texts.buffers()[2]
        data = np.frombuffer(held, np.uint8) if held else np.empty(0, np.uint8)
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
            yield (
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


def joined_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a list of texts, as ``text_blocks`` gives them."""
    encoded = [t.encode() for t in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = LETTERS_AND_DIGITS) -> Words:
    """The runs of bytes marked in ``inside`` (a table of 256 flags), without regard to the case of A-Z.

    No word crosses from one text into the next.
    """
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    marked = inside[data]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    begins, stops = marked.copy(), marked.copy()
    begins[1:] &= ~marked[:-1]
    begins[cut] = marked[cut]
    stops[:-1] &= ~marked[1:]
    stops[cut - 1] = marked[cut - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(_hashes(LOWER[data], starts, ends), starts, ends, np.searchsorted(starts, offsets))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each span, from differences of running sums."""
    ids = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + STRETCH_BYTES, side="right")))
        part = data[origin : ends[last - 1]]
        up, down = _powers(1 << max(len(part), STRETCH_BYTES).bit_length())
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        i, j = starts[first:last] - origin, ends[first:last] - origin
        ids[first:last] = (sums[j] - sums[i]) * down[i]
        first = last
    return mixed(ids)


def mixed(ids: np.ndarray) -> np.ndarray:
    """Spreads the differences between numbers over all 64 bits."""
    ids = (ids ^ (ids >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ids ^ (ids >> np.uint64(32))
