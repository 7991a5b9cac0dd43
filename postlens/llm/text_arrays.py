"""Whole texts as numpy arrays: words with their places and hashes, many documents at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 19
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
ODD = 0x9E3779B97F4A7C15


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, starts): texts in UTF-8, each followed by a line feed.

    ``starts`` has the place at which each text begins and, last, the end of
    the block.  Null is an empty text.
    """
    parts: list[bytes] = []
    first = size = 0
    for row, text in enumerate(texts):
        part = (text.as_py() or "").encode()
        if parts and size + len(part) > BLOCK_BYTES:
            yield first, *_joined(parts)
            parts, first, size = [], row, 0
        parts.append(part)
        size += len(part) + 1
    if parts:
        yield first, *_joined(parts)


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(part) + 1 for part in parts], out=starts[1:])
    return np.frombuffer(b"\n".join(parts) + b"\n", np.uint8), starts


def lowered(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes as they are."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of bytes other than white space starts and ends."""
    white = WHITE_SPACE[data]
    turns = np.flatnonzero(white[1:] != white[:-1]) + 1
    if len(data) and not white[0]:
        turns = np.concatenate(([0], turns))
    return turns[0::2], turns[1::2]


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    rising = np.full(length, ODD, np.uint64)
    falling = np.full(length, pow(ODD, -1, 1 << 64), np.uint64)
    rising[0] = falling[0] = 1
    return np.cumprod(rising), np.cumprod(falling)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over all their bits (a bijection)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, the same wherever the span stands."""
    rising, falling = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((data + np.uint64(1)) * rising[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * falling[starts])
