"""Hashes of all words of many texts at once."""

from __future__ import annotations

import numpy as np

# Bytes that belong to words: letters (A-Z count as a-z), digits and all bytes of non-ASCII characters. 0: a separator.
WORD_BYTES = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 0
                       for b in range(256)], np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(texts: list[bytes], word_bytes: np.ndarray = WORD_BYTES,
                separator: bytes = b"\0") -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts end to end, and where each text starts in them (and the end).

    ``word_bytes`` tells what each byte counts as in a word, 0 for a separator;
    ``separator`` is one of those.
    """
    data = np.frombuffer(separator.join([*texts, b""]), np.uint8)
    codes = word_bytes[data]
    inside = codes != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if len(starts):
        # A word is a number to base _FACTOR, its first byte lowest; a separator after it adds nothing.
        begin = np.zeros(len(codes), np.int64)
        begin[starts] = starts
        place = np.arange(len(codes)) - np.maximum.accumulate(begin)
        powers = np.cumprod(np.full(int((ends - starts).max()) + 1, _FACTOR, np.uint64))
        codes *= powers[np.minimum(place, len(powers) - 1)]
        hashes = mixed(np.add.reduceat(codes, starts))
    else:
        hashes = np.zeros(0, np.uint64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return hashes, np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
