"""Hashed byte n-gram counts of many texts as one matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from chequered.llm.batches import by_bytes, utf8


def ngram_counts(texts: list[bytes], codes: np.ndarray, sizes: tuple[int, ...], dimensions: int) -> np.ndarray:
    """Counts of hashed n-grams, one row a text.

    ``codes`` maps bytes to symbols. A run of symbol 0 counts once, and no
    n-gram reaches into the next text. ``dimensions`` is a power of two.
    """
    data = codes[np.frombuffer(b"\0".join([*texts, b""]), np.uint8)]
    text_of = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    keep = data != 0
    keep[1:] |= data[:-1] != 0
    keep[1:] |= text_of[1:] != text_of[:-1]
    data, text_of = data[keep].astype(np.uint32), text_of[keep]
    shift = np.uint32(32 - (dimensions.bit_length() - 1))
    counts = np.zeros(len(texts) * dimensions, np.int64)
    for size in sizes:
        n = len(data) - size + 1
        if n <= 0:
            continue
        hashes = np.full(n, size, np.uint32)
        for place in range(size):
            hashes = hashes * np.uint32(0x01000193) + data[place:place + n]
        slots = ((hashes * np.uint32(0x9E3779B1)) >> shift).astype(np.int64) + text_of[:n] * dimensions
        counts += np.bincount(slots[text_of[:n] == text_of[size - 1:]], minlength=len(counts))
    return counts.reshape(len(texts), dimensions)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1, with the logarithm of counts."""
    return unit(np.log1p(counts).astype(np.float32) * idf)


def inverse_frequency(counts: np.ndarray) -> np.ndarray:
    """Weight of each column: the fewer texts have it, the more."""
    return (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)


def packed_counts(text: Column, counts: Callable[[list[bytes]], np.ndarray]) -> Column:
    """Each text's row of ``counts`` as 16-bit numbers in a binary column, for a bounded sample to learn from."""
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([row.tobytes() for part in by_bytes(utf8(texts))
                             for row in np.minimum(counts(part), 65535).astype("<u2")], dtype=object)

    return F.pandas_udf(pack, "binary")(text)


def unpacked_counts(column: pd.Series) -> np.ndarray:
    """The matrix whose rows ``packed_counts`` made."""
    return np.stack([np.frombuffer(row, "<u2") for row in column])
