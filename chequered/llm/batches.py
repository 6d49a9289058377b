"""Cutting Arrow batches of texts into pieces of bounded size for the vectorised operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd

# Bytes of text, and texts, handled at once by one Python worker; a longer text is handled alone.
BATCH_BYTES = 2 << 20
BATCH_TEXTS = 256


def by_bytes(texts: list[bytes], most: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """Consecutive runs of at most BATCH_TEXTS texts that hold at most ``most`` bytes together."""
    part: list[bytes] = []
    held = 0
    for text in texts:
        if part and (held + len(text) > most or len(part) == BATCH_TEXTS):
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


def utf8(series: pd.Series) -> list[bytes]:
    """The texts as UTF-8; null counts as empty."""
    return [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in series]


def in_parts(series: pd.Series, fn: Callable[[list[bytes]], pd.DataFrame], columns: list[str]) -> pd.DataFrame:
    """``fn`` over bounded runs of the texts, put together again in their order."""
    parts = [fn(part) for part in by_bytes(utf8(series))]
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=columns)
