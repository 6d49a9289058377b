"""Byte-level BPE encoding and decoding with a queue of merge ranks.

A text is cut by the tokenizer's split pattern. Each piece becomes a linked
list of byte runs. Every pair of neighbours that the vocabulary can merge waits
in the bucket of its rank, and a two-level bitmap over the ranks finds the
lowest bucket in use by find-first-set. A pair that changed since it was queued
is stale and skipped. A merge touches two neighbours only, so a piece of n bytes
takes about n log n steps, however long it is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The pattern that goes with the rank file: contractions, letters, digits, other signs, white space.
# White space is spelled out, as \s would add the separators U+001C to U+001F here.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Distinct pieces remembered by one Python worker before it starts afresh.
REMEMBERED_PIECES = 350_000
# Characters up to which pieces are encoded together and remembered; a longer piece has a queue of its own.
SHORT_PIECE = 64
# Characters of text encoded at once.
BATCH_CHARS = 2_000_000


def load_ranks(folder: str | None = None, name: str = RANKS_FILE) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the lowest-ranked pair is merged until none is left, leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    rank_of = ranks.get
    after = list(range(1, n + 2))  # start of the next run; n ends the list
    before = list(range(-1, n))
    # The queue: positions by rank, a bitmap of the ranks in use in each block of 256, a bitmap of those blocks.
    buckets: dict[int, list[int]] = {}
    blocks: dict[int, int] = {}
    top = 0
    waiting = [rank_of(piece[at:at + 2]) for at in range(n - 1)]  # rank at which the pair starting here now waits
    waiting.append(None)
    queued = [(rank, at) for at, rank in enumerate(waiting) if rank is not None]
    while True:
        for rank, at in queued:
            if rank in buckets:
                heappush(buckets[rank], at)
            else:
                buckets[rank] = [at]
                block = rank >> 8
                blocks[block] = blocks.get(block, 0) | 1 << (rank & 255)
                top |= 1 << block
        if not top:
            break
        block = (top & -top).bit_length() - 1
        used = blocks[block]
        rank = block << 8 | (used & -used).bit_length() - 1
        bucket = buckets[rank]
        at = heappop(bucket)
        if not bucket:
            del buckets[rank]
            blocks[block] = used = used & (used - 1)
            if not used:
                top &= top - 1
        queued = []
        if waiting[at] != rank:
            continue
        gone = after[at]
        end = after[at] = after[gone]
        waiting[gone] = waiting[at] = None
        if end < n:
            before[end] = at
            rank = waiting[at] = rank_of(piece[at:after[end]])
            if rank is not None:
                queued.append((rank, at))
        left = before[at]
        if left >= 0:
            rank = waiting[left] = rank_of(piece[left:end])
            if rank is not None:
                queued.append((rank, left))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class MergeTable:
    """Ranks of all mergeable pairs of tokens, looked up for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = sorted((ranks[token[:cut]] << 32 | ranks[token[cut:]], rank) for token, rank in ranks.items()
                       for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks)
        self.keys = np.array([key for key, _ in pairs] + [np.iinfo(np.int64).max], np.int64)
        self.ranks = np.array([rank for _, rank in pairs] + [-1], np.int64)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it cannot be merged; an id of -1 stands for no token."""
        keys = left << 32 | right
        found = np.searchsorted(self.keys, keys)
        found[keys < 0] = -1
        return np.where(self.keys[found] == keys, self.ranks[found], -1)


def encode_pieces(pieces: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of many short pieces, end to end, and the number of tokens of each.

    All pieces share one queue. The lowest rank in use is taken from it for
    every piece that waits there; each of them merges its leftmost pair, and
    puts the rest back. So every piece goes through the merges that it would go
    through alone.
    """
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    n = int(lengths.sum())
    ids = np.append(table.of_byte[np.frombuffer(b"".join(pieces), np.uint8)], -1)  # slot n: no token
    piece_of = np.repeat(np.arange(len(pieces)), lengths)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    ends = np.cumsum(lengths)
    after[ends - 1], before[ends - lengths], after[n], before[n] = n, n, n, n
    waiting = np.full(n + 1, -1)
    alive = np.ones(n, bool)
    buckets: dict[int, list[np.ndarray]] = {}
    blocks: dict[int, int] = {}
    top = 0
    at = np.arange(n)
    while True:
        # Queue the pairs that start at these positions, bucket by bucket.
        rank = waiting[at] = table.rank(ids[at], ids[after[at]])
        at, rank = at[rank >= 0], rank[rank >= 0]
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        cuts = np.flatnonzero(np.diff(rank, prepend=-1)).tolist()
        for start, end, key in zip(cuts, [*cuts[1:], len(at)], rank[cuts].tolist()):
            if key in buckets:
                buckets[key].append(at[start:end])
            else:
                buckets[key] = [at[start:end]]
                blocks[key >> 8] = blocks.get(key >> 8, 0) | 1 << (key & 255)
                top |= 1 << (key >> 8)
        if not top:
            break
        block = (top & -top).bit_length() - 1
        lowest = block << 8 | (blocks[block] & -blocks[block]).bit_length() - 1
        bucket = buckets[lowest]
        found = bucket[0] if len(bucket) == 1 else np.unique(np.concatenate(bucket))
        found = found[waiting[found] == lowest]
        first = np.diff(piece_of[found], prepend=-1) != 0
        rest = found[~first]
        if len(rest):
            buckets[lowest] = [rest]
        else:
            del buckets[lowest]
            blocks[block] &= blocks[block] - 1
            if not blocks[block]:
                top &= top - 1
        at = found[first]
        gone = after[at]
        end = after[gone]
        ids[at], after[at], before[end] = lowest, end, at
        waiting[gone], alive[gone] = -1, False
        left = before[at]
        at = np.concatenate([at, left[left < n]])
    return ids[:n][alive], np.bincount(piece_of[alive], minlength=len(pieces))


class Encoder:
    """Encodes texts and decodes ids; remembers the ids of short pieces seen before."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.table = MergeTable(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers, which take far less room than lists

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, as 32-bit numbers."""
        cut = list(map(self.pieces, texts))
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        known = self.known
        new = list(set(chain.from_iterable(cut)).difference(known))
        short = [piece for piece in new if len(piece) <= SHORT_PIECE]
        if short:
            ids, counts = encode_pieces([piece.encode() for piece in short], self.table)
            ids = ids.astype(np.int32).tobytes()
            end = 0
            for piece, size in zip(short, (4 * counts).tolist()):
                known[piece] = ids[end:end + size]
                end += size
        long = [piece for piece in new if len(piece) > SHORT_PIECE]
        known.update((piece, np.array(encode_piece(piece.encode(), self.ranks), np.int32).tobytes()) for piece in long)
        for pieces in cut:
            yield np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32)
        for piece in long:
            del known[piece]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_encoders: dict[object, Encoder] = {}


def _encoder(shared) -> Encoder:
    # A Python worker serves many tasks: it keeps the encoder of the ranks last used.
    if shared.id not in _encoders:
        _encoders.clear()
        _encoders[shared.id] = Encoder(shared.ranks.value)
    return _encoders[shared.id]


class _SharedRanks:
    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]) -> None:
        self.ranks = spark.sparkContext.broadcast(ranks)  # as large as the vocabulary, whatever the corpus
        self.id = hash(frozenset(ranks.items()))


def _encoded(encoder: Encoder, texts: pd.Series) -> Iterator[np.ndarray]:
    part, held = [], 0
    for text in texts:
        part.append(text or "")
        held += len(part[-1])
        if held >= BATCH_CHARS:
            yield from encoder.encode_all(part)
            part, held = [], 0
    yield from encoder.encode_all(part)


def token_ids(spark: SparkSession, ranks: dict[bytes, int], text: Column) -> Column:
    """Token ids of a text as array<int>; null counts as empty."""
    shared = _SharedRanks(spark, ranks)

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(shared)
        for texts in batches:
            yield pd.Series(list(_encoded(encoder, texts)), dtype=object)

    return F.pandas_udf(encode, "array<int>")(text)


def round_trip_digests(spark: SparkSession, ranks: dict[bytes, int], text: Column) -> Column:
    """Struct of n_tokens, ids_sha256 (decimal ids joined by commas) and decoded_sha256 of every text.

    The ids are decoded again, so equal digests of text and decoded bytes show
    that nothing was lost. Null counts as empty.
    """
    shared = _SharedRanks(spark, ranks)

    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared)
        decimal = list(map(str, range(len(encoder.tokens))))
        for texts in batches:
            rows = [(len(ids), sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                     sha256(encoder.decode(ids)).hexdigest()) for ids in map(np.ndarray.tolist, _encoded(encoder, texts))]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.pandas_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def encode_documents(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, n_tokens and tokens (array<int>) of every document, repeated rows and null ids included."""
    ids = docs.select("doc_id", token_ids(spark, ranks, F.col("text")).alias("tokens"))
    return ids.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens")
