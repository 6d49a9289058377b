import os
import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from chequered.llm.bpe import Encoder, encode_documents, encode_piece, load_ranks, round_trip_digests
from chequered.llm.token_files import count_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return load_ranks()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_tiktoken(ranks, reference):
    draw = random.Random(5)
    signs = "aab bcdeinrst A1'\n\t\x1c\x85\xa0 é漢字😀ß.,;'t'lĺ"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 60))) for _ in range(1500)]
    texts += ["", "a" * 5000, "ab" * 3000 + "a", "<|endoftext|>", "thn" * 21 + "t", "thn" * 22]
    encoder = Encoder(ranks)
    found = [ids.tolist() for ids in encoder.encode_all(texts)]
    assert found == [reference.encode_ordinary(text) for text in texts]
    assert [encoder.decode(ids).decode() for ids in found] == texts


def test_long_piece_equals_short_pieces_queue(ranks, reference):
    for piece in ("xyzzyxyzzy", "aaaaaaa", "ingtionthere"):
        assert encode_piece(piece.encode(), ranks) == reference.encode_ordinary(piece)


def test_odd_documents_are_encoded(spark, documents, odd_rows, ranks, reference):
    docs = documents(odd_rows)
    rows = encode_documents(spark, docs, ranks).collect()
    assert sorted((r.doc_id or 0, r.tokens) for r in rows) == sorted(
        (i or 0, reference.encode_ordinary(t or "")) for i, t in odd_rows)
    assert all(r.n_tokens == len(r.tokens) for r in rows)
    digests = docs.select("text", round_trip_digests(spark, ranks, docs["text"]).alias("d")).collect()
    assert all(r.d.decoded_sha256 == sha256((r.text or "").encode()).hexdigest() for r in digests)
    assert encode_documents(spark, documents([]), ranks).count() == 0


def test_token_files_are_counted_across_blocks(spark, scratch_dir):
    end, files = 9, {"a": [1, 2, 9, 9, 3, 3, 3, 3, 3, 3, 3, 9, 4], "b": [9], "c": [], "d": [5] * 17, "e": [9, 1, 9]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(os.path.join(scratch_dir, name))
    want = []
    for name, ids in files.items():
        start = number = 0
        for at, token in enumerate([*ids, None]):
            if token == end or (token is None and at > start):
                want.append((name, number, start, at - start, token == end))
                start, number = at + 1, number + 1
    for block in (1, 2, 3, 5, 1000):
        rows = count_tokens(spark, scratch_dir, end, block_tokens=block).collect()
        assert sorted((r.path[-1], r.document, r.first_token, r.n_tokens, r.ended) for r in rows) == sorted(want)
