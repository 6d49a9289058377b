"""Similar sets, infilling examples and whitened vectors against plain versions of each."""

import hashlib
import math
import random
import re
from itertools import combinations

import numpy as np
import pytest

from chequered.llm import infilling, minhash, whitening


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _component_ids(rows, width, percent):
    """Smallest id reachable over links of similar sets, by comparing all pairs."""
    sets = {i: _shingles(t, width) for i, t in rows}
    low = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return {i: (len(sets[i]), low[i]) for i in sets}


def test_similar_sets_equal_brute_force(spark, documents):
    """Made-up texts: one large group with few to many changes each, small groups, and texts with a common passage."""
    draw = random.Random(11)
    word = lambda: f"w{draw.randrange(3000)}"
    rows, passage = [], [word() for _ in range(40)]
    for copies, changes in ((120, 7), (3, 3), (2, 1), (5, 8)):
        base = [word() for _ in range(90)]
        for _ in range(copies):
            words = list(base)
            for at in draw.sample(range(90), draw.randint(0, changes)):
                words[at] = word()
            rows.append((len(rows), "  ".join(words)))
    rows += [(len(rows) + i, " ".join(passage + [word() for _ in range(draw.randint(5, 60))])) for i in range(60)]
    rows += [(1000, "One word"), (1001, "one  WORD\n"), (1002, "É"), (1003, "é"), (1004, "a b c"), (1005, "A b c")]
    found = minhash.near_duplicate_sets(documents(rows), 3, 85).collect()
    want = _component_ids(rows, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert len({low for _, low in want.values()}) < len(rows) - 40


def test_similar_sets_of_odd_documents(documents, odd_rows):
    found = minhash.near_duplicate_sets(documents(odd_rows + [(8, "Some text WITHOUT an id.")])).collect()
    assert len(found) == len(odd_rows) + 1
    assert {(r.doc_id, r.component_id) for r in found if r.n_shingles == 0} == {(None, None), (1, 1), (2, 2), (4, 4)}
    assert sorted((r.component_id, r.kept) for r in found if r.doc_id in (3, None) and r.n_shingles) == [
        (3, True), (3, True), (8, False)]
    assert minhash.near_duplicate_sets(documents([])).count() == 0


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.mark.parametrize("block_bytes", [1, 3, 64, 4096])
def test_unit_index_finds_every_cut(block_bytes):
    draw = random.Random(5)
    for size in (0, 1, 2, 7, 40, 300):
        text = "".join(draw.choice("ab é漢😀 \n\t ") for _ in range(size))
        units = UNIT.findall(text)
        index = infilling.UnitIndex(text.encode(), block_bytes)
        assert index.n_units == len(units)
        assert [index.chars_before(k) for k in range(len(units) + 1)] == [len("".join(units[:k])) for k in range(len(units) + 1)]


def test_infilling_examples_follow_the_draws_and_restore(documents, odd_rows):
    rows = odd_rows + [(i, f" text {i} with a few words \n" * (i % 5 + 1)) for i in range(100, 300)]
    rows += [(300 + i, f"holds a {m} marker") for i, m in enumerate(("<P>", "<S>", "<M>") * 4)]
    rows += [(400 + i, "<S < P> <P <M <S") for i in range(20)]
    cut = infilling.fill_in_middle(documents(rows))
    out = cut.select("*", infilling.restored(cut.output, cut.form).alias("restored")).collect()
    texts = {i: t or "" for i, t in rows if i is not None}
    assert len(out) == len(rows) and {r.form for r in out} == {"plain", "psm", "spm"}
    for r in out:
        if r.doc_id is None:
            continue
        text, digest = texts[r.doc_id], hashlib.sha256(f"42:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        units = UNIT.findall(text)
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50
        want = ("plain", text, None, None) if plain else ("spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)) if h[3] % 100 < 80 \
            else ("psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m))
        assert (r.form, r.output, r.prefix_chars, r.middle_chars) == want
        assert r.n == len(units) and r.restored == text
    assert infilling.fill_in_middle(documents([])).count() == 0


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, weight string, copies string")


def test_whitened_vectors_equal_numpy(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 6)).astype("f4") * [1, 2, .5, 1, 1, 3]
    base[:, 5] = base[:, 0] * 2  # one dimension tells nothing new
    rows = [(i, base[i % 40 if i < 80 else 7].tolist(), "own", "own", "own") for i in range(140)]
    odd = [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (502, [math.nan] * 6), (503, [math.inf] * 6), (504, []), (505, [1.0])]
    frame = _vectors(spark, [*rows, rows[0], (None, *rows[1][1:]), *((i, v, None, None, None) for i, v in odd)])
    for weighted in (True, False):
        got = whitening.whiten(frame, components=5, weighted=weighted)
        x = np.floor(64 * np.array([r[1] for r in [*rows, rows[0], rows[1]]], "f4").astype(float)).astype(int) + 1_000_000
        fit = x if weighted else np.unique(x, axis=0)
        n, v = len(fit), np.cov(fit.T, bias=True)
        values, directions = np.linalg.eigh(v)
        want = (x - fit.mean(0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
        found = got.rows.collect()
        assert got.n == n and len(found) == len(x) and got.identity_error < 1e-9
        assert np.allclose(got.explained, values[::-1][:5] / np.trace(v))
        by_id = {r.vec_id: r for r in found}
        for i in range(140):
            assert by_id[i].deviation == sum(int(d) ** 2 for d in n * x[i] - fit.sum(0))
            assert np.allclose(np.abs(by_id[i].whitened), np.abs(want[i]), atol=1e-6)


def test_whitening_without_variance_or_rows(spark):
    same = whitening.whiten(_vectors(spark, [(i, [1.0, 2.0], None, None, None) for i in range(5)]))
    assert [(r.deviation, r.whitened) for r in same.rows.collect()] == [(0, [])] * 5 and same.identity_error is None
    none = whitening.whiten(_vectors(spark, [(1, None, None, None, None)]))
    assert none.rows.count() == 0 and none.n == 0
    huge = whitening.whiten(_vectors(spark, [(1, [3e38, 0.0], None, None, None), (2, [0.0, 1.0], None, None, None)]))
    assert [r.deviation for r in huge.rows.collect()] == [None, None]
