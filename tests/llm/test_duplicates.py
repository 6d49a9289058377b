import random
from itertools import combinations

from chequered.llm.components import connected_components
from chequered.llm.decontamination import MASKS, OVERLAP_WORDS, find_overlaps
from chequered.llm.simhash import fingerprint_of, link_fingerprints, near_duplicate_groups, one_of_each_group


def _groups(nodes, linked):
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(lowest[a], lowest[b])
            if lowest[a] != low or lowest[b] != low:
                lowest[a] = lowest[b] = low
                changed = True
    return lowest


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (5, 3), (3, 5)]
    frame = spark.createDataFrame([*links, (None, 1)], "a long, b long")
    found = {r.node: r.component for r in connected_components(frame).collect()}
    assert found == _groups({n for link in links for n in link}, links)
    assert connected_components(frame.where("false")).count() == 0


def test_fingerprint_links_equal_brute_force(spark):
    draw = random.Random(3)
    prints = {0, -1}
    for _ in range(40):
        centre = draw.getrandbits(64)
        for _ in range(draw.choice((1, 2, 12))):
            for bit in draw.sample(range(64), draw.randint(0, 5)):
                centre ^= 1 << bit
            prints.add(centre - (1 << 64) if centre >> 63 else centre)
    close = [(a, b) for a, b in combinations(prints, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [(r.a, r.b) for r in link_fingerprints(frame).collect()]
    assert close and _groups(prints, links) == _groups(prints, close)


def test_groups_of_odd_documents(documents, odd_rows):
    text = " ".join(f"word{i}" for i in range(400))
    docs = documents([*odd_rows, (20, text), (21, text.upper()), (22, text + " more"), (23, "one WORD")])
    found = {r.doc_id: r for r in near_duplicate_groups(docs).collect() if r.doc_id is not None}
    assert {i: r.component_id for i, r in found.items()} == {
        1: 1, 2: 1, 4: 1, 3: 3, 23: 3, 5: 5, 6: 6, 7: 7, 20: 20, 21: 20, 22: 20}
    assert found[1].fingerprint == 0 == fingerprint_of(b"")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [1, 3, 5, 6, 7, 20] and ids.count(None) == 2
    assert near_duplicate_groups(docs.where("false")).count() == 0


def test_masks_find_every_window_with_two_changed_words():
    for changed in combinations(range(OVERLAP_WORDS), 2):
        assert any(not {start + place for place in mask} & {*changed}
                   for mask in MASKS for start in range(OVERLAP_WORDS - mask[-1]))


def test_benchmark_passages(spark, documents, odd_rows):
    words = [f"item{i}" for i in range(30)]
    changed = [w if i % 6 else "other" for i, w in enumerate(words)]
    half = [w if i % 2 else "other" for i, w in enumerate(words)]
    docs = documents([*odd_rows, (10, "Before it. " + " ".join(words).upper()), (11, "\n".join(changed) + "!"),
                      (12, " ".join(half)), (13, " ".join(words[:10])), (14, " ".join(words[4:17])),
                      (15, "seven words stand here as they are"), (16, "seven words stand here as they were")])
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "too short"), (4, ""),
                                       (5, "Seven words stand here as they are.")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_overlaps(docs, benchmark).collect()}
    assert set(found) == {(10, 1), (11, 1), (14, 1), (15, 5)}
    assert found[10, 1].first_word == 2 and found[10, 1].similarity == 1.0 > found[11, 1].similarity >= 0.8
    assert find_overlaps(docs, benchmark.where("false")).count() == 0


def test_short_items_and_scripts_without_spaces(spark, documents):
    chinese, thai = "水在标准大气压下的沸点是一百摄氏度,这是常识。", "น้ำเดือดที่อุณหภูมิหนึ่งร้อยองศา"
    benchmark = spark.createDataFrame([(1, chinese), (2, thai), (3, "Name the largest planet."), (4, "東京"),
                                       (5, "“Quoted” words—joined by dashes…and more of the same kind")],
                                      "item_id long, text string")
    docs = documents([(1, f"我们知道{chinese}对吗"), (2, f"ก่อน{thai}หลัง"), (3, "Now name the largest planet, twice: name the "
                      "largest planet"), (4, "昔の東京では"), (5, "京東"), (6, "Name the largest of planets"),
                      (7, 'So "quoted" words - joined by dashes... and more of the same kind')])
    found = {(r.doc_id, r.item_id): (r.first_word, r.similarity) for r in find_overlaps(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 2), (3, 3), (4, 4), (7, 5)}
    assert found[3, 3] == (1, 1.0) and found[1, 1] == (4, 1.0)
