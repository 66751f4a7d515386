"""Similarity groups against all pairs of small random texts."""

import random

import numpy as np

from belated.llm.graph import components
from belated.llm.signature_tree import bitmap, build, candidate_pairs
from belated.llm.similar import similar_documents


def shingle_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_matches_all_pairs(spark):
    r = random.Random(4)
    docs = {}
    for family in range(8):
        base = [r.choice("abcdefghijklmnop") * r.randrange(1, 4) for _ in range(r.randrange(20, 120))]
        for _ in range(12):
            words = list(base)
            for _ in range(r.randrange(0, 6)):
                words[r.randrange(len(words))] = r.choice("xyz")
            docs[len(docs)] = " ".join(words)
    docs.update({500: None, 501: "", 502: " \n", 503: "One two", 504: "one TWO", 505: "one", 506: "w " * 9000, 507: "w w w w"})
    sets = {i: shingle_set(t) for i, t in docs.items()}
    links = [(a, b) for a in docs for b in docs if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(docs, links)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, bands string")
    rows = similar_documents(frame).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in rows} == {i: (len(sets[i]), want[i]) for i in docs}
    assert len(rows) == len(docs)
    assert similar_documents(frame.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    rows = components(chain).collect()
    assert {r.node: r.component for r in rows} == {**{i: 0 for i in range(1, 41)}, 101: 100} and len(rows) == 41


def test_tree_misses_no_pair():
    r = np.random.default_rng(2)
    sets = [np.unique(r.integers(0, 2**60, n, dtype=np.uint64)) for n in (40, 41, 300, 3000)]
    sets = [np.delete(s, r.integers(0, len(s), r.integers(0, len(s) // 8))) for s in sets for _ in range(9)]
    bits = np.frombuffer(b"".join(map(bitmap, sets)), np.uint64).reshape(len(sets), -1)
    groups = r.integers(0, 5, len(sets))
    found = {(int(a), int(b)) for x, y in candidate_pairs(build(bits, np.array([len(s) for s in sets]), groups), 0.85)
             for a, b in zip(x, y)}
    for a in range(len(sets)):
        for b in range(a + 1, len(sets)):
            both = len(np.intersect1d(sets[a], sets[b]))
            if groups[a] != groups[b] and both >= 0.85 * (len(sets[a]) + len(sets[b]) - both):
                assert (a, b) in found
            assert groups[a] != groups[b] or (a, b) not in found
