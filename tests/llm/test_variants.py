"""Spelling variants against comparing all pairs of words, on texts made up for the test."""

import random
import re
import zlib
from collections import Counter

from belated.llm.variants import count_words, group_variants


def words_by_hand(docs):
    counts = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if i is not None and h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted([a, b], key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def variants_by_hand(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in form.items()}
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def made_up(seed, n):
    r = random.Random(seed)
    base = ["".join(r.choice("abÀé") for _ in range(r.randint(5, 6))) for _ in range(60)] + ["aaaaaa", "aaaaa", "aaaaaaa"]
    for i in range(n):
        words = [w.upper() if r.random() < 0.1 else w for w in r.choices(base, [1 / (k + 1) for k in range(63)], k=80)]
        yield i, r.choice([" ", ", ", "7", "Ā"]).join(words)


def test_all_pairs(spark):
    long = "abcde" * 5000
    docs = [*made_up(4, 120), (5, "repeated id repeated repeated"), (None, "without identity " * 3), (900, None), (901, ""),
            (902, f"{long} {long} {long}x {long}x {long}x {long} {long} {long}")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, word string")
    counts = words_by_hand(docs)
    words = count_words(frame)
    assert {r.word: r.n for r in words.collect()} == counts
    want = variants_by_hand(counts)
    assert sum(v[0] is not None for v in want.values()) > 20 and any(v[0] != v[1] and v[0] for v in want.values())
    for symbols in (2, 6):
        rows = group_variants(words, symbols).collect()
        assert len(rows) == len(want) and {r.word: tuple(r)[1:] for r in rows} == want
    assert group_variants(count_words(frame.limit(0))).count() == 0
