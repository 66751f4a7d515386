"""Benchmark search against a plain search over lists of words."""

import random
import re

import pytest

from belated.llm.contamination import find_contamination, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        size = min(window, len(theirs))
        for k in range(len(theirs) - size + 1 if size else 0):
            for i in range(len(own) - size + 1):
                if own[i:i + size] == theirs[k:k + size]:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [16 << 20, 150])
def test_matches_brute_force(spark, block_bytes):
    r = random.Random(3)
    some = lambda n: " ".join(r.choice(["a", "B", "b", "c", "é", "7"]) for _ in range(n))
    items = [(i, some(r.randrange(0, 9))) for i in range(25)] + [(25, None), (26, "..."), (3, "a")]
    docs = [(i, some(r.randrange(0, 40)), "x") for i in range(60)]
    docs += [(60, None, None), (61, "", ""), (5, docs[5][1], "x"), (None, items[4][1], "y"), (62, some(3000), "long")]
    rows = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string, N_Hit string"),
        spark.createDataFrame(items, "item_id long, text string"), window=4, block_bytes=block_bytes).collect()
    assert len(rows) == len(docs)
    for row in rows:
        n, hit, found = expected(row.text, items, 4)
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (n, hit, found, hit > 0)
        assert sum(s.words for s in row.hit_spans) == hit and row.longest_match <= hit


def test_longest_match_stays_within_one_item(spark):
    text = [f"w{k}" for k in range(30)]
    items = spark.createDataFrame([(1, " ".join(text[5:16])), (2, " ".join(text[6:17])), (3, "w29"), (4, "w28")],
                                  "item_id int, text string")
    row = find_contamination(spark.createDataFrame([(1, " ".join(text))], "doc_id int, text string"), items).first()
    assert (row.longest_match, row.n_hit, row.item_ids) == (11, 14, ["1", "2", "3", "4"])


def test_longest_match_and_removal(spark):
    items = spark.createDataFrame([(1, "one two three four five six seven")], "item_id int, text string")
    docs = spark.createDataFrame(
        [(1, "So: ONE two, three four five! End one two three"), (2, "one two x three")], "doc_id int, text string")
    row = find_contamination(docs, items, window=3).where("doc_id = 1").first()
    assert (row.longest_match, row.n_hit, [tuple(s) for s in row.hit_spans]) == (5, 8, [(1, 5), (7, 3)])
    assert [r.doc_id for r in remove_contaminated(docs, items, window=3).collect()] == [2]
    assert remove_contaminated(docs.limit(0), items).count() == 0
    assert remove_contaminated(docs, items.limit(0)).count() == 2
