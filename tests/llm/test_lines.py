"""Line deduplication on small texts made up for the test."""

import random

import pytest

from belated.llm import lines
from belated.llm.lines import EDITS, drop_repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_exact_and_edited_lines(spark):
    r = random.Random(5)
    line = "".join(r.choice("abcdefgh ") for _ in range(61))
    edited = []
    for k in range(150):
        chars = list(line)
        for _ in range(r.randrange(0, 4)):
            at = r.randrange(len(chars))
            chars[at:at + 1] = r.choice([[], ["é"], [chars[at], "x"]])
        edited.append("".join(chars))
    docs = [(0, f"{line}\nshort\nshort"), *((k + 1, f"own {k}\n{e}") for k, e in enumerate(edited)),
            (900, None), (901, ""), (902, "\n\n"), (903, "a line of twenty chars\na line of twenty chars")]
    rows = {x.doc_id: x for x in drop_repeated_lines(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, line string")).collect()}
    assert len(rows) == len(docs)
    assert rows[0].text == docs[0][1]
    for k, e in enumerate(edited):
        near = distance(line, e) <= EDITS
        assert rows[k + 1].n_dropped == 1 if near else rows[k + 1].n_dropped <= 1
        assert rows[k + 1].text == (f"own {k}" if rows[k + 1].n_dropped else docs[k + 1][1])
    assert [(rows[k].text, rows[k].n_lines, rows[k].n_dropped) for k in range(900, 904)] == [
        (None, 0, 0), ("", 1, 0), ("\n\n", 3, 0), ("a line of twenty chars", 2, 1)]


@pytest.mark.parametrize("frequent", [lines.FREQUENT, 5])
def test_every_earlier_line_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(lines, "FREQUENT", frequent)
    r = random.Random(7)
    some = lambda n: "".join(r.choice("abcdefgh ") for _ in range(n))
    texts = []
    for size in (7, 8, 15, 16, 17, 25):  # lines of one template, with other words in the middle
        start, end = some(size), some(size)
        texts += [start + some(size) + end for _ in range(12)]
    for line in texts[:]:
        chars = list(line)
        for _ in range(r.randrange(1, 4)):
            at = r.randrange(len(chars))
            chars[at:at + 1] = r.choice([[], ["x"], [chars[at], "x"]])
        texts.append("".join(chars))
    near = {k for k, a in enumerate(texts) if len(a) >= lines.MIN_CHARS
            and any(len(b) >= lines.MIN_CHARS and distance(a, b) <= EDITS for b in texts[:k])}
    rows = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(near) > 40 and {x.doc_id for x in rows if x.n_dropped} == near


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
