"""The filter audit against walking every order over small documents made up for the test."""

import re
from itertools import permutations

from belated.llm.filter_audit import FILTERS, audit_filters, failed_filters, orders_through


def by_hand(docs, labels):
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))

    def fails(i, text):
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        return {f for f, bad in zip(FILTERS, [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)),
            i is not None and first[text] < i]) if bad}

    rows = [(part or "", i, fails(i, text)) for i, text, part in docs]
    out, total = {}, {}
    for part in {p for p, *_ in rows}:
        for order in permutations(FILTERS):
            left = [(i, f) for p, i, f in rows if p == part]
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                failing = [f for p, _, f in rows if p == part and letter in f]
                total[part, letter] = total.get((part, letter), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(i in good for i in gone), sum(i in toxic for i in gone),
                    len(failing) - len(gone), sum(f == {letter} for f in failing)]
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_and_step(spark):
    long = " ".join(f"w{k}" for k in range(120))
    texts = [long, long.upper(), long + " # x", "w " * 150, "short", None, "", "A b c\x0bd e", "a" * 100_000, long + "\r\nx y",
             " ".join(["Ab"] * 20 + [f"c{k}" for k in range(80)])]
    docs = [(k, texts[(k * 7) % len(texts)], ["en", "de", None, ""][k % 4]) for k in range(60)]
    docs += [(3, docs[3][1], "en"), (3, docs[3][1], "de"), (None, long, "en"), (None, None, None), (None, "rare", "fr")]
    labels = [(k, k % 2, k % 3 // 2) for k in range(0, 50, 3)] + [(3, 1, 1), (None, 1, 1), (4, None, None)]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lang string, part string, failed int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    groups = failed_filters(frame, marks)
    rows = audit_filters(groups, FILTERS, counts=["documents", "good", "toxic"]).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    want = by_hand(docs, [x for x in labels if x[0] is not None])
    assert len(rows) == len(got) == 4 * 120 * 5 and got == want
    assert audit_filters(failed_filters(frame.limit(0), marks), FILTERS).count() == 0


def test_orders_through_edges():
    ways = orders_through(3)
    assert ways[0] == [2, 2, 2] and ways[0b001] == [0, 1, 1] and ways[0b011] == [0, 0, 2]
    assert all(sum(ways[s][f] for s in range(32)) == 120 for ways in [orders_through(5)] for f in range(5))
