"""Personal data in texts; all names and numbers are made up for the test."""

import hashlib
import random
import re

import numpy as np

from belated.llm.jobs import personal_data_job, read_table
from belated.llm.personal import KINDS, SpanModel, examples_in, find_personal_data, fit_span_model, fit_spans, plain_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn_by_hand(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        total += int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d))))
    return total % 10 == 0


def by_pattern(text):
    out = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn_by_hand(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), m.end(), k))
    return sorted(out, key=lambda s: (s[0], s[2]))


def card(r):
    start = "4" + "".join(r.choice("0123456789") for _ in range(14))
    return next(start + d for d in "0123456789" if luhn_by_hand(start + d))


def made_up(seed, n):
    r = random.Random(seed)
    number = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    for i in range(n):
        what = [f"{r.choice(['ann', 'bo.b', 'c-d'])}@mail{i % 7}.example.com", ".".join(str(r.randint(1, 255)) for _ in range(4)),
                card(r), f"+1 ({number(3)}) 555-{number(4)}", number(16), f"{r.randint(1900, 2030)}"]
        yield i, " ".join(w if r.random() < 0.8 else f"{w} {r.choice(what)}" for w in ["some", "words", "say", "that"] * 6)


def test_patterns():
    odd = ["", "@", "a@b", "a@b.c@d.e", "x@@y.z", "a@b..c", "a@b.c.", "é@b.c xé.y@b-.c", "1.2.3.4.5.6.7.8", "256.1.1.1 0255.0.0.01", "1.2.3",
           "4111 1111 1111 1111", "4111-1111-1111-1111 4111  1111", "+1 (425) 555-9684)", "++49 30 123 45678--", "+1 2", "a" * 50_000,
           "1" * 50_000, "@" * 20_000, "a@" * 20_000, "1." * 20_000, "+1" * 20_000, "a@b-c.d%e@f.g"]
    for text in odd:
        if len(text) < 1000:
            assert plain_spans(text) == by_pattern(text), text
        else:
            plain_spans(text)
            list(SpanModel({"mail": np.ones(4), "groups 3,3,4": np.ones(4)}).spans(text))
    r = random.Random(2)
    for _ in range(4000):
        text = "".join(r.choice("aé1234567890.. @@+-()") for _ in range(r.randint(1, 40)))
        assert plain_spans(text) == by_pattern(text), text


def test_forms_that_patterns_miss():
    model = fit_spans([e for _, text in made_up(1, 300) for e in examples_in(text)])
    for text, want in [("call 425-555-9684 now", "phone"), ("or (425) 555-9684.", "phone"), ("jörg@web.example.org", "email"),
                       ("4111111111111111 484516811", "card")]:
        spans = list(model.spans(text))
        assert [KINDS[k] for _, _, k in spans] == [want], text
    for clean in ["on 2024-01-15 12:30:45", "from 1999 to 2005, 17 times", "1,234,567,890 people", "isbn 978-3-16-148410-0", "7.5 % of 12",
                  "id 4111111111111112", "3.14159265358979", "deadbeef12345678901234567890", "no numbers"]:
        assert not list(model.spans(clean)), clean
    assert not list(fit_spans([]).spans("a@b.example.com"))


def test_held_out_spans_and_odd_rows(spark):
    names = "doc_id long, text string, spans int"
    train = spark.createDataFrame([(i, t, 0) for i, t in [*made_up(5, 300), (999, f"only {'12' * 30}")]], names)
    model = fit_span_model(train)
    odd = [(900, None, 0), (None, "mail a@b.example.com", 0), (901, "", 0), (901, "call 425-555-9684", 0)]
    docs = [(i, t, 0) for i, t in made_up(6, 200)] + odd
    rows = find_personal_data(spark.createDataFrame(docs, names), model).collect()
    assert len(rows) == len(docs)
    caught = total = 0
    for r in rows:
        text = r.text or ""
        assert [(s.start, s.end, KINDS.index(s.kind)) for s in r.spans if s.plain] == by_pattern(text)
        alone = set(model.spans(text))
        caught += sum(s in alone for s in by_pattern(text))
        total += len(by_pattern(text))
    assert total > 300 and caught > 0.95 * total
    assert [s.kind for r in rows if r.text == odd[3][1] for s in r.spans] == ["phone"]
    assert find_personal_data(train.limit(0), fit_span_model(train.limit(0))).count() == 0


def test_counts_and_digests(spark, data):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, data, "documents").collect()}
    rows = personal_data_job(spark, data).collect()
    assert len(rows) == len(texts) and any(r.spans for r in rows)
    for r in rows:
        found = by_pattern(texts[r.doc_id])
        told = [f"{KINDS[k]}:{s}:{e}" for s, e, k in found]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for *_, k in found) for n in range(4)]
        assert r.base_sha256 == hashlib.sha256(",".join(told).encode()).hexdigest() and set(told) <= set(r.spans.split(",")) | {""}
