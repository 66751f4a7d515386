"""Personal data in texts: addresses of mail and machines, card and phone numbers.

Patterns find the plain forms.  A semi-Markov conditional random field adds
forms that the patterns do not cover, such as phone numbers without a country
code: it gives every candidate span a score for each kind from features of
the whole span, and chooses spans and kinds together so that the sum of a
stretch of text is highest.  It learns from what the patterns find.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice
from math import exp, inf, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from belated.llm.columns import add_columns

KINDS = ["email", "ip", "card", "phone"]
MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A field is a stretch of neighbouring chunks of text that each hold a digit or an at sign.
MARK = re.compile("[0-9@]")
CHUNK = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
TOKEN = re.compile(r"\w+|[^\w\s]")
# The longest span that the random field considers, in tokens and characters.
SPAN_TOKENS, SPAN_CHARS = 16, 320

# Bounds of what the random field is fitted to: documents, fields of a document, and characters of a field.
TRAINING_DOCS, TRAINING_FIELDS, FIELD_CHARS = 2048, 8, 400
ROUNDS, STEP, PENALTY = 60, 0.3, 0.02
# What every span starts from, so that one of which nothing is known is not taken for personal data.
PRIOR = -2.0

Span = tuple[int, int, int]  # start, end, number of the kind


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def octets(address: str) -> bool:
    return all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in address.split("."))


def plain_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind.

    Each kind is searched from left to right without overlaps.  Addresses with
    a part over 255, cards that do not have 14 to 19 digits with a right check
    digit and phone numbers that do not have 10 to 15 digits are dropped, and
    the search goes on behind them.
    """
    out, done = [], 0
    at = text.find("@")
    while at >= 0:
        # A name reaches back to the last address at most, so looking for its start takes linear time.
        start = at
        while start > done and MAIL_NAME.match(text, start - 1):
            start -= 1
        if start < at and (host := MAIL_HOST.match(text, at)):
            out.append((start, host.end(), 0))
            done = host.end()
        else:
            done = max(done, at + 1) if start == at else done
        at = text.find("@", max(at + 1, done))
    out += [(m.start(), m.end(), 1) for m in ADDRESS.finditer(text) if octets(m[0])]
    for kind, pattern, least, most in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                out.append((m.start(), m.end(), kind))
    return sorted(out, key=lambda s: (s[0], s[2]))


def fields(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of chunks with a digit or an at sign, with one or two blanks between them."""
    start = end = None
    for m in CHUNK.finditer(text) if MARK.search(text) else ():
        if end is None or m.start() - end > 2:
            if end is not None:
                yield start, end
            start = m.start()
        end = m.end()
    if end is not None:
        yield start, end


def features(span: str, left: str, right: str) -> list[str]:
    """What describes a span as a whole, and the characters beside it."""
    out = []
    if "@" in span:
        name, _, host = span.partition("@")
        out.append("mail" if name and "@" not in host and "." in host.strip(".") else "odd mail")
    elif re.fullmatch(r"[0-9]+(\.[0-9]+){3}", span):
        out.append("address" if octets(span) else "no address")
    else:
        digits = re.sub("[^0-9]", "", span)
        out.append("groups " + ",".join(str(len(g)) for g in re.findall("[0-9]+", span)))
        out += ["plus"] * (span[0] == "+")
        if 14 <= len(digits) <= 19:
            out.append("check digit" if luhn(digits) else "no check digit")
    for side, near in (("left", left[::-1]), ("right", right)):
        if re.match(r"[+@(-]|\.\w", near):
            out.append(f"goes on {side}")
        elif re.match(r" [\d+()]", near):
            out.append(f"number {side}")
    return out


def candidates(text: str) -> tuple[int, list[tuple[int, int, int, int]]]:
    """The number of tokens of a field, and its candidate spans: first and end token, start and end.

    A candidate holds an at sign and no blank, or nothing but digits, blanks and ().+- between them.
    """
    tokens = [(m.start(), m.end()) for m in TOKEN.finditer(text)]
    found = []
    for a, (start, _) in enumerate(tokens):
        if not (text[start].isalnum() or text[start] in "+("):
            continue
        digits, dots, mail, other, blank = 0, 0, False, False, False
        for b in range(a, min(a + SPAN_TOKENS, len(tokens))):
            lo, end = tokens[b]
            token, blank = text[lo:end], blank or b > a and text[lo - 1].isspace()
            number = token.isascii() and token.isdigit()
            digits, dots = digits + number * len(token), dots + (token == ".")
            mail, other = mail or token == "@", other or not (number or token in "().+-")
            if end - start > SPAN_CHARS or blank and (mail or other) or digits > 19 and not mail:
                break
            if text[end - 1].isalnum() and (mail or not other and (digits >= 7 or dots == 3 and digits >= 4)):
                found.append((a, b + 1, start, end))
    return len(tokens), found


def log_add(a: float, b: float) -> float:
    low, high = (a, b) if a < b else (b, a)
    return high if low == -inf else high + log1p(exp(low - high))


@dataclass
class SpanModel:
    """Weights of features for each kind, and of two spans that touch."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    touch: float = 0.0

    def spans(self, text: str) -> Iterator[Span]:
        """The spans and kinds whose scores have the highest sum in the text's fields; without weights none."""
        for begin, stop in fields(text) if self.weights else ():
            part = text[begin:stop]
            n, found = candidates(part)
            ending: dict[int, list] = {}
            for a, b, start, end in found:
                known = [self.weights[f] for f in features(part[start:end], part[max(0, start - 2):start], part[end:end + 2])
                         if f in self.weights]
                scores = sum(known, np.full(len(KINDS), PRIOR))
                kind = int(np.argmax(scores))
                if scores[kind] > 0:
                    ending.setdefault(b, []).append((a, float(scores[kind]), (begin + start, begin + end, kind)))
            # Best sums up to each token, after a token outside of spans and after a span, with the way there.
            outside, inside = [(0.0, None)], [(-inf, None)]
            for b in range(1, n + 1):
                outside.append(max(outside[-1], inside[-1], key=lambda x: x[0]))
                best = (-inf, None)
                for a, score, span in ending.get(b, ()):
                    free, touching = outside[a], inside[a]
                    before = free if free[0] >= touching[0] + self.touch else (touching[0] + self.touch, touching[1])
                    if before[0] + score > best[0]:
                        best = (before[0] + score, (span, before[1]))
                inside.append(best)
            way = max(outside[-1], inside[-1], key=lambda x: x[0])[1]
            chosen = []
            while way:
                chosen.append(way[0])
                way = way[1]
            yield from reversed(chosen)


def fit_spans(examples: list[tuple[str, list[Span]]]) -> SpanModel:
    """The weights under which the spans of the examples are likeliest, less a penalty on large weights.

    An example is the text of a field with its spans; those that are no
    candidates are left out.
    """
    names: dict[str, int] = {}
    rows, owner, gold, plans = [], [], [], []
    for text, spans in examples:
        n, found = candidates(text)
        kinds = {(s, e): k for s, e, k in spans}
        first = len(rows)
        for _, _, start, end in found:
            rows.append([names.setdefault(f, len(names)) for f in
                         features(text[start:end], text[max(0, start - 2):start], text[end:end + 2])])
            gold.append(kinds.get((start, end), -1))
        chosen = {found[k - first][:2] for k in range(first, len(rows)) if gold[k] >= 0}
        touching = sum(a == d for a, _ in chosen for _, d in chosen)
        plans.append((n, [(a, b) for a, b, *_ in found], first, touching))
    if not any(g >= 0 for g in gold):
        return SpanModel()
    row_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    name_of = np.array([f for r in rows for f in r])
    gold = np.array(gold)
    right = np.zeros((len(rows), len(KINDS)))
    right[np.flatnonzero(gold >= 0), gold[gold >= 0]] = 1
    weights, touch = np.zeros((len(names), len(KINDS))), 0.0
    size, touch_size = np.full_like(weights, 1e-8), 1e-8
    for _ in range(ROUNDS):
        scores = np.full((len(rows), len(KINDS)), PRIOR)
        np.add.at(scores, row_of, weights[name_of])
        top = scores.max(1, keepdims=True)
        total = top[:, 0] + np.log(np.exp(scores - top).sum(1))
        likely, touches = np.zeros(len(rows)), 0.0
        for n, found, first, touching in plans:
            chances, met = _chances(n, found, total[first:first + len(found)], touch)
            likely[first:first + len(found)] = chances
            touches += touching - met
        ahead = right - likely[:, None] * np.exp(scores - total[:, None])
        slope = np.zeros_like(weights)
        np.add.at(slope, name_of, ahead[row_of])
        slope -= PENALTY * weights
        size += slope**2
        weights += STEP * slope / np.sqrt(size)
        touches -= PENALTY * touch
        touch_size += touches**2
        touch += STEP * touches / touch_size**0.5
    return SpanModel({f: weights[k] for f, k in names.items()}, touch)


def _chances(n: int, found: list[tuple[int, int]], scores: np.ndarray, touch: float) -> tuple[list[float], float]:
    """The probability of each candidate span under the model, and the expected number of spans that touch."""
    by_end: dict[int, list[int]] = {}
    by_start: dict[int, list[int]] = {}
    for k, (a, b) in enumerate(found):
        by_end.setdefault(b, []).append(k)
        by_start.setdefault(a, []).append(k)
    out, into = [0.0], [-inf]  # sums over all ways to a token, after a token outside of spans or after a span
    for b in range(1, n + 1):
        out.append(log_add(out[-1], into[-1]))
        ways = -inf
        for k in by_end.get(b, ()):
            a = found[k][0]
            ways = log_add(ways, scores[k] + log_add(out[a], into[a] + touch))
        into.append(ways)
    free, after = [0.0] * (n + 1), [0.0] * (n + 1)  # sums over all ways on from a token, by what stands before it
    for a in range(n - 1, -1, -1):
        spans = -inf
        for k in by_start.get(a, ()):
            spans = log_add(spans, scores[k] + after[found[k][1]])
        free[a], after[a] = log_add(free[a + 1], spans), log_add(free[a + 1], spans + touch)
    whole = free[0]
    chances, met = [], 0.0
    for k, (a, b) in enumerate(found):
        on = scores[k] + after[b] - whole
        chances.append(exp(min(0.0, log_add(out[a], into[a] + touch) + on)))
        met += exp(min(0.0, into[a] + touch + on)) if into[a] > -inf else 0.0
    return chances, met


def examples_in(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Fields of a text with their plain spans; a phone number also comes without its plus and its first group.

    Fields where a pattern takes in more digits than a number has are left
    out, as neighbouring numbers may hide one there.
    """
    plain = plain_spans(text) if MARK.search(text) else []
    at = 0
    for begin, stop in fields(text):
        while at < len(plain) and plain[at][0] < begin:
            at += 1
        own = [(s - begin, e - begin, k) for s, e, k in plain[at:at + FIELD_CHARS] if e <= stop]
        if stop - begin > FIELD_CHARS:
            continue
        part = text[begin:stop]
        if any(sum(map(str.isdigit, m[0])) > most for p, most in ((CARD, 19), (PHONE, 15)) for m in p.finditer(part)):
            continue
        yield part, own
        for start, end, kind in own:
            if kind == KINDS.index("phone"):
                cuts = [1] + ([1 + part[start:end].index(" ")] if " " in part[start:end] else [])
                for cut in cuts:
                    if sum(map(str.isdigit, part[start + cut:end])) >= 7:
                        yield part[:start] + part[start + cut:], [
                            (s - cut * (s > start), e - cut * (e > start), k) for s, e, k in own if k == kind or e <= start or s >= end]


def fit_span_model(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", training_docs: int = TRAINING_DOCS) -> SpanModel:
    """A model fitted to at most training_docs documents with a digit or an at sign, chosen by a hash of their id.

    Without any personal data among them, the model finds nothing.
    """
    value = F.col(f"`{text}`")
    ids = docs.where(value.rlike("[0-9@]")).select(F.col(f"`{doc_id}`").alias("_id")).where("_id IS NOT NULL").distinct() \
        .orderBy(F.xxhash64("_id"), "_id").limit(training_docs)
    chosen = docs.select(F.col(f"`{doc_id}`").alias("_id"), value.alias("_text")).join(F.broadcast(ids), "_id")
    example = StructType([StructField("field", StringType()), StructField("spans", ArrayType(ArrayType(LongType())))])

    def compute(column: pa.Array) -> list[pa.Array]:
        found = [[{"field": part, "spans": spans} for part, spans in islice(examples_in(page.as_py() or ""), TRAINING_FIELDS)]
                 for page in column]
        return [pa.array(found, pa.list_(pa.struct([("field", pa.string()), ("spans", pa.list_(pa.list_(pa.int64())))])))]

    rows = add_columns(chosen, "_text", StructType([StructField("_found", ArrayType(example))]), compute, ["_id"]) \
        .select(F.explode("_found").alias("e")).select("e.*").distinct().collect()
    return fit_spans(sorted((r.field, [tuple(s) for s in r.spans]) for r in rows))


SPANS = StructType([StructField("spans", ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()),
    StructField("plain", BooleanType())])))])


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns of docs (keep: only these) and spans, by start and kind.

    A span has its kind, start and end in code points, and whether the
    patterns found it (plain).  Spans of the model that overlap a plain one
    are left out.  Null and empty texts have no spans.
    """
    def scan(page: str) -> list[dict]:
        if not MARK.search(page):
            return []
        plain = plain_spans(page)
        taken, last = [], 0  # plain spans as stretches that do not overlap
        for start, end, _ in plain:
            if taken and start < last:
                last = taken[-1][1] = max(last, end)
            else:
                taken.append([start, end])
                last = end
        more, k = [], 0
        for start, end, kind in model.spans(page):
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            if k == len(taken) or taken[k][0] >= end:
                more.append((start, end, kind, False))
        found = sorted([(*s, True) for s in plain] + more, key=lambda s: (s[0], s[2]))
        return [{"kind": KINDS[k], "start": s, "end": e, "plain": p} for s, e, k, p in found]

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))
    return add_columns(docs, text, SPANS, lambda column: [pa.array([scan(p.as_py() or "") for p in column], kind)], keep)
