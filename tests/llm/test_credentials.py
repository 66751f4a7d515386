"""The secret scan on texts with credentials made up for the test."""

import random

from pyspark.sql import functions as F

from belated.llm.credentials import find_candidates, find_secrets, fit_secret_model


def made_up(n, seed):
    r = random.Random(seed)
    for i in range(n):
        key = "".join(r.choice("0123456789abcdef") for _ in range(40))
        filler = " ".join(r.choice(["the", "build", "log", "says", "that"]) for _ in range(8))
        secret = i % 2
        yield i, f"{filler} {'password' if secret else 'commit'} = {key} {filler}", secret, "src/app" if i % 3 else "docs/a"


def test_held_out_findings(spark):
    names = "doc_id long, text string, label int, path string"
    model = fit_secret_model(spark.createDataFrame(list(made_up(120, 1)), names), path="path")
    odd = [(900, None, 0, None), (901, "", 0, None), (902, "x" * 50000, 0, None), (903, "1234567890123456", 0, "a")]
    docs = spark.createDataFrame([*made_up(80, 2), *odd], names + "")
    rows = find_secrets(docs, model, path="path").collect()
    assert {r.doc_id for r in rows} == {*range(80), 903}
    assert sum(r.is_secret == bool(r.label) for r in rows if r.doc_id < 900) >= 76
    assert all(r.text[r.start:r.start + len(r.candidate)] == r.candidate for r in rows)
    assert find_candidates(docs.limit(0)).count() == 0


def test_a_label_without_candidates(spark):
    names = "doc_id long, text string, label int, path string"
    rows = list(made_up(20, 3))
    docs = spark.createDataFrame(rows, names)
    for labels, score in (({0}, 0.0), ({1}, 1.0), (set(), 0.0)):
        model = fit_secret_model(docs.where(F.col("label").isin(*labels)), path="path")
        found = find_secrets(docs, model, path="path").collect()
        assert len(found) == 20 and {r.score for r in found} == {score}
