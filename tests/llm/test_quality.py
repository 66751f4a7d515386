"""The quality classifier on held-out documents and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from belated.llm.boosting import fit_trees
from belated.llm.quality import fit_quality, score_quality


def test_trees_learn_an_interaction():
    r = np.random.default_rng(3)
    rows = r.normal(size=(4000, 3))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)
    model = fit_trees(rows[:3000], labels[:3000])
    assert ((model.predict(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
    assert len(model.predict(rows[:0])) == 0


def test_held_out_documents(spark, data):
    folder = os.path.join(os.path.dirname(data), "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 2
    trees = fit_quality(docs, labels.where(~held_out))
    rows = score_quality(docs.join(labels.where(held_out), "doc_id"), trees).collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    odd = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "a" * 100000, "z")], "doc_id long, text string, score string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, trees).collect())
    assert {r.score for r in score_quality(odd, fit_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), trees).count() == 0
