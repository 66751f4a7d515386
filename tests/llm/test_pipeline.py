"""Stages of the corpus pipeline on small tables made up for the test."""

import random

import corpus_pipeline


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def test_lines_keep_rows_without_an_id_and_repeated_ones(spark):
    line = "a line that stands in several documents"
    docs = documents(spark, [(1, line), (2, f"{line}\nown"), (3, line), (None, line), (None, None), (2, f"{line}\nown")])
    rows = corpus_pipeline.drop_lines(spark, docs, "")
    assert rows.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "", r.n_chars or 0) for r in rows.collect()) == [
        (0, "", 0), (0, line, len(line)), (1, line, len(line)), (2, "own", 3), (2, "own", 3)]


def test_one_of_similar_documents_stays(spark):
    r = random.Random(4)
    text = " ".join(f"w{r.randrange(10**6)}" for _ in range(200))
    docs = documents(spark, [(4, text), (2, f"{text} more"), (3, "another text"), (None, "no id"), (5, None), (3, "another text")])
    rows = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert rows.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in rows.collect()) == [0, 2, 3, 3, 5]


def test_tokens_restore_texts(spark):
    docs = documents(spark, [(1, "Some text"), (2, None), (None, "")])
    rows = corpus_pipeline.to_tokens(spark, docs, "").collect()
    assert len(rows) == 3 and all(r.restored for r in rows)


def test_whole_run(spark, data):
    rows = corpus_pipeline.run(spark, data).collect()
    assert rows and len({r.doc_id for r in rows}) == len(rows) and all(r.restored for r in rows)
