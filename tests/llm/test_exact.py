"""Exact deduplication against a plain dictionary of texts."""

import hashlib

from belated.llm.exact import deduplicate
from belated.session import run_dir


def test_groups_and_index(spark):
    docs = [(1, "Abc"), (2, "aBC"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "x" * 100000), (7, "x" * 100000)]
    path = run_dir(spark, "index")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    groups = {}
    for i, t in docs:
        groups.setdefault("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""), []).append(i)
    want = sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for i in ids)
    for _ in range(2):  # the second time, every text is in the index
        assert sorted(map(tuple, deduplicate(frame, path, buckets=4).collect())) == want
    later = spark.createDataFrame([(0, "ABC", 1), (9, "new", 1)], "doc_id long, text string, keep_id int")
    rows = {r.doc_id: r for r in deduplicate(later, path, buckets=4).collect()}
    assert (rows[0].keep_id, rows[0].kept, rows[9].kept) == (2, False, True)
    assert deduplicate(later.limit(0), path, buckets=4).count() == 0
