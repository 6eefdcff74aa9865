"""Repeated passages against a search over every window."""

import hashlib
from collections import Counter

from larder.llm import repeats

SCHEMA = "doc_id long, text string, found string"
PASSAGE = " ".join(f"p{i}" for i in range(80))
ODD = [(1, f"a b {PASSAGE} c", "x"), (2, f"{PASSAGE} é d {PASSAGE}", "x"), (3, None, "x"), (4, "", "x"), (5, "z" * 1000, "x"), (6, "one two", None), (7, " ".join(f"p{i}" for i in range(5, 20)), "x")]


def test_words(spark, sf_tiny):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()]
    for table in ([r[:2] for r in ODD], docs):
        words = {i: (t or "").encode().split() for i, t in table}
        first = {}
        for i in sorted(words):
            for k in range(len(words[i]) - 12):
                first.setdefault(tuple(words[i][k:k + 13]), i)
        want = {}
        for i, w in words.items():
            gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
            want[i] = (len(w), len(gone), hashlib.sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest())
        got = repeats.without_repeated_passages(spark.createDataFrame([(*r, "x") for r in table], SCHEMA)).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want


def test_bytes(spark, sf_tiny):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").limit(80).collect()]
    for table in ([r[:2] for r in ODD], docs):
        data = {i: (t or "").encode() for i, t in table}
        count = Counter(hash(d[k:k + 400]) for d in data.values() for k in range(len(d) - 399))
        want = {}
        for i, d in data.items():
            gone = bytearray(len(d))
            for k in range(len(d) - 399):
                if count[hash(d[k:k + 400])] > 1:
                    gone[k:k + 400] = b"\1" * 400
            kept = bytes(x for x, g in zip(d, gone) if not g)
            want[i] = (len(d), sum(gone), len([p for p in bytes(gone).split(b"\0") if p]), hashlib.sha256(kept).hexdigest())
        got = repeats.without_repeated_bytes(spark.createDataFrame([(*r, "x") for r in table], SCHEMA)).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, PASSAGE, "x"), (1, PASSAGE, "x"), (1, PASSAGE, "x")], SCHEMA)
    assert [r.n_removed for r in repeats.without_repeated_passages(docs).collect()] == [0, 0, 0]
    assert repeats.without_repeated_passages(docs.limit(0)).count() == repeats.without_repeated_bytes(docs.limit(0)).count() == 0
