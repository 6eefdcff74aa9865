"""Near duplicates against exact comparison of all sets."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from larder.llm import minhash

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def exact_groups(docs):
    sets, holders, parent = {}, defaultdict(list), {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        runs = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
        sets[doc_id] = runs
        parent[doc_id] = doc_id

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for doc_id, runs in sets.items():
        common = Counter(other for run in runs for other in holders[run])
        for other, n in common.items():
            if 100 * n >= 75 * (len(runs) + len(sets[other]) - n):
                a, b = sorted((root(doc_id), root(other)))
                parent[b] = a
        for run in runs:
            holders[run].append(doc_id)
    return {doc_id: (len(sets[doc_id]), root(doc_id)) for doc_id in sets}


def found_groups(docs):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()}


def test_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert found_groups(docs) == exact_groups([(r.doc_id, r.text) for r in docs.collect()])


def test_group_of_edited_copies(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = [(-1, None, 0), (-2, " \n", 0), (-3, "Two words", 0), (-4, "two\twords", 0), (-5, "other words", 0)]
    for i in range(400):
        words = list(base)
        for _ in range(rng.randrange(7)):
            words[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words), 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    assert found_groups(docs) == exact_groups([r[:2] for r in rows])


def test_edited_copies_are_not_all_compared(spark, monkeypatch):
    # Made-up copies with one or five edits: the latter are just below the threshold to most others.
    rng, compared = random.Random(6), []
    rows = []
    for i in range(500):
        words = [f"w{k}" for k in range(150)]
        for at in rng.sample(range(150), 5 if i % 2 else 1):
            words[at] = f"x{i}at{at}"
        rows.append((i, " ".join(words)))
    find = minhash.crowd_pairs

    def counted(*args):
        pairs = find(*args).distinct().checkpoint()
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(minhash, "crowd_pairs", counted)
    want = exact_groups(rows)
    assert len({group for _, group in want.values()}) > 100
    assert found_groups(spark.createDataFrame(rows, "doc_id long, text string")) == want
    assert compared[0] < 20 * len(rows)


def test_short_texts_at_the_threshold(spark):
    # Made-up words; each text but its last words shares exactly three quarters of its runs with the whole.
    rows = []
    for i in range(300):
        words = [f"p{i}w{k}" for k in range(8 if i % 2 else 12)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:7 if i % 2 else 10]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = exact_groups(rows)
    assert all(want[2 * i + 1][1] == 2 * i for i in range(300))
    assert found_groups(docs) == want


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "alone")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in minhash.near_duplicates(docs).collect())
    assert got == [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_estimate_is_corrected_for_chance():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    low = [minhash.minima(values[a:b], minhash.MINIMA) & 3 for a, b in ((0, 2000), (1000, 3000))]
    equal = (low[0] == low[1]).mean()
    assert abs((equal - 0.25) / 0.75 - 1 / 3) < 0.1
