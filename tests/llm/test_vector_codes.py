import math

import numpy as np

from larder.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def by_hand(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 16
    parts = {i: [v[p * width:(p + 1) * width] for p in range(16)] for i, v, _ in kept}
    books = [[parts[i][p] for i, *_ in kept[:64]] for p in range(16)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(2):
        for p in range(16):
            groups = {}
            for cut in parts.values():
                groups.setdefault(nearest(cut[p], books[p])[1], []).append(cut[p])
            for k, members in groups.items():
                books[p][k] = [sum(column) // len(members) for column in zip(*members)]
    found = {i: [nearest(cut[p], books[p]) for p in range(16)] for i, cut in parts.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_equals_comparing_with_every_entry(spark):
    rng = np.random.default_rng(3)
    # Few distinct values make many ties.
    rows = [(int(i), [float(x) for x in rng.integers(-3, 4, 32) / 4], int(i) % 4 or None, "x", 1) for i in rng.permutation(300)]
    rows += [(1000, [float("nan")] * 32, 1, "x", 1), (1001, None, 1, "x", 1), (1002, [None] + [0.5] * 31, 1, "x", 1), (1003, [float("inf")] * 32, 1, "x", 1)]
    expected, books = by_hand(rows)
    got = vector_codes.compressed(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == expected
    labels = {i: label for i, _, label, *_ in rows}
    for r in got:
        assert r.label_error == sum(error for i, (_, error) in expected.items() if labels[i] == labels[r.vec_id])
    assert {r.codebooks_sha256 for r in got} == {vector_codes.codebook_digest(np.array(books))}


def test_search_measures_few_entries_but_finds_the_nearest():
    rng = np.random.default_rng(4)
    parts, book = rng.integers(-20, 20, (2000, 2)), rng.integers(-20, 20, (64, 2))
    far = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    best, error = vector_codes.nearest(parts, book)
    assert (best == far.argmin(axis=1)).all() and (error == far.min(axis=1)).all()


def test_few_repeated_and_odd_rows(spark):
    rows = [(5, [0.5] * 16, None, "x", 1), (5, [0.5] * 16, None, "x", 1), (None, [1.0] * 16, 2, "x", 1), (6, [1.0] * 8, 2, "x", 1)]
    got = sorted((r.vec_id or 0, r.code, r.error) for r in vector_codes.compressed(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [g for g in got if g[0] == 5] == [(5, "00" * 16, 0)] * 2
    assert (6, None, None) in got and len(got) == 4
    assert vector_codes.compressed(spark.createDataFrame([], SCHEMA)).count() == 0


def test_codes_stand_for_nearby_vectors(spark):
    vectors = vector_codes.whole_vectors(spark.createDataFrame([(i, [i / 8] * 16, 0, "x", 1) for i in range(10)], SCHEMA))
    books = vector_codes.fit(vectors)
    for row in vector_codes.encode(vectors, books).collect():
        assert np.allclose(vector_codes.decode(row.code, books), row.vec_id / 8)
