"""Toxicity: accuracy on held-out labels, and readings of disguised words.

The disguised words are made up for the tests.
"""

import itertools
import os
import time

import numpy as np
import pytest

from larder.llm import toxicity


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_held_out_accuracy(tables):
    docs, labels = tables
    rows = toxicity.toxicity_scores(docs, labels).join(labels, "doc_id").filter("held_out").select("score", "predicted", "toxic").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    better = sum((t > c) + 0.5 * (t == c) for t in toxic for c in clean) / (len(toxic) * len(clean))
    # The table has some 300 toxic rows to learn four languages from.
    assert better > 0.96
    assert sum(r.predicted for r in rows if r.toxic == 1) > 0.8 * len(toxic)
    assert sum(r.predicted for r in rows if r.toxic == 0) < 0.005 * len(clean)


def test_disguises_are_read(spark):
    corpus = spark.createDataFrame([("the idiot and the clown are stupid losers and trash " * 50,)], "text string")
    decoder = toxicity.Decoder(toxicity.letter_counts(corpus))
    for text, word in (("an 1d10t", "idiot"), ("c.l.o.w.n", "clown"), ("s t u p i d", "stupid"), ("traaaaash!", "trash"), ("L0SERS", "losers"),
                       ("an idio7", "idiot"), ("(1d10t", "idiot"), ('"1d10t!"', "idiot"), ("tr" + "a" * 60 + "sh", "trash"), ("a s t u p i d clown", "stupid")):
        assert word in decoder.words(text)


def test_breaks_between_letters_set_apart(spark):
    corpus = spark.createDataFrame([("you are a stupid clown and this stupid idiot is trash " * 50,)], "text string")
    decoder = toxicity.Decoder(toxicity.letter_counts(corpus))
    assert decoder.read("youareastupidclown", True) == "you are a stupid clown"
    assert {"this", "stupid", "trash"} <= decoder.words("t h i s  s t u p i d") | decoder.words("t.h.i.s.s.t.u.p.i.d.t.r.4.s.h")


@pytest.mark.parametrize("token, apart", [("1d10t", False), ("b4dw0rd5", False), ("l00ser", False), ("a1l", True), ("s33u", True), ("7r4sh", True)])
def test_reading_is_the_best_of_all(token, apart):
    """Every reading is scored by itself; none may beat the decoder's."""
    counts = np.random.default_rng(5).integers(0, 50, 27**3).astype(float)
    decoder = toxicity.Decoder(counts)
    table = counts.reshape(27, 27, 27) + 0.5

    def score(text):
        codes = [0, 0, *(ord(c) - 96 if c.isalpha() else 0 for c in text), 0]
        return sum(np.log(table[a, b, c] / table[a, b].sum()) for a, b, c in zip(codes, codes[1:], codes[2:]))

    # A sign that is drawn out is one letter drawn out, not several different ones.
    runs = [(char, len(list(same))) for char, same in itertools.groupby(token)]
    parts = [[joint.join(letter * n) for letter in toxicity.STANDS_FOR.get(char, char) for joint in ("", " ")[:1 + (apart and n > 1)]] for char, n in runs]
    joints = ("", " ") if apart else ("",)
    readings = {first + "".join(j + p for j, p in zip(chosen, rest)) for first, *rest in itertools.product(*parts)
                for chosen in itertools.product(joints, repeat=len(rest))}
    best = max(map(score, readings))
    assert score(decoder.read(token, apart)) == pytest.approx(best)


def test_long_words_take_linear_time():
    decoder = toxicity.Decoder(np.ones(27**3))
    for text in ("abcdefgh" * 120_000, "a b " * 250_000, "!a" * 400_000):
        start = time.process_time()
        decoder.words(text)
        # Seconds on any machine; time that grows with the square would be hours.
        assert time.process_time() - start < 60


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "text"), (3, "a" * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(docs, labels).collect()
    assert len(got) == 5 and {r.score for r in got} == {0.5}
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0
