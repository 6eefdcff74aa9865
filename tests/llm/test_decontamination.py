"""Benchmark items in documents; all items and texts are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import decontamination
from larder.llm import words as W


def pairs(text):
    words = text.split()
    return list(zip(words, words[1:]))


def plain_scores(items, passage):
    """Every item's BM25 weight in the passage as a share of its own, worked out item by item."""
    held_by = Counter(pair for text in items for pair in set(pairs(text)))
    mean = sum(len(pairs(text)) for text in items) / len(items)
    scores = {}
    for i, text in enumerate(items):
        size = len(pairs(text))
        weights = {pair: math.log(1 + (len(items) - held_by[pair] + 0.5) / (held_by[pair] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * size / mean))
                   for pair, n in Counter(pairs(text)).items()}
        scores[i] = sum(w for pair, w in weights.items() if pair in set(pairs(passage))) / sum(weights.values()) / min(1, 64 / size)
    return scores


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.5])
def test_search_finds_what_scoring_every_item_finds(threshold):
    chance = random.Random(3)

    def text(n):
        return " ".join(chance.choice("abcdefgh") for _ in range(n))

    # Few different words, so that terms are shared by items of many blocks.
    items = [text(chance.randint(2, 90)) for _ in range(300)]
    index = decontamination.ItemIndex(list(range(300)), items, threshold)
    found = 0
    for passage in [text(n) for n in (2, 5, 10, 20, 40, 60)] * 3 + items[:10]:
        words, _ = W.hashed_words(*W.text_buffer(pa.array([passage])), within=W.LETTERS)
        places = np.unique(index.places(W.run_hashes(words, 2)))
        got = dict(index.search(places[places < len(index.terms)].tolist()))
        want = {i: s for i, s in plain_scores(items, passage).items() if s >= threshold}
        assert got == pytest.approx(want)
        found += len(got)
    assert found > 50


def test_odd_tables(spark):
    text = "Which planet of the sun has the most moons of all? Saturn has the most"
    items = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, text, None), (3, None, "x"), (4, "", "x")], "item_id long, text string, doc_id string")
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, text, "x"), (2, None, "x")], "doc_id long, text string, item_id string")
    got = sorted((r.doc_id or 0, r.item_id) for r in decontamination.benchmark_matches(docs, items).collect())
    assert got == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2)]
    assert decontamination.benchmark_matches(docs.limit(0), items).count() == decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    items = spark.createDataFrame([
        (1, "Capital of Peru? Lima"), (2, "日本の首都はどこですか？東京"), (3, "中国最长的河流是什么？长江"), (4, "Two plus two? Four"), (5, "Yes"),
        (6, "Which planet of the sun has the most moons of all? Saturn has the most")], "item_id long, text string")
    filler = "some other words stand here " * 30
    docs = spark.createDataFrame([
        (1, f"{filler}capital of Peru: Lima. {filler}"), (2, "問題。日本の首都はどこですか。東京です"), (3, "他问中国最长的河流是什么长江很长"),
        (4, "two plus three is not four, two plus two is"), (5, "yes, the capital of Peru"), (6, None), (7, ""),
        (8, f"{filler}Which planet of the sun has the most moons of all? Saturn has the most")], "doc_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, items).collect())
    assert got == [(1, 1), (2, 2), (3, 3), (8, 6)]
