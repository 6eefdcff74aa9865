"""Packing: ids equal those of the tokenizers library, and every token has one place."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm import packing

SCHEMA = "doc_id long, text string, sequence_id string"
ODD = [(1, None, "x"), (2, "", "x"), (2, "twice", "x"), (2, "twice", "x"), (None, "no id", None), (3, "<|endoftext|> is text", "x"),
       (4, "word " * 9000, "x"), (5, "ä ß é 漢字 \U0001f600  \n\n x", "x"),
       (6, "a" + " " * 1_200_000 + "b" + "\n" * 60_000, "x"), (7, "a <|endoftext|> b<|endoftext|><|endoftext", "x")]


def check_gapless(rows, capacity=packing.CAPACITY):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_odd_texts(spark):
    rows = packing.packed_documents(spark.createDataFrame(ODD, SCHEMA), with_ids=True).collect()
    check_gapless(rows)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text, _ in ODD:
        if doc_id == 2:
            continue
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == want
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
        assert all(r.length == packing.CAPACITY for r in own[1:])
    assert sum(r.doc_id == 2 for r in rows) == 3


def test_empty_table(spark):
    assert packing.packed_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_few_sequences(spark, sf_small):
    rows = packing.document_sequences(spark, sf_small).collect()
    assert check_gapless(rows) <= 1.01 * sum(r.length for r in rows) / packing.CAPACITY + 1


@pytest.mark.parametrize("seed", range(3))
def test_plan_places_every_piece(seed):
    lengths = np.random.default_rng(seed).integers(1, 101, 5000)
    histogram = np.bincount(lengths, minlength=101)
    left = histogram.copy()
    for pattern, repeats in packing.fitted_patterns(histogram):
        assert sum(pattern) == 100
        for x in pattern:
            left[x] -= repeats
    assert left.min() >= 0 and left.sum() < 0.2 * histogram.sum()
