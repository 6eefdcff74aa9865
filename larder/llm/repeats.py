"""Remove passages that repeat, word by word or byte by byte.

A window is a fixed number of consecutive words or bytes: an edge of a de Bruijn
graph over the corpus.  A rolling hash picks one short run in every window, and
neighbouring windows that share it form a path, which is compared as a whole.
Joins then split the corpus's paths into three kinds: runs found at one place
only, whose windows cannot repeat; paths that repeat as they are; and paths that
branch, because their run occurs elsewhere between other words.  Only branching
paths are opened into single windows, and covered stretches are cut from the texts.

For byte strings, the rolling hash also parses texts into phrases: each goes from one
trigger to the end of the next, so no phrase begins another.  A window can only repeat if
every whole phrase in it does, which rules out nearly all windows around a difference.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import words as W
from larder.llm.storage import stored
from larder.sources.tables import read_table


@dataclass(frozen=True)
class Unit:
    """What texts are compared in: words or bytes.

    ``window`` is a window's length and ``run`` that of the runs which name paths.
    About one run in ``phrase`` is a trigger that ends a phrase; with 0 there are none.
    """

    words: bool
    window: int
    run: int
    phrase: int = 0


PASSAGES = Unit(words=True, window=13, run=5)
STRINGS = Unit(words=False, window=400, run=32, phrase=64)


def smallest_runs(runs: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every ``n`` consecutive values, in time independent of ``n``."""
    count = len(runs) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    blocks = np.full((-(-len(runs) // n), n), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[:len(runs)] = runs
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[n - 1:n - 1 + count])


class Block:
    """The windows and paths of a few whole texts.

    ``starts`` are the places of all windows that lie within one text, ``path``
    the path of each.  ``names`` are the hashes of the paths' runs, ``contents``
    those of all that a path covers, ``rows`` the texts that hold them.
    ``phrases`` are hashes too, with their texts, starts and ends.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unit: Unit):
        if unit.words:
            self.word_starts, self.word_ends, self.at = W.find_words(data, offsets)
            values = W.span_hash(W.running_hash(data), self.word_starts, self.word_ends)
        else:
            values, self.at = W.byte_values(data), offsets
        self.window, self.size = unit.window, len(values)
        size = self.size
        row = np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))
        self.starts = np.flatnonzero(np.arange(size) + unit.window <= self.at[1:][row])
        if not len(self.starts):
            self.path = self.rows = np.zeros(0, np.int64)
            self.names = self.contents = self.phrases = np.zeros(0, np.uint64)
            self.phrase_rows = self.phrase_starts = self.phrase_ends = np.zeros(0, np.int64)
            return
        self.sums = W.running_sums(values)
        begins = np.arange(size - unit.run + 1)
        runs = W.span_hash(self.sums, begins, begins + unit.run)
        # Upper half: the run's hash; lower half: its place, so the first of equal runs wins.
        ranked = runs >> np.uint64(32) << np.uint64(32) | begins.astype(np.uint64)
        place = (smallest_runs(ranked, unit.window - unit.run + 1)[self.starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        self.path = np.repeat(np.arange(len(first)), last - first + 1)
        self.names = runs[place[first]]
        self.contents = W.span_hash(self.sums, self.starts[first], self.starts[last] + unit.window)
        self.rows = row[self.starts[first]]
        triggers = np.flatnonzero(runs % np.uint64(unit.phrase) == 0) if unit.phrase else np.zeros(0, np.int64)
        begins, ends = triggers[:-1], triggers[1:] + unit.run
        within = row[begins] == row[ends - 1]
        self.phrase_starts, self.phrase_ends = begins[within], ends[within]
        self.phrase_rows = row[self.phrase_starts]
        self.phrases = W.span_hash(self.sums, self.phrase_starts, self.phrase_ends)

    def without(self, chosen: np.ndarray, unique: np.ndarray) -> np.ndarray:
        """The chosen windows that hold none of the marked phrases as a whole."""
        before = np.concatenate([[0], np.cumsum(unique)])
        first = np.searchsorted(self.phrase_starts, self.starts[chosen])
        last = np.searchsorted(self.phrase_ends, self.starts[chosen] + self.window, "right")
        return chosen[before[np.maximum(first, last)] == before[first]]

    def edges(self, chosen: np.ndarray) -> np.ndarray:
        """Hashes of the chosen windows."""
        if not len(chosen):
            return np.zeros(0, np.uint64)
        return W.span_hash(self.sums, self.starts[chosen], self.starts[chosen] + self.window)

    def covered(self, chosen: np.ndarray) -> np.ndarray:
        """Which words or bytes lie in one of the chosen windows."""
        steps = np.zeros(self.size + 1, np.int64)
        steps[self.starts[chosen]] += 1
        np.subtract.at(steps, self.starts[chosen] + self.window, 1)
        return np.cumsum(steps[:-1]) > 0


def _blocks(batch: pa.RecordBatch, unit: Unit) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Block]]:
    """The rows, bytes and windows of each block of a batch's texts."""
    for first, data, offsets in W.text_blocks(batch.column("text")):
        yield batch.slice(first, len(offsets) - 1), data, Block(data, offsets, unit)


def _listed(rows: pa.RecordBatch, column: str, owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is in the list that its own row holds in ``column``."""
    lists = rows.column(column)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    held = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    # A row's number is mixed in, so that one lookup serves the whole block.
    salt = W.mix(np.arange(1, len(rows) + 1, dtype=np.uint64))
    return np.isin(hashes ^ salt[owner], held ^ np.repeat(salt, sizes))


def _record(doc_id: pa.Array, owner: np.ndarray, **hashes: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([doc_id.take(pa.array(owner)), *(pa.array(h.view(np.int64)) for h in hashes.values())], names=["doc_id", *hashes])


def repeated_windows(texts: DataFrame, unit: Unit, elsewhere: bool) -> DataFrame:
    """What repeats in each document: ``doc_id, gone, found``.

    ``gone`` lists contents of paths, ``found`` hashes of single windows.  With
    ``elsewhere`` a window counts if it starts at any other place, else only if
    it also starts in a document with a smaller id.
    """
    def paths(batches):
        for batch in batches:
            for rows, _, block in _blocks(batch, unit):
                yield _record(rows.column("doc_id"), block.rows, name=block.names, content=block.contents)
                yield _record(rows.column("doc_id"), block.phrase_rows, name=block.phrases, content=block.phrases)

    def windows(batches):
        for batch in batches:
            for rows, _, block in _blocks(batch, unit):
                open_, gone, led = (_listed(rows, c, block.rows, h) for c, h in (("opened", block.names), ("gone", block.contents), ("led", block.contents)))
                # A repeated path is opened in one document only, for the others to be compared with.
                chosen = np.flatnonzero((open_ & (led | ~gone))[block.path])
                chosen = block.without(chosen, ~_listed(rows, "gone", block.phrase_rows, block.phrases))
                shared = gone[block.path[chosen]].astype(np.int64) + 1
                yield _record(rows.column("doc_id"), block.rows[block.path[chosen]], hash=block.edges(chosen), n=shared)

    named = texts.filter("doc_id IS NOT NULL")
    every = named.mapInArrow(paths, "doc_id long, name long, content long")
    names = stored(every.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1").select("name"))
    shared = stored(every.join(names, "name"))
    contents = stored(shared.groupBy("name", "content").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")))
    # Where every path of a run repeats as a whole, single windows have nothing to add.
    branching = stored(contents.groupBy("name").agg(F.count("*").alias("paths"), F.min("n").alias("least"))
                       .filter("paths > 1 AND least = 1" if elsewhere else "paths > 1").select("name"))
    gone = contents.filter("n > 1").select("content", "first")
    repeats = shared.join(gone, "content").filter("true" if elsewhere else "first < doc_id")
    lists = (repeats.select("doc_id", F.col("content").alias("gone"), F.when(F.lit(elsewhere) & (F.col("first") == F.col("doc_id")), F.col("content")).alias("led"),
                            F.lit(None).cast("long").alias("opened"))
             .union(shared.join(branching, "name").select("doc_id", F.lit(None), F.lit(None), "name"))
             .groupBy("doc_id").agg(*(F.collect_set(c).alias(c) for c in ("gone", "led", "opened"))))
    lists = stored(lists)
    edges = stored(named.join(lists.filter(F.size("opened") > 0), "doc_id").mapInArrow(windows, "doc_id long, hash long, n long"))
    totals = edges.groupBy("hash").agg(F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    totals = stored(totals.filter("n > 1" if elsewhere else "first < last").select("hash", "first"))
    found = edges.join(totals, "hash").filter("true" if elsewhere else "first < doc_id").groupBy("doc_id").agg(F.collect_set("hash").alias("found"))
    return lists.select("doc_id", "gone").join(found, "doc_id", "left")


def _cut(docs: DataFrame, unit: Unit, elsewhere: bool, schema: str, digest) -> DataFrame:
    """Mark what repeats in every text and let ``digest`` work out its row."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    # Texts in which nothing repeats need no windows.
    whole = replace(unit, window=2**40)

    def cut(batches):
        for batch in batches:
            repeats = batch.column("gone").is_valid()
            for rows, data, block in chain(_blocks(batch.filter(repeats), unit), _blocks(batch.filter(pc.invert(repeats)), whole)):
                chosen = _listed(rows, "gone", block.rows, block.contents)[block.path]
                opened = rows.column("found").is_valid().to_numpy(zero_copy_only=False)
                left = np.flatnonzero(~chosen & opened[block.rows][block.path])
                chosen[left] = _listed(rows, "found", block.rows[block.path[left]], block.edges(left))
                covered = block.covered(np.flatnonzero(chosen))
                results = [digest(data, block, covered, a, b) for a, b in zip(block.at[:-1], block.at[1:])]
                yield pa.record_batch([rows.column("doc_id"), *map(pa.array, zip(*results))], names=["doc_id", *names])

    names = [part.split()[0] for part in schema.split(", ")]
    return (texts.join(repeated_windows(texts, unit, elsewhere), "doc_id", "left").select("doc_id", "text", "gone", "found")
            .mapInArrow(cut, f"doc_id long, {schema}"))


def _kept_words(data: np.ndarray, block: Block, covered: np.ndarray, a: int, b: int) -> tuple:
    left = np.flatnonzero(~covered[a:b]) + a
    text = memoryview(data)
    kept = b" ".join(text[s:e] for s, e in zip(block.word_starts[left].tolist(), block.word_ends[left].tolist()))
    return int(b - a), int(covered[a:b].sum()), hashlib.sha256(kept).hexdigest(), kept.decode()


def _kept_bytes(data: np.ndarray, block: Block, covered: np.ndarray, a: int, b: int) -> tuple:
    gone = covered[a:b]
    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return int(b - a), int(gone.sum()), spans, hashlib.sha256(data[a:b][~gone].tobytes()).hexdigest()


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every word in a 13-word window that also starts in a document with a smaller id.

    Needs ``doc_id`` and ``text`` and ignores other columns.  Returns ``doc_id,
    n_words, n_removed, kept_sha256, kept``, one row per input row; ``kept`` are
    the remaining words joined by a space.  Null and short texts lose nothing,
    nor do rows without an id, and rows of one id never cut each other.
    """
    return _cut(docs, PASSAGES, False, "n_words long, n_removed long, kept_sha256 string, kept string", _kept_words)


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Cut every byte in a 400-byte string that also starts at any other place.

    Needs ``doc_id`` and ``text`` and ignores other columns.  Returns ``doc_id,
    n_bytes, n_removed, n_spans, kept_sha256``, one row per input row.  Null and
    short texts lose nothing, nor do rows without an id.
    """
    return _cut(docs, STRINGS, True, "n_bytes long, n_removed long, n_spans long, kept_sha256 string", _kept_bytes)


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What repeated passages take from the whole ``documents`` table."""
    return without_repeated_passages(read_table(spark, sf_dir, "documents")).drop("kept")


def document_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What repeated byte strings take from the whole ``documents`` table."""
    return without_repeated_bytes(read_table(spark, sf_dir, "documents"))
