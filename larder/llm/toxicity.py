"""Score texts for toxicity after undoing disguises of words.

A character model counted over the whole corpus says which letters follow each
other.  Disguised words (digits and signs for letters, letters set apart,
letters drawn out) become lattices of possible letters, and Viterbi decoding
picks the likeliest reading.  A linear classifier, fitted on a bounded sample of
labelled rows, then scores the words and word beginnings of the restored text.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import words as W
from larder.sources.tables import read_table

# Labelled rows that the classifier is fitted on, at most.
SAMPLE = 6000
# Word features that it keeps, those that are most clearly commoner in toxic texts.
FEATURES = 600
HASHED = 1 << 18
PREFIXES = (4, 5, 6, 7, 8)
RIDGE = 0.1
THRESHOLD = 0.7
# Readings of longer tokens are not kept for reuse.
CACHED_TOKEN = 40

# Letters that a digit or sign can stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}

_WORD = re.compile(r"[^\W\d_]+")
_SIGNS = re.escape("".join(STANDS_FOR))
# Letters and signs in one token, four or more letters set apart, or a letter three times in a row.
_DISGUISED = re.compile(
    rf"(?<![\w{_SIGNS}])(?=[\w{_SIGNS}]*[{_SIGNS}])(?=[\w{_SIGNS}]*[^\W\d_])[\w{_SIGNS}]+"
    rf"|(?P<apart>(?<!\w)[\w{_SIGNS}](?:[ .*_-][\w{_SIGNS}]){{3,}}(?!\w))|(?<![^\W\d_])[^\W\d_]*(?P<drawn>[^\W\d_])(?P=drawn)(?P=drawn)[^\W\d_]*")
_LETTER = np.zeros(256, np.int64)
_LETTER[[*range(65, 91), *range(97, 123)]] = [*range(1, 27), *range(1, 27)]


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow each other in all texts; 0 stands for any other byte."""
    def run(batches):
        for batch in batches:
            total = np.zeros(27**3, np.int64)
            for _, data, _ in W.text_blocks(batch.column(0)):
                x = _LETTER[data]
                total += np.bincount(x[:-2] * 729 + x[1:-1] * 27 + x[2:], minlength=27**3)
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["letters", "n"])

    counts = np.zeros(27**3)
    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n"))
    for row in found.collect():
        counts[row.letters] = row.n
    return counts


class Decoder:
    """Finds the likeliest reading of a disguised token."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        table = counts.reshape(27, 27, 27) + 0.5
        self.log = np.log(table / table.sum(axis=2, keepdims=True)).tolist()
        self.cached = lru_cache(100_000)(self._read)

    def __reduce__(self):
        return Decoder, (self.counts,)

    def read(self, token: str, apart: bool = False) -> str:
        """The likeliest reading; where letters were set ``apart``, it also places word breaks."""
        return (self.cached if len(token) <= CACHED_TOKEN else self._read)(token, apart)

    def _read(self, token: str, apart: bool) -> str:
        # A path's letters are linked backwards, so long tokens take linear time.
        paths = {(0, 0): (0.0, None)}
        for char, run in groupby(token):
            length = len(list(run))
            copies = (1, 2) if length > 2 else (length,)
            if apart:
                # A break may come before any letter, also between two equal ones.
                for (a, b), (score, text) in list(paths.items()):
                    score += self.log[a][b][0]
                    if b and score > paths.get((b, 0), (-np.inf,))[0]:
                        paths[b, 0] = (score, (text, " "))
            best: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for letter in STANDS_FOR.get(char, char):
                code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                for part in (*(letter * n for n in copies), *[f"{letter} {letter}"] * (apart and length > 1)):
                    codes = [code if c == letter else 0 for c in part]
                    for (a, b), (score, text) in paths.items():
                        for c in codes:
                            score += self.log[a][b][c]
                            a, b = b, c
                        if score > best.get((a, b), (-np.inf,))[0]:
                            best[a, b] = (score, (text, part))
            paths = best
        last = max(((score + self.log[a][b][0], text) for (a, b), (score, text) in paths.items()), key=lambda path: path[0])[1]
        letters = []
        while last:
            last, letter = last
            letters.append(letter)
        return "".join(reversed(letters))

    def words(self, text: str) -> set[str]:
        """All words of a text in lower case, with the readings of disguised ones.

        A sign at a token's end is read as a letter and as punctuation.
        """
        text = text.lower()
        found = set(_WORD.findall(text))
        for m in _DISGUISED.finditer(text):
            token = re.sub(r"[ .*_-]", "", m.group())
            for part in {token, token.rstrip("!|+")}:
                found.update(_WORD.findall(self.read(part, m["apart"] is not None)))
        return found


@lru_cache(500_000)
def features(word: str) -> tuple[int, ...]:
    """Hashed places of a word and of its beginnings."""
    return tuple(zlib.crc32(x.encode()) % HASHED for x in (word, *(word[:k] + "*" for k in PREFIXES if len(word) > k)))


class Classifier:
    """Logistic regression on the word features that mark toxic texts best."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray):
        hits = [np.bincount(np.concatenate([np.zeros(0, np.int64), *(r for r, y in zip(rows, labels) if y == k)]), minlength=HASHED) for k in (0, 1)]
        size = [max(1, int((labels == k).sum())) for k in (0, 1)]
        spread = np.sqrt((hits[0] + hits[1] + 1) / sum(size) * (1 / size[0] + 1 / size[1]))
        chosen = np.argsort((hits[0] / size[0] - hits[1] / size[1]) / spread, kind="stable")[:FEATURES]
        self.place = np.full(HASHED, -1)
        self.place[chosen] = np.arange(FEATURES)
        x = np.zeros((len(rows), FEATURES + 1))
        x[:, -1] = 1
        for i, row in enumerate(rows):
            known = self.place[row]
            x[i, known[known >= 0]] = 1
        self.weights = np.zeros(FEATURES + 1)
        for _ in range(15):
            p = 1 / (1 + np.exp(-x @ self.weights))
            slope = (x * (p * (1 - p))[:, None]).T @ x + np.eye(FEATURES + 1) * RIDGE
            self.weights -= np.linalg.solve(slope, x.T @ (p - labels) + RIDGE * self.weights)

    def score(self, found: set[str]) -> float:
        places = {k for word in found for k in features(word)}
        known = self.place[np.fromiter(places, np.int64, len(places))]
        return float(1 / (1 + np.exp(-self.weights[known[known >= 0]].sum() - self.weights[-1])))


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Score every text between 0 and 1; higher means likelier toxic.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic``; other columns are ignored.  Returns ``doc_id, held_out, score,
    predicted``.  Labels are learned only from rows whose ``held_out`` is false:
    those where crc32 of the id as text, modulo 3, is not 1.  Null and empty
    texts get the score of a text without telling words; without any labels
    every score is 0.5.  A repeated label counts once, as toxic if any says so.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    decoder = Decoder(letter_counts(texts))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").dropna().filter(~held_out)
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(sample))

    def describe(batches):
        for batch in batches:
            rows = [sorted({k for word in decoder.words(t.as_py() or "") for k in features(word)}) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], names=["toxic", "features"])

    rows = texts.join(known, "doc_id").select(F.col("toxic").cast("int"), "text").mapInArrow(describe, "toxic int, features array<int>").toArrow()
    classifier = Classifier([np.asarray(r.values, np.int64) for r in rows["features"]], rows["toxic"].to_numpy())

    def judge(batches):
        for batch in batches:
            scores = [classifier.score(decoder.words(t.as_py() or "")) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return (texts.mapInArrow(judge, "doc_id long, score double")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, as ``labels`` marks it."""
    return toxicity_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
