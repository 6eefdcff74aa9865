"""Find benchmark items inside training documents with a BM25 index of the items.

Items are indexed by pairs of neighbouring words, which tell texts apart far
better than single words; every passage of every document is a query.  A term's weight
in an item is its BM25 weight as a share of the item's own full score, so one
threshold suits long and short items.  Block-max WAND retrieves all items above
the threshold, and an item counts as leaked only if both its question and its
answer are then found in the document word for word, apart from punctuation and
letter case.  A short item must be there as a whole.  In scripts without spaces
between words, every character counts as a word.
"""

from __future__ import annotations

import heapq
from array import array
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import words as W
from larder.sources.tables import read_table

PASSAGE, STEP = 128, 64
TERM_WORDS = 2
K1, B = 1.2, 0.75
# Share of an item's own score that a passage must reach.
SCORE = 0.5
# Share of the three-word runs of the question, and of the answer, that must be in the document.
OVERLAP = 0.6
RUN = 3
# The last quarter of an item's words counts as its answer.
ANSWER_SHARE = 0.25
# Items with fewer words have too few runs for shares and must be found as one sequence.
SHORT_ITEM_WORDS = 8
# Characters of items that one index holds; a larger benchmark is searched in several passes.
INDEX_CHARS = 16_000_000
BLOCK_ITEMS = 64

# Characters of scripts without spaces, or punctuation beyond ASCII.
_APART = (r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
          r"|[\x{A0}-\x{A9}\x{AB}-\x{AC}\x{AE}-\x{B1}\x{B4}\x{B6}-\x{B8}\x{BB}\x{BF}\x{2000}-\x{200A}\x{2010}-\x{2029}\x{202F}-\x{205F}"
          r"\x{3000}-\x{3004}\x{3008}-\x{3020}\x{3030}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]")


def plain_words(texts: pa.Array) -> pa.Array:
    """Texts in lower case with all words apart, also those written without spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _APART, r" \1 ")


class ItemIndex:
    """Postings of item terms, in item order, with the largest weight of each block.

    All postings lie in flat arrays, those of one term between two ``starts``.
    """

    def __init__(self, item_ids: list[int], texts: list[str], score: float = SCORE):
        data, offsets = W.text_buffer(plain_words(pa.array(texts, pa.string())))
        words, at = W.hashed_words(data, offsets, within=W.LETTERS)
        self.score = score
        long_enough = np.flatnonzero(np.diff(at) >= TERM_WORDS)
        self.item_ids = [item_ids[i] for i in long_enough]
        texts = [words[at[i]:at[i + 1]] for i in long_enough]
        items = [W.run_hashes(x, TERM_WORDS) for x in texts]
        self.runs = []
        # Words of each short item; 0 for others.
        self.whole = [len(item) if len(item) < SHORT_ITEM_WORDS else 0 for item in texts]
        for item, whole in zip(texts, self.whole):
            runs = W.run_hashes(item, whole or RUN)
            if whole:
                self.runs.append((runs, runs))
                continue
            cut = max(1, min(len(runs) - 1, round(len(runs) * (1 - ANSWER_SHARE))))
            self.runs.append((runs[:cut], runs[cut:]))
        lengths = np.array([len(x) for x in items], float)
        counts = [np.unique(x, return_counts=True) for x in items]
        all_terms = np.concatenate([c[0] for c in counts]) if items else np.zeros(0, np.uint64)
        self.terms, place, held_by = np.unique(all_terms, return_inverse=True, return_counts=True)
        rarity = np.log(1 + (len(items) - held_by + 0.5) / (held_by + 0.5))
        shares = [np.zeros(0)]
        # An item can't reach the threshold without one of its telling terms: its
        # rarest ones, without which the rest falls short.
        self.telling = np.zeros(len(self.terms) + 1, bool)
        start = 0
        for i, (found, n) in enumerate(counts):
            own = place[start:start + len(found)]
            start += len(found)
            weights = rarity[own] * n * (K1 + 1) / (n + K1 * (1 - B + B * lengths[i] / lengths.mean()))
            # Of an item longer than a step, some passage holds only a step's words.
            weights /= weights.sum() * min(1.0, STEP / lengths[i])
            shares.append(weights)
            order = np.argsort(held_by[own], kind="stable")
            spare = weights.sum() - score
            self.telling[own[order[:1 + np.searchsorted(np.cumsum(weights[order]), spare, "right")]]] = True
        by_term = np.argsort(place, kind="stable")
        holders = np.repeat(np.arange(len(items)), [len(found) for found, _ in counts])[by_term]
        weights = np.concatenate(shares)[by_term]
        starts = np.concatenate([[0], np.cumsum(held_by)]).astype(np.int64)
        blocks = np.flatnonzero((np.diff(place[by_term], prepend=-1) != 0) | (np.diff(holders // BLOCK_ITEMS, prepend=-1) != 0))
        most, block_most = (np.maximum.reduceat(weights, at) if len(weights) else weights for at in (starts[:-1], blocks))
        block_most = np.repeat(block_most, np.diff(blocks, append=len(weights)))
        self.starts, self.holders = array("q", starts.tobytes()), array("q", holders.astype(np.int64).tobytes())
        self.weights, self.most, self.block_most = (array("d", x.tobytes()) for x in (weights, most, block_most))
        self.known = np.zeros(1 << 20, bool)
        self.known[self.terms & np.uint64((1 << 20) - 1)] = True

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Each term's place among the index terms; the number of terms for others."""
        found = np.full(len(terms), len(self.terms))
        maybe = np.flatnonzero(self.known[terms & np.uint64((1 << 20) - 1)])
        place = np.searchsorted(self.terms, terms[maybe])
        place[place == len(self.terms)] = 0
        same = self.terms[place] == terms[maybe] if len(self.terms) else np.zeros(0, bool)
        found[maybe[same]] = place[same]
        return found

    def block_bound(self, term: int, k: int, block: int) -> float:
        """The term's largest weight in a block of items that its posting ``k`` doesn't lie behind."""
        k = bisect_left(self.holders, block * BLOCK_ITEMS, k, self.starts[term + 1])
        return self.block_most[k] if k < self.starts[term + 1] and self.holders[k] // BLOCK_ITEMS == block else 0.0

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items whose weights for these distinct terms reach the index's threshold.

        Cursors stand on each term's next item.  The first items at which the
        terms' largest weights could reach the threshold are skipped to; a block
        whose own maxima can't reach it is passed over whole.
        """
        least = self.score
        cursors = [(self.holders[self.starts[t]], t, self.starts[t]) for t in terms]
        heapq.heapify(cursors)
        found = []
        while cursors:
            behind, bound = [], 0.0
            while cursors and bound < least:
                behind.append(heapq.heappop(cursors))
                bound += self.most[behind[-1][1]]
            if bound < least:
                break
            pivot = behind[-1][0]
            while cursors and cursors[0][0] == pivot:
                behind.append(heapq.heappop(cursors))
            block = pivot // BLOCK_ITEMS
            if sum(self.block_bound(t, k, block) for _, t, k in behind) < least:
                # No item up to the next cursor or block can reach the threshold.
                target = min((block + 1) * BLOCK_ITEMS, cursors[0][0] if cursors else (block + 1) * BLOCK_ITEMS)
            elif behind[0][0] == pivot:
                score = sum(self.weights[k] for _, _, k in behind)
                if score >= least:
                    found.append((pivot, score))
                target = pivot + 1
            else:
                target = pivot
            for _, term, k in behind:
                k = bisect_left(self.holders, target, k, self.starts[term + 1])
                if k < self.starts[term + 1]:
                    heapq.heappush(cursors, (self.holders[k], term, k))
        return found

    def leaks(self, words: np.ndarray, places: np.ndarray, overlap: float) -> list[tuple[int, float, float, float]]:
        """Items found in one document, with score and overlap of question and answer."""
        told = np.unique(np.flatnonzero(self.telling[places]) // STEP)
        best: dict[int, float] = {}
        last = max(0, (len(words) - 1) // STEP - 1)
        for s in np.unique(np.clip(np.concatenate([told - 1, told]), 0, last)) * STEP:
            terms = np.unique(places[s:s + PASSAGE])
            for item, found in self.search(terms[terms < len(self.terms)].tolist()):
                best[item] = max(best.get(item, 0.0), found)
        if not best:
            return []
        runs = {n: np.unique(W.run_hashes(words, n or RUN)) for n in {self.whole[item] for item in best}}
        out = []
        for item, found in best.items():
            question, answer = (float(np.isin(part, runs[self.whole[item]]).mean()) for part in self.runs[item])
            if question >= overlap and answer >= overlap:
                out.append((self.item_ids[item], min(1.0, found), question, answer))
        return out


def benchmark_matches(docs: DataFrame, items: DataFrame, score: float = SCORE, overlap: float = OVERLAP) -> DataFrame:
    """Documents that hold benchmark items, one row per document row and item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id, item_id, score,
    question_overlap, answer_overlap``.  Null and empty texts match nothing, and
    neither do items of a single word, which have no answer.  Items of two to
    seven words match only as a whole.  An item that occurs twice in a
    document is reported once; repeated items with ids of their own are each
    reported.  Documents are read once and never shuffled.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    usable = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text IS NOT NULL").distinct()
    chars = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + int(chars // INDEX_CHARS)
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

    def matches(index: ItemIndex):
        def run(batches):
            for batch in batches:
                rows = []
                for first, data, offsets in W.text_blocks(plain_words(batch.column(1))):
                    words, at = W.hashed_words(data, offsets, within=W.LETTERS)
                    places = index.places(W.run_hashes(words, TERM_WORDS))
                    told = np.searchsorted(at, np.flatnonzero(index.telling[places]), "right") - 1
                    for i in np.unique(told):
                        a, b = at[i], at[i + 1]
                        rows += [(first + int(i), *leak) for leak in index.leaks(words[a:b], places[a:b - TERM_WORDS + 1], overlap)]
                at, *values = zip(*rows) if rows else [()] * 5
                yield pa.record_batch([batch.column(0).take(pa.array(at, pa.int64())), pa.array(values[0], pa.int64()),
                                       *(pa.array(v, pa.float64()) for v in values[1:])],
                                      names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        return run

    found = None
    for k in range(passes):
        part = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id").collect()
        one = texts.mapInArrow(matches(ItemIndex([r.item_id for r in part], [r.text for r in part], score)), schema)
        found = one if found is None else found.union(one)
    return found


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in the whole ``documents`` table."""
    return benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
