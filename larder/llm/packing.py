"""Pack tokenised documents into sequences of fixed length by length patterns.

Only the histogram of piece lengths, which has at most as many bins as a sequence
has tokens, reaches the driver.  There few-document patterns that fill a
sequence are enumerated, their repeat counts are fitted to the histogram by
non-negative least squares and rounded down, and what is left is packed best
fit.  The plan names runs of ranks within each length, so documents find their
sequence and place by looking up their own rank.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import stored
from larder.session import ensure_checkpoint_dir
from larder.sources.tables import read_table

CAPACITY = 2048
SEPARATOR = 0
FIT_ROUNDS = 300
# Partners tried for each length when patterns are enumerated.
PARTNERS = 12
# Pieces of one length are numbered in groups of about this many.
GROUP_ROWS = 250_000

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Blanks from this length on.
LONG_BLANK = 50_000
_LONG_BLANK = re.compile(r"(?<!\s)\s{%d}" % LONG_BLANK)


@cache
def byte_level_encoder(path: str):
    """A function from a text to its ids by a byte-level BPE ``tokenizer.json``.

    The ids equal those of the ``tokenizers`` library without its template, so
    a special token written out in a text gets its own id.  This implementation is
    several times faster, but can't take very long blanks; texts with those go
    through the library itself.
    """
    import tiktoken
    from tokenizers import Tokenizer
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    # Byte-level vocabularies write the bytes that don't print as characters from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    plain = Tokenizer.from_file(path)

    def encode(text: str) -> list[int]:
        if len(text) > LONG_BLANK and _LONG_BLANK.search(text):
            return plain.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all", disallowed_special=())

    return encode


def pieces_of(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise each text, end it with a separator and cut only what is too long.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for, the
    token ids.  Of a text longer than a sequence, the first piece takes what
    the full ones leave.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
                       + [("ids", pa.list_(pa.int32()))] * with_ids)

    def run(batches):
        encode = byte_level_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for doc_id, text in zip(batch.column(0).slice(at, 500).to_pylist(), batch.column(1).slice(at, 500).to_pylist()):
                    ids = np.array([*encode(text or ""), SEPARATOR], "<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        rows.append((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()), ids[a:b])[:5 + with_ids])
                yield pa.record_batch([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def _largest_up_to(present: np.ndarray, capacity: int) -> np.ndarray:
    """For each room, the largest present length that fits, or zero."""
    largest = np.zeros(capacity + 1, int)
    largest[present] = present
    return np.maximum.accumulate(largest)


def fitted_patterns(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of up to four lengths with whole repeat counts that fit the histogram."""
    capacity = len(histogram) - 1
    present = np.flatnonzero(histogram)
    fits = _largest_up_to(present, capacity)
    found = set()
    for first in present[::-1]:
        room = capacity - first
        partners = present[:np.searchsorted(present, min(first, room), "right")]
        for second in {0, fits[room], *partners[np.linspace(0, len(partners) - 1, min(PARTNERS, len(partners))).astype(int)]}:
            third = fits[room - second]
            fourth = fits[room - second - third]
            if first + second + third + fourth == capacity:
                found.add(tuple(sorted((int(first), int(second), int(third), int(fourth)), reverse=True)))
    if not found:
        return []
    patterns = np.array(sorted(found))
    target = histogram.astype(float)
    target[0] = 0

    def lengths_used(counts):
        used = np.bincount(patterns.ravel(), np.repeat(counts, 4), capacity + 1)
        used[0] = 0
        return used

    # Multiplicative updates keep every count non-negative and never raise the error.
    counts = np.ones(len(patterns))
    pull = target[patterns].sum(axis=1)
    for _ in range(FIT_ROUNDS):
        counts *= pull / np.maximum(lengths_used(counts)[patterns].sum(axis=1), 1e-12)
    left, plan = histogram.copy(), []
    for i in np.argsort(-counts):
        lengths = [int(x) for x in patterns[i] if x]
        repeats = min(int(counts[i]), *(int(left[x]) // lengths.count(x) for x in lengths))
        if repeats > 0:
            plan.append((lengths, repeats))
            for x in lengths:
                left[x] -= repeats
    return plan


def best_fit_patterns(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Fill sequences from the longest piece down, each time with the longest that fits.

    A filled sequence repeats as often as its lengths last, so the steps depend
    on the number of lengths, not on that of documents.
    """
    left, plan, capacity = histogram.copy(), [], len(histogram) - 1
    while (present := np.flatnonzero(left)).size:
        rest, room, lengths = left.copy(), capacity, []
        while (fit := np.searchsorted(present, room, "right")) and room:
            length = int(present[fit - 1])
            if not rest[length]:
                present = np.delete(present, fit - 1)
                continue
            lengths.append(length)
            rest[length] -= 1
            room -= length
        repeats = min(int(left[x]) // lengths.count(x) for x in set(lengths))
        plan.append((lengths, repeats))
        for x in lengths:
            left[x] -= repeats
    return plan


def plan_sequences(histogram: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of ranks within each length, with the first sequence and the place they take."""
    fitted = fitted_patterns(histogram)
    left = histogram.copy()
    for lengths, repeats in fitted:
        for x in lengths:
            left[x] -= repeats
    ranks, sequence, rows = np.zeros(len(histogram), int), 0, []
    for lengths, repeats in fitted + best_fit_patterns(left):
        offset = 0
        for x in lengths:
            rows.append((x, ranks[x], sequence, offset))
            ranks[x] += repeats
            offset += x
        sequence += repeats
    columns = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return dict(zip(("length", "rank", "sequence", "offset"), columns))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Every row is placed, repeated ones too; sequences have no gaps.  An empty
    table gives an empty result.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = pieces.checkpoint()
    groups = 1 + pieces.count() // GROUP_ROWS
    placed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = placed.groupBy("length", "part").agg(F.count("*").alias("members")).checkpoint()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("members").alias("members")).collect():
        histogram[row.length] = row.members
    plan = plan_sequences(histogram)
    before = F.sum("members").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = placed.withColumn("number", number).join(starts, ["length", "part"]).withColumn("rank", (F.col("number") + F.col("before")).cast("long"))
    kept = pieces.columns

    def look_up(batches):
        # Lengths and ranks become one sorted key.
        width = int(histogram.max()) + 1
        keys = plan["length"] * width + plan["rank"]
        for batch in batches:
            rank = batch.column(len(kept)).to_numpy()
            row = np.searchsorted(keys, batch.column(kept.index("length")).to_numpy() * width + rank, "right") - 1
            yield pa.record_batch([*batch.columns[:len(kept)], pa.array(plan["sequence"][row] + rank - plan["rank"][row]), pa.array(plan["offset"][row])],
                                  names=[*kept, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*kept, "rank").mapInArrow(look_up, schema + ", sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack documents; null texts count as empty and hold one separator.

    The folder of tokenizer files defaults to ``TOKENIZER_DIR``.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    if not with_ids:
        return pack(pieces_of(docs, tokenizer))
    # The ids stay where they are while the rest is packed, and join it by a number of their own.
    pieces = stored(pieces_of(docs, tokenizer, with_ids=True).withColumn("row", F.monotonically_increasing_id()))
    return pack(pieces.drop("ids")).join(pieces.select("row", "ids"), "row").drop("row")


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into training sequences."""
    return packed_documents(read_table(spark, sf_dir, "documents"))
