"""Compress vectors to one small code per part, with exact nearest-entry search.

Vectors of integers are cut into equal parts, and each part is replaced by the
index of the nearest entry of its codebook.  The nearest entry is found by
Orchard's search: every entry has a list of all entries by distance from it.  A
part starts at one entry, walks that entry's list, jumps to the list of any
entry that is nearer, skips entries it has measured before, and stops where the
list is further away than twice the current distance: by the triangle
inequality nothing beyond can be nearer.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.storage import stored
from larder.sources.tables import read_table

PARTS = 16
# At most 64, so that the entries a part has measured fit the bits of one number.
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Vectors handled at once; bounds the arrays of a task whatever its batches hold.
BLOCK_ROWS = 4096


def neighbour_lists(codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry, all entries by squared distance from it, and those distances."""
    far = ((codebook[:, None, :] - codebook[None, :, :]) ** 2).sum(axis=2)
    order = np.argsort(far, axis=1, kind="stable")
    return order, np.take_along_axis(far, order, axis=1)


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each part's nearest entry and the squared distance to it.

    Of equally near entries the lowest index wins.  All parts search at the same
    time, each at its own place of its own list.
    """
    order, far = neighbour_lists(codebook)
    rows = np.arange(len(parts))
    best = np.zeros(len(parts), np.int64)
    error = ((parts - codebook[0]) ** 2).sum(axis=1)
    place = np.zeros(len(parts), np.int64)
    seen = np.ones(len(parts), np.uint64)
    while True:
        # Twice the distance is four times its square; an entry just there may still tie.
        going = place[rows] < len(codebook)
        rows = rows[going]
        rows = rows[far[best[rows], place[rows]] <= 4 * error[rows]]
        if not len(rows):
            return best, error
        entry = order[best[rows], place[rows]]
        place[rows] += 1
        bit = np.left_shift(np.uint64(1), entry.astype(np.uint64))
        new = (seen[rows] & bit) == 0
        at, entry = rows[new], entry[new]
        seen[at] |= bit[new]
        distance = ((parts[at] - codebook[entry]) ** 2).sum(axis=1)
        better = (distance < error[at]) | ((distance == error[at]) & (entry < best[at]))
        at = at[better]
        best[at], error[at], place[at] = entry[better], distance[better], 0


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is there and holds only finite numbers, as ``vec_id, vector, label``."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "label")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.filter(F.col("vector").isNotNull() & finite)


def _blocks(batch: pa.RecordBatch, size: int):
    """The batch's vectors of ``size`` numbers as whole numbers, in blocks: their rows and values."""
    column = batch.column(batch.schema.get_field_index("vector"))
    fits = np.flatnonzero(pc.equal(pc.list_value_length(column), size).to_numpy(zero_copy_only=False))
    for first in range(0, len(fits), BLOCK_ROWS):
        rows = fits[first:first + BLOCK_ROWS]
        numbers = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield rows, np.floor(numbers * SCALE).astype(np.int64).reshape(len(rows), PARTS, size // PARTS)


def first_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks that hold the parts of the vectors with the smallest ids, 64 at most.

    The shape is parts, entries, numbers in a part.  The vector with the smallest id
    sets the length of all; it must be a multiple of the number of parts.
    """
    rows = vectors.select("vec_id", "vector")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(1).collect()
    if not first:
        return np.zeros((PARTS, 0, 0), np.int64)
    size = len(first[0].vector)
    if size % PARTS:
        raise ValueError(f"vectors of {size} numbers can't be cut into {PARTS} equal parts")
    chosen = rows.filter(F.size("vector") == size).orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    numbers = np.array([r.vector for r in chosen]).reshape(len(chosen), PARTS, size // PARTS)
    return np.floor(numbers * SCALE).astype(np.int64).transpose(1, 0, 2)


def refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries moved to the mean, rounded down, of the parts nearest to them.

    Every task adds up its own parts first, so only a row for each entry leaves it.
    """
    parts, entries, width = codebooks.shape

    def run(batches):
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, values in _blocks(batch, parts * width):
                for p in range(parts):
                    found, _ = nearest(values[:, p], codebooks[p])
                    np.add.at(sums[p], found, values[:, p])
                    counts[p] += np.bincount(found, minlength=entries)
        used = np.argwhere(counts)
        yield pa.record_batch([pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(counts[counts > 0]),
                               pa.array(list(sums[counts > 0]), pa.list_(pa.int64()))], names=["part", "entry", "n", "total"])

    totals = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(width)]
    moved = vectors.select("vector").mapInArrow(run, "part long, entry long, n long, total array<long>").groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals)
    result = codebooks.copy()
    for row in moved.collect():
        result[row.part, row.entry] = [row[f"s{i}"] // row.n for i in range(width)]
    return result


def fit(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of ``whole_vectors`` after some rounds; their size doesn't grow with the data."""
    codebooks = first_codebooks(vectors)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = refined(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every vector: a byte per part, and the squared distances' sum.

    A vector of another length than the codebooks' has a null code and error.
    """
    parts, _, width = codebooks.shape
    kind = vectors.schema["label"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            codes = np.zeros((batch.num_rows, parts), np.uint8)
            errors, missing = np.zeros(batch.num_rows, np.int64), np.ones(batch.num_rows, bool)
            for rows, values in _blocks(batch, parts * width):
                missing[rows] = False
                for p in range(parts):
                    codes[rows, p], distance = nearest(values[:, p], codebooks[p])
                    errors[rows] += distance
            code = pa.array([None if gone else c.tobytes() for gone, c in zip(missing, codes)], pa.binary())
            yield pa.record_batch([batch.column(0), batch.column(2), code, pa.array(errors, mask=missing)], names=["vec_id", "label", "code", "error"])

    return vectors.mapInArrow(run, f"vec_id long, label {kind}, code binary, error long")


def decode(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([codebooks[p, entry] for p, entry in enumerate(code)]) / SCALE


def codebook_digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def compressed(vectors: DataFrame) -> DataFrame:
    """Every vector's code and error, its label's error and a digest of the codebooks.

    Needs ``vec_id``, ``embedding`` and ``label`` and ignores other columns.  Rows
    whose vector is null or holds a null or non-finite number drop out; repeated
    rows each get their row, and a null label is a label of its own.  Numbers must
    stay below four million in size.  An empty table gives no rows.
    """
    whole = whole_vectors(vectors)
    codebooks = fit(whole)
    # Stored, so that the join with the labels' sums can split a very common label.
    coded = stored(encode(whole, codebooks))
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table."""
    return compressed(read_table(spark, sf_dir, "embeddings"))
