"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct runs of five lower-cased words.  Of each
set's minima, the first 128 give 32 band keys for finding candidates.  Texts
that share a band key keep only the lowest two bits of each of 512 minima,
packed into sixteen longs.  Candidates' packed bits are compared with
``bit_count``, corrected for chance agreement, and what remains is confirmed on
the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import words as W
from larder.llm.storage import shuffles_freed
from larder.operators.graph import components
from larder.session import ensure_checkpoint_dir
from larder.sources.tables import read_table

BANDS, ROWS = 32, 4
MINIMA, BITS = 512, 2
# A pair goes on to the exact test when its estimated similarity is at most this
# far below the threshold: over four standard errors of 512 two-bit minima.
MARGIN = 0.1
# Members of a bucket's largest component that each other member is compared with.
LEADERS = 8
# Members of a bucket up to which all its pairs are compared.
CROWDED = 32

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32)
SIGNATURE_LONGS = MINIMA * BITS // 64


def shingle_set(words: np.ndarray, runs: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of a document's runs of ``n`` words.

    ``words`` are the hashes of its words and ``runs`` those of its runs.  A
    document of fewer words is one run; one without words has none.
    """
    if len(words) >= n:
        return np.unique(runs)
    return W.run_hashes(words, len(words)) if len(words) else np.zeros(0, np.uint64)


def _sets(texts: pa.Array, n: int):
    for _, data, offsets in W.text_blocks(texts):
        words, at = W.hashed_words(data, offsets, lower=True)
        runs = W.run_hashes(words, n)
        for a, b in zip(at[:-1], at[1:]):
            yield shingle_set(words[a:b], runs[a:max(a, b - n + 1)], n)


def minima(shingles: np.ndarray, functions: int) -> np.ndarray:
    """The smallest value of each of the first hash functions over a set."""
    low = shingles.astype(np.uint32)
    found = np.full(functions, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(found, (low[i:i + 1024] * _FACTORS[:functions] + _SHIFTS[:functions]).min(axis=1), out=found)
    return found


def low_bits(low: np.ndarray) -> np.ndarray:
    """The bits of minima that a signature keeps.

    The hash functions pass on whether two shingles agree in their own lowest
    bits, so minima are scrambled first; otherwise two different shingles would
    agree under all functions or under none.
    """
    return W.mix(low.astype(np.uint64)) & np.uint64(2**BITS - 1)


def band_keys(low: np.ndarray) -> np.ndarray:
    """One key for each band of a set's first minima."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for r in range(ROWS):
        keys = W.mix(keys * np.uint64(0x9E3779B97F4A7C15) + low[r:BANDS * ROWS:ROWS])
    return keys


def _lists(values: list[np.ndarray]) -> pa.Array:
    at = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)))


def _profiles(n: int):
    """Size, fingerprint and band keys of each document's set."""

    def run(batches):
        for batch in batches:
            sizes, contents, bands = [], [], []
            for s in _sets(batch.column(1), n):
                sizes.append(len(s))
                contents.append(np.add.reduce(s))
                bands.append(band_keys(minima(s, BANDS * ROWS)))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(W.mix(np.array(contents, np.uint64)).view(np.int64)),
                                   _lists(bands)], names=["doc_id", "n_shingles", "content", "bands"])

    return run


def _signatures(n: int):
    """Full set, packed signature and band keys of each text."""
    places = (np.arange(MINIMA) * BITS % 64).astype(np.uint64)

    def run(batches):
        for batch in batches:
            for first, _, offsets in W.text_blocks(batch.column(1)):
                sets = list(_sets(batch.column(1).slice(first, len(offsets) - 1), n))
                low = np.array([minima(s, MINIMA) for s in sets])
                packed = (low_bits(low) << places).reshape(len(sets), SIGNATURE_LONGS, -1)
                yield pa.record_batch([batch.column(0).slice(first, len(sets)), _lists(sets), _lists(list(np.bitwise_or.reduce(packed, axis=2))),
                                       _lists([band_keys(x) for x in low])], names=["content", "shingles", "signature", "bands"])

    return run


def estimated_similarity(left: str, right: str) -> Column:
    """Jaccard similarity from two packed signatures, corrected for equal bits by chance."""
    def differing(a: Column, b: Column) -> Column:
        # The lowest bit of each two-bit field tells whether the field differs.
        x = a.bitwiseXOR(b)
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    differ = F.aggregate(F.zip_with(left, right, differing), F.lit(0), lambda total, n: total + n)
    by_chance = 2.0 ** -BITS
    return ((1 - differ / MINIMA) - by_chance) / (1 - by_chance)


def crowd_pairs(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a crowd that can be linked, except within a component.

    ``crowds`` has distinct rows of ``largest`` (the crowd, named by its largest
    component), ``content`` and ``component``.  Every text is taken as its
    difference from one member of the largest component, the pivot.  Two texts
    are linked if their differences from each other are few, so what they do not
    share with the pivot must largely be the same.  A text outside that
    component is far from the pivot, and the farther two texts are from it, the
    more differences they must share.  All but that many of a text's differences,
    rarest first, then hold a shared one, and only those are joined, for each
    level of distance of its partners.  No link is lost.
    """
    apart, alike = 100 - percent, 100 + percent
    pivots = (crowds.filter("component = largest").groupBy("largest").agg(F.min_by("content", F.xxhash64("content")).alias("pivot"))
              .join(sets.select(F.col("content").alias("pivot"), F.col("shingles").alias("center")), "pivot"))
    texts = (crowds.join(sets.select("content", "shingles"), "content").join(pivots, "largest")
             .withColumn("edits", F.concat(F.array_except("shingles", "center"), F.array_except("center", "shingles")))
             # Linked texts x and y share at least (x.excess + y.excess) / (2 * alike) edits.
             .withColumn("excess", alike * F.size("edits") - apart * F.size("shingles"))
             .withColumn("outside", F.col("component") != F.col("largest"))
             .withColumn("beside", F.col("excess") <= apart * F.size("center"))
             .select("largest", "content", "component", "pivot", "edits", "excess", "outside", "beside").checkpoint())
    texts = texts.withColumn("far", F.col("outside") & ~F.col("beside")).withColumn("level", F.floor(8 * F.log2(F.size("edits") + F.lit(1.0))))
    edits = texts.select("largest", "content", F.explode("edits").alias("edit"))
    common = edits.groupBy("largest", "edit").agg(F.count("*").alias("texts")).filter("texts > 1")
    shared = (edits.join(common, ["largest", "edit"]).groupBy("largest", "content")
              .agg(F.array_sort(F.collect_list(F.struct("texts", "edit"))).alias("shared")))
    ranked = texts.drop("edits").join(shared, ["largest", "content"]).checkpoint()

    def rarest(rows: DataFrame, partners: DataFrame) -> DataFrame:
        levels = partners.groupBy("largest", F.col("level").alias("partner")).agg(F.min("excess").alias("least"))
        needed = F.greatest(F.lit(1), F.ceil((F.col("excess") + F.col("least")) / (2 * alike)))
        first = F.slice("shared", F.lit(1), F.greatest(F.lit(0), F.size("shared") + 1 - needed).cast("int"))
        return (rows.join(levels, "largest")
                .select("largest", "content", "component", "far", "excess", "level", "partner", F.size("shared").alias("total"),
                        F.posexplode(first["edit"]).alias("at", "edit")))

    x, y = rarest(ranked.filter("far"), ranked).alias("x"), rarest(ranked, ranked.filter("far")).alias("y")
    # The first edit that a linked pair shares leaves room for all others that it must share.
    room = F.least(F.col("x.total") - F.col("x.at"), F.col("y.total") - F.col("y.at"))
    pairs = x.join(y, (2 * alike * room >= F.col("x.excess") + F.col("y.excess")) & (F.col("x.largest") == F.col("y.largest")) & (F.col("x.edit") == F.col("y.edit"))
                   & (F.col("x.level") == F.col("y.partner")) & (F.col("x.partner") == F.col("y.level"))
                   & (F.col("x.component") != F.col("y.component")) & (~F.col("y.far") | (F.col("x.content") < F.col("y.content"))))
    return (pairs.select(F.col("x.content").alias("x"), F.col("y.content").alias("y"))
            .union(texts.filter("outside AND beside").select("content", "pivot"))
            .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")))


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.75) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of ``threshold`` or more.

    Needs the columns ``doc_id`` and ``text`` and ignores others.  Returns one
    row per input row: ``doc_id, n_shingles, component_id, kept``, where
    ``component_id`` is the smallest ``doc_id`` reachable over links and
    ``kept`` marks that document.  Null, empty and blank texts have no shingles
    and are linked with nothing.  Rows that repeat a ``doc_id`` each get their
    row; a null ``doc_id`` never stands for a group of others.

    Equal sets collapse to one node before candidates are sought.  In a bucket of
    equal band keys, nodes outside the largest component so far are first
    compared with a few of its members, each by its best estimate, and then with
    a few others.  Those still outside are compared with all others of a small bucket.  In a
    large one, ``crowd_pairs`` leaves out the pairs whose edits have too little in common.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    with shuffles_freed(docs.sparkSession):
        return _groups(docs, words, threshold)


def _groups(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    percent = round(100 * threshold)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = texts.mapInArrow(_profiles(words), "doc_id long, n_shingles long, content long, bands array<long>").checkpoint()
    nodes = (profiles.filter("n_shingles > 0").groupBy("content")
             .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))
    keys = nodes.select(F.explode("bands").alias("key"), "content", "doc_id")
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1").select("key")
    buckets = keys.join(shared, "key").checkpoint()

    # Sets and signatures are made only for texts that share a bucket with another.
    wanted = buckets.filter("doc_id IS NOT NULL").select("doc_id", "content").distinct()
    sets = (texts.join(wanted, "doc_id").select("content", "text")
            .mapInArrow(_signatures(words), "content long, shingles array<long>, signature array<long>, bands array<long>").dropDuplicates(["content"]).checkpoint())
    sketch = sets.select("content", F.struct(F.size("shingles").alias("n"), "signature").alias("sketch"))
    marked = sets.select("content", F.struct(F.size("shingles").alias("n"), "signature", F.transform(
        "bands", lambda b: b.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("bands")).alias("sketch"))
    placed = buckets.select("key", "content", F.col("content").alias("component"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("content").alias("x"), F.col("shingles").alias("xs"))
        right = sets.select(F.col("content").alias("y"), F.col("shingles").alias("ys"))
        common = F.size(F.array_intersect("xs", "ys"))
        return (pairs.join(left, "x").join(right, "y")
                .filter(100 * common >= percent * (F.size("xs") + F.size("ys") - common)).select("x", "y"))

    estimate = estimated_similarity("a.sketch.signature", "b.sketch.signature")
    plausible = ((100 * F.least("a.sketch.n", "b.sketch.n") >= percent * F.greatest("a.sketch.n", "b.sketch.n"))
                 & (estimate >= threshold - MARGIN))
    links = None
    for turn, last in enumerate((False, False, True)):
        sizes = placed.groupBy("key", "component").agg(F.count("*").alias("members"))
        largest = (sizes.groupBy("key").agg(F.max_by("component", F.struct("members", F.xxhash64("component"))).alias("largest"),
                                            F.count("*").alias("parts"), F.sum("members").alias("size"))
                   .filter("parts > 1").select("key", "largest", "size"))
        mixed = placed.join(largest, "key").checkpoint()
        outside = mixed.filter("component != largest")
        if last:
            # A pair counts in the first band that both share, and there once.
            common = F.array_position(F.zip_with("a.sketch.bands", "b.sketch.bands", lambda x, y: x == y), True)
            here = F.get("a.sketch.bands", (common - 1).cast("int")) == F.col("a.key").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")
            small = F.col("size") <= CROWDED
            pairs = (outside.filter(small).join(marked, "content").alias("a")
                     .join(mixed.filter(small).join(marked, "content").alias("b"),
                           (F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component")) & plausible & here)
                     .select(F.least("a.content", "b.content").alias("x"), F.greatest("a.content", "b.content").alias("y")))
            crowds = mixed.filter(~small).select("largest", "content", "component").distinct()
            pairs = pairs.union(crowd_pairs(crowds, sets, percent)).distinct()
        else:
            chosen = [F.min_by("content", F.xxhash64("content", F.lit(turn * LEADERS + i))) for i in range(LEADERS)]
            leaders = (mixed.filter("component = largest").groupBy("key").agg(F.array_distinct(F.array(*chosen)).alias("leaders"))
                       .select("key", F.explode("leaders").alias("y")))
            pairs = (outside.join(leaders, "key").select(F.col("content").alias("x"), "y").distinct()
                     .join(sketch.alias("a"), F.col("x") == F.col("a.content")).join(sketch.alias("b"), F.col("y") == F.col("b.content"))
                     .filter(plausible).groupBy("x").agg(F.max_by("y", estimate).alias("y")))
        found = confirmed(pairs)
        links = (found if links is None else links.union(found)).checkpoint()
        found = components(links).withColumnRenamed("node", "content")
        placed = (buckets.select("key", "content").join(found, "content", "left")
                  .withColumn("component", F.coalesce("component", "content")))

    rows = (profiles.select("doc_id", "n_shingles", "content").join(found, "content", "left")
            .withColumn("component", F.coalesce("component", "content")))
    smallest = rows.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return (rows.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", component_id.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
