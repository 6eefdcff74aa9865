"""What each text filter removes, and how the filters overlap in every order.

Each filter has one stored table with the ids of the documents that fail it.
Anti joins with these tables give the survivors of every set of filters; since
the order inside a prefix doesn't change who survives it, 32 sets stand for all
120 orders of five filters.  Only documents that fail something are joined set
by set; the others survive everywhere and are counted once.
"""

from __future__ import annotations

from itertools import combinations, permutations
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import stored
from larder.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"

# Each filter's failure condition over the measurements of ``measure``.
CONDITIONS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "has_marks",
}
# The filter for texts that also stand in a document with a smaller id.
COPIES = "E"

COUNTS = ("documents", "good", "toxic")


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, what the filters measure, and a digest of each text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text"),
                        F.filter(F.split(text, SPACE), lambda word: word != "").alias("words"))
    return split.select(
        "doc_id", "part", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"), F.length("text").cast("long").alias("n_chars"),
        F.col("text").rlike("[#$%&*|]").alias("has_marks"), F.unhex(F.sha2("text", 256)).alias("digest"))


def _same_id(ids: DataFrame) -> tuple[DataFrame, Column]:
    """A table of ids under another name, and the join with it; null is an id like others."""
    return ids.select(F.col("doc_id").alias("other_id")), F.col("doc_id").eqNullSafe(F.col("other_id"))


def failing_copies(measured: DataFrame) -> DataFrame:
    """Ids of documents whose text also stands in a document with a smaller id.

    All but the first document of each text fail.  The firsts come from an
    aggregate, so a text that very many documents share is never gathered.
    """
    first = measured.groupBy("digest").agg(F.min(F.struct("doc_id"))["doc_id"].alias("other_id")).withColumnRenamed("digest", "first_digest")
    return measured.join(first, F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("digest") == F.col("first_digest")), "left_anti").select("doc_id")


def failing_ids(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The documents as ``doc_id, part``, and one stored table of failing ids per filter."""
    flags = [F.expr(condition).alias(name) for name, condition in CONDITIONS.items()]
    measured = stored(measure(docs).select("doc_id", "part", "digest", *flags))
    tables = {name: stored(measured.filter(name).select("doc_id").distinct()) for name in CONDITIONS}
    tables[COPIES] = stored(failing_copies(measured).distinct())
    return measured.select("doc_id", "part"), tables


def survivors(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """For every part and set of filters, the documents that pass all of the set.

    ``docs`` has ``doc_id``, ``part``, ``good`` and ``toxic`` (0 or 1 each).
    Returns ``part, filters`` (the set's names in order) and the sums ``documents,
    good, toxic``; combinations without survivors may be missing.
    """
    failed, same = _same_id(reduce(DataFrame.union, failing.values()).distinct())
    touched = stored(docs.join(failed, same, "left_semi"))
    sums = [F.count("*").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    names = sorted(failing)

    def passing(docs: DataFrame, name: str) -> DataFrame:
        ids, same_id = _same_id(failing[name])
        return docs.join(ids, same_id, "left_anti")

    def counted(left: dict[str, DataFrame]) -> DataFrame:
        """The survivors of several sets by part, worked out in one job."""
        return stored(reduce(DataFrame.unionByName, (rows.groupBy("part").agg(*sums).withColumn("filters", F.lit(chosen)) for chosen, rows in left.items())))

    counts = [counted({"": touched})]
    for place, name in enumerate(names):
        # All sets that begin with this filter, each from the one without its last filter.
        left = {name: stored(passing(touched, name))}
        for later in names[place + 1:]:
            left |= {chosen + later: passing(rows, later) for chosen, rows in left.items()}
        counts.append(counted(left))
    sets = ["".join(chosen) for size in range(len(names) + 1) for chosen in combinations(names, size)]
    clean = (docs.join(failed, same, "left_anti").groupBy("part").agg(*sums)
             .withColumn("filters", F.explode(F.array(*map(F.lit, sets)))))
    return reduce(DataFrame.unionByName, [*counts, clean]).groupBy("part", "filters").agg(*(F.sum(c).alias(c) for c in COUNTS))


def by_order(counts: DataFrame, names: list[str]) -> DataFrame:
    """The effect of every step of every order of the filters, from ``survivors``.

    ``names`` are single letters.  Returns one row per part, ``filter_order`` and
    ``step``: documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter but removed earlier), ``unique_fails`` (failing no other
    filter), removed ones that are good or toxic, and ``shapley``, the removals of
    the step's filter summed over all orders.
    """
    per_part = counts.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("filters", F.struct(*COUNTS)))).alias("left"))
    orders = F.explode(F.array(*(F.lit("".join(order)) for order in permutations(names))))
    steps = (per_part.select("part", "left", orders.alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step")))

    def letters(text: Column) -> Column:
        return F.array_join(F.array_sort(F.split(text, "")), "")

    def passing(filters: Column | str, count: str) -> Column:
        return F.coalesce(F.col("left")[filters][count], F.lit(0))

    everything = "".join(sorted(names))
    steps = steps.select(
        "*", F.substring("filter_order", F.col("step"), F.lit(1)).alias("filter"),
        letters(F.substring("filter_order", F.lit(1), F.col("step") - 1)).alias("before"),
        letters(F.substring("filter_order", F.lit(1), F.col("step"))).alias("after"))
    lost = {count: passing(F.col("before"), count) - passing(F.col("after"), count) for count in COUNTS}
    others = F.replace(F.lit(everything), F.col("filter"), F.lit(""))
    result = steps.select(
        "part", "filter_order", "step", "filter", passing(F.col("after"), "documents").alias("kept"), lost["documents"].alias("removed"),
        (passing(F.lit(""), "documents") - passing(F.col("filter"), "documents") - lost["documents"]).alias("redundant"),
        (passing(others, "documents") - passing(F.lit(everything), "documents")).alias("unique_fails"),
        lost["good"].alias("good_lost"), lost["toxic"].alias("toxic_lost"))
    return result.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``by_order`` for the filters of this module over whole texts.

    Needs ``doc_id``, ``text`` and ``lang`` of ``docs`` and ``doc_id``, ``quality``
    and ``toxic`` of ``labels``; other columns are ignored.  A null text counts as
    empty, a null language is the part ``''``.  Rows that repeat a ``doc_id`` count
    one by one, and all fail what one of them fails; a null id is an id like others
    and comes first.  Of repeated label rows, the highest values count.  Without
    documents there are no rows.
    """
    measured, failing = failing_ids(docs)
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).cast("int").alias("good"), F.max(F.col("toxic") == 1).cast("int").alias("toxic"))
    marked = stored(measured.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]))
    return by_order(survivors(marked, failing), sorted(failing))


def document_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the filters interact over the whole ``documents`` table."""
    return audit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
