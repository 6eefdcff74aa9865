"""Quality rules as a ledger of failure bits, judged later by versioned policies.

``ledger`` evaluates every rule once per document and stores the measurements
and one bit for each failed rule.  A policy is only a set of rules, so a new
version, or what each rule of a policy costs, is worked out from the stored bits
without reading a text again.  Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# Each rule's condition over the measurements; its place gives its bit, so rules
# are only ever added at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 15 * n_words",
    "shouting": "10 * n_capitals > 3 * word_chars",
}

POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "repeated_lines", "long_words", "shouting"),
}


def measure(docs: DataFrame, carry: str = "doc_id") -> DataFrame:
    """The column ``carry`` and the counts that the rules use, one row per input row.

    ``word_chars`` are the characters in words, ``n_lines`` the lines that hold
    a word, ``n_dup_lines`` those equal to an earlier one, ``n_repeat_words`` the
    words inside runs of three words found more than once, and ``n_capitals``
    the capital letters.  A null text counts as
    empty, and an empty text has zero of everything.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(carry, text.alias("text")).select(
        carry, "text",
        F.filter(F.split("text", SPACE + "+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    word = lambda i: F.get("words", i)
    runs = F.when(F.size("words") >= 3, F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2))))
    counted = split.select(
        carry, F.size("words").cast("long").alias("n_words"), runs.alias("runs"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    # Sorted by hash, equal runs are neighbours; each stage is a column of its own,
    # so that it is worked out once a document.
    placed = counted.withColumn("placed", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: F.coalesce(F.get("placed", k)["h"] == x["h"], F.lit(False))
    starts = placed.withColumn("starts", F.sort_array(F.transform(
        F.filter("placed", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])))
    # A run adds the words that the run before it has not covered.
    covered = F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                          lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")))
    return (starts.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("long"))
            .drop("runs", "placed", "starts"))


def ledger(docs: DataFrame, carry: str = "doc_id") -> DataFrame:
    """The measurements of every document and ``failures``, one bit per failed rule.

    Needs ``doc_id`` and ``text`` and ignores other columns; repeated rows each
    get their row.
    """
    bits = [F.when(F.expr(condition), F.lit(1 << place)).otherwise(0) for place, condition in enumerate(RULES.values())]
    entries = measure(docs, carry).withColumn("failures", reduce(Column.bitwiseOR, bits).cast("long"))
    # A filter on the ledger must not be pushed into the measurements, where it would
    # repeat them for every word; it can't pass a generated row.
    return entries.select(F.inline(F.array(F.struct(*entries.columns))))


def policy_mask(policy: str) -> int:
    places = {name: place for place, name in enumerate(RULES)}
    return sum(1 << places[name] for name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row has no failure that the policy counts."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def keep_passing(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs`` whose text passes a policy, with all their columns."""
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), "text")
    return ledger(whole, "row").filter(passes(policy)).select("row.*")


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy rejects, and what only it rejects.

    Ledger rows are first counted by their failure bits, of which there are at
    most two to the number of rules, whatever the number of documents.  Returns
    ``rule, rejected, rejected_only_by_it``.
    """
    patterns = (entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("failed"))
                .agg(F.count("*").alias("documents")))
    places = list(RULES)
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << places.index(name)).cast("long").alias("bit"))
                                for name in POLICIES[policy])))
    has = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("failed", "documents", rules.alias("r")).groupBy("r.rule")
            .agg(F.coalesce(F.sum(F.when(has, F.col("documents"))), F.lit(0)).alias("rejected"),
                 F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("documents"))), F.lit(0)).alias("rejected_only_by_it")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict for the whole ``documents`` table."""
    return ledger(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures", "n_lines", "n_capitals")
