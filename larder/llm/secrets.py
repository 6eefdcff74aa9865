"""Find secrets in texts: assigned ones, known forms, and strings that look random.

Besides three plain patterns, every long run of token characters is tested for
randomness.  The smallest alphabet that holds it is taken as its encoding, and
three tests ask whether its characters could be drawn evenly from it: how often
each occurs, how often high and low ones alternate, and whether neighbours are
correlated.  Short ordinary strings can pass by chance.  So for every tested
string, equally long ones are made from the ordinary words around it and take
the same tests; how many of those pass shows how many of the finds in the same
encoding and range of lengths are false, and sets the bar there.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import stored
from larder.sources.tables import read_table

# In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_KEYWORDS = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS = 8, 16

# Shortest string tested for randomness.
MIN_RANDOM = 20
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{%d,}+={0,2}" % MIN_RANDOM)

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# Alphabets from the smallest to the largest; the first that holds a string is its encoding.
ALPHABETS = {
    "hex": _DIGITS + "abcdef",
    "HEX": _DIGITS + "ABCDEF",
    "lower": _LOWER,
    "UPPER": _LOWER.upper(),
    "base32": _LOWER.upper() + "234567",
    "base36": _DIGITS + _LOWER,
    "BASE36": _DIGITS + _LOWER.upper(),
    "alphanumeric": _LOWER.upper() + _LOWER + _DIGITS,
    "base64": _LOWER.upper() + _LOWER + _DIGITS + "+/",
    "base64url": _LOWER.upper() + _LOWER + _DIGITS + "-_",
}
_SETS = {name: frozenset(alphabet) for name, alphabet in ALPHABETS.items()}
_VALUES = {name: np.zeros(128, np.int64) for name in ALPHABETS}
for _name, _alphabet in ALPHABETS.items():
    _VALUES[_name][[ord(c) for c in _alphabet]] = np.arange(len(_alphabet))

# Scores are whole steps from 0 to this.
STEPS = 100
# Ordinary strings made for every tested one; enough for a single find to count.
COUNTERPARTS = 24
# Share of false finds that is accepted in each encoding and range of lengths.
FALSE_SHARE = 0.05


def _above(z: np.ndarray) -> np.ndarray:
    """The chance that a standard normal value exceeds each ``z``."""
    return np.array([math.erfc(x / math.sqrt(2)) / 2 for x in z])


def randomness(values: np.ndarray, size: int) -> np.ndarray:
    """How well each row of values from 0 up to ``size`` fits an even random draw, from 0 to 1.

    The smallest p-value of the three tests, corrected for there being three.
    """
    rows, n = values.shape
    counts = np.bincount((values + size * np.arange(rows)[:, None]).ravel(), minlength=rows * size).reshape(rows, size)
    chi = ((counts - n / size) ** 2).sum(axis=1) * size / n
    # The cube root of a chi-squared value over its degrees of freedom is nearly normal.
    spread = 2 / (9 * (size - 1))
    even = _above((np.cbrt(chi / (size - 1)) - 1 + spread) / math.sqrt(spread))
    high = 2 * values >= size
    changes = (high[:, 1:] != high[:, :-1]).sum(axis=1)
    runs = 2 * _above(abs(changes - (n - 1) / 2) / math.sqrt((n - 1) / 4))
    centred = values - values.mean(axis=1, keepdims=True)
    total = (centred ** 2).sum(axis=1)
    serial = np.where(total > 0, (centred[:, 1:] * centred[:, :-1]).sum(axis=1) / np.where(total > 0, total, 1), 1)
    neighbours = 2 * _above(abs(serial + 1 / n) * math.sqrt(n))
    return np.minimum(1, 3 * np.minimum(np.minimum(even, runs), neighbours))


def encoding(token: str) -> str | None:
    """The smallest alphabet that holds a string without its padding; none for mere numbers."""
    found = set(token.rstrip("="))
    if found <= set(_DIGITS):
        return None
    return next((name for name, letters in _SETS.items() if found <= letters), None)


def scores(strings: list[str], kind: str) -> list[int]:
    """The randomness of equally long strings in an encoding, as whole steps."""
    codes = np.frombuffer("".join(strings).encode(), np.uint8).reshape(len(strings), -1)
    return (randomness(_VALUES[kind][codes], len(ALPHABETS[kind])) * STEPS).astype(int).tolist()


def length_range(n: int) -> int:
    """Lengths fall in ranges that each reach a fifth further than the one before."""
    return int(math.log(n) / math.log(1.2))


class _OrdinaryText:
    """Strings of wanted length and alphabet made from a text's own words."""

    def __init__(self, text: str):
        self.text = _TOKEN.sub(" ", text)
        self.letters: dict[str, str] = {}

    def take(self, kind: str, n: int, place: int) -> list[str]:
        """Strings of ``n`` letters spread over the text; none if it has too few letters."""
        if kind not in self.letters:
            lower, upper = kind in ("hex", "lower", "base36"), kind in ("HEX", "UPPER", "base32", "BASE36")
            text = self.text.lower() if lower else self.text.upper() if upper else self.text
            self.letters[kind] = re.sub(f"[^{re.escape(ALPHABETS[kind])}]+", "", text)
        letters = self.letters[kind]
        starts = len(letters) - n + 1
        return [letters[at:at + n] for at in ((place + i * starts // COUNTERPARTS) % starts for i in range(min(COUNTERPARTS, starts)))]


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Assigned secrets, access ids and long hex strings, by start and then kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def tested_strings(text: str, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str, int, list[int]]]:
    """Start, end, encoding and score of every string tested, and its counterparts' scores.

    Strings inside a known span are left out.
    """
    ordinary, at, reach = None, 0, -1
    for m in _TOKEN.finditer(text):
        start, end = m.span()
        while at < len(known) and known[at][0] <= start:
            reach = max(reach, known[at][1])
            at += 1
        kind = encoding(m.group()) if end > reach else None
        if kind is None:
            continue
        ordinary = ordinary or _OrdinaryText(text)
        token = m.group().rstrip("=")
        own, *others = scores([token, *ordinary.take(kind, len(token), start)], kind)
        yield start, end, kind, own, others


_SPAN = "array<struct<start:int,end:int,kind:string>>"
_TESTED = "array<struct<start:int,end:int,encoding:string,lengths:int,score:int,ordinary:array<int>>>"


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, the plain spans and the tested strings of every text."""
    plain_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    tested_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("encoding", pa.string()),
                                      ("lengths", pa.int32()), ("score", pa.int32()), ("ordinary", pa.list_(pa.int32()))]))

    def run(batches):
        for batch in batches:
            plain, tested = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = plain_spans(text)
                plain.append([dict(zip(("start", "end", "kind"), s)) for s in spans])
                tested.append([{"start": a, "end": b, "encoding": kind, "lengths": length_range(b - a), "score": s, "ordinary": o}
                               for a, b, kind, s, o in tested_strings(text, spans)])
            yield pa.record_batch([batch.column(0), pa.array(plain, plain_type), pa.array(tested, tested_type)], names=["doc_id", "plain", "tested"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id long, plain {_SPAN}, tested {_TESTED}")


def bars(scanned: DataFrame) -> DataFrame:
    """The lowest score that counts as random, by ``encoding`` and range of ``lengths``.

    At each score, the share of ordinary strings that reach it, with one more added
    to be safe, stands for the share of tested ones that reach it by chance.  The bar is the lowest score from which
    on at most ``FALSE_SHARE`` of the finds are false; ranges without one have no
    row.  The result has at most one row for each encoding and range, however many
    texts there are.
    """
    tests = scanned.select(F.explode("tested").alias("t")).select("t.encoding", "t.lengths", F.explode(F.concat(
        F.array(F.struct(F.col("t.score").alias("score"), F.lit(1).alias("found"))),
        F.transform("t.ordinary", lambda s: F.struct(s.alias("score"), F.lit(0).alias("found"))))).alias("e"))
    counts = (tests.groupBy("encoding", "lengths", F.col("e.score").alias("score"))
              .agg(F.sum("e.found").alias("found"), F.sum(1 - F.col("e.found")).alias("ordinary")))
    group = Window.partitionBy("encoding", "lengths")
    higher = group.orderBy(F.desc("score"))
    reached = counts.select("encoding", "lengths", "score", F.sum("found").over(higher).alias("finds"), F.sum("ordinary").over(higher).alias("chance"),
                            F.sum("found").over(group).alias("tested"), F.sum("ordinary").over(group).alias("made"))
    false_finds = (F.col("chance") + 1) * F.col("tested") / (F.col("made") + 1)
    return (reached.filter((F.col("score") >= 1) & (F.col("finds") > 0) & (false_finds <= FALSE_SHARE * F.col("finds")))
            .groupBy("encoding", "lengths").agg(F.min("score").alias("bar")))


def secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets of every text, one row per input row.

    Needs ``doc_id`` and ``text`` and ignores other columns; a null text counts as
    empty, and an empty table gives no rows.  Returns ``doc_id`` and the ``plain``
    and ``random`` spans, each as an array of ``start, end, kind`` in code points
    with the end exclusive.
    """
    scanned = stored(scan(docs))
    # At most ten encodings times the ranges up to the longest text: a few hundred entries.
    bar = bars(scanned).agg(F.map_from_entries(F.collect_list(F.struct(F.struct("encoding", "lengths"), "bar"))).alias("bars")).first().bars
    limits = F.create_map(*(x for (kind, lengths), least in bar.items() for x in (F.lit(f"{kind} {lengths}"), F.lit(least)))) if bar else None

    def passes(t: Column) -> Column:
        return t["score"] >= limits[F.concat_ws(" ", t["encoding"], t["lengths"])]

    found = F.filter("tested", passes) if bar else F.slice("tested", 1, 0)
    return scanned.select("doc_id", "plain", F.transform(found, lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"), F.lit("random").alias("kind"))).alias("random"))


def _listed(spans: Column) -> Column:
    """Spans as text, by start and then kind."""
    place = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place(s).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of secrets in the whole ``documents`` table."""
    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"),
        _listed(F.concat("plain", "random")).alias("spans"), F.size("random").cast("long").alias("n_random"))
