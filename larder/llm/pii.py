"""Find personal data, also where it is disguised, at its place in the source text.

Plain e-mail addresses, IPv4 addresses, card and phone numbers are found in the
text as it is.  Texts that hold signs of a disguise also go through a
transducer, which rewrites look-alike characters, spelled digits and words for
``@`` and ``.`` and remembers where every rewritten character came from; what is
found there maps back to the source.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't start inside a run of digits: the run's first digit would start it.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "о": "o", "р": "p", "ѕ": "s", "х": "x", "у": "y",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "К": "K", "М": "M", "О": "O", "Р": "P", "Т": "T", "Х": "X",
    "α": "a", "ι": "i", "ν": "v", "ο": "o", "ρ": "p", "Ο": "O",
}
# Full-width forms of the ASCII characters from ! to ~.
LOOK_ALIKES |= {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)}
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

_DIGIT = "(?:" + "|".join(SPELLED) + ")"
_ALIKE = "[" + re.escape("".join(LOOK_ALIKES)) + "]"
# White space before a bracket counts from its first character, so long blanks take linear time.
_OPEN = r"(?:(?<!\s)\s+)?[\[({<]\s*"
# Bare "at" and "dot" count only together, as in "name at host dot org".
_REWRITE = re.compile(
    rf"(?P<at>{_OPEN}at\s*[\])}}>]\s*|(?<=\w)\s+at\s+(?=[\w-]+(?:\s+dot\s+[\w-]+)+))"
    rf"|(?P<dot>{_OPEN}dot\s*[\])}}>]\s*|(?<=\w)\s+dot\s+(?=\w))"
    rf"|(?P<digits>\b{_DIGIT}(?:[\s-]+{_DIGIT})*\b)|(?P<alike>{_ALIKE})", re.IGNORECASE)
_SIGNS = re.compile(rf"\bdot\b|{_ALIKE}|[\[({{<]\s*at\s*[\])}}>]"
                    rf"|\b{_DIGIT}[\s().-]+(?:[0-9]|{_DIGIT}\b)|[0-9][\s().-]+{_DIGIT}\b", re.IGNORECASE)
# "one" after a whole number is mostly the next word of the sentence.
_LONE_DIGIT = re.compile(rf"[\s().-]*(?:\b{_DIGIT}\b[\s().-]*)?", re.IGNORECASE)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            after = found.end()
            yield start, after
        at = text.find("@", max(at + 1, after))


def _is_card(digits: str) -> bool:
    if not 14 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Undisguised identifiers as start, end and kind, by start and then kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and _is_card(_NOT_DIGIT.sub("", m.group())):
            found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def rewritten(text: str, digits: bool = True) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and each rewritten part's place there and in the source.

    Spelled digits stay words unless ``digits`` is set.
    """
    parts, moves, done, length = [], [], 0, 0
    for m in _REWRITE.finditer(text):
        kind, found = m.lastgroup, m.group()
        if kind == "digits" and not digits:
            continue
        new = {"at": "@", "dot": "."}.get(kind) or (
            LOOK_ALIKES.get(found, found) if kind == "alike"
            else "".join(SPELLED[w.lower()] for w in re.findall(_DIGIT, found, re.IGNORECASE)))
        parts += [text[done:m.start()], new]
        length += m.start() - done
        moves.append((length, length + len(new), *m.span()))
        length += len(new)
        done = m.end()
    return "".join([*parts, text[done:]]), moves


def _rewritten_spans(text: str, digits: bool) -> Iterator[tuple[int, int, str]]:
    """Identifiers of the rewritten text that hold a rewritten part, in source places."""
    clear, moves = rewritten(text, digits)
    i, shift = 0, 0
    for start, end, kind in plain_spans(clear) if moves else []:
        while i < len(moves) and moves[i][1] <= start:
            shift = moves[i][3] - moves[i][1]
            i += 1
        inside = [m for m in moves[i:i + end - start] if m[0] < end]
        if not inside:
            continue
        first, last = inside[0], inside[-1]
        a = first[2] if first[0] <= start else start + shift
        b = last[3] if last[1] >= end else end + last[3] - last[1]
        if kind == "email" and not clear[start:end].rpartition(".")[2].isalpha():
            continue
        yield a, b, kind


def disguised_spans(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Identifiers that only show whole once disguises are rewritten, in source places.

    One may overlap known plain spans, such as the readable rest of an address
    with a look-alike letter; only what a known span of its kind covers is left
    out, give or take a single spelled digit beside it.  Spelled digits are read
    both as digits and as words, since a host can be called ``one``.
    """
    if not _SIGNS.search(text):
        return []

    found = sorted({s for digits in (False, True) for s in _rewritten_spans(text, digits)}, key=lambda s: (s[0], -s[1]))
    left = []
    for kind in KINDS:
        # Known spans of one kind never overlap, so their starts and ends are both in order.
        plain = [(a, b) for a, b, k in known if k == kind]
        first = reach = 0
        for start, end, _ in (s for s in found if s[2] == kind):
            while first < len(plain) and plain[first][1] <= start:
                first += 1
            near = takewhile(lambda span: span[0] < end, map(plain.__getitem__, range(first, len(plain))))
            if any(_LONE_DIGIT.fullmatch(text, start, max(a, start)) and _LONE_DIGIT.fullmatch(text, min(b, end), end) for a, b in near):
                continue
            # A span that lies within an earlier one of its kind adds nothing.
            if end > reach:
                left.append((start, end, kind))
                reach = end
    return sorted(left)


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data of every text, one row per input row.

    Needs ``doc_id`` and ``text`` and ignores other columns; a null text counts
    as empty.  Returns ``doc_id``, the plain and the disguised spans, each as an
    array of ``start, end, kind`` in code points with the end exclusive.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def as_rows(spans):
        return [dict(zip(("start", "end", "kind"), s)) for s in spans]

    def run(batches):
        for batch in batches:
            plain, disguised = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                base = plain_spans(text)
                plain.append(as_rows(base))
                disguised.append(as_rows(disguised_spans(text, base)))
            yield pa.record_batch([batch.column(0), pa.array(plain, span), pa.array(disguised, span)], names=["doc_id", "plain", "disguised"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = "array<struct<start:int,end:int,kind:string>>"
    return texts.mapInArrow(run, f"doc_id long, plain {kind}, disguised {kind}")


def masked(docs: DataFrame) -> DataFrame:
    """The same rows with every piece of personal data replaced by its kind in brackets.

    All columns stay; ``n_chars``, where there is one, follows the new text.  A
    null text stays null.
    """
    place = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            texts = []
            for value in batch.column(place):
                text = value.as_py()
                if text:
                    base = plain_spans(text)
                    parts, done = [], 0
                    for start, end, kind in sorted(base + disguised_spans(text, base)):
                        if start >= done:
                            parts += [text[done:start], f"[{kind}]"]
                        done = max(done, end)
                    text = "".join([*parts, text[done:]])
                texts.append(text)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    clean = docs.mapInArrow(run, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in the whole ``documents`` table.

    The counts and ``base_sha256`` cover undisguised data, ``spans`` and
    ``n_disguised`` what the transducer adds.
    """
    found = personal_data(read_table(spark, sf_dir, "documents"))

    def listed(spans):
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("plain", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("plain")), 256).alias("base_sha256"),
                        listed(F.concat("plain", "disguised")).alias("spans"), F.size("disguised").cast("long").alias("n_disguised"))
