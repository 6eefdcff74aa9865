"""Personal data: plain spans against the patterns run as they stand, disguises against known places.

All names, addresses and numbers here are made up for the tests.
"""

import re
import time

import pytest

from larder.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def expected(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], list(PATTERNS).index(s[2])))


@pytest.mark.parametrize("text", [
    "", "a@b.c_d@e.f", "x@y@z.org", "über.10@mail.example.com.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255", "4111 1111 1111 1111, 4111-1111-1111-1112",
    "+1 (017) 555-7713 +1+2", "@a.b a@ a@b", "9" * 50, "a@b.c@d.e", "4111  1111 1111 1111 +49 30 1234567 é+1-2",
])
def test_plain_spans(text):
    assert pii.plain_spans(text) == expected(text)


def test_plain_spans_of_documents(spark, odd_dir):
    for row in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect():
        text = row.text or ""
        assert pii.plain_spans(text) == expected(text)
        assert pii.disguised_spans(text, pii.plain_spans(text)) == []


@pytest.mark.parametrize("source, kind", [
    ("anna dot b at example dot org", "email"), ("anna [at] example [dot] org", "email"), ("аnna@example.org", "email"),
    ("4111 1111 1111 １１１１", "card"), ("+1 five five five zero one two three four five six", "phone"), ("10．0．0．1", "ip"),
    ("+1 555 five five five 0199", "phone"), ("one nine two dot one six eight dot zero dot one", "ip"), ("192.168.one.7", "ip"),
    ("4111 one one one one 1111 1111", "card"), ("anna [at] example [dot] one", "email"),
])
def test_disguises_map_back(source, kind):
    text = f"é write to {source} today"
    base = pii.plain_spans(text)
    found = [(text[a:b], k) for a, b, k in pii.disguised_spans(text, [])]
    assert found == [(source, kind)] or (base and kind == "email")


def test_digit_words_of_sentences_are_no_data():
    for text in ("call +1 555 555 0199. One of us is there", "one or two of 2019 one by one", "we saw one dot, two dots and 3 lines"):
        assert pii.disguised_spans(text, pii.plain_spans(text)) == []


def test_partly_readable_address_is_masked_whole(spark, tmp_path):
    # A made-up address whose fourth letter is Cyrillic.
    docs = spark.createDataFrame([(1, "mail joh\u0430nsson@example.org now")], "doc_id long, text string")
    assert pii.masked(docs).first().text == "mail [email] now"
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    row = pii.document_personal_data(spark, str(tmp_path)).first()
    assert (row.spans, row.n_email, row.n_disguised) == ("email:5:26,email:9:26", 1, 1)


@pytest.mark.parametrize("text, found", [
    ("dot a" + " " * 1_000_000 + "b", 0), ("anna [at] example [dot] org b@c.de " * 20_000, 20_000), ("+1 " * 200_000 + "dot", 0), ("(   at   " * 80_000 + "dot", 0),
])
def test_long_texts_take_linear_time(text, found):
    start = time.process_time()
    assert len(pii.disguised_spans(text, pii.plain_spans(text))) == found
    # Seconds on any machine; time that grows with the square would be hours.
    assert time.process_time() - start < 60


def test_mask_and_table(spark):
    rows = [(1, "mail a@b.org now", 99, "x"), (2, None, 0, "x"), (3, "", 0, "x"), (1, "mail a@b.org now", 99, "x"), (None, "meet me at noon", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, plain string")
    got = pii.masked(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.n_chars or 0) for r in got) == sorted(
        [(1, "mail [email] now", 16)] * 2 + [(2, "", 0), (3, "", 0), (0, "meet me at noon", 15)])
    assert pii.personal_data(docs).filter("size(plain) = 1").count() == 2
    assert pii.personal_data(docs.limit(0)).count() == 0
