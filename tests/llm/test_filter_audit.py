import re
from itertools import permutations

from larder.llm import filter_audit

DOCS = "doc_id long, text string, lang string, good int, other_id int"
LABELS = "doc_id long, quality int, toxic int, part string"


def fails(docs):
    """The filters that each document fails, worked out row by row."""
    found = {}
    for doc_id, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = set()
        if len(words) < 100:
            failed.add("A")
        if 100 * len(set(words)) < 80 * len(words):
            failed.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text):
            failed.add("C")
        if re.search("[#$%&*|]", text):
            failed.add("D")
        if any(other < doc_id and (t or "") == text for other, t, *_ in docs):
            failed.add("E")
        found[doc_id] = failed
    return found


def by_hand(docs, labels):
    failed, marks, rows = fails(docs), {d: (q == 1, t == 1) for d, q, t, _ in labels}, {}
    for part in {lang or "" for _, _, lang, *_ in docs}:
        mine = [d for d, _, lang, *_ in docs if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, name in enumerate(order, 1):
                out = {d for d in left if name in failed[d]}
                left -= out
                total[name] += len(out)
                rows[part, "".join(order), step] = [
                    len(left), len(out), sum(name in failed[d] for d in mine) - len(out), sum(failed[d] == {name} for d in mine),
                    sum(marks.get(d, (0, 0))[0] for d in out), sum(marks.get(d, (0, 0))[1] for d in out)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return rows


def found(spark, docs, labels):
    result = filter_audit.audit(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    assert result.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return {tuple(r[:3]): list(r[3:]) for r in result.collect()}


def test_equals_filtering_row_by_row(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long, long + " #", long.upper(), "short", "short", "", None, "same " * 200, "same | " * 99, "AB CD", " \t\n", long + " x", "é" * 9]
    docs = [(7 * i % 31, text, ("en", "de", None)[i % 3], 9, 9) for i, text in enumerate(texts)]
    labels = [(d, i % 2, i % 3 == 0, "x") for i, (d, *_) in enumerate(docs[:9])]
    labels = [(d, q, int(t), p) for d, q, t, p in labels] + [(999, 1, 1, None), (None, 1, 1, None)]
    assert found(spark, docs, labels) == by_hand(docs, labels)


def test_repeated_and_missing_ids_and_no_rows(spark):
    docs = [(1, "a", None, 0, 0), (1, "a", None, 0, 0), (None, "a", None, 0, 0), (None, None, None, 0, 0)]
    rows = found(spark, docs, [])
    # All four are short; both rows of document 1 copy the text of the row without an id.
    assert rows["", "EABCD", 1][:2] == [2, 2] and rows["", "ABCDE", 1][:2] == [0, 4]
    assert found(spark, [], []) == {}
