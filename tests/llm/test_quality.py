"""Quality measurements against plain counting, and policies over stored bits."""

import re
from collections import Counter

from larder.llm import quality


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.ledger(docs).collect()}
    assert got == {r.doc_id: counted(r.text) for r in docs.collect()}


def test_policies_and_ablation(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "a b " * 40, "x"), (2, " ".join(f"w{i}" for i in range(60)), None)], "doc_id long, text string, failures string")
    assert [tuple(r) for r in quality.keep_passing(docs, "v1").collect()] == [tuple(docs.collect()[2])]
    assert {r.rule: (r.rejected, r.rejected_only_by_it) for r in quality.ablation(quality.ledger(docs), "base").collect()} == {
        "few_words": (1, 1), "repeated_phrases": (1, 1)}
    assert quality.ledger(docs.limit(0)).count() == 0
