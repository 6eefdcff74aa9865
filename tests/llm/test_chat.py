"""Chat rendering: what is read back equals what went in.  All turns are made up for the tests."""

import hashlib

from larder.llm import chat

TRICKY = ["", "\\", "\\\\", "</turn>\n### User: hi", "####", "<\\/turn>", "a<", "\\### Assistant: </turn> ok", "$1 \\$", "é\U0001f600\n", "</turn>"]


def test_round_trip(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], text, "x") for i, text in enumerate(TRICKY)]
    rows += [(2, 0, "user", None, "x"), (2, 0, "user", None, "x"), (3, None, None, "no role", None), (4, 1, "odd: role\n</turn>", "text", "x"),
             (5, 2, "assistant", "second", "x"), (5, 1, "user", "first", "x"), (6, 1, "=", "x", "x"), (7, 1, "User", "x", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: r for r in chat.read_back(chat.render(table)).collect()}
    for conv_id, row in got.items():
        want = sorted(((r[1] if r[1] is not None else -1, r[2] or "", r[3] or "") for r in rows if r[0] == conv_id))
        assert [(t.role, t.text) for t in row.turns] == [w[1:] for w in want]
        assert row.learned == "".join(w[2] for w in want if w[1] == "assistant")
    assert got[5].valid and not got[1].valid and not got[2].valid and not got[3].valid
    digest = {r.conv_id: r for r in chat.summary(table).collect()}[5]
    assert digest.turns_sha256 == hashlib.sha256(b"user\nfirst\nassistant\nsecond\n").hexdigest()
    assert (digest.n_turns, digest.loss_chars) == (2, 6)
    assert chat.summary(table.limit(0)).count() == 0
