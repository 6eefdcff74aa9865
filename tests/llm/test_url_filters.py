"""URL lists: captures are judged by the entries of their own day."""

import random
from datetime import date, timedelta
from urllib.parse import urlsplit

from larder.llm import url_filters


def test_lists_by_day(spark):
    day = lambda n: date(2024, 1, n)
    entries = spark.createDataFrame([
        ("spam", "Bad.org", day(5), True), ("spam", "bad.org", day(5), True), ("spam", "bad.org", day(10), False), ("spam", "bad.org", day(10), True),
        ("spam", "bad.org", day(12), False), ("adult", "ok.org/x", day(1), True), ("adult", None, day(1), True)],
        "list string, pattern string, day date, listed boolean")
    captures = spark.createDataFrame([
        (1, "http://a.bad.org/p", day(4), "u"), (2, "http://a.bad.org:80/p", day(5), "u"), (3, "https://me@BAD.org", day(11), "u"), (4, "http://bad.org?x", day(12), "u"),
        (5, "http://ok.org/x/y", day(2), "u"), (6, "http://ok.org/xy", day(2), "u"), (7, "http://notbad.org/", day(6), "u"), (8, None, day(6), "u"),
        (9, "no url", day(6), "u"), (10, "http://bad.org", None, "u"), (2, "http://a.bad.org:80/p", day(5), "u")],
        "page_id long, url string, fetched_on date, pattern string")
    got = {r.page_id: r.matches for r in url_filters.judged_captures(captures, entries).collect()}
    assert got == {2: ["spam:bad.org"], 3: ["spam:bad.org"], 5: ["adult:ok.org/x"], **{k: [] for k in (1, 4, 6, 7, 8, 9, 10)}}
    assert url_filters.judged_captures(captures.limit(0), entries).count() == 0
    assert url_filters.judged_captures(captures, entries.limit(0)).filter("blocked").count() == 0


def test_against_replaying_the_lists(spark):
    """Each capture is judged by going through all changes up to its day, one by one."""
    chance = random.Random(11)
    hosts = ["a.bad.org", "bad.org", "b.a.bad.org", "ok.net", "x.ok.net"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x", "/x/y?q=/z", "/xy/#f")]
    patterns = [*hosts, "org", "ok.net/x", "a.bad.org/x/y", "x.ok.net/xy"]

    def day():
        return date(2024, 1, 1) + timedelta(chance.randrange(40))

    changes = sorted({(chance.choice(("adult", "spam")), chance.choice(patterns), day()): chance.random() < 0.6 for _ in range(150)}.items(), key=lambda c: c[0][2])
    captures = [(i, chance.choice(urls), day()) for i in range(400)]
    want = {}
    for i, url, fetched in captures:
        state = {(name, pattern): listed for (name, pattern, at), listed in changes if at <= fetched}
        parts = urlsplit(url)
        place = parts.netloc + parts.path.rstrip("/") + "/"
        want[i] = sorted(f"{name}:{pattern}" for (name, pattern), listed in state.items() if listed and (
            place.startswith(pattern + "/") if "/" in pattern else f".{parts.netloc}".endswith(f".{pattern}")))
    got = url_filters.judged_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_on date"),
                                      spark.createDataFrame([(*k, v) for k, v in changes], "list string, pattern string, day date, listed boolean"))
    assert {r.page_id: r.matches for r in got.collect()} == want
    assert sum(map(bool, want.values())) > 100
