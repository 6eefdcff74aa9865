"""Parsing of landed CSV lines and feed files."""

import datetime as dt
import os

import pytest

from larder.plans import feeds as fd
from larder.sources.csv_files import read_feed_csv
from larder.plans.refresh import landing_file_load_audit


def _lines(spark, rows):
    return spark.createDataFrame(
        [(feed, name, n, dt.datetime(2025, 10, 1), line) for feed, name, n, line in rows],
        "feed string, file_name string, line_number bigint, arrived_at timestamp, line string")


def split_by_hand(line):
    """A line's fields, read character by character."""
    fields, field, inside = [], "", False
    for c in line:
        inside ^= c == '"'
        if c == "," and not inside:
            fields.append(field)
            field = ""
        else:
            field += c
    out = []
    for f in [*fields, field]:
        f = f.strip(" ")
        f = f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f
        out.append(None if f in ("NULL", "null", "") else f)
    return out


def test_csv_file_reader_skips_malformed(spark, tmp_path):
    # Made-up feed file for the test.
    path = tmp_path / "stores.csv"
    path.write_text('Id,Name,City,Region\n"STO-1"," padded ","NULL","NA"\n"STO-2","x"\n'
                    '"STO-3","a","b","c","d"\n"STO-4","","#N/A","EMEA"\n')
    df = read_feed_csv(spark, str(path), fd.STORE)
    rows = sorted(df.collect())
    assert [r.id for r in rows] == ["STO-1", "STO-4"]
    assert df.count() == 2
    assert rows[0].name == " padded " and rows[0].city is None and rows[0].region == "NA"
    assert rows[1].name is None and rows[1].city == "#N/A"
