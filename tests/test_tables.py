"""Loading CSV feed folders, inserting by name or position, and replacing tables."""

import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest
from larder.plans import feeds as fd
from larder.plans.refresh import RunLog, load_feed_files
from larder.sources.tables import insert_select, publish_tables, replace_table, stage_table


def test_load_feed_files_and_replace(spark, tmp_path):
    # Made-up feed files for the test.
    stores = tmp_path / "store_master"
    stores.mkdir()
    (stores / "a.csv").write_text('Id,Name,City,Region\n"STO-1","A","X","NA"\n"STO-2","B"\n')
    (stores / "b.csv").write_text('Id,Name,City,Region\n"STO-3","C","Y","EMEA"\n')
    loaded = load_feed_files(spark, str(tmp_path), database="bronze_files")
    assert set(loaded) == {"store"}
    assert loaded["store"].count() == 2
    loaded = load_feed_files(spark, str(tmp_path), database="bronze_files")
    assert spark.table("bronze_files.bronze_store_master").count() == 2
    assert spark.table("bronze_files.bronze_store_master").columns == list(fd.STORE.columns)


def test_insert_select_by_name_and_position(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS ins")
    replace_table(spark.createDataFrame([], "a string, b decimal(10,2), c bigint"), "ins", "t")
    insert_select(spark.createDataFrame([("x", "1.239", 5)], "p string, q string, r int"), "ins.t")
    insert_select(spark.createDataFrame([("7", "y")], "r string, p string"), "ins.t", columns=["c", "a"])
    rows = sorted(spark.table("ins.t").collect(), key=lambda r: r.a)
    assert [(r.a, str(r.b) if r.b is not None else None, r.c) for r in rows] == [("x", "1.24", 5), ("y", None, 7)]


def test_failed_write_keeps_the_old_table(spark):
    replace_table(spark.range(3).toDF("n"), "kept", "t")
    with pytest.raises(Exception):
        replace_table(spark.range(3).selectExpr("raise_error('stop') AS n"), "kept", "t")
    assert spark.table("kept.t").count() == 3


def test_second_process_reads_and_replaces(tmp_path):
    code = (
        "import sys; from pyspark.sql import SparkSession; from larder.sources.tables import *\n"
        f"s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.sql.warehouse.dir', {str(tmp_path)!r}).getOrCreate()\n"
        "ensure_database(s, 'd'); print('rows', [s.table('d.' + t.name).count() for t in s.catalog.listTables('d')])\n"
        "replace_table(s.range(int(sys.argv[1])).toDF('n'), 'd', 't')\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    found = [subprocess.run([sys.executable, "-c", code, n], capture_output=True, text=True, cwd=root, check=True).stdout for n in ("5", "7", "1")]
    assert [f.split("rows ")[1].strip() for f in found] == ["[]", "[5]", "[7]"]


def test_old_versions_go_but_readers_finish(spark):
    first = replace_table(spark.range(1).toDF("n"), "versions", "t")
    folder = spark.catalog.getDatabase("versions").locationUri.removeprefix("file:")
    for rows in (2, 3, 4):
        before = spark.table("versions.t")
        replace_table(spark.range(rows).toDF("n"), "versions", "t")
        assert before.count() == rows - 1 and spark.table("versions.t").count() == rows
    assert len([f for f in os.listdir(folder) if f.startswith("t-version-")]) == 2
    assert first.columns == ["n"]


def test_publishing_leaves_other_runs_writes_alone(spark):
    replace_table(spark.range(1).toDF("n"), "shared", "t")
    log = RunLog(spark, "shared_runs")
    folders = [spark.catalog.getDatabase(d).locationUri.removeprefix("file:") + f for d, f in (("shared", "/publications"), ("shared_runs", "/step_log"))]
    # Made-up unfinished files of another run.
    pending = [os.path.join(f, "_temporary", "0", "other-run") for f in folders]
    for path in pending:
        os.makedirs(path)
    replace_table(spark.range(2).toDF("n"), "shared", "t")
    log.mark("r", "silver", "2026-01-05")
    assert all(map(os.path.isdir, pending))
    assert log.done("r") == ({"silver"}, "2026-01-05") and spark.table("shared_runs.step_log").count() == 1


def test_refreshes_at_the_same_time_keep_their_rows(spark):
    staged = [stage_table(spark.range(n).toDF("n"), "overlapping", "t") for n in (1, 2, 3, 4)]
    for n, table in enumerate(staged, 1):
        publish_tables([table])
        assert spark.table("overlapping.t").count() == n


def test_first_publications_at_the_same_time(spark):
    staged = [stage_table(spark.range(3).toDF("n"), "first", "t") for _ in range(8)]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda table: publish_tables([table]), staged))
    assert spark.table("first.t").count() == 3


def test_changed_columns_replace_the_table(spark):
    replace_table(spark.range(3).toDF("n"), "changed", "t")
    replace_table(spark.createDataFrame([("a", 1)], "s string, n int"), "changed", "t")
    assert spark.table("changed.t").columns == ["s", "n"]
