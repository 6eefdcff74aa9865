"""Table refresh jobs: whole-table replacement, counts, ordering and restart."""

import threading

import pytest

from larder.plans import refresh, silver
from larder.plans.gold import GoldBuilder


def _counts(df, key):
    return {r[key]: r.row_count for r in df.collect()}


def test_silver_refresh_counts_and_rerun(spark, sf_tiny):
    first = _counts(refresh.silver_refresh_all(spark, sf_tiny), "table_name")
    second = _counts(refresh.silver_refresh_all(spark, sf_tiny), "table_name")
    assert first == second
    g = GoldBuilder(spark, sf_tiny)
    assert first["order_lines"] == g.silver("order_lines").count()
    assert first["customer"] == g.silver("customer").count()
    assert len(first) == 8


def test_gold_refresh_and_views(spark, sf_tiny):
    gold = _counts(refresh.gold_star_refresh(spark, sf_tiny), "table_name")
    g = GoldBuilder(spark, sf_tiny)
    assert gold["fact_sales"] == g.fact_sales().count()
    assert gold["dim_date"] == 4748
    keys = spark.table("gold.fact_sales").select("sales_fact_key")
    assert keys.distinct().count() == gold["fact_sales"]
    views = _counts(refresh.publish_reporting_views(spark, sf_tiny), "view_name")
    assert views["vw_sales_flat"] == gold["fact_sales"]
    assert spark.table("gold.report_stock_levels").count() == gold["fact_inventory_snapshot"]


def test_quality_checks_run(spark, sf_tiny):
    counts = _counts(refresh.quality_checks_run(spark, sf_tiny), "check_name")
    assert len(counts) == 24
    assert counts["dq_silver_inventory_unique_key"] == 0
    assert counts["dq_silver_inventory_null_key"] == 0
    assert counts["dq_order_lines_health"] == 1
    assert spark.table("quality.dq_order_lines_duplicates").count() == counts["dq_order_lines_duplicates"]


def test_full_refresh_resumes_after_a_failed_step(spark, sf_tiny, monkeypatch):
    real = refresh.refresh_gold
    calls = {"n": 0}

    def failing_once(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    monkeypatch.setattr(refresh, "refresh_gold", failing_once)
    with pytest.raises(RuntimeError):
        refresh.full_refresh(spark, sf_tiny, run_id="resume-test")
    done, ts = refresh.RunLog(spark).done("resume-test")
    assert done == {"bronze", "bronze_checks", "silver", "silver_checks"}
    out = refresh.full_refresh(spark, sf_tiny, run_id="resume-test")
    rows = {(r.layer, r.table_name): r.row_count for r in out.collect()}
    assert len(rows) == 8 + 8 + 3
    assert rows[("view", "vw_sales_flat")] == rows[("gold", "fact_sales")]
    bronze_rows = sum(spark.table(f"bronze.{f.bronze_table}").count() for f in refresh.FEEDS)
    silver_rows = sum(n for (layer, _), n in rows.items() if layer == "silver")
    assert spark.table("quality.rejected_rows").count() == bronze_rows - silver_rows
    done, ts2 = refresh.RunLog(spark).done("resume-test")
    assert ts2 == ts and len(done) == len(refresh.STEPS)


def test_silver_write_fails_on_null_key(spark):
    df = spark.createDataFrame([("a",), (None,)], "k string")
    with pytest.raises(Exception):
        silver.enforce_not_null(df, ["k"]).collect()


def test_landed_files_load(spark, sf_tiny):
    parsed = refresh.bronze_load_landed_files(spark, sf_tiny)
    n = parsed.count()
    per_feed = sum(spark.table(f"landed.{f.bronze_table}").count() for f in refresh.FEEDS)
    assert n == per_feed > 0


def test_checks_are_stored_side_by_side(spark, sf_tiny, monkeypatch):
    both, store = threading.Barrier(2), refresh.replace_table
    monkeypatch.setattr(refresh, "replace_table", lambda *a: both.wait(60) is None or store(*a))
    names = ["dq_product_health", "dq_targets_health"]
    stored = refresh.run_checks(spark, lambda feed: refresh.read_bronze(spark, sf_tiny, feed), None, names, "side_by_side")
    assert [spark.table(stored[n]).count() for n in names] == [1, 1]
