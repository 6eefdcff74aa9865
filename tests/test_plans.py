"""Physical plans stay JVM-side, avoid products and keep filters at the scan."""

import pytest

from larder.plans import gold, quality, reports, silver, views



# What the jobs that store their table plan before they write it.
def order_lines(spark, source_dir):
    return silver.build_silver(spark, source_dir, "order_lines")


def fact_sales(spark, source_dir):
    return gold.GoldBuilder(spark, source_dir).fact_sales()


def flat_sales(spark, source_dir):
    return views.build_vw_sales_flat(gold.GoldBuilder(spark, source_dir))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_keeps_one_row_per_key_before_sorting_all(spark, sf_small):
    plan = _plan(order_lines(spark, sf_small))
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(order_line_id), Not(EqualTo(order_line_id,#N/A))]" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    df = quality.dq_transactions_duplicates(spark, sf_small)
    plan = _plan(df)
    assert "ReadSchema: struct<transaction_id:string>" in plan


def test_duplicate_report_folds_before_shuffle(spark, sf_small):
    plan = _plan(quality.dq_order_lines_duplicates(spark, sf_small))
    assert "partial_count" in plan


def test_reports_join_only_the_dimensions_they_name(spark, sf_tiny):
    plan = _plan(reports.report_sales_performance(spark, sf_tiny))
    assert plan.count("Join ") == 4  # headers, calendar, stores and products
