"""The star schema is checked before it replaces the published one, and its views last."""

import os
import subprocess
import sys

import pytest

from larder.plans import gold, refresh
from larder.plans.gold import ConstraintError, GoldBuilder, constraint_report, publish_star
from larder.plans.views import VIEWS
from tests.oracle import assert_same, duck


def test_report_has_every_constraint_and_no_violation(spark, odd_dir):
    rows = refresh.gold_validated_publish(spark, odd_dir).collect()
    assert len({(r.table_name, r.column_name) for r in rows}) == 13 and not sum(r.violations for r in rows)
    for r in rows:
        assert r.row_count == spark.table(f"gold.{r.table_name}").count() > 0
    later = spark.newSession()
    for name, (fact, _) in VIEWS.items():
        assert later.table(f"gold.{name}").count() == later.table(f"gold.{fact}").count()


def test_violations_are_counted(spark):
    made = {"dim_store": spark.createDataFrame([(1, "a"), (1, None), (None, "b"), (2, "c")], "store_key long, store_id string"),
            "fact_sales": spark.createDataFrame([], "sales_fact_key long")}
    found = {(r.table_name, r.column_name): (r.constraint_type, r.row_count, r.violations) for r in constraint_report(made).collect()}
    assert found == {("dim_store", "store_key"): ("primary_key", 4, 3), ("dim_store", "store_id"): ("not_null", 4, 1),
                     ("fact_sales", "sales_fact_key"): ("primary_key", 0, 0)}


def test_a_violation_leaves_the_published_tables(spark, sf_tiny):
    publish_star(GoldBuilder(spark, sf_tiny), ("dim_store", "dim_customer"), "checked")
    stores, customers = (spark.table(f"checked.{n}").collect() for n in ("dim_store", "dim_customer"))
    star = GoldBuilder(spark, sf_tiny)
    star.use("dim_store", star.dim_store().limit(3))
    star.use("dim_customer", star.dim_customer().selectExpr("1L AS customer_key", "customer_id", "full_name", "load_ts"))
    with pytest.raises(ConstraintError, match="dim_customer break primary_key"):
        publish_star(star, ("dim_store", "dim_customer"), "checked")
    assert spark.table("checked.dim_store").collect() == stores
    assert spark.table("checked.dim_customer").collect() == customers


def test_calendar_equals_plain_sql(spark, sf_tiny):
    assert_same(gold.build_dim_date(spark), duck(sf_tiny), gold.DIM_DATE_SQL)


@pytest.mark.parametrize("name", gold.GOLD_TABLES[1:])
def test_jobs_write_their_table(spark, sf_tiny, name):
    returned = getattr(gold, name)(spark, sf_tiny)
    assert sorted(map(str, returned.collect())) == sorted(map(str, spark.table(f"gold.{name}").collect()))


def test_a_second_process_finds_views_and_not_what_failed(tmp_path, sf_tiny):
    code = (
        "import sys; from pyspark.sql import SparkSession; from larder.plans import views; from larder.plans.gold import *\n"
        "from larder.sources.tables import ensure_database\n"
        f"s = SparkSession.builder.master('local[4]').config('spark.ui.enabled', 'false').config('spark.sql.warehouse.dir', {str(tmp_path)!r}).getOrCreate()\n"
        "ensure_database(s, 'gold')\n"
        "if sys.argv[1] == 'write':\n"
        f"    print('rows', views.vw_inventory_flat(s, {sf_tiny!r}).count())\n"
        f"    star = GoldBuilder(s, {sf_tiny!r}); star.use('dim_store', star.dim_store().selectExpr('1L AS store_key', 'store_id', 'store_name', 'city', 'region', 'load_ts'))\n"
        "    try: publish_star(star, ('dim_store',))\n"
        "    except ConstraintError: pass\n"
        "else: print('rows', s.table('gold.vw_inventory_flat').count())\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    counts = [subprocess.run([sys.executable, "-c", code, step], capture_output=True, text=True, cwd=root, check=True).stdout.split("rows ")[1] for step in ("write", "read")]
    assert counts[0] == counts[1] != "0\n"


def _joins(df):
    """The joins of a plan, the last one first."""
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]


def test_lines_swap_their_product_before_they_meet_headers(spark, sf_tiny):
    assert "_h_txn" in _joins(GoldBuilder(spark, sf_tiny).sales_rows())[0]


def test_flat_sales_get_their_calendar_last(spark, sf_tiny):
    refresh.publish_reporting_views(spark, sf_tiny)
    assert "date_key" in _joins(spark.table("gold.vw_sales_flat"))[0]
