"""Approximate and mined results checked against exact computations."""

import itertools
import math
from collections import Counter

import pytest

from larder.plans import analytics
from larder.plans.gold import GoldBuilder
from larder.plans.views import build_vw_sales_flat


@pytest.fixture(scope="module")
def gold(spark, sf_small):
    return GoldBuilder(spark, sf_small)


@pytest.fixture(scope="module")
def sales_pdf(gold):
    return build_vw_sales_flat(gold).toPandas()


def test_distinct_customers_within_five_percent(gold, sales_pdf):
    got = analytics.build_distinct_customers(build_vw_sales_flat(gold)).toPandas()
    s = sales_pdf[sales_pdf.store_id.notna()]
    exact = s.groupby(["store_id", "year", "month"]).agg(c=("customer_id", "nunique"), n=("order_line_id", "size"))
    assert len(got) == len(exact)
    for r in got.itertuples():
        e = exact.loc[(r.store_id, r.year, r.month)]
        assert r.exact_rows == e.n
        assert abs(r.customers_estimate - e.c) <= 0.05 * e.c


def test_basket_quantiles_rank_error(gold, sales_pdf):
    got = analytics.build_basket_quantiles(build_vw_sales_flat(gold)).toPandas()
    b = sales_pdf.assign(v=sales_pdf.line_total.astype(float).fillna(0.0)).groupby(
        ["transaction_id"], dropna=False).agg(v=("v", "sum"), region=("region", "first"))
    for r in got.itertuples():
        vals = sorted(b[b.region.isna()].v if r.region is None else b[b.region == r.region].v)
        assert r.baskets == len(vals)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(v < x - 1e-9 for v in vals)
            hi = sum(v <= x + 1e-9 for v in vals)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_heavy_hitters_exact(gold):
    fact = gold.fact_sales().toPandas()
    dim = gold.dim_product().toPandas().set_index("product_key").product_id
    got = {r.product_id: r.lines_estimate
           for r in analytics.build_heavy_hitters(build_vw_sales_flat(gold)).collect()}
    n = len(fact)
    counts = fact.product_key.dropna().map(dim).value_counts()
    must = {p for p, c in counts.items() if c >= 0.01 * n}
    banned = {p for p, c in counts.items() if c < 0.009 * n}
    assert must <= set(got) and not (banned & set(got))
    for p, c in got.items():
        assert abs(c - counts[p]) <= 0.001 * n


def _baskets(gold):
    fact = gold.fact_sales().toPandas()
    dim = gold.dim_product().toPandas().set_index("product_key").product_id
    fact = fact[fact.product_key.notna()]
    fact = fact.assign(pid=fact.product_key.map(dim))
    return [sorted(set(g)) for _, g in fact.groupby("transaction_id").pid]


def test_frequent_sets_brute_force(gold):
    baskets = _baskets(gold)
    n = len(baskets)
    min_count = math.ceil(0.005 * n)
    counts = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            for combo in itertools.combinations(b, k):
                counts[combo] += 1
    want = {c: v for c, v in counts.items() if v >= min_count}
    got = {tuple(r["items"]): r["basket_count"]
           for r in analytics.build_frequent_sets(build_vw_sales_flat(gold)).collect()}
    assert got == want


def test_pairs_brute_force(gold):
    baskets = _baskets(gold)
    n = len(baskets)
    singles = Counter(i for b in baskets for i in b)
    pairs = Counter(p for b in baskets for p in itertools.combinations(b, 2))
    want = {p: c for p, c in pairs.items() if c >= 20}
    got = {(r.product_a, r.product_b): r
           for r in analytics.build_product_pairs(build_vw_sales_flat(gold)).collect()}
    assert set(got) == set(want)
    for (a, b), r in got.items():
        assert r.pair_count == want[(a, b)]
        assert math.isclose(r.confidence_a_to_b, want[(a, b)] / singles[a])
        assert math.isclose(r.lift, (want[(a, b)] / n) / ((singles[a] / n) * (singles[b] / n)))


def test_demand_forecast_shape(gold):
    from larder.plans.views import build_vw_inventory_flat
    f = analytics.build_demand_forecast(build_vw_sales_flat(gold), build_vw_inventory_flat(gold)).toPandas()
    per = f.groupby(["product_id", "store_id"]).size()
    assert (per == 28).all()
    assert (f.forecast_units >= 0).all()
    # Brute force: weekday means over the last 56 days, floored at zero.
    import datetime as dt
    sales = build_vw_sales_flat(gold).toPandas()
    latest = sales.calendar_date.max()
    recent = sales[(sales.calendar_date > latest - dt.timedelta(days=56)) & sales.product_id.notna()
                   & sales.store_id.notna()]
    recent = recent.assign(dow=[d.isoweekday() for d in recent.calendar_date], q=recent.quantity.fillna(0))
    means = recent.groupby(["product_id", "store_id", "dow"]).q.sum() / 8.0
    assert set(map(tuple, f[["product_id", "store_id"]].drop_duplicates().values)) == set(
        map(tuple, sales[["product_id", "store_id"]].dropna().drop_duplicates().values))
    for r in f.sample(500, random_state=1).itertuples():
        want = max(0.0, float(means.get((r.product_id, r.store_id, r.day_of_week), 0.0)))
        assert math.isclose(r.forecast_units, want, abs_tol=1e-9)
        assert r.forecast_date.isoweekday() == r.day_of_week


def test_pairs_of_large_equal_baskets(spark):
    # Made-up sales: mining sets of every size would list 2^40 of them here.
    sales = spark.range(25).selectExpr("id AS transaction_id", "explode(sequence(10, 49)) AS p").selectExpr("transaction_id", "concat('P', p) AS product_id")
    pairs = analytics.build_product_pairs(sales).collect()
    assert len(pairs) == 40 * 39 // 2
    assert {(r.pair_count, r.support, r.confidence_a_to_b, r.lift) for r in pairs} == {(25, 1.0, 1.0, 1.0)}
    assert all(r.product_a < r.product_b for r in pairs)
