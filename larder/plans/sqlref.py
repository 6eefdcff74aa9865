"""The warehouse layers restated as plain SQL (DuckDB dialect).

These statements say what each layer contains in the most direct way, with
global windows and no attention to scale; the tests run them in DuckDB over
the same raw tables (registered as views under their own names) and compare
the Spark jobs' results with them.  Audit timestamps are left NULL here,
because a run's load time cannot be restated.
"""

from __future__ import annotations

import re

# A number as the feeds write it, and the whole-number / decimal readings of it.
_NUMBER = "[+-]?[0-9]+([.][0-9]+)?"


def t(c: str) -> str:
    return f"trim({c}, ' ')"


def num(c: str, p: int, s: int) -> str:
    return (f"(CASE WHEN regexp_full_match({t(c)}, '{_NUMBER}') "
            f"THEN TRY_CAST(TRY_CAST({t(c)} AS DECIMAL(38,{s})) AS DECIMAL({p},{s})) END)")


def whole(c: str, typ: str = "BIGINT") -> str:
    return (f"(CASE WHEN regexp_full_match({t(c)}, '{_NUMBER}') "
            f"THEN TRY_CAST(TRY_CAST({t(c)} AS DECIMAL(38,0)) AS {typ}) END)")


def date(c: str) -> str:
    x = t(c)
    return ("(CASE "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST({x} AS DATE) "
            f"WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_full_match({x}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%d-%b-%Y') AS DATE) "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d %H:%M:%S') AS DATE) END)")


def present(c: str) -> str:
    return f"({c} IS NOT NULL AND {t(c)} <> '')"


def valid_key(c: str, pattern: str | None) -> str:
    if pattern is None:
        return present(c)
    return f"({present(c)} AND {c} <> '#N/A' AND regexp_full_match(upper({t(c)}), '{pattern}'))"


def pref(cond: str) -> str:
    return f"(CASE WHEN {cond} THEN 0 ELSE 1 END)"


def _raw(cols) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


# Per feed, as restated below: (table, columns, key pattern, preferences, pre-filter).
SPECS: dict[str, tuple] = {}


def _dedup(table, cols, pattern, prefs, outputs, prefilter=None) -> str:
    feed = _FEED_OF_TABLE[table]
    if feed not in SPECS:
        SPECS[feed] = (table, cols, pattern, prefs, prefilter)
    where = valid_key(cols[0], pattern)
    if prefilter:
        where += f" AND {prefilter}"
    order = ", ".join(prefs + [_raw(cols)])
    return (f"(SELECT {', '.join(outputs)}, CAST(NULL AS TIMESTAMP) AS load_ts FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY {t(cols[0])} ORDER BY {order}) AS _rn "
            f"FROM {table} WHERE {where}) WHERE _rn = 1)")


CUSTOMER_COLS = ["customer_id", "full_name"]
EMPLOYEE_COLS = ["employee_id", "full_name", "store_id"]
STORE_COLS = ["id", "name", "city", "region"]
PRODUCT_COLS = ["id", "name", "category", "unit_price"]
INVENTORY_COLS = ["inventory_id", "product_id", "store_id", "quantity_on_hand"]
TARGET_COLS = ["target_id", "employee_id", "year", "month", "target_amount"]
TRANSACTION_COLS = ["transaction_id", "transaction_date", "customer_id", "store_id", "employee_id",
                    "promotion_id", "payment_method", "total_amount"]
ORDER_LINE_COLS = ["order_line_id", "transaction_id", "product_id", "quantity", "unit_price",
                   "discount", "line_total"]

PATTERNS = {
    "customer": "[A-Z]{3,4}-[0-9]+", "employee": "EMP-[0-9]{4}", "store": None,
    "product": "[A-Z][0-9]+", "inventory_levels": "INV-[0-9]+", "sales_targets": "TGT-[0-9]+",
    "sales_transactions": "TRN-[0-9]+", "order_lines": "OL-[0-9]+",
}

_FEED_OF_TABLE = {
    "bronze_customer_master": "customer", "bronze_employee_master": "employee",
    "bronze_store_master": "store", "bronze_product_master": "product",
    "bronze_inventory_levels": "inventory_levels", "bronze_sales_targets": "sales_targets",
    "bronze_sales_transactions": "sales_transactions", "bronze_order_lines": "order_lines",
}


def winner_order(feed: str) -> str:
    """The ORDER BY that ranks a feed's rows within one key, winner first."""
    _, cols, _, prefs, _ = SPECS[feed]
    return ", ".join(prefs + [_raw(cols)])


_ORDER_LINE_OUT = [f"{t('order_line_id')} AS order_line_id", f"{t('transaction_id')} AS transaction_id",
                   f"{t('product_id')} AS product_id", f"{whole('quantity')} AS quantity",
                   f"{num('unit_price', 10, 2)} AS unit_price", f"{num('discount', 10, 2)} AS discount"]

SILVER = {
    "silver_customer": _dedup(
        "bronze_customer_master", CUSTOMER_COLS, PATTERNS["customer"], [],
        [f"{t('customer_id')} AS customer_id", f"{t('full_name')} AS full_name"]),
    "silver_employee": _dedup(
        "bronze_employee_master", EMPLOYEE_COLS, PATTERNS["employee"], [],
        [f"{t('employee_id')} AS employee_id", f"{t('full_name')} AS full_name",
         f"{t('store_id')} AS store_id"]),
    "silver_store": _dedup(
        "bronze_store_master", STORE_COLS, None, [],
        [f"{t('id')} AS store_id", f"{t('name')} AS store_name", f"{t('city')} AS city",
         f"{t('region')} AS region"]),
    "silver_product": _dedup(
        "bronze_product_master", PRODUCT_COLS, PATTERNS["product"],
        [pref(f"{num('unit_price', 10, 2)} IS NOT NULL"), pref(present("name")),
         pref(present("category"))],
        [f"{t('id')} AS product_id", f"{t('name')} AS product_name", f"{t('category')} AS category",
         f"{num('unit_price', 10, 2)} AS unit_price"]),
    "silver_inventory_levels": _dedup(
        "bronze_inventory_levels", INVENTORY_COLS, PATTERNS["inventory_levels"],
        [pref(present("store_id")), pref(f"{whole('quantity_on_hand')} IS NOT NULL")],
        [f"{t('inventory_id')} AS inventory_id", f"{t('product_id')} AS product_id",
         f"NULLIF({t('store_id')}, '') AS store_id", f"{whole('quantity_on_hand')} AS quantity_on_hand"]),
    "silver_sales_targets": _dedup(
        "bronze_sales_targets", TARGET_COLS, PATTERNS["sales_targets"],
        [pref(f"{num('target_amount', 12, 2)} IS NOT NULL"), pref(present("employee_id"))],
        [f"{t('target_id')} AS target_id", f"{t('employee_id')} AS employee_id",
         f"{whole('year', 'INTEGER')} AS target_year", f"{whole('month', 'INTEGER')} AS target_month",
         f"{num('target_amount', 12, 2)} AS target_amount"],
        prefilter=(f"{whole('year', 'INTEGER')} BETWEEN 2000 AND 2100 "
                   f"AND {whole('month', 'INTEGER')} BETWEEN 1 AND 12")),
    "silver_sales_transactions": _dedup(
        "bronze_sales_transactions", TRANSACTION_COLS, PATTERNS["sales_transactions"],
        [pref(f"{num('total_amount', 12, 2)} IS NOT NULL"), f"{date('transaction_date')} DESC NULLS LAST"],
        [f"{t('transaction_id')} AS transaction_id", f"{date('transaction_date')} AS transaction_date",
         f"{t('customer_id')} AS customer_id", f"{t('store_id')} AS store_id",
         f"{t('employee_id')} AS employee_id", f"NULLIF({t('promotion_id')}, '') AS promotion_id",
         f"{t('payment_method')} AS payment_method", f"{num('total_amount', 12, 2)} AS total_amount"],
        prefilter=f"{date('transaction_date')} IS NOT NULL"),
    "silver_order_lines": _dedup(
        "bronze_order_lines", ORDER_LINE_COLS, PATTERNS["order_lines"],
        [pref(f"{whole('quantity')} IS NOT NULL"), pref(f"{num('unit_price', 10, 2)} IS NOT NULL"),
         pref(f"{num('line_total', 10, 2)} IS NOT NULL")],
        _ORDER_LINE_OUT + [f"{num('line_total', 10, 2)} AS line_total"]),
    "silver_order_lines_recomputed": _dedup(
        "bronze_order_lines", ORDER_LINE_COLS, PATTERNS["order_lines"],
        [pref(f"{whole('quantity')} IS NOT NULL"), pref(f"{num('unit_price', 10, 2)} IS NOT NULL")],
        _ORDER_LINE_OUT + [
            f"(CASE WHEN {whole('quantity')} IS NULL OR {whole('quantity')} = 0 "
            f"OR {num('unit_price', 10, 2)} IS NULL THEN CAST(0 AS DECIMAL(10,2)) "
            f"ELSE TRY_CAST({whole('quantity')} * {num('unit_price', 10, 2)} AS DECIMAL(10,2)) END) "
            f"AS line_total"]),
}

GOLD = {
    "dim_date": (
        "(SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS calendar_date, "
        "CAST(day(d) AS INTEGER) AS day, strftime(d, '%a') AS day_name, CAST(isodow(d) AS INTEGER) AS day_of_week, "
        "isodow(d) IN (6, 7) AS is_weekend, CAST(month(d) AS INTEGER) AS month, strftime(d, '%b') AS month_name, "
        "strftime(d, '%b') AS month_short, strftime(d, '%Y-%m') AS year_month, "
        "CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year "
        "FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2018-01-01', DATE '2031-01-01', INTERVAL 1 DAY)))"),
    "dim_customer": ("(SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, full_name, "
                     "load_ts FROM silver_customer)"),
    "dim_product": ("(SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_name, "
                    "category, unit_price, load_ts FROM silver_product)"),
    "dim_store": ("(SELECT row_number() OVER (ORDER BY store_id) AS store_key, store_id, store_name, city, "
                  "region, load_ts FROM silver_store)"),
    "dim_employee": ("(SELECT row_number() OVER (ORDER BY employee_id) AS employee_key, employee_id, full_name, "
                     "store_id, load_ts FROM silver_employee)"),
    "fact_sales": (
        "(SELECT row_number() OVER (ORDER BY l.order_line_id) AS sales_fact_key, d.date_key, c.customer_key, "
        "p.product_key, s.store_key, e.employee_key, l.transaction_id, l.order_line_id, l.quantity, "
        "l.unit_price, l.discount, CAST(l.line_total AS DECIMAL(12,2)) AS line_total, "
        "CAST(NULL AS TIMESTAMP) AS load_ts "
        "FROM silver_order_lines l JOIN silver_sales_transactions h ON l.transaction_id = h.transaction_id "
        "JOIN dim_date d ON d.calendar_date = h.transaction_date "
        "LEFT JOIN dim_customer c ON c.customer_id = h.customer_id "
        "LEFT JOIN dim_product p ON p.product_id = l.product_id "
        "LEFT JOIN dim_store s ON s.store_id = h.store_id "
        "LEFT JOIN dim_employee e ON e.employee_id = h.employee_id)"),
    "fact_sales_targets": (
        "(SELECT row_number() OVER (ORDER BY t.target_id) AS sales_target_fact_key, e.employee_key, d.date_key, "
        "t.target_id, t.target_amount, CAST(NULL AS TIMESTAMP) AS load_ts "
        "FROM silver_sales_targets t JOIN dim_employee e ON e.employee_id = t.employee_id "
        "JOIN dim_date d ON d.calendar_date = make_date(t.target_year, t.target_month, 1))"),
    "fact_inventory_snapshot": (
        "(SELECT row_number() OVER (ORDER BY i.inventory_id) AS inventory_fact_key, p.product_key, s.store_key, "
        "i.inventory_id, i.quantity_on_hand, CAST(NULL AS TIMESTAMP) AS snapshot_ts "
        "FROM silver_inventory_levels i JOIN dim_product p ON p.product_id = i.product_id "
        "JOIN dim_store s ON s.store_id = i.store_id)"),
    "vw_sales_flat": (
        "(SELECT f.date_key, d.calendar_date, d.year, d.quarter, d.month, d.month_name, c.customer_id, "
        "c.full_name AS customer_name, p.product_id, p.product_name, p.category, s.store_id, s.store_name, "
        "s.city, s.region, e.employee_id, e.full_name AS employee_name, f.transaction_id, f.order_line_id, "
        "f.quantity, f.unit_price, f.discount, f.line_total "
        "FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key "
        "LEFT JOIN dim_customer c ON c.customer_key = f.customer_key "
        "LEFT JOIN dim_product p ON p.product_key = f.product_key "
        "LEFT JOIN dim_store s ON s.store_key = f.store_key "
        "LEFT JOIN dim_employee e ON e.employee_key = f.employee_key)"),
    "vw_sales_targets_flat": (
        "(SELECT d.year, d.month, d.month_name, e.employee_id, e.full_name AS employee_name, f.target_id, "
        "f.target_amount FROM fact_sales_targets f JOIN dim_date d ON d.date_key = f.date_key "
        "JOIN dim_employee e ON e.employee_key = f.employee_key)"),
    "vw_inventory_flat": (
        "(SELECT p.product_id, p.product_name, p.category, s.store_id, s.store_name, s.city, s.region, "
        "f.inventory_id, f.quantity_on_hand, f.snapshot_ts FROM fact_inventory_snapshot f "
        "JOIN dim_product p ON p.product_key = f.product_key JOIN dim_store s ON s.store_key = f.store_key)"),
}

# The landed lines that load, with their fields c1..c8 by position.
_COUNTS = ("MAP {'customer_master': 2, 'employee_master': 3, 'store_master': 4, 'product_master': 4, "
           "'inventory_levels': 4, 'sales_targets': 5, 'sales_transactions': 8, 'order_lines': 7}")
_FIELD = """',( *"(?:[^"]|"")*"[^,]*|[^,]*)'"""
_VALUE = """CASE WHEN regexp_full_match(trim(f, ' '), '"(?:[^"]|"")*"', 's') THEN replace(trim(f, ' ')[2:-2], '""', '"') ELSE trim(f, ' ') END"""
LANDED = (
    "landed_lines AS (SELECT feed, file_name, line_number, arrived_at, "
    "[CASE WHEN v IN ('NULL', 'null', '') THEN NULL ELSE v END FOR v IN fields] AS c FROM ("
    f"SELECT *, [{_VALUE} FOR f IN regexp_extract_all(',' || line, {_FIELD}, 1)] AS fields FROM "
    "(SELECT DISTINCT * FROM landing_csv_lines) WHERE line_number > 1 AND line <> '') "
    f"WHERE len(fields) = {_COUNTS}[feed])")


def landed_bronze(landing_name: str, columns, *carry: str) -> str:
    """Landed lines of one feed under the feed's own column names."""
    named = [f"c[{i}] AS {column}" for i, column in enumerate(columns, 1)]
    return f"SELECT {', '.join([*named, *carry])} FROM landed_lines WHERE feed = '{landing_name}'"


# Every layer as a common table expression, usable by any statement below.
LAYERS = "WITH " + ",\n".join(f"{name} AS {body}" for name, body in {**SILVER, **GOLD}.items())


def over_layers(select: str) -> str:
    """A statement that may read any silver, gold or view relation by name."""
    return f"{LAYERS}\n{select}"


# Every raw table's columns.
RAW_FEEDS = {"customer_master": CUSTOMER_COLS, "employee_master": EMPLOYEE_COLS, "store_master": STORE_COLS,
               "product_master": PRODUCT_COLS, "sales_transactions": TRANSACTION_COLS, "order_lines": ORDER_LINE_COLS,
             "inventory_levels": INVENTORY_COLS, "sales_targets": TARGET_COLS}


def with_landed(select: str) -> str:
    """Like ``over_layers``, but every raw table also holds its feed's landed lines.

    ``select`` reads the layers over the raw tables alone as ``before_<layer>``.
    """
    raw = ", ".join(f"all_{name} AS (SELECT * FROM bronze_{name} UNION ALL {landed_bronze(name, columns)})"
                    for name, columns in RAW_FEEDS.items())
    layers = LAYERS.removeprefix("WITH ")
    before, after = layers, layers
    for name in {**SILVER, **GOLD}:
        before = re.sub(rf"\b{name}\b", f"before_{name}", before)
    for name in RAW_FEEDS:
        after = after.replace(f"bronze_{name}", f"all_{name}")
    return f"WITH {LANDED}, {raw}, {before}, {after}\n{select}"
