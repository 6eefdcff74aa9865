"""Accounts of one person or household, found by the contact details they share.

A detail links each of its customers to the smallest one, so even the most shared
detail gives few links.  Details that many customers have are placeholders such as
``none@example.com`` and link nobody.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cleansing import trim_spaces
from larder.operators.graph import components
from larder.plans.feeds import CUSTOMER
from larder.plans.sqlref import t, valid_key
from larder.sources.tables import read_table

# A detail of more customers than this is a placeholder.
MOST_SHARED = 10
# Shorter phone numbers are none.
FEWEST_DIGITS = 7


def identity_groups(contacts: DataFrame, most_shared: int = MOST_SHARED) -> DataFrame:
    """The group of every customer with a valid id, over any number of shared details."""
    email = F.trim(F.lower("email"), F.lit(" \t\r\n"))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    details = (contacts.where(CUSTOMER.key_valid())
               .select(trim_spaces("customer_id").alias("customer_id"), F.explode(F.array(
                   F.when(email.contains("@"), F.concat(F.lit("email "), email)),
                   F.when(F.length(phone) >= FEWEST_DIGITS, F.concat(F.lit("phone "), phone)))).alias("detail")).distinct())
    shared = (details.where("detail IS NOT NULL").groupBy("detail").agg(F.count(F.lit(1)).alias("n"), F.min("customer_id").alias("smallest"))
              .where(F.col("n").between(2, most_shared)))
    groups = components(details.join(shared, "detail").select("customer_id", "smallest"))
    grouped = (details.select("customer_id").distinct().join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left")
               .select("customer_id", F.coalesce("component", "customer_id").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers grouped by the email addresses and phone numbers they share."""
    return identity_groups(read_table(spark, source_dir, "bronze_customer_contacts"))


# Reference statement (DuckDB), used by the tests.
CUSTOMER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE valid AS (
  SELECT {t('customer_id')} AS id, trim(lower(email), ' ' || chr(9) || chr(10) || chr(13)) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone
  FROM bronze_customer_contacts WHERE {valid_key('customer_id', CUSTOMER.key_pattern)}),
details AS (SELECT DISTINCT id, 'e' || email AS detail FROM valid WHERE contains(email, '@')
  UNION SELECT DISTINCT id, 'p' || phone FROM valid WHERE length(phone) >= {FEWEST_DIGITS}),
used AS (SELECT * FROM details WHERE detail IN (SELECT detail FROM details GROUP BY detail HAVING count(*) <= {MOST_SHARED})),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM used a JOIN used b USING (detail) WHERE a.id <> b.id),
reach AS (SELECT DISTINCT id AS a, id AS b FROM valid UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a"""
