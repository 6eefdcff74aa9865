"""Groups of customers by shared details, on contacts made up for the test."""

from larder.plans.identity import identity_groups

SCHEMA = "customer_id string, email string, phone string, country string"


def test_groups(spark):
    rows = [
        ("CUST-3", "Ann@example.com ", None, "x"), (" CUST-2", "ann@example.com\n", "+1 (555) 010-2030", None), ("CUST-1", "no address", "15550102030", None),
        ("CUST-4", "no address", "12345", None), ("CUST-5", None, None, None), ("CUST-5", None, None, None), ("#N/A", "ann@example.com", None, None),
        *[(f"CUST-{i}", "none@example.com", None, None) for i in range(10, 21)]]
    got = {r.customer_id: (r.group_id, r.group_size) for r in identity_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    alone = {f"CUST-{i}": (f"CUST-{i}", 1) for i in (4, 5, *range(10, 21))}
    assert got == {f"CUST-{i}": ("CUST-1", 3) for i in (1, 2, 3)} | alone


def test_long_chain_and_no_rows(spark):
    chain = [(f"CUST-{100 + i + side}", f"link{i}@example.com", None, None) for i in range(40) for side in (0, 1)]
    contacts = spark.createDataFrame(chain, SCHEMA)
    assert {(r.group_id, r.group_size) for r in identity_groups(contacts).collect()} == {("CUST-100", 41)}
    assert identity_groups(contacts.limit(0)).count() == 0
