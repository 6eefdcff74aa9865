"""Every job with a reference statement returns the same rows as DuckDB does.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.  Audit timestamps are not compared.
"""

import importlib

import pytest

from tests.oracle import assert_same, duck

MODULES = ["larder.plans.silver", "larder.plans.quality", "larder.plans.gold", "larder.plans.views",
           "larder.plans.reports", "larder.plans.audit", "larder.plans.analytics", "larder.plans.restatement",
           "larder.plans.replenishment", "larder.plans.identity", "larder.plans.stock", "larder.plans.profile",
           "larder.plans.changes"]


def _jobs():
    out = []
    for name in MODULES:
        try:
            mod = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if callable(getattr(mod, job, None)):
                    out.append((name, job))
    return sorted(out)


JOBS = _jobs()


@pytest.fixture(scope="module")
def cons(sf_small, odd_dir):
    return {"sf0.01": (sf_small, duck(sf_small)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", JOBS)
def test_matches_reference(spark, cons, module, job, which):
    mod = importlib.import_module(module)
    source_dir, con = cons[which]
    df = getattr(mod, job)(spark, source_dir)
    assert_same(df, con, getattr(mod, job.upper() + "_SQL"))
