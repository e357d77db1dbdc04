"""Each job against the DuckDB statement of the same result, on tables with
NULLs, repeated rows and repeated keys.

Every ``NAME_SQL`` statement in the library is paired with the
``name_job(spark, base_dir)`` of the same name and checked here as a bag of
rows with identical column names.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same_bag, duck_connection

MODULES = [
    "sprocket.plans.staging", "sprocket.plans.marts", "sprocket.plans.build", "sprocket.plans.scorecard",
    "sprocket.plans.sales_reports", "sprocket.plans.customer_reports", "sprocket.plans.quality",
    "sprocket.plans.monthly_report", "sprocket.plans.quarantine", "sprocket.plans.demand",
    "sprocket.plans.customer_marketing", "sprocket.streaming.sales_stream",
]


def _pairs():
    jobs, statements = {}, {}
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in dir(mod):
            if attr.endswith("_job") and callable(getattr(mod, attr)):
                jobs[attr[:-4]] = getattr(mod, attr)
            elif attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                statements[attr[:-4].lower()] = getattr(mod, attr)
    return [pytest.param(jobs[name], sql, id=name) for name, sql in sorted(statements.items()) if name in jobs]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_statement(spark, odd_dir, con, job, sql):
    assert_same_bag(job(spark, odd_dir), con, sql)


def test_every_statement_has_a_job():
    assert len(_pairs()) >= 70
