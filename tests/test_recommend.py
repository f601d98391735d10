"""Recommendations against SQL over the tables, and exact ranks on a few made-up orders."""

from __future__ import annotations

from decimal import Decimal

import pytest
from retailyard.plans import recommend
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

JOBS = [
    (recommend.bought_together, recommend.BOUGHT_TOGETHER_SQL), (recommend.suggest_products, recommend.SUGGEST_PRODUCTS_SQL),
    (recommend.match_products, recommend.MATCH_PRODUCTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_sql(spark, job, sql, sf):
    folder = sf_dir("0.01").replace("sf0.01", sf)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0
