"""Demand forecasts: held-out accuracy, and small made-up shops."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailyard.operators.reports import forecast_demand
from retailyard.plans import reports
from retailyard.sources.tables import Tables
from tests.conftest import sf_dir

CUTOFF = dt.datetime(2026, 12, 1)


def _ordered(t: Tables, start: dt.datetime) -> dict[int, int]:
    orders = t.shop_orders.where((F.col("created_at") >= start) & (F.col("created_at") < start + dt.timedelta(days=30)))
    lines = t.order_lines.join(orders.where("status <> 'cancelled'").select(F.col("id").alias("order_id")), "order_id")
    return {r[0]: r[1] for r in lines.groupBy("product_id").agg(F.sum("quantity")).collect()}


@pytest.mark.parametrize("sf", ["0.001", "0.01", "0.1"])
def test_the_forecast_beats_last_month(spark, sf):
    t = Tables(spark, sf_dir(sf))
    expected = dict(map(tuple, reports.forecast_demand(spark, sf_dir(sf)).collect()))
    before, after = _ordered(t, CUTOFF - dt.timedelta(days=30)), _ordered(t, CUTOFF)
    assert len(expected) == t.products.count() and min(expected.values()) >= 0
    error = sum(abs(e - after.get(p, 0)) for p, e in expected.items())
    base = sum(abs(before.get(p, 0) - after.get(p, 0)) for p in expected)
    assert error <= (0.8 if sum(before.get(p, 0) for p in expected) >= 1000 else 1) * base


def _forecast(spark, sales: list[tuple]) -> dict[int, float]:
    """Sales are (product, days before the cutoff, units, status)."""
    orders = [(i, None if d is None else CUTOFF - dt.timedelta(days=d), s) for i, (_, d, _, s) in enumerate(sales)]
    lines = [(i, p, q) for i, (p, _, q, _) in enumerate(sales)] + [(10_000, 1, 500)]
    return dict(map(tuple, forecast_demand(
        spark.range(1, 5), spark.createDataFrame(lines, "order_id long, product_id long, quantity int"),
        spark.createDataFrame(orders, "id long, created_at timestamp, status string"), str(CUTOFF),
    ).collect()))


def test_bulk_orders_new_products_and_orders_that_do_not_count(spark):
    steady = [(1, 15 + 30 * m, 4, "delivered") for m in range(12)]
    other = [
        (1, 20, 400, "delivered"),  # once, in bulk
        (2, 3, 6, "pending"),  # new this month
        (3, 5, 9, "cancelled"), (3, 5, 9, None), (3, None, 9, "pending"),
        (99, 5, 9, "pending"),  # not in the catalog
    ]
    want = {1: 4.0, 2: 6.0, 3: 0.0, 4: 0.0}
    assert _forecast(spark, steady + other) == want
    later = [(p, -d, 50, "pending") for p in (1, 2, 3, 4) for d in (0, 1, 40)]
    assert _forecast(spark, steady + other + later) == want


def test_without_orders_nothing_is_expected(spark):
    assert _forecast(spark, [(1, -1, 5, "pending")]) == {1: 0.0, 2: 0.0, 3: 0.0, 4: 0.0}
