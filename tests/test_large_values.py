"""Requests whose values no column can hold get a reason and leave the others alone."""

from __future__ import annotations

import json
from decimal import Decimal

from retailyard.plans import changes
from retailyard.schema import FEEDS
from retailyard.sources.tables import table_path
from tests.shop import START, write_shop

SHOPPERS = [(1, "Ann", "ann@shop.example", None, None, START)]
PRODUCTS = [(1, "Lamp", "L-1", None, Decimal("5.00"), None, START)]
ORDERS = [(1, "ORD-1", 1, "delivered", Decimal("5.00"), None, None, START, START)]
HUGE = 10**10


def _order(*lines):
    return "order_create", {"customer_id": 1, "items": [dict(zip(("product_id", "quantity", "price"), line)) for line in lines]}


def _outcomes(df):
    return {r.seq: r.outcome for r in df.collect()}


def test_each_new_order_has_a_decision(spark, tmp_path):
    shop = write_shop(spark, str(tmp_path), [
        _order((1, 2, 5)), _order((1, 1, HUGE)), _order((1, HUGE, 1)), _order((1, 1, 60_000_000), (1, 1, 60_000_000)),
        _order((1, 0, 5)), _order((1, 1, 99_999_999.99)),
    ], shoppers=SHOPPERS, products=PRODUCTS)
    assert _outcomes(changes.create_orders(spark, shop)) == {
        1: "ok", 2: "out_of_range", 3: "out_of_range", 4: "out_of_range", 5: "bad_item", 6: "ok"}


def test_orders_have_lines_whatever_their_seq(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("retailyard.plans.changes.new_output_dir", lambda spark, job: str(tmp_path / job))
    shop = write_shop(spark, str(tmp_path), [_order((1, 2, 5), (1, 3, 5))], shoppers=SHOPPERS, products=PRODUCTS)
    late = [(10**15, START, *_order((1, 4, 5)))]
    feed = spark.createDataFrame([(seq, ts, kind, json.dumps(body)) for seq, ts, kind, body in late], FEEDS["change_requests"])
    feed.write.mode("append").parquet(table_path(shop, "change_requests"))
    assert _outcomes(changes.create_orders(spark, shop)) == {1: "ok", 10**15: "ok"}
    lines = spark.read.parquet(str(tmp_path / "create_orders" / "new_order_lines")).collect()
    assert sorted((r.id, r.order_id, r.quantity) for r in lines) == [(1, 1, 2), (2, 1, 3), (3, 10**15, 4)]
    tables = {r.table_name: r.path for r in changes.next_snapshot(spark, shop).collect()}
    assert sorted((r.id, r.order_id) for r in spark.read.parquet(tables["order_lines"]).collect()) == [(1, 1), (2, 1), (3, 10**15)]


def test_each_new_product_and_return_has_a_decision(spark, tmp_path):
    back = {"order_id": 1, "customer_id": 1, "reason": "Other"}
    product = {"name": "Desk", "price": 20, "initial_stock": 3}
    shop = write_shop(spark, str(tmp_path), [
        ("product_create", {**product, "sku": "D-1", "price": HUGE}), ("product_create", {**product, "sku": "D-1"}),
        ("product_create", {**product, "sku": "d-1"}), ("product_create", {**product, "sku": "D-2", "initial_stock": HUGE}),
        ("return_create", {**back, "refund_amount": HUGE}), ("return_create", {**back, "refund_amount": None}),
        ("return_create", {**back, "order_id": 9}), ("return_create", {**back, "customer_id": 9}),
        ("return_create", {**back, "reason": None}),
        ("return_request", {**back, "refund_amount": HUGE}), ("return_request", {**back, "refund_amount": 0, "detail": "bent"}),
        ("return_request", {**back, "customer_id": 9}),
    ], shoppers=SHOPPERS, products=PRODUCTS, shop_orders=ORDERS)
    assert _outcomes(changes.create_products(spark, shop)) == {1: "out_of_range", 2: "ok", 3: "duplicate_sku", 4: "out_of_range"}
    assert {tuple(r) for r in changes.create_returns(spark, shop).collect()} == {
        (5, "out_of_range", None), (6, "ok", None), (7, "unknown_order", None), (8, "unknown_customer", None), (9, "missing", None)}
    assert {tuple(r) for r in changes.request_returns(spark, shop).collect()} == {
        (10, "out_of_range", None, None), (11, "ok", "Other: bent", Decimal("5.00")), (12, "not_owner", None, None)}


def test_sums_beyond_the_column_stay_at_its_limit(spark, tmp_path):
    most = 2**31 - 1
    cart = {"op": "add", "customer_id": 1, "product_id": 1}
    shop = write_shop(spark, str(tmp_path), [
        ("stock_adjust", {"product_id": 1, "adjustment": 2_000_000_000}), ("stock_adjust", {"product_id": 1, "adjustment": 2_000_000_000}),
        ("cart", {**cart, "quantity": 2_000_000_000}), ("cart", {**cart, "quantity": 2_000_000_000}), ("cart", {**cart, "quantity": HUGE}),
    ], shoppers=SHOPPERS, products=PRODUCTS, inventory=[(1, 1, 3, 5, START)])
    assert [r.quantity for r in changes.adjust_stock(spark, shop).collect()] == [most]
    assert [r.quantity for r in changes.stock_after_changes(spark, shop).collect()] == [most]
    assert [r.quantity for r in changes.apply_cart_changes(spark, shop).collect()] == [most]
    assert [r.quantity for r in changes.saved_after_changes(spark, shop).collect()] == [most]
