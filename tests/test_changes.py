"""Bulk change jobs against one-at-a-time Python models and SQL statements."""

from __future__ import annotations

import pytest

from retailyard.plans import changes as C
from tests import serial
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

DIRS = ["0.01", "odd"]


def _dir(sf: str) -> str:
    return sf_dir(sf) if sf != "odd" else sf_dir("0.01").replace("sf0.01", "odd")


@pytest.mark.parametrize("sf", DIRS)
def test_checkout_run_matches_serial_loop(spark, sf):
    got = {r.seq: (r.customer_id, r.outcome, r.total, r.units) for r in C.checkout_run(spark, _dir(sf)).collect()}
    want = serial.checkout_run(_dir(sf))
    assert got == want
    assert any(v[1] == "ok" for v in got.values())


@pytest.mark.parametrize("sf", DIRS)
def test_cart_changes_match_serial_loop(spark, sf):
    got = {(r.customer_id, r.product_id): r.quantity for r in C.apply_cart_changes(spark, _dir(sf)).collect()}
    assert got == serial.cart_changes(_dir(sf))


@pytest.mark.parametrize("sf", DIRS)
def test_checkouts_after_all_cart_changes_match_serial_loop(spark, sf):
    got = {r.seq: (r.customer_id, r.outcome, r.total, r.units) for r in C.cart_then_checkout(spark, _dir(sf)).collect()}
    assert got == serial.checkout_run(_dir(sf), serial.cart_changes(_dir(sf), untouched=True))
    assert {v[1] for v in got.values()} == {"ok", "empty", "insufficient_stock"}


@pytest.mark.parametrize("sf", DIRS)
def test_adjust_stock_matches_serial_loop(spark, sf):
    got = {r.id: (r.product_id, r.quantity, r.steps, r.last_updated) for r in C.adjust_stock(spark, _dir(sf)).collect()}
    assert got == serial.adjust_stock(_dir(sf))


@pytest.mark.parametrize("sf", DIRS)
def test_wishlist_changes_match_serial_loop(spark, sf):
    got = {(r.customer_id, r.product_id): r.added_at for r in C.apply_wishlist_changes(spark, _dir(sf)).collect()}
    assert got == serial.wishlist_changes(_dir(sf))


@pytest.mark.parametrize("sf", DIRS)
def test_task_changes_match_serial_loop(spark, sf):
    got = {
        r.id: (r.deleted, r.title, r.status, r.priority, r.assigned_to, r.due_date)
        for r in C.apply_task_changes(spark, _dir(sf)).collect()
    }
    assert got == serial.task_changes(_dir(sf))


@pytest.mark.parametrize("sf", DIRS)
def test_new_skus_and_emails_first_claim(spark, sf):
    got = {r.seq: r.outcome for r in C.create_products(spark, _dir(sf)).collect()}
    assert got == serial.first_claims(_dir(sf), "product_create", "sku", "products", ("name", "sku", "price"))
    got = {r.seq: r.outcome for r in C.add_customers(spark, _dir(sf)).collect()}
    assert got == serial.first_claims(_dir(sf), "customer_add", "email", "shoppers", ("name", "email"))


SQL_PAIRS = [
    (C.update_order_status, C.UPDATE_ORDER_STATUS_SQL),
    (C.update_return_status, C.UPDATE_RETURN_STATUS_SQL),
    (C.set_stock, C.SET_STOCK_SQL),
    (C.check_carts, C.CHECK_CARTS_SQL),
    (C.delete_products, C.DELETE_PRODUCTS_SQL),
]


@pytest.mark.parametrize("sf", DIRS)
@pytest.mark.parametrize("job,sql", SQL_PAIRS, ids=[p[0].__name__ for p in SQL_PAIRS])
def test_matches_sql(spark, job, sql, sf):
    assert assert_same(job(spark, _dir(sf)), duck(_dir(sf)), sql) > 0


@pytest.mark.parametrize("sf", DIRS)
def test_stock_after_changes_matches_serial_loop(spark, sf):
    got = {r.id: (r.quantity, r.low_stock_threshold, r.last_updated)
           for r in C.stock_after_changes(spark, _dir(sf)).collect()}
    assert got == serial.stock_after_changes(_dir(sf))


@pytest.mark.parametrize("sf", DIRS)
def test_unique_key_handovers_match_serial_loop(spark, sf):
    fields = ("name", "email", "phone", "address")
    got = {r.id: tuple(r[f] for f in fields) for r in C.update_customers(spark, _dir(sf)).collect()}
    assert got == serial.handover_updates(_dir(sf), "customer_update", "shoppers", "email", fields, True)
    fields = ("name", "sku", "description", "price", "category")
    got = {r.id: tuple(r[f] for f in fields) for r in C.update_products(spark, _dir(sf)).collect()}
    want = serial.handover_updates(_dir(sf), "product_update", "products", "sku", fields, False)
    want = {i: v[:3] + (None if v[3] is None else round(v[3], 2),) + v[4:] for i, v in want.items()}
    assert got == want
