"""The tables that checkouts and conversation requests write, on a small made-up shop."""

from __future__ import annotations

from decimal import Decimal

from retailyard.plans import changes
from tests.shop import START, write_shop

PRICE = Decimal("2.50")


def test_a_checkout_writes_orders_lines_stock_and_carts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "new_output_dir", lambda _, job: f"{tmp_path}/out")
    shop = write_shop(
        spark, str(tmp_path / "shop"), [("checkout", {"customer_id": 1, "address": "Here 1"}), ("checkout", {"customer_id": 2})],
        shoppers=[(i, "N", f"n{i}", None, None, START) for i in (1, 2)], products=[(1, "P", "P", None, PRICE, None, START)],
        inventory=[(1, 1, 2, 1, START), (2, 1, -1, 1, START), (3, 1, 5, 1, START)], shop_orders=[(7, "O", 1, None, PRICE, None, None, START, START)],
        saved_products=[(1, "cart", 1, 1, 4, START), (2, "cart", 2, 1, 3, START), (3, "wishlist", 1, 1, None, START)],
    )
    assert {r.seq: (r.outcome, r.total) for r in changes.checkout_run(spark, shop).collect()} == {1: ("ok", 4 * PRICE), 2: ("insufficient_stock", None)}
    table = lambda name: spark.read.parquet(f"{tmp_path}/out/{name}")
    order = table("new_orders").collect()
    assert [(r.id, r.customer_id, r.status, r.total, r.shipping_address) for r in order] == [(8, 1, "pending", 4 * PRICE, "Here 1")]
    assert [(r.order_id, r.product_id, r.quantity, r.price) for r in table("new_order_lines").collect()] == [(8, 1, 4, PRICE)]
    assert {r.id: r.quantity for r in table("inventory").collect()} == {1: 0, 2: -1, 3: 3}
    assert {r.id for r in table("saved_products").collect()} == {2, 3}


def test_chats_are_stored_and_deleted_by_their_owners(spark, tmp_path):
    turns = [(1, 5, "staff", 1, None, "user", "hi", START), (2, 6, "shop", None, 1, "user", "hi", START)]
    chat = {"request_id": 1, "channel": "shop", "owner_id": 1, "message": "m" * 61}
    shop = write_shop(spark, str(tmp_path / "shop"), [
        ("chat", chat), ("chat", {**chat, "conversation_id": 6}), ("chat", {**chat, "conversation_id": 5}),
        ("conversation_delete", {"id": 6, "owner_id": 2, "channel": "shop"}), ("conversation_delete", {"id": 6, "owner_id": 1, "channel": "shop"}),
        ("conversation_delete", {"id": 6, "owner_id": 1, "channel": "shop"}),
    ], assistant_messages=turns)
    assert {r.seq: (r.outcome, r.title) for r in changes.append_messages(spark, shop).collect()} == {
        1: ("opened", "m" * 60 + "..."), 2: ("joined", None), 3: ("not_owner", None)}
    assert {r.seq: (r.deleted, r.messages_removed) for r in changes.delete_conversations(spark, shop).collect()} == {
        4: (False, 0), 5: (True, 1), 6: (False, 0)}


def test_identifiers_resolve_to_accounts(spark, tmp_path):
    shop = write_shop(spark, str(tmp_path / "shop"), [
        ("customer_add", {"name": "x", "email": "ann@shop.example"}), ("staff_change", {"op": "delete", "id": 3, "name": "Sam"}),
    ], shoppers=[(4, "Ann", "ann@shop.example", None, None, START)], staff=[(3, "Sam", "sam@shop.example", "admin", START)])
    found = {tuple(r) for r in changes.resolve_accounts(spark, shop).collect()}
    assert any("ann@shop.example" in row and 4 in row for row in found) and any("Sam" in row and 3 in row for row in found)
