"""Jobs on a few made-up rows whose results are known."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from retailyard.functions.text import whole_json
from retailyard.operators import changes as C
from retailyard.schema import FEEDS, TABLES
from retailyard.sources.changes import requests

NOW = datetime(2027, 1, 1, 9)


def feed(spark, *bodies):
    rows = [(i, NOW, kind, body if isinstance(body, str) else json.dumps(body)) for i, (kind, body) in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, FEEDS["change_requests"])


def table(spark, name, *rows):
    fields = [f.name for f in TABLES[name].schema.fields]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], TABLES[name].schema)


def test_json_must_use_the_whole_text(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} more', '{"a":1}}', '{"a":1}] x', '{"a":1},{"b":2}', '{"a":1', "", "7"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    whole = {r.i for r in df.filter(whole_json(F.col("t")).isNotNull()).collect()}
    assert whole == {0, 1, 8}


def test_a_value_that_fits_no_column_only_drops_its_own_request(spark):
    rows = feed(
        spark,
        ("stock_set", {"product_id": 1, "quantity": 3_000_000_000}),
        ("stock_set", {"product_id": 1, "quantity": 5}),
        ("task_change", {"op": "create", "title": "a", "created_by": 1, "due_date": "2027-02-30"}),
        ("task_change", {"op": "create", "title": "b", "created_by": 1, "due_date": "2027-02-28"}),
    )
    assert [r.seq for r in requests(rows, "stock_set").collect()] == [2]
    assert [r.seq for r in requests(rows, "task_change").collect()] == [4]


def test_an_empty_item_rejects_the_order(spark):
    reqs = requests(feed(
        spark,
        ("order_create", {"customer_id": 1, "items": [{}]}),
        ("order_create", {"customer_id": 1, "items": [{"product_id": 1, "quantity": 2, "price": 1.5}]}),
        ("order_create", {"customer_id": 1, "items": []}),
        ("order_create", {"customer_id": 9, "items": []}),
    ), "order_create")
    ids = spark.createDataFrame([(1,)], "id long")
    got = {r.seq: (r.outcome, r.total, r.line_count) for r in C.create_orders(reqs, ids, ids).collect()}
    assert got == {
        1: ("bad_item", None, None), 2: ("ok", Decimal("3.00"), 1), 3: ("ok", Decimal("0.00"), 0),
        4: ("unknown_customer", None, None),
    }


def test_staff_tables_after_changes(spark):
    staff = table(spark, "staff", *(
        {"id": i, "name": n, "email": f"{n}@shop.example", "role": "admin"} for i, n in enumerate(["ann", "bob", "cy"], 1)
    ))
    tasks = table(
        spark, "staff_tasks", {"id": 1, "title": "t", "created_by": 1, "assigned_to": 2},
        {"id": 2, "title": "u", "created_by": 1, "assigned_to": 3},
    )
    messages = table(
        spark, "assistant_messages", {"id": 1, "conversation_id": 1, "channel": "staff", "user_id": 2, "role": "user", "content": "a"},
        {"id": 2, "conversation_id": 2, "channel": "staff", "user_id": 3, "role": "user", "content": "b"},
    )
    reqs = requests(feed(
        spark,
        ("staff_change", {"op": "add", "name": "new bob", "email": "BOB@shop.example"}),  # still taken
        ("staff_change", {"op": "delete", "id": 1}),  # created tasks
        ("staff_change", {"op": "delete", "id": 2}),
        ("staff_change", {"op": "add", "name": "new bob", "email": "BOB@shop.example", "role": ""}),
        ("staff_change", {"op": "add", "name": "third bob", "email": "bob@shop.example"}),
        ("staff_change", {"op": "add", "name": "dee", "email": "dee@shop.example", "role": "manager"}),
        ("staff_change", {"op": "add", "name": "no email"}),
    ), "staff_change")
    new_staff, new_tasks, new_messages = C.staff_after_changes(reqs, staff, tasks, messages)
    assert sorted((r.id, r.name, r.role) for r in new_staff.collect()) == [
        (1, "ann", "admin"), (3, "cy", "admin"), (4, "new bob", "support"), (5, "dee", "manager"),
    ]
    assert sorted((r.id, r.assigned_to) for r in new_tasks.collect()) == [(1, None), (2, 3)]
    assert [r.id for r in new_messages.collect()] == [2]


def test_saved_lists_after_changes(spark):
    old = datetime(2026, 1, 1)
    line = lambda i, which, product, quantity: {
        "id": i, "list": which, "customer_id": 1, "product_id": product, "quantity": quantity, "created_at": old}
    saved = table(
        spark, "saved_products", line(1, "cart", 1, None), line(2, "cart", 2, None), line(3, "cart", 3, 4),
        line(4, "wishlist", 1, None), line(5, "wishlist", 2, None), line(6, "wishlist", 3, None),
    )
    cart = lambda op, product, quantity=None: ("cart", {"op": op, "customer_id": 1, "product_id": product, "quantity": quantity})
    wish = lambda op, product: ("wishlist", {"op": op, "customer_id": 1, "product_id": product})
    rows = feed(
        spark, cart("add", 2, 2), cart("remove", 3), cart("add", 3), cart("add", 4, 0), cart("add", 5, 3), cart("set", 6, 3),
        wish("add", 1), wish("remove", 2), wish("add", 2), wish("remove", 3), wish("add", 7), wish("add", 7),
    )
    carts = C.carts_after_changes(requests(rows, "cart"), saved, blank=1)
    lists = C.wishlists_after_changes(requests(rows, "wishlist"), saved)
    got = sorted((r.list, r.product_id, r.id, r.quantity, r.created_at) for r in carts.unionByName(lists).collect())
    assert got == [
        ("cart", 1, 1, None, old), ("cart", 2, 2, 3, old), ("cart", 3, 3, 1, NOW), ("cart", 5, 11, 3, NOW),
        ("wishlist", 1, 4, None, old), ("wishlist", 2, 5, None, NOW), ("wishlist", 7, 17, None, NOW),
    ]
