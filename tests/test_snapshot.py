"""The next snapshot against a replay of the feed, one request at a time."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from retailyard.operators import event_logs
from retailyard.plans import changes
from retailyard.schema import ORDER_STATUSES, TABLES
from tests.conftest import sf_dir
from tests.replay import Replay
from tests.shop import START, write_shop


def _same_as_replay(spark, folder):
    paths = {r.table_name: (r.path, r.rows_after) for r in changes.next_snapshot(spark, folder).collect()}
    model = Replay(folder)
    for name in TABLES:
        want = model.rows(name)
        columns = [f.name for f in TABLES[name].schema.fields if (name, f.name) != ("saved_products", "id")]
        table = spark.read.schema(TABLES[name].schema).parquet(paths[name][0])
        got = sorted((tuple(r) for r in table.select(*columns).collect()), key=repr)
        missing, extra = [r for r in want if r not in set(got)][:3], [r for r in got if r not in set(want)][:3]
        assert got == want, f"{name}: missing {missing}, extra {extra}"
        assert table.select("id").distinct().count() == paths[name][1] == len(want)


def _random_requests(rng: random.Random, n: int) -> list[tuple[str, dict]]:
    """Made-up requests about few rows, so that they get in each other's way; later ones name new rows too."""
    some = lambda top, seq: rng.choice([*range(1, top + 1), rng.randint(top + 1, top + seq)])
    out = []
    for seq in range(1, n + 1):
        shopper, product, text = some(4, seq), some(5, seq), rng.choice(["a", "b", "C", "c", "d"])
        out.append(rng.choice([
            ("customer_add", {"name": "New", "email": text, "phone": "", "form": rng.choice(["self", "staff"])}),
            ("customer_update", {"id": shopper, "name": "Changed", "email": rng.choice([text, None]), "phone": "", "form": rng.choice(["self", "staff"])}),
            ("product_create", {"name": "P", "sku": text, "price": 2.5, "initial_stock": rng.choice([None, 4])}),
            ("product_update", {"id": product, "name": "Q", "sku": text, "price": rng.randint(1, 9)}),
            ("product_delete", {"id": product}), ("product_delete", {"id": product}),
            ("stock_set", {"product_id": product, "quantity": rng.randint(-1, 6), "low_stock_threshold": rng.choice([None, 2])}),
            ("stock_adjust", {"product_id": product, "adjustment": rng.randint(-4, 4)}),
            ("order_create", {"customer_id": shopper, "items": [{"product_id": product, "quantity": rng.randint(0, 3), "price": 1.5}] * rng.randint(0, 2)}),
            ("order_status", {"id": some(2, seq), "status": rng.choice([*ORDER_STATUSES, "lost"]), "notes": rng.choice([None, "", "n"])}),
            *[("cart", {"op": rng.choice(["add", "add", "add", "set", "remove", "clear"]), "customer_id": shopper, "product_id": product,
                        "quantity": rng.choice([None, 0, 1, 2, 3])})] * 5,
            *[("checkout", {"customer_id": shopper, "address": "x"})] * 4,
            ("wishlist", {"op": rng.choice(["add", "remove"]), "customer_id": shopper, "product_id": product}),
            ("return_create", {"order_id": some(2, seq), "customer_id": shopper, "reason": "r"}),
            ("return_request", {"order_id": some(2, seq), "customer_id": shopper, "reason": "r", "detail": "d"}),
            ("return_status", {"id": some(1, seq), "status": "approved"}),
            ("task_change", {"op": rng.choice(["create", "update", "status", "delete"]), "id": some(2, seq), "title": "t",
                             "created_by": rng.randint(1, 4), "assigned_to": rng.randint(1, 4), "status": "done"}),
            ("staff_change", {"op": rng.choice(["add", "delete", "delete"]), "id": rng.randint(1, 4), "name": "S", "email": text}),
            ("chat", {"request_id": seq, "channel": rng.choice(["staff", "shop"]), "owner_id": rng.randint(1, 3), "message": "m",
                      "conversation_id": rng.choice([None, some(2, seq)])}),
            ("conversation_delete", {"id": some(2, seq), "channel": rng.choice(["staff", "shop"]), "owner_id": rng.randint(1, 3)}),
        ]))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_random_requests(spark, tmp_path, seed):
    price = Decimal("3.00")
    folder = write_shop(
        spark, str(tmp_path), _random_requests(random.Random(seed), 220),
        staff=[(i, f"S{i}", "abxy"[i - 1], "admin", START) for i in range(1, 5)],
        shoppers=[(i, f"N{i}", "aAbz"[i - 1], None, None, START) for i in range(1, 5)],
        products=[(i, f"P{i}", "abxyz"[i - 1], None, price, None, START) for i in range(1, 6)],
        inventory=[(i, p, q, 1, START) for i, (p, q) in enumerate([(1, 3), (1, 2), (2, 0), (3, None), (4, 9)], 1)],
        shop_orders=[(i, f"ORD-{i}", i, "pending", price, None, None, START, START) for i in (1, 2)],
        order_lines=[(1, 1, 1, 1, price)], order_returns=[(1, 1, 1, "r", "pending", None, None, START, START)],
        staff_tasks=[(i, "t", None, i, i, "todo", None, None, START) for i in (1, 2)],
        saved_products=[(i, name, c, p, q, START) for i, (name, c, p, q) in enumerate(
            [("cart", 1, 1, 2), ("cart", 1, 2, None), ("cart", 2, 1, 3), ("wishlist", 1, 5, None), ("wishlist", 2, 4, None)], 1)],
        assistant_messages=[(1, 1, "staff", 1, None, "user", "hi", START), (2, 2, "shop", None, 2, "user", "hi", START)],
    )
    _same_as_replay(spark, folder)


def test_whole_feed(spark):
    _same_as_replay(spark, sf_dir("0.001"))


def test_deletions_of_a_best_seller_do_not_multiply(spark, tmp_path, monkeypatch):
    # 30 shoppers hold product 1, and 30 requests try to delete it though it was ordered; product 2 can be deleted.
    price, sizes, replay = Decimal("3.00"), [], event_logs.replay

    def counted(events, key, *rest):
        sizes.append(events.count())
        return replay(events, key, *rest)

    monkeypatch.setattr(event_logs, "replay", counted)
    folder = write_shop(
        spark, str(tmp_path), [*[("product_delete", {"id": 1})] * 30, ("product_delete", {"id": 2}), ("checkout", {"customer_id": 3, "address": "x"})],
        shoppers=[(i, f"N{i}", f"m{i}", None, None, START) for i in range(1, 31)],
        products=[(i, f"P{i}", f"s{i}", None, price, None, START) for i in (1, 2)], inventory=[(1, 1, 5, 1, START)],
        shop_orders=[(1, "ORD-1", 1, "pending", price, None, None, START, START)], order_lines=[(1, 1, 1, 1, price)],
        saved_products=[(i, "cart", i, 1, 1, START) for i in range(1, 31)] + [(31, "cart", 3, 2, 1, START)],
    )
    _same_as_replay(spark, folder)
    assert max(sizes) < 100
