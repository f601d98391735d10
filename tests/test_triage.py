"""Change-feed triage on made-up request bodies (invented for the test)."""

from __future__ import annotations

import datetime as dt

from retailyard.sources.changes import requests, triage

CASES = [
    (1, "cart", '{"op": "add", "customer_id": 5, "product_id": 1, "quantity": null}', None),
    (2, "cart", '{"op": "add", "customer_id": "5", "product_id": 1}', "bad_type"),
    (3, "cart", '{"op": "add", "product_id": 1}', "missing_field"),
    (4, "cart", '{"op": "clear", "customer_id": 3, "product_id": null}', None),
    (5, "Cart", '{"op": "clear", "customer_id": 3}', "unknown_kind"),
    (6, "order_create", '{"customer_id": 1, "items": [{"product_id": "x", "quantity": 1, "price": 2}]}', "bad_type"),
    (7, "order_create", '{"customer_id": 1, "items": [{"product_id": 2, "quantity": 1, "price": 2.5}]}', None),
    (8, "order_create", '{"customer_id": 1}', "missing_field"),
    (9, "task_change", '{"op": "create", "id": null, "title": "t"}', None),
    (10, "task_change", '{"op": "update", "title": "t"}', "missing_field"),
    (11, "chat", '[1, 2]', "bad_json"),
    (12, "chat", '{"request_id": 1, "owner_id": 2, "message": "hi", "budget": "12"}', "bad_type"),
    (13, "stock_adjust", '{"product_id": 4, "adjustment": 2.5}', "bad_type"),
    (14, "stock_adjust", '{"product_id": 4, "adjustment": -3, "extra": "kept"}', None),
    (15, "checkout", '{"customer_id": 9', "bad_json"),
    (15, "checkout", '{"customer_id": 9', "bad_json"),
]


def _feed(spark):
    ts = dt.datetime(2027, 1, 1)
    return spark.createDataFrame([(s, ts, k, b) for s, k, b, _ in CASES], "seq long, ts timestamp, kind string, body string")


def test_reasons(spark):
    got = {r.seq: (r.reason, r.valid) for r in triage(_feed(spark)).collect()}
    want = {s: (reason, reason is None) for s, _, _, reason in CASES}
    assert got == want


def test_single_kind_agrees(spark):
    feed = _feed(spark)
    for kind in {k for _, k, _, _ in CASES if k != "Cart"}:
        got = {r.seq for r in requests(feed, kind).collect()}
        want = {s for s, k, _, reason in CASES if k == kind and reason is None}
        assert got == want, kind


def test_bodies_are_parsed_once(spark):
    for rows in (requests(_feed(spark), "chat"), triage(_feed(spark)).where("valid")):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        # One parse tests that the text is whole, one gives the value.
        assert plan.count("parseJson") == 2, plan
