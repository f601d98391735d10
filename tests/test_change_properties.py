"""Bulk changes on random request sequences (made up for the test) against
one-at-a-time loops."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailyard.operators import changes as C
from retailyard.schema import TABLES

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2027, 1, 1)

cart_ops = st.lists(
    st.tuples(
        st.sampled_from(["add", "set", "remove", "clear"]), st.sampled_from([1, 2]), st.sampled_from([1, 2, 3]),
        st.one_of(st.none(), st.integers(-1, 4)),
    ),
    max_size=25,
)
stored_carts = st.dictionaries(st.tuples(st.sampled_from([1, 2]), st.sampled_from([1, 2, 3])), st.integers(0, 3), max_size=4)


def _saved(spark, carts, lst):
    rows = [(i + 1, lst, c, p, q, T0) for i, ((c, p), q) in enumerate(sorted(carts.items()))]
    return spark.createDataFrame(rows, TABLES["saved_products"].schema)


@SETTINGS
@given(ops=cart_ops, stored=stored_carts)
def test_cart_changes(spark, ops, stored):
    reqs = spark.createDataFrame(
        [(i + 1, T0 + dt.timedelta(seconds=i), op, c, None if op == "clear" else p, q)
         for i, (op, c, p, q) in enumerate(ops)],
        "seq long, ts timestamp, op string, customer_id long, product_id long, quantity long",
    )
    got = {(r.customer_id, r.product_id): r.quantity for r in C.apply_cart_changes(reqs, _saved(spark, stored, "cart")).collect()}
    lines, touched = dict(stored), set()
    for op, c, p, q in ops:
        if op == "add":
            q = 1 if q is None else q
            if q >= 1:
                lines[(c, p)] = lines.get((c, p), 0) + q
                touched.add((c, p))
        elif op == "set":
            touched.add((c, p))
            if (c, p) in lines:
                if q is None or q < 1:
                    del lines[(c, p)]
                else:
                    lines[(c, p)] = q
        elif op == "remove":
            touched.add((c, p))
            lines.pop((c, p), None)
        else:
            for k in [k for k in lines if k[0] == c]:
                del lines[k]
    assert got == {k: v for k, v in lines.items() if k in touched}


@SETTINGS
@given(ops=st.lists(st.tuples(st.sampled_from(["add", "remove"]), st.sampled_from([1, 2]), st.sampled_from([1, 2])), max_size=20),
       stored=st.sets(st.tuples(st.sampled_from([1, 2]), st.sampled_from([1, 2])), max_size=3))
def test_wishlist_changes(spark, ops, stored):
    reqs = spark.createDataFrame(
        [(i + 1, T0 + dt.timedelta(seconds=i + 1), op, c, p) for i, (op, c, p) in enumerate(ops)],
        "seq long, ts timestamp, op string, customer_id long, product_id long",
    )
    saved = _saved(spark, {k: None for k in stored}, "wishlist")
    got = {(r.customer_id, r.product_id): r.added_at for r in C.apply_wishlist_changes(reqs, saved).collect()}
    on = {k: T0 for k in stored}
    touched = set()
    for i, (op, c, p) in enumerate(ops):
        touched.add((c, p))
        if op == "add":
            on.setdefault((c, p), T0 + dt.timedelta(seconds=i + 1))
        else:
            on.pop((c, p), None)
    assert got == {k: v for k, v in on.items() if k in touched}


@SETTINGS
@given(deltas=st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(-8, 8)), max_size=20), q0=st.integers(-3, 6))
def test_stock_floor(spark, deltas, q0):
    reqs = spark.createDataFrame(
        [(i + 1, T0, p, d) for i, (p, d) in enumerate(deltas)], "seq long, ts timestamp, product_id long, adjustment long"
    )
    inv = spark.createDataFrame([(10, 1, q0, 5, T0), (20, 2, q0, 5, T0)], TABLES["inventory"].schema)
    changed, _ = C.adjust_stock(reqs, inv)
    got = {r.product_id: r.quantity for r in changed.collect()}
    want = {}
    for p in {p for p, _ in deltas}:
        q = q0
        for pp, d in deltas:
            if pp == p:
                q = max(0, q + d)
        want[p] = q
    assert got == want
