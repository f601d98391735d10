"""Plain one-request-at-a-time models of the bulk change jobs, for tests.

They read the same Parquet tables with DuckDB, parse bodies with ``json`` and
apply requests in seq order with ordinary Python loops.
"""

from __future__ import annotations

import decimal
import json
import os

import duckdb

from retailyard.sources.changes import KIND_FIELDS, REQUIRED


def table(data_dir: str, name: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _type_ok(v, cls: str) -> bool:
    if v is None:
        return True
    if cls == "int":
        return isinstance(v, int) and not isinstance(v, bool)
    if cls == "num":
        return isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool)
    if cls == "str":
        return isinstance(v, str)
    if cls == "array":
        return isinstance(v, list)
    raise ValueError(cls)


def valid_requests(data_dir: str, kind: str) -> list[dict]:
    """Valid requests of one kind, one per seq, in seq order, with seq and ts added."""
    seen = {}
    for r in table(data_dir, "change_requests"):
        if r["kind"] == kind and r["seq"] not in seen:
            seen[r["seq"]] = r
    out = []
    for seq in sorted(seen):
        r = seen[seq]
        try:
            body = json.loads(r["body"], parse_float=decimal.Decimal)
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        if not all(_type_ok(body.get(f), c) for f, c in KIND_FIELDS[kind]):
            continue
        if kind == "order_create" and isinstance(body.get("items"), list):
            if not all(isinstance(i, dict) and _type_ok(i.get("product_id"), "int")
                       and _type_ok(i.get("quantity"), "int") and _type_ok(i.get("price"), "num")
                       for i in body["items"]):
                continue
        ok = True
        for spec in REQUIRED.get(kind, ()):
            name, _, cond = spec.partition(" ")
            if cond and body.get("op") == cond.split("!=")[1]:
                continue
            if body.get(name) is None:
                ok = False
        if ok:
            out.append({**body, "seq": seq, "ts": r["ts"]})
    return out


def checkout_run(data_dir: str, lines: dict[tuple, int] | None = None) -> dict[int, tuple]:
    """Checkouts of stored carts, or of ``lines`` by (customer, product)."""
    stock: dict[int, int] = {}
    for i in table(data_dir, "inventory"):
        stock[i["product_id"]] = stock.get(i["product_id"], 0) + (i["quantity"] or 0)
    price = {p["id"]: p["price"] for p in table(data_dir, "products")}
    carts: dict[int, list] = {}
    for (c, p), q in (lines or {}).items():
        carts.setdefault(c, []).append((p, q))
    for s in sorted(table(data_dir, "saved_products"), key=lambda s: s["id"]) if lines is None else ():
        if s["list"] == "cart":
            carts.setdefault(s["customer_id"], []).append((s["product_id"], s["quantity"] or 0))
    out = {}
    for r in valid_requests(data_dir, "checkout"):
        c = r["customer_id"]
        lines = carts.get(c, [])
        if not lines:
            out[r["seq"]] = (c, "empty", None, None)
            continue
        if any(p not in price or q > stock.get(p, 0) for p, q in lines):
            out[r["seq"]] = (c, "insufficient_stock", None, None)
            continue
        for p, q in lines:
            stock[p] = stock.get(p, 0) - q
        total = sum((q * price[p] for p, q in lines), decimal.Decimal(0))
        out[r["seq"]] = (c, "ok", total, sum(q for _, q in lines))
        carts[c] = []
    return out


def cart_changes(data_dir: str, untouched: bool = False) -> dict[tuple, int]:
    """Cart lines that a request touched, or all of them."""
    lines = {}
    for s in table(data_dir, "saved_products"):
        if s["list"] == "cart":
            lines[(s["customer_id"], s["product_id"])] = s["quantity"] or 0
    touched = set()
    for r in valid_requests(data_dir, "cart"):
        c, p, op, q = r["customer_id"], r.get("product_id"), r["op"], r.get("quantity")
        if op == "add":
            q = 1 if q is None else q
            if q < 1:
                continue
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
        elif op == "clear":
            for k in [k for k in lines if k[0] == c]:
                del lines[k]
    return {k: v for k, v in lines.items() if untouched or k in touched}


def adjust_stock(data_dir: str) -> dict[int, tuple]:
    inv = table(data_dir, "inventory")
    per = {}
    for r in valid_requests(data_dir, "stock_adjust"):
        if r.get("adjustment") is not None:
            per.setdefault(r["product_id"], []).append(r)
    out = {}
    for i in inv:
        reqs = per.get(i["product_id"])
        if not reqs:
            continue
        q = i["quantity"] or 0
        for r in reqs:
            q = max(0, q + r["adjustment"])
        out[i["id"]] = (i["product_id"], q, len(reqs), reqs[-1]["ts"])
    return out


def wishlist_changes(data_dir: str) -> dict[tuple, object]:
    on = {}
    for s in table(data_dir, "saved_products"):
        if s["list"] == "wishlist":
            on[(s["customer_id"], s["product_id"])] = s["created_at"]
    touched = set()
    for r in valid_requests(data_dir, "wishlist"):
        k = (r["customer_id"], r["product_id"])
        if r["op"] == "add":
            touched.add(k)
            on.setdefault(k, r["ts"])
        elif r["op"] == "remove":
            touched.add(k)
            on.pop(k, None)
    return {k: v for k, v in on.items() if k in touched}


def first_claims(data_dir: str, kind: str, key: str, table_name: str, required: tuple) -> dict[int, str]:
    held = {str(row[key]).lower() for row in table(data_dir, table_name) if row[key] is not None}
    out = {}
    for r in valid_requests(data_dir, kind):
        if any(r.get(f) is None for f in required):
            out[r["seq"]] = "missing"
        elif r[key].lower() in held:
            out[r["seq"]] = "duplicate_" + key
        else:
            held.add(r[key].lower())
            out[r["seq"]] = "ok"
    return out


def task_changes(data_dir: str) -> dict[int, tuple]:
    tasks = {t["id"]: dict(t) for t in table(data_dir, "staff_tasks")}
    stored = set(tasks)
    deleted, changed = set(), set()
    import datetime as dt

    for r in valid_requests(data_dir, "task_change"):
        tid, op = r.get("id"), r["op"]
        if op == "create" or tid not in stored or tid in deleted:
            continue
        if op == "delete":
            deleted.add(tid)
            changed.add(tid)
        elif op == "update":
            t = tasks[tid]
            due = r.get("due_date")
            try:
                due = dt.date.fromisoformat(due) if due else None
            except ValueError:
                due = None
            t.update(title=r.get("title"), description=r.get("description"), assigned_to=r.get("assigned_to"),
                     status=r.get("status"), priority=r.get("priority"), due_date=due)
            changed.add(tid)
        elif op == "status":
            tasks[tid]["status"] = r.get("status")
            changed.add(tid)
    out = {}
    for tid in changed:
        if tid in deleted:
            out[tid] = (True, None, None, None, None, None)
        else:
            t = tasks[tid]
            out[tid] = (False, t["title"], t["status"], t["priority"], t["assigned_to"], t["due_date"])
    return out


def stock_after_changes(data_dir: str) -> dict[int, tuple]:
    events = []
    for r in valid_requests(data_dir, "stock_set"):
        events.append((r["seq"], "set", r))
    for r in valid_requests(data_dir, "stock_adjust"):
        if r.get("adjustment") is not None:
            events.append((r["seq"], "adjust", r))
    events.sort(key=lambda e: e[0])
    out = {}
    for i in table(data_dir, "inventory"):
        mine = [e for e in events if e[2]["product_id"] == i["product_id"]]
        if not mine:
            continue
        q, t = i["quantity"], i["low_stock_threshold"]
        for _, kind, r in mine:
            if kind == "set":
                q = r.get("quantity")
                if r.get("low_stock_threshold") is not None:
                    t = r["low_stock_threshold"]
            else:
                q = max(0, (q or 0) + r["adjustment"])
        out[i["id"]] = (q, t, mine[-1][2]["ts"])
    return out


def handover_updates(data_dir: str, kind: str, table_name: str, key: str, fields: tuple, staff_form: bool):
    """Final changed rows after updates that may claim a unique text key held
    by another row at batch start or claimed earlier in the batch."""
    rows = {r["id"]: dict(r) for r in table(data_dir, table_name)}
    start = {}
    for r in rows.values():
        if r[key] is not None:
            start.setdefault(r[key].lower(), set()).add(r["id"])
    claimed: dict[str, int] = {}
    changed = set()
    for r in valid_requests(data_dir, kind):
        rid = r.get("id")
        if rid not in rows:
            continue
        form = r.get("form") if staff_form else "staff"
        if form == "self":
            row = rows[rid]
            row["name"] = r.get("name")
            row["phone"] = r.get("phone") or None
            row["address"] = r.get("address") or None
            changed.add(rid)
            continue
        value = r.get(key)
        if value is None and not staff_form:
            continue
        if value is not None:
            k = value.lower()
            if start.get(k, set()) - {rid} or claimed.get(k, rid) != rid:
                continue
            claimed.setdefault(k, rid)
        for f in fields:
            rows[rid][f] = r.get(f)
        changed.add(rid)
    return {i: tuple(rows[i][f] for f in fields) for i in changed}
