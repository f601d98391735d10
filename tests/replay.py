"""The whole change feed applied one request at a time with ordinary loops, as a model for tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

from retailyard.schema import ORDER_STATUSES, RETURN_STATUSES, TABLES
from retailyard.sources.changes import KINDS
from tests.serial import valid_requests

CENT = Decimal("0.01")


def _table(folder: str, name: str) -> dict[int, dict]:
    path = os.path.join(folder, f"{name}.parquet")
    source = duckdb.read_parquet(os.path.join(path, "*.parquet") if os.path.isdir(path) else path)
    return {row[0]: dict(zip(source.columns, row)) for row in source.fetchall()}


class Replay:
    """The tables, as dictionaries by id, and one method for each kind of request."""

    def __init__(self, folder: str):
        self.t = {name: _table(folder, name) for name in TABLES}
        self.top = {name: max(rows, default=0) for name, rows in self.t.items()}
        self.top["conversations"] = max((m["conversation_id"] for m in self.t["assistant_messages"].values()), default=0)
        self.new_lines = 0
        self.ordered = {line["product_id"] for line in self.t["order_lines"].values()}
        requests = [(r["seq"], kind, r) for kind in KINDS for r in valid_requests(folder, kind)]
        for _, kind, request in sorted(requests, key=lambda r: r[0]):
            getattr(self, kind)(request, request["seq"], request["ts"])

    def _new(self, table: str, seq: int, **row) -> int:
        new = self.top[table] + seq
        self.t[table][new] = {"id": new, **row}
        return new

    def _held(self, table: str, key: str, value: str, by=None) -> bool:
        return any(r[key] is not None and r[key].lower() == value.lower() and i != by for i, r in self.t[table].items())

    # shoppers
    def customer_add(self, r, seq, ts):
        if r.get("name") is None or r.get("email") is None or self._held("shoppers", "email", r["email"]):
            return
        own = r.get("form") == "self"
        self._new("shoppers", seq, name=r["name"], email=r["email"], phone=(r.get("phone") or None) if own else r.get("phone"),
                  address=None if own else r.get("address"), created_at=ts)

    def customer_update(self, r, seq, ts):
        row = self.t["shoppers"].get(r["id"])
        if row and r.get("form") == "self":
            row.update(name=r.get("name"), phone=r.get("phone") or None, address=r.get("address") or None)
        elif row and (r.get("email") is None or not self._held("shoppers", "email", r["email"], r["id"])):
            row.update(name=r.get("name"), email=r.get("email"), phone=r.get("phone"), address=r.get("address"))

    # products and stock
    def product_create(self, r, seq, ts):
        if None in (r.get("name"), r.get("sku"), r.get("price")) or self._held("products", "sku", r["sku"]):
            return
        product = self._new("products", seq, name=r["name"], sku=r["sku"], description=r.get("description"),
                            price=Decimal(r["price"]).quantize(CENT), category=r.get("category"), created_at=ts)
        self._new("inventory", seq, product_id=product, quantity=r.get("initial_stock") or 0,
                  low_stock_threshold=r.get("low_stock_threshold") or 10, last_updated=ts)

    def product_update(self, r, seq, ts):
        row = self.t["products"].get(r["id"])
        if row and r.get("sku") is not None and not self._held("products", "sku", r["sku"], r["id"]):
            price = r.get("price")
            row.update(name=r.get("name"), sku=r["sku"], description=r.get("description"), category=r.get("category"),
                       price=None if price is None else Decimal(price).quantize(CENT))

    def product_delete(self, r, seq, ts):
        if r["id"] in self.t["products"] and r["id"] not in self.ordered:
            del self.t["products"][r["id"]]
            for name in ("inventory", "saved_products"):
                self.t[name] = {i: row for i, row in self.t[name].items() if row["product_id"] != r["id"]}

    def _stock(self, product):
        return [row for _, row in sorted(self.t["inventory"].items()) if row["product_id"] == product]

    def stock_set(self, r, seq, ts):
        for row in self._stock(r["product_id"]):
            row.update(quantity=r.get("quantity"), last_updated=ts)
            if r.get("low_stock_threshold") is not None:
                row["low_stock_threshold"] = r["low_stock_threshold"]

    def stock_adjust(self, r, seq, ts):
        for row in self._stock(r["product_id"]) if r.get("adjustment") is not None else []:
            row.update(quantity=max(0, (row["quantity"] or 0) + r["adjustment"]), last_updated=ts)

    # orders
    def _order(self, seq, ts, customer, address, notes, lines):
        total = sum((q * p for _, q, p in lines), Decimal(0)).quantize(CENT)
        order = self._new("shop_orders", seq, order_number=f"ORD-{ts.year}-{self.top['shop_orders'] + seq}", customer_id=customer,
                          status="pending", total=total, shipping_address=address, notes=notes, created_at=ts, updated_at=ts)
        for product, quantity, price in lines:
            self.new_lines += 1
            self._new("order_lines", self.new_lines, order_id=order, product_id=product, quantity=quantity, price=price.quantize(CENT))
            self.ordered.add(product)

    def order_create(self, r, seq, ts):
        items = [(i.get("product_id"), i.get("quantity"), i.get("price")) for i in r["items"]]
        good = all(p in self.t["products"] and q is not None and q > 0 and price is not None for p, q, price in items)
        if good and r["customer_id"] in self.t["shoppers"]:
            self._order(seq, ts, r["customer_id"], r.get("shipping_address"), r.get("notes"), [(p, q, Decimal(x)) for p, q, x in items])

    def checkout(self, r, seq, ts):
        cart = [s for s in self.t["saved_products"].values() if s["list"] == "cart" and s["customer_id"] == r["customer_id"]]
        lines = [(s["product_id"], s["quantity"] or 0) for s in cart]
        stock = lambda p: sum(row["quantity"] or 0 for row in self._stock(p))
        if not cart or any(p not in self.t["products"] or q > stock(p) for p, q in lines):
            return
        for product, quantity in lines:
            for row in self._stock(product):
                taken = min(quantity, max(0, row["quantity"] or 0))
                if taken:
                    row["quantity"] -= taken
                    quantity -= taken
        self._order(seq, ts, r["customer_id"], r.get("address"), r.get("notes"), [(p, q, self.t["products"][p]["price"]) for p, q in lines])
        for line in cart:
            del self.t["saved_products"][line["id"]]

    def _status(self, table, statuses, r, ts):
        row = self.t[table].get(r["id"])
        if row and r.get("status") in statuses:
            row.update(status=r["status"], notes=row["notes"] if r.get("notes") is None else r["notes"], updated_at=ts)

    def order_status(self, r, seq, ts):
        self._status("shop_orders", ORDER_STATUSES, r, ts)

    # returns
    def return_status(self, r, seq, ts):
        self._status("order_returns", RETURN_STATUSES, r, ts)

    def _return(self, r, seq, ts, reason, refund):
        refund = None if refund is None else Decimal(refund).quantize(CENT)
        self._new("order_returns", seq, order_id=r["order_id"], customer_id=r["customer_id"], reason=reason, status="pending",
                  refund_amount=refund, notes=None, created_at=ts, updated_at=ts)

    def return_create(self, r, seq, ts):
        if r["order_id"] in self.t["shop_orders"] and r["customer_id"] in self.t["shoppers"] and r.get("reason") is not None:
            self._return(r, seq, ts, r["reason"], r.get("refund_amount"))

    def return_request(self, r, seq, ts):
        order = self.t["shop_orders"].get(r["order_id"])
        if order and order["customer_id"] == r["customer_id"]:
            reason = f"{r['reason']}: {r['detail']}" if r.get("detail") and r.get("reason") is not None else r.get("reason")
            self._return(r, seq, ts, reason, r.get("refund_amount") or order["total"])

    # saved products
    def _line(self, name, r):
        return next((s for s in self.t["saved_products"].values() if (s["list"], s["customer_id"], s["product_id"])
                     == (name, r["customer_id"], r.get("product_id"))), None)

    def wishlist(self, r, seq, ts):
        line = self._line("wishlist", r)
        if r["op"] == "add" and not line:
            self._new("saved_products", seq, list="wishlist", customer_id=r["customer_id"], product_id=r["product_id"], quantity=None, created_at=ts)
        elif r["op"] == "remove" and line:
            del self.t["saved_products"][line["id"]]

    def cart(self, r, seq, ts):
        line, op, quantity = self._line("cart", r), r["op"], r.get("quantity")
        if op == "clear":
            for i in [i for i, s in self.t["saved_products"].items() if s["list"] == "cart" and s["customer_id"] == r["customer_id"]]:
                del self.t["saved_products"][i]
        elif op == "add" and (quantity is None or quantity > 0):
            more = 1 if quantity is None else quantity
            if line:
                line["quantity"] = (1 if line["quantity"] is None else line["quantity"]) + more
            else:
                self._new("saved_products", seq, list="cart", customer_id=r["customer_id"], product_id=r["product_id"], quantity=more, created_at=ts)
        elif op == "remove" or (op == "set" and (quantity is None or quantity < 1)):
            if line:
                del self.t["saved_products"][line["id"]]
        elif op == "set" and line:
            line["quantity"] = quantity

    # staff, tasks and conversations
    def task_change(self, r, seq, ts):
        fields = ("title", "description", "assigned_to", "status", "priority")
        row, due = self.t["staff_tasks"].get(r.get("id")), r.get("due_date")
        due = dt.date.fromisoformat(due) if due else None
        if r["op"] == "create" and r.get("created_by") not in getattr(self, "left", ()):
            self._new("staff_tasks", seq, **{f: r.get(f) for f in fields} | {
                "status": "todo", "priority": r.get("priority") or "medium", "created_by": r.get("created_by"), "due_date": due, "created_at": ts})
        elif row and r["op"] == "update":
            row.update({f: r.get(f) for f in fields}, due_date=due)
        elif row and r["op"] == "status":
            row["status"] = r.get("status")
        elif row and r["op"] == "delete":
            del self.t["staff_tasks"][r["id"]]

    def staff_change(self, r, seq, ts):
        self.left = getattr(self, "left", set())
        staff = self.t["staff"]
        if r["op"] == "add" and None not in (r.get("name"), r.get("email")) and not self._held("staff", "email", r["email"]):
            new = max([self.top["staff"], *staff]) + 1
            staff[new] = {"id": new, "name": r["name"], "email": r["email"], "role": r.get("role") or "support", "created_at": ts}
        elif r["op"] == "delete" and r["id"] in staff and r["id"] <= self.top["staff"]:
            if all(task["created_by"] != r["id"] for task in self.t["staff_tasks"].values()):
                del staff[r["id"]]
                self.left.add(r["id"])
                for i in {m["conversation_id"] for m in self.t["assistant_messages"].values() if m["channel"] == "staff" and m["user_id"] == r["id"]}:
                    self._forget(i)

    def _forget(self, conversation):
        self.t["assistant_messages"] = {i: m for i, m in self.t["assistant_messages"].items() if m["conversation_id"] != conversation}

    def _owns(self, r, conversation):
        column = "user_id" if r.get("channel") == "staff" else "customer_id"
        return any(m["conversation_id"] == conversation and m["channel"] == r.get("channel") and m[column] == r["owner_id"]
                   for m in self.t["assistant_messages"].values())

    def chat(self, r, seq, ts):
        conversation, staff = r.get("conversation_id"), r.get("channel") == "staff"
        if (staff and r["owner_id"] in getattr(self, "left", ())) or (conversation is not None and not self._owns(r, conversation)):
            return
        self._new("assistant_messages", 2 * seq, conversation_id=conversation or self.top["conversations"] + seq, channel=r.get("channel"),
                  user_id=r["owner_id"] if staff else None, customer_id=r["owner_id"] if r.get("channel") == "shop" else None,
                  role="user", content=r["message"], created_at=ts)

    def conversation_delete(self, r, seq, ts):
        if self._owns(r, r["id"]):
            self._forget(r["id"])

    def copy_request(self, r, seq, ts):
        """Changes no table."""

    def rows(self, name: str) -> list[tuple]:
        """The table's rows. New cart and wishlist lines may have any id of their own."""
        columns = [f.name for f in TABLES[name].schema.fields if (name, f.name) != ("saved_products", "id")]
        rows = [dict(r, assigned_to=None) if r.get("assigned_to") in getattr(self, "left", ()) else r for r in self.t[name].values()]
        return sorted((tuple(r[c] for c in columns) for r in rows), key=repr)
