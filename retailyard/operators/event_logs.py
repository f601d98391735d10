"""Ordered event logs, one for each entity, and decisions that depend on each other.

``replay`` sends the events of each key through a small state object in seq order. One
task reads a key's events as a stream and holds only the key's state, say one cart.

Whether a request succeeds may depend on others: a checkout on the stock that earlier
ones left. ``settle`` starts from a guess, replays all logs under it and takes what comes
out as the next guess. An outcome depends on earlier requests only, so once a round
changes nothing, all outcomes are those of applying the requests one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

LARGEST_QUANTITY = (1 << 31) - 1


def replay(events: DataFrame, key: str, new_state: Callable, schema: str, columns: pa.Schema) -> DataFrame:
    """Rows that the states of all keys give back. A state has ``add(event)``, with the event
    as a dictionary, and ``end()``; both return lists of rows. ``columns`` is ``schema`` for Arrow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, of = None, None
        for batch in batches:
            rows = []
            for event in batch.to_pylist():
                if state is None or event[key] != of:
                    rows += state.end() if state else []
                    state, of = new_state(event[key]), event[key]
                rows += state.add(event)
            yield pa.RecordBatch.from_pylist(rows, columns)
        if state:
            yield pa.RecordBatch.from_pylist(state.end(), columns)

    # By a hash of the key, as Spark leaves out a shuffle by the key itself after a union of parts that are
    # spread by it, and adaptive execution can then change one part alone.
    return events.repartition(F.xxhash64(key)).sortWithinPartitions(key, "seq", "place").mapInArrow(run, schema)


def settle(decide: Callable[[DataFrame], DataFrame], guess: DataFrame, max_rounds: int = 500) -> DataFrame:
    """(seq, ok) of requests that depend on each other, from a first guess of the same form.

    ``decide`` takes the last guess and returns seq, ok and ``was``, the guess itself.
    """
    now = guess.select("seq", "ok").checkpoint()
    for _ in range(max_rounds):
        seen = Observation()
        changed = F.coalesce(F.sum((F.col("ok") != F.col("was")).cast("long")), F.lit(0))
        now = decide(now).observe(seen, changed.alias("changed")).checkpoint().select("seq", "ok")
        if not seen.get["changed"]:
            return now
    raise RuntimeError(f"requests not settled after {max_rounds} rounds")


# ---------------------------------------------------------------- unique names

CLAIM = "seq long, ok boolean"
CLAIM_COLUMNS = pa.schema([("seq", pa.int64()), ("ok", pa.bool_())])


class NameLog:
    """Who holds one email or SKU."""

    def __init__(self, name: str):
        self.holders: set[int] = set()

    def add(self, event: dict) -> list[dict]:
        if event["what"] == "leave":
            self.holders.discard(event["id"])
            return []
        free = not self.holders - {event["id"]}
        if event["what"] == "holds" or (free and event["ok"]):
            self.holders.add(event["id"])
        return [] if event["what"] == "holds" else [{"seq": event["seq"], "ok": free}]

    def end(self) -> list[dict]:
        return []


# ---------------------------------------------------------------- carts

CART = "what string, seq long, id long, customer_id long, product_id long, quantity long, place long, created_at timestamp"
CART_COLUMNS = pa.schema([
    ("what", pa.string()), ("seq", pa.int64()), ("id", pa.int64()), ("customer_id", pa.int64()), ("product_id", pa.int64()),
    ("quantity", pa.int64()), ("place", pa.int64()), ("created_at", pa.timestamp("us", "UTC")),
])


class CartLog:
    """One shopper's cart: gives back its lines at each checkout ('sale') and at the end ('line')."""

    def __init__(self, customer_id: int):
        self.customer_id = customer_id
        self.lines: dict[int, dict] = {}

    def _rows(self, what: str, seq: int | None) -> list[dict]:
        return [{**line, "what": what, "seq": seq or line["seq"], "place": place} for place, line in enumerate(self.lines.values())]

    def add(self, event: dict) -> list[dict]:
        what, product, quantity = event["what"], event["product_id"], event["quantity"]
        line = self.lines.get(product)
        if what == "checkout":
            rows = self._rows("sale", event["seq"])
            if event["ok"]:
                self.lines.clear()
            return rows
        if what == "clear":
            self.lines.clear()
        elif what == "stored" or (what == "add" and line is None and (quantity is None or quantity > 0)):
            self.lines[product] = {
                "id": event["id"], "seq": event["seq"], "customer_id": self.customer_id, "product_id": product,
                "quantity": 1 if quantity is None and what == "add" else quantity, "created_at": event["ts"],
            }
        elif what == "add" and (quantity is None or quantity > 0):
            # A stored line without a quantity counts as one piece once there is more.
            before = 1 if line["quantity"] is None else line["quantity"]
            line["quantity"] = min(LARGEST_QUANTITY, before + (1 if quantity is None else quantity))
        elif what == "set" and line and quantity is not None and quantity > 0:
            line["quantity"] = quantity
        elif what in ("set", "remove"):
            self.lines.pop(product, None)
        return []

    def end(self) -> list[dict]:
        return self._rows("line", None)


# ---------------------------------------------------------------- products and their stock

PRODUCT = (
    "what string, seq long, ok boolean, price decimal(10,2), id long, product_id long, quantity int, "
    "low_stock_threshold int, last_updated timestamp"
)
PRODUCT_COLUMNS = pa.schema([
    ("what", pa.string()), ("seq", pa.int64()), ("ok", pa.bool_()), ("price", pa.decimal128(10, 2)), ("id", pa.int64()),
    ("product_id", pa.int64()), ("quantity", pa.int32()), ("low_stock_threshold", pa.int32()),
    ("last_updated", pa.timestamp("us", "UTC")),
])


class ProductLog:
    """One product's price, orders and stock rows.

    Gives back a verdict on each order line, checkout line and deletion, and at the end the
    stock rows. A sale takes from the rows in order of id, from each as much as it has.
    """

    def __init__(self, product_id: int):
        self.product_id, self.price, self.exists, self.ordered = product_id, None, False, False
        self.rows: list[dict] = []

    def _sell(self, quantity: int) -> None:
        for row in sorted(self.rows, key=lambda r: r["id"]):
            taken = min(quantity, max(row["quantity"] or 0, 0))
            if taken:
                row["quantity"] -= taken
                quantity -= taken

    def add(self, event: dict) -> list[dict]:
        what, quantity, verdict = event["what"], event["quantity"], None
        if what == "product":
            self.exists, self.price = True, event["price"]
        elif what == "price":
            self.price = event["price"]
        elif what == "row":
            self.rows.append({
                "id": event["id"], "quantity": quantity, "low_stock_threshold": event["threshold"], "last_updated": event["ts"]})
        elif what == "ordered":
            self.ordered = True
        elif what == "set":
            for row in self.rows:
                row["quantity"], row["last_updated"] = quantity, event["ts"]
                if event["threshold"] is not None:
                    row["low_stock_threshold"] = event["threshold"]
        elif what == "adjust":
            for row in self.rows:
                row["quantity"] = min(LARGEST_QUANTITY, max(0, (row["quantity"] or 0) + quantity))
                row["last_updated"] = event["ts"]
        elif what == "delete":
            verdict = self.exists and not self.ordered
            if verdict:
                self.exists, self.rows = False, []
        else:
            quantity = quantity or 0
            stock = sum(row["quantity"] or 0 for row in self.rows)
            verdict = self.exists and (what == "item" or quantity <= stock)
            if verdict and event["ok"]:
                self.ordered = True
                if what == "sale":
                    self._sell(quantity)
        if verdict is None:
            return []
        return [{"what": "verdict", "seq": event["seq"], "ok": verdict, "price": self.price, "product_id": self.product_id}]

    def end(self) -> list[dict]:
        return [{"what": "row", "product_id": self.product_id, **row} for row in self.rows]
