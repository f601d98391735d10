"""The next snapshot: every stored table after all change requests, all kinds in one seq order.

A request sees what the earlier ones left, whatever their kind: an order may name a
shopper added minutes before, a checkout gets the stock that adjustments and other
checkouts left, and an email is free again once its holder has another one. New rows get
the highest stored id plus the seq of their request. So it is known beforehand which
request creates a row, and a request that names the row before it exists finds nothing.

What depends on each other (names that must be unique; carts, stock, orders and deleted
products) is settled over ordered event logs (``event_logs``). The rest follows from
comparing seqs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailyard.operators import changes as C
from retailyard.operators import event_logs as L
from retailyard.operators.views import conversations
from retailyard.schema import ORDER_STATUSES, RETURN_STATUSES
from retailyard.sources.changes import ITEMS_TYPE, KINDS, fits_tables, parse_kind_columns, triage

EVENT = {
    "customer_id": "long", "product_id": "long", "name": "string", "seq": "long", "place": "long", "what": "string",
    "id": "long", "quantity": "long", "threshold": "long", "price": "decimal(10,2)", "ts": "timestamp", "ok": "boolean",
}
#: Seq of what was there before the first request.
STORED = -1


def _events(rows: DataFrame, what: str | Column, **values: str | int | Column) -> DataFrame:
    """Rows as events. Values are column names, numbers or expressions; what isn't given is
    taken from the column of that name, or null."""
    known = {c: c if c in rows.columns else F.lit(None) for c in EVENT}
    values = known | {"place": 0, "what": F.lit(what)} | values
    return rows.select(*[
        (F.col(v) if isinstance(v, str) else F.lit(v)).cast(EVENT[c]).alias(c) for c, v in values.items()
    ])


def _union(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _highest(table: DataFrame, col: str = "id") -> Column:
    return table.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).scalar()


def _after_birth(reqs: DataFrame, id_col: str, table: DataFrame, stored_col: str = "id") -> DataFrame:
    """Requests that don't name a row of a later request."""
    return reqs.where(F.col(id_col).isNull() | (F.col(id_col) < F.col("seq") + _highest(table, stored_col)))


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Every valid request once, with its typed fields in a struct named after its kind."""
    typed = [F.when(F.col("kind") == kind, F.struct(*parse_kind_columns(kind))).alias(kind) for kind in KINDS]
    return triage(feed).where("valid").select("seq", "ts", "kind", *typed).checkpoint()


def settled_names(table: DataFrame, name: str, claims: DataFrame, gone: DataFrame) -> DataFrame:
    """Seqs of the ``claims`` (seq, id, name, new) that succeed: the row exists, and no other
    row holds the name at that time, ignoring case. ``gone`` (id, seq) are deleted rows."""
    stored = table.select("id", F.lower(name).alias("name"))
    ended = gone.select("id", F.col("seq").alias("ended"))
    claims = claims.join(ended, "id", "left").where("ended is null or seq < ended").select(
        "seq", "id", F.lower("name").alias("name"), "new"
    ).checkpoint()
    # Only rows and names that some request is about can matter.
    holders = stored.join(claims.select("id").union(gone.select("id")).distinct(), "id", "left_semi").union(
        stored.join(claims.select("name").distinct(), "name", "left_semi").select("id", "name")
    ).distinct().checkpoint()
    first_new = _highest(table)

    def decide(now: DataFrame) -> DataFrame:
        live = claims.join(now, "seq")
        names = _union(
            holders.select("id", F.lit(STORED).cast("long").alias("seq"), "name"),
            live.where("ok").select("id", "seq", "name"), gone.select("id", "seq", F.lit(None).cast("string").alias("name")),
        )
        before = F.lag("name").over(Window.partitionBy("id").orderBy("seq"))
        left = names.withColumn("before", before).where("before is not null and not before <=> name")
        log = _union(
            _events(holders.where("name is not null"), "holds", seq=STORED), _events(left, "leave", name="before"),
            _events(live.where("name is not null"), "claim"),
        )
        free = L.replay(log, "name", L.NameLog, L.CLAIM, L.CLAIM_COLUMNS).withColumnRenamed("ok", "free")
        created = live.where("new and ok").select("id", F.lit(True).alias("created"))
        exists = F.col("new") | (F.col("id") <= first_new) | F.coalesce("created", F.lit(False))
        return live.withColumnRenamed("ok", "was").join(free, "seq", "left").join(created, "id", "left").select(
            "seq", "was", (exists & F.coalesce("free", F.lit(True))).alias("ok")
        )

    return L.settle(decide, claims.select("seq", F.lit(True).alias("ok"))).where("ok").select("seq")


@dataclass
class Snapshot:
    """The tables after the requests of ``parsed`` (``parsed_feed``); ``stored`` maps names to tables."""

    parsed: DataFrame
    stored: dict[str, DataFrame]

    def requests(self, kind: str) -> DataFrame:
        rows = self.parsed.where(F.col("kind") == kind).select("seq", "ts", f"{kind}.*")
        return rows.where(fits_tables(kind))

    def tables(self) -> dict[str, DataFrame]:
        staff, tasks, messages = self._staff_tables
        return {
            "staff": staff, "shoppers": self._shoppers, "products": self._products, "inventory": self._inventory,
            "shop_orders": self._orders, "order_lines": self._order_lines, "order_returns": self._returns,
            "staff_tasks": tasks, "saved_products": self._saved, "assistant_messages": messages,
        }

    # ------------------------------------------------------------ shoppers

    @cached_property
    def _shoppers(self) -> DataFrame:
        stored = self.stored["shoppers"]
        adds = self.requests("customer_add").where("name is not null and email is not null")
        adds = C.next_ids(adds, F.col("seq"), stored)
        updates = _after_birth(self.requests("customer_update"), "id", stored)
        profile = F.coalesce("form", F.lit("")) == "self"
        claims = adds.select("seq", "id", F.col("email").alias("name"), F.lit(True).alias("new")).unionByName(
            updates.where(~profile).select("seq", "id", F.col("email").alias("name"), F.lit(False).alias("new"))
        )
        none = stored.select("id", F.lit(0).cast("long").alias("seq")).limit(0)
        good = settled_names(stored, "email", claims, none)
        blank = lambda c: F.when(profile, F.nullif(c, F.lit(""))).otherwise(F.col(c))
        new = adds.join(good, "seq", "left_semi").select(
            "id", "name", "email", blank("phone").alias("phone"),
            F.when(~profile, F.col("address")).alias("address"), F.col("ts").alias("created_at"),
        )
        accepted = updates.where(profile).unionByName(updates.where(~profile).join(good, "seq", "left_semi"))
        return C.overwrite_customers(accepted, stored.unionByName(new))[1].checkpoint()

    # ------------------------------------------------------------ products, stock, carts and orders

    def _named_products(self, gone: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Product creations and updates whose SKU was free."""
        stored = self.stored["products"]
        creates = self.requests("product_create").where("name is not null and sku is not null and price is not null")
        creates = C.next_ids(creates, F.col("seq"), stored)
        updates = _after_birth(self.requests("product_update").where("sku is not null"), "id", stored)
        claims = creates.select("seq", "id", F.col("sku").alias("name"), F.lit(True).alias("new")).unionByName(
            updates.select("seq", "id", F.col("sku").alias("name"), F.lit(False).alias("new"))
        )
        good = settled_names(stored, "sku", claims, gone)
        return creates.join(good, "seq", "left_semi").checkpoint(), updates.join(good, "seq", "left_semi").checkpoint()

    def _product_events(self, creates: DataFrame, updates: DataFrame, orders: DataFrame) -> DataFrame:
        """All events of all products but sales from carts."""
        inventory, deletes = self.stored["inventory"], self.requests("product_delete")
        ordered = self.stored["order_lines"].select("product_id").join(
            deletes.select(F.col("id").alias("product_id")), "product_id", "left_semi"
        ).distinct()
        money = lambda c: F.round(c, 2)
        items = orders.select("seq", F.posexplode("items").alias("place", "item")).select("seq", "place", "item.*")
        return _union(
            _events(self.stored["products"], "product", product_id="id", seq=STORED),
            _events(inventory, "row", seq=STORED, place=1, threshold="low_stock_threshold", ts="last_updated"),
            _events(ordered, "ordered", seq=STORED, place=2),
            _events(creates, "product", product_id="id", price=money("price")),
            _events(
                creates, "row", product_id="id", id=F.col("seq") + _highest(inventory), place=1,
                quantity=F.coalesce("initial_stock", F.lit(0)),
                threshold=F.coalesce(F.nullif("low_stock_threshold", F.lit(0)), F.lit(10)),
            ),
            _events(updates, "price", product_id="id", price=money("price")),
            _events(self.requests("stock_set"), "set", threshold="low_stock_threshold"),
            _events(self.requests("stock_adjust").where("adjustment is not null"), "adjust", quantity="adjustment"),
            _events(items, "item", place="place", price=F.lit(None)), _events(deletes, "delete", product_id="id"),
        ).checkpoint()

    def _removed_with_product(self, gone: DataFrame, list_name: str, adds: DataFrame) -> DataFrame:
        """A removal from each list that may hold a deleted product, at the time of its deletion."""
        saved = self.stored["saved_products"].where(F.col("list") == list_name)
        pairs = saved.select(*C.PAIR).union(adds.select(*C.PAIR)).distinct()
        return pairs.join(gone.select(F.col("id").alias("product_id"), "seq", "ts"), "product_id").withColumn("op", F.lit("remove"))

    @cached_property
    def _shop(self) -> dict[str, DataFrame]:
        """Settled carts, stock, orders and products."""
        saved = self.stored["saved_products"]
        carts = self.requests("cart").where("op = 'clear' or (op in ('add', 'set', 'remove') and product_id is not null)").checkpoint()
        checkouts, deletes = self.requests("checkout").checkpoint(), self.requests("product_delete")
        stored_lines = _events(saved.where("list = 'cart'"), "stored", seq=STORED, ts="created_at")
        changes = _events(carts, F.col("op"), id=F.col("seq") + _highest(saved))
        cart_events = stored_lines.unionByName(changes).checkpoint()

        def carts_under(now: DataFrame) -> DataFrame:
            gone = deletes.join(now.where("ok"), "seq")
            log = _union(
                cart_events, _events(self._removed_with_product(gone, "cart", carts.where("op = 'add'")), "remove"),
                _events(checkouts.join(now, "seq"), "checkout"),
            )
            return L.replay(log, "customer_id", L.CartLog, L.CART, L.CART_COLUMNS)

        def products_under(now: DataFrame, carts: DataFrame) -> DataFrame:
            sales = _events(carts.where("what = 'sale'"), "sale", place="place").drop("ok").join(now, "seq").select(*EVENT)
            requested = events.join(now.withColumnRenamed("ok", "now_ok"), "seq", "left").withColumn("ok", F.col("now_ok"))
            return L.replay(requested.select(*EVENT).unionByName(sales), "product_id", L.ProductLog, L.PRODUCT, L.PRODUCT_COLUMNS)

        def decide(now: DataFrame) -> DataFrame:
            verdicts = products_under(now, carts_under(now)).where("what = 'verdict'")
            fine = verdicts.groupBy("seq").agg(F.min("ok").alias("fine"))
            # Only an order without items needs no product's consent; an empty cart can't be checked out.
            return now.withColumnRenamed("ok", "was").join(possible, "seq").join(fine, "seq", "left").select(
                "seq", "was", (F.col("possible") & F.coalesce("fine", F.col("is_order"))).alias("ok")
            )

        creates, updates = self._named_products(deletes.select("id", "seq").limit(0))
        while True:
            reqs = _after_birth(self.requests("order_create"), "customer_id", self.stored["shoppers"])
            known = self.stored["products"].select("id").union(creates.select("id"))
            orders = C.create_orders(reqs, self._shoppers, known).where("outcome = 'ok'").checkpoint()
            possible = _union(
                orders.select("seq", F.lit(True).alias("possible"), F.lit(True).alias("is_order")),
                checkouts.select("seq", F.lit(True).alias("possible"), F.lit(False).alias("is_order")),
                deletes.select("seq", F.lit(True).alias("possible"), F.lit(False).alias("is_order")),
            )
            events = self._product_events(creates, updates, orders)
            # Most deletions fail, as the product was ordered. Were all of them guessed to succeed, each would empty
            # all carts of its product, and a best seller has many of both.
            guess = possible.join(deletes.select("seq", F.lit(False).alias("ok")), "seq", "left")
            now = L.settle(decide, guess.select("seq", F.coalesce("ok", F.lit(True)).alias("ok")))
            gone = deletes.join(now.where("ok"), "seq").select("id", "seq", "ts").checkpoint()
            # A deleted product frees its SKU, which may let another creation or update through.
            renamed = self._named_products(gone)
            same = all(a.select("seq").exceptAll(b.select("seq")).isEmpty() and b.select("seq").exceptAll(a.select("seq")).isEmpty()
                       for a, b in zip((creates, updates), renamed, strict=True))
            if same:
                break
            creates, updates = renamed
        final_carts = carts_under(now).checkpoint()
        final_products = products_under(now, final_carts).checkpoint()
        return {
            "creates": creates, "updates": updates, "gone": gone, "carts": final_carts, "products": final_products,
            "orders": orders.join(now.where("ok"), "seq", "left_semi"), "checkouts": checkouts.join(now.where("ok"), "seq", "left_semi"),
        }

    @cached_property
    def _products(self) -> DataFrame:
        new = self._shop["creates"].select(
            "id", "name", "sku", "description", F.round("price", 2).cast("decimal(10,2)").alias("price"), "category",
            F.col("ts").alias("created_at"),
        )
        table = C.overwrite_products(self._shop["updates"], self.stored["products"].unionByName(new))[1]
        return table.join(self._shop["gone"], "id", "left_anti")

    @cached_property
    def _inventory(self) -> DataFrame:
        return self._shop["products"].where("what = 'row'").select(*self.stored["inventory"].columns)

    @cached_property
    def _new_orders(self) -> tuple[DataFrame, DataFrame]:
        """Orders and lines from order requests and checkouts."""
        prices = self._shop["products"].where("what = 'verdict'").select("seq", "product_id", "price")
        line = F.struct("place", "product_id", F.coalesce("quantity", F.lit(0)).alias("quantity"), "price")
        # A cart is one row's worth of lines, as the body of an order request is.
        sold = self._shop["carts"].where("what = 'sale'").join(prices, ["seq", "product_id"]).groupBy("seq").agg(
            F.sort_array(F.collect_list(line)).alias("lines"),
            F.sum(F.coalesce("quantity", F.lit(0)) * F.col("price")).alias("total"),
        )
        items = F.transform("lines", lambda x: F.struct(x["product_id"], x["quantity"], x["price"])).cast(ITEMS_TYPE)
        bought = self._shop["checkouts"].join(sold, "seq").select(
            "seq", "ts", "customer_id", F.col("address").alias("shipping_address"), "notes",
            F.col("total").cast("decimal(38,2)").alias("total"), items.alias("items"),
        )
        asked = self._shop["orders"].select(*[F.col(c).cast(bought.schema[c].dataType).alias(c) for c in bought.columns])
        return C.new_orders_and_lines(asked.unionByName(bought).checkpoint(), self.stored["shop_orders"], self.stored["order_lines"])

    @cached_property
    def _all_orders(self) -> DataFrame:
        return self.stored["shop_orders"].unionByName(self._new_orders[0])

    @cached_property
    def _orders(self) -> DataFrame:
        changes = _after_birth(self.requests("order_status"), "id", self.stored["shop_orders"])
        return C.apply_status_changes(changes, self._all_orders, ORDER_STATUSES)[1]

    @cached_property
    def _order_lines(self) -> DataFrame:
        return self.stored["order_lines"].unionByName(self._new_orders[1])

    @cached_property
    def _saved(self) -> DataFrame:
        saved = self.stored["saved_products"]
        carts = self._shop["carts"].where("what = 'line'").select(
            "id", F.lit("cart").alias("list"), *C.PAIR, F.col("quantity").cast("int").alias("quantity"), "created_at"
        )
        wishes = self.requests("wishlist").select("seq", "ts", "op", *C.PAIR)
        removals = self._removed_with_product(self._shop["gone"], "wishlist", wishes.where("op = 'add'")).select(*wishes.columns)
        wishlists = C.wishlists_after_changes(wishes.unionByName(removals), saved)
        return carts.unionByName(wishlists.select(*carts.columns))

    # ------------------------------------------------------------ returns

    @cached_property
    def _returns(self) -> DataFrame:
        stored, orders = self.stored["order_returns"], self.stored["shop_orders"]
        entered, asked = (_after_birth(self.requests(kind), "order_id", orders) for kind in ("return_create", "return_request"))
        entered = _after_birth(entered, "customer_id", self.stored["shoppers"])
        accepted = C.create_returns(entered, self._all_orders, self._shoppers).unionByName(
            C.request_returns(asked, self._all_orders)
        ).where("outcome = 'ok'")
        changes = _after_birth(self.requests("return_status"), "id", stored)
        return C.apply_status_changes(changes, stored.unionByName(C.new_returns(accepted, stored)), RETURN_STATUSES)[1]

    # ------------------------------------------------------------ staff, tasks and conversations

    @cached_property
    def _staff_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        staff, tasks = self.stored["staff"], self.stored["staff_tasks"]
        changes = _after_birth(self.requests("task_change"), "id", tasks).checkpoint()
        _, new, _ = C.apply_task_changes(changes.where("op = 'create'"), tasks)
        # Who created a task that still exists can't be deleted.
        ended = changes.where("op = 'delete'").groupBy("id").agg(F.min("seq").alias("ended"))
        lives = tasks.unionByName(new).join(ended, "id", "left").select(
            "created_by", (F.col("id") - _highest(tasks)).alias("born"), F.coalesce("ended", F.lit(1 << 62)).alias("ended")
        )
        reqs = self.requests("staff_change")
        deletes = reqs.where("op = 'delete'").join(staff.select("id"), "id", "left_semi").select("id", "seq")
        busy = (F.col("created_by") == F.col("id")) & (F.col("born") < F.col("seq")) & (F.col("ended") > F.col("seq"))
        gone = deletes.join(lives, busy, "left_anti").groupBy("id").agg(F.min("seq").alias("gone_at")).checkpoint()
        # Members who are gone create no more tasks.
        late = gone.select(F.col("id").alias("created_by"), "gone_at")
        creates = changes.where("op = 'create'").join(late, "created_by", "left").where("gone_at is null or seq < gone_at")
        _, new, _ = C.apply_task_changes(creates, tasks)
        edits = changes.where("op is null or op != 'create'")
        _, _, all_tasks = C.apply_task_changes(edits, tasks.unionByName(new))
        return C.staff_after_changes(reqs, staff, all_tasks, self._messages(gone), gone)

    def _messages(self, gone: DataFrame) -> DataFrame:
        """All turns of the conversations that weren't deleted."""
        stored = self.stored["assistant_messages"]
        chats = _after_birth(self.requests("chat"), "conversation_id", stored, "conversation_id").join(
            gone.select(F.col("id").alias("owner_id"), F.lit("staff").alias("channel"), "gone_at"), ["owner_id", "channel"], "left"
        ).where("gone_at is null or seq < gone_at").checkpoint()
        opened = C.next_ids(chats.where("conversation_id is null"), F.col("seq"), stored, "id", "conversation_id")
        owners = conversations(stored).select(F.col("conversation_id").alias("id"), "channel", "owner_id").unionByName(
            opened.select("id", "channel", "owner_id")
        )
        deletes = _after_birth(self.requests("conversation_delete"), "id", stored, "conversation_id")
        ended = deletes.join(owners, ["id", "channel", "owner_id"], "left_semi").select(F.col("id").alias("conversation_id"), "seq")
        ended = ended.groupBy("conversation_id").agg(F.min("seq").alias("ended"))
        own = owners.withColumnRenamed("id", "conversation_id").join(ended, "conversation_id", "left_anti")
        joined = chats.where("conversation_id is not null").join(own, ["conversation_id", "channel", "owner_id"], "left_semi")
        turns = joined.withColumn("outcome", F.lit("joined")).unionByName(
            chats.where("conversation_id is null").withColumn("outcome", F.lit("opened"))
        )
        all_turns = stored.unionByName(C.new_turns(turns, stored).select(*stored.columns))
        return all_turns.join(ended, "conversation_id", "left_anti").select(*stored.columns)
