"""Bulk change jobs: apply a batch of change requests to the shop's tables.

Each job reads the entity tables and the change feed from ``data_dir``, keeps
the valid requests of its kind (one per seq), applies them as if one at a time
in seq order, writes what it must write (new or changed tables, rejects) under
a fresh folder of the shared output root, and returns its per-request or
per-row result as read back from the written result table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.operators import accounts
from retailyard.operators import changes as C
from retailyard.operators import checkout as K
from retailyard.operators.ranking import next_ids
from retailyard.operators.snapshot import Snapshot, parsed_feed
from retailyard.operators.views import resolve_accounts as resolve
from retailyard.schema import ENTITY_TABLES, TABLES
from retailyard.sources.changes import checked_requests
from retailyard.sources.tables import Tables
from retailyard.workspace import ensure_checkpoint_dir, new_output_dir


class _Run:
    """One job run: a fresh output folder and helpers to write into it."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.dir = new_output_dir(spark, job)

    def write(self, df: DataFrame, name: str) -> str:
        path = f"{self.dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def result(self, df: DataFrame, name: str = "result") -> DataFrame:
        return self.spark.read.parquet(self.write(df, name))

    def requests(self, t: Tables, kind: str) -> DataFrame:
        """Valid typed requests of one kind, parsed once per job and kept in the shared folder.

        Those with a value that no stored column can hold are written with that as the
        reason, and left out, so that they can't stop the others.
        """
        ensure_checkpoint_dir(self.spark)
        checked = checked_requests(t.change_requests, kind).checkpoint(eager=True)
        too_large = checked.filter("not fits").select("seq", F.lit("out_of_range").alias("outcome"))
        self.too_large = self.result(too_large, f"{kind}_out_of_range")
        return checked.filter("fits").drop("fits")

    def decisions(self, decided: DataFrame) -> DataFrame:
        """The decisions on the requests read last, one for each, also for those left out."""
        return self.result(decided.unionByName(self.too_large, allowMissingColumns=True), "decisions")


def _rejects(result: DataFrame, ok_values=("ok",)) -> DataFrame:
    return result.filter(~F.col("outcome").isin(*ok_values))


def create_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """New pending orders with lines; one bad line rejects its whole order."""
    t, run = Tables(spark, data_dir), _Run(spark, "create_orders")
    res = run.decisions(C.create_orders(run.requests(t, "order_create"), t.shoppers, t.products))
    orders, lines = C.new_orders_and_lines(res.filter(F.col("outcome") == "ok"), t.shop_orders, t.order_lines)
    run.write(orders, "new_orders")
    run.write(lines, "new_order_lines")
    run.write(_rejects(res).select("seq", "outcome"), "rejects")
    return res.select("seq", "outcome", "total", "line_count")


def update_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid status and latest non-NULL notes per existing order."""
    t, run = Tables(spark, data_dir), _Run(spark, "update_order_status")
    changed, table = C.update_order_status(run.requests(t, "order_status"), t.shop_orders)
    run.write(table, "shop_orders")
    return run.result(changed)


UPDATE_ORDER_STATUS_SQL = """
WITH r AS (
  SELECT DISTINCT seq, ts, body FROM change_requests
  WHERE kind = 'order_status' AND json_valid(body) AND json_type(body) = 'OBJECT'),
p AS (
  SELECT seq, ts, CAST(json_extract(body, '$.id') AS BIGINT) AS id,
         json_extract_string(body, '$.status') AS status, json_extract_string(body, '$.notes') AS notes
  FROM r),
a AS (SELECT * FROM p WHERE id IS NOT NULL
        AND status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')),
l AS (SELECT id, arg_max(status, seq) AS status, arg_max(ts, seq) AS ts,
             arg_max(notes, seq) FILTER (WHERE notes IS NOT NULL) AS notes
      FROM a GROUP BY id)
SELECT o.id, l.status, COALESCE(l.notes, o.notes) AS notes, l.ts AS updated_at
FROM shop_orders o JOIN l ON l.id = o.id
"""


def update_return_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid status and latest non-NULL notes per existing return."""
    t, run = Tables(spark, data_dir), _Run(spark, "update_return_status")
    changed, table = C.update_return_status(run.requests(t, "return_status"), t.order_returns)
    run.write(table, "order_returns")
    return run.result(changed)


UPDATE_RETURN_STATUS_SQL = """
WITH r AS (
  SELECT DISTINCT seq, ts, body FROM change_requests
  WHERE kind = 'return_status' AND json_valid(body) AND json_type(body) = 'OBJECT'),
p AS (
  SELECT seq, ts, CAST(json_extract(body, '$.id') AS BIGINT) AS id,
         json_extract_string(body, '$.status') AS status, json_extract_string(body, '$.notes') AS notes
  FROM r),
a AS (SELECT * FROM p WHERE id IS NOT NULL AND status IN ('pending', 'approved', 'rejected', 'completed')),
l AS (SELECT id, arg_max(status, seq) AS status, arg_max(ts, seq) AS ts,
             arg_max(notes, seq) FILTER (WHERE notes IS NOT NULL) AS notes
      FROM a GROUP BY id)
SELECT o.id, l.status, COALESCE(l.notes, o.notes) AS notes, l.ts AS updated_at
FROM order_returns o JOIN l ON l.id = o.id
"""


def create_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """New products with their stock row; SKUs must be new ignoring case."""
    t, run = Tables(spark, data_dir), _Run(spark, "create_products")
    res = run.decisions(C.create_products(run.requests(t, "product_create"), t.products))
    products, stock = C.new_products_and_stock(res.filter(F.col("outcome") == "ok"), t.products, t.inventory)
    run.write(products, "new_products")
    run.write(stock, "new_inventory")
    run.write(_rejects(res).select("seq", "outcome"), "rejects")
    return res.select("seq", "outcome", "quantity", "low_stock_threshold")


def update_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest accepted overwrite per product, NULLs included; SKU clashes rejected."""
    t, run = Tables(spark, data_dir), _Run(spark, "update_products")
    changed, table = C.update_products(run.requests(t, "product_update"), t.products)
    run.write(table, "products")
    return run.result(changed)


def set_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest quantity per product's stock rows; a NULL threshold keeps the old one."""
    t, run = Tables(spark, data_dir), _Run(spark, "set_stock")
    changed, table = C.set_stock(run.requests(t, "stock_set"), t.inventory)
    run.write(table, "inventory")
    return run.result(changed)


SET_STOCK_SQL = """
WITH r AS (
  SELECT DISTINCT seq, ts, body FROM change_requests
  WHERE kind = 'stock_set' AND json_valid(body) AND json_type(body) = 'OBJECT'),
p AS (
  SELECT seq, ts, CAST(json_extract(body, '$.product_id') AS BIGINT) AS product_id,
         CAST(json_extract(body, '$.quantity') AS INTEGER) AS quantity,
         CAST(json_extract(body, '$.low_stock_threshold') AS INTEGER) AS thr
  FROM r),
l AS (SELECT product_id, arg_max(quantity, seq) AS quantity, arg_max(ts, seq) AS ts,
             arg_max(thr, seq) FILTER (WHERE thr IS NOT NULL) AS thr
      FROM p WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT i.id, i.product_id, l.quantity, COALESCE(l.thr, i.low_stock_threshold) AS low_stock_threshold,
       l.ts AS last_updated
FROM inventory i JOIN l ON l.product_id = i.product_id
"""


def adjust_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjustments in seq order with a floor of zero at every step."""
    t, run = Tables(spark, data_dir), _Run(spark, "adjust_stock")
    changed, table = C.adjust_stock(run.requests(t, "stock_adjust"), t.inventory)
    run.write(table, "inventory")
    return run.result(changed)


def stock_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows after all stock sets and adjustments, interleaved in seq order."""
    t, run = Tables(spark, data_dir), _Run(spark, "stock_after_changes")
    changed, table = C.stock_after_changes(run.requests(t, "stock_set"), run.requests(t, "stock_adjust"), t.inventory)
    run.write(table, "inventory")
    return run.result(changed)


def create_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff-entered returns: order and shopper must exist, need not match."""
    t, run = Tables(spark, data_dir), _Run(spark, "create_returns")
    res = run.decisions(C.create_returns(run.requests(t, "return_create"), t.shop_orders, t.shoppers))
    run.write(C.new_returns(res.filter(F.col("outcome") == "ok"), t.order_returns), "new_returns")
    run.write(_rejects(res).select("seq", "outcome"), "rejects")
    return res.select("seq", "outcome", "refund_amount")


def request_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper return requests: the shopper must own the order."""
    t, run = Tables(spark, data_dir), _Run(spark, "request_returns")
    res = run.decisions(C.request_returns(run.requests(t, "return_request"), t.shop_orders))
    run.write(C.new_returns(res.filter(F.col("outcome") == "ok"), t.order_returns), "new_returns")
    run.write(_rejects(res).select("seq", "outcome"), "rejects")
    return res.select("seq", "outcome", "reason", "refund_amount")


def add_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """New shoppers; emails must be new ignoring case."""
    t, run = Tables(spark, data_dir), _Run(spark, "add_customers")
    res = run.result(C.add_customers(run.requests(t, "customer_add"), t.shoppers), "decisions")
    new = next_ids(res.filter(F.col("outcome") == "ok"), F.col("seq"), t.shoppers).select(
        "id", "name", "email", "phone", "address", F.col("ts").alias("created_at")
    )
    run.write(new, "new_shoppers")
    run.write(_rejects(res).select("seq", "outcome"), "rejects")
    return res.select("seq", "outcome", "email", "phone", "address")


def update_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper updates by the staff form or the profile form."""
    t, run = Tables(spark, data_dir), _Run(spark, "update_customers")
    changed, table = C.update_customers(run.requests(t, "customer_update"), t.shoppers)
    run.write(table, "shoppers")
    return run.result(changed)


def apply_task_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task creates, full updates, status updates and deletes in seq order."""
    t, run = Tables(spark, data_dir), _Run(spark, "apply_task_changes")
    changed, _new, table = C.apply_task_changes(run.requests(t, "task_change"), t.staff_tasks)
    run.write(table, "staff_tasks")
    return run.result(changed)


def staff_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff table after all staff requests; the changed tasks and messages are written beside it."""
    t, run = Tables(spark, data_dir), _Run(spark, "staff_after_changes")
    staff, tasks, messages = C.staff_after_changes(
        run.requests(t, "staff_change"), t.staff, t.staff_tasks, t.assistant_messages
    )
    run.write(tasks, "staff_tasks")
    run.write(messages, "assistant_messages")
    return run.result(staff, "staff")


def apply_staff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff adds and deletes; a task creator cannot be deleted."""
    t, run = Tables(spark, data_dir), _Run(spark, "apply_staff_changes")
    return run.result(
        C.apply_staff_changes(run.requests(t, "staff_change"), t.staff, t.staff_tasks, t.assistant_messages)
    )


def apply_wishlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wishlist adds and removes per (shopper, product)."""
    t, run = Tables(spark, data_dir), _Run(spark, "apply_wishlist_changes")
    return run.result(C.apply_wishlist_changes(run.requests(t, "wishlist"), t.saved_products))


def apply_cart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart adds, sets, removes and clears per (shopper, product)."""
    t, run = Tables(spark, data_dir), _Run(spark, "apply_cart_changes")
    return run.result(C.apply_cart_changes(run.requests(t, "cart"), t.saved_products))


def saved_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts and wishlists after all their requests: the whole new saved_products table."""
    t, run = Tables(spark, data_dir), _Run(spark, "saved_after_changes")
    carts = C.carts_after_changes(run.requests(t, "cart"), t.saved_products, blank=1)
    wishlists = C.wishlists_after_changes(run.requests(t, "wishlist"), t.saved_products)
    saved = run.result(carts.unionByName(wishlists), "saved_products")
    return saved.select("list", "customer_id", "product_id", "quantity", "created_at")


def check_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each checkout request judged alone against stored carts and stock."""
    t, run = Tables(spark, data_dir), _Run(spark, "check_carts")
    return K.check_carts(run.requests(t, "checkout"), t.saved_products, t.inventory)


CHECK_CARTS_SQL = """
WITH r AS (
  SELECT DISTINCT seq, body FROM change_requests
  WHERE kind = 'checkout' AND json_valid(body) AND json_type(body) = 'OBJECT'),
q AS (SELECT seq, CAST(json_extract(body, '$.customer_id') AS BIGINT) AS customer_id FROM r),
s AS (SELECT product_id, SUM(quantity) AS stock FROM inventory GROUP BY 1),
l AS (SELECT c.id, c.customer_id, c.product_id, COALESCE(c.quantity, 0) > COALESCE(s.stock, 0) AS short
      FROM saved_products c LEFT JOIN s ON s.product_id = c.product_id WHERE c.list = 'cart'),
v AS (SELECT customer_id, bool_or(short) AS short, arg_min(product_id, id) FILTER (WHERE short) AS sp
      FROM l GROUP BY 1)
SELECT q.seq, q.customer_id,
       CASE WHEN v.customer_id IS NULL THEN 'empty' WHEN v.short THEN 'insufficient_stock' ELSE 'ok' END
         AS outcome,
       CASE WHEN v.short THEN v.sp END AS short_product_id
FROM q LEFT JOIN v ON v.customer_id = q.customer_id
WHERE q.customer_id IS NOT NULL
"""


def _checkout(run: _Run, t: Tables, reqs: DataFrame, saved: DataFrame) -> DataFrame:
    outcome = K.checkout_run(reqs, saved, t.products, t.inventory)
    res = run.result(outcome.results)
    acc_lines = run.spark.read.parquet(run.write(outcome.accepted_lines, "accepted_lines"))
    outcome.release()
    ok = res.filter(F.col("outcome") == "ok").join(
        reqs.select(F.col("seq").alias("_s"), "address", "notes", "ts"), F.col("seq") == F.col("_s")
    )
    numbered_orders = C.new_orders(
        ok.select("seq", "customer_id", F.col("address").alias("shipping_address"), "notes", "total", "ts"), t.shop_orders
    )
    new_orders = run.spark.read.parquet(run.write(numbered_orders, "new_orders"))
    lines = acc_lines.join(
        new_orders.select(F.col("id").alias("order_id"), F.col("created_at").alias("_at"), "customer_id"),
        "customer_id",
    )
    new_lines = next_ids(lines, F.col("line_id"), t.order_lines).select(
        "id", "order_id", "product_id", F.col("qty").cast("int").alias("quantity"), "price"
    )
    run.write(new_lines, "new_order_lines")
    run.write(K.reduce_stock(t.inventory, acc_lines), "inventory")
    run.write(saved.join(acc_lines.select(F.col("line_id").alias("_l")), F.col("id") == F.col("_l"), "left_anti"),
              "saved_products")
    return res


def checkout_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All checkout requests in seq order against stored carts and stock."""
    t, run = Tables(spark, data_dir), _Run(spark, "checkout_run")
    return _checkout(run, t, run.requests(t, "checkout"), t.saved_products)


def cart_then_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cart changes first, then all checkouts against the resulting carts."""
    t, run = Tables(spark, data_dir), _Run(spark, "cart_then_checkout")
    carts = C.carts_after_changes(run.requests(t, "cart"), t.saved_products)
    wishlists = t.saved_products.filter(F.col("list") != "cart")
    saved = spark.read.parquet(run.write(carts.unionByName(wishlists), "saved_after_cart_changes"))
    return _checkout(run, t, run.requests(t, "checkout"), saved)


def append_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store chat turns; a turn without a conversation opens one."""
    t, run = Tables(spark, data_dir), _Run(spark, "append_messages")
    res = run.result(C.append_messages(run.requests(t, "chat"), t.assistant_messages), "decisions")
    run.write(C.new_turns(res, t.assistant_messages).drop("seq"), "new_messages")
    return res.select("seq", "request_id", "outcome", "title")


def delete_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete conversations where id, channel and owner all match."""
    t, run = Tables(spark, data_dir), _Run(spark, "delete_conversations")
    result, remaining = C.delete_conversations(run.requests(t, "conversation_delete"), t.assistant_messages)
    res = run.result(result)
    run.write(remaining, "assistant_messages")
    return res


def delete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product deletes: blocked if ever ordered, else removed with stock and saved rows."""
    t, run = Tables(spark, data_dir), _Run(spark, "delete_products")
    result, tables = C.delete_products(
        run.requests(t, "product_delete"), t.products, t.inventory, t.order_lines, t.saved_products
    )
    res = run.result(result)
    for name, df in tables.items():
        run.write(df, name)
    return res


DELETE_PRODUCTS_SQL = """
WITH r AS (
  SELECT DISTINCT CAST(json_extract(body, '$.id') AS BIGINT) AS product_id FROM change_requests
  WHERE kind = 'product_delete' AND json_valid(body) AND json_type(body) = 'OBJECT'),
d AS (
  SELECT r.product_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.id = r.product_id) THEN 'missing'
              WHEN EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = r.product_id) THEN 'blocked'
              ELSE 'deleted' END AS outcome
  FROM r WHERE r.product_id IS NOT NULL)
SELECT d.product_id, d.outcome,
       CAST(CASE WHEN outcome = 'deleted' THEN (SELECT COUNT(*) FROM inventory i WHERE i.product_id = d.product_id)
                 ELSE 0 END AS BIGINT) AS inventory_removed,
       CAST(CASE WHEN outcome = 'deleted' THEN (SELECT COUNT(*) FROM saved_products s
                                                WHERE s.product_id = d.product_id)
                 ELSE 0 END AS BIGINT) AS saved_removed
FROM d
"""


def resolve_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login identifiers found in shopper and staff requests, resolved to accounts."""
    t, run = Tables(spark, data_dir), _Run(spark, "resolve_accounts")
    parts = []
    for kind, who, fields in (
        ("customer_add", "shopper", ("email", "name")),
        ("customer_update", "shopper", ("email", "name", "id")),
        ("staff_change", "staff", ("email", "name", "id")),
    ):
        r = run.requests(t, kind)
        parts.append(
            r.select(F.lit(who).alias("kind"), F.explode(F.array(*[F.col(f).cast("string") for f in fields]))
                     .alias("identifier"))
        )
    ids = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("identifier").isNotNull())
    return resolve(ids, t.staff, t.shoppers)


def next_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored tables after the whole change feed, all kinds applied one at a time in seq order.

    Writes the next snapshot of every table and returns one row for each: its name, path,
    and number of rows before and after.
    """
    t, run = Tables(spark, data_dir), _Run(spark, "next_snapshot")
    ensure_checkpoint_dir(spark)
    stored = {name: t[name] for name in ENTITY_TABLES}
    counts = []
    for name, table in Snapshot(parsed_feed(t.change_requests), stored).tables().items():
        columns = [F.col(f.name).cast(f.dataType) for f in TABLES[name].schema.fields]
        path = run.write(table.select(*columns), f"{name}.parquet")
        counts.append(stored[name].agg(F.count(F.lit(1)).alias("rows_before")).join(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_after"))
        ).select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows_before", "rows_after"))
    return run.result(reduce(DataFrame.unionByName, counts))


def merge_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with the same email merged into the oldest one, which takes over all they own.

    Returns each merged account with what it owned; the new tables are written beside it.
    """
    t, run = Tables(spark, data_dir), _Run(spark, "merge_shoppers")
    merged = run.result(accounts.accounts_to_merge(t.shoppers), "merged_accounts")
    run.write(t.shoppers.join(merged, "id", "left_anti"), "shoppers")
    for name in ("shop_orders", "order_returns", "assistant_messages"):
        run.write(accounts.move_to_kept(getattr(t, name), merged), name)
    run.write(accounts.merge_saved(t.saved_products, merged), "saved_products")
    return run.result(
        accounts.owned_rows(merged, t.shop_orders, t.order_returns, t.saved_products, t.assistant_messages)
    )


MERGE_SHOPPERS_SQL = r"""
WITH keyed AS (
  SELECT id, lower(regexp_replace(email, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS email FROM shoppers),
m AS (
  SELECT * FROM (SELECT id, MIN(id) OVER (PARTITION BY email) AS kept_id FROM keyed WHERE email <> '')
  WHERE id <> kept_id)
SELECT id, kept_id,
       (SELECT COUNT(*) FROM shop_orders o WHERE o.customer_id = m.id) AS orders,
       (SELECT COUNT(*) FROM order_returns r WHERE r.customer_id = m.id) AS returns,
       (SELECT COUNT(*) FROM saved_products s WHERE s.customer_id = m.id) AS saved,
       (SELECT COUNT(DISTINCT conversation_id) FROM assistant_messages a
        WHERE a.customer_id = m.id AND a.channel = 'shop') AS conversations
FROM m
"""
