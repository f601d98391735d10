"""Joined views over orders, products, stock, shoppers, returns, tasks and saved lists.

Child tables are aggregated to their join key *before* the join wherever the
view needs only totals (stock per product, orders per shopper), so a hot key
such as the wholesale shopper or the best-selling product is collapsed by the
map-side partial aggregate and never skews the join. Joins that must keep
line-level rows rely on adaptive execution (broadcast when the runtime size is
small, skew-join splitting otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailyard.functions.text import title_from
from retailyard.operators.ranking import top_per_group, with_positions
from retailyard.schema import TASK_PRIORITIES


def stock_per_product(inventory: DataFrame) -> DataFrame:
    """product_id, stock (sum of quantity), threshold of the lowest-id stock row."""
    return inventory.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("stock"),
        F.min_by("low_stock_threshold", "id").alias("low_stock_threshold"),
    )


def product_stock(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every product with its total stock (0 without stock rows) and threshold."""
    stock = stock_per_product(inventory)
    return products.join(stock, products["id"] == stock["product_id"], "left").select(
        products["id"], "name", "sku", "description", "price", "category",
        F.coalesce(stock["stock"], F.lit(0)).cast("bigint").alias("stock"),
        stock["low_stock_threshold"].cast("int").alias("low_stock_threshold"),
    )


def inventory_view(inventory: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select(
        F.col("id").alias("_pid"), "name", "sku", "category", "price"
    )
    return inventory.join(p, inventory["product_id"] == p["_pid"], "inner").select(
        "id", "product_id", "quantity", "low_stock_threshold", "last_updated",
        "name", "sku", "category", "price",
    )


def order_view(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders with their shopper's name and email (orders without one dropped)."""
    s = shoppers.select(
        F.col("id").alias("_cid"), F.col("name").alias("customer_name"),
        F.col("email").alias("customer_email"), F.col("phone").alias("customer_phone"),
    )
    return orders.join(s, orders["customer_id"] == s["_cid"], "inner").drop("_cid")


def order_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """order_id plus the sorted array of its lines with product fields and line totals."""
    p = products.select(
        F.col("id").alias("_pid"), F.col("name").alias("product_name"), "sku", "category"
    )
    rich = lines.join(p, lines["product_id"] == p["_pid"], "left")
    item = F.struct(
        F.col("id").alias("line_id"), "product_id", "product_name", "sku", "category",
        "quantity", "price",
        (F.col("quantity") * F.col("price")).cast("decimal(21,2)").alias("line_total"),
    )
    # Orders hold a bounded number of lines, so one array per order stays small.
    return rich.groupBy("order_id").agg(F.sort_array(F.collect_list(item)).alias("items"))


def order_details(orders: DataFrame, shoppers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    ov = order_view(orders, shoppers)
    items = order_items(lines, products)
    empty = F.array().cast(items.schema["items"].dataType)
    return ov.join(items, ov["id"] == items["order_id"], "left").select(
        "id", "order_number", "status", "total", "created_at",
        "customer_name", "customer_email", "customer_phone",
        F.coalesce("items", empty).alias("items"),
    )


_ORDER_STRUCT = "array<struct<id:bigint,order_number:string,status:string,total:decimal(10,2),created_at:timestamp>>"


def _orders_newest_first(orders: DataFrame, key: str = "customer_id") -> DataFrame:
    """customer_id plus all of that shopper's orders, newest first (ties: higher id first)."""
    packed = F.struct(
        F.col("created_at").alias("_t"), F.col("id").alias("_i"), "order_number", "status", "total"
    )
    arr = F.sort_array(F.collect_list(packed), asc=False)
    return orders.groupBy(key).agg(
        F.transform(
            arr,
            lambda s: F.struct(
                s["_i"].alias("id"), s["order_number"].alias("order_number"),
                s["status"].alias("status"), s["total"].alias("total"), s["_t"].alias("created_at"),
            ),
        ).alias("orders")
    )


def customer_history(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    per = _orders_newest_first(orders)
    empty = F.array().cast(_ORDER_STRUCT)
    joined = shoppers.join(per, shoppers["id"] == per["customer_id"], "left")
    arr = F.coalesce(per["orders"], empty)
    return joined.select(
        shoppers["id"], "name", "email", F.size(arr).cast("int").alias("order_count"), arr.alias("orders")
    )


def return_view(returns: DataFrame, shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    s = shoppers.select(
        F.col("id").alias("_cid"), F.col("name").alias("customer_name"),
        F.col("email").alias("customer_email"), F.col("phone").alias("customer_phone"),
    )
    o = orders.select(
        F.col("id").alias("_oid"), "order_number", F.col("total").alias("order_total"),
        F.col("created_at").alias("order_date"),
    )
    return (
        returns.join(s, returns["customer_id"] == s["_cid"], "inner")
        .join(o, returns["order_id"] == o["_oid"], "inner")
        .select(
            "id", "order_id", "customer_id", "reason", "status", "refund_amount", "created_at",
            "customer_name", "customer_email", "customer_phone", "order_number", "order_total", "order_date",
        )
    )


def priority_rank(col: str = "priority"):
    """Board order of priorities: NULL or unknown 0, then urgent, high, medium, low."""
    ordered = list(reversed(TASK_PRIORITIES))  # urgent, high, medium, low
    return F.coalesce(F.array_position(F.array(*[F.lit(p) for p in ordered]), F.col(col)), F.lit(0))


def task_view(tasks: DataFrame, staff: DataFrame) -> DataFrame:
    a = staff.select(F.col("id").alias("_aid"), F.col("name").alias("assignee_name"))
    c = staff.select(F.col("id").alias("_cid"), F.col("name").alias("creator_name"))
    joined = (
        tasks.join(a, tasks["assigned_to"] == a["_aid"], "left")
        .join(c, tasks["created_by"] == c["_cid"], "left")
        .withColumn("_prio", priority_rank())
    )
    ranked = with_positions(
        joined,
        [F.col("_prio").asc(), F.col("due_date").asc_nulls_first(),
         F.col("created_at").desc_nulls_last(), F.col("id").desc()],
    )
    return ranked.select(
        "position", "id", "title", "status", "priority", "due_date", "assignee_name", "creator_name"
    )


def open_tasks(tasks: DataFrame, staff: DataFrame, k: int = 6) -> DataFrame:
    """The first k tasks that are not done (NULL status counts as not done), in
    board order, with assignee and creator names; a global top-k, so each task
    partition ships at most k rows."""
    a = staff.select(F.col("id").alias("_aid"), F.col("name").alias("assignee_name"))
    c = staff.select(F.col("id").alias("_cid"), F.col("name").alias("creator_name"))
    order = [F.col("_prio").asc(), F.col("due_date").asc_nulls_first(), F.col("created_at").desc_nulls_last(),
             F.col("id").desc()]
    top = (
        tasks.filter(F.coalesce(F.col("status"), F.lit("")) != "done")
        .withColumn("_prio", priority_rank())
        .orderBy(*order)
        .limit(k)
        .join(a, F.col("assigned_to") == a["_aid"], "left")
        .join(c, F.col("created_by") == c["_cid"], "left")
    )
    # The window runs over at most k rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "id", "title", "status", "priority", "due_date", "assignee_name", "creator_name",
    )


def _saved(saved: DataFrame, which: str) -> DataFrame:
    return saved.filter(F.col("list") == which)


def wishlist_view(saved: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    stock = stock_per_product(inventory).select(F.col("product_id").alias("_sp"), "stock")
    p = products.select(F.col("id").alias("_pid"), "name", "price", "category")
    w = _saved(saved, "wishlist")
    joined = (
        w.join(p, w["product_id"] == p["_pid"], "inner")
        .join(stock, F.col("product_id") == stock["_sp"], "left")
        .select(
            F.col("id").alias("_sid"), "customer_id", "product_id", "name", "price", "category",
            F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"),
            F.col("created_at").alias("added_at"),
        )
    )
    ranked = with_positions(
        joined, [F.col("added_at").desc_nulls_last(), F.col("_sid").desc()], group=["customer_id"]
    )
    return ranked.select(
        "customer_id", "product_id", "name", "price", "category", "stock", "added_at",
        F.col("position").cast("int").alias("position"),
    )


def cart_view(saved: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    stock = stock_per_product(inventory).select(F.col("product_id").alias("_sp"), "stock")
    p = products.select(F.col("id").alias("_pid"), "name", "price")
    c = _saved(saved, "cart")
    return (
        c.join(p, c["product_id"] == p["_pid"], "inner")
        .join(stock, F.col("product_id") == stock["_sp"], "left")
        .select(
            "id", "customer_id", "product_id", "name", "price", "quantity",
            F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"),
            (F.col("quantity") * F.col("price")).cast("decimal(21,2)").alias("line_total"),
        )
        .withColumn("can_add", F.col("quantity") < F.col("stock"))
    )


def mark_wishlisted(customer_products: DataFrame, saved: DataFrame, only: bool = False) -> DataFrame:
    """Flag each given (customer_id, product_id) pair as on that shopper's wishlist or not."""
    w = _saved(saved, "wishlist").select(
        F.col("customer_id").alias("_c"), F.col("product_id").alias("_p")
    ).distinct()
    pairs = customer_products.select("customer_id", "product_id").distinct()
    cond = (pairs["customer_id"] == w["_c"]) & (pairs["product_id"] == w["_p"])
    if only:
        return pairs.join(w, cond, "left_semi").withColumn("wishlisted", F.lit(True))
    return pairs.join(w, cond, "left").select(
        "customer_id", "product_id", F.col("_c").isNotNull().alias("wishlisted")
    )


def resolve_accounts(identifiers: DataFrame, staff: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Match (kind, identifier) rows to staff by id, name or email and to shoppers by
    id or email, ignoring case. Candidate keys are exploded so the OR becomes an
    equi-join; a row matched through two keys counts once."""
    staff_keys = staff.select(
        F.lit("staff").alias("_k"), F.col("id").alias("_id"),
        F.explode(F.array_distinct(F.array(
            F.col("id").cast("string"), F.lower("name"), F.lower("email")))).alias("_key"),
    )
    shopper_keys = shoppers.select(
        F.lit("shopper").alias("_k"), F.col("id").alias("_id"),
        F.explode(F.array_distinct(F.array(F.col("id").cast("string"), F.lower("email")))).alias("_key"),
    )
    keys = staff_keys.unionByName(shopper_keys).filter(F.col("_key").isNotNull())
    ids = identifiers.select("kind", "identifier").distinct()
    cond = (ids["kind"] == keys["_k"]) & (F.lower(ids["identifier"]) == keys["_key"])
    return (
        ids.join(keys, cond, "left")
        .groupBy("kind", "identifier")
        .agg(F.min("_id").alias("account_id"), F.count_distinct("_id").alias("matches"))
    )


def customer_returns(returns: DataFrame, orders: DataFrame, customer_ids: list[int] | None = None) -> DataFrame:
    """Each customer's own returns with the order number, newest first."""
    if customer_ids is not None:
        returns = returns.filter(F.col("customer_id").isin(customer_ids))
    joined = returns.join(orders.select(F.col("id").alias("order_id"), "order_number"), "order_id")
    ranked = with_positions(joined, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], group=["customer_id"])
    return ranked.select(
        "customer_id", F.col("position").cast("int").alias("position"), "id", "order_id", "order_number", "reason",
        "status", "refund_amount", "notes", "created_at",
    )


def customer_orders(orders: DataFrame, k: int | None = None) -> DataFrame:
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    if k is not None:
        ranked = top_per_group(orders, ["customer_id"], order, k, "position")
    else:
        ranked = with_positions(orders, order, group=["customer_id"])
    return ranked.select(
        "customer_id", F.col("position").cast("int").alias("position"), "id", "order_number",
        "status", "total", "created_at",
    )


def conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: channel, owner, opening time and opening text."""
    # Earliest turn first; a turn without a time never counts as the opening one.
    first = F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("id"))
    return messages.groupBy("conversation_id").agg(
        F.first("channel", ignorenulls=True).alias("channel"),
        F.coalesce(
            F.max(F.when(F.col("channel") == "staff", F.col("user_id"))),
            F.max(F.when(F.col("channel") == "shop", F.col("customer_id"))),
        ).alias("owner_id"),
        F.min("created_at").alias("created_at"),
        F.min_by("content", first).alias("opening"),
    )


def recent_conversations(messages: DataFrame, k: int = 20) -> DataFrame:
    conv = conversations(messages)
    ranked = top_per_group(
        conv, ["channel", "owner_id"],
        [F.col("created_at").desc_nulls_last(), F.col("conversation_id").desc()], k, "position",
    )
    return ranked.select(
        "channel", "owner_id", F.col("position").cast("int").alias("position"), "conversation_id",
        title_from(F.col("opening")).alias("title"), "created_at",
    )


def staff_directory(staff: DataFrame) -> DataFrame:
    ranked = with_positions(staff, [F.col("name").asc_nulls_first(), F.col("id").asc()])
    return ranked.select(
        F.col("position").cast("int").alias("position"), "id", "name", "email", "role", "created_at"
    )

