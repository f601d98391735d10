"""Searches, filters and per-row flags of the back office and the shop.

Each absent or empty parameter turns its predicate off, so Catalyst folds it
away; present ones are plain column predicates that reach the Parquet scan
where they touch stored columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailyard.functions.text import age_text, category_family, money_text, search_any, status_label
from retailyard.operators.ranking import with_positions
from retailyard.operators.views import order_view, product_stock

TIMELINE_STEPS = ("pending", "processing", "shipped", "delivered")


def catalog_search(
    products: DataFrame,
    inventory: DataFrame,
    category: str | None = None,
    q: str | None = None,
    max_price=None,
    sort: str | None = None,
    wildcards: bool = False,
) -> DataFrame:
    ps = product_stock(products, inventory)
    if category:
        ps = ps.filter(F.lower(F.col("category")) == category.lower())
    if q:
        if wildcards:
            pat = f"%{q}%"
            ps = ps.filter(
                F.coalesce(F.col("name"), F.lit("")).ilike(pat)
                | F.coalesce(F.col("description"), F.lit("")).ilike(pat)
            )
        else:
            ps = ps.filter(search_any([F.col("name"), F.col("description")], q))
    if max_price is not None and max_price != "":
        ps = ps.filter(F.col("price") <= F.lit(max_price).cast("decimal(12,2)"))
    if sort == "price_asc":
        order = [F.col("price").asc(), F.col("id").asc()]
    elif sort == "price_desc":
        order = [F.col("price").desc(), F.col("id").asc()]
    else:
        order = [F.col("name").asc_nulls_first(), F.col("id").asc()]
    ranked = with_positions(ps.select("id", "name", "price", "category", "stock"), order)
    return ranked.select("position", "id", "name", "price", "category", "stock")


def filter_products(products: DataFrame, q: str | None = None, category: str | None = None) -> DataFrame:
    out = products.filter(search_any([F.col("name"), F.col("sku"), F.col("description")], q))
    if category:
        out = out.filter(F.col("category") == category)
    return out.select("id", "name", "sku", "category", "price")


def filter_inventory(inventory: DataFrame, products: DataFrame, q: str | None = None, low_only: bool = False) -> DataFrame:
    """Stock rows with their product, by name or SKU, optionally only those at or below their threshold."""
    p = products.select(F.col("id").alias("product_id"), "name", "sku", "category")
    rows = inventory.join(p, "product_id").filter(search_any([F.col("name"), F.col("sku")], q))
    rows = rows.withColumn("is_low", F.col("quantity") <= F.col("low_stock_threshold"))
    return (rows.filter("is_low") if low_only else rows).select(
        "id", "product_id", "name", "sku", "category", "quantity", "low_stock_threshold", "is_low"
    )


def low_stock(inventory: DataFrame, products: DataFrame) -> DataFrame:
    low = inventory.filter(F.col("quantity") <= F.col("low_stock_threshold"))
    p = products.select(F.col("id").alias("_pid"), "name", "sku", "category")
    joined = low.join(p, low["product_id"] == p["_pid"], "inner")
    ranked = with_positions(joined, [F.col("quantity").asc(), F.col("id").asc()])
    return ranked.select(
        "position", "id", "product_id", "name", "sku", "category", "quantity", "low_stock_threshold"
    )


def filter_orders(
    orders: DataFrame, shoppers: DataFrame, q: str | None = None, status: str | None = None,
    fields: str = "staff",
) -> DataFrame:
    ov = order_view(orders, shoppers)
    cols = [F.col("order_number")]
    if fields == "staff":
        cols += [F.col("customer_name"), F.col("customer_email")]
    elif fields != "shopper":
        raise ValueError(f"fields must be 'staff' or 'shopper', not {fields!r}")
    out = ov.filter(search_any(cols, q))
    if status:
        out = out.filter(F.col("status") == status)
    return out.select(
        "id", "order_number", "customer_id", "customer_name", "customer_email", "status", "total", "created_at"
    )


def filter_customers(customer_spend: DataFrame, q: str | None = None) -> DataFrame:
    return customer_spend.filter(search_any([F.col("name"), F.col("email"), F.col("phone")], q))


def filter_returns_tasks(
    returns: DataFrame, tasks: DataFrame, return_status: str | None = None,
    task_status: str | None = None, task_priority: str | None = None,
) -> DataFrame:
    r = returns
    if return_status:
        r = r.filter(F.col("status") == return_status)
    t = tasks
    if task_status:
        t = t.filter(F.col("status") == task_status)
    if task_priority:
        t = t.filter(F.col("priority") == task_priority)
    return r.select(
        F.lit("return").alias("kind"), "id", "status", F.lit(None).cast("string").alias("priority")
    ).unionByName(t.select(F.lit("task").alias("kind"), "id", "status", "priority"))


def returnable_orders(orders: DataFrame, returns: DataFrame) -> DataFrame:
    delivered = orders.filter(F.col("status") == "delivered")
    per = returns.groupBy(F.col("order_id").alias("_oid")).agg(F.count(F.lit(1)).alias("returns_so_far"))
    return delivered.join(per, delivered["id"] == per["_oid"], "left").select(
        "id", "customer_id", "order_number", "total",
        F.coalesce("returns_so_far", F.lit(0)).cast("bigint").alias("returns_so_far"),
    )


def stock_health(inventory: DataFrame) -> DataFrame:
    q = F.col("quantity").cast("bigint")
    t = F.col("low_stock_threshold").cast("bigint")
    # round-half-up(100q / 3t) in exact integer arithmetic: floor((200q + 3t) / 6t).
    exact = F.least(F.lit(100), F.floor((200 * q + 3 * t) / (6 * t)))
    level = (
        F.when(q.isNull() | t.isNull(), F.lit(None))
        .when(t <= 0, F.when(q > 0, 100).otherwise(0))
        .when(q <= 0, F.lit(0))
        .otherwise(exact)
    )
    return inventory.select(
        "id", (F.col("quantity") <= F.col("low_stock_threshold")).alias("is_low"), level.cast("int").alias("level_pct")
    )


def product_availability(products: DataFrame, inventory: DataFrame) -> DataFrame:
    ps = product_stock(products, inventory)
    t = F.coalesce(F.nullif(F.col("low_stock_threshold"), F.lit(0)), F.lit(10))
    return ps.select(
        "id", "stock", (F.col("stock") > 0).alias("in_stock"), (F.col("stock") <= t).alias("is_low")
    )


def overdue_tasks(tasks: DataFrame, as_of) -> DataFrame:
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    due = F.col("due_date").cast("timestamp") < F.lit(as_of).cast("timestamp")
    flag = F.col("due_date").isNotNull() & due & (F.coalesce(F.col("status"), F.lit("")) != "done")
    return tasks.select("id", F.coalesce(flag, F.lit(False)).alias("overdue"))


def order_timeline(orders: DataFrame) -> DataFrame:
    steps = F.array(*[F.lit(s) for s in TIMELINE_STEPS])
    pos = F.array_position(steps, F.col("status"))
    exploded = orders.select(
        F.col("id").alias("order_id"), "status", pos.alias("_p"), F.posexplode(steps).alias("_i", "step")
    )
    n = F.col("_i") + 1
    state = (
        F.when(F.col("status") == "cancelled", F.when(n == 1, "done").otherwise("pending"))
        .when(F.coalesce(F.col("_p"), F.lit(0)) == 0, F.lit("pending"))
        .when(n < F.col("_p"), "done")
        .when(n == F.col("_p"), "active")
        .otherwise("pending")
    )
    return exploded.select("order_id", n.cast("int").alias("step_no"), "step", state.alias("state"))


def category_families(products: DataFrame) -> DataFrame:
    return products.select("id", category_family(F.col("category")).alias("family"))


def format_report(orders: DataFrame, as_of) -> DataFrame:
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return orders.select(
        "id",
        money_text(F.col("total")).alias("total_text"),
        F.date_format("created_at", "MMM d, yyyy").alias("date_text"),
        status_label(F.col("status")).alias("status_label"),
        age_text(F.col("created_at"), F.lit(as_of).cast("timestamp")).alias("age"),
    )

