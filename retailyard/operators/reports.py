"""Sales, stock, shopper and task reports.

Line-level facts are reduced to one row per product (or per shopper) by a
partial-then-final aggregate before any join with a dimension, so the hot
product and the wholesale shopper cost one row each after the map side.
Order status filters become semi-joins that carry only order ids.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailyard.operators.ranking import top_per_group, with_positions
from retailyard.schema import ORDER_STATUSES, RETURN_STATUSES, TASK_STATUSES

ACTIVE_STATUSES = ("pending", "processing", "shipped")


def _ts(value) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp")


def not_cancelled(orders: DataFrame) -> DataFrame:
    """Orders that count as sales: status present and not 'cancelled'."""
    return orders.filter(F.col("status") != "cancelled")


def sold_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines of orders that count as sales (semi-join on order id)."""
    keep = not_cancelled(orders).select(F.col("id").alias("_oid"))
    return lines.join(keep, lines["order_id"] == keep["_oid"], "left_semi")


def sales_per_product(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """product_id, units, revenue (quantity × line price) over sold lines."""
    return sold_lines(lines, orders).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
    )


def revenue_by_category(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    per = sales_per_product(lines, orders)
    p = products.select(F.col("id").alias("_pid"), "category")
    return (
        per.join(p, per["product_id"] == p["_pid"], "inner")
        .groupBy("category")
        .agg(
            F.sum("revenue").cast("decimal(31,2)").alias("revenue"),
            F.sum("units").cast("bigint").alias("units_sold"),
        )
    )


def daily_sales(orders: DataFrame, as_of, days: int = 30) -> DataFrame:
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time())
    # A literal lower bound on created_at reaches the Parquet scan as a pushed filter.
    recent = not_cancelled(orders).filter(F.col("created_at") >= _ts(start))
    return recent.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total").cast("decimal(20,2)").alias("revenue"),
    )


def spend_per_shopper(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total").alias("total_spent"),
    )


def customer_spend(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    per = spend_per_shopper(orders)
    return shoppers.join(per, shoppers["id"] == per["customer_id"], "left").select(
        shoppers["id"], "name", "email", "phone",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("total_spent", F.lit(0)).cast("decimal(20,2)").alias("total_spent"),
    )


def customer_dashboard(shoppers: DataFrame, orders: DataFrame, saved: DataFrame, recent: int = 5) -> DataFrame:
    per = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total").alias("total_spent"),
        F.sum(F.when(F.col("status") == "delivered", 1).otherwise(0)).alias("delivered"),
        F.sum(F.when(F.col("status").isin(*ACTIVE_STATUSES), 1).otherwise(0)).alias("active"),
    )
    wl = (
        saved.filter(F.col("list") == "wishlist")
        .groupBy(F.col("customer_id").alias("_wc"))
        .agg(F.count(F.lit(1)).alias("wishlist_count"))
    )
    newest = top_per_group(
        orders, ["customer_id"], [F.col("created_at").desc_nulls_last(), F.col("id").desc()], recent, "_rn"
    )
    packed = F.struct(
        F.col("_rn"), F.col("id"), "order_number", "status", "total", "created_at"
    )
    rec = newest.groupBy(F.col("customer_id").alias("_rc")).agg(
        F.transform(
            F.sort_array(F.collect_list(packed)),
            lambda s: F.struct(
                s["id"].alias("id"), s["order_number"].alias("order_number"), s["status"].alias("status"),
                s["total"].alias("total"), s["created_at"].alias("created_at"),
            ),
        ).alias("recent_orders")
    )
    empty = F.array().cast(
        "array<struct<id:bigint,order_number:string,status:string,total:decimal(10,2),created_at:timestamp>>"
    )
    s = shoppers.select("id")
    return (
        s.join(per, s["id"] == per["customer_id"], "left")
        .join(wl, s["id"] == wl["_wc"], "left")
        .join(rec, s["id"] == rec["_rc"], "left")
        .select(
            s["id"],
            F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
            F.coalesce("total_spent", F.lit(0)).cast("decimal(20,2)").alias("total_spent"),
            F.col("delivered").cast("bigint").alias("delivered"),
            F.col("active").cast("bigint").alias("active"),
            F.coalesce("wishlist_count", F.lit(0)).cast("bigint").alias("wishlist_count"),
            F.coalesce("recent_orders", empty).alias("recent_orders"),
        )
    )


def categories(products: DataFrame) -> DataFrame:
    cats = products.select("category").filter(F.col("category").isNotNull() & (F.col("category") != "")).distinct()
    ranked = with_positions(cats, [F.col("category").asc()])
    return ranked.select("category", F.col("position").cast("int").alias("position"))


def cart_totals(saved: DataFrame, products: DataFrame) -> DataFrame:
    cart = saved.filter(F.col("list") == "cart")
    p = products.select(F.col("id").alias("_pid"), "price")
    return (
        cart.join(p, cart["product_id"] == p["_pid"], "inner")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0)).cast("decimal(31,2)").alias("subtotal"),
        )
    )


def _counts_by_value(df: DataFrame, col: str, values, count_name: str, out_col: str) -> DataFrame:
    """One row per value of a fixed domain with its count (zeros kept), from a
    single one-row aggregate unpivoted with ``stack``."""
    aggs = [F.sum(F.when(F.col(col) == v, 1).otherwise(0)).alias(f"c{i}") for i, v in enumerate(values)]
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{v}', cast(coalesce(c{i}, 0) as bigint)" for i, v in enumerate(values))
    return one.selectExpr(f"stack({len(values)}, {pairs}) as ({out_col}, {count_name})")


def task_board(tasks: DataFrame, status: str | None = None, priority: str | None = None) -> DataFrame:
    t = tasks
    if status:
        t = t.filter(F.col("status") == status)
    if priority:
        t = t.filter(F.col("priority") == priority)
    return _counts_by_value(t, "status", TASK_STATUSES, "task_count", "status")


def status_distribution(orders: DataFrame) -> DataFrame:
    return _counts_by_value(orders, "status", ORDER_STATUSES, "order_count", "status")


def top_products(lines: DataFrame, products: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    per = sales_per_product(lines, orders)
    p = products.select(F.col("id").alias("_pid"), "name", "sku", "category")
    top = (
        per.join(p, per["product_id"] == p["_pid"], "inner")
        .orderBy(F.col("units").desc(), F.col("product_id").asc())
        .limit(k)
    )
    # The window runs over at most k rows.
    w = Window.orderBy(F.col("units").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "name", "sku", "category",
        "units", F.col("revenue").cast("decimal(31,2)").alias("revenue"),
    )


def recent_orders(orders: DataFrame, shoppers: DataFrame, k: int = 8) -> DataFrame:
    s = shoppers.select(F.col("id").alias("_cid"), F.col("name").alias("customer_name"))
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    # Only the ids of the shoppers meet all orders; the names are looked up for the newest.
    known = orders.join(s.select("_cid"), orders["customer_id"] == F.col("_cid"), "left_semi").orderBy(*order).limit(k)
    top = known.join(s, known["customer_id"] == s["_cid"])
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "order_number", "customer_name",
        "status", "total", "created_at",
    )


def order_kpis(orders: DataFrame, as_of) -> DataFrame:
    """One row: order count, a count per status, orders and revenue on as_of's
    date, and revenue over all orders (cancelled included)."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    day = F.lit(as_of.date())
    today = F.to_date("created_at") == day
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        *[F.coalesce(F.sum(F.when(F.col("status") == s, 1).otherwise(0)), F.lit(0)).cast("bigint").alias(s)
          for s in ORDER_STATUSES],
        F.coalesce(F.sum(F.when(today, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("orders_today"),
        F.coalesce(F.sum(F.when(today, F.col("total"))), F.lit(0)).cast("decimal(20,2)").alias("revenue_today"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
    )


def dashboard_summary(orders, shoppers, products, inventory, returns, tasks, as_of) -> DataFrame:
    """The back-office summary: order KPIs plus table-wide counts, as one row.

    Each part is a one-row aggregate; they are combined through scalar
    subqueries, so no join of any kind is planned between them.
    """
    kpis = order_kpis(orders, as_of)
    low = inventory.filter(F.col("quantity") <= F.col("low_stock_threshold")).agg(F.count(F.lit(1)))
    pending = returns.filter(F.col("status") == "pending").agg(F.count(F.lit(1)))
    open_tasks = tasks.filter(F.col("status") != "done").agg(F.count(F.lit(1)))
    return kpis.select(
        "*",
        shoppers.agg(F.count(F.lit(1))).scalar().alias("customers"),
        products.agg(F.count(F.lit(1))).scalar().alias("products"),
        low.scalar().alias("low_stock"),
        pending.scalar().alias("pending_returns"),
        open_tasks.scalar().alias("open_tasks"),
    )


def returns_by_reason(returns: DataFrame) -> DataFrame:
    """Per return reason type (the text before ': '): returns, returns per
    status, refunds asked (NULL refunds count as none) and returns without a
    refund amount."""
    reason_type = F.trim(F.substring_index(F.col("reason"), ":", 1))
    return returns.groupBy(reason_type.alias("reason_type")).agg(
        F.count(F.lit(1)).alias("returns"),
        *[F.sum(F.when(F.col("status") == s, 1).otherwise(0)).cast("bigint").alias(s) for s in RETURN_STATUSES],
        F.coalesce(F.sum("refund_amount"), F.lit(0)).cast("decimal(20,2)").alias("refund_total"),
        F.sum(F.when(F.col("refund_amount").isNull(), 1).otherwise(0)).cast("bigint").alias("without_refund"),
    )


def reorder_plan(
    products: DataFrame, inventory: DataFrame, lines: DataFrame, orders: DataFrame, as_of, days: int = 30
) -> DataFrame:
    """Products that sold more in the last ``days`` days than is in stock, and the units missing."""
    since = F.date_sub(F.to_date(_ts(as_of)), days).cast("timestamp")
    recent = orders.filter(F.col("created_at").between(since, _ts(as_of)))
    sold = sales_per_product(lines, recent).select(F.col("product_id").alias("id"), F.col("units").alias("sold"))
    stock = inventory.groupBy(F.col("product_id").alias("id")).agg(F.sum("quantity").alias("stock"))
    return (
        products.select("id", "name", "sku").join(sold, "id", "left").join(stock, "id", "left")
        .select(
            F.col("id").alias("product_id"), "name", "sku",
            F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"),
            F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
        )
        .filter(F.col("sold") > F.col("stock"))
        .withColumn("missing", F.col("sold") - F.col("stock"))
    )


def forecast_demand(
    products: DataFrame, lines: DataFrame, orders: DataFrame, cutoff, days: int = 30,
    spans: Sequence[int] = (3, 6, 12, 24), trials: int = 3,
) -> DataFrame:
    """Units of each product expected in the ``days`` days from ``cutoff`` on.

    A product's forecast is the median of its sales over the latest periods of ``days``
    days, counted from its first sale: bulk orders, which don't come back every month,
    hardly move it. How many periods to look back is learned: the span is taken that
    would have forecast the last ``trials`` periods with the least total error.
    """
    age = F.unix_timestamp(_ts(cutoff)) - F.unix_timestamp("created_at")
    # Period 1 ends at the cutoff; an order made exactly ``days`` days before still belongs to it.
    period = F.greatest(F.ceil(age / (days * 86400)), F.lit(1)).cast("int")
    past = orders.filter((F.col("created_at") < _ts(cutoff)) & (F.col("status") != "cancelled")).select(
        F.col("id").alias("order_id"), period.alias("period")
    )
    sold = (
        lines.select("order_id", "product_id", "quantity").join(past, "order_id")
        .groupBy("product_id", "period").agg(F.sum("quantity").alias("units"))
    )
    kept = max(spans) + trials
    sales = sold.groupBy("product_id").agg(
        F.least(F.max("period"), F.lit(kept)).alias("periods"),
        F.map_from_entries(F.collect_list(F.when(F.col("period") <= kept, F.struct("period", "units")))).alias("_units"),
    ).select(
        "product_id",
        F.transform(F.sequence(F.lit(1), "periods"), lambda p: F.coalesce(F.col("_units")[p], F.lit(0))).alias("units"),
    )

    def median(skipped: int, span: int) -> Column:
        """Of ``span`` periods, or those there are, before the latest ``skipped`` ones."""
        values = F.array_sort(F.slice("units", skipped + 1, span))
        size = F.size(values)
        low, high = (F.get(values, F.floor(i / 2).cast("int")) for i in (size - 1, size))
        return F.coalesce((low + high) / 2, F.lit(0.0))

    errors = sales.agg(*[
        F.sum(sum(F.abs(median(t, span) - F.coalesce(F.get("units", F.lit(t - 1)), F.lit(0))) for t in range(1, trials + 1)))
        .alias(f"error{i}")
        for i, span in enumerate(spans)
    ])
    ranked = [F.struct(F.col(f"error{i}").alias("error"), F.lit(i).alias("at")) for i in range(len(spans))]
    best = errors.select(F.array_min(F.array(*ranked))["at"]).scalar()
    expected = sales.select(
        F.col("product_id").alias("id"), F.array(*[median(0, span) for span in spans]).alias("_by_span")
    ).select("id", F.greatest(F.get("_by_span", best), F.lit(0.0)).alias("_expected"))
    return products.select("id").join(expected, "id", "left").select(
        F.col("id").alias("product_id"), F.coalesce("_expected", F.lit(0.0)).cast("double").alias("expected")
    )


def money_audit(orders: DataFrame, lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Orders whose stored total differs from their lines, or with more refunded than paid."""
    totals = lines.groupBy(F.col("order_id").alias("id")).agg(F.sum(F.col("quantity") * F.col("price")).alias("_lines"))
    refunds = (
        returns.filter(F.col("status").isin("approved", "completed"))
        .groupBy(F.col("order_id").alias("id")).agg(F.sum("refund_amount").alias("_refunds"))
    )
    return (
        orders.select("id", "order_number", "total").join(totals, "id", "left").join(refunds, "id", "left")
        .select(
            "id", "order_number", "total",
            F.coalesce("_lines", F.lit(0)).cast("decimal(31,2)").alias("lines_total"),
            F.coalesce("_refunds", F.lit(0)).cast("decimal(20,2)").alias("refunded"),
        )
        .withColumn("wrong_total", F.col("total") != F.col("lines_total"))
        .withColumn("over_refunded", F.col("refunded") > F.col("total"))
        .filter("wrong_total or over_refunded")
    )


def returning_shoppers(orders: DataFrame, as_of) -> DataFrame:
    """first_month, months_later, new_shoppers, returned, revenue: how many of the shoppers who
    first ordered in a month ordered again in each later one up to ``as_of``, and for how much."""
    counted = not_cancelled(orders).where(F.col("created_at") <= _ts(as_of))
    month = F.trunc("created_at", "month")
    months = counted.groupBy("customer_id", month.alias("month")).agg(F.sum("total").alias("revenue"))
    firsts = months.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    later = F.months_between("month", "first_month").cast("int").alias("months_later")
    active = months.join(firsts, "customer_id").groupBy("first_month", later).agg(
        F.count(F.lit(1)).alias("returned"), F.sum("revenue").alias("revenue")
    )
    span = F.months_between(F.trunc(_ts(as_of), "month"), "first_month").cast("int")
    cohorts = firsts.groupBy("first_month").agg(F.count(F.lit(1)).alias("new_shoppers"))
    grid = cohorts.select("first_month", "new_shoppers", F.explode(F.sequence(F.lit(0), span)).alias("months_later"))
    return grid.join(active, ["first_month", "months_later"], "left").select(
        "first_month", "months_later", "new_shoppers", F.coalesce("returned", F.lit(0)).alias("returned"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
