"""Report jobs: sales, shoppers, categories, carts, task and order status counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailyard.operators import reports as R
from retailyard.plans import SNAPSHOT_AS_OF
from retailyard.sources.tables import Tables


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue (quantity × line price) and units per category, without cancelled orders."""
    t = Tables(spark, data_dir)
    return R.revenue_by_category(t.order_lines, t.products, t.shop_orders)


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category,
       CAST(SUM(l.quantity * l.price) AS DECIMAL(31,2)) AS revenue,
       CAST(SUM(l.quantity) AS BIGINT) AS units_sold
FROM order_lines l
JOIN shop_orders o ON o.id = l.order_id
JOIN products p ON p.id = l.product_id
WHERE o.status <> 'cancelled'
GROUP BY p.category
"""


def daily_sales(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF, days: int = 30) -> DataFrame:
    """Orders and revenue per day since midnight ``days`` days before as_of."""
    return R.daily_sales(Tables(spark, data_dir).shop_orders, as_of, days)


DAILY_SALES_SQL = """
SELECT CAST(created_at AS DATE) AS date, COUNT(*) AS order_count,
       CAST(SUM(total) AS DECIMAL(20,2)) AS revenue
FROM shop_orders
WHERE status <> 'cancelled' AND created_at >= TIMESTAMP '2026-12-01 00:00:00'
GROUP BY 1
"""


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper with order count and spend (all statuses), zeros kept."""
    t = Tables(spark, data_dir)
    return R.customer_spend(t.shoppers, t.shop_orders)


CUSTOMER_SPEND_SQL = """
SELECT s.id, s.name, s.email, s.phone,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS order_count,
       CAST(COALESCE(a.t, 0) AS DECIMAL(20,2)) AS total_spent
FROM shoppers s
LEFT JOIN (SELECT customer_id, COUNT(*) AS n, SUM(total) AS t FROM shop_orders GROUP BY 1) a
  ON a.customer_id = s.id
"""


def customer_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper: counts, spend, wishlist size and the five newest orders."""
    t = Tables(spark, data_dir)
    return R.customer_dashboard(t.shoppers, t.shop_orders, t.saved_products)


CUSTOMER_DASHBOARD_SQL = """
WITH per AS (
  SELECT customer_id, COUNT(*) AS n, SUM(total) AS spent,
         SUM(CASE WHEN status = 'delivered' THEN 1 ELSE 0 END) AS delivered,
         SUM(CASE WHEN status IN ('pending', 'processing', 'shipped') THEN 1 ELSE 0 END) AS active
  FROM shop_orders GROUP BY 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
  FROM shop_orders),
rec AS (
  SELECT customer_id,
         list(struct_pack(id := id, order_number := order_number, status := status, total := total,
                          created_at := created_at) ORDER BY rn) AS recent_orders
  FROM ranked WHERE rn <= 5 GROUP BY 1),
wl AS (SELECT customer_id, COUNT(*) AS n FROM saved_products WHERE list = 'wishlist' GROUP BY 1)
SELECT s.id, CAST(COALESCE(per.n, 0) AS BIGINT) AS order_count,
       CAST(COALESCE(per.spent, 0) AS DECIMAL(20,2)) AS total_spent,
       CAST(per.delivered AS BIGINT) AS delivered, CAST(per.active AS BIGINT) AS active,
       CAST(COALESCE(wl.n, 0) AS BIGINT) AS wishlist_count,
       COALESCE(rec.recent_orders, []) AS recent_orders
FROM shoppers s
LEFT JOIN per ON per.customer_id = s.id
LEFT JOIN wl ON wl.customer_id = s.id
LEFT JOIN rec ON rec.customer_id = s.id
"""


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty categories with their rank by code point."""
    return R.categories(Tables(spark, data_dir).products)


CATEGORIES_SQL = """
SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position
FROM (SELECT DISTINCT category FROM products WHERE category IS NOT NULL AND category <> '')
"""


def cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and subtotal of each shopper's cart at catalog prices."""
    t = Tables(spark, data_dir)
    return R.cart_totals(t.saved_products, t.products)


CART_TOTALS_SQL = """
SELECT c.customer_id, COUNT(*) AS lines,
       CAST(COALESCE(SUM(c.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(c.quantity * p.price), 0) AS DECIMAL(31,2)) AS subtotal
FROM saved_products c JOIN products p ON p.id = c.product_id
WHERE c.list = 'cart'
GROUP BY c.customer_id
"""


def task_board(spark: SparkSession, data_dir: str, status: str | None = None, priority: str | None = None) -> DataFrame:
    """Task counts for todo, in_progress and done, zeros kept."""
    return R.task_board(Tables(spark, data_dir).staff_tasks, status, priority)


TASK_BOARD_SQL = """
SELECT s.status, CAST(COUNT(t.id) AS BIGINT) AS task_count
FROM (VALUES ('todo'), ('in_progress'), ('done')) s(status)
LEFT JOIN staff_tasks t ON t.status = s.status
GROUP BY s.status
"""


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts for the five order statuses, zeros kept."""
    return R.status_distribution(Tables(spark, data_dir).shop_orders)


STATUS_DISTRIBUTION_SQL = """
SELECT s.status, CAST(COUNT(o.id) AS BIGINT) AS order_count
FROM (VALUES ('pending'), ('processing'), ('shipped'), ('delivered'), ('cancelled')) s(status)
LEFT JOIN shop_orders o ON o.status = s.status
GROUP BY s.status
"""


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best sellers by units, without cancelled orders."""
    t = Tables(spark, data_dir)
    return R.top_products(t.order_lines, t.products, t.shop_orders, k)


TOP_PRODUCTS_SQL = """
WITH per AS (
  SELECT l.product_id, SUM(l.quantity) AS units, SUM(l.quantity * l.price) AS revenue
  FROM order_lines l JOIN shop_orders o ON o.id = l.order_id
  WHERE o.status <> 'cancelled' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY per.units DESC, per.product_id) AS INTEGER) AS rank,
       per.product_id, p.name, p.sku, p.category, CAST(per.units AS BIGINT) AS units,
       CAST(per.revenue AS DECIMAL(31,2)) AS revenue
FROM per JOIN products p ON p.id = per.product_id
ORDER BY per.units DESC, per.product_id
LIMIT 10
"""


def recent_orders(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The k newest orders with their shopper's name."""
    t = Tables(spark, data_dir)
    return R.recent_orders(t.shop_orders, t.shoppers, k)


RECENT_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o.created_at DESC NULLS LAST, o.id DESC) AS INTEGER) AS rank,
       o.id, o.order_number, s.name AS customer_name, o.status, o.total, o.created_at
FROM shop_orders o JOIN shoppers s ON s.id = o.customer_id
ORDER BY o.created_at DESC NULLS LAST, o.id DESC
LIMIT 8
"""


def dashboard_summary(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The back-office summary row at as_of."""
    t = Tables(spark, data_dir)
    return R.dashboard_summary(
        t.shop_orders, t.shoppers, t.products, t.inventory, t.order_returns, t.staff_tasks, as_of
    )


DASHBOARD_SUMMARY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(COUNT(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending,
       CAST(COUNT(*) FILTER (WHERE status = 'processing') AS BIGINT) AS processing,
       CAST(COUNT(*) FILTER (WHERE status = 'shipped') AS BIGINT) AS shipped,
       CAST(COUNT(*) FILTER (WHERE status = 'delivered') AS BIGINT) AS delivered,
       CAST(COUNT(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled,
       CAST(COUNT(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2026-12-31') AS BIGINT) AS orders_today,
       CAST(COALESCE(SUM(total) FILTER (WHERE CAST(created_at AS DATE) = DATE '2026-12-31'), 0)
            AS DECIMAL(20,2)) AS revenue_today,
       CAST(COALESCE(SUM(total), 0) AS DECIMAL(20,2)) AS total_revenue,
       (SELECT COUNT(*) FROM shoppers) AS customers,
       (SELECT COUNT(*) FROM products) AS products,
       (SELECT COUNT(*) FROM inventory WHERE quantity <= low_stock_threshold) AS low_stock,
       (SELECT COUNT(*) FROM order_returns WHERE status = 'pending') AS pending_returns,
       (SELECT COUNT(*) FROM staff_tasks WHERE status <> 'done') AS open_tasks
FROM shop_orders
"""


def returns_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, status counts and refunds per return reason type."""
    return R.returns_by_reason(Tables(spark, data_dir).order_returns)


RETURNS_BY_REASON_SQL = """
SELECT trim(split_part(reason, ':', 1)) AS reason_type, COUNT(*) AS returns,
       CAST(COUNT(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending,
       CAST(COUNT(*) FILTER (WHERE status = 'approved') AS BIGINT) AS approved,
       CAST(COUNT(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected,
       CAST(COUNT(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed,
       CAST(COALESCE(SUM(refund_amount), 0) AS DECIMAL(20,2)) AS refund_total,
       CAST(COUNT(*) FILTER (WHERE refund_amount IS NULL) AS BIGINT) AS without_refund
FROM order_returns
GROUP BY 1
"""


def reorder_plan(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF, days: int = 30) -> DataFrame:
    """What to buy in: products whose stock would not last as long again as the last ``days`` days."""
    t = Tables(spark, data_dir)
    return R.reorder_plan(t.products, t.inventory, t.order_lines, t.shop_orders, as_of, days)


REORDER_PLAN_SQL = """
SELECT p.id AS product_id, p.name, p.sku, CAST(COALESCE(i.n, 0) AS BIGINT) AS stock, CAST(s.n AS BIGINT) AS sold,
       CAST(s.n - COALESCE(i.n, 0) AS BIGINT) AS missing
FROM (SELECT id, name, sku FROM products) p
JOIN (SELECT p.id, COALESCE(SUM(l.quantity), 0) AS n
      FROM products p LEFT JOIN (
        SELECT product_id, quantity FROM order_lines JOIN shop_orders o ON o.id = order_id
        WHERE o.status <> 'cancelled'
          AND o.created_at BETWEEN TIMESTAMP '2026-12-01 00:00:00' AND TIMESTAMP '2026-12-31 12:00:00'
      ) l ON l.product_id = p.id GROUP BY p.id) s ON s.id = p.id
LEFT JOIN (SELECT product_id, SUM(quantity) AS n FROM inventory GROUP BY 1) i ON i.product_id = p.id
WHERE s.n > COALESCE(i.n, 0)
"""


def forecast_demand(spark: SparkSession, data_dir: str, cutoff: str = "2026-12-01 00:00:00") -> DataFrame:
    """Units of each product that will be ordered in the 30 days from ``cutoff`` on, learned from earlier orders."""
    t = Tables(spark, data_dir)
    return R.forecast_demand(t.products, t.order_lines, t.shop_orders, cutoff)


def money_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose money does not add up."""
    t = Tables(spark, data_dir)
    return R.money_audit(t.shop_orders, t.order_lines, t.order_returns)


MONEY_AUDIT_SQL = """
SELECT *, total <> lines_total AS wrong_total, refunded > total AS over_refunded
FROM (SELECT o.id, o.order_number, o.total,
             CAST(COALESCE((SELECT SUM(quantity * price) FROM order_lines l WHERE l.order_id = o.id), 0)
                  AS DECIMAL(31,2)) AS lines_total,
             CAST(COALESCE((SELECT SUM(refund_amount) FROM order_returns r
                            WHERE r.order_id = o.id AND r.status IN ('approved', 'completed')), 0)
                  AS DECIMAL(20,2)) AS refunded
      FROM shop_orders o)
WHERE total <> lines_total OR refunded > total
"""


def returning_shoppers(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """How many new shoppers of each month came back in each later month."""
    return R.returning_shoppers(Tables(spark, data_dir).shop_orders, as_of)


RETURNING_SHOPPERS_SQL = f"""
WITH o AS (SELECT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month, total FROM shop_orders
           WHERE status <> 'cancelled' AND created_at <= TIMESTAMP '{SNAPSHOT_AS_OF}'),
f AS (SELECT customer_id, MIN(month) AS first_month FROM o GROUP BY 1),
g AS (SELECT first_month, COUNT(*) AS new_shoppers,
             unnest(range(0, date_diff('month', first_month, DATE '{SNAPSHOT_AS_OF[:10]}') + 1)) AS months_later FROM f GROUP BY 1)
SELECT g.first_month, CAST(g.months_later AS INTEGER) AS months_later, g.new_shoppers, COUNT(DISTINCT o.customer_id) AS returned,
       COALESCE(SUM(o.total), 0) AS revenue
FROM g LEFT JOIN (SELECT o.*, f.first_month FROM o JOIN f USING (customer_id)) o
  ON o.first_month = g.first_month AND date_diff('month', o.first_month, o.month) = g.months_later
GROUP BY 1, 2, 3
"""
