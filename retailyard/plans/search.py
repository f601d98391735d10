"""Search and flag jobs of the back office and the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailyard.operators import reports as R
from retailyard.operators import search as S
from retailyard.plans import SNAPSHOT_AS_OF
from retailyard.sources.tables import Tables


def catalog_search(
    spark: SparkSession, data_dir: str, category: str | None = None, q: str | None = None,
    max_price=None, sort: str | None = None, wildcards: bool = False,
) -> DataFrame:
    """Shop catalog search; sold-out products stay."""
    t = Tables(spark, data_dir)
    return S.catalog_search(t.products, t.inventory, category, q, max_price, sort, wildcards)


CATALOG_SEARCH_SQL = """
SELECT row_number() OVER (ORDER BY p.name ASC NULLS FIRST, p.id) AS position,
       p.id, p.name, p.price, p.category, CAST(COALESCE(i.stock, 0) AS BIGINT) AS stock
FROM products p
LEFT JOIN (SELECT product_id, SUM(quantity) AS stock FROM inventory GROUP BY 1) i ON i.product_id = p.id
"""


def filter_products(spark: SparkSession, data_dir: str, q: str | None = None, category: str | None = None) -> DataFrame:
    """Staff product search over name, SKU and description, exact category."""
    return S.filter_products(Tables(spark, data_dir).products, q, category)


FILTER_PRODUCTS_SQL = "SELECT id, name, sku, category, price FROM products"


def filter_inventory(spark: SparkSession, data_dir: str, q: str | None = None, low_only: bool = False) -> DataFrame:
    """Staff search over stock rows by product name or SKU."""
    t = Tables(spark, data_dir)
    return S.filter_inventory(t.inventory, t.products, q, low_only)


FILTER_INVENTORY_SQL = """
SELECT i.id, i.product_id, p.name, p.sku, p.category, i.quantity, i.low_stock_threshold,
       i.quantity <= i.low_stock_threshold AS is_low
FROM inventory i JOIN products p ON p.id = i.product_id
"""


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows at or below threshold, lowest quantity first."""
    t = Tables(spark, data_dir)
    return S.low_stock(t.inventory, t.products)


LOW_STOCK_SQL = """
SELECT row_number() OVER (ORDER BY i.quantity, i.id) AS position,
       i.id, i.product_id, p.name, p.sku, p.category, i.quantity, i.low_stock_threshold
FROM inventory i JOIN products p ON p.id = i.product_id
WHERE i.quantity <= i.low_stock_threshold
"""


def filter_orders(
    spark: SparkSession, data_dir: str, q: str | None = None, status: str | None = None, fields: str = "staff"
) -> DataFrame:
    """Order search by number (and for staff, shopper name or email) and status."""
    t = Tables(spark, data_dir)
    return S.filter_orders(t.shop_orders, t.shoppers, q, status, fields)


FILTER_ORDERS_SQL = """
SELECT o.id, o.order_number, o.customer_id, s.name AS customer_name, s.email AS customer_email,
       o.status, o.total, o.created_at
FROM shop_orders o JOIN shoppers s ON s.id = o.customer_id
"""


def filter_customers(spark: SparkSession, data_dir: str, q: str | None = None) -> DataFrame:
    """Shopper search over name, email and phone, with order count and spend."""
    t = Tables(spark, data_dir)
    return S.filter_customers(R.customer_spend(t.shoppers, t.shop_orders), q)


def filter_returns_tasks(
    spark: SparkSession, data_dir: str, return_status: str | None = None,
    task_status: str | None = None, task_priority: str | None = None,
) -> DataFrame:
    """Returns by status and tasks by status and priority, tagged by kind."""
    t = Tables(spark, data_dir)
    return S.filter_returns_tasks(t.order_returns, t.staff_tasks, return_status, task_status, task_priority)


FILTER_RETURNS_TASKS_SQL = """
SELECT 'return' AS kind, id, status, CAST(NULL AS VARCHAR) AS priority FROM order_returns
UNION ALL
SELECT 'task' AS kind, id, status, priority FROM staff_tasks
"""


def returnable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders with the number of returns so far."""
    t = Tables(spark, data_dir)
    return S.returnable_orders(t.shop_orders, t.order_returns)


RETURNABLE_ORDERS_SQL = """
SELECT o.id, o.customer_id, o.order_number, o.total,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS returns_so_far
FROM shop_orders o
LEFT JOIN (SELECT order_id, COUNT(*) AS n FROM order_returns GROUP BY 1) r ON r.order_id = o.id
WHERE o.status = 'delivered'
"""


def stock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low flag and 0-100 level per stock row."""
    return S.stock_health(Tables(spark, data_dir).inventory)


STOCK_HEALTH_SQL = """
SELECT id, quantity <= low_stock_threshold AS is_low,
       CAST(CASE WHEN quantity IS NULL OR low_stock_threshold IS NULL THEN NULL
                 WHEN low_stock_threshold <= 0 THEN CASE WHEN quantity > 0 THEN 100 ELSE 0 END
                 WHEN quantity <= 0 THEN 0
                 ELSE least(100, (200 * CAST(quantity AS BIGINT) + 3 * low_stock_threshold)
                                 // (6 * low_stock_threshold)) END AS INTEGER) AS level_pct
FROM inventory
"""


def product_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-stock and low flags per product by the shop page's rule."""
    t = Tables(spark, data_dir)
    return S.product_availability(t.products, t.inventory)


PRODUCT_AVAILABILITY_SQL = """
WITH i AS (SELECT product_id, SUM(quantity) AS stock, first(low_stock_threshold ORDER BY id) AS thr
           FROM inventory GROUP BY 1)
SELECT p.id, CAST(COALESCE(i.stock, 0) AS BIGINT) AS stock, COALESCE(i.stock, 0) > 0 AS in_stock,
       COALESCE(i.stock, 0) <= COALESCE(NULLIF(i.thr, 0), 10) AS is_low
FROM products p LEFT JOIN i ON i.product_id = p.id
"""


def overdue_tasks(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Overdue flag per task at as_of."""
    return S.overdue_tasks(Tables(spark, data_dir).staff_tasks, as_of)


OVERDUE_TASKS_SQL = """
SELECT id, COALESCE(due_date IS NOT NULL AND CAST(due_date AS TIMESTAMP) < TIMESTAMP '2026-12-31 12:00:00'
                    AND COALESCE(status, '') <> 'done', false) AS overdue
FROM staff_tasks
"""


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four progress steps per order."""
    return S.order_timeline(Tables(spark, data_dir).shop_orders)


ORDER_TIMELINE_SQL = """
WITH steps(step_no, step) AS (VALUES (1, 'pending'), (2, 'processing'), (3, 'shipped'), (4, 'delivered')),
o AS (SELECT id, status,
             CASE status WHEN 'pending' THEN 1 WHEN 'processing' THEN 2 WHEN 'shipped' THEN 3
                         WHEN 'delivered' THEN 4 ELSE 0 END AS p FROM shop_orders)
SELECT o.id AS order_id, CAST(s.step_no AS INTEGER) AS step_no, s.step,
       CASE WHEN o.status = 'cancelled' THEN CASE WHEN s.step_no = 1 THEN 'done' ELSE 'pending' END
            WHEN o.p = 0 THEN 'pending'
            WHEN s.step_no < o.p THEN 'done'
            WHEN s.step_no = o.p THEN 'active'
            ELSE 'pending' END AS state
FROM o, steps s
"""


def category_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family keyword per product category."""
    return S.category_families(Tables(spark, data_dir).products)


CATEGORY_FAMILY_SQL = """
SELECT id, CASE
  WHEN contains(lower(COALESCE(category, '')), 'electronics') THEN 'Electronics'
  WHEN contains(lower(COALESCE(category, '')), 'furniture') THEN 'Furniture'
  WHEN contains(lower(COALESCE(category, '')), 'clothing') THEN 'Clothing'
  WHEN contains(lower(COALESCE(category, '')), 'books') THEN 'Books'
  WHEN contains(lower(COALESCE(category, '')), 'sports') THEN 'Sports'
  WHEN contains(lower(COALESCE(category, '')), 'toys') THEN 'Toys'
  WHEN contains(lower(COALESCE(category, '')), 'home') THEN 'Home'
  WHEN contains(lower(COALESCE(category, '')), 'kitchen') THEN 'Kitchen'
  WHEN contains(lower(COALESCE(category, '')), 'beauty') THEN 'Beauty'
  WHEN contains(lower(COALESCE(category, '')), 'automotive') THEN 'Automotive'
  WHEN contains(lower(COALESCE(category, '')), 'garden') THEN 'Garden'
  WHEN contains(lower(COALESCE(category, '')), 'music') THEN 'Music'
  ELSE 'Other' END AS family
FROM products
"""


def format_report(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Export-ready text columns for orders."""
    return S.format_report(Tables(spark, data_dir).shop_orders, as_of)


FORMAT_REPORT_SQL = """
SELECT id,
       '$' || format('{:,.2f}', CAST(COALESCE(total, 0) AS DOUBLE)) AS total_text,
       strftime(created_at, '%b ') || CAST(day(created_at) AS VARCHAR) || strftime(created_at, ', %Y') AS date_text,
       CASE WHEN status IS NULL THEN NULL
            ELSE regexp_replace(upper(substring(status, 1, 1)) || substring(status, 2), '^([^_]*)_', '\\1 ') END
         AS status_label,
       CASE WHEN epoch_us(TIMESTAMP '2026-12-31 12:00:00') - epoch_us(created_at) < 60000000 THEN 'just now'
            WHEN epoch_us(TIMESTAMP '2026-12-31 12:00:00') - epoch_us(created_at) < 3600000000
              THEN CAST((epoch_us(TIMESTAMP '2026-12-31 12:00:00') - epoch_us(created_at)) // 60000000 AS VARCHAR) || 'm ago'
            WHEN epoch_us(TIMESTAMP '2026-12-31 12:00:00') - epoch_us(created_at) < 86400000000
              THEN CAST((epoch_us(TIMESTAMP '2026-12-31 12:00:00') - epoch_us(created_at)) // 3600000000 AS VARCHAR) || 'h ago'
            ELSE CAST((epoch_us(TIMESTAMP '2026-12-31 12:00:00') - epoch_us(created_at)) // 86400000000 AS VARCHAR) || 'd ago'
       END AS age
FROM shop_orders
"""
