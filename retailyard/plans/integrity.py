"""Integrity and export jobs: column, key and reference checks; the typed
snapshot with its rejects; JSON exports of order details and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retailyard.operators import integrity as I
from retailyard.operators import reports as R
from retailyard.operators import views as V
from retailyard.plans import SNAPSHOT_AS_OF
from retailyard.plans.changes import _Run
from retailyard.sources.tables import Tables, load_tables


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a required, enum or length rule, one row per broken rule."""
    return I.check_columns(load_tables(spark, data_dir, I.CHECKED_TABLES))


CHECK_COLUMNS_SQL = """
WITH f AS (
  SELECT 'staff' t, id, 'name' c, 'required' r FROM staff WHERE name IS NULL
  UNION ALL SELECT 'staff', id, 'email', 'required' FROM staff WHERE email IS NULL
  UNION ALL SELECT 'staff', id, 'role', 'enum' FROM staff
    WHERE role NOT IN ('admin', 'manager', 'support', 'warehouse', 'marketing')
  UNION ALL SELECT 'staff', id, 'name', 'length' FROM staff WHERE length(name) > 100
  UNION ALL SELECT 'staff', id, 'email', 'length' FROM staff WHERE length(email) > 100
  UNION ALL SELECT 'shoppers', id, 'name', 'required' FROM shoppers WHERE name IS NULL
  UNION ALL SELECT 'shoppers', id, 'email', 'required' FROM shoppers WHERE email IS NULL
  UNION ALL SELECT 'shoppers', id, 'name', 'length' FROM shoppers WHERE length(name) > 100
  UNION ALL SELECT 'shoppers', id, 'email', 'length' FROM shoppers WHERE length(email) > 100
  UNION ALL SELECT 'shoppers', id, 'phone', 'length' FROM shoppers WHERE length(phone) > 20
  UNION ALL SELECT 'products', id, 'name', 'required' FROM products WHERE name IS NULL
  UNION ALL SELECT 'products', id, 'sku', 'required' FROM products WHERE sku IS NULL
  UNION ALL SELECT 'products', id, 'price', 'required' FROM products WHERE price IS NULL
  UNION ALL SELECT 'products', id, 'name', 'length' FROM products WHERE length(name) > 200
  UNION ALL SELECT 'products', id, 'sku', 'length' FROM products WHERE length(sku) > 50
  UNION ALL SELECT 'products', id, 'category', 'length' FROM products WHERE length(category) > 100
  UNION ALL SELECT 'shop_orders', id, 'order_number', 'required' FROM shop_orders WHERE order_number IS NULL
  UNION ALL SELECT 'shop_orders', id, 'customer_id', 'required' FROM shop_orders WHERE customer_id IS NULL
  UNION ALL SELECT 'shop_orders', id, 'total', 'required' FROM shop_orders WHERE total IS NULL
  UNION ALL SELECT 'shop_orders', id, 'status', 'enum' FROM shop_orders
    WHERE status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
  UNION ALL SELECT 'shop_orders', id, 'order_number', 'length' FROM shop_orders WHERE length(order_number) > 50
  UNION ALL SELECT 'order_returns', id, 'order_id', 'required' FROM order_returns WHERE order_id IS NULL
  UNION ALL SELECT 'order_returns', id, 'customer_id', 'required' FROM order_returns WHERE customer_id IS NULL
  UNION ALL SELECT 'order_returns', id, 'reason', 'required' FROM order_returns WHERE reason IS NULL
  UNION ALL SELECT 'order_returns', id, 'status', 'enum' FROM order_returns
    WHERE status NOT IN ('pending', 'approved', 'rejected', 'completed')
  UNION ALL SELECT 'staff_tasks', id, 'title', 'required' FROM staff_tasks WHERE title IS NULL
  UNION ALL SELECT 'staff_tasks', id, 'created_by', 'required' FROM staff_tasks WHERE created_by IS NULL
  UNION ALL SELECT 'staff_tasks', id, 'status', 'enum' FROM staff_tasks WHERE status NOT IN ('todo', 'in_progress', 'done')
  UNION ALL SELECT 'staff_tasks', id, 'priority', 'enum' FROM staff_tasks
    WHERE priority NOT IN ('low', 'medium', 'high', 'urgent')
  UNION ALL SELECT 'staff_tasks', id, 'title', 'length' FROM staff_tasks WHERE length(title) > 200
  UNION ALL SELECT 'assistant_messages', id, 'content', 'required' FROM assistant_messages WHERE content IS NULL
  UNION ALL SELECT 'assistant_messages', id, 'role', 'required' FROM assistant_messages WHERE role IS NULL
  UNION ALL SELECT 'assistant_messages', id, 'role', 'enum' FROM assistant_messages WHERE role NOT IN ('user', 'assistant'))
SELECT t AS table_name, id, c AS column_name, r AS rule FROM f
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that break a unique key; the lowest id keeps each key value."""
    return I.check_unique(load_tables(spark, data_dir))


CHECK_UNIQUE_SQL = """
WITH k AS (
  SELECT 'staff' t, 'email' kn, id, lower(email) k1, NULL::BIGINT k2, NULL::BIGINT k3 FROM staff WHERE email IS NOT NULL
  UNION ALL SELECT 'shoppers', 'email', id, lower(email), NULL, NULL FROM shoppers WHERE email IS NOT NULL
  UNION ALL SELECT 'products', 'sku', id, lower(sku), NULL, NULL FROM products WHERE sku IS NOT NULL
  UNION ALL SELECT 'shop_orders', 'order_number', id, lower(order_number), NULL, NULL FROM shop_orders
    WHERE order_number IS NOT NULL
  UNION ALL SELECT 'inventory', 'product_id', id, CAST(product_id AS VARCHAR), NULL, NULL FROM inventory
    WHERE product_id IS NOT NULL
  UNION ALL SELECT 'saved_products', 'list,customer_id,product_id', id, list, customer_id, product_id
    FROM saved_products WHERE list IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL),
m AS (SELECT *, min(id) OVER (PARTITION BY t, kn, k1, k2, k3) AS kept_id FROM k)
SELECT t AS table_name, kn AS key_name, id, kept_id FROM m WHERE id <> kept_id
"""


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose foreign key names no parent row."""
    return I.check_references(load_tables(spark, data_dir))


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed read of all entity tables; bad rows to a rejects table, the rest to
    a new snapshot folder. Returns row counts per table.

    Kept rows are written in one pass per table while an ``Observation``
    counts read and bad rows on the way; the rejects are a second, selective
    pass that keeps only failing rows.
    """
    run = _Run(spark, "load_snapshot")
    counts = []
    rejects = None
    for name, df in load_tables(spark, data_dir).items():
        staged = df.withColumn("_problems", I.row_problems(name, df))
        seen = Observation(f"load_{name}")
        observed = staged.observe(
            seen, F.count(F.lit(1)).alias("rows_read"),
            F.sum(F.when(F.size("_problems") > 0, 1).otherwise(0)).alias("rows_bad"),
        )
        # The filter sits above the observation, so every row read is counted.
        observed.filter(F.size("_problems") == 0).drop("_problems").write.mode("errorifexists").parquet(
            f"{run.dir}/snapshot/{name}.parquet"
        )
        bad = staged.filter(F.size("_problems") > 0).select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
            F.array_join("_problems", ",").alias("reasons"), F.to_json(F.struct(*df.columns)).alias("row"),
        )
        rejects = bad if rejects is None else rejects.unionByName(bad)
        m = seen.get
        counts.append((name, int(m["rows_read"]), int(m["rows_bad"] or 0)))
    run.write(rejects, "rejects")
    out = spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_bad bigint")
    return run.result(out.withColumn("rows_kept", F.col("rows_read") - F.col("rows_bad")), "counts")


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order details with nested lines as JSON Lines documents, nulls kept.

    The documents are written once, compressed, as they are many times as large as the tables;
    the result reads them from there.
    """
    t, run = Tables(spark, data_dir), _Run(spark, "export_json")
    details = V.order_details(t.shop_orders, t.shoppers, t.order_lines, t.products)
    path = f"{run.dir}/documents"
    docs = details.select(F.to_json(F.struct(*details.columns), {"ignoreNullFields": "false"}).alias("document"))
    docs.write.mode("errorifexists").text(path, compression="gzip", lineSep="\n")
    return spark.read.text(path, lineSep="\n").select(
        F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("document")
    )


def dashboard_export(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The dashboard summary at as_of, written as one JSON document with nulls kept."""
    t, run = Tables(spark, data_dir), _Run(spark, "dashboard_export")
    row = R.dashboard_summary(
        t.shop_orders, t.shoppers, t.products, t.inventory, t.order_returns, t.staff_tasks, as_of
    )
    result = run.result(row)
    result.coalesce(1).write.option("ignoreNullFields", "false").mode("errorifexists").json(f"{run.dir}/summary")
    return result


CHECK_REFERENCES_SQL = """
WITH f AS (
  SELECT 'inventory' t, 'product_id' c, x.id, x.product_id v FROM inventory x
    WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT id FROM products)
  UNION ALL SELECT 'order_lines', 'product_id', x.id, x.product_id FROM order_lines x
    WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT id FROM products)
  UNION ALL SELECT 'saved_products', 'product_id', x.id, x.product_id FROM saved_products x
    WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT id FROM products)
  UNION ALL SELECT 'shop_orders', 'customer_id', x.id, x.customer_id FROM shop_orders x
    WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT id FROM shoppers)
  UNION ALL SELECT 'order_returns', 'customer_id', x.id, x.customer_id FROM order_returns x
    WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT id FROM shoppers)
  UNION ALL SELECT 'saved_products', 'customer_id', x.id, x.customer_id FROM saved_products x
    WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT id FROM shoppers)
  UNION ALL SELECT 'assistant_messages', 'customer_id', x.id, x.customer_id FROM assistant_messages x
    WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT id FROM shoppers)
  UNION ALL SELECT 'order_lines', 'order_id', x.id, x.order_id FROM order_lines x
    WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT id FROM shop_orders)
  UNION ALL SELECT 'order_returns', 'order_id', x.id, x.order_id FROM order_returns x
    WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT id FROM shop_orders)
  UNION ALL SELECT 'staff_tasks', 'assigned_to', x.id, x.assigned_to FROM staff_tasks x
    WHERE x.assigned_to IS NOT NULL AND x.assigned_to NOT IN (SELECT id FROM staff)
  UNION ALL SELECT 'staff_tasks', 'created_by', x.id, x.created_by FROM staff_tasks x
    WHERE x.created_by IS NOT NULL AND x.created_by NOT IN (SELECT id FROM staff)
  UNION ALL SELECT 'assistant_messages', 'user_id', x.id, x.user_id FROM assistant_messages x
    WHERE x.user_id IS NOT NULL AND x.user_id NOT IN (SELECT id FROM staff))
SELECT t AS child_table, c AS child_column, id AS child_id, v AS missing_value FROM f
"""
