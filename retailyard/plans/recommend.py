"""Jobs that recommend products: to go with others, to shoppers, and in answer to a message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.operators import recommend as R
from retailyard.operators.assistant import extract_budget
from retailyard.sources.changes import requests
from retailyard.sources.tables import Tables
from retailyard.workspace import new_output_dir


def _held(t: Tables, job: str) -> DataFrame:
    """The products that each order holds, written once as a job reads them several times."""
    path = f"{new_output_dir(t.spark, job)}/held_products"
    R.held_products(t.order_lines, t.shop_orders, t.products).write.mode("errorifexists").parquet(path)
    return t.spark.read.parquet(path)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's five best partners by the orders that hold both."""
    return R.bought_together(_held(Tables(spark, data_dir), "bought_together"))


_HELD_SQL = """
  SELECT DISTINCT l.order_id, l.product_id FROM order_lines l JOIN shop_orders o ON o.id = l.order_id
  JOIN products p ON p.id = l.product_id WHERE o.status <> 'cancelled'"""

BOUGHT_TOGETHER_SQL = f"""
WITH h AS ({_HELD_SQL}),
n AS (SELECT product_id, COUNT(*) AS n FROM h GROUP BY 1),
t AS (SELECT a.product_id AS a, b.product_id AS b, COUNT(*) AS t
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
r AS (SELECT a, b, t, t * t / (na.n * nb.n) AS score,
             row_number() OVER (PARTITION BY a ORDER BY CAST(t AS HUGEINT) * t * 1000000000000000000 // nb.n DESC, b) AS rank
      FROM t JOIN n na ON na.product_id = a JOIN n nb ON nb.product_id = b)
SELECT a AS product_id, CAST(rank AS INTEGER) AS rank, b AS partner_id, t AS together, score FROM r WHERE rank <= 5
"""


def suggest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each shopper that go with what they ordered before."""
    t = Tables(spark, data_dir)
    held = _held(t, "suggest_products")
    return R.suggest_products(held, R.bought_together(held), t.shop_orders, t.products, t.inventory)


SUGGEST_PRODUCTS_SQL = f"""
WITH b AS ({BOUGHT_TOGETHER_SQL}),
own AS (SELECT DISTINCT o.customer_id, h.product_id FROM ({_HELD_SQL}) h JOIN shop_orders o ON o.id = h.order_id),
s AS (SELECT product_id FROM inventory GROUP BY 1 HAVING SUM(quantity) > 0),
c AS (SELECT own.customer_id, b.partner_id AS product_id, SUM(CAST(b.score AS DECIMAL(20,9))) AS score
      FROM own JOIN b ON b.product_id = own.product_id
      WHERE b.partner_id IN (SELECT product_id FROM s)
        AND NOT EXISTS (SELECT 1 FROM own o WHERE o.customer_id = own.customer_id AND o.product_id = b.partner_id)
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank FROM c)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_id, score FROM r WHERE rank <= 10
"""


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products that fit each shopper's message best, in stock and within the budget."""
    t = Tables(spark, data_dir)
    chats = requests(t.change_requests, "chat").where(F.col("channel") == "shop")
    questions = chats.select("request_id", "message").join(extract_budget(chats), "request_id")
    return R.match_products(questions, t.products, t.inventory)


MATCH_PRODUCTS_SQL = r"""
WITH c AS (
  SELECT DISTINCT seq, body FROM change_requests
  WHERE kind = 'chat' AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.channel') = 'shop'),
q AS (SELECT CAST(json_extract(body, '$.request_id') AS BIGINT) AS request_id, json_extract_string(body, '$.message') AS message,
             CAST(json_extract(body, '$.budget') AS DECIMAL(12,2)) AS explicit FROM c),
b AS (SELECT request_id, message, COALESCE(CASE WHEN explicit <> 0 THEN explicit END, NULLIF(TRY_CAST(
        replace(regexp_extract(message, '\$?(\d+(?:,\d+)?(?:\.\d{1,2})?)', 1), ',', '') AS DECIMAL(12,2)), 0)) AS budget FROM q),
w AS (SELECT DISTINCT request_id, budget, lower(unnest(regexp_extract_all(message, '[\p{L}\p{Nd}]+'))) AS word FROM b),
i AS (SELECT DISTINCT id, price, lower(unnest(regexp_extract_all(concat_ws(' ', name, category, description), '[\p{L}\p{Nd}]+'))) AS word
      FROM products),
f AS (SELECT word, CAST(round(ln((SELECT COUNT(*) FROM products) / COUNT(*)), 4) AS DECIMAL(12,4)) AS weight FROM i GROUP BY 1),
m AS (SELECT w.request_id, i.id, i.price, SUM(f.weight) AS score FROM w JOIN i ON i.word = w.word JOIN f ON f.word = w.word
      WHERE i.id IN (SELECT product_id FROM inventory GROUP BY 1 HAVING SUM(quantity) > 0)
        AND (w.budget IS NULL OR i.price <= w.budget * 1.15)
      GROUP BY 1, 2, 3 HAVING SUM(f.weight) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, price, id) AS rank FROM m)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id AS product_id, score FROM r WHERE rank <= 10
"""
