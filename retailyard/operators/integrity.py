"""Bulk integrity checks over the entity tables: column rules, unique keys,
foreign keys.

Each check is one pass per table (a single projection that collects every
failing rule of a row into an array, then ``explode``), or, for keys, an
aggregate to one row per key value before any join, so a key held by a third
of all rows costs one row after the map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailyard.schema import (
    CASCADE, FOREIGN_KEYS, MESSAGE_ROLES, ON_DELETE, ORDER_STATUSES, RESTRICT, RETURN_STATUSES, SET_NULL,
    STAFF_ROLES, TABLES, TASK_PRIORITIES, TASK_STATUSES, UNIQUE_KEYS,
)

# Column rules of the entity tables: required values, enum domains (NULL
# passes), and text length limits in characters.
REQUIRED = {
    "staff": ("name", "email"),
    "shoppers": ("name", "email"),
    "products": ("name", "sku", "price"),
    "shop_orders": ("order_number", "customer_id", "total"),
    "order_returns": ("order_id", "customer_id", "reason"),
    "staff_tasks": ("title", "created_by"),
    "assistant_messages": ("content", "role"),
}
ENUMS = {
    "staff": {"role": STAFF_ROLES},
    "shop_orders": {"status": ORDER_STATUSES},
    "order_returns": {"status": RETURN_STATUSES},
    "staff_tasks": {"status": TASK_STATUSES, "priority": TASK_PRIORITIES},
    "assistant_messages": {"role": MESSAGE_ROLES},
}
LENGTHS = {
    "staff": {"name": 100, "email": 100},
    "shoppers": {"name": 100, "email": 100, "phone": 20},
    "products": {"name": 200, "sku": 50, "category": 100},
    "shop_orders": {"order_number": 50},
    "staff_tasks": {"title": 200},
}
CHECKED_TABLES = ("staff", "shoppers", "products", "shop_orders", "order_returns", "staff_tasks", "assistant_messages")


def _failures(table: str, required, enums, lengths) -> Column:
    """Array of (column_name, rule) structs for every rule a row breaks."""
    checks = []
    for c in required:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("required").alias("rule"))))
    for c, domain in enums.items():
        bad = F.col(c).isNotNull() & ~F.col(c).isin(*domain)
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit("enum").alias("rule"))))
    for c, limit in lengths.items():
        checks.append(F.when(F.length(c) > limit, F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("rule"))))
    return F.array_compact(F.array(*checks))


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in CHECKED_TABLES:
        fails = _failures(name, REQUIRED.get(name, ()), ENUMS.get(name, {}), LENGTHS.get(name, {}))
        rows = tables[name].select(F.lit(name).alias("table_name"), "id", F.explode(fails).alias("f")).select(
            "table_name", "id", "f.column_name", "f.rule"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for table, key_name, cols, text_cols in UNIQUE_KEYS:
        df = tables[table]
        keyed = df.select(
            "id", *[(F.lower(c) if c in text_cols else F.col(c)).alias(f"_k{i}") for i, c in enumerate(cols)]
        )
        kcols = [f"_k{i}" for i in range(len(cols))]
        keyed = keyed.filter(" AND ".join(f"{k} IS NOT NULL" for k in kcols))
        holders = keyed.groupBy(*kcols).agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
        rows = (
            keyed.join(holders, kcols)
            .filter(F.col("id") != F.col("kept_id"))
            .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"), "id", "kept_id")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for child, col, parent in FOREIGN_KEYS:
        c = tables[child]
        parents = tables[parent].select(F.col("id").alias("_pid")).distinct()
        # One row per distinct key value before the anti-join; the condition on
        # the count keeps Catalyst from pushing the join below the aggregate.
        values = c.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        missing = values.join(parents, (values["_v"] == parents["_pid"]) & (values["_n"] > 0), "left_anti")
        rows = c.join(missing, c[col] == missing["_v"], "left_semi").select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
            F.col("id").alias("child_id"), F.col(col).alias("missing_value"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def row_problems(name: str, df: DataFrame) -> Column:
    """Reasons a row may not enter a typed snapshot: a required column is NULL
    or an enum column holds a value outside its domain."""
    spec = TABLES[name]
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c}:required")) for c in spec.required]
    for c, domain in ENUMS.get(name, {}).items():
        reasons.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*domain), F.lit(f"{c}:enum")))
    return F.array_compact(F.array(*reasons))


def _children(parent: str):
    return [(child, col, ON_DELETE[(child, col)]) for child, col, p in FOREIGN_KEYS if p == parent]


def _referenced(ids: DataFrame, child: DataFrame, col: str) -> DataFrame:
    """Ids (column ``_d``) that some child row names through ``col``."""
    used = child.select(F.col(col).alias("_u")).filter(F.col("_u").isNotNull()).distinct()
    return ids.join(used, ids["_d"] == used["_u"], "left_semi")


def _blocked(tables: dict[str, DataFrame], name: str, ids: DataFrame, depth: int) -> DataFrame:
    """Ids of ``name`` whose deletion a restricting child forbids, looking
    through cascades down to ``depth`` levels."""
    blocked = None
    for child, col, action in _children(name):
        if action == RESTRICT:
            part = _referenced(ids, tables[child], col)
        elif action == CASCADE and depth > 1:
            rows = tables[child].select(F.col("id").alias("_d"), F.col(col).alias("_parent"))
            rows = rows.join(ids.select(F.col("_d").alias("_pd")), F.col("_parent") == F.col("_pd"), "left_semi")
            bad_rows = _blocked(tables, child, rows.select("_d"), depth - 1)
            if bad_rows is None:
                continue
            part = (
                rows.join(bad_rows.select(F.col("_d").alias("_bd")), F.col("_d") == F.col("_bd"), "left_semi")
                .select(F.col("_parent").alias("_d"))
            )
        else:
            continue
        blocked = part if blocked is None else blocked.unionByName(part)
    return None if blocked is None else blocked.distinct()


def delete_rows(tables: dict[str, DataFrame], name: str, keys: DataFrame, depth: int = 2):
    """Delete rows of ``name`` by id with the declared on-delete actions.

    A key is blocked when a restricting child row names it, directly or
    through a cascade (at most ``depth`` levels); a blocked key changes
    nothing. Returns (new tables for every table touched, blocked ids).
    """
    ids = keys.select(F.col("id").alias("_d")).filter(F.col("_d").isNotNull()).distinct()
    blocked = _blocked(tables, name, ids, depth)
    gone = ids if blocked is None else ids.join(blocked.select(F.col("_d").alias("_b")), F.col("_d") == F.col("_b"), "left_anti")
    out = {name: tables[name].join(gone, tables[name]["id"] == gone["_d"], "left_anti")}

    def cascade(parent: str, removed: DataFrame, level: int) -> None:
        for child, col, action in _children(parent):
            base = out.get(child, tables[child])
            if action == CASCADE:
                hit = base.join(removed, base[col] == removed["_d"], "left_semi")
                out[child] = base.join(removed, base[col] == removed["_d"], "left_anti")
                if level < depth:
                    cascade(child, hit.select(F.col("id").alias("_d")), level + 1)
            elif action == SET_NULL:
                marked = base.join(removed.withColumn("_hit", F.lit(True)), base[col] == removed["_d"], "left")
                out[child] = marked.select(
                    *[F.when(F.col("_hit"), F.lit(None).cast(base.schema[col].dataType)).otherwise(F.col(c)).alias(c)
                      if c == col else F.col(c) for c in base.columns]
                )

    cascade(name, gone, 1)
    empty = ids.limit(0)
    return out, (blocked if blocked is not None else empty).select(F.col("_d").alias("id"))
