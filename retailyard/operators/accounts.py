"""Merging shopper accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_QUANTITY = (1 << 31) - 1


def accounts_to_merge(shoppers: DataFrame) -> DataFrame:
    """id, kept_id: every account whose email an older account (one with a lower id) has too.

    White space around an email and the case of its letters don't count, and
    blank emails match nobody.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+\z", ""))
    keyed = shoppers.select("id", email.alias("_email")).where("_email != ''")
    shared = keyed.groupBy("_email").agg(F.min("id").alias("kept_id"), F.max("id").alias("_last"))
    shared = shared.where("kept_id < _last").drop("_last")
    return keyed.join(shared, "_email").where("id != kept_id").groupBy("id").agg(F.min("kept_id").alias("kept_id"))


def owned_rows(
    merged: DataFrame, orders: DataFrame, returns: DataFrame, saved: DataFrame, messages: DataFrame
) -> DataFrame:
    """``merged`` with the number of orders, returns, saved products and shop conversations of each account."""
    talks = messages.where("channel = 'shop'").select("customer_id", "conversation_id").distinct()
    result = merged
    for name, rows in (("orders", orders), ("returns", returns), ("saved", saved), ("conversations", talks)):
        # Counted before the join, so a shopper with very many rows is one row in it.
        counts = rows.groupBy(F.col("customer_id").alias("id")).agg(F.count(F.lit(1)).alias(name))
        result = result.join(counts, "id", "left").fillna(0, [name])
    return result


def move_to_kept(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with the kept account in place of a merged ``customer_id``; every row stays."""
    kept = merged.select(F.col("id").alias("_merged"), F.col("kept_id").alias("_kept"))
    moved = rows.join(kept, rows["customer_id"] == kept["_merged"], "left")
    return moved.withColumn("customer_id", F.coalesce("_kept", "customer_id")).select(*rows.columns)


def merge_saved(saved: DataFrame, merged: DataFrame) -> DataFrame:
    """Carts and wishlists under the kept accounts, each product once per list.

    Cart quantities add up, a NULL one as 1, up to the largest number the column
    holds. The lowest row id and the earliest time stay. Saved products of accounts
    without a double are left as they are.
    """
    kept = merged.select(F.col("kept_id").alias("customer_id")).distinct()
    moved = move_to_kept(saved, merged)
    units = F.least(F.sum(F.coalesce("quantity", F.lit(1)).cast("long")), F.lit(MAX_QUANTITY)).cast("int")
    combined = (
        moved.join(kept, "customer_id", "left_semi")
        .groupBy("list", "customer_id", "product_id")
        .agg(
            F.min("id").alias("id"),
            F.when((F.col("list") == "cart") & (F.count(F.lit(1)) > 1), units).otherwise(F.max("quantity")).alias("quantity"),
            F.min("created_at").alias("created_at"),
        )
    )
    return moved.join(kept, "customer_id", "left_anti").select(*saved.columns).unionByName(combined)
