"""Bulk application of change requests to the shop's tables.

Every operator is a pure function from current tables and a typed request
table (``sources.changes.requests``) to a result table, and where the change
writes rows, to the new tables. The result equals applying the requests one
at a time in ``seq`` order:

* "latest wins" is ``max_by(value, seq)`` per key, taken after validation;
* "first claimant wins" for unique text keys is ``min_by(id, seq)`` per
  lower-cased key;
* sequences with a floor or a reset are folded with running sums that are
  computed block-wise (``ranking.blocked_*``), so a hot key never lands in a
  single window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailyard.functions.text import title_from
from retailyard.operators.ranking import assign_ids, blocked_min_prefix, next_ids
from retailyard.operators.integrity import delete_rows
from retailyard.operators.views import conversations
from retailyard.schema import ORDER_STATUSES, RETURN_STATUSES
from retailyard.workspace import ensure_checkpoint_dir

NEG_INF_SEQ = -(1 << 62)
#: What stored columns can't hold: money from here on, and quantities above the largest.
LEAST_TOO_DEAR = 10**8
LARGEST_QUANTITY = (1 << 31) - 1


def _quantity(value: Column) -> Column:
    """A quantity for storage. One beyond what the column holds stays at the largest or smallest."""
    return F.greatest(F.least(value, F.lit(LARGEST_QUANTITY)), F.lit(-LARGEST_QUANTITY)).cast("int")


def _ids(df: DataFrame, col: str = "id", alias: str = "_k") -> DataFrame:
    return df.select(F.col(col).alias(alias))


def _exists(rows: DataFrame, key: str, ref: DataFrame, ref_col: str = "id", flag: str = "_exists") -> DataFrame:
    """Add a boolean ``flag``: whether ``rows[key]`` names a row of ``ref``.

    ``ref`` is reduced to its distinct keys first, so the join carries one
    column and at most one row per key on the lookup side.
    """
    keys = ref.select(F.col(ref_col).alias("_rk")).distinct().withColumn(flag, F.lit(True))
    return rows.join(keys, rows[key] == keys["_rk"], "left").drop("_rk").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def _latest_non_null(value: str, seq: str = "seq") -> Column:
    return F.max_by(value, F.when(F.col(value).isNotNull(), F.col(seq)))


# ---------------------------------------------------------------- orders

def create_orders(reqs: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """seq, outcome, total, line_count, plus the request fields needed to write
    the order (customer_id, shipping_address, notes, items, ts)."""
    checked = _exists(reqs, "customer_id", shoppers, flag="_cust")
    lines = reqs.select("seq", F.explode("items").alias("it")).select(
        "seq", F.col("it.product_id").alias("product_id"), F.col("it.quantity").alias("quantity"),
        F.col("it.price").alias("price"),
    )
    lines = _exists(lines, "product_id", products, flag="_prod")
    bad = lines.filter(
        ~F.col("_prod") | F.col("quantity").isNull() | (F.col("quantity") < 1) | F.col("price").isNull()
    ).select(F.col("seq").alias("_bs")).distinct()
    checked = checked.join(bad, checked["seq"] == bad["_bs"], "left")
    outcome = (
        F.when(~F.col("_cust"), F.lit("unknown_customer"))
        .when(F.col("_bs").isNotNull(), F.lit("bad_item"))
        .otherwise(F.lit("ok"))
    )
    total = F.aggregate(
        F.coalesce("items", F.array().cast("array<struct<product_id:bigint,quantity:bigint,price:decimal(20,6)>>")),
        F.lit(0).cast("decimal(38,6)"),
        lambda acc, x: acc + (x["quantity"] * x["price"]),
    )
    # A bad item may have no product with its price, so only good ones are added up.
    total = F.when(outcome == "ok", F.round(total, 2))
    outcome = F.when(total >= LEAST_TOO_DEAR, F.lit("out_of_range")).otherwise(outcome)
    ok = outcome == "ok"
    return checked.select(
        "seq", outcome.alias("outcome"),
        F.when(ok, total.cast("decimal(20,2)")).alias("total"),
        F.when(ok, F.size(F.coalesce("items", F.array())).cast("int")).alias("line_count"),
        "customer_id", "shipping_address", "notes", "items", "ts",
    )


def new_orders(accepted: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows to append for accepted new orders: ids above all existing ones,
    order numbers ``ORD-<year>-<id>``, status pending, created and updated at ``ts``.
    A total that the column can't hold stays open; the lines tell it."""
    return next_ids(accepted, F.col("seq"), orders).select(
        "id",
        F.concat(F.lit("ORD-"), F.year("ts").cast("string"), F.lit("-"), F.col("id").cast("string")).alias("order_number"),
        "customer_id", F.lit("pending").alias("status"), F.col("total").try_cast("decimal(10,2)").alias("total"),
        "shipping_address", "notes", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )


def new_orders_and_lines(accepted: DataFrame, orders: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``new_orders`` and their lines. Lines are numbered one by one in order of request and
    place, so their ids fit whatever the requests' seqs are."""
    exploded = next_ids(accepted, F.col("seq"), orders).select(
        F.col("id").alias("order_id"), "seq", F.posexplode("items").alias("_pos", "it")
    ).select(
        "order_id", "seq", "_pos", F.col("it.product_id").alias("product_id"),
        F.col("it.quantity").cast("int").alias("quantity"),
        F.round(F.col("it.price"), 2).cast("decimal(10,2)").alias("price"),
    )
    numbered = assign_ids(exploded, [F.col("seq"), F.col("_pos")], lines)
    return new_orders(accepted, orders), numbered.select("id", "order_id", "product_id", "quantity", "price")


def apply_status_changes(reqs: DataFrame, table: DataFrame, statuses) -> tuple[DataFrame, DataFrame]:
    """Latest status, latest non-NULL notes and new updated_at per existing row.

    Returns (changed rows: id, status, notes, updated_at; full new table).
    """
    accepted = reqs.filter(F.col("status").isin(*statuses))
    latest = accepted.groupBy(F.col("id").alias("_id")).agg(
        F.max_by("status", "seq").alias("_status"),
        _latest_non_null("notes").alias("_notes"),
        F.max_by("ts", "seq").alias("_ts"),
    )
    joined = table.join(latest, table["id"] == latest["_id"], "left")
    hit = F.col("_id").isNotNull()
    new_table = joined.select(
        *[
            F.when(hit, F.col("_status")).otherwise(F.col("status")).alias("status") if c == "status"
            else F.when(hit, F.coalesce(F.col("_notes"), F.col("notes"))).otherwise(F.col("notes")).alias("notes")
            if c == "notes"
            else F.when(hit, F.col("_ts")).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
            else F.col(c)
            for c in table.columns
        ],
        hit.alias("_changed"),
    )
    changed = new_table.filter("_changed").select("id", "status", "notes", "updated_at")
    return changed, new_table.drop("_changed")


def update_order_status(reqs: DataFrame, orders: DataFrame):
    return apply_status_changes(reqs, orders, ORDER_STATUSES)


def update_return_status(reqs: DataFrame, returns: DataFrame):
    return apply_status_changes(reqs, returns, RETURN_STATUSES)


# ---------------------------------------------------------------- unique-key claims

def first_claims(reqs: DataFrame, key: Column, eligible: Column, holders: DataFrame) -> DataFrame:
    """For new rows that claim a unique text key (compared lower-cased): a request
    is accepted when it is eligible, its key is held by no stored row, and it is
    the lowest-seq eligible request for that key. Adds ``_claim_ok``."""
    staged = reqs.withColumn("_key", F.lower(key)).withColumn("_elig", eligible)
    held = holders.select(F.lower(F.col("_hk")).alias("_held")).distinct()
    staged = staged.join(held, staged["_key"] == held["_held"], "left")
    firsts = (
        staged.filter(F.col("_elig") & F.col("_held").isNull())
        .groupBy(F.col("_key").alias("_fk"))
        .agg(F.min("seq").alias("_first"))
    )
    staged = staged.join(firsts, staged["_key"] == firsts["_fk"], "left")
    ok = F.col("_elig") & F.col("_held").isNull() & (F.col("seq") == F.col("_first"))
    return staged.withColumn("_claim_ok", F.coalesce(ok, F.lit(False))).drop("_held", "_fk", "_first")


def handover_claims(reqs: DataFrame, key: Column, eligible: Column, holders: DataFrame) -> DataFrame:
    """For updates of existing rows that set a unique text key: rejected when
    another row holds the key at batch start or an earlier accepted request for
    another row claimed it. Adds ``_claim_ok``."""
    staged = reqs.withColumn("_key", F.lower(key)).withColumn("_elig", eligible)
    held = holders.groupBy(F.lower(F.col("_hk")).alias("_held")).agg(
        F.min("_hid").alias("_hmin"), F.max("_hid").alias("_hmax")
    )
    staged = staged.join(held, staged["_key"] == held["_held"], "left")
    own_or_free = F.col("_held").isNull() | ((F.col("_hmin") == F.col("id")) & (F.col("_hmax") == F.col("id")))
    staged = staged.withColumn("_pass1", F.col("_elig") & own_or_free)
    firsts = (
        staged.filter("_pass1")
        .groupBy(F.col("_key").alias("_fk"))
        .agg(F.min_by("id", "seq").alias("_claimant"))
    )
    staged = staged.join(firsts, staged["_key"] == firsts["_fk"], "left")
    ok = F.col("_pass1") & (F.col("_claimant") == F.col("id"))
    return staged.withColumn("_claim_ok", F.coalesce(ok, F.lit(False))).drop(
        "_held", "_hmin", "_hmax", "_pass1", "_fk", "_claimant"
    )


# ---------------------------------------------------------------- products and stock

def create_products(reqs: DataFrame, products: DataFrame) -> DataFrame:
    missing = F.col("name").isNull() | F.col("sku").isNull() | F.col("price").isNull()
    claimed = first_claims(reqs, F.col("sku"), ~missing, products.select(F.col("sku").alias("_hk")))
    outcome = (
        F.when(missing, F.lit("missing"))
        .when(~F.col("_claim_ok"), F.lit("duplicate_sku"))
        .otherwise(F.lit("ok"))
    )
    ok = outcome == "ok"
    return claimed.select(
        "seq", outcome.alias("outcome"),
        F.when(ok, F.coalesce(F.col("initial_stock"), F.lit(0)).cast("int")).alias("quantity"),
        F.when(ok, F.coalesce(F.nullif(F.col("low_stock_threshold"), F.lit(0)), F.lit(10)).cast("int"))
        .alias("low_stock_threshold"),
        "ts", "name", "sku", "description", "price", "category",
    )


def new_products_and_stock(accepted: DataFrame, products: DataFrame, inventory: DataFrame):
    p = next_ids(accepted, F.col("seq"), products)
    new_products = p.select(
        "id", "name", "sku", "description", F.round("price", 2).cast("decimal(10,2)").alias("price"),
        "category", F.col("ts").alias("created_at"),
    )
    stock = next_ids(p.select(F.col("id").alias("product_id"), "seq", "quantity", "low_stock_threshold", "ts"),
                     F.col("seq"), inventory)
    new_stock = stock.select(
        "id", "product_id", "quantity", "low_stock_threshold", F.col("ts").alias("last_updated")
    )
    return new_products, new_stock


def update_products(reqs: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    known = _exists(reqs, "id", products, flag="_known")
    claimed = handover_claims(
        known, F.col("sku"), F.col("_known") & F.col("sku").isNotNull(),
        products.select(F.col("sku").alias("_hk"), F.col("id").alias("_hid")),
    )
    return overwrite_products(claimed.filter("_claim_ok"), products)


def overwrite_products(accepted: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products after accepted updates: (changed rows, full new table)."""
    fields = ["name", "sku", "description", "price", "category"]
    latest = accepted.groupBy(F.col("id").alias("_id")).agg(
        F.max_by(F.struct(*fields), "seq").alias("_new")
    )
    joined = products.join(latest, products["id"] == latest["_id"], "left")
    hit = F.col("_id").isNotNull()
    new_table = joined.select(
        *[
            F.when(hit, F.col(f"_new.{c}").cast(products.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in fields else F.col(c)
            for c in products.columns
        ],
        hit.alias("_changed"),
    )
    changed = new_table.filter("_changed").select("id", *fields)
    return changed, new_table.drop("_changed")


def set_stock(reqs: DataFrame, inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    latest = reqs.groupBy(F.col("product_id").alias("_p")).agg(
        F.max_by("quantity", "seq").alias("_q"),
        _latest_non_null("low_stock_threshold").alias("_t"),
        F.max_by("ts", "seq").alias("_ts"),
    )
    joined = inventory.join(latest, inventory["product_id"] == latest["_p"], "left")
    hit = F.col("_p").isNotNull()
    new_table = joined.select(
        "id", "product_id",
        F.when(hit, F.col("_q").cast("int")).otherwise(F.col("quantity")).alias("quantity"),
        F.when(hit, F.coalesce(F.col("_t").cast("int"), F.col("low_stock_threshold")))
        .otherwise(F.col("low_stock_threshold")).alias("low_stock_threshold"),
        F.when(hit, F.col("_ts")).otherwise(F.col("last_updated")).alias("last_updated"),
        hit.alias("_changed"),
    )
    return new_table.filter("_changed").drop("_changed"), new_table.drop("_changed")


def adjust_stock(reqs: DataFrame, inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each adjustment applied in seq order with a floor of zero at every step.

    With S the running sum of adjustments and q0 the stored quantity, the
    final quantity is S_n - least(-q0, min_j S_j).
    """
    adj = reqs.filter(F.col("adjustment").isNotNull())
    folded = blocked_min_prefix(adj, ["product_id"], "seq", "adjustment")
    meta = adj.groupBy(F.col("product_id").alias("_mp")).agg(
        F.count(F.lit(1)).alias("steps"), F.max_by("ts", "seq").alias("_ts")
    )
    per = folded.join(meta, folded["product_id"] == meta["_mp"]).select(
        F.col("product_id").alias("_p"), "total", "min_prefix", "steps", "_ts"
    )
    joined = inventory.join(per, inventory["product_id"] == per["_p"], "left")
    hit = F.col("_p").isNotNull()
    q0 = F.coalesce(F.col("quantity").cast("bigint"), F.lit(0))
    final = F.col("total") - F.least(-q0, F.col("min_prefix"))
    new_table = joined.select(
        "id", "product_id",
        F.when(hit, _quantity(final)).otherwise(F.col("quantity")).alias("quantity"),
        "low_stock_threshold",
        F.when(hit, F.col("_ts")).otherwise(F.col("last_updated")).alias("last_updated"),
        F.coalesce(F.col("steps"), F.lit(0)).alias("steps"),
        hit.alias("_changed"),
    )
    changed = new_table.filter("_changed").select("id", "product_id", "quantity", "steps", "last_updated")
    return changed, new_table.drop("_changed", "steps")


def stock_after_changes(sets: DataFrame, adjusts: DataFrame, inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stock after every set and adjustment request, interleaved in seq order.

    A set replaces the quantity (no floor); an adjustment adds with a floor of
    zero. Only adjustments after a product's last set matter, folded from the
    set's quantity (or the stored one) as in ``adjust_stock``. Returns
    (changed rows: id, product_id, quantity, low_stock_threshold,
    last_updated, sets, adjustments; full new table).
    """
    last_set = sets.groupBy(F.col("product_id").alias("_sp")).agg(
        F.max("seq").alias("_set_seq"), F.max_by("quantity", "seq").alias("_set_q"),
        _latest_non_null("low_stock_threshold").alias("_set_t"), F.count(F.lit(1)).alias("sets"),
    )
    adj = adjusts.filter(F.col("adjustment").isNotNull())
    adj = adj.join(last_set.select("_sp", "_set_seq"), adj["product_id"] == F.col("_sp"), "left")
    live = adj.filter(F.col("_set_seq").isNull() | (F.col("seq") > F.col("_set_seq"))).drop("_sp", "_set_seq")
    folded = blocked_min_prefix(live, ["product_id"], "seq", "adjustment").withColumnRenamed("product_id", "_fp")
    counts = adj.groupBy(F.col("product_id").alias("_cp")).agg(F.count(F.lit(1)).alias("adjustments"))
    last_ts = sets.select("product_id", "seq", "ts").unionByName(adj.select("product_id", "seq", "ts")).groupBy(
        F.col("product_id").alias("_tp")
    ).agg(F.max_by("ts", "seq").alias("_ts"))
    joined = (
        inventory.join(last_set, inventory["product_id"] == F.col("_sp"), "left")
        .join(folded, inventory["product_id"] == F.col("_fp"), "left")
        .join(counts, inventory["product_id"] == F.col("_cp"), "left")
        .join(last_ts, inventory["product_id"] == F.col("_tp"), "left")
    )
    hit = F.col("_ts").isNotNull()
    base = F.when(F.col("_sp").isNotNull(), F.col("_set_q")).otherwise(F.col("quantity")).cast("bigint")
    folded_q = F.when(
        F.col("_fp").isNotNull(), F.col("total") - F.least(-F.coalesce(base, F.lit(0)), F.col("min_prefix"))
    ).otherwise(base)
    new_table = joined.select(
        "id", "product_id",
        F.when(hit, _quantity(folded_q)).otherwise(F.col("quantity")).alias("quantity"),
        F.when(hit, F.coalesce(F.col("_set_t").cast("int"), F.col("low_stock_threshold")))
        .otherwise(F.col("low_stock_threshold")).alias("low_stock_threshold"),
        F.when(hit, F.col("_ts")).otherwise(F.col("last_updated")).alias("last_updated"),
        F.coalesce("sets", F.lit(0)).alias("sets"), F.coalesce("adjustments", F.lit(0)).alias("adjustments"),
        hit.alias("_changed"),
    )
    changed = new_table.filter("_changed").drop("_changed")
    return changed, new_table.drop("_changed", "sets", "adjustments")


def delete_products(ids: DataFrame, products: DataFrame, inventory: DataFrame, lines: DataFrame,
                    saved: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Per requested id: missing, blocked (ever ordered) or deleted with the
    stock and saved rows that go with it."""
    req = ids.select(F.col("id").alias("product_id")).distinct()
    req = _exists(req, "product_id", products, flag="_known")
    ordered = lines.select("product_id").distinct().select(F.col("product_id").alias("_op"), F.lit(True).alias("_ord"))
    req = req.join(ordered, req["product_id"] == ordered["_op"], "left")
    outcome = (
        F.when(~F.col("_known"), F.lit("missing"))
        .when(F.col("_ord").isNotNull(), F.lit("blocked"))
        .otherwise(F.lit("deleted"))
    )
    decided = req.select("product_id", outcome.alias("outcome"))
    gone = decided.filter(F.col("outcome") == "deleted").select(F.col("product_id").alias("_d"))
    inv_n = inventory.groupBy(F.col("product_id").alias("_ip")).agg(F.count(F.lit(1)).alias("_in"))
    sav_n = saved.groupBy(F.col("product_id").alias("_sp")).agg(F.count(F.lit(1)).alias("_sn"))
    deleted = F.col("outcome") == "deleted"
    result = (
        decided.join(inv_n, decided["product_id"] == inv_n["_ip"], "left")
        .join(sav_n, decided["product_id"] == sav_n["_sp"], "left")
        .select(
            "product_id", "outcome",
            F.when(deleted, F.coalesce("_in", F.lit(0))).otherwise(0).cast("bigint").alias("inventory_removed"),
            F.when(deleted, F.coalesce("_sn", F.lit(0))).otherwise(0).cast("bigint").alias("saved_removed"),
        )
    )
    # The stock and saved rows go with the product through its cascading keys.
    tables, _ = delete_rows(
        {"products": products, "inventory": inventory, "order_lines": lines, "saved_products": saved},
        "products", gone.select(F.col("_d").alias("id")), depth=1,
    )
    tables = {k: v for k, v in tables.items() if k != "order_lines"}
    return result, tables


# ---------------------------------------------------------------- returns

def create_returns(reqs: DataFrame, orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    checked = _exists(_exists(reqs, "order_id", orders, flag="_ord"), "customer_id", shoppers, flag="_cust")
    outcome = (
        F.when(~F.col("_ord"), F.lit("unknown_order"))
        .when(~F.col("_cust"), F.lit("unknown_customer"))
        .when(F.col("reason").isNull(), F.lit("missing"))
        .otherwise(F.lit("ok"))
    )
    return checked.select(
        "seq", outcome.alias("outcome"),
        F.when(outcome == "ok", F.round("refund_amount", 2).cast("decimal(10,2)")).alias("refund_amount"),
        "order_id", "customer_id", "reason", "ts",
    )


def request_returns(reqs: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.select(F.col("id").alias("_oid"), F.col("customer_id").alias("_ocid"), F.col("total").alias("_total"))
    own = (reqs["order_id"] == o["_oid"]) & (reqs["customer_id"] == o["_ocid"])
    # One order row per id, so the left join keeps one row per request.
    checked = reqs.join(o, own, "left")
    ok = F.col("_oid").isNotNull()
    refund = F.when(
        F.col("refund_amount").isNull() | (F.col("refund_amount") == 0), F.col("_total")
    ).otherwise(F.round("refund_amount", 2))
    reason = F.when(
        F.coalesce(F.col("detail"), F.lit("")) != "", F.concat(F.col("reason"), F.lit(": "), F.col("detail"))
    ).otherwise(F.col("reason"))
    return checked.select(
        "seq", F.when(ok, "ok").otherwise("not_owner").alias("outcome"),
        F.when(ok, reason).alias("reason"),
        F.when(ok, refund.cast("decimal(10,2)")).alias("refund_amount"),
        "order_id", "customer_id", "ts",
    )


def new_returns(accepted: DataFrame, returns: DataFrame) -> DataFrame:
    r = next_ids(accepted, F.col("seq"), returns)
    return r.select(
        "id", "order_id", "customer_id", "reason", F.lit("pending").alias("status"), "refund_amount",
        F.lit(None).cast("string").alias("notes"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )


# ---------------------------------------------------------------- shoppers

def add_customers(reqs: DataFrame, shoppers: DataFrame) -> DataFrame:
    missing = F.col("name").isNull() | F.col("email").isNull()
    claimed = first_claims(reqs, F.col("email"), ~missing, shoppers.select(F.col("email").alias("_hk")))
    outcome = (
        F.when(missing, F.lit("missing"))
        .when(~F.col("_claim_ok"), F.lit("duplicate_email"))
        .otherwise(F.lit("ok"))
    )
    ok = outcome == "ok"
    is_self = F.coalesce(F.col("form"), F.lit("")) == "self"
    phone = F.when(is_self, F.nullif(F.col("phone"), F.lit(""))).otherwise(F.col("phone"))
    address = F.when(is_self, F.lit(None).cast("string")).otherwise(F.col("address"))
    return claimed.select(
        "seq", outcome.alias("outcome"),
        F.when(ok, F.col("email")).alias("email"), F.when(ok, phone).alias("phone"),
        F.when(ok, address).alias("address"), "name", "ts",
    )


def update_customers(reqs: DataFrame, shoppers: DataFrame) -> tuple[DataFrame, DataFrame]:
    known = _exists(reqs, "id", shoppers, flag="_known").filter("_known")
    is_staff = F.coalesce(F.col("form"), F.lit("staff")) != "self"
    claimed = handover_claims(
        known, F.col("email"), is_staff & F.col("email").isNotNull(),
        shoppers.select(F.col("email").alias("_hk"), F.col("id").alias("_hid")),
    )
    # The profile form keeps the email, and a NULL email claims nothing: both always apply.
    return overwrite_customers(claimed.filter(F.col("_claim_ok") | ~is_staff | F.col("email").isNull()), shoppers)


def overwrite_customers(accepted: DataFrame, shoppers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shoppers after accepted updates: (changed rows, full new table)."""
    accepted = accepted.withColumn("_staff", F.coalesce(F.col("form"), F.lit("staff")) != "self")

    def blank(c: str) -> Column:
        return F.when(F.col("_staff"), F.col(c)).otherwise(F.nullif(F.col(c), F.lit("")))

    staged = accepted.select(
        "id", "seq", "_staff", "name", "email", blank("phone").alias("phone"), blank("address").alias("address")
    )
    latest = staged.groupBy(F.col("id").alias("_id")).agg(
        F.max_by(F.struct("name", "phone", "address"), "seq").alias("_new"),
        F.max_by(F.when(F.col("_staff"), F.col("email")), F.when(F.col("_staff"), F.col("seq"))).alias("_email"),
        F.max(F.when(F.col("_staff"), F.lit(True))).alias("_email_set"),
    )
    joined = shoppers.join(latest, shoppers["id"] == latest["_id"], "left")
    hit = F.col("_id").isNotNull()
    new_table = joined.select(
        "id",
        F.when(hit, F.col("_new.name")).otherwise(F.col("name")).alias("name"),
        F.when(hit & F.coalesce(F.col("_email_set"), F.lit(False)), F.col("_email")).otherwise(F.col("email")).alias("email"),
        F.when(hit, F.col("_new.phone")).otherwise(F.col("phone")).alias("phone"),
        F.when(hit, F.col("_new.address")).otherwise(F.col("address")).alias("address"),
        "created_at", hit.alias("_changed"),
    )
    changed = new_table.filter("_changed").select("id", "name", "email", "phone", "address")
    return changed, new_table.drop("_changed")


# ---------------------------------------------------------------- tasks and staff

def apply_task_changes(reqs: DataFrame, tasks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns (changed stored tasks, new tasks to append, full new task table)."""
    due = F.to_date(F.col("due_date"), "yyyy-MM-dd")
    creates = reqs.filter(F.col("op") == "create").select(
        "seq", "title", "description", "assigned_to", "created_by",
        F.lit("todo").alias("status"), F.coalesce("priority", F.lit("medium")).alias("priority"),
        due.alias("due_date"), F.col("ts").alias("created_at"),
    )
    new_tasks = next_ids(creates, F.col("seq"), tasks).drop("seq")

    edits = reqs.filter(F.col("op").isin("update", "status", "delete"))
    edits = _exists(edits, "id", tasks, flag="_known").filter("_known")
    deletes = edits.filter(F.col("op") == "delete").groupBy(F.col("id").alias("_did")).agg(
        F.min("seq").alias("_del_seq")
    )
    edits = edits.join(deletes, edits["id"] == deletes["_did"], "left").filter(
        F.col("_del_seq").isNull() | (F.col("seq") < F.col("_del_seq")) | (F.col("op") == "delete")
    )
    upd = F.col("op") == "update"
    full = F.struct("title", "description", "assigned_to", "priority", due.alias("due_date"))
    per = edits.groupBy(F.col("id").alias("_id")).agg(
        F.max_by(F.when(upd, full), F.when(upd, F.col("seq"))).alias("_full"),
        F.max(upd).alias("_has_full"),
        F.max_by(F.col("status"), F.when(F.col("op").isin("update", "status"), F.col("seq"))).alias("_status"),
        F.max(F.col("op").isin("update", "status")).alias("_has_status"),
        F.max(F.col("op") == "delete").alias("_deleted"),
    )
    joined = tasks.join(per, tasks["id"] == per["_id"], "left")
    hit = F.col("_id").isNotNull()
    has_full = hit & F.coalesce(F.col("_has_full"), F.lit(False))
    has_status = hit & F.coalesce(F.col("_has_status"), F.lit(False))

    def pick(c: str) -> Column:
        return F.when(has_full, F.col(f"_full.{c}")).otherwise(F.col(c)).alias(c)

    state = joined.select(
        "id", pick("title"), pick("description"), pick("assigned_to"), "created_by",
        F.when(has_status, F.col("_status")).otherwise(F.col("status")).alias("status"),
        pick("priority"), pick("due_date"), "created_at",
        F.coalesce(F.col("_deleted"), F.lit(False)).alias("deleted"), hit.alias("_changed"),
    )
    gone = F.col("deleted")
    changed = state.filter("_changed").select(
        "id", "deleted",
        *[F.when(~gone, F.col(c)).alias(c) for c in ("title", "status", "priority", "assigned_to", "due_date")],
    )
    kept = state.filter(~gone).drop("deleted", "_changed")
    return changed, new_tasks, kept.unionByName(new_tasks)


def apply_staff_changes(reqs: DataFrame, staff: DataFrame, tasks: DataFrame, messages: DataFrame) -> DataFrame:
    adds = reqs.filter(F.col("op") == "add")
    claimed = first_claims(adds, F.col("email"), F.lit(True), staff.select(F.col("email").alias("_hk")))
    add_out = claimed.select(
        "seq", "op", F.when(F.col("_claim_ok") | F.col("email").isNull(), "added").otherwise("duplicate_email").alias("outcome"),
        F.lit(0).cast("bigint").alias("tasks_unassigned"), F.lit(0).cast("bigint").alias("messages_removed"),
    )
    dels = reqs.filter(F.col("op") == "delete")
    dels = _exists(dels, "id", staff, flag="_known")
    creators = tasks.select(F.col("created_by").alias("_cb")).distinct().withColumn("_creator", F.lit(True))
    dels = dels.join(creators, dels["id"] == creators["_cb"], "left")
    first_del = dels.groupBy(F.col("id").alias("_fid")).agg(F.min("seq").alias("_first"))
    dels = dels.join(first_del, dels["id"] == first_del["_fid"], "left")
    blocked = F.coalesce(F.col("_creator"), F.lit(False))
    outcome = (
        F.when(~F.col("_known"), F.lit("missing"))
        .when(blocked, F.lit("blocked"))
        .when(F.col("seq") == F.col("_first"), F.lit("deleted"))
        .otherwise(F.lit("missing"))
    )
    assigned = tasks.groupBy(F.col("assigned_to").alias("_at")).agg(F.count(F.lit(1)).alias("_tn"))
    staff_convs = messages.filter(F.col("channel") == "staff").groupBy("conversation_id").agg(
        F.max("user_id").alias("_owner"), F.count(F.lit(1)).alias("_mn")
    )
    owned = staff_convs.groupBy(F.col("_owner").alias("_ow")).agg(F.sum("_mn").alias("_msgs"))
    del_out = (
        dels.withColumn("outcome", outcome)
        .join(assigned, F.col("id") == assigned["_at"], "left")
        .join(owned, F.col("id") == owned["_ow"], "left")
        .select(
            "seq", "op", "outcome",
            F.when(F.col("outcome") == "deleted", F.coalesce("_tn", F.lit(0))).otherwise(0).cast("bigint")
            .alias("tasks_unassigned"),
            F.when(F.col("outcome") == "deleted", F.coalesce("_msgs", F.lit(0))).otherwise(0).cast("bigint")
            .alias("messages_removed"),
        )
    )
    other = reqs.filter(~F.coalesce(F.col("op"), F.lit("")).isin("add", "delete")).select(
        "seq", "op", F.lit(None).cast("string").alias("outcome"),
        F.lit(0).cast("bigint").alias("tasks_unassigned"), F.lit(0).cast("bigint").alias("messages_removed"),
    )
    return add_out.unionByName(del_out).unionByName(other)


def staff_after_changes(
    reqs: DataFrame, staff: DataFrame, tasks: DataFrame, messages: DataFrame, gone: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The staff, task and message tables after all staff requests in seq order.

    A stored member goes with the first request that deletes them, unless they created
    a task; their tasks become unassigned and their conversations disappear. An email
    is free once every stored member who has it, in any case, is gone; the first add
    after that takes it for good, as new members can't be deleted. ``gone`` (id, gone_at)
    names the deleted members where that is already known.
    """
    if gone is None:
        creators = tasks.select(F.col("created_by").alias("id"))
        gone = (
            reqs.filter("op = 'delete'").join(staff.select("id"), "id", "left_semi").join(creators, "id", "left_anti")
            .groupBy("id").agg(F.min("seq").alias("gone_at"))
        )
    # An email that a remaining member holds is never free.
    freed = staff.join(gone, "id", "left").groupBy(F.lower("email").alias("key")).agg(
        F.max(F.coalesce("gone_at", F.lit((1 << 63) - 1))).alias("free_from")
    )
    joined = (
        reqs.filter("op = 'add' and name is not null and email is not null").withColumn("key", F.lower("email"))
        .join(freed, "key", "left").filter(F.col("seq") > F.coalesce("free_from", F.lit(-1)))
        .groupBy("key").agg(F.min_by(F.struct("seq", "name", "email", "role", "ts"), "seq").alias("r")).select("r.*")
    )
    added = assign_ids(joined, [F.col("seq")], staff).select(
        "id", "name", "email", F.coalesce(F.nullif("role", F.lit("")), F.lit("support")).alias("role"),
        F.col("ts").alias("created_at"),
    )
    new_staff = staff.join(gone, "id", "left_anti").select(*added.columns).unionByName(added)
    left = gone.select(F.col("id").alias("gone_id"))
    new_tasks = tasks.join(left, F.col("assigned_to") == F.col("gone_id"), "left").withColumn(
        "assigned_to", F.when(F.col("gone_id").isNull(), F.col("assigned_to"))
    ).select(*tasks.columns)
    theirs = (
        messages.filter("channel = 'staff'").join(left, F.col("user_id") == F.col("gone_id"), "left_semi")
        .select("conversation_id").distinct()
    )
    return new_staff, new_tasks, messages.join(theirs, "conversation_id", "left_anti").select(*messages.columns)


# ---------------------------------------------------------------- saved lists

PAIR = ["customer_id", "product_id"]


def _with_pair_stats(events: DataFrame, stats: DataFrame) -> DataFrame:
    """Events joined to their pair's aggregates (a join on the pair, never a
    per-pair list, so a pair with a huge history stays spread out)."""
    renamed = stats.withColumnRenamed("customer_id", "_sc").withColumnRenamed("product_id", "_sp")
    cond = (events["customer_id"] == renamed["_sc"]) & (events["product_id"] == renamed["_sp"])
    return events.join(renamed, cond, "inner").drop("_sc", "_sp")


def apply_wishlist_changes(reqs: DataFrame, saved: DataFrame) -> DataFrame:
    stored = saved.filter(F.col("list") == "wishlist").select(
        F.lit(NEG_INF_SEQ).alias("seq"), F.col("created_at").alias("ts"), F.lit("add").alias("op"),
        "customer_id", "product_id", F.lit(False).alias("_req"),
    )
    ensure_checkpoint_dir(reqs.sparkSession)
    events = reqs.filter(F.col("op").isin("add", "remove")).select(
        "seq", "ts", "op", "customer_id", "product_id", F.lit(True).alias("_req")
    ).unionByName(stored).checkpoint(eager=True)
    per = events.groupBy(*PAIR).agg(
        F.max("_req").alias("_touched"),
        F.max_by("op", "seq").alias("_last"),
        F.max(F.when(F.col("op") == "remove", F.col("seq"))).alias("_last_remove"),
    ).filter(F.col("_touched") & (F.col("_last") == "add"))
    after = _with_pair_stats(events, per).filter(
        (F.col("op") == "add") & (F.col("_last_remove").isNull() | (F.col("seq") > F.col("_last_remove")))
    )
    return after.groupBy(*PAIR).agg(F.min_by("ts", "seq").alias("added_at"))


def cart_states(reqs: DataFrame, saved: DataFrame, blank: int = 0) -> DataFrame:
    """Final state of every cart pair that is stored or touched by a request:
    customer_id, product_id, quantity (NULL when no line remains), touched,
    last_add_seq, created_at (when the remaining line was created) and
    unchanged (the stored line as it was). A stored line without a quantity
    counts as ``blank``.

    The stored row counts as a first add. Remove, clear and a set below 1
    reset the line; sets before the first add after the last reset hit no row;
    the quantity is the last set plus later adds, or all adds without a set.
    Each step is an aggregate per pair joined back to the events (three
    passes), so no pair's history is ever gathered into one row.
    """
    stored = saved.filter(F.col("list") == "cart").select(
        F.lit(NEG_INF_SEQ).alias("seq"), F.col("created_at").alias("ts"), F.lit("add").alias("op"),
        "customer_id", "product_id",
        F.coalesce(F.col("quantity").cast("bigint"), F.lit(blank)).alias("qty"), F.lit(False).alias("_req"),
    )
    pair_ops = reqs.filter(F.col("op").isin("add", "set", "remove")).select(
        "seq", "ts", "op", "customer_id", "product_id",
        F.when(F.col("op") == "add", F.coalesce(F.col("quantity"), F.lit(1))).otherwise(F.col("quantity")).alias("qty"),
        F.lit(True).alias("_req"),
    ).filter(~((F.col("op") == "add") & (F.col("qty") < 1)))
    # Every pass below reads the events; they are materialised once so the
    # feed is parsed once and each pass plans over a short lineage.
    ensure_checkpoint_dir(reqs.sparkSession)
    events = pair_ops.unionByName(stored).checkpoint(eager=True)
    clears = reqs.filter(F.col("op") == "clear").groupBy(F.col("customer_id").alias("_cc")).agg(
        F.max("seq").alias("_clear")
    )
    is_reset = (F.col("op") == "remove") | ((F.col("op") == "set") & F.coalesce(F.col("qty") < 1, F.lit(True)))
    # Pass 1: the last reset of each pair (its own, or a clear of its customer).
    resets = events.groupBy(*PAIR).agg(
        F.max("_req").alias("touched"), F.max(F.when(is_reset, F.col("seq"))).alias("_own_reset")
    )
    resets = resets.join(clears, resets["customer_id"] == clears["_cc"], "left").select(
        *PAIR, "touched", F.greatest("_own_reset", "_clear").alias("_reset")
    )
    live = _with_pair_stats(events.filter(~is_reset), resets).filter(
        F.col("_reset").isNull() | (F.col("seq") > F.col("_reset"))
    )
    # Pass 2: the first add after the reset, and the last set. Sets before the
    # first add hit no row, so a set counts only if the last one follows it.
    adds = F.col("op") == "add"
    is_set = F.col("op") == "set"
    marks = live.groupBy(*PAIR).agg(
        F.min(F.when(adds, F.col("seq"))).alias("_first_add"),
        F.max(F.when(adds, F.col("seq"))).alias("last_add_seq"),
        F.min_by("ts", F.when(adds, F.col("seq"))).alias("created_at"),
        F.max(F.when(is_set, F.col("seq"))).alias("_last_set"),
        F.max_by(F.when(is_set, F.col("qty")), F.when(is_set, F.col("seq"))).alias("_last_set_qty"),
    )
    valid = F.col("_last_set") > F.col("_first_add")
    marks = marks.select(
        *PAIR, "_first_add", "last_add_seq", "created_at",
        F.when(valid, F.col("_last_set")).alias("_set_seq"), F.when(valid, F.col("_last_set_qty")).alias("_set_qty"),
    )
    # Pass 3: the adds after the counted set (all adds without one).
    tail = _with_pair_stats(live.filter(adds), marks.select(*PAIR, "_set_seq")).filter(
        F.col("_set_seq").isNull() | (F.col("seq") > F.col("_set_seq"))
    )
    add_sums = tail.groupBy(*PAIR).agg(F.sum("qty").alias("_adds"))
    out = resets.join(marks, PAIR, "left").join(add_sums, PAIR, "left")
    qty = F.when(
        F.col("_first_add").isNotNull(), F.coalesce(F.col("_set_qty"), F.lit(0)) + F.coalesce(F.col("_adds"), F.lit(0))
    )
    unchanged = (F.col("last_add_seq") == NEG_INF_SEQ) & F.col("_set_seq").isNull()
    return out.select(*PAIR, qty.alias("quantity"), "touched", "last_add_seq", "created_at", unchanged.alias("unchanged"))


def apply_cart_changes(reqs: DataFrame, saved: DataFrame) -> DataFrame:
    states = cart_states(reqs, saved)
    return states.filter(F.col("touched") & F.col("quantity").isNotNull()).select(
        "customer_id", "product_id", _quantity(F.col("quantity")).alias("quantity")
    )


def carts_after_changes(reqs: DataFrame, saved: DataFrame, blank: int = 0) -> DataFrame:
    """The whole cart list after the changes, as saved_products rows (list 'cart').

    Stored lines keep their id; new lines get ids above all saved rows, keyed
    by the seq of their last add. ``blank`` is what a stored line without a
    quantity counts as once a request changes it.
    """
    # Read twice below (kept and new lines), so materialised once.
    states = cart_states(reqs, saved, blank).filter(F.col("quantity").isNotNull()).checkpoint(eager=True)
    stored = saved.filter(F.col("list") == "cart").select(
        F.col("id").alias("_sid"), F.col("customer_id").alias("_c"), F.col("product_id").alias("_p"),
        F.col("quantity").alias("_stored"),
    )
    joined = states.join(
        stored, (states["customer_id"] == stored["_c"]) & (states["product_id"] == stored["_p"]), "left"
    )
    kept = joined.filter(F.col("_sid").isNotNull()).select(
        F.col("_sid").alias("id"), F.lit("cart").alias("list"), "customer_id", "product_id",
        F.when(F.col("unchanged"), F.col("_stored")).otherwise(_quantity(F.col("quantity"))).alias("quantity"),
        "created_at",
    )
    fresh = joined.filter(F.col("_sid").isNull())
    fresh = next_ids(fresh, F.col("last_add_seq"), saved).select(
        "id", F.lit("cart").alias("list"), "customer_id", "product_id",
        _quantity(F.col("quantity")).alias("quantity"), "created_at",
    )
    return kept.unionByName(fresh)


def wishlists_after_changes(reqs: DataFrame, saved: DataFrame) -> DataFrame:
    """The whole wishlist after the changes, as saved_products rows.

    Stored products keep their id, also if removed and added again; others get
    ids above all saved rows, keyed by the seq of the request that added them.
    """
    reqs = reqs.filter(F.col("op").isin("add", "remove") & F.col("product_id").isNotNull())
    stored = saved.filter(F.col("list") == "wishlist")
    touched = reqs.select(*PAIR).distinct()
    removed = reqs.filter("op = 'remove'").groupBy(*PAIR).agg(F.max("seq").alias("_removed"))
    first = (
        reqs.filter("op = 'add'").join(removed, PAIR, "left")
        .filter(F.col("_removed").isNull() | (F.col("seq") > F.col("_removed")))
        .groupBy(*PAIR)
        .agg(F.min("seq").alias("_seq"), F.min_by("ts", "seq").alias("_ts"), F.max("_removed").alias("_removed"))
    )
    untouched = stored.join(touched, PAIR, "left_anti")
    # Stored lines that were never removed stay as they are, however often they were added again.
    staying = stored.join(touched.join(removed, PAIR, "left_anti"), PAIR, "left_semi")
    ids = stored.select("id", *PAIR, F.lit(True).alias("_stored"))
    added = first.join(ids, PAIR, "left").filter(F.col("_stored").isNull() | F.col("_removed").isNotNull())
    new = next_ids(added.withColumnRenamed("id", "_id"), F.col("_seq"), saved).select(
        F.coalesce("_id", "id").alias("id"), F.lit("wishlist").alias("list"), *PAIR,
        F.lit(None).cast("int").alias("quantity"), F.col("_ts").alias("created_at"),
    )
    columns = new.columns
    return untouched.select(*columns).unionByName(staying.select(*columns)).unionByName(new)


# ---------------------------------------------------------------- conversations

def append_messages(reqs: DataFrame, messages: DataFrame) -> DataFrame:
    """seq, request_id, outcome (joined, opened, not_owner), title, plus fields
    to write (channel, owner_id, conversation_id, message, ts)."""
    conv = conversations(messages).select(
        F.col("conversation_id").alias("_cid"), F.col("channel").alias("_ch"), F.col("owner_id").alias("_ow")
    )
    match = (
        (reqs["conversation_id"] == conv["_cid"]) & (reqs["channel"] == conv["_ch"]) & (reqs["owner_id"] == conv["_ow"])
    )
    checked = reqs.join(conv, match, "left")
    outcome = (
        F.when(F.col("conversation_id").isNull(), F.lit("opened"))
        .when(F.col("_cid").isNotNull(), F.lit("joined"))
        .otherwise(F.lit("not_owner"))
    )
    return checked.select(
        "seq", "request_id", outcome.alias("outcome"),
        F.when(outcome == "opened", title_from(F.col("message"))).alias("title"),
        "channel", "owner_id", "conversation_id", "message", "ts",
    )


def new_turns(appended: DataFrame, messages: DataFrame) -> DataFrame:
    """assistant_messages rows (plus the request's seq) for accepted chat
    turns; opened ones get new conversation ids above all existing ones."""
    opened = appended.filter(F.col("outcome") == "opened")
    opened = next_ids(opened, F.col("seq"), messages, name="_new_conv", existing_col="conversation_id")
    joined = appended.filter(F.col("outcome") == "joined").withColumn("_new_conv", F.col("conversation_id"))
    turns = opened.unionByName(joined)
    # Even offsets for the user turn, odd ones for the reply stored after it.
    turns = next_ids(turns, F.col("seq") * 2, messages)
    return turns.select(
        "seq", "id", F.col("_new_conv").alias("conversation_id"), "channel",
        F.when(F.col("channel") == "staff", F.col("owner_id")).alias("user_id"),
        F.when(F.col("channel") == "shop", F.col("owner_id")).alias("customer_id"),
        F.lit("user").alias("role"), F.col("message").alias("content"), F.col("ts").alias("created_at"),
    )


def delete_conversations(reqs: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    owner = F.when(F.col("channel") == "staff", F.col("user_id")).otherwise(F.col("customer_id"))
    owned = messages.select(
        F.col("conversation_id").alias("_cid"), F.col("channel").alias("_ch"), owner.alias("_ow")
    ).distinct()
    counts = messages.groupBy(F.col("conversation_id").alias("_mc")).agg(F.count(F.lit(1)).alias("_n"))
    match = (reqs["id"] == owned["_cid"]) & (reqs["channel"] == owned["_ch"]) & (reqs["owner_id"] == owned["_ow"])
    checked = reqs.join(owned, match, "left").withColumn("_match", F.col("_cid").isNotNull()).drop("_cid", "_ch", "_ow")
    firsts = checked.filter("_match").groupBy(F.col("id").alias("_fid")).agg(F.min("seq").alias("_first"))
    checked = checked.join(firsts, checked["id"] == firsts["_fid"], "left").join(
        counts, checked["id"] == counts["_mc"], "left"
    )
    deleted = F.col("_match") & (F.col("seq") == F.col("_first"))
    result = checked.select(
        "seq", F.col("id").alias("conversation_id"), F.coalesce(deleted, F.lit(False)).alias("deleted"),
        F.when(deleted, F.coalesce("_n", F.lit(0))).otherwise(0).cast("bigint").alias("messages_removed"),
    )
    gone = result.filter("deleted").select(F.col("conversation_id").alias("_g"))
    remaining = messages.join(gone, messages["conversation_id"] == gone["_g"], "left_anti")
    return result, remaining
