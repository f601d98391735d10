"""The change feed: raw request bodies, one JSON object per row, keyed by ``seq``.

``triage`` parses every body once as a VARIANT (``try_parse_json``) and checks,
JVM-side and row by row, that it is a JSON object, that its kind is known, that
each documented field has the right JSON type and that the fields a kind needs
are present. ``requests`` turns the valid rows of one kind into typed columns.
Redelivered copies (same ``seq``) are dropped before anything else; the
``seq`` shuffle is balanced because seq values are unique.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailyard.functions.text import whole_json

# JSON type classes of documented fields.
INT, NUM, STR, ARR = "int", "num", "str", "array"

# Spark types the typed columns get for each JSON type class.
_SPARK_TYPE = {INT: "bigint", NUM: "decimal(20,6)", STR: "string"}

ITEM_FIELDS = (("product_id", INT), ("quantity", INT), ("price", NUM))
ITEMS_TYPE = "array<struct<product_id:bigint,quantity:bigint,price:decimal(20,6)>>"

# Documented fields of every request kind, with their JSON type class.
KIND_FIELDS: dict[str, tuple[tuple[str, str], ...]] = {
    "order_create": (("customer_id", INT), ("shipping_address", STR), ("notes", STR), ("items", ARR)),
    "order_status": (("id", INT), ("status", STR), ("notes", STR)),
    "return_status": (("id", INT), ("status", STR), ("notes", STR)),
    "product_create": (("name", STR), ("sku", STR), ("description", STR), ("price", NUM),
                       ("category", STR), ("initial_stock", INT), ("low_stock_threshold", INT)),
    "product_update": (("id", INT), ("name", STR), ("sku", STR), ("description", STR), ("price", NUM),
                       ("category", STR)),
    "product_delete": (("id", INT),),
    "stock_set": (("product_id", INT), ("quantity", INT), ("low_stock_threshold", INT)),
    "stock_adjust": (("product_id", INT), ("adjustment", INT), ("reason", STR)),
    "return_create": (("order_id", INT), ("customer_id", INT), ("reason", STR), ("refund_amount", NUM)),
    "return_request": (("order_id", INT), ("customer_id", INT), ("reason", STR), ("refund_amount", NUM),
                       ("detail", STR)),
    "customer_add": (("name", STR), ("email", STR), ("phone", STR), ("address", STR), ("form", STR)),
    "customer_update": (("id", INT), ("name", STR), ("email", STR), ("phone", STR), ("address", STR),
                        ("form", STR)),
    "task_change": (("op", STR), ("id", INT), ("title", STR), ("description", STR), ("assigned_to", INT),
                    ("created_by", INT), ("status", STR), ("priority", STR), ("due_date", STR)),
    "staff_change": (("op", STR), ("id", INT), ("name", STR), ("email", STR), ("role", STR)),
    "wishlist": (("op", STR), ("customer_id", INT), ("product_id", INT)),
    "cart": (("op", STR), ("customer_id", INT), ("product_id", INT), ("quantity", INT)),
    "checkout": (("customer_id", INT), ("address", STR), ("notes", STR)),
    "chat": (("request_id", INT), ("channel", STR), ("owner_id", INT), ("conversation_id", INT),
             ("message", STR), ("budget", NUM)),
    "conversation_delete": (("id", INT), ("owner_id", INT), ("channel", STR)),
    "copy_request": (("type", STR), ("name", STR), ("category", STR), ("price", NUM), ("keywords", STR),
                     ("customer_name", STR), ("customer_message", STR), ("order_info", STR),
                     ("campaign_type", STR), ("subject", STR), ("details", STR)),
}
KINDS = tuple(KIND_FIELDS)

# Fields a kind cannot do without: ids of the target row or owner, the op where
# the kind has one, the message of a chat and the items of a new order. A field
# named with "op!=x" is required unless op is x.
REQUIRED: dict[str, tuple[str, ...]] = {
    "order_create": ("customer_id", "items"),
    "order_status": ("id",),
    "return_status": ("id",),
    "product_update": ("id",),
    "product_delete": ("id",),
    "stock_set": ("product_id",),
    "stock_adjust": ("product_id",),
    "return_create": ("order_id", "customer_id"),
    "return_request": ("order_id", "customer_id"),
    "customer_update": ("id",),
    "task_change": ("op", "id op!=create"),
    "staff_change": ("op", "id op!=add"),
    "wishlist": ("op", "customer_id", "product_id"),
    "cart": ("op", "customer_id", "product_id op!=clear"),
    "checkout": ("customer_id",),
    "chat": ("request_id", "owner_id", "message"),
    "conversation_delete": ("id", "owner_id"),
}


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _type_ok(t: Column, cls: str) -> Column:
    """Whether a variant type name (from ``schema_of_variant``) fits a JSON type class.
    A JSON null (VOID) or an absent field always fits."""
    integral = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")
    if cls == INT:
        ok = integral
    elif cls == NUM:
        ok = integral | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    elif cls == STR:
        ok = t == "STRING"
    elif cls == ARR:
        ok = t.startswith("ARRAY")
    else:
        raise ValueError(cls)
    return t.isNull() | (t == "VOID") | ok


def _items_ok(v: Column) -> Column:
    """Every element of ``items`` is an object whose documented fields have the right types."""
    arr = F.try_variant_get(v, "$.items", "array<variant>")

    def element_ok(x: Column) -> Column:
        cond = _json_type(x).startswith("OBJECT")
        for name, cls in ITEM_FIELDS:
            cond = cond & _type_ok(_json_type(F.try_variant_get(x, f"$.{name}", "variant")), cls)
        return cond

    return arr.isNull() | F.forall(arr, element_ok)


def _present(v: Column, name: str) -> Column:
    t = _json_type(_field(v, name))
    return t.isNotNull() & (t != "VOID")


def _kind_checks(v: Column, kind: str) -> tuple[Column, Column]:
    """(types ok, required fields present) for one kind."""
    types_ok = F.lit(True)
    for name, cls in KIND_FIELDS[kind]:
        types_ok = types_ok & _type_ok(_json_type(_field(v, name)), cls)
    if any(name == "items" for name, _ in KIND_FIELDS[kind]):
        types_ok = types_ok & _items_ok(v)
    present = F.lit(True)
    op = F.try_variant_get(v, "$.op", "string")
    for spec in REQUIRED.get(kind, ()):
        name, _, cond = spec.partition(" ")
        if cond:
            skip_op = cond.split("!=")[1]
            present = present & (_present(v, name) | (F.coalesce(op, F.lit("")) == skip_op))
        else:
            present = present & _present(v, name)
    return types_ok, present


def distinct_feed(feed: DataFrame) -> DataFrame:
    """One row per seq; rows equal in seq are redelivered copies."""
    return feed.dropDuplicates(["seq"])


def _class_ok(t: Column, cls: Column) -> Column:
    """``_type_ok`` with the JSON type class as a column (NULL: undocumented field)."""
    integral = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")
    ok = (
        F.when(cls == INT, integral)
        .when(cls == NUM, integral | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"))
        .when(cls == STR, t == "STRING")
        .when(cls == ARR, t.startswith("ARRAY"))
        .otherwise(F.lit(True))
    )
    return t.isNull() | (t == "VOID") | cls.isNull() | ok


def _spec_maps() -> tuple[Column, Column]:
    """Literal lookup maps: "kind.field" -> JSON type class, and kind -> its
    required fields as (field, op that waives it)."""
    classes = []
    for kind, fields in KIND_FIELDS.items():
        for name, cls in fields:
            classes += [F.lit(f"{kind}.{name}"), F.lit(cls)]
    required = []
    for kind, specs in REQUIRED.items():
        items = []
        for spec in specs:
            name, _, cond = spec.partition(" ")
            waive = cond.split("!=")[1] if cond else None
            items.append(F.struct(F.lit(name).alias("f"), F.lit(waive).cast("string").alias("waive")))
        required += [F.lit(kind), F.array(*items)]
    return F.create_map(*classes), F.create_map(*required)


def _computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a column that is worked out once a row. Spark would copy the expression of a
    plain column into every place of a later filter that reads it; it leaves exploded ones alone."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def triage(feed: DataFrame, kinds=None, dedupe: bool = True) -> DataFrame:
    """seq, kind, ts, body, valid, reason for every distinct seq.

    Reasons, first failing check wins: bad_json, unknown_kind, bad_type,
    missing_field. ``kinds`` restricts the check to some kinds (others are
    then unknown), which lets a job filter the feed before parsing it.

    With one kind the checks are written out field by field; for the whole
    feed the body is cast to a map and its entries are checked against
    literal spec maps, which keeps the expression small whatever the number
    of kinds.
    """
    kinds = tuple(kinds) if kinds else KINDS
    rows = _computed_once(distinct_feed(feed) if dedupe else feed, "_v", whole_json(F.col("body")))
    is_object = F.coalesce(_json_type(F.col("_v")).startswith("OBJECT"), F.lit(False))
    if len(kinds) == 1:
        type_expr, need_expr = _kind_checks(F.col("_v"), kinds[0])
    else:
        classes, required = _spec_maps()
        fields = F.col("_vm")
        rows = _computed_once(rows, "_vm", F.col("_v").try_cast("map<string,variant>"))
        bad_field = F.exists(
            F.map_entries(fields),
            lambda e: ~_class_ok(
                _json_type(e["value"]), F.try_element_at(classes, F.concat(F.col("kind"), F.lit("."), e["key"]))
            ),
        )
        items_ok = F.when(F.col("kind") == "order_create", _items_ok(F.col("_v"))).otherwise(F.lit(True))
        type_expr = ~bad_field & items_ok
        op = F.coalesce(F.try_variant_get(F.col("_v"), "$.op", "string"), F.lit(""))

        def absent(r: Column) -> Column:
            t = _json_type(F.try_element_at(fields, r["f"]))
            return (t.isNull() | (t == "VOID")) & (op != F.coalesce(r["waive"], F.lit("\u0000")))

        need_expr = ~F.exists(
            F.coalesce(F.try_element_at(required, F.col("kind")), F.array().cast("array<struct<f:string,waive:string>>")),
            absent,
        )
    reason = (
        F.when(~is_object, F.lit("bad_json"))
        .when(~F.col("kind").isin(*kinds), F.lit("unknown_kind"))
        .when(~type_expr, F.lit("bad_type"))
        .when(~need_expr, F.lit("missing_field"))
    )
    out = rows.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    return out.drop("_vm") if "_vm" in out.columns else out


def parse_kind_columns(kind: str) -> list[Column]:
    """Typed columns of one kind's fields, read from the parsed body ``_v``."""
    cols = []
    for name, cls in KIND_FIELDS[kind]:
        target = ITEMS_TYPE if cls == ARR else _SPARK_TYPE[cls]
        cols.append(F.try_variant_get(F.col("_v"), f"$.{name}", target).alias(name))
    return cols


def parse_kind(checked: DataFrame, kind: str) -> DataFrame:
    """Typed columns of one kind from triaged rows: seq, ts, then the kind's fields."""
    return checked.select(F.col("seq"), F.col("ts"), *parse_kind_columns(kind))


#: What the stored columns hold: whole numbers of 32 bits, money below 100 million, real dates.
_COUNTS = ("quantity", "initial_stock", "low_stock_threshold", "adjustment")
_MONEY = ("price", "refund_amount")


def fits_tables(kind: str) -> Column:
    """Whether a typed request's values fit the columns they are stored in; NULLs do."""
    fields = dict(KIND_FIELDS[kind])
    checks = [F.abs(name) < 1 << 31 for name in _COUNTS if name in fields]
    checks += [F.abs(name) < 10**8 for name in _MONEY if name in fields]
    if "due_date" in fields:
        checks.append(F.col("due_date").isNull() | F.try_to_date("due_date", "yyyy-MM-dd").isNotNull())
    if "items" in fields:
        checks.append(F.forall("items", lambda i: F.coalesce(
            (F.abs(i["quantity"]) < 1 << 31) & (F.abs(i["quantity"] * i["price"]) < 10**8), F.lit(True)
        )))
    return reduce(Column.__and__, [F.coalesce(c, F.lit(True)) for c in checks], F.lit(True))


def checked_requests(feed: DataFrame, kind: str) -> DataFrame:
    """Valid requests of one kind as typed columns: seq, ts, the kind's fields, and ``fits``,
    whether the stored columns can hold the values (``fits_tables``).

    The kind filter is applied to the raw feed, so it reaches the Parquet scan
    and only that kind's rows are parsed.
    """
    checked = triage(feed.filter(F.col("kind") == kind), kinds=[kind])
    return parse_kind(checked.filter("valid"), kind).withColumn("fits", fits_tables(kind))


def requests(feed: DataFrame, kind: str) -> DataFrame:
    """Valid requests of one kind whose values the stored columns can hold: seq, ts, then the kind's fields."""
    return checked_requests(feed, kind).filter("fits").drop("fits")
