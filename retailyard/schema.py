"""Declarative description of the shop's entity tables.

One spec per table drives typed loading, column checks (required values, enum
domains, text lengths), unique keys and foreign keys. Everything that validates
or writes rows reads these specs instead of repeating the rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampType()

# Enum domains of the shop's status-like columns.
STAFF_ROLES = ("admin", "manager", "support", "warehouse", "marketing")
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
RETURN_STATUSES = ("pending", "approved", "rejected", "completed")
TASK_STATUSES = ("todo", "in_progress", "done")
TASK_PRIORITIES = ("low", "medium", "high", "urgent")
MESSAGE_ROLES = ("user", "assistant")
SAVED_LISTS = ("cart", "wishlist")
CHANNELS = ("staff", "shop")


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()

TABLES: dict[str, TableSpec] = {
    "staff": TableSpec(
        "staff",
        _struct(("id", L), ("name", S), ("email", S), ("role", S), ("created_at", TS)),
        required=("name", "email"),
        enums={"role": STAFF_ROLES},
        lengths={"name": 100, "email": 100},
    ),
    "shoppers": TableSpec(
        "shoppers",
        _struct(("id", L), ("name", S), ("email", S), ("phone", S), ("address", S), ("created_at", TS)),
        required=("name", "email"),
        lengths={"name": 100, "email": 100, "phone": 20},
    ),
    "products": TableSpec(
        "products",
        _struct(("id", L), ("name", S), ("sku", S), ("description", S), ("price", MONEY),
                ("category", S), ("created_at", TS)),
        required=("name", "sku", "price"),
        lengths={"name": 200, "sku": 50, "category": 100},
    ),
    "inventory": TableSpec(
        "inventory",
        _struct(("id", L), ("product_id", L), ("quantity", I), ("low_stock_threshold", I),
                ("last_updated", TS)),
        required=("product_id",),
    ),
    "shop_orders": TableSpec(
        "shop_orders",
        _struct(("id", L), ("order_number", S), ("customer_id", L), ("status", S), ("total", MONEY),
                ("shipping_address", S), ("notes", S), ("created_at", TS), ("updated_at", TS)),
        required=("order_number", "customer_id", "total"),
        enums={"status": ORDER_STATUSES},
        lengths={"order_number": 50},
    ),
    "order_lines": TableSpec(
        "order_lines",
        _struct(("id", L), ("order_id", L), ("product_id", L), ("quantity", I), ("price", MONEY)),
        required=("order_id", "product_id", "quantity", "price"),
    ),
    "order_returns": TableSpec(
        "order_returns",
        _struct(("id", L), ("order_id", L), ("customer_id", L), ("reason", S), ("status", S),
                ("refund_amount", MONEY), ("notes", S), ("created_at", TS), ("updated_at", TS)),
        required=("order_id", "customer_id", "reason"),
        enums={"status": RETURN_STATUSES},
    ),
    "staff_tasks": TableSpec(
        "staff_tasks",
        _struct(("id", L), ("title", S), ("description", S), ("assigned_to", L), ("created_by", L),
                ("status", S), ("priority", S), ("due_date", D), ("created_at", TS)),
        required=("title", "created_by"),
        enums={"status": TASK_STATUSES, "priority": TASK_PRIORITIES},
        lengths={"title": 200},
    ),
    "saved_products": TableSpec(
        "saved_products",
        _struct(("id", L), ("list", S), ("customer_id", L), ("product_id", L), ("quantity", I),
                ("created_at", TS)),
        required=("list", "customer_id", "product_id"),
        enums={"list": SAVED_LISTS},
    ),
    "assistant_messages": TableSpec(
        "assistant_messages",
        _struct(("id", L), ("conversation_id", L), ("channel", S), ("user_id", L), ("customer_id", L),
                ("role", S), ("content", S), ("created_at", TS)),
        required=("conversation_id", "role", "content"),
        enums={"role": MESSAGE_ROLES, "channel": CHANNELS},
    ),
}

FEEDS: dict[str, T.StructType] = {
    "change_requests": _struct(("seq", L), ("ts", TS), ("kind", S), ("body", S)),
    "reply_log": _struct(("request_id", L), ("seq", I), ("ts", TS), ("line", S)),
    "chat_followups": _struct(
        ("seq", L), ("ts", TS), ("request_id", L), ("channel", S), ("user_id", L), ("customer_id", L),
        ("conversation_id", L), ("opened_by", L), ("message", S),
    ),
}

ENTITY_TABLES = tuple(TABLES)

# Unique keys: (table, key name, columns, text columns compared case-insensitively).
UNIQUE_KEYS: tuple[tuple[str, str, tuple[str, ...], tuple[str, ...]], ...] = (
    ("staff", "email", ("email",), ("email",)),
    ("shoppers", "email", ("email",), ("email",)),
    ("products", "sku", ("sku",), ("sku",)),
    ("shop_orders", "order_number", ("order_number",), ("order_number",)),
    ("inventory", "product_id", ("product_id",), ()),
    ("saved_products", "list,customer_id,product_id", ("list", "customer_id", "product_id"), ()),
)

# Foreign keys: (child table, child column, parent table). Parents match on id.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("inventory", "product_id", "products"),
    ("order_lines", "product_id", "products"),
    ("saved_products", "product_id", "products"),
    ("shop_orders", "customer_id", "shoppers"),
    ("order_returns", "customer_id", "shoppers"),
    ("saved_products", "customer_id", "shoppers"),
    ("assistant_messages", "customer_id", "shoppers"),
    ("order_lines", "order_id", "shop_orders"),
    ("order_returns", "order_id", "shop_orders"),
    ("staff_tasks", "assigned_to", "staff"),
    ("staff_tasks", "created_by", "staff"),
    ("assistant_messages", "user_id", "staff"),
)

# What deleting a parent row does to the child rows of each foreign key.
CASCADE, SET_NULL, RESTRICT = "cascade", "set_null", "restrict"
ON_DELETE: dict[tuple[str, str], str] = {
    ("inventory", "product_id"): CASCADE,
    ("order_lines", "product_id"): RESTRICT,
    ("saved_products", "product_id"): CASCADE,
    ("shop_orders", "customer_id"): RESTRICT,
    ("order_returns", "customer_id"): RESTRICT,
    ("saved_products", "customer_id"): CASCADE,
    ("assistant_messages", "customer_id"): CASCADE,
    ("order_lines", "order_id"): CASCADE,
    ("order_returns", "order_id"): RESTRICT,
    ("staff_tasks", "assigned_to"): SET_NULL,
    ("staff_tasks", "created_by"): RESTRICT,
    ("assistant_messages", "user_id"): CASCADE,
}
