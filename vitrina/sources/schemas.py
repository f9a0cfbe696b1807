"""Declared schemas of the store tables and the rules attached to their columns.

The rules come from the store's table definitions: required columns, character
limits, allowed status values, primary and unique keys and foreign keys.  The quality
jobs read them from here, so a rule is stated once.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType,
)

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "roles": _schema(("id", IntegerType()), ("name", StringType()), ("description", StringType()),
                     ("created_at", TimestampNTZType())),
    "users": _schema(("id", StringType()), ("email", StringType()), ("email_verified", BooleanType()),
                     ("password_hash", StringType()), ("first_name", StringType()),
                     ("last_name", StringType()), ("phone", StringType()), ("is_active", BooleanType()),
                     ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType())),
    "user_roles": _schema(("user_id", StringType()), ("role_id", IntegerType()),
                          ("assigned_at", TimestampNTZType())),
    "account_requests": _schema(("seq", LongType()), ("requested_at", TimestampNTZType()),
                                ("request_type", StringType()), ("user_id", StringType()),
                                ("email", StringType()), ("password_hash", StringType()),
                                ("first_name", StringType()), ("last_name", StringType()),
                                ("phone", StringType()), ("role_name", StringType()),
                                ("given", ArrayType(StringType()))),
    "categories": _schema(("id", IntegerType()), ("name", StringType()), ("description", StringType()),
                          ("parent_id", IntegerType())),
    "brands": _schema(("id", IntegerType()), ("name", StringType())),
    "products": _schema(("id", LongType()), ("name", StringType()), ("slug", StringType()),
                        ("description", StringType()), ("category_id", IntegerType()),
                        ("brand_id", IntegerType()), ("base_price", MONEY), ("status", StringType()),
                        ("created_at", TimestampType()), ("updated_at", TimestampType())),
    "product_variants": _schema(("id", LongType()), ("product_id", LongType()), ("sku", StringType()),
                                ("color_id", IntegerType()), ("size_id", IntegerType()),
                                ("price", MONEY), ("is_available", BooleanType())),
    "inventory": _schema(("variant_id", LongType()), ("stock", IntegerType()),
                         ("reorder_point", IntegerType()), ("last_stock_update", TimestampType())),
    "shop_orders": _schema(("change_id", LongType()), ("order_id", LongType()), ("user_id", StringType()),
                           ("shipping_address_json", StringType()), ("tracking_number", StringType()),
                           ("shipping_carrier", StringType()), ("discount_code", StringType()),
                           ("total", MONEY), ("status", StringType()), ("payment_method", StringType()),
                           ("created_at", TimestampType()), ("updated_at", TimestampType())),
    "order_items": _schema(("id", LongType()), ("order_id", LongType()), ("variant_id", LongType()),
                           ("quantity", IntegerType()), ("unit_price", MONEY)),
    "cart_docs": _schema(("doc_id", LongType()), ("received_at", TimestampType()), ("body", StringType())),
    "discounts": _schema(("id", IntegerType()), ("code", StringType()), ("discount_type", StringType()),
                         ("value", MONEY), ("expiry_date", TimestampType()), ("is_active", BooleanType()),
                         ("min_order_total", MONEY), ("max_uses", IntegerType())),
    "payments": _schema(("id", LongType()), ("order_id", LongType()), ("amount", MONEY), ("status", StringType()),
                        ("transaction_id", StringType()), ("provider_response", StringType()),
                        ("created_at", TimestampType())),
    "addresses": _schema(("id", LongType()), ("user_id", StringType()), ("address_type", StringType()),
                         ("street", StringType()), ("city", StringType()), ("country", StringType()),
                         ("postal_code", StringType()), ("is_default", BooleanType()),
                         ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType())),
    "staged_imports": _schema(("row_id", LongType()), ("batch_id", LongType()), ("received_at", TimestampType()),
                              ("target", StringType()), ("email", StringType()), ("password_hash", StringType()),
                              ("first_name", StringType()), ("last_name", StringType()), ("phone", StringType()),
                              ("role_name", StringType()), ("email_verified", BooleanType()),
                              ("is_active", BooleanType()), ("given", ArrayType(StringType())),
                              ("slug", StringType()), ("name", StringType()), ("description", StringType()),
                              ("category_id", IntegerType()), ("brand_id", IntegerType()), ("base_price", MONEY),
                              ("status", StringType())),
}

CART_ITEM = StructType([
    StructField("variant_id", LongType()), StructField("sku", StringType()),
    StructField("nombre", StringType()), StructField("cantidad", IntegerType()),
    StructField("precio_unitario", MONEY),
])

# Parsed cart document, as the JSON reader should see it.
CART_DOCUMENT = StructType([
    StructField("_id", StringType()), StructField("usuario_id", StringType()),
    StructField("ultima_actualizacion", TimestampType()), StructField("cupon_code", StringType()),
    StructField("subtotal", MONEY), StructField("items", ArrayType(CART_ITEM)),
])

ACCOUNT_TABLES = ("roles", "users", "user_roles")
CATALOG_TABLES = ("categories", "brands", "products", "product_variants", "inventory")
CHECKOUT_TABLES = ("discounts", "payments", "addresses")
STORE_TABLES = ACCOUNT_TABLES + CATALOG_TABLES + ("shop_orders", "order_items")

# Columns declared NOT NULL (key columns that are never missing are left out).
REQUIRED = {
    "roles": ["name"],
    "users": ["email", "email_verified", "password_hash", "first_name", "last_name"],
    "user_roles": ["user_id", "role_id"],
    "categories": ["name"],
    "brands": ["name"],
    "products": ["name", "category_id", "base_price"],
    "product_variants": ["product_id", "sku", "color_id", "size_id", "price"],
    "inventory": ["stock"],
    "shop_orders": ["user_id", "total"],
    "order_items": ["order_id", "variant_id", "quantity", "unit_price"],
    "discounts": ["code", "discount_type", "value"],
    "payments": ["order_id", "amount"],
    "addresses": ["user_id", "street", "city", "country", "postal_code"],
}

# Declared character limits of text columns.
MAX_LENGTH = {
    "roles": {"name": 50},
    "users": {"email": 255, "password_hash": 255, "first_name": 100, "last_name": 100, "phone": 20},
    "categories": {"name": 100},
    "brands": {"name": 100},
    "products": {"name": 255, "slug": 255},
    "product_variants": {"sku": 100},
    "shop_orders": {"user_id": 36, "tracking_number": 100, "shipping_carrier": 50,
                    "discount_code": 50, "payment_method": 50},
    "discounts": {"code": 50},
    "payments": {"transaction_id": 255},
    "addresses": {"street": 255, "city": 100, "country": 100, "postal_code": 20},
}

# Columns that must hold a hyphenated UUID.
UUID_COLUMNS = {"users": ["id"], "user_roles": ["user_id"]}

# Allowed values (ENUM columns of the store schema and checks of the account schema).
PRODUCT_STATUSES = ["active", "inactive", "archived"]
ORDER_STATUSES = ["pending", "paid", "shipped", "cancelled", "completed"]
DOMAINS = {"products": ("status", PRODUCT_STATUSES, "id"),
           "shop_orders": ("status", ORDER_STATUSES, "change_id"),
           "discounts": ("discount_type", ["percentage", "fixed_amount"], "id"),
           "payments": ("status", ["pending", "success", "failed", "refunded"], "id"),
           "addresses": ("address_type", ["shipping", "billing"], "id")}

# Primary and unique keys.  Account keys compare ignoring case and trailing spaces;
# catalog keys also ignore accents.
UNIQUE_KEYS = {
    "roles": [["id"], ["name"]],
    "users": [["id"], ["email"]],
    "user_roles": [["user_id", "role_id"]],
    "categories": [["id"], ["name"]],
    "brands": [["id"], ["name"]],
    "products": [["id"], ["slug"]],
    "product_variants": [["id"], ["sku"], ["product_id", "color_id", "size_id"]],
    "inventory": [["variant_id"]],
    "order_items": [["id"]],
    "discounts": [["id"], ["code"]],
    "payments": [["id"]],
    "addresses": [["id"]],
}
ACCENT_INSENSITIVE = {*CATALOG_TABLES, "discounts"}

# Foreign keys: (child table, child column, parent table, parent column, case-insensitive).
FOREIGN_KEYS = [
    ("user_roles", "user_id", "users", "id", True),
    ("user_roles", "role_id", "roles", "id", False),
    ("categories", "parent_id", "categories", "id", False),
    ("products", "category_id", "categories", "id", False),
    ("products", "brand_id", "brands", "id", False),
    ("product_variants", "product_id", "products", "id", False),
    ("inventory", "variant_id", "product_variants", "id", False),
    ("order_items", "variant_id", "product_variants", "id", False),
    ("order_items", "order_id", "shop_orders", "order_id", False),
    ("payments", "order_id", "shop_orders", "order_id", False),
    ("addresses", "user_id", "users", "id", True),
]

# Links (child table, child column) whose rows are deleted with the row they lead to; the others block its delete.
CASCADES = {("user_roles", "user_id"), ("user_roles", "role_id"), ("addresses", "user_id"),
            ("product_variants", "product_id"), ("inventory", "variant_id"), ("order_items", "order_id")}
