"""The web shop's six source tables and their database constraints."""

from lakemirror.model import Field, Publication, Table

SNAPSHOT_LSN = 10**14

ORDER_STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = ("card", "paypal", "bank_transfer")
PAYMENT_STATUSES = ("pending", "succeeded", "failed", "refunded")

_CREATED_AT = Field("created_at", "timestamp")
_UPDATED_AT = Field("updated_at", "timestamp")

CATEGORIES = Table(
    "categories",
    "public.categories",
    "category_id",
    (Field("name", "string"), _CREATED_AT),
)

CUSTOMERS = Table(
    "customers",
    "public.customers",
    "customer_id",
    (
        Field("email", "string"),
        Field("first_name", "string"),
        Field("last_name", "string"),
        Field("country", "string"),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

PRODUCTS = Table(
    "products",
    "public.products",
    "product_id",
    (
        Field("sku", "string"),
        Field("name", "string"),
        Field("category_id", "bigint"),
        Field("price_cents", "int"),
        Field("description", "string", required=False, blank_if_absent=True),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

ORDERS = Table(
    "orders",
    "public.orders",
    "order_id",
    (
        Field("customer_id", "bigint"),
        Field("status", "string"),
        Field("order_total_cents", "int"),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    "public.order_items",
    "order_item_id",
    (
        Field("order_id", "bigint"),
        Field("product_id", "bigint"),
        Field("quantity", "int"),
        Field("unit_price_cents", "int"),
        _CREATED_AT,
    ),
)

PAYMENTS = Table(
    "payments",
    "public.payments",
    "payment_id",
    (
        Field("order_id", "bigint"),
        Field("amount_cents", "int"),
        Field("method", "string"),
        Field("status", "string"),
        Field("processed_at", "timestamp", required=False),
    ),
)

SHOP = Publication(
    (CATEGORIES, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS),
    SNAPSHOT_LSN,
    "shop_",
)

# Check constraints by table and column: the SQL condition that every value must satisfy.
VALUE_RULES = {
    "products": {"price_cents": ">= 0"},
    "orders": {"status": f"IN {ORDER_STATUSES}"},
    "order_items": {"quantity": "> 0", "unit_price_cents": ">= 0"},
    "payments": {
        "amount_cents": ">= 0",
        "method": f"IN {PAYMENT_METHODS}",
        "status": f"IN {PAYMENT_STATUSES}",
    },
}

# The column with a unique constraint, by table.
UNIQUE_COLUMNS = {"categories": "name", "customers": "email", "products": "sku"}

# (child, parent) table pairs. Each foreign key column has the same name as the parent's primary key.
FOREIGN_KEYS = (
    ("products", "categories"),
    ("orders", "customers"),
    ("order_items", "orders"),
    ("order_items", "products"),
    ("payments", "orders"),
)
