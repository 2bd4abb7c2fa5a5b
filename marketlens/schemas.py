"""Declared layout of the raw marketplace tables.

Each raw table is described by its columns in their natural order, the Spark SQL
type every column is read as, and whether the column is required.  Readers match
columns by name, never by position, and fail on a missing required column.

``ANALYTIC_COLUMNS`` lists, per table, the columns the order analytics use, in
the order in which the cleaned tables present them.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    required: bool = False


@dataclass(frozen=True)
class TableLayout:
    name: str
    columns: tuple[Column, ...]
    # Column used to name a raw row in reports (its first required id).
    record_id: str

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def type_of(self, column: str) -> str:
        for c in self.columns:
            if c.name == column:
                return c.type
        raise KeyError(column)


TS = "timestamp_ntz"

SHOP_ORDERS = TableLayout(
    "shop_orders",
    (
        Column("order_id", "string", True),
        Column("customer_id", "string", True),
        Column("order_status", "string", True),
        Column("order_purchase_timestamp", TS, True),
        Column("order_approved_at", TS, True),
        Column("order_delivered_carrier_date", TS, True),
        Column("order_delivered_customer_date", TS, True),
        Column("order_estimated_delivery_date", TS),
    ),
    record_id="order_id",
)

ORDER_ITEMS = TableLayout(
    "order_items",
    (
        Column("order_id", "string", True),
        Column("order_item_id", "int", True),
        Column("product_id", "string", True),
        Column("seller_id", "string", True),
        Column("shipping_limit_date", TS, True),
        Column("price", "double", True),
        Column("freight_value", "double", True),
    ),
    record_id="order_id",
)

SHOP_CUSTOMERS = TableLayout(
    "shop_customers",
    (
        Column("customer_id", "string", True),
        Column("customer_unique_id", "string"),
        Column("customer_zip_code_prefix", "string"),
        Column("customer_city", "string"),
        Column("customer_state", "string"),
    ),
    record_id="customer_id",
)

ORDER_PAYMENTS = TableLayout(
    "order_payments",
    (
        Column("order_id", "string", True),
        Column("payment_sequential", "int"),
        Column("payment_type", "string", True),
        Column("payment_installments", "int"),
        Column("payment_value", "double", True),
    ),
    record_id="order_id",
)

# review_score is raw text here; ``functions.scores.parse_score`` turns it into
# an integer where the text is a whole number.
ORDER_REVIEWS = TableLayout(
    "order_reviews",
    (
        Column("review_id", "string", True),
        Column("order_id", "string", True),
        Column("review_score", "string", True),
        Column("review_comment_title", "string"),
        Column("review_comment_message", "string"),
        Column("review_creation_date", TS),
        Column("review_answer_timestamp", TS),
    ),
    record_id="review_id",
)

PRODUCTS = TableLayout(
    "products",
    (
        Column("product_id", "string", True),
        Column("product_category_name", "string", True),
        # Measure names keep the source's spelling.
        Column("product_name_lenght", "int"),
        Column("product_description_lenght", "int"),
        Column("product_photos_qty", "int"),
        Column("product_weight_g", "int"),
        Column("product_length_cm", "int"),
        Column("product_height_cm", "int"),
        Column("product_width_cm", "int"),
    ),
    record_id="product_id",
)

CATEGORY_NAMES = TableLayout(
    "category_names",
    (
        Column("product_category_name", "string", True),
        Column("product_category_name_english", "string", True),
    ),
    record_id="product_category_name",
)

SELLERS = TableLayout(
    "sellers",
    (
        Column("seller_id", "string", True),
        Column("seller_zip_code_prefix", "string"),
        Column("seller_city", "string"),
        Column("seller_state", "string", True),
    ),
    record_id="seller_id",
)

LAYOUTS: dict[str, TableLayout] = {
    t.name: t
    for t in (
        SHOP_ORDERS,
        ORDER_ITEMS,
        SHOP_CUSTOMERS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        PRODUCTS,
        CATEGORY_NAMES,
        SELLERS,
    )
}

# The six inputs of the order analytics, in the order they are reported.
INPUT_TABLES = (
    "shop_orders",
    "order_items",
    "shop_customers",
    "order_payments",
    "order_reviews",
    "products",
)

# Columns kept by the analytics, in the order of the cleaned tables.
ANALYTIC_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": (
        "customer_id",
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_approved_at",
        "order_delivered_carrier_date",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "seller_id",
        "freight_value",
        "shipping_limit_date",
    ),
    "shop_customers": ("customer_id",),
    "order_payments": ("order_id", "payment_type", "payment_value"),
    "products": ("product_id", "product_category_name"),
    "order_reviews": ("order_id", "review_id", "review_score"),
}

# Money columns: floating point on input, exact two-decimal amounts in sums.
MONEY_COLUMNS = ("price", "freight_value", "payment_value")
