"""The five inner joins that assemble the order analytics' wide table.

All are equi-joins on one column.  No join is forced to broadcast: customers and
products grow with the data, so Spark picks the strategy from size estimates and
adaptive execution switches a side to broadcast at run time only when its
measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
Adaptive skew handling splits oversized partitions of hot keys (a popular
product, a busy customer account).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_approved_at",
    "order_delivered_carrier_date",
]
ITEM_COLUMNS = [
    "order_item_id",
    "product_id",
    "price",
    "seller_id",
    "freight_value",
    "shipping_limit_date",
]


def join_customers_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean orders whose customer is a known clean customer; no column added.

    A left semi join: each order row is kept once, whatever the customer side
    holds, and the customer table is never widened into the result.
    """
    return orders.join(customers.select("customer_id"), "customer_id", "left_semi")


def join_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pair each order row with each clean item line of the same order."""
    return orders.join(items, "order_id", "inner").select(*ORDER_COLUMNS, *ITEM_COLUMNS)


def join_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product category; items of products without a clean row drop out.

    A product with two clean categories gives two rows per item.
    """
    cols = [c for c in df.columns] + ["product_category_name"]
    return df.join(products, "product_id", "inner").select(*cols)


def join_payments(df: DataFrame, payments: DataFrame) -> DataFrame:
    """Repeat each row for every clean payment of its order."""
    cols = [c for c in df.columns] + ["payment_type", "payment_value"]
    return df.join(payments, "order_id", "inner").select(*cols)


def join_reviews(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Repeat each row for every clean review of its order."""
    cols = [c for c in df.columns] + ["review_id", "review_score"]
    return df.join(reviews, "order_id", "inner").select(*cols)
