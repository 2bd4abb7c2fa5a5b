"""Small raw tables built by the tests.

All ids, names and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from marketlens.sources.tables import RawTables, conform
from marketlens.schemas import LAYOUTS


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def table(spark: SparkSession, name: str, ddl: str, rows: list[tuple]):
    """A raw table from literal rows, conformed to the table's layout."""
    return conform(spark.createDataFrame(rows, ddl), LAYOUTS[name])


ORDERS_DDL = (
    "order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz"
)
ITEMS_DDL = (
    "order_id string, order_item_id int, product_id string, seller_id string, "
    "shipping_limit_date timestamp_ntz, price double, freight_value double"
)


def micro_tables(spark: SparkSession) -> RawTables:
    """Eight orders exercising cleaning, fan-out and the delay rule.

    o1: repeated item row, item whose product has no category, carrier date on
    the latest limit; o2: split payment with two equal vouchers, purchase just
    before midnight, late handover; o3: two reviews with the same score,
    negative shipping time; o4: not delivered; o5: no approval time; o6: no
    review; o7: unknown customer; o8: no payment.
    """
    o = [
        ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-01 10:30:00", "2018-01-02 10:30:00", "2018-01-05 10:00:00"),
        ("o2", "c1", "delivered", "2018-01-01 23:59:30", "2018-01-02 00:00:00", "2018-01-04 00:00:00", "2018-01-06 23:59:30"),
        ("o3", "c2", "delivered", "2018-01-02 08:00:00", "2018-01-02 12:00:00", "2018-01-02 11:00:00", "2018-01-04 08:00:00"),
        ("o4", "c2", "canceled", "2018-01-03 08:00:00", "2018-01-03 09:00:00", "2018-01-04 09:00:00", "2018-01-05 08:00:00"),
        ("o5", "c2", "delivered", "2018-01-03 08:00:00", None, "2018-01-04 09:00:00", "2018-01-05 08:00:00"),
        ("o6", "c2", "delivered", "2018-01-03 08:00:00", "2018-01-03 09:00:00", "2018-01-04 09:00:00", "2018-01-05 08:00:00"),
        ("o7", "c9", "delivered", "2018-01-03 08:00:00", "2018-01-03 09:00:00", "2018-01-04 09:00:00", "2018-01-05 08:00:00"),
        ("o8", "c2", "delivered", "2018-01-03 08:00:00", "2018-01-03 09:00:00", "2018-01-04 09:00:00", "2018-01-05 08:00:00"),
    ]
    orders = [(a, b, c, ts(d), ts(e), ts(f), ts(g)) for a, b, c, d, e, f, g in o]
    i = [
        ("o1", 1, "p1", "s1", "2018-01-02 00:00:00", 100.0, 10.0),
        ("o1", 2, "p2", "s2", "2018-01-02 10:30:00", 50.0, 5.0),
        ("o1", 2, "p2", "s2", "2018-01-02 10:30:00", 50.0, 5.0),
        ("o1", 3, "p3", "s1", "2018-01-09 00:00:00", 999.0, 9.0),
        ("o2", 1, "p1", "s1", "2018-01-03 00:00:00", 80.0, 20.0),
        ("o3", 1, "p2", "s2", "2018-01-05 00:00:00", 40.0, 4.0),
        ("o4", 1, "p1", "s1", "2018-01-05 00:00:00", 10.0, 1.0),
        ("o5", 1, "p1", "s1", "2018-01-05 00:00:00", 10.0, 1.0),
        ("o6", 1, "p1", "s1", "2018-01-05 00:00:00", 10.0, 1.0),
        ("o7", 1, "p1", "s1", "2018-01-05 00:00:00", 10.0, 1.0),
        ("o8", 1, "p1", "s1", "2018-01-05 00:00:00", 10.0, 1.0),
    ]
    items = [(a, b, c, d, ts(e), f, g) for a, b, c, d, e, f, g in i]
    customers = [("c1", "north"), ("c2", "south"), ("c2", "east"), ("c3", "west")]
    payments = [
        ("o1", 1, "credit_card", 1173.0),
        ("o2", 1, "credit_card", 60.0),
        ("o2", 2, "voucher", 20.0),
        ("o2", 3, "voucher", 20.0),
        ("o3", 1, "bank_slip", 44.0),
        ("o4", 1, "bank_slip", 11.0),
        ("o5", 1, "bank_slip", 11.0),
        ("o6", 1, "bank_slip", 11.0),
        ("o7", 1, "bank_slip", 11.0),
    ]
    products = [("p1", "books"), ("p2", "toys"), ("p3", None)]
    reviews = [
        ("r1", "o1", "5", None),
        ("r2", "o2", "3", "slow"),
        ("r3", "o3", "4", None),
        ("r4", "o3", "4", "again"),
        ("r5", "o4", "1", None),
        ("r6", "o5", "2", None),
        ("r7", "o7", "2", None),
        ("r8", "o8", "2", None),
    ]
    return RawTables(
        shop_orders=table(spark, "shop_orders", ORDERS_DDL, orders),
        order_items=table(spark, "order_items", ITEMS_DDL, items),
        shop_customers=table(spark, "shop_customers", "customer_id string, city string", customers),
        order_payments=table(
            spark, "order_payments",
            "order_id string, payment_sequential int, payment_type string, payment_value double",
            payments,
        ),
        order_reviews=table(
            spark, "order_reviews",
            "review_id string, order_id string, review_score string, review_comment_message string",
            reviews,
        ),
        products=table(spark, "products", "product_id string, product_category_name string", products),
    )
