"""Order-level time features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.functions.time import order_date, seconds_between

FEATURE_COLUMNS = ["order_date", "shipping_time", "delivery_time", "approval_time"]


def order_features() -> dict:
    """The four features as named column expressions.

    * ``order_date`` — calendar day of purchase;
    * ``shipping_time`` — seconds from approval to handover to the carrier;
    * ``delivery_time`` — seconds from purchase to arrival at the customer;
    * ``approval_time`` — seconds from purchase to payment approval.

    Durations may be negative and are null when a timestamp is.
    """
    return {
        "order_date": order_date("order_purchase_timestamp"),
        "shipping_time": seconds_between("order_delivered_carrier_date", "order_approved_at"),
        "delivery_time": seconds_between(
            "order_delivered_customer_date", "order_purchase_timestamp"
        ),
        "approval_time": seconds_between("order_approved_at", "order_purchase_timestamp"),
    }


def add_order_features(df: DataFrame) -> DataFrame:
    """Append the four features in one projection."""
    return df.withColumns(order_features())
