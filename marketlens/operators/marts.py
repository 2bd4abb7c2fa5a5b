"""The eleven order-analytics marts.

Seven marts read rollup rows (one per delivered order row, score and payment),
four read delivered rows (item × payment × review).  The delivered-row marts
aggregate weighted item lines (see :mod:`marketlens.operators.model`), which
gives the same numbers without building the fan-out; given the model's
``delivered_totals`` they read one small table of product, category and
seller totals computed in a single aggregation.

Names are the published table names.  Some are historical and mislead:
``total_sales`` is a row count in ``product_performance`` but money in
``product_category_performance``; ``total_orders`` counts rollup or delivered
rows, not distinct orders; ``average_reviews`` is a mean score.

Money is summed exactly and rounded half up; counts are BIGINT, other measures
DOUBLE.  Every aggregation is a two-phase hash aggregate, so a hot key (one
seller holds about a tenth of all rows, one day a large share of orders) is
reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import TOTAL, half_up, half_up_quotient
from marketlens.functions.time import delay_flag
from marketlens.operators.model import TOTAL_COLUMNS, OrderModel, delivered_totals



def _rows():
    return F.count(F.lit(1))


def fact_sales_daily(rollup_exact: DataFrame) -> DataFrame:
    """Daily sales: rollup rows, revenue and average order value per purchase day.

    Days without sales get no row.  Sorted by ``order_date`` ascending.
    """
    return (
        rollup_exact.groupBy("order_date")
        .agg(
            _rows().alias("total_orders"),
            F.sum("total_order_price").cast(TOTAL).alias("revenue"),
        )
        .select(
            "order_date",
            "total_orders",
            half_up("revenue", 3).alias("total_revenue"),
            half_up_quotient("revenue", "total_orders", 3, numerator_scale=2).alias(
                "average_order_value"
            ),
        )
        .orderBy("order_date")
    )


def customer_analytics(rollup_exact: DataFrame) -> DataFrame:
    """Per customer account: rollup rows and the plain mean review score."""
    return rollup_exact.groupBy("customer_id").agg(
        _rows().alias("total_orders"),
        F.avg("review_score").alias("average_review_score"),
    )


def delivery_performance(rollup_exact: DataFrame) -> DataFrame:
    """Per rollup row: delivery minutes and the carrier delay flag."""
    return rollup_exact.select(
        "order_id",
        (F.col("delivery_time") / 60).alias("delivery_time_minutes"),
        delay_flag("order_delivered_carrier_date", "shipping_limit_date").alias("delay_flag"),
    )


def review_insights(rollup_exact: DataFrame) -> DataFrame:
    """Per review score: rollup rows and mean delivery time in minutes."""
    return rollup_exact.groupBy("review_score").agg(
        _rows().alias("total_orders"),
        (F.avg("delivery_time") / 60).alias("average_delivery_time"),
    )


def payment_analytics(rollup_exact: DataFrame) -> DataFrame:
    """Per payment type: rollup rows, amount billed, amount paid, mean payment."""
    return (
        rollup_exact.groupBy("payment_type")
        .agg(
            _rows().alias("total_transactions"),
            F.sum(F.col("total_order_price") + F.col("total_fre_value")).cast(TOTAL).alias("billed"),
            F.sum(F.col("payment_value").cast("decimal(18,2)")).cast(TOTAL).alias("paid"),
        )
        .select(
            "payment_type",
            "total_transactions",
            half_up("billed", 3).alias("total_billed"),
            half_up("paid", 3).alias("total_payment"),
            half_up_quotient("paid", "total_transactions", 3, numerator_scale=2).alias(
                "avg_payment_value"
            ),
        )
    )


def order_payment_breakdown(rollup_exact: DataFrame) -> DataFrame:
    """Order, payment type and value of each rollup row (not made distinct)."""
    return rollup_exact.select("order_id", "payment_type", "payment_value")


def order_fulfillment_analysis(rollup_exact: DataFrame) -> DataFrame:
    """Approval, shipping and delivery durations in minutes per rollup row."""
    return rollup_exact.select(
        "order_id",
        (F.col("approval_time") / 60).alias("approval_time_minutes"),
        (F.col("shipping_time") / 60).alias("shipping_time_minutes"),
        (F.col("delivery_time") / 60).alias("delivery_time_minutes"),
    )


def _weighted(weighted_lines: DataFrame, key: str, totals: DataFrame | None) -> DataFrame:
    """Delivered-row totals per ``key``: from ``totals`` when given (see
    :func:`delivered_totals`), else aggregated from the weighted lines."""
    if totals is None:
        totals = delivered_totals(weighted_lines, [key])
    return totals.where(F.col("dimension") == key).select(F.col("key").alias(key), *TOTAL_COLUMNS)


def product_performance(weighted_lines: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per product: delivered rows, mean price and mean review score.

    Means are weighted by the payment and review repetition of the rows.
    """
    return _weighted(weighted_lines, "product_id", totals).select(
        "product_id",
        F.col("rows").alias("total_sales"),
        half_up_quotient("price_sum", "rows", 3, numerator_scale=2).alias("average_price"),
        half_up_quotient("score_sum", "rows", 3).alias("average_reviews"),
    )


def product_category_performance(
    weighted_lines: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Per category: price total, delivered rows and mean price."""
    return _weighted(weighted_lines, "product_category_name", totals).select(
        "product_category_name",
        half_up("price_sum", 3).alias("total_sales"),
        F.col("rows").alias("total_orders"),
        half_up_quotient("price_sum", "rows", 3, numerator_scale=2).alias("average_price"),
    )


def seller_performance(weighted_lines: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per seller: delivered rows, price total, mean delivery minutes, mean rating."""
    return _weighted(weighted_lines, "seller_id", totals).select(
        "seller_id",
        F.col("rows").alias("total_orders"),
        half_up("price_sum", 3).alias("total_revenue"),
        (F.col("delivery_sum").cast("double") / F.col("rows") / 60).alias("avg_delivery_time"),
        half_up_quotient("score_sum", "rows", 2).alias("avg_rating"),
    )


def shipping_cost_analysis(weighted_lines: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per category: mean freight, mean price, freight as a percentage of price.

    The percentage is null, not an error, when the category's prices sum to zero.
    """
    return _weighted(weighted_lines, "product_category_name", totals).select(
        "product_category_name",
        half_up_quotient("freight_sum", "rows", 3, numerator_scale=2).alias("avg_freight"),
        half_up_quotient("price_sum", "rows", 3, numerator_scale=2).alias("avg_price"),
        half_up_quotient(
            F.col("freight_sum") * F.lit(10_000), F.col("price_sum") * F.lit(100), 2
        ).alias("freight_percentage"),
    )


# Publication order of the marts, with the model input each is built from.
MARTS: dict[str, Callable[[OrderModel], DataFrame]] = {
    "fact_sales_daily": lambda m: fact_sales_daily(m.rollup_exact),
    "customer_analytics": lambda m: customer_analytics(m.rollup_exact),
    "product_performance": lambda m: product_performance(m.weighted_lines, m.delivered_totals),
    "delivery_performance": lambda m: delivery_performance(m.rollup_exact),
    "review_insights": lambda m: review_insights(m.rollup_exact),
    "payment_analytics": lambda m: payment_analytics(m.rollup_exact),
    "order_payment_breakdown": lambda m: order_payment_breakdown(m.rollup_exact),
    "product_category_performance": lambda m: product_category_performance(
        m.weighted_lines, m.delivered_totals
    ),
    "seller_performance": lambda m: seller_performance(m.weighted_lines, m.delivered_totals),
    "shipping_cost_analysis": lambda m: shipping_cost_analysis(
        m.weighted_lines, m.delivered_totals
    ),
    "order_fulfillment_analysis": lambda m: order_fulfillment_analysis(m.rollup_exact),
}
