"""Audits of the marts: consistency laws, lost orders and join fan-out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import TOTAL, half_up
from marketlens.operators.model import DELIVERED, OrderModel
from marketlens.sources.sinks import TableSink

LAWS = ("rollup_row_marts", "rollup_counts", "delivered_counts", "revenue_agrees")


def _metric(df: DataFrame, name: str, value) -> DataFrame:
    return df.agg(F.coalesce(value, F.lit(0)).cast("decimal(38,3)").alias("value")).select(
        F.lit(name).alias("metric"), "value"
    )


def mart_consistency_check(model: OrderModel, spark, sink: TableSink) -> DataFrame:
    """One verdict per law, over the published marts and the model.

    * ``rollup_row_marts`` — the three per-rollup-row marts have as many rows as
      the rollup;
    * ``rollup_counts`` — the row counts of the daily, customer, review and
      payment marts each sum to the rollup's row count;
    * ``delivered_counts`` — the product, category and seller marts' counts each
      sum to the number of delivered rows;
    * ``revenue_agrees`` — daily, category and seller revenue totals differ by at
      most 0.001 per summed row.

    Every measure is a one-row aggregate; they are stacked as (metric, value)
    rows and pivoted into one row, so no cross join is needed.
    """
    def t(name: str) -> DataFrame:
        return sink.read(spark, name)

    def count():
        return F.count(F.lit(1))

    parts = [
        _metric(model.rollup_exact, "rollup_rows", count()),
        _metric(model.weighted_lines, "delivered_rows", F.sum("rows")),
        _metric(t("delivery_performance"), "delivery_performance_rows", count()),
        _metric(t("order_payment_breakdown"), "order_payment_breakdown_rows", count()),
        _metric(t("order_fulfillment_analysis"), "order_fulfillment_analysis_rows", count()),
        _metric(t("fact_sales_daily"), "fact_sales_daily_orders", F.sum("total_orders")),
        _metric(t("customer_analytics"), "customer_analytics_orders", F.sum("total_orders")),
        _metric(t("review_insights"), "review_insights_orders", F.sum("total_orders")),
        _metric(t("payment_analytics"), "payment_analytics_rows", F.sum("total_transactions")),
        _metric(t("product_performance"), "product_performance_rows", F.sum("total_sales")),
        _metric(t("product_category_performance"), "category_rows", F.sum("total_orders")),
        _metric(t("seller_performance"), "seller_rows", F.sum("total_orders")),
        _metric(t("fact_sales_daily"), "daily_revenue", F.sum("total_revenue")),
        _metric(t("fact_sales_daily"), "daily_n", count()),
        _metric(t("product_category_performance"), "category_revenue", F.sum("total_sales")),
        _metric(t("product_category_performance"), "category_n", count()),
        _metric(t("seller_performance"), "seller_revenue", F.sum("total_revenue")),
        _metric(t("seller_performance"), "seller_n", count()),
    ]
    names = [
        "rollup_rows", "delivered_rows", "delivery_performance_rows",
        "order_payment_breakdown_rows", "order_fulfillment_analysis_rows",
        "fact_sales_daily_orders", "customer_analytics_orders", "review_insights_orders",
        "payment_analytics_rows", "product_performance_rows", "category_rows", "seller_rows",
        "daily_revenue", "daily_n", "category_revenue", "category_n", "seller_revenue", "seller_n",
    ]
    wide = reduce(DataFrame.unionAll, parts).groupBy().pivot("metric", names).agg(F.first("value"))
    c = F.col

    def close(a: str, na: str, b: str, nb: str):
        return F.abs(c(a) - c(b)) <= F.lit(0.001) * (c(na) + c(nb))

    verdicts = F.array(
        F.struct(F.lit(LAWS[0]).alias("check_name"), (
            (c("delivery_performance_rows") == c("rollup_rows"))
            & (c("order_payment_breakdown_rows") == c("rollup_rows"))
            & (c("order_fulfillment_analysis_rows") == c("rollup_rows"))
        ).alias("passed")),
        F.struct(F.lit(LAWS[1]).alias("check_name"), (
            (c("fact_sales_daily_orders") == c("rollup_rows"))
            & (c("customer_analytics_orders") == c("rollup_rows"))
            & (c("review_insights_orders") == c("rollup_rows"))
            & (c("payment_analytics_rows") == c("rollup_rows"))
        ).alias("passed")),
        F.struct(F.lit(LAWS[2]).alias("check_name"), (
            (c("product_performance_rows") == c("delivered_rows"))
            & (c("category_rows") == c("delivered_rows"))
            & (c("seller_rows") == c("delivered_rows"))
        ).alias("passed")),
        F.struct(F.lit(LAWS[3]).alias("check_name"), (
            close("daily_revenue", "daily_n", "category_revenue", "category_n")
            & close("daily_revenue", "daily_n", "seller_revenue", "seller_n")
            & close("category_revenue", "category_n", "seller_revenue", "seller_n")
        ).alias("passed")),
    )
    return wide.select(F.explode(verdicts).alias("v")).select("v.check_name", "v.passed")


REASONS = (
    ("incomplete_order", "clean_delivered"),
    ("unknown_customer", "known_customer"),
    ("no_items", "has_items"),
    ("no_product", "has_product"),
    ("no_payment", "has_payment"),
    ("no_review", "has_review"),
)


def orphan_orders_report(model: OrderModel, raw_orders: DataFrame) -> DataFrame:
    """Delivered orders that reach no mart, with the first reason they were lost.

    Each test is a set of order ids (one aggregation per input), left-joined on
    ``order_id``; all sides are hash partitioned on the key by their
    aggregation, so the joins add no shuffle of their own.
    """
    def ids(df: DataFrame, flag: str) -> DataFrame:
        return df.select("order_id").distinct().withColumn(flag, F.lit(True))

    delivered_clean = model.clean.orders.where(F.col("order_status") == DELIVERED)
    delivered_known = model.kept_orders.where(F.col("order_status") == DELIVERED)
    tests = {
        "clean_delivered": ids(delivered_clean, "clean_delivered"),
        "known_customer": ids(delivered_known, "known_customer"),
        "has_items": ids(model.clean.items, "has_items"),
        "has_product": ids(model.lines, "has_product"),
        "has_payment": ids(model.clean.payments, "has_payment"),
        "has_review": ids(model.clean.reviews, "has_review"),
    }
    lost = (
        raw_orders.where(F.col("order_status") == DELIVERED)
        .select("order_id")
        .distinct()
        .join(model.rollup_orders, "order_id", "left_anti")
    )
    for flag, df in tests.items():
        lost = lost.join(df, "order_id", "left")
    reason = F.lit(None).cast("string")
    for name, flag in reversed(REASONS):
        reason = F.when(F.col(flag).isNull(), F.lit(name)).otherwise(reason)
    return lost.select("order_id", reason.alias("reason"))


def fanout_grain_audit(model: OrderModel) -> DataFrame:
    """Per rollup order: rollup rows, delivered rows, true lines and prices.

    ``true_price`` sums each clean line once; ``reported_price`` sums the
    rollup's totals, which repeat per payment and review.
    """
    rollup = model.rollup_exact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rollup_rows"),
        F.sum("total_order_price").cast(TOTAL).alias("reported"),
    )
    delivered = model.weighted_lines.groupBy("order_id").agg(F.sum("rows").alias("delivered_rows"))
    return (
        rollup.join(delivered, "order_id")
        .join(model.order_revenue, "order_id")
        .select(
            "order_id",
            "rollup_rows",
            "delivered_rows",
            F.col("lines").alias("clean_items"),
            half_up("revenue", 2).alias("true_price"),
            half_up("reported", 3).alias("reported_price"),
        )
    )
