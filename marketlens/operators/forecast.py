"""Forecasts of daily sales for very many series at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import TOTAL, money
from marketlens.operators.model import OrderModel

SERIES = "product_category_name"
HISTORY_WEEKS = 8


def daily_category_sales(model: OrderModel) -> DataFrame:
    """(product_category_name, day, orders, revenue): each delivered order and line once a category."""
    # The weighted lines are those of orders with rollup rows, so the order rows tell their days.
    days = model.delivered_orders.groupBy("order_id").agg(F.min("order_date").alias("day"))
    lines = model.weighted_lines.groupBy("order_id", SERIES).agg(F.sum("price_m").cast(TOTAL).alias("revenue"))
    return lines.join(days, "order_id").groupBy(SERIES, "day").agg(
        F.count("*").alias("orders"), F.sum("revenue").cast("double").alias("revenue")
    )


def forecast_sales(sales: DataFrame, weeks: int = 4, last_day: dt.date | None = None) -> DataFrame:
    """Expected orders and revenue of each category for each day of the ``weeks`` after ``last_day``.

    ``sales`` has a row for each category and day with sales; later days than ``last_day``, by
    default the latest, are ignored.  A category's level is its daily mean over the last
    ``HISTORY_WEEKS`` weeks, days without sales included and recent weeks counting more.  The
    level is spread over the week as the sales of all categories together are, since most
    categories sell too little for a weekly pattern of their own.  A category without sales in
    those weeks is expected to sell nothing.
    """
    sales = sales.persist()  # a row for each category and day, read three times
    if last_day is None:
        last_day = sales.agg(F.max("day")).first()[0]
    last = F.lit(last_day).cast("date")  # null if there are no sales, and then nothing is expected
    age = F.datediff(last, "day")
    recent = sales.where(age >= 0).withColumn("week", F.floor(age / 7))
    # Each week back counts 15 % less.
    weight = F.when(F.col("week") < HISTORY_WEEKS, F.pow(F.lit(0.85), "week")).otherwise(0.0)
    days = 7 * sum(0.85**week for week in range(HISTORY_WEEKS))
    measures = ["orders", "revenue"]
    levels = recent.groupBy(SERIES).agg(*[(F.sum(F.col(m) * weight) / days).alias(m) for m in measures])
    by_weekday = recent.groupBy(F.weekday("day").alias("weekday")).agg(
        *[F.sum(F.col(m) * weight).alias(f"{m}_then") for m in measures]
    )
    coming = levels.withColumn("day", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, 7 * weeks))))
    whole = recent.agg(*[F.sum(F.col(m) * weight).alias(m) for m in measures]).first()
    spread = [
        (F.col(m) * 7 * F.coalesce(f"{m}_then", F.lit(0.0)) / F.lit(whole[m] or 1.0)).alias(f"expected_{m}") for m in measures
    ]
    joined = coming.join(F.broadcast(by_weekday), F.weekday("day") == F.col("weekday"), "left")  # seven rows
    return joined.select(SERIES, "day", *spread)


def forecast_errors(sales: DataFrame, weeks: int = 4) -> DataFrame:
    """Mean absolute error a day on the last ``weeks`` weeks, held out, beside that of repeating the week before them."""
    last_day = sales.agg(F.max("day")).first()[0] - dt.timedelta(days=7 * weeks)
    expected = forecast_sales(sales, weeks, last_day)
    back = F.pmod(F.datediff("day", F.lit(last_day)) - 1, F.lit(7)) + 1
    before = sales.select(SERIES, F.col("day").alias("then"), F.col("orders").alias("repeated"), F.col("revenue").alias("repeated_revenue"))
    compared = (
        expected.withColumn("then", F.date_add(F.lit(last_day), back - 7))
        .join(before, [SERIES, "then"], "left")
        .join(sales, [SERIES, "day"], "left")
        .fillna(0)
    )
    error = lambda a, b: F.avg(F.abs(F.col(a) - F.col(b)))
    return compared.agg(
        error("expected_orders", "orders").alias("orders_error"),
        error("repeated", "orders").alias("repeated_orders_error"),
        error("expected_revenue", "revenue").alias("revenue_error"),
        error("repeated_revenue", "revenue").alias("repeated_revenue_error"),
    )
