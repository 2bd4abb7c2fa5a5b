"""Marts at true grain: each order, item line, payment and review counted once.

The published marts count rows of the join fan-out (an order with two payments
and two reviews counts four times).  These marts answer the same business
questions without that repetition.  Distinct counts are computed as two
aggregations (first per group and order, then per group), which shuffles
partial results instead of expanding rows for a distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.money import TOTAL, half_up, half_up_quotient, money
from marketlens.operators.model import OrderModel


def _rows():
    return F.count(F.lit(1))


def sales_daily_order_grain(model: OrderModel) -> DataFrame:
    """Per purchase day: distinct kept orders, their line revenue, mean per order.

    An order whose rollup rows carry several dates counts on each.
    """
    dates = model.rollup_exact.select("order_id", "order_date").distinct()
    per_day = dates.join(model.order_revenue, "order_id").groupBy("order_date").agg(
        _rows().alias("total_orders"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
    )
    return per_day.select(
        "order_date",
        "total_orders",
        half_up("revenue", 3).alias("total_revenue"),
        half_up_quotient("revenue", "total_orders", 3, numerator_scale=2).alias(
            "average_order_value"
        ),
    ).orderBy("order_date")


def _per_group_order(model: OrderModel, group: str) -> DataFrame:
    """Per (``group`` value, order): the order's lines in the group and their revenue.

    One row per distinct pair, so the later per-group steps reuse it instead
    of deduplicating the pairs again.
    """
    return model.grain_lines.groupBy(group, "order_id").agg(
        _rows().alias("lines"),
        F.sum(money("price")).cast(TOTAL).alias("revenue"),
    )


def _per_group_reviews(model: OrderModel, per_order: DataFrame, group: str) -> DataFrame:
    """Per ``group`` value: reviews and score sum over the distinct orders of its lines."""
    return per_order.select(group, "order_id").join(model.review_stats, "order_id").groupBy(
        group
    ).agg(
        F.sum("reviews").alias("reviews"),
        F.sum("score_sum").alias("score_sum"),
    )


def _per_group_lines(per_order: DataFrame, group: str) -> DataFrame:
    """Per ``group`` value: lines, distinct orders and exact revenue of its lines."""
    return per_order.groupBy(group).agg(
        F.sum("lines").alias("item_lines"),
        _rows().alias("orders"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
    )


def product_performance_item_grain(model: OrderModel) -> DataFrame:
    """Per product: lines, orders, mean line price, mean score of the orders' reviews."""
    per_order = _per_group_order(model, "product_id")
    lines = _per_group_lines(per_order, "product_id")
    reviews = _per_group_reviews(model, per_order, "product_id")
    return lines.join(reviews, "product_id", "left").select(
        "product_id",
        "item_lines",
        "orders",
        half_up_quotient("revenue", "item_lines", 3, numerator_scale=2).alias("average_price"),
        half_up_quotient("score_sum", "reviews", 3).alias("average_review"),
    )


def seller_performance_item_grain(model: OrderModel) -> DataFrame:
    """Per seller: lines, orders, revenue, mean delivery minutes per order, mean rating."""
    per_order = _per_group_order(model, "seller_id")
    lines = _per_group_lines(per_order, "seller_id")
    reviews = _per_group_reviews(model, per_order, "seller_id")
    seller_orders = per_order.select("seller_id", "order_id")
    deliveries = model.rollup_exact.select("order_id", "delivery_time").distinct()
    delivery = seller_orders.join(deliveries, "order_id").groupBy("seller_id").agg(
        (F.avg("delivery_time") / 60).alias("avg_delivery_minutes")
    )
    return (
        lines.join(delivery, "seller_id", "left")
        .join(reviews, "seller_id", "left")
        .select(
            "seller_id",
            "item_lines",
            "orders",
            half_up("revenue", 2).alias("revenue"),
            "avg_delivery_minutes",
            half_up_quotient("score_sum", "reviews", 2).alias("avg_rating"),
        )
    )


def payment_analytics_order_grain(model: OrderModel) -> DataFrame:
    """Per payment type: clean payments of kept orders, their orders and amount."""
    payments = model.clean.payments.join(model.rollup_orders, "order_id", "left_semi")
    per_order = payments.groupBy("payment_type", "order_id").agg(
        _rows().alias("payments"),
        F.sum(money("payment_value")).cast(TOTAL).alias("paid"),
    )
    per_type = per_order.groupBy("payment_type").agg(
        F.sum("payments").alias("payments"),
        _rows().alias("orders"),
        F.sum("paid").cast(TOTAL).alias("paid"),
    )
    return per_type.select(
        "payment_type",
        "payments",
        "orders",
        half_up("paid", 2).alias("total_payment"),
        half_up_quotient("paid", "payments", 3, numerator_scale=2).alias("avg_payment_value"),
    )


def customer_analytics_person_grain(model: OrderModel, customers: DataFrame) -> DataFrame:
    """Per person (``customer_unique_id``): accounts, kept orders, revenue, mean score.

    ``customers`` is the raw customers table; a kept order belongs to every
    person listed for its account, repeated customer rows counting once.
    """
    persons = (
        customers.select("customer_id", "customer_unique_id")
        .where(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull())
        .distinct()
    )
    order_accounts = model.rollup_exact.select("order_id", "customer_id").distinct()
    owned = order_accounts.join(persons, "customer_id")
    accounts = owned.select("customer_unique_id", "customer_id").distinct().groupBy(
        "customer_unique_id"
    ).agg(_rows().alias("accounts"))
    person_orders = owned.select("customer_unique_id", "order_id").distinct()
    stats = (
        person_orders.join(model.order_revenue, "order_id", "left")
        .join(model.review_stats, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            _rows().alias("orders"),
            F.sum("revenue").cast(TOTAL).alias("revenue"),
            F.sum("reviews").alias("reviews"),
            F.sum("score_sum").alias("score_sum"),
        )
    )
    return accounts.join(stats, "customer_unique_id").select(
        "customer_unique_id",
        "accounts",
        "orders",
        half_up(F.coalesce("revenue", F.lit(0).cast(TOTAL)), 2).alias("revenue"),
        (F.col("score_sum").cast("double") / F.col("reviews")).alias("average_review_score"),
    )


def seller_delay_rate(model: OrderModel) -> DataFrame:
    """Per seller: share of lines handed to the carrier after the line's own limit.

    The order's handover is the latest carrier date among its rollup rows;
    equality is on time.
    """
    handover = model.rollup_exact.groupBy("order_id").agg(
        F.max("order_delivered_carrier_date").alias("handover")
    )
    lines = model.grain_lines.join(handover, "order_id").select(
        "seller_id", (F.col("handover") > F.col("shipping_limit_date")).cast("int").alias("late")
    )
    return lines.groupBy("seller_id").agg(
        _rows().alias("item_lines"),
        F.sum("late").cast("bigint").alias("delayed_lines"),
    ).select(
        "seller_id",
        "item_lines",
        "delayed_lines",
        (F.col("delayed_lines") / F.col("item_lines")).alias("delay_rate"),
    )


def seller_scorecard_monthly(model: OrderModel) -> DataFrame:
    """Per seller and purchase month, at true grain: volume, delays and rating.

    A line belongs to each month of its order's rollup rows.  ``delayed_lines``
    uses the rule of :func:`seller_delay_rate`; ``avg_rating`` is the mean over
    the distinct clean reviews of the seller's orders of that month.
    """
    orders = model.rollup_exact.select(
        "order_id", F.trunc("order_purchase_timestamp", "month").cast("date").alias("month")
    ).distinct()
    handover = model.rollup_exact.groupBy("order_id").agg(
        F.max("order_delivered_carrier_date").alias("latest_handover")
    )
    lines = (
        model.grain_lines.join(orders.select("order_id", "month"), "order_id")
        .join(handover, "order_id")
        .select(
            "seller_id",
            "month",
            "order_id",
            money("price").alias("price_m"),
            (F.col("latest_handover") > F.col("shipping_limit_date")).cast("int").alias("late"),
        )
    )
    per_order = lines.groupBy("seller_id", "month", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price_m").cast(TOTAL).alias("revenue"),
        F.sum("late").alias("late"),
    )
    with_reviews = per_order.join(model.review_stats, "order_id", "left")
    per_month = with_reviews.groupBy("seller_id", "month").agg(
        F.sum("lines").alias("item_lines"),
        _rows().alias("orders"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.sum("late").cast("bigint").alias("delayed_lines"),
        F.sum("reviews").alias("reviews"),
        F.sum("score_sum").alias("score_sum"),
    )
    return per_month.select(
        "seller_id",
        "month",
        "item_lines",
        "orders",
        half_up("revenue", 2).alias("revenue"),
        "delayed_lines",
        (F.col("delayed_lines") / F.col("item_lines")).alias("delay_rate"),
        half_up_quotient("score_sum", "reviews", 2).alias("avg_rating"),
    )


def repeat_customer_rate(model: OrderModel, customers: DataFrame, window_days: int = 90) -> DataFrame:
    """Per cohort (month of a person's first kept order): persons and repeaters.

    A person repeats when a second distinct kept order falls within
    ``window_days`` days of their first purchase day.  An order's day is its
    earliest rollup date.  The first day is a per-person minimum joined back
    on the person, and the orders inside the window are counted per person, so
    no person's orders are ever gathered into one list.  ``window_complete`` is
    false for a cohort whose window still runs on the latest kept purchase day:
    its rate can only rise.
    """
    persons = (
        customers.select("customer_id", "customer_unique_id")
        .where(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull())
        .distinct()
    )
    order_days = model.rollup_exact.groupBy("order_id", "customer_id").agg(
        F.min("order_date").alias("day")
    )
    person_orders = order_days.join(persons, "customer_id").groupBy(
        "customer_unique_id", "order_id"
    ).agg(F.min("day").alias("day"))
    firsts = person_orders.groupBy("customer_unique_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("latest_day")
    )
    within = (
        person_orders.join(firsts, "customer_unique_id")
        .where(F.col("day") <= F.date_add("first_day", window_days))
        .groupBy("customer_unique_id", "first_day")
        .agg(_rows().alias("orders_in_window"), F.max("latest_day").alias("latest_day"))
    )
    cohorts = within.groupBy(F.trunc("first_day", "month").cast("date").alias("cohort_month")).agg(
        _rows().alias("customers"),
        F.sum((F.col("orders_in_window") >= 2).cast("int")).cast("bigint").alias("repeat_customers"),
        F.max("latest_day").alias("latest_day"),
    )
    # One row per month, so a single window over all of them is small.
    latest = F.max("latest_day").over(Window.partitionBy())
    return cohorts.select(
        "cohort_month",
        "customers",
        "repeat_customers",
        (F.col("repeat_customers") / F.col("customers")).alias("repeat_rate"),
        (F.date_add(F.last_day("cohort_month"), window_days) <= latest).alias("window_complete"),
    )
