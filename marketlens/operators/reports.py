"""Reports derived from the marts and the model: translations, trends, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.money import TOTAL, half_up, money
from marketlens.functions.time import delay_flag
from marketlens.operators import marts
from marketlens.operators.model import OrderModel


def with_english_names(df: DataFrame, category_names: DataFrame) -> DataFrame:
    """Add ``product_category_name_english`` by exact match of the category name.

    A left join: rows without a translation keep a null name and no row is
    added, since the lookup holds each name once.  The lookup is a dimension
    of category names; Spark broadcasts it when its measured size allows.
    """
    lookup = category_names.select("product_category_name", "product_category_name_english")
    joined = df.join(lookup, "product_category_name", "left")
    rest = [c for c in df.columns if c != "product_category_name"]
    return joined.select("product_category_name", "product_category_name_english", *rest)


def category_performance_english(model: OrderModel, category_names: DataFrame) -> DataFrame:
    return with_english_names(marts.product_category_performance(model.weighted_lines), category_names)


def shipping_cost_analysis_english(model: OrderModel, category_names: DataFrame) -> DataFrame:
    return with_english_names(marts.shipping_cost_analysis(model.weighted_lines), category_names)


def monthly_category_sales(model: OrderModel, category_names: DataFrame) -> DataFrame:
    """Delivered sales per purchase month and category at true item grain.

    A line is a distinct (order, item, product, price, category) of delivered
    rows, so payments and reviews do not repeat it; a product with two
    categories counts in each.
    """
    months = model.delivered_orders.select(
        "order_id", F.trunc("order_purchase_timestamp", "month").cast("date").alias("month")
    ).distinct()
    lines = (
        model.weighted_lines.select(
            "order_id", "order_item_id", "product_id", "price", "product_category_name"
        )
        .join(months, "order_id")
        .distinct()
    )
    per_order = lines.groupBy("month", "product_category_name", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(money("price")).cast(TOTAL).alias("revenue"),
    )
    per_month = per_order.groupBy("month", "product_category_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("item_lines"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
    )
    named = per_month.join(
        category_names.select("product_category_name", "product_category_name_english"),
        "product_category_name",
        "left",
    )
    return named.select(
        "month",
        "product_category_name",
        "product_category_name_english",
        "orders",
        "item_lines",
        half_up("revenue", 2).alias("revenue"),
    )


def review_score_by_delay_flag(model: OrderModel) -> DataFrame:
    """Rollup rows and mean delivery minutes per carrier delay flag and score."""
    flagged = model.rollup_exact.withColumn(
        "delay_flag", delay_flag("order_delivered_carrier_date", "shipping_limit_date")
    )
    return flagged.groupBy("delay_flag", "review_score").agg(
        F.count(F.lit(1)).alias("rollup_rows"),
        (F.avg("delivery_time") / 60).alias("avg_delivery_minutes"),
    )


def top_sellers_by_revenue(model: OrderModel, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest revenue in the seller mart, ranked.

    Ties go to the smaller seller id.  ``orderBy().limit()`` runs as a top-k in
    each partition followed by a merge of at most ``n`` rows per partition; the
    rank is numbered over those ``n`` rows only.
    """
    sellers = marts.seller_performance(model.weighted_lines)
    top = sellers.orderBy(F.desc("total_revenue"), F.asc("seller_id")).limit(n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("total_revenue"), F.asc("seller_id"))),
    )
    return ranked.select(F.col("rank").cast("int"), "seller_id", "total_revenue", "total_orders")


def cumulative_daily_revenue(model: OrderModel) -> DataFrame:
    """Daily revenue with the running total from the first sales day.

    Running sums are exact decimals.  The prefix sum runs in two levels: within
    each year (a window partitioned by year), plus the total of all earlier
    years (a window over one row per year), so no step puts all days in one
    partition.
    """
    daily = model.rollup_exact.groupBy("order_date").agg(
        F.sum("total_order_price").cast(TOTAL).alias("revenue")
    ).withColumn("year", F.year("order_date"))
    in_year = Window.partitionBy("year").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = daily.withColumn("year_to_date", F.sum("revenue").over(in_year).cast(TOTAL))
    years = daily.groupBy("year").agg(F.sum("revenue").cast(TOTAL).alias("year_total"))
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = years.withColumn(
        "before", F.coalesce(F.sum("year_total").over(earlier), F.lit(0)).cast(TOTAL)
    )
    return (
        within.join(offsets.select("year", "before"), "year")
        .select(
            "order_date",
            half_up("revenue", 3).alias("total_revenue"),
            half_up(F.col("year_to_date") + F.col("before"), 3).alias("running_revenue"),
        )
        .orderBy("order_date")
    )


def approx_distinct_customers_daily(model: OrderModel, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts and orders per purchase day of rollup rows.

    HyperLogLog++ sketches merge map-side, so a busy day costs one sketch per
    task on the wire.
    """
    return model.rollup_exact.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.approx_count_distinct("order_id", rsd).alias("orders"),
    )


def approx_distinct_orders_by_category(model: OrderModel, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct delivered orders and sellers per category."""
    return model.weighted_lines.groupBy("product_category_name").agg(
        F.approx_count_distinct("order_id", rsd).alias("orders"),
        F.approx_count_distinct("seller_id", rsd).alias("sellers"),
    )


def approx_delivery_time_quantiles(model: OrderModel, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per category.

    Each delivered (order, delivery time) pair of a category counts once.
    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error about ``1/accuracy``.
    """
    categories = model.weighted_lines.select("product_category_name", "order_id").distinct()
    times = model.delivered_orders.select("order_id", "delivery_time").distinct()
    pairs = categories.join(times, "order_id").select(
        "product_category_name", "order_id", (F.col("delivery_time") / 60).alias("minutes")
    )
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return pairs.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    ).select(
        "product_category_name",
        "orders",
        F.col("q")[0].alias("p50_minutes"),
        F.col("q")[1].alias("p90_minutes"),
    )


def payment_reconciliation(model: OrderModel, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per kept order: amount billed (items plus freight) against amount paid.

    Billed sums every clean item line of the order once; paid sums the raw
    payments with exact repeated rows removed, so two equal vouchers both
    count (the cleaned payments of the marts would merge them).  ``status`` is
    ``match`` within ``tolerance``, ``overpaid`` above it (instalment interest
    shows up here) and ``underpaid`` below it.  Amounts are exact decimals.
    """
    items = model.clean.items.join(model.rollup_orders, "order_id", "left_semi").groupBy(
        "order_id"
    ).agg(
        F.count(F.lit(1)).alias("items"),
        (F.sum(money("price")) + F.sum(money("freight_value"))).cast(TOTAL).alias("billed"),
    )
    paid = (
        payments.where(F.col("payment_value").isNotNull() & ~F.isnan("payment_value"))
        .join(model.rollup_orders, "order_id", "left_semi")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum(money("payment_value")).cast(TOTAL).alias("paid"),
        )
    )
    joined = items.join(paid, "order_id", "left").select(
        "order_id",
        "items",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        "billed",
        F.coalesce("paid", F.lit(0).cast(TOTAL)).alias("paid"),
    )
    diff = (F.col("paid") - F.col("billed")).cast(TOTAL)
    return joined.select(
        "order_id",
        "items",
        "payments",
        half_up("billed", 2).alias("billed"),
        half_up("paid", 2).alias("paid"),
        half_up(diff, 2).alias("difference"),
        F.when(F.abs(diff) <= F.lit(tolerance), "match")
        .when(diff > 0, "overpaid")
        .otherwise("underpaid")
        .alias("status"),
    )


def delivery_time_by_state(model: OrderModel, customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per customer state: kept orders and their delivery days.

    An order counts in each state its account is listed with.  Each
    distinct (order, delivery time) pair of the rollup counts once; the median
    and 90th percentile are approximate (rank error about ``1/accuracy``).
    """
    states = (
        customers.select("customer_id", "customer_state")
        .where(F.col("customer_id").isNotNull() & F.col("customer_state").isNotNull())
        .distinct()
    )
    pairs = (
        model.rollup_exact.select("order_id", "customer_id", "delivery_time")
        .distinct()
        .join(states, "customer_id")
        .select("customer_state", "order_id", "delivery_time")
        .distinct()
        .withColumn("days", F.col("delivery_time") / 86400)
    )
    per_order = pairs.groupBy("customer_state", "order_id").agg(F.count(F.lit(1)).alias("n"))
    orders = per_order.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"))
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    stats = pairs.groupBy("customer_state").agg(F.avg("days").alias("avg_delivery_days"), q.alias("q"))
    return orders.join(stats, "customer_state").select(
        "customer_state",
        "orders",
        "avg_delivery_days",
        F.col("q")[0].alias("p50_delivery_days"),
        F.col("q")[1].alias("p90_delivery_days"),
    )
