"""Incremental maintenance of the daily sales mart.

A new batch of raw rows can change the rollup rows of old orders (a late
review, a second payment, a product finally categorised), and so the figures
of old purchase days.  The merge finds every order the batch can touch, takes
the purchase days of those orders, recomputes the mart for exactly those days
from all rows, and replaces those days in the published table.  Days the batch
cannot reach keep their rows; the work is proportional to the touched days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.time import order_date
from marketlens.operators import marts
from marketlens.operators.model import OrderModel
from marketlens.session import ensure_checkpoint_dir
from marketlens.sources.sinks import TableSink
from marketlens.sources.tables import RawTables


def combine(earlier: RawTables, batch: RawTables) -> RawTables:
    """Both parts of every raw table, unioned by column name."""
    return RawTables(**{t: earlier.get(t).unionByName(batch.get(t)) for t, _ in earlier.items()})


def touched_orders(combined: RawTables, batch: RawTables) -> DataFrame:
    """Order ids whose rollup rows the batch may change."""
    direct = [
        batch.get(t).select("order_id")
        for t in ("shop_orders", "order_items", "order_payments", "order_reviews")
    ]
    by_customer = combined.shop_orders.join(
        batch.shop_customers.select("customer_id"), "customer_id", "left_semi"
    ).select("order_id")
    by_product = combined.order_items.join(
        batch.products.select("product_id"), "product_id", "left_semi"
    ).select("order_id")
    ids = reduce(DataFrame.unionAll, direct + [by_customer, by_product])
    return ids.where(F.col("order_id").isNotNull()).distinct()


def touched_days(combined: RawTables, batch: RawTables) -> DataFrame:
    """Purchase days of the touched orders (at most one row per calendar day)."""
    orders = combined.shop_orders.join(touched_orders(combined, batch), "order_id", "left_semi")
    return (
        orders.select(order_date("order_purchase_timestamp").alias("order_date"))
        .where(F.col("order_date").isNotNull())
        .distinct()
    )


def restrict_to_days(combined: RawTables, days: DataFrame) -> RawTables:
    """The raw rows that make up the rollup rows of ``days``.

    ``days`` has at most one row per calendar day, a size bounded by the date
    range rather than the data, so it is broadcast.
    """
    orders = combined.shop_orders.withColumn(
        "_day", order_date("order_purchase_timestamp")
    ).join(F.broadcast(days.withColumnRenamed("order_date", "_day")), "_day", "left_semi").drop("_day")
    ids = orders.select("order_id").distinct()
    return RawTables(
        shop_orders=orders,
        order_items=combined.order_items.join(ids, "order_id", "left_semi"),
        shop_customers=combined.shop_customers,
        order_payments=combined.order_payments.join(ids, "order_id", "left_semi"),
        order_reviews=combined.order_reviews.join(ids, "order_id", "left_semi"),
        products=combined.products,
    )


def merge_sales_daily(
    spark: SparkSession,
    earlier: RawTables,
    batch: RawTables,
    sink: TableSink,
    name: str = "fact_sales_daily",
) -> DataFrame:
    """Merge ``batch`` into the daily sales table published from ``earlier``.

    Afterwards the table equals the mart rebuilt from both parts.  The merged
    rows are checkpointed before the table is replaced, so the write never
    reads the files it overwrites.  With a :class:`ParquetTableSink` a failed
    write loses nothing and the merge can be run again.  Returns the table as
    read back.
    """
    combined = combine(earlier, batch)
    days = touched_days(combined, batch)
    ensure_checkpoint_dir(spark)
    days = days.checkpoint(eager=True)
    fresh = marts.fact_sales_daily(OrderModel.from_raw(restrict_to_days(combined, days)).rollup_exact)
    kept = sink.read(spark, name).join(F.broadcast(days), "order_date", "left_anti")
    merged = kept.unionByName(fresh).orderBy("order_date").checkpoint(eager=True)
    sink.replace(name, merged)
    return sink.read(spark, name)
