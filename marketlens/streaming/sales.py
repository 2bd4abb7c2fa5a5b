"""Daily delivered sales kept up to date while order items stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.money import TOTAL, half_up, money
from marketlens.functions.time import order_date
from marketlens.operators.cleaning import clean_table
from marketlens.operators.model import DELIVERED
from marketlens.sources.tables import read_table
from marketlens.streaming.runner import replace_table, start
from marketlens.streaming.sources import stream_table


def delivered_order_dates(clean_orders: DataFrame) -> DataFrame:
    """Distinct (order, purchase day) of clean order rows with status ``delivered``."""
    return (
        clean_orders.where(F.col("order_status") == DELIVERED)
        .select("order_id", order_date("order_purchase_timestamp").alias("order_date"))
        .distinct()
    )


def order_totals_stream(items: DataFrame) -> DataFrame:
    """Running line count and exact revenue per order.

    Stream rows are cleaned as the batch items are; the row-level distinct is
    a streaming deduplication, so a repeated line counts once even when its
    copy arrives in a later batch.
    """
    return clean_table(items, "order_items").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.sum(money("price")).cast(TOTAL).alias("revenue"),
    )


def sales_daily(order_totals: DataFrame, order_dates: DataFrame) -> DataFrame:
    """Lines and revenue per purchase day; an order with several days counts on each."""
    return order_totals.join(order_dates, "order_id").groupBy("order_date").agg(
        F.sum("item_lines").alias("item_lines"), half_up(F.sum("revenue").cast(TOTAL), 2).alias("revenue")
    )


def start_sales_daily(
    spark: SparkSession,
    items_folder: str,
    orders_location: str,
    output: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    clean_orders: DataFrame | None = None,
) -> StreamingQuery:
    """Start the streaming daily sales job.

    ``items_folder`` is where order item files land.  Each micro-batch adds its
    lines to the totals per order and joins these to the orders as they are
    then, so lines that came before their order count once it is there.  By
    default the raw orders under ``orders_location`` are listed and cleaned on
    each batch; on large tables pass ``clean_orders``, for instance the cleaned
    orders a batch job publishes, so a micro-batch only scans their delivered
    rows' id and purchase date (pruned and filtered at the scan).  Its files
    are those it had when it was read.  The complete per-day result replaces
    the table at ``output`` after each batch; progress and state live in
    ``checkpoint``, so a restart with the same folders resumes where the last
    committed batch ended.
    """
    items = stream_table(spark, items_folder, "order_items", file_glob, max_files_per_trigger)

    def with_current_orders(totals: DataFrame) -> DataFrame:
        orders = clean_orders
        if orders is None:
            raw = read_table(totals.sparkSession, orders_location, "shop_orders")
            orders = clean_table(raw, "shop_orders")
        return sales_daily(totals, delivered_order_dates(orders))

    return start(
        order_totals_stream(items),
        checkpoint,
        "complete",
        batch_writer=replace_table(output, with_current_orders),
        available_now=available_now,
    )
