"""Running payment totals per payment type from the payments stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.money import TOTAL, half_up, money
from marketlens.operators.cleaning import clean_table
from marketlens.streaming.runner import replace_table, start
from marketlens.streaming.sources import stream_table


def payment_totals_stream(payments: DataFrame) -> DataFrame:
    """Per payment type: distinct clean payments and their exact amount."""
    return clean_table(payments, "order_payments").groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(money("payment_value")).cast(TOTAL).alias("paid"),
    )


def payment_orders_stream(payments: DataFrame) -> DataFrame:
    """Per payment type: distinct orders among its clean payments.

    A separate streaming deduplication on (type, order) feeds a count, since
    one streaming query cannot chain two aggregations.
    """
    pairs = clean_table(payments, "order_payments").select("payment_type", "order_id")
    return pairs.dropDuplicates().groupBy("payment_type").agg(F.count(F.lit(1)).alias("orders"))


def start_payments_by_type(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both streaming aggregations; their tables are ``output``/totals and /orders."""
    def source():
        return stream_table(spark, folder, "order_payments", file_glob, max_files_per_trigger)

    totals = start(
        payment_totals_stream(source()),
        f"{checkpoint}/totals",
        "complete",
        batch_writer=replace_table(f"{output}/totals"),
        available_now=available_now,
    )
    orders = start(
        payment_orders_stream(source()),
        f"{checkpoint}/orders",
        "complete",
        batch_writer=replace_table(f"{output}/orders"),
        available_now=available_now,
    )
    return totals, orders


def read_payments_by_type(spark: SparkSession, output: str) -> DataFrame:
    """The combined result of the two streaming aggregations."""
    totals = spark.read.parquet(f"{output}/totals")
    orders = spark.read.parquet(f"{output}/orders")
    return totals.join(orders, "payment_type", "left").select(
        "payment_type",
        "payments",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        half_up("paid", 2).alias("total_payment"),
    )
