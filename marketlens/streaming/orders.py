"""Order streams: current status per order and late-delivery alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.time import seconds_between
from marketlens.operators.snapshots import upsert_snapshots
from marketlens.operators.upsert import pick_latest, read_keyed, upsert
from marketlens.streaming.runner import start
from marketlens.streaming.sources import stream_table


def start_order_latest_status(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = 64,
) -> StreamingQuery:
    """Upsert each batch of order snapshots into the current-orders table.

    The table itself is the state: a batch is merged by ``order_id`` and the
    most advanced snapshot wins, so an older snapshot arriving later never
    replaces a newer one and replaying a batch changes nothing.
    """
    orders = stream_table(spark, folder, "shop_orders", file_glob, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_snapshots(batch.sparkSession, output, batch, buckets)

    return start(orders, checkpoint, "append", batch_writer=merge, available_now=available_now)


def late_deliveries(orders: DataFrame) -> DataFrame:
    """Order rows delivered after the end of their estimated delivery day.

    ``days_late`` is whole days from the estimated date to the delivery,
    rounded down.  Status is compared trimmed and lower-cased.
    """
    late = orders.where(
        (F.lower(F.trim("order_status")) == "delivered")
        & (
            F.col("order_delivered_customer_date")
            > F.col("order_estimated_delivery_date") + F.expr("INTERVAL 1 DAY")
        )
    )
    seconds = seconds_between("order_delivered_customer_date", "order_estimated_delivery_date")
    return late.select("order_id", F.floor(seconds / 86400).cast("int").alias("days_late"))


def _most_late(df: DataFrame) -> DataFrame:
    return pick_latest(df, "order_id", [F.col("days_late")])


def start_late_delivery_alerts(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = 64,
) -> StreamingQuery:
    """Keep one alert per late order, with its largest lateness, in ``output``."""
    orders = stream_table(spark, folder, "shop_orders", file_glob, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, output, _most_late(batch), "order_id", _most_late, buckets)

    return start(late_deliveries(orders), checkpoint, "append", batch_writer=merge,
                 available_now=available_now)


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A keyed table written by the upserts, or an empty one of ``schema``."""
    df = read_keyed(spark, path)
    return df if df is not None else spark.createDataFrame([], schema)
