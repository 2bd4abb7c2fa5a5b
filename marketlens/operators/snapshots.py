"""Order snapshots: one current row per order.

An order is exported again each time it advances, so the orders table can hold
several snapshots of one order.  The current snapshot is the most advanced one:
highest status rank, then the most milestone timestamps filled in, then the
latest estimated delivery date.  An older snapshot arriving later never
replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.upsert import pick_latest, upsert

# Status ranks of the order life cycle, on the status trimmed and lower-cased;
# any other text ranks 0.
STATUS_RANK = {
    "created": 1,
    "approved": 2,
    "invoiced": 3,
    "processing": 4,
    "shipped": 5,
    "unavailable": 6,
    "canceled": 7,
    "delivered": 8,
}

MILESTONES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)

SNAPSHOT_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def status_rank(status: Column | str) -> Column:
    c = F.col(status) if isinstance(status, str) else status
    norm = F.lower(F.trim(c))
    rank = F.lit(0)
    for name, value in reversed(STATUS_RANK.items()):
        rank = F.when(norm == F.lit(name), F.lit(value)).otherwise(rank)
    return rank


def snapshot_order() -> list[Column]:
    """Ordering of snapshots of one order; the greatest is the current one."""
    filled = sum(F.col(c).isNotNull().cast("int") for c in MILESTONES)
    return [status_rank("order_status"), filled, F.col("order_estimated_delivery_date")]


def latest_snapshots(orders: DataFrame) -> DataFrame:
    """One current row per ``order_id``, all eight columns as given."""
    return pick_latest(orders.select(*SNAPSHOT_COLUMNS), "order_id", snapshot_order())


def upsert_snapshots(spark, path: str, batch: DataFrame, buckets: int = 64) -> None:
    """Merge a batch of snapshots into the current-orders table at ``path``."""
    upsert(spark, path, batch.select(*SNAPSHOT_COLUMNS), "order_id", latest_snapshots, buckets)
