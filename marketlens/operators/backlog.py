"""How many orders wait at each step, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.snapshots import MILESTONES

WAITING = ["awaiting_approval", "awaiting_handover", "in_transit"]


def order_backlog_daily(orders: DataFrame) -> DataFrame:
    """Orders that wait for approval, handover and arrival at the end of each day.

    An order stands at the furthest milestone it has reached by then, whatever earlier ones say.
    Each milestone is the earliest of all the order's rows.  Canceled and unavailable orders are
    left out, and so are delivered ones without an arrival, since nobody knows how long they
    waited.  Every order adds one on the day it comes to a step and takes it back on the day it
    moves on, so the work doesn't depend on how long orders wait.
    """
    status = F.lower(F.trim("order_status"))
    steps = [F.min(F.to_date(m)).alias(m) for m in MILESTONES]
    per_order = orders.groupBy("order_id").agg(
        *steps,
        F.max(F.coalesce(status.isin("canceled", "unavailable"), F.lit(False))).alias("ended"),
        F.max(F.coalesce(status == "delivered", F.lit(False))).alias("delivered"),
    )
    arrival = F.col(MILESTONES[-1])
    per_order = per_order.where(~F.col("ended") & ~(F.col("delivered") & arrival.isNull()))
    changes = []
    for i, name in enumerate(WAITING):
        reached, later = F.col(MILESTONES[i]), [F.col(m) for m in MILESTONES[i + 1 :]]
        left = F.least(*later) if len(later) > 1 else later[0]
        waits = reached.isNotNull() & (left.isNull() | (reached < left))
        changes += [
            F.when(waits, F.struct(reached.alias("day"), F.lit(name).alias("step"), F.lit(1).alias("change"))),
            F.when(waits & left.isNotNull(), F.struct(left.alias("day"), F.lit(name).alias("step"), F.lit(-1).alias("change"))),
        ]
    changed = per_order.select(F.inline(F.array_compact(F.array(*changes))))
    daily = changed.groupBy("day").agg(*[
        F.sum(F.when(F.col("step") == name, F.col("change")).otherwise(0)).alias(name) for name in WAITING
    ])
    first, last = F.least(*[F.min(m) for m in MILESTONES]), F.greatest(*[F.max(m) for m in MILESTONES])
    calendar = per_order.agg(first.alias("first"), last.alias("last")).where("first is not null")
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")  # one row a day, so a single task is enough
    return calendar.join(daily, "day", "left").select(
        "day", *[F.sum(F.coalesce(name, F.lit(0))).over(so_far).cast("long").alias(name) for name in WAITING]
    )
