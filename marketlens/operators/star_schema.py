"""The raw tables as facts and dimensions that join freely.

Every id occurs once in its dimension, and every fact row has a key that is there: ``unknown``
where the id matches nothing.  So a join of a fact with its dimensions keeps each row once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.snapshots import SNAPSHOT_COLUMNS, snapshot_order
from marketlens.sources.sinks import TableSink
from marketlens.sources.tables import RawTables

UNKNOWN = "unknown"
KEYS = {"customers": "customer_key", "dates": "date_key", "products": "product_key", "sellers": "seller_key"}


def dimension(rows: DataFrame, id_column: str, key: str) -> DataFrame:
    """One row for each id, the one that sorts first if several differ, and one for ``unknown``."""
    values = [c for c in rows.columns if c != id_column]
    picked = rows.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.min(F.struct(*values)).alias("row"))
    known = picked.select(F.col(id_column).alias(key), "row.*")
    unknown = rows.sparkSession.createDataFrame([(UNKNOWN,)], f"{key} string")
    return known.unionByName(unknown, allowMissingColumns=True)


def date_dimension(orders: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last purchase, and ``unknown``."""
    day = F.to_date("order_purchase_timestamp")
    span = orders.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        F.col("day").cast("string").alias("date_key"),
        "day",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        (F.weekday("day") + 1).alias("weekday"),
    )
    unknown = orders.sparkSession.createDataFrame([(UNKNOWN,)], "date_key string")
    return days.unionByName(unknown, allowMissingColumns=True)


def current_orders(orders: DataFrame) -> DataFrame:
    """The most advanced snapshot of each order; ties go to the smallest customer_id."""
    rank, filled, estimated = snapshot_order()
    latest = F.coalesce(-F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), estimated), F.lit(2**62))
    values = [c for c in SNAPSHOT_COLUMNS if c != "order_id"]
    first = F.min(F.struct((-rank).alias("_rank"), (-filled).alias("_filled"), latest.alias("_latest"), *values))
    picked = orders.where("order_id is not null").groupBy("order_id").agg(first.alias("row"))
    return picked.select("order_id", *[F.col(f"row.{c}") for c in values])


def _linked(facts: DataFrame, key: str, known: DataFrame, id_column: str) -> DataFrame:
    """``facts`` with ``key``: its id if the dimension has it, else ``unknown``."""
    found = facts.join(known.select(F.col(key), F.col(key).alias("_id")), F.col(id_column) == F.col("_id"), "left")
    return found.withColumn(key, F.coalesce("_id", F.lit(UNKNOWN))).drop("_id")


def write_star_schema(spark: SparkSession, raw: RawTables, sellers: DataFrame, sink: TableSink) -> DataFrame:
    """Write four dimensions and four facts to ``sink``.

    Facts hold each order once, in its current state, and each distinct item, payment and review
    row, whatever the order's status.  Returns for each table its rows and how many have an
    unknown customer, date, product and seller; null where the table has no such key.
    """
    dimensions = {
        "dim_customer": dimension(raw.shop_customers, "customer_id", "customer_key"),
        "dim_date": date_dimension(raw.shop_orders),
        "dim_product": dimension(raw.products, "product_id", "product_key"),
        "dim_seller": dimension(sellers, "seller_id", "seller_key"),
    }
    for name, table in dimensions.items():
        sink.write(name, table)
    known = {name: sink.read(spark, name) for name in dimensions}

    orders = _linked(current_orders(raw.shop_orders), "customer_key", known["dim_customer"], "customer_id")
    day = F.coalesce(F.to_date("order_purchase_timestamp").cast("string"), F.lit(UNKNOWN))
    sink.write("fact_orders", orders.withColumn("date_key", day))
    keys = sink.read(spark, "fact_orders").select(F.col("order_id").alias("_order"), "customer_key", "date_key")

    def of_order(rows: DataFrame) -> DataFrame:
        linked = rows.dropDuplicates().join(keys, F.col("order_id") == F.col("_order"), "left").drop("_order")
        return linked.fillna(UNKNOWN, ["customer_key", "date_key"])

    items = _linked(of_order(raw.order_items), "product_key", known["dim_product"], "product_id")
    sink.write("fact_items", _linked(items, "seller_key", known["dim_seller"], "seller_id"))
    sink.write("fact_payments", of_order(raw.order_payments))
    sink.write("fact_reviews", of_order(raw.order_reviews))

    counted = None
    for name in [*dimensions, "fact_orders", "fact_items", "fact_payments", "fact_reviews"]:
        table = sink.read(spark, name)
        row = table.agg(F.count("*").alias("row_count"), *[_unknown(table, name, k).alias(f"unknown_{what}") for what, k in KEYS.items()])
        row = row.select(F.lit(name).alias("table_name"), "*")
        counted = row if counted is None else counted.union(row)
    return counted


def _unknown(table: DataFrame, name: str, key: str) -> Column:
    if name.startswith("dim_") or key not in table.columns:
        return F.max(F.lit(None).cast("long"))
    return F.count_if(F.col(key) == UNKNOWN)
