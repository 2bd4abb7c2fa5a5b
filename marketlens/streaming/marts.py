"""All eleven marts kept up to date while the six raw tables arrive as streams.

Rows of one table may come long before or after those they join.  Each micro-batch therefore
stores its rows, and beside them what they add to two joined tables: the delivered orders of known
customers and the item lines of known products.  Only orders with new rows are then put together
anew, from all their rows so far.  Two more tables carry the result from batch to batch: the rollup
rows and the weighted lines, in which the touched orders are replaced.  The marts are read off
these two.

Every batch is published as one release (see :mod:`marketlens.operators.releases`), numbered after
the batch.  A batch that runs again after a failure either finds its release and does nothing, or
starts from the one before.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.cleaning import complete_rows, distinct_by
from marketlens.operators.joins import join_customers_orders, join_products
from marketlens.operators.marts import MARTS
from marketlens.operators.model import LINE_COLUMNS, OrderModel, delivered_totals, filter_delivered
from marketlens.operators.releases import mark_released, new_release_folder, released
from marketlens.schemas import ANALYTIC_COLUMNS, INPUT_TABLES
from marketlens.session import delete_folder
from marketlens.sources.sinks import ParquetTableSink
from marketlens.streaming.runner import start
from marketlens.streaming.sources import layout_schema, stream_table

BATCH = "_batch"
ROLLUP = "_rollup_rows"
LINES = "_weighted_lines"
TOTALS = "_delivered_totals"

# Joined rows that are stored with each batch, and their columns.
KNOWN_ORDERS = "known_orders"
KNOWN_LINES = "known_lines"
STORED_COLUMNS = {
    **ANALYTIC_COLUMNS,
    KNOWN_ORDERS: ANALYTIC_COLUMNS["shop_orders"],
    KNOWN_LINES: tuple(LINE_COLUMNS),
}


@dataclass(frozen=True)
class CarriedTables:
    """What the marts are built from, in place of an order model."""

    rollup_exact: DataFrame
    delivered_totals: DataFrame
    weighted_lines: None = None


@dataclass(frozen=True)
class OrderRows:
    """The clean tables that the order model still joins once orders and lines are known."""

    payments: DataFrame
    reviews: DataFrame


class KnownOrderModel(OrderModel):
    """The order model over orders and lines that have met their customers and products."""

    def __init__(self, orders: DataFrame, lines: DataFrame, payments: DataFrame, reviews: DataFrame):
        super().__init__(OrderRows(distinct_by(payments, "order_id"), distinct_by(reviews, "order_id")))
        self.kept_orders = distinct_by(orders, "order_id")
        self.lines = distinct_by(lines, "order_id")


def arriving_rows(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One stream of all six tables: a column for each, holding the row of the table it is from."""
    streams = []
    for table in INPUT_TABLES:
        rows = stream_table(spark, f"{landing}/{table}", table, None, max_files_per_trigger)
        streams.append(rows.select(F.struct(*ANALYTIC_COLUMNS[table]).alias(table)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def _store(rows: DataFrame, batch_id: int, store: str, table: str) -> None:
    target = f"{store}/{table}/{BATCH}={batch_id}"
    rows.write.mode("overwrite").option("compression", "zstd").parquet(target)


def store_rows(batch: DataFrame, batch_id: int, store: str) -> None:
    """Write each table's rows to a folder of this batch, replacing what a failed try has left."""
    batch.persist()
    try:
        for table in INPUT_TABLES:
            _store(batch.where(F.col(table).isNotNull()).select(f"{table}.*"), batch_id, store, table)
    finally:
        batch.unpersist()


def stored_rows(spark: SparkSession, store: str, table: str, batches: str) -> DataFrame:
    """The stored rows of the batches that satisfy the condition ``batches``.

    Rows of raw tables come without those that lack a value.
    """
    types = {c.name: c.dataType.simpleString() for t in INPUT_TABLES for c in layout_schema(t)}
    schema = ", ".join(f"`{c}` {types[c]}" for c in STORED_COLUMNS[table])
    rows = spark.read.schema(f"{schema}, {BATCH} long").parquet(f"{store}/{table}")
    rows = rows.where(f"{BATCH} {batches}").drop(BATCH)
    return complete_rows(rows, table) if table in INPUT_TABLES else rows


def store_known_rows(spark: SparkSession, batch_id: int, store: str) -> None:
    """Store the orders and lines that are known since this batch.

    New orders meet all customers so far, and earlier orders the new customers; likewise lines and
    products.  Customers and products that only come again bring nothing new.
    """
    def rows(table: str, batches: str) -> DataFrame:
        return stored_rows(spark, store, table, f"{batches} {batch_id}")

    customers = rows("shop_customers", "=").join(rows("shop_customers", "<"), "customer_id", "left_anti")
    orders = join_customers_orders(rows("shop_customers", "<="), filter_delivered(rows("shop_orders", "=")))
    late = join_customers_orders(customers, filter_delivered(rows("shop_orders", "<")))
    _store(orders.unionByName(late), batch_id, store, KNOWN_ORDERS)

    columns = list(ANALYTIC_COLUMNS["products"])
    products = distinct_by(rows("products", "=").join(rows("products", "<"), columns, "left_anti"), "product_id")
    lines = join_products(rows("order_items", "="), distinct_by(rows("products", "<="), "product_id"))
    late = join_products(rows("order_items", "<"), products)
    _store(lines.unionByName(late).select(*LINE_COLUMNS), batch_id, store, KNOWN_LINES)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str, output: str) -> str | None:
    """Publish the marts with the rows of ``batch`` added; returns the release's folder.

    Returns None if the batch has been published before.
    """
    number, current = released(spark, output)
    if number > batch_id:
        return None
    store_rows(batch, batch_id, store)
    store_known_rows(spark, batch_id, store)
    parts = (KNOWN_ORDERS, KNOWN_LINES, "order_payments", "order_reviews")
    rows = [stored_rows(spark, store, table, f"<= {batch_id}") for table in parts]
    kept = []
    if current is not None:
        new = [stored_rows(spark, store, table, f"= {batch_id}").select("order_id") for table in parts]
        touched = reduce(DataFrame.unionAll, new).distinct()
        kept.append(touched)
        rows = [part.join(touched, "order_id", "left_semi") for part in rows]
    model = KnownOrderModel(*rows)
    kept += [model.delivered_orders, model.clean.payments, model.clean.reviews, model.weighted_lines]

    folder = new_release_folder(output)
    tables = ParquetTableSink(folder, "zstd")
    for df in kept:
        df.persist()
    try:
        for name, fresh in ((LINES, model.weighted_lines), (ROLLUP, model.rollup_exact)):
            if current is not None:
                earlier = ParquetTableSink(current).read(spark, name)
                fresh = earlier.join(touched, "order_id", "left_anti").unionByName(fresh)
            tables.write(name, fresh)
    finally:
        for df in kept:
            df.unpersist()
    tables.write(TOTALS, delivered_totals(tables.read(spark, LINES)))

    carried = CarriedTables(tables.read(spark, ROLLUP), tables.read(spark, TOTALS))
    for name, build in MARTS.items():
        tables.write(name, build(carried))
    mark_released(spark, output, folder, batch_id + 1)
    return folder


def start_all_marts(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps the marts under ``output`` up to date.

    Files of each raw table land in ``<landing>/<table>``.  Read the marts with
    :func:`marketlens.operators.releases.released_tables`.  A stopped or failed stream goes on
    where it was if it is started with the same folders; ``output`` and ``checkpoint`` belong
    together, so take a new pair to start over.  A release is deleted after two more have
    followed it in the same run.
    """
    ours: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = apply_batch(batch.sparkSession, batch, batch_id, f"{checkpoint}/rows", output)
        if folder:
            ours.append(folder)
        if len(ours) > 2:
            delete_folder(batch.sparkSession, ours.pop(0))

    rows = arriving_rows(spark, landing, max_files_per_trigger)
    return start(rows, f"{checkpoint}/stream", "append", batch_writer=publish, available_now=available_now)
