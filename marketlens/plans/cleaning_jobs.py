"""Jobs that read, check and clean the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import cleaning
from marketlens.operators.features import order_features
from marketlens.plans.common import ORDER_MODEL_SQL
from marketlens.schemas import INPUT_TABLES, LAYOUTS
from marketlens.session import shared_folder
from marketlens.sources import tables
from marketlens.sources.sinks import ParquetTableSink, TableSink
from marketlens.sources.tables import load_raw_tables, read_table

CLEAN_TABLE_NAMES = {
    "shop_orders": "clean_orders",
    "order_items": "clean_order_items",
    "shop_customers": "clean_customers",
    "order_payments": "clean_payments",
    "products": "clean_products",
    "order_reviews": "clean_reviews",
}


# -- readers ------------------------------------------------------------------------
def read_shop_orders(spark: SparkSession, location: str) -> DataFrame:
    """Raw orders by column name, every row as given."""
    return tables.read_shop_orders(spark, location)


def read_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Raw order items by column name with declared types."""
    return tables.read_order_items(spark, location)


def read_shop_customers(spark: SparkSession, location: str) -> DataFrame:
    """Raw customer accounts by column name."""
    return tables.read_shop_customers(spark, location)


def read_order_payments(spark: SparkSession, location: str) -> DataFrame:
    """Raw payments by column name with declared types."""
    return tables.read_order_payments(spark, location)


def read_order_reviews(spark: SparkSession, location: str) -> DataFrame:
    """Raw reviews with the score text parsed into an integer or null."""
    return tables.read_order_reviews(spark, location)


def read_products(spark: SparkSession, location: str) -> DataFrame:
    """Raw products by column name."""
    return tables.read_products(spark, location)


# -- projection and cleaning steps ----------------------------------------------------
def select_required_columns(spark: SparkSession, location: str) -> DataFrame:
    """The seven analytic columns of the raw orders, one row per raw row."""
    return cleaning.select_required_columns(
        read_table(spark, location, "shop_orders"), "shop_orders"
    )


def drop_null_rows(spark: SparkSession, location: str) -> DataFrame:
    """Projected order items without the rows that lack a value; repeats stay."""
    projected = cleaning.select_required_columns(
        read_table(spark, location, "order_items"), "order_items"
    )
    return cleaning.drop_null_rows(projected)


def drop_duplicate_rows(spark: SparkSession, location: str) -> DataFrame:
    """Projected payments with equal rows merged; nulls are kept and compare equal."""
    projected = cleaning.select_required_columns(
        read_table(spark, location, "order_payments"), "order_payments"
    )
    return cleaning.drop_duplicate_rows(projected)


def _clean(spark: SparkSession, location: str, table: str) -> DataFrame:
    return cleaning.clean_table(read_table(spark, location, table), table)


def clean_orders(spark: SparkSession, location: str) -> DataFrame:
    """Distinct complete projected order rows."""
    return _clean(spark, location, "shop_orders")


def clean_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Distinct complete projected item lines."""
    return _clean(spark, location, "order_items")


def clean_customers(spark: SparkSession, location: str) -> DataFrame:
    """Distinct non-null customer ids."""
    return _clean(spark, location, "shop_customers")


def clean_payments(spark: SparkSession, location: str) -> DataFrame:
    """Distinct complete (order, type, value) payments."""
    return _clean(spark, location, "order_payments")


def clean_products(spark: SparkSession, location: str) -> DataFrame:
    """Distinct (product, category) pairs with a category."""
    return _clean(spark, location, "products")


def clean_reviews(spark: SparkSession, location: str) -> DataFrame:
    """Distinct (order, review, integer score) triples with a usable score."""
    return _clean(spark, location, "order_reviews")


# -- reports ----------------------------------------------------------------------------
def publish_clean_tables(spark: SparkSession, location: str, sink: TableSink) -> DataFrame:
    """Write the six cleaned tables and the cleaning report beside them.

    Returns the report as read back from the sink.
    """
    raw = load_raw_tables(spark, location)
    for table in INPUT_TABLES:
        sink.write(CLEAN_TABLE_NAMES[table], cleaning.clean_table(raw.get(table), table))
    sink.write("cleaning_report", cleaning.cleaning_report(raw))
    return sink.read(spark, "cleaning_report")


def cleaning_report(spark: SparkSession, location: str) -> DataFrame:
    """Rows read, dropped as incomplete, dropped as copies and kept, per input table.

    Publishes the cleaned tables and the report under a fresh shared folder.
    """
    sink = ParquetTableSink(shared_folder(spark, "clean"))
    return publish_clean_tables(spark, location, sink)


def quarantine_rejected_rows(spark: SparkSession, location: str) -> DataFrame:
    """Raw rows dropped as incomplete, written to a quarantine table and read back."""
    sink = ParquetTableSink(shared_folder(spark, "quarantine"))
    sink.write("quarantine", cleaning.quarantine_rejected_rows(load_raw_tables(spark, location)))
    return sink.read(spark, "quarantine")


def validate_required_columns(spark: SparkSession, location: str) -> DataFrame:
    """Presence and unusable-row count of each analytic column of each input."""
    raw = {t: read_table(spark, location, t, strict=False) for t in INPUT_TABLES}
    return cleaning.validate_required_columns(raw)


# -- per-row features of the raw orders ---------------------------------------------------
def _feature(spark: SparkSession, location: str, name: str) -> DataFrame:
    raw = read_table(spark, location, "shop_orders")
    return raw.select("order_id", order_features()[name].alias(name))


def feature_order_date(spark: SparkSession, location: str) -> DataFrame:
    """Calendar day of purchase for each raw order row."""
    return _feature(spark, location, "order_date")


def feature_shipping_time(spark: SparkSession, location: str) -> DataFrame:
    """Seconds from approval to carrier handover for each raw order row."""
    return _feature(spark, location, "shipping_time")


def feature_delivery_time(spark: SparkSession, location: str) -> DataFrame:
    """Seconds from purchase to arrival for each raw order row."""
    return _feature(spark, location, "delivery_time")


def feature_approval_time(spark: SparkSession, location: str) -> DataFrame:
    """Seconds from purchase to approval for each raw order row."""
    return _feature(spark, location, "approval_time")


# DuckDB statements of the results above, over views named as the raw tables.
SELECT_REQUIRED_COLUMNS_SQL = """
SELECT customer_id, order_id, order_status, order_purchase_timestamp,
       order_delivered_customer_date, order_approved_at, order_delivered_carrier_date
FROM shop_orders"""
DROP_NULL_ROWS_SQL = """
SELECT order_id, order_item_id, product_id, price, seller_id, freight_value, shipping_limit_date
FROM order_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND seller_id IS NOT NULL
  AND freight_value IS NOT NULL AND NOT isnan(freight_value) AND shipping_limit_date IS NOT NULL"""
DROP_DUPLICATE_ROWS_SQL = """
SELECT DISTINCT order_id, payment_type, payment_value FROM order_payments"""
CLEAN_ORDERS_SQL = ORDER_MODEL_SQL + "SELECT * FROM clean_orders"
CLEAN_ORDER_ITEMS_SQL = ORDER_MODEL_SQL + "SELECT * FROM clean_items"
CLEAN_CUSTOMERS_SQL = ORDER_MODEL_SQL + "SELECT * FROM clean_customers"
CLEAN_PAYMENTS_SQL = ORDER_MODEL_SQL + "SELECT * FROM clean_payments"
CLEAN_PRODUCTS_SQL = ORDER_MODEL_SQL + "SELECT * FROM clean_products"
CLEAN_REVIEWS_SQL = ORDER_MODEL_SQL + "SELECT * FROM clean_reviews"
CLEANING_REPORT_SQL = ORDER_MODEL_SQL + """
, counted AS (
  SELECT 'shop_orders' AS table_name, count(*) AS rows_read,
         count(*) FILTER (WHERE customer_id IS NULL OR order_id IS NULL OR order_status IS NULL
           OR order_purchase_timestamp IS NULL OR order_delivered_customer_date IS NULL
           OR order_approved_at IS NULL OR order_delivered_carrier_date IS NULL) AS rows_incomplete,
         (SELECT count(*) FROM clean_orders) AS rows_kept FROM shop_orders
  UNION ALL
  SELECT 'order_items', count(*),
         count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL
           OR price IS NULL OR isnan(price) OR seller_id IS NULL OR freight_value IS NULL
           OR isnan(freight_value) OR shipping_limit_date IS NULL),
         (SELECT count(*) FROM clean_items) FROM order_items
  UNION ALL
  SELECT 'shop_customers', count(*), count(*) FILTER (WHERE customer_id IS NULL),
         (SELECT count(*) FROM clean_customers) FROM shop_customers
  UNION ALL
  SELECT 'order_payments', count(*),
         count(*) FILTER (WHERE order_id IS NULL OR payment_type IS NULL OR payment_value IS NULL
           OR isnan(payment_value)),
         (SELECT count(*) FROM clean_payments) FROM order_payments
  UNION ALL
  SELECT 'order_reviews', count(*),
         count(*) FILTER (WHERE order_id IS NULL OR review_id IS NULL OR review_score IS NULL),
         (SELECT count(*) FROM clean_reviews) FROM parsed_reviews
  UNION ALL
  SELECT 'products', count(*),
         count(*) FILTER (WHERE product_id IS NULL OR product_category_name IS NULL),
         (SELECT count(*) FROM clean_products) FROM products
)
SELECT table_name, rows_read, rows_incomplete, rows_read - rows_incomplete - rows_kept
       AS rows_duplicate, rows_kept
FROM counted"""
FEATURE_ORDER_DATE_SQL = """
SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS order_date FROM shop_orders"""
FEATURE_SHIPPING_TIME_SQL = """
SELECT order_id, date_diff('second', order_approved_at, order_delivered_carrier_date)
       AS shipping_time FROM shop_orders"""
FEATURE_DELIVERY_TIME_SQL = """
SELECT order_id, date_diff('second', order_purchase_timestamp, order_delivered_customer_date)
       AS delivery_time FROM shop_orders"""
FEATURE_APPROVAL_TIME_SQL = """
SELECT order_id, date_diff('second', order_purchase_timestamp, order_approved_at)
       AS approval_time FROM shop_orders"""
READ_SHOP_ORDERS_SQL = "SELECT * FROM shop_orders"
READ_ORDER_ITEMS_SQL = "SELECT * FROM order_items"
READ_SHOP_CUSTOMERS_SQL = "SELECT * FROM shop_customers"
READ_ORDER_PAYMENTS_SQL = "SELECT * FROM order_payments"
READ_PRODUCTS_SQL = "SELECT * FROM products"
READ_ORDER_REVIEWS_SQL = r"""
SELECT review_id, order_id,
       CASE WHEN regexp_full_match(regexp_replace(review_score, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(review_score, '^\s+|\s+$', '', 'g') AS INTEGER) END
         AS review_score,
       review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
FROM order_reviews"""
QUARANTINE_REJECTED_ROWS_SQL = ORDER_MODEL_SQL + """
, flagged AS (
  SELECT 'shop_orders' AS table_name, order_id AS record_id, list_filter([
    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN order_approved_at IS NULL THEN 'order_approved_at' END,
    CASE WHEN order_delivered_carrier_date IS NULL THEN 'order_delivered_carrier_date' END,
    CASE WHEN order_delivered_customer_date IS NULL THEN 'order_delivered_customer_date' END,
    CASE WHEN order_id IS NULL THEN 'order_id' END,
    CASE WHEN order_purchase_timestamp IS NULL THEN 'order_purchase_timestamp' END,
    CASE WHEN order_status IS NULL THEN 'order_status' END], lambda x: x IS NOT NULL) AS missing_columns
  FROM shop_orders
  UNION ALL
  SELECT 'order_items', order_id, list_filter([
    CASE WHEN freight_value IS NULL OR isnan(freight_value) THEN 'freight_value' END,
    CASE WHEN order_id IS NULL THEN 'order_id' END,
    CASE WHEN order_item_id IS NULL THEN 'order_item_id' END,
    CASE WHEN price IS NULL OR isnan(price) THEN 'price' END,
    CASE WHEN product_id IS NULL THEN 'product_id' END,
    CASE WHEN seller_id IS NULL THEN 'seller_id' END,
    CASE WHEN shipping_limit_date IS NULL THEN 'shipping_limit_date' END], lambda x: x IS NOT NULL)
  FROM order_items
  UNION ALL
  SELECT 'shop_customers', customer_id, list_filter([
    CASE WHEN customer_id IS NULL THEN 'customer_id' END], lambda x: x IS NOT NULL)
  FROM shop_customers
  UNION ALL
  SELECT 'order_payments', order_id, list_filter([
    CASE WHEN order_id IS NULL THEN 'order_id' END,
    CASE WHEN payment_type IS NULL THEN 'payment_type' END,
    CASE WHEN payment_value IS NULL OR isnan(payment_value) THEN 'payment_value' END],
    lambda x: x IS NOT NULL)
  FROM order_payments
  UNION ALL
  SELECT 'order_reviews', review_id, list_filter([
    CASE WHEN order_id IS NULL THEN 'order_id' END,
    CASE WHEN review_id IS NULL THEN 'review_id' END,
    CASE WHEN review_score IS NULL THEN 'review_score' END], lambda x: x IS NOT NULL)
  FROM parsed_reviews
  UNION ALL
  SELECT 'products', product_id, list_filter([
    CASE WHEN product_category_name IS NULL THEN 'product_category_name' END,
    CASE WHEN product_id IS NULL THEN 'product_id' END], lambda x: x IS NOT NULL)
  FROM products
)
SELECT * FROM flagged WHERE len(missing_columns) > 0"""


def _unusable_sql(table: str, column: str) -> str:
    if table == "order_reviews" and column == "review_score":
        return "review_score IS NULL"
    if LAYOUTS[table].type_of(column) == "double":
        return f"{column} IS NULL OR isnan({column})"
    return f"{column} IS NULL"


def _validate_sql() -> str:
    from marketlens.schemas import ANALYTIC_COLUMNS

    parts = []
    for table in INPUT_TABLES:
        source = "parsed_reviews" if table == "order_reviews" else table
        for column in ANALYTIC_COLUMNS[table]:
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, true AS present, "
                f"count(*) FILTER (WHERE {_unusable_sql(table, column)}) AS unusable_rows "
                f"FROM {source}"
            )
    return ORDER_MODEL_SQL + "\nUNION ALL\n".join(parts)


VALIDATE_REQUIRED_COLUMNS_SQL = _validate_sql()
