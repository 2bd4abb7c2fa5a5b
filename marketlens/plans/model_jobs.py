"""Jobs exposing the shared model tables: joins, features, rollup and marts.

Each of the eleven mart jobs publishes its table under its own name (in a fresh
shared folder) and returns what the table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.time import delay_flag
from marketlens.operators import marts
from marketlens.operators.features import add_order_features as with_order_features
from marketlens.operators.refresh import publish
from marketlens.plans.common import ORDER_MODEL_SQL, cents_sql, half_up_sql, order_model
from marketlens.session import shared_folder
from marketlens.sources.sinks import ParquetTableSink


def join_customers_orders(spark: SparkSession, location: str) -> DataFrame:
    """Clean orders of known clean customers."""
    return order_model(spark, location).kept_orders


def join_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Kept orders expanded into their clean item lines."""
    return order_model(spark, location).order_lines


def join_products(spark: SparkSession, location: str) -> DataFrame:
    """Order item rows with the product category."""
    return order_model(spark, location).categorised_lines


def join_payments(spark: SparkSession, location: str) -> DataFrame:
    """Order item rows repeated for each clean payment of the order."""
    return order_model(spark, location).paid_lines


def join_reviews(spark: SparkSession, location: str) -> DataFrame:
    """Rows repeated for each clean review of the order."""
    return order_model(spark, location).reviewed_lines


def enriched_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """The wide table: order × item × category × payment × review, with features."""
    return order_model(spark, location).enriched


def filter_delivered(spark: SparkSession, location: str) -> DataFrame:
    """Enriched rows with status exactly ``delivered``."""
    return order_model(spark, location).delivered


def add_order_features(spark: SparkSession, location: str) -> DataFrame:
    """Clean orders with purchase date and three durations in seconds."""
    return with_order_features(order_model(spark, location).clean.orders)


def order_rollup(spark: SparkSession, location: str) -> DataFrame:
    """One row per delivered order row, review score and payment."""
    return order_model(spark, location).rollup


def feature_delay_flag(spark: SparkSession, location: str) -> DataFrame:
    """Carrier delay flag of each rollup row, with the two compared timestamps."""
    return order_model(spark, location).rollup_exact.select(
        "order_id",
        "order_delivered_carrier_date",
        "shipping_limit_date",
        delay_flag("order_delivered_carrier_date", "shipping_limit_date").alias("delay_flag"),
    )


def _published(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    """Publish ``mart`` as table ``name`` under a fresh shared folder; return its rows."""
    table = publish(spark, ParquetTableSink(shared_folder(spark, "marts")), name, mart)
    # Daily sales are read back in date order, as they were written.
    return table.orderBy("order_date") if name == "fact_sales_daily" else table


def fact_sales_daily(spark: SparkSession, location: str) -> DataFrame:
    """Daily sales mart, in date order."""
    mart = marts.fact_sales_daily(order_model(spark, location).rollup_exact)
    return _published(spark, "fact_sales_daily", mart)


def customer_analytics(spark: SparkSession, location: str) -> DataFrame:
    """Customer mart: rollup rows and mean review score per account."""
    mart = marts.customer_analytics(order_model(spark, location).rollup_exact)
    return _published(spark, "customer_analytics", mart)


def product_performance(spark: SparkSession, location: str) -> DataFrame:
    """Product mart: delivered rows, mean price and mean score per product."""
    mart = marts.product_performance(order_model(spark, location).weighted_lines)
    return _published(spark, "product_performance", mart)


def delivery_performance(spark: SparkSession, location: str) -> DataFrame:
    """Delivery mart: minutes to delivery and carrier delay flag per rollup row."""
    mart = marts.delivery_performance(order_model(spark, location).rollup_exact)
    return _published(spark, "delivery_performance", mart)


def review_insights(spark: SparkSession, location: str) -> DataFrame:
    """Review mart: rollup rows and mean delivery minutes per score."""
    mart = marts.review_insights(order_model(spark, location).rollup_exact)
    return _published(spark, "review_insights", mart)


def payment_analytics(spark: SparkSession, location: str) -> DataFrame:
    """Payment mart: rows, billed, paid and mean payment per payment type."""
    mart = marts.payment_analytics(order_model(spark, location).rollup_exact)
    return _published(spark, "payment_analytics", mart)


def order_payment_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Payment breakdown mart: order, type and value per rollup row."""
    mart = marts.order_payment_breakdown(order_model(spark, location).rollup_exact)
    return _published(spark, "order_payment_breakdown", mart)


def product_category_performance(spark: SparkSession, location: str) -> DataFrame:
    """Category mart: price total, delivered rows and mean price per category."""
    mart = marts.product_category_performance(order_model(spark, location).weighted_lines)
    return _published(spark, "product_category_performance", mart)


def seller_performance(spark: SparkSession, location: str) -> DataFrame:
    """Seller mart: delivered rows, revenue, mean delivery minutes, mean rating."""
    mart = marts.seller_performance(order_model(spark, location).weighted_lines)
    return _published(spark, "seller_performance", mart)


def shipping_cost_analysis(spark: SparkSession, location: str) -> DataFrame:
    """Freight mart: mean freight, mean price and freight share per category."""
    mart = marts.shipping_cost_analysis(order_model(spark, location).weighted_lines)
    return _published(spark, "shipping_cost_analysis", mart)


def order_fulfillment_analysis(spark: SparkSession, location: str) -> DataFrame:
    """Fulfilment mart: approval, shipping and delivery minutes per rollup row."""
    mart = marts.order_fulfillment_analysis(order_model(spark, location).rollup_exact)
    return _published(spark, "order_fulfillment_analysis", mart)


# DuckDB statements stating each result from its definition, over views named
# as the raw tables (see ORDER_MODEL_SQL).
KEPT_ORDERS_SQL = ORDER_MODEL_SQL + "SELECT * FROM kept_orders"
ORDER_LINES_SQL = ORDER_MODEL_SQL + """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       o.order_delivered_customer_date, o.order_approved_at, o.order_delivered_carrier_date,
       i.order_item_id, i.product_id, i.price, i.seller_id, i.freight_value, i.shipping_limit_date
FROM kept_orders o JOIN clean_items i ON i.order_id = o.order_id"""
CATEGORISED_LINES_SQL = ORDER_MODEL_SQL + """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       o.order_delivered_customer_date, o.order_approved_at, o.order_delivered_carrier_date,
       i.order_item_id, i.product_id, i.price, i.seller_id, i.freight_value, i.shipping_limit_date,
       p.product_category_name
FROM kept_orders o JOIN clean_items i ON i.order_id = o.order_id
JOIN clean_products p ON p.product_id = i.product_id"""
PAID_LINES_SQL = ORDER_MODEL_SQL + """
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       order_delivered_customer_date, order_approved_at, order_delivered_carrier_date,
       order_item_id, product_id, price, seller_id, freight_value, shipping_limit_date,
       product_category_name, payment_type, payment_value
FROM (
  SELECT o.*, i.order_item_id, i.product_id, i.price, i.seller_id, i.freight_value,
         i.shipping_limit_date, p.product_category_name, y.payment_type, y.payment_value
  FROM kept_orders o JOIN clean_items i ON i.order_id = o.order_id
  JOIN clean_products p ON p.product_id = i.product_id
  JOIN clean_payments y ON y.order_id = o.order_id) t"""
REVIEWED_LINES_SQL = ORDER_MODEL_SQL + """
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       order_delivered_customer_date, order_approved_at, order_delivered_carrier_date,
       order_item_id, product_id, price, seller_id, freight_value, shipping_limit_date,
       product_category_name, payment_type, payment_value, review_id, review_score
FROM enriched"""
ENRICHED_SQL = ORDER_MODEL_SQL + "SELECT * FROM enriched"
DELIVERED_SQL = ORDER_MODEL_SQL + "SELECT * FROM delivered"
ORDER_FEATURES_SQL = ORDER_MODEL_SQL + """
SELECT *, CAST(order_purchase_timestamp AS DATE) AS order_date,
       date_diff('second', order_approved_at, order_delivered_carrier_date) AS shipping_time,
       date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS delivery_time,
       date_diff('second', order_purchase_timestamp, order_approved_at) AS approval_time
FROM clean_orders"""
ORDER_ROLLUP_SQL = ORDER_MODEL_SQL + """
SELECT * EXCLUDE (total_order_price, total_fre_value, shipping_limit_date),
       CAST(round(total_order_price, 3) AS DOUBLE) AS total_order_price,
       CAST(round(total_fre_value, 3) AS DOUBLE) AS total_fre_value,
       shipping_limit_date
FROM rollup_exact"""
DELAY_FLAG_SQL = ORDER_MODEL_SQL + """
SELECT order_id, order_delivered_carrier_date, shipping_limit_date,
       CASE WHEN order_delivered_carrier_date > shipping_limit_date THEN 'delayed'
            ELSE 'on time' END AS delay_flag
FROM rollup_exact"""
FACT_SALES_DAILY_SQL = ORDER_MODEL_SQL + f"""
SELECT order_date, count(*) AS total_orders,
       CAST(round(sum(total_order_price), 3) AS DOUBLE) AS total_revenue,
       {half_up_sql(cents_sql("sum(total_order_price)"), "count(*)", 3, 2)} AS average_order_value
FROM rollup_exact GROUP BY order_date ORDER BY order_date"""
CUSTOMER_ANALYTICS_SQL = ORDER_MODEL_SQL + """
SELECT customer_id, count(*) AS total_orders, avg(review_score) AS average_review_score
FROM rollup_exact GROUP BY customer_id"""
PRODUCT_PERFORMANCE_SQL = ORDER_MODEL_SQL + f"""
SELECT product_id, count(*) AS total_sales,
       {half_up_sql(cents_sql("sum(CAST(price AS DECIMAL(18,2)))"), "count(*)", 3, 2)} AS average_price,
       {half_up_sql("sum(review_score)", "count(*)", 3)} AS average_reviews
FROM delivered GROUP BY product_id"""
DELIVERY_PERFORMANCE_SQL = ORDER_MODEL_SQL + """
SELECT order_id, delivery_time / 60 AS delivery_time_minutes,
       CASE WHEN order_delivered_carrier_date > shipping_limit_date THEN 'delayed'
            ELSE 'on time' END AS delay_flag
FROM rollup_exact"""
REVIEW_INSIGHTS_SQL = ORDER_MODEL_SQL + """
SELECT review_score, count(*) AS total_orders, avg(delivery_time) / 60 AS average_delivery_time
FROM rollup_exact GROUP BY review_score"""
PAYMENT_ANALYTICS_SQL = ORDER_MODEL_SQL + f"""
SELECT payment_type, count(*) AS total_transactions,
       CAST(round(sum(total_order_price + total_fre_value), 3) AS DOUBLE) AS total_billed,
       CAST(round(sum(CAST(payment_value AS DECIMAL(18,2))), 3) AS DOUBLE) AS total_payment,
       {half_up_sql(cents_sql("sum(CAST(payment_value AS DECIMAL(18,2)))"), "count(*)", 3, 2)}
         AS avg_payment_value
FROM rollup_exact GROUP BY payment_type"""
ORDER_PAYMENT_BREAKDOWN_SQL = ORDER_MODEL_SQL + """
SELECT order_id, payment_type, payment_value FROM rollup_exact"""
PRODUCT_CATEGORY_PERFORMANCE_SQL = ORDER_MODEL_SQL + f"""
SELECT product_category_name,
       CAST(round(sum(CAST(price AS DECIMAL(18,2))), 3) AS DOUBLE) AS total_sales,
       count(*) AS total_orders,
       {half_up_sql(cents_sql("sum(CAST(price AS DECIMAL(18,2)))"), "count(*)", 3, 2)} AS average_price
FROM delivered GROUP BY product_category_name"""
SELLER_PERFORMANCE_SQL = ORDER_MODEL_SQL + f"""
SELECT seller_id, count(*) AS total_orders,
       CAST(round(sum(CAST(price AS DECIMAL(18,2))), 3) AS DOUBLE) AS total_revenue,
       avg(delivery_time) / 60 AS avg_delivery_time,
       {half_up_sql("sum(review_score)", "count(*)", 2)} AS avg_rating
FROM delivered GROUP BY seller_id"""
SHIPPING_COST_ANALYSIS_SQL = ORDER_MODEL_SQL + f"""
SELECT product_category_name,
       {half_up_sql(cents_sql("sum(CAST(freight_value AS DECIMAL(18,2)))"), "count(*)", 3, 2)} AS avg_freight,
       {half_up_sql(cents_sql("sum(CAST(price AS DECIMAL(18,2)))"), "count(*)", 3, 2)} AS avg_price,
       {half_up_sql("100 * " + cents_sql("sum(CAST(freight_value AS DECIMAL(18,2)))"),
                    cents_sql("sum(CAST(price AS DECIMAL(18,2)))"), 2)} AS freight_percentage
FROM delivered GROUP BY product_category_name"""
ORDER_FULFILLMENT_ANALYSIS_SQL = ORDER_MODEL_SQL + """
SELECT order_id, approval_time / 60 AS approval_time_minutes,
       shipping_time / 60 AS shipping_time_minutes, delivery_time / 60 AS delivery_time_minutes
FROM rollup_exact"""
