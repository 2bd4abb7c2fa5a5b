"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from marketlens.operators.model import OrderModel
from marketlens.sources.tables import load_raw_tables


def order_model(spark: SparkSession, location: str, fmt: str = "parquet") -> OrderModel:
    """Read the six raw tables under ``location`` and build the order model."""
    return OrderModel.from_raw(load_raw_tables(spark, location, fmt))


def half_up_sql(numerator: str, denominator: str, places: int, numerator_scale: int = 0) -> str:
    """DuckDB text of ``numerator / 10^numerator_scale / denominator`` rounded half up.

    Both operands must be exact integers (counts, or amounts in cents with
    ``numerator_scale=2``); rounding is half away from zero.
    """
    unit = 10**places
    scale = 10**numerator_scale
    num = f"CAST({numerator} AS HUGEINT)"
    den = f"CAST({denominator} AS HUGEINT)"
    return (
        f"(CASE WHEN {den} = 0 THEN NULL ELSE "
        f"CAST((CASE WHEN {num} < 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs({num}) * {unit} + {den} * {scale}) // (2 * {den} * {scale})) AS DOUBLE)"
        f" / {unit} END)"
    )


def cents_sql(expr: str) -> str:
    """DuckDB text of an exact amount (decimal) in whole cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


# DuckDB statement prefix over views named as the raw tables: the cleaned
# tables, kept orders, enriched rows (the full join fan-out), delivered rows and
# rollup rows, written literally from their definitions.
ORDER_MODEL_SQL = r"""
WITH clean_orders AS (
  SELECT DISTINCT customer_id, order_id, order_status, order_purchase_timestamp,
         order_delivered_customer_date, order_approved_at, order_delivered_carrier_date
  FROM shop_orders
  WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_status IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
    AND order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
), clean_items AS (
  SELECT DISTINCT order_id, order_item_id, product_id, price, seller_id, freight_value,
         shipping_limit_date
  FROM order_items
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND seller_id IS NOT NULL
    AND freight_value IS NOT NULL AND NOT isnan(freight_value)
    AND shipping_limit_date IS NOT NULL
), clean_customers AS (
  SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL
), clean_payments AS (
  SELECT DISTINCT order_id, payment_type, payment_value FROM order_payments
  WHERE order_id IS NOT NULL AND payment_type IS NOT NULL AND payment_value IS NOT NULL
    AND NOT isnan(payment_value)
), clean_products AS (
  SELECT DISTINCT product_id, product_category_name FROM products
  WHERE product_id IS NOT NULL AND product_category_name IS NOT NULL
), parsed_reviews AS (
  SELECT order_id, review_id,
         CASE WHEN regexp_full_match(regexp_replace(review_score, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(review_score, '^\s+|\s+$', '', 'g') AS INTEGER) END
           AS review_score
  FROM order_reviews
), clean_reviews AS (
  SELECT DISTINCT order_id, review_id, review_score FROM parsed_reviews
  WHERE order_id IS NOT NULL AND review_id IS NOT NULL AND review_score IS NOT NULL
), kept_orders AS (
  SELECT * FROM clean_orders WHERE customer_id IN (SELECT customer_id FROM clean_customers)
), enriched AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
         o.order_delivered_customer_date, o.order_approved_at, o.order_delivered_carrier_date,
         i.order_item_id, i.product_id, i.price, i.seller_id, i.freight_value,
         i.shipping_limit_date, p.product_category_name, y.payment_type, y.payment_value,
         r.review_id, r.review_score,
         CAST(o.order_purchase_timestamp AS DATE) AS order_date,
         date_diff('second', o.order_approved_at, o.order_delivered_carrier_date) AS shipping_time,
         date_diff('second', o.order_purchase_timestamp, o.order_delivered_customer_date) AS delivery_time,
         date_diff('second', o.order_purchase_timestamp, o.order_approved_at) AS approval_time
  FROM kept_orders o
  JOIN clean_items i ON i.order_id = o.order_id
  JOIN clean_products p ON p.product_id = i.product_id
  JOIN clean_payments y ON y.order_id = o.order_id
  JOIN clean_reviews r ON r.order_id = o.order_id
), delivered AS (
  SELECT * FROM enriched WHERE order_status = 'delivered'
), rollup_exact AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp,
         order_delivered_customer_date, order_approved_at, order_delivered_carrier_date,
         order_date, shipping_time, delivery_time, approval_time,
         review_score, payment_type, payment_value,
         sum(CAST(price AS DECIMAL(18,2))) AS total_order_price,
         sum(CAST(freight_value AS DECIMAL(18,2))) AS total_fre_value,
         max(shipping_limit_date) AS shipping_limit_date
  FROM delivered
  GROUP BY ALL
)
"""
