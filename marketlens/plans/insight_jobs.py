"""Jobs for the dashboard table, baskets, buyer scores, routes, review words and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import backlog, forecast, insights, star_schema
from marketlens.operators.refresh import publish
from marketlens.plans.common import ORDER_MODEL_SQL, order_model
from marketlens.session import shared_folder
from marketlens.sources.sinks import ParquetTableSink
from marketlens.sources.tables import load_raw_tables, read_shop_customers, read_table


def sales_dashboard_cube(spark: SparkSession, location: str) -> DataFrame:
    """The dashboard's one table, published under its name."""
    cube = insights.sales_dashboard_cube(order_model(spark, location), read_shop_customers(spark, location))
    return publish(spark, ParquetTableSink(shared_folder(spark, "marts")), "sales_dashboard_cube", cube)


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of products in one order, for recommendations and bundles."""
    return insights.products_bought_together(order_model(spark, location))


def customer_rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Every buyer by recency, frequency and revenue, to choose whom to win back or reward."""
    return insights.customer_rfm_scores(order_model(spark, location), read_shop_customers(spark, location))


def seller_state_flows(spark: SparkSession, location: str) -> DataFrame:
    """Delivered lines and days to delivery from each seller state to each customer state."""
    return insights.seller_state_flows(
        order_model(spark, location), read_shop_customers(spark, location), read_table(spark, location, "sellers")
    )


def review_terms(spark: SparkSession, location: str) -> DataFrame:
    """Words of review comments and how customers rate who use them."""
    return insights.review_terms(read_table(spark, location, "order_reviews"))


def category_sales_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Expected daily orders and revenue of each category in the four weeks to come."""
    return forecast.forecast_sales(forecast.daily_category_sales(order_model(spark, location)))


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Products that earn most of the revenue, the middle and the long tail."""
    return insights.product_abc_classes(order_model(spark, location))


def order_backlog_daily(spark: SparkSession, location: str) -> DataFrame:
    """Orders waiting for approval, handover and arrival at the end of each day."""
    return backlog.order_backlog_daily(read_table(spark, location, "shop_orders"))


def sales_star_schema(spark: SparkSession, location: str) -> DataFrame:
    """Facts and dimensions for dashboard tools, and how many of their rows match nothing."""
    sink = ParquetTableSink(shared_folder(spark, "star-schema"))
    return star_schema.write_star_schema(
        spark, load_raw_tables(spark, location), read_table(spark, location, "sellers"), sink
    )


SALES_DASHBOARD_CUBE_SQL = ORDER_MODEL_SQL + """
, facts AS (
  SELECT date_trunc('month', d.order_date)::DATE AS month, c.customer_state, d.product_category_name,
         d.order_id, c.customer_unique_id, d.price,
         (d.order_id, d.order_item_id, d.product_id, d.price, d.seller_id, d.freight_value, d.shipping_limit_date) AS item,
         (d.order_id, d.review_id, d.review_score) AS review, d.review_score
  FROM delivered d
  JOIN (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM shop_customers) c USING (customer_id)
), grains AS (
  SELECT * FROM facts, (SELECT unnest(range(8)) AS g)
), cells AS (
  SELECT g, CASE WHEN g & 1 > 0 THEN month END AS month, CASE WHEN g & 2 > 0 THEN customer_state END AS customer_state,
         CASE WHEN g & 4 > 0 THEN product_category_name END AS product_category_name,
         order_id, customer_unique_id, item, price, review, review_score
  FROM grains
), counted AS (
  SELECT g, month, customer_state, product_category_name, count(DISTINCT order_id) AS orders,
         count(DISTINCT customer_unique_id) AS buyers
  FROM cells GROUP BY ALL
), sold AS (
  SELECT g, month, customer_state, product_category_name, count(*) AS item_lines, sum(price::DECIMAL(18,2))::DOUBLE AS revenue
  FROM (SELECT DISTINCT g, month, customer_state, product_category_name, item, price FROM cells) GROUP BY ALL
), rated AS (
  SELECT g, month, customer_state, product_category_name, avg(review_score) AS score
  FROM (SELECT DISTINCT g, month, customer_state, product_category_name, review, review_score FROM cells) GROUP BY ALL
)
SELECT c.month, c.customer_state, c.product_category_name, orders, buyers, item_lines, revenue, score
FROM counted c
JOIN sold s ON c.g = s.g AND (c.month, c.customer_state, c.product_category_name)
  IS NOT DISTINCT FROM (s.month, s.customer_state, s.product_category_name)
JOIN rated r ON c.g = r.g AND (c.month, c.customer_state, c.product_category_name)
  IS NOT DISTINCT FROM (r.month, r.customer_state, r.product_category_name)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = ORDER_MODEL_SQL + """
, baskets AS (SELECT DISTINCT order_id, product_id FROM delivered),
alone AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY ALL)
SELECT a.product_id, b.product_id, count(*), any_value(x.orders), any_value(y.orders),
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / any_value(x.orders * y.orders)
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN alone x ON x.product_id = a.product_id JOIN alone y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""

CUSTOMER_RFM_SCORES_SQL = ORDER_MODEL_SQL + """
, kept AS (SELECT DISTINCT order_id, customer_id, order_date FROM rollup_exact),
persons AS (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers),
owned AS (
  SELECT customer_unique_id, order_id, max(order_date) AS day FROM kept JOIN persons USING (customer_id) GROUP BY ALL
), revenues AS (
  SELECT order_id, sum(price::DECIMAL(18,2)) AS revenue FROM clean_items
  WHERE product_id IN (SELECT product_id FROM clean_products) GROUP BY ALL
), stats AS (
  SELECT customer_unique_id, (SELECT max(order_date) FROM kept) - max(day) AS recency, count(*) AS orders,
         coalesce(sum(revenue), 0) AS revenue
  FROM owned LEFT JOIN revenues USING (order_id) GROUP BY ALL
)
SELECT customer_unique_id, recency::INT, orders, revenue::DOUBLE,
       1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ()
FROM stats"""

SELLER_STATE_FLOWS_SQL = ORDER_MODEL_SQL + """
, routed AS (
  SELECT DISTINCT s.seller_state, c.customer_state, d.order_id, d.delivery_time, d.order_item_id, d.product_id,
         d.price, d.seller_id, d.freight_value, d.shipping_limit_date
  FROM delivered d JOIN sellers s USING (seller_id) JOIN shop_customers c USING (customer_id)
  WHERE s.seller_state IS NOT NULL
), lines AS (
  SELECT seller_state, customer_state, count(*) AS item_lines
  FROM (SELECT DISTINCT * EXCLUDE (delivery_time) FROM routed) GROUP BY ALL
), times AS (
  SELECT seller_state, customer_state, avg(delivery_time / 86400) AS days
  FROM (SELECT DISTINCT seller_state, customer_state, order_id, delivery_time FROM routed) GROUP BY ALL
)
SELECT seller_state, customer_state, item_lines, days FROM lines JOIN times USING (seller_state, customer_state)"""

REVIEW_TERMS_SQL = ORDER_MODEL_SQL + r"""
, comments AS (
  SELECT r.order_id, r.review_id, p.review_score,
         unnest(regexp_extract_all(lower(concat_ws(chr(10), review_comment_title, review_comment_message)), '[\p{L}\p{M}]+')) AS term
  FROM order_reviews r JOIN (
    SELECT DISTINCT order_id, review_id, review_score AS raw,
      CASE WHEN regexp_full_match(regexp_replace(review_score, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
           THEN TRY_CAST(regexp_replace(review_score, '^\s+|\s+$', '', 'g') AS INTEGER) END AS review_score
    FROM order_reviews) p ON p.order_id = r.order_id AND p.review_id = r.review_id AND p.raw = r.review_score
  WHERE p.review_score IS NOT NULL
)
SELECT term, count(*), avg(review_score)
FROM (SELECT DISTINCT * FROM comments) GROUP BY term"""


PRODUCT_ABC_CLASSES_SQL = ORDER_MODEL_SQL + """
, earned AS (
  SELECT product_id, sum(price::DECIMAL(18,2)) AS revenue FROM clean_items
  WHERE product_id IN (SELECT product_id FROM clean_products) AND order_id IN (SELECT order_id FROM rollup_exact)
  GROUP BY ALL
), ranked AS (
  SELECT *, coalesce(sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                     - sum(revenue) OVER (PARTITION BY revenue), 0) AS above, sum(revenue) OVER () AS total
  FROM earned
)
SELECT product_id, revenue::DOUBLE, above::DOUBLE,
       CASE WHEN above * 100 < total * 80 THEN 'A' WHEN above * 100 < total * 95 THEN 'B' ELSE 'C' END
FROM ranked"""

ORDER_BACKLOG_DAILY_SQL = """
WITH orders AS (
  SELECT order_id, min(order_purchase_timestamp)::DATE AS p, min(order_approved_at)::DATE AS a,
         min(order_delivered_carrier_date)::DATE AS h, min(order_delivered_customer_date)::DATE AS c
  FROM shop_orders GROUP BY order_id
  HAVING NOT bool_or(lower(trim(order_status)) IN ('canceled', 'unavailable'))
    AND NOT (bool_or(lower(trim(order_status)) = 'delivered') AND count(order_delivered_customer_date) = 0)
), days AS (
  SELECT unnest(generate_series(min(least(p, a, h, c)), max(greatest(p, a, h, c)), INTERVAL 1 DAY))::DATE AS day FROM orders
), standing AS (
  SELECT day, CASE WHEN c <= day THEN 4 WHEN h <= day THEN 3 WHEN a <= day THEN 2 WHEN p <= day THEN 1 END AS step
  FROM days, orders
)
SELECT day, count(*) FILTER (step = 1), count(*) FILTER (step = 2), count(*) FILTER (step = 3)
FROM standing GROUP BY day"""

SALES_STAR_SCHEMA_SQL = """
WITH current AS (
  SELECT order_id, customer_id, order_purchase_timestamp FROM shop_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
    list_position(['created', 'approved', 'invoiced', 'processing', 'shipped', 'unavailable', 'canceled', 'delivered'],
                  lower(trim(order_status))) DESC NULLS LAST,
    (order_purchase_timestamp IS NOT NULL)::INT + (order_approved_at IS NOT NULL)::INT
      + (order_delivered_carrier_date IS NOT NULL)::INT + (order_delivered_customer_date IS NOT NULL)::INT DESC,
    order_estimated_delivery_date DESC NULLS LAST, customer_id) = 1
), orders AS (
  SELECT order_id, customer_id IN (SELECT customer_id FROM shop_customers) AS customer, order_purchase_timestamp IS NOT NULL AS day
  FROM current
), facts AS (
  SELECT 'fact_items' AS name, order_id, product_id, seller_id FROM (SELECT DISTINCT * FROM order_items)
  UNION ALL SELECT 'fact_payments', order_id, NULL, NULL FROM (SELECT DISTINCT * FROM order_payments)
  UNION ALL SELECT 'fact_reviews', order_id, NULL, NULL FROM (SELECT DISTINCT * FROM order_reviews)
)
SELECT 'dim_customer', count(DISTINCT customer_id) + 1, NULL, NULL, NULL, NULL FROM shop_customers
UNION ALL SELECT 'dim_product', count(DISTINCT product_id) + 1, NULL, NULL, NULL, NULL FROM products
UNION ALL SELECT 'dim_seller', count(DISTINCT seller_id) + 1, NULL, NULL, NULL, NULL FROM sellers
UNION ALL SELECT 'dim_date', max(order_purchase_timestamp)::DATE - min(order_purchase_timestamp)::DATE + 2, NULL, NULL, NULL, NULL
FROM shop_orders
UNION ALL SELECT 'fact_orders', count(*), count(*) FILTER (customer IS NOT TRUE), count(*) FILTER (NOT day), NULL, NULL FROM orders
UNION ALL
SELECT name, count(*), count(*) FILTER (customer IS NOT TRUE), count(*) FILTER (day IS NOT TRUE),
       CASE WHEN name = 'fact_items' THEN count(*) FILTER (product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) END,
       CASE WHEN name = 'fact_items' THEN count(*) FILTER (seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) END
FROM facts LEFT JOIN orders USING (order_id) GROUP BY name"""
