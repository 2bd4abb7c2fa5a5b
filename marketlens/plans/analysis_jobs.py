"""Jobs for the true-grain marts, translated marts, reports and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import audit, grain, reports
from marketlens.operators.refresh import refresh_all_marts
from marketlens.plans.common import ORDER_MODEL_SQL, cents_sql, half_up_sql, order_model
from marketlens.session import shared_folder
from marketlens.sources.sinks import ParquetTableSink
from marketlens.sources.tables import read_category_names, read_shop_customers, read_shop_orders


def sales_daily_order_grain(spark: SparkSession, location: str) -> DataFrame:
    """Daily sales counting each kept order and line once."""
    return grain.sales_daily_order_grain(order_model(spark, location))


def product_performance_item_grain(spark: SparkSession, location: str) -> DataFrame:
    """Per product: lines, orders, mean price and mean review, each counted once."""
    return grain.product_performance_item_grain(order_model(spark, location))


def seller_performance_item_grain(spark: SparkSession, location: str) -> DataFrame:
    """Seller scorecard at true grain."""
    return grain.seller_performance_item_grain(order_model(spark, location))


def payment_analytics_order_grain(spark: SparkSession, location: str) -> DataFrame:
    """Per payment type: each clean payment of a kept order once."""
    return grain.payment_analytics_order_grain(order_model(spark, location))


def customer_analytics_person_grain(spark: SparkSession, location: str) -> DataFrame:
    """Per person behind the accounts: accounts, orders, revenue, mean score."""
    return grain.customer_analytics_person_grain(
        order_model(spark, location), read_shop_customers(spark, location)
    )


def seller_scorecard_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Per seller and purchase month: lines, orders, revenue, delays and rating."""
    return grain.seller_scorecard_monthly(order_model(spark, location))


def repeat_customer_rate(spark: SparkSession, location: str) -> DataFrame:
    """Per first-purchase month: persons and those with a second order within 90 days."""
    return grain.repeat_customer_rate(
        order_model(spark, location), read_shop_customers(spark, location)
    )


def seller_delay_rate(spark: SparkSession, location: str) -> DataFrame:
    """Per seller: share of lines handed to the carrier after their limit."""
    return grain.seller_delay_rate(order_model(spark, location))


def category_performance_english(spark: SparkSession, location: str) -> DataFrame:
    """Category mart with English category names."""
    return reports.category_performance_english(
        order_model(spark, location), read_category_names(spark, location)
    )


def shipping_cost_analysis_english(spark: SparkSession, location: str) -> DataFrame:
    """Freight mart with English category names."""
    return reports.shipping_cost_analysis_english(
        order_model(spark, location), read_category_names(spark, location)
    )


def monthly_category_sales(spark: SparkSession, location: str) -> DataFrame:
    """Delivered sales per purchase month and category, at true item grain."""
    return reports.monthly_category_sales(
        order_model(spark, location), read_category_names(spark, location)
    )


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Per kept order: billed (items plus freight) against paid, with a status."""
    from marketlens.sources.tables import read_order_payments

    return reports.payment_reconciliation(
        order_model(spark, location), read_order_payments(spark, location)
    )


def delivery_time_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Per customer state: kept orders, mean and approximate quantiles of delivery days."""
    return reports.delivery_time_by_state(
        order_model(spark, location), read_shop_customers(spark, location)
    )


def review_score_by_delay_flag(spark: SparkSession, location: str) -> DataFrame:
    """Rollup rows and mean delivery minutes per delay flag and score."""
    return reports.review_score_by_delay_flag(order_model(spark, location))


def top_sellers_by_revenue(spark: SparkSession, location: str) -> DataFrame:
    """The ten sellers with the highest revenue, ranked."""
    return reports.top_sellers_by_revenue(order_model(spark, location))


def cumulative_daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Daily revenue with its running total."""
    return reports.cumulative_daily_revenue(order_model(spark, location))


def approx_distinct_customers_daily(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct accounts and orders per purchase day."""
    return reports.approx_distinct_customers_daily(order_model(spark, location))


def approx_distinct_orders_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct delivered orders and sellers per category."""
    return reports.approx_distinct_orders_by_category(order_model(spark, location))


def approx_delivery_time_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per category."""
    return reports.approx_delivery_time_quantiles(order_model(spark, location))


def mart_consistency_check(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the marts into a fresh folder, then check the four consistency laws."""
    model = order_model(spark, location)
    sink = ParquetTableSink(shared_folder(spark, "marts"))
    refresh_all_marts(spark, model, sink)
    return audit.mart_consistency_check(model, spark, sink)


def orphan_orders_report(spark: SparkSession, location: str) -> DataFrame:
    """Delivered orders that appear in no mart, with the first reason."""
    return audit.orphan_orders_report(order_model(spark, location), read_shop_orders(spark, location))


def fanout_grain_audit(spark: SparkSession, location: str) -> DataFrame:
    """Per rollup order: rows the joins made against its true lines and price."""
    return audit.fanout_grain_audit(order_model(spark, location))


# DuckDB statements of the exact results above, over views named as the raw
# tables; they follow the definitions literally from the enriched rows.
GRAIN_SQL = ORDER_MODEL_SQL + """
, kept AS (SELECT DISTINCT order_id FROM rollup_exact)
, grain_lines AS (
  SELECT * FROM clean_items
  WHERE product_id IN (SELECT product_id FROM clean_products)
    AND order_id IN (SELECT order_id FROM kept)
)
, kept_reviews AS (SELECT * FROM clean_reviews WHERE order_id IN (SELECT order_id FROM kept))
"""
SALES_DAILY_ORDER_GRAIN_SQL = GRAIN_SQL + f"""
, order_dates AS (SELECT DISTINCT order_id, order_date FROM rollup_exact)
, per_day AS (
  SELECT d.order_date, count(DISTINCT d.order_id) AS total_orders,
         sum(CAST(l.price AS DECIMAL(18,2))) AS revenue
  FROM order_dates d JOIN grain_lines l ON l.order_id = d.order_id
  GROUP BY d.order_date
)
SELECT order_date, total_orders, CAST(round(revenue, 3) AS DOUBLE) AS total_revenue,
       {half_up_sql(cents_sql("revenue"), "total_orders", 3, 2)} AS average_order_value
FROM per_day ORDER BY order_date"""
PRODUCT_PERFORMANCE_ITEM_GRAIN_SQL = GRAIN_SQL + f"""
, lines AS (
  SELECT product_id, count(*) AS item_lines, count(DISTINCT order_id) AS orders,
         sum(CAST(price AS DECIMAL(18,2))) AS revenue
  FROM grain_lines GROUP BY product_id
), revs AS (
  SELECT p.product_id, count(*) AS reviews, sum(r.review_score) AS score_sum
  FROM (SELECT DISTINCT product_id, order_id FROM grain_lines) p
  JOIN kept_reviews r ON r.order_id = p.order_id GROUP BY p.product_id
)
SELECT l.product_id, l.item_lines, l.orders,
       {half_up_sql(cents_sql("l.revenue"), "l.item_lines", 3, 2)} AS average_price,
       {half_up_sql("r.score_sum", "r.reviews", 3)} AS average_review
FROM lines l LEFT JOIN revs r ON r.product_id = l.product_id"""
SELLER_PERFORMANCE_ITEM_GRAIN_SQL = GRAIN_SQL + f"""
, lines AS (
  SELECT seller_id, count(*) AS item_lines, count(DISTINCT order_id) AS orders,
         sum(CAST(price AS DECIMAL(18,2))) AS revenue
  FROM grain_lines GROUP BY seller_id
), so AS (SELECT DISTINCT seller_id, order_id FROM grain_lines)
, dl AS (
  SELECT so.seller_id, avg(d.delivery_time) / 60 AS avg_delivery_minutes
  FROM so JOIN (SELECT DISTINCT order_id, delivery_time FROM rollup_exact) d
    ON d.order_id = so.order_id GROUP BY so.seller_id
), revs AS (
  SELECT so.seller_id, count(*) AS reviews, sum(r.review_score) AS score_sum
  FROM so JOIN kept_reviews r ON r.order_id = so.order_id GROUP BY so.seller_id
)
SELECT l.seller_id, l.item_lines, l.orders, CAST(round(l.revenue, 2) AS DOUBLE) AS revenue,
       dl.avg_delivery_minutes, {half_up_sql("r.score_sum", "r.reviews", 2)} AS avg_rating
FROM lines l LEFT JOIN dl ON dl.seller_id = l.seller_id
LEFT JOIN revs r ON r.seller_id = l.seller_id"""
PAYMENT_ANALYTICS_ORDER_GRAIN_SQL = GRAIN_SQL + f"""
, pays AS (
  SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
         sum(CAST(payment_value AS DECIMAL(18,2))) AS paid
  FROM clean_payments WHERE order_id IN (SELECT order_id FROM kept) GROUP BY payment_type
)
SELECT payment_type, payments, orders, CAST(round(paid, 2) AS DOUBLE) AS total_payment,
       {half_up_sql(cents_sql("paid"), "payments", 3, 2)} AS avg_payment_value
FROM pays"""
CUSTOMER_ANALYTICS_PERSON_GRAIN_SQL = GRAIN_SQL + """
, persons AS (
  SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers
  WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
), owned AS (
  SELECT DISTINCT p.customer_unique_id, o.customer_id, o.order_id
  FROM (SELECT DISTINCT order_id, customer_id FROM rollup_exact) o
  JOIN persons p ON p.customer_id = o.customer_id
), po AS (SELECT DISTINCT customer_unique_id, order_id FROM owned)
, rev AS (
  SELECT po.customer_unique_id, sum(CAST(l.price AS DECIMAL(18,2))) AS revenue
  FROM po JOIN grain_lines l ON l.order_id = po.order_id GROUP BY po.customer_unique_id
), sc AS (
  SELECT po.customer_unique_id, avg(r.review_score) AS average_review_score
  FROM po JOIN kept_reviews r ON r.order_id = po.order_id GROUP BY po.customer_unique_id
)
SELECT a.customer_unique_id, a.accounts, a.orders,
       CAST(round(coalesce(rev.revenue, 0), 2) AS DOUBLE) AS revenue, sc.average_review_score
FROM (SELECT customer_unique_id, count(DISTINCT customer_id) AS accounts,
             count(DISTINCT order_id) AS orders
      FROM owned GROUP BY customer_unique_id) a
LEFT JOIN rev ON rev.customer_unique_id = a.customer_unique_id
LEFT JOIN sc ON sc.customer_unique_id = a.customer_unique_id"""
SELLER_DELAY_RATE_SQL = GRAIN_SQL + """
, handover AS (
  SELECT order_id, max(order_delivered_carrier_date) AS handover FROM rollup_exact GROUP BY order_id
)
SELECT l.seller_id, count(*) AS item_lines,
       count(*) FILTER (WHERE h.handover > l.shipping_limit_date) AS delayed_lines,
       CAST(count(*) FILTER (WHERE h.handover > l.shipping_limit_date) AS DOUBLE) / count(*)
         AS delay_rate
FROM grain_lines l JOIN handover h ON h.order_id = l.order_id GROUP BY l.seller_id"""
SELLER_SCORECARD_MONTHLY_SQL = GRAIN_SQL + f"""
, months AS (
  SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM rollup_exact
), handover AS (
  SELECT order_id, max(order_delivered_carrier_date) AS handover FROM rollup_exact GROUP BY order_id
), lines AS (
  SELECT l.seller_id, m.month, l.order_id, CAST(l.price AS DECIMAL(18,2)) AS price,
         CAST(h.handover > l.shipping_limit_date AS INTEGER) AS late
  FROM grain_lines l JOIN months m ON m.order_id = l.order_id
  JOIN handover h ON h.order_id = l.order_id
), agg AS (
  SELECT seller_id, month, count(*) AS item_lines, count(DISTINCT order_id) AS orders,
         sum(price) AS revenue, sum(late) AS delayed_lines
  FROM lines GROUP BY seller_id, month
), revs AS (
  SELECT so.seller_id, so.month, count(*) AS reviews, sum(r.review_score) AS score_sum
  FROM (SELECT DISTINCT seller_id, month, order_id FROM lines) so
  JOIN kept_reviews r ON r.order_id = so.order_id GROUP BY so.seller_id, so.month
)
SELECT a.seller_id, a.month, a.item_lines, a.orders, CAST(round(a.revenue, 2) AS DOUBLE) AS revenue,
       a.delayed_lines, CAST(a.delayed_lines AS DOUBLE) / a.item_lines AS delay_rate,
       {half_up_sql("r.score_sum", "r.reviews", 2)} AS avg_rating
FROM agg a LEFT JOIN revs r ON r.seller_id = a.seller_id AND r.month = a.month"""
REPEAT_CUSTOMER_RATE_SQL = ORDER_MODEL_SQL + """
, persons AS (
  SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers
  WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
), order_days AS (
  SELECT order_id, customer_id, min(order_date) AS day FROM rollup_exact GROUP BY ALL
), person_orders AS (
  SELECT p.customer_unique_id, o.order_id, min(o.day) AS day
  FROM order_days o JOIN persons p ON p.customer_id = o.customer_id GROUP BY ALL
), per_person AS (
  SELECT customer_unique_id, min(day) AS first_day,
         count(*) FILTER (WHERE day <= first_day + INTERVAL 90 DAY) AS n
  FROM (SELECT *, min(day) OVER (PARTITION BY customer_unique_id) AS first_day FROM person_orders)
  GROUP BY customer_unique_id
)
SELECT CAST(date_trunc('month', first_day) AS DATE) AS cohort_month, count(*) AS customers,
       count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate,
       last_day(date_trunc('month', first_day)) + INTERVAL 90 DAY
         <= (SELECT max(day) FROM person_orders) AS window_complete
FROM per_person GROUP BY ALL"""
_CATEGORY_SQL = f"""
, cat AS (
  SELECT product_category_name,
         CAST(round(sum(CAST(price AS DECIMAL(18,2))), 3) AS DOUBLE) AS total_sales,
         count(*) AS total_orders,
         {half_up_sql(cents_sql("sum(CAST(price AS DECIMAL(18,2)))"), "count(*)", 3, 2)} AS average_price,
         {half_up_sql(cents_sql("sum(CAST(freight_value AS DECIMAL(18,2)))"), "count(*)", 3, 2)} AS avg_freight,
         {half_up_sql("100 * " + cents_sql("sum(CAST(freight_value AS DECIMAL(18,2)))"),
                      cents_sql("sum(CAST(price AS DECIMAL(18,2)))"), 2)} AS freight_percentage
  FROM delivered GROUP BY product_category_name
)
"""
CATEGORY_PERFORMANCE_ENGLISH_SQL = ORDER_MODEL_SQL + _CATEGORY_SQL + """
SELECT c.product_category_name, n.product_category_name_english, c.total_sales, c.total_orders,
       c.average_price
FROM cat c LEFT JOIN category_names n ON n.product_category_name = c.product_category_name"""
SHIPPING_COST_ANALYSIS_ENGLISH_SQL = ORDER_MODEL_SQL + _CATEGORY_SQL + """
SELECT c.product_category_name, n.product_category_name_english, c.avg_freight,
       c.average_price AS avg_price, c.freight_percentage
FROM cat c LEFT JOIN category_names n ON n.product_category_name = c.product_category_name"""
MONTHLY_CATEGORY_SALES_SQL = ORDER_MODEL_SQL + """
, lines AS (
  SELECT DISTINCT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
         order_id, order_item_id, product_id, price, product_category_name
  FROM delivered
)
SELECT l.month, l.product_category_name, n.product_category_name_english,
       count(DISTINCT l.order_id) AS orders, count(*) AS item_lines,
       CAST(round(sum(CAST(l.price AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue
FROM lines l LEFT JOIN category_names n ON n.product_category_name = l.product_category_name
GROUP BY l.month, l.product_category_name, n.product_category_name_english"""
PAYMENT_RECONCILIATION_SQL = ORDER_MODEL_SQL + """
, kept AS (SELECT DISTINCT order_id FROM rollup_exact)
, billed AS (
  SELECT order_id, count(*) AS items,
         sum(CAST(price AS DECIMAL(18,2))) + sum(CAST(freight_value AS DECIMAL(18,2))) AS billed
  FROM clean_items WHERE order_id IN (SELECT order_id FROM kept) GROUP BY order_id
), paid AS (
  SELECT order_id, count(*) AS payments, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid
  FROM (SELECT DISTINCT * FROM order_payments
        WHERE payment_value IS NOT NULL AND NOT isnan(payment_value)
          AND order_id IN (SELECT order_id FROM kept))
  GROUP BY order_id
)
SELECT b.order_id, b.items, coalesce(p.payments, 0) AS payments,
       CAST(round(b.billed, 2) AS DOUBLE) AS billed,
       CAST(round(coalesce(p.paid, 0), 2) AS DOUBLE) AS paid,
       CAST(round(coalesce(p.paid, 0) - b.billed, 2) AS DOUBLE) AS difference,
       CASE WHEN abs(coalesce(p.paid, 0) - b.billed) <= 0.01 THEN 'match'
            WHEN coalesce(p.paid, 0) - b.billed > 0 THEN 'overpaid' ELSE 'underpaid' END AS status
FROM billed b LEFT JOIN paid p ON p.order_id = b.order_id"""
REVIEW_SCORE_BY_DELAY_FLAG_SQL = ORDER_MODEL_SQL + """
SELECT CASE WHEN order_delivered_carrier_date > shipping_limit_date THEN 'delayed'
            ELSE 'on time' END AS delay_flag,
       review_score, count(*) AS rollup_rows, avg(delivery_time) / 60 AS avg_delivery_minutes
FROM rollup_exact GROUP BY ALL"""
TOP_SELLERS_BY_REVENUE_SQL = ORDER_MODEL_SQL + """
, sellers AS (
  SELECT seller_id, count(*) AS total_orders,
         CAST(round(sum(CAST(price AS DECIMAL(18,2))), 3) AS DOUBLE) AS total_revenue
  FROM delivered GROUP BY seller_id
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, seller_id) AS INTEGER) AS rank,
       seller_id, total_revenue, total_orders
FROM sellers ORDER BY total_revenue DESC, seller_id LIMIT 10"""
CUMULATIVE_DAILY_REVENUE_SQL = ORDER_MODEL_SQL + """
, daily AS (SELECT order_date, sum(total_order_price) AS revenue FROM rollup_exact GROUP BY order_date)
SELECT order_date, CAST(round(revenue, 3) AS DOUBLE) AS total_revenue,
       CAST(round(sum(revenue) OVER (ORDER BY order_date), 3) AS DOUBLE) AS running_revenue
FROM daily ORDER BY order_date"""
ORPHAN_ORDERS_REPORT_SQL = ORDER_MODEL_SQL + """
, lost AS (
  SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'delivered'
    AND order_id NOT IN (SELECT order_id FROM rollup_exact)
)
SELECT order_id,
  CASE WHEN order_id NOT IN (SELECT order_id FROM clean_orders WHERE order_status = 'delivered')
         THEN 'incomplete_order'
       WHEN order_id NOT IN (SELECT order_id FROM kept_orders WHERE order_status = 'delivered')
         THEN 'unknown_customer'
       WHEN order_id NOT IN (SELECT order_id FROM clean_items) THEN 'no_items'
       WHEN order_id NOT IN (SELECT i.order_id FROM clean_items i JOIN clean_products p
                             ON p.product_id = i.product_id) THEN 'no_product'
       WHEN order_id NOT IN (SELECT order_id FROM clean_payments) THEN 'no_payment'
       WHEN order_id NOT IN (SELECT order_id FROM clean_reviews) THEN 'no_review'
  END AS reason
FROM lost"""
FANOUT_GRAIN_AUDIT_SQL = ORDER_MODEL_SQL + """
, r AS (SELECT order_id, count(*) AS rollup_rows, sum(total_order_price) AS reported
        FROM rollup_exact GROUP BY order_id)
, d AS (SELECT order_id, count(*) AS delivered_rows FROM delivered GROUP BY order_id)
, l AS (SELECT order_id, count(*) AS clean_items, sum(CAST(price AS DECIMAL(18,2))) AS true_price
        FROM clean_items WHERE product_id IN (SELECT product_id FROM clean_products)
        GROUP BY order_id)
SELECT r.order_id, r.rollup_rows, d.delivered_rows, l.clean_items,
       CAST(round(l.true_price, 2) AS DOUBLE) AS true_price,
       CAST(round(r.reported, 3) AS DOUBLE) AS reported_price
FROM r JOIN d ON d.order_id = r.order_id JOIN l ON l.order_id = r.order_id"""


def _consistency_sql() -> str:
    """The four laws evaluated on the marts' own statements."""
    from marketlens.plans import model_jobs as mj

    def rows(stmt: str) -> str:
        return f"(SELECT count(*) FROM ({stmt}))"

    def total(stmt: str, col: str) -> str:
        return f"(SELECT sum({col}) FROM ({stmt}))"

    rollup = rows(mj.ORDER_ROLLUP_SQL)
    delivered = rows(mj.DELIVERED_SQL)
    daily, cat, seller = (
        mj.FACT_SALES_DAILY_SQL, mj.PRODUCT_CATEGORY_PERFORMANCE_SQL, mj.SELLER_PERFORMANCE_SQL
    )

    def close(a, na, b, nb):
        return f"abs({a} - {b}) <= 0.001 * ({na} + {nb})"

    revenue = (total(daily, "total_revenue"), rows(daily))
    sales = (total(cat, "total_sales"), rows(cat))
    seller_rev = (total(seller, "total_revenue"), rows(seller))
    laws = {
        "rollup_row_marts": " AND ".join(
            f"{rows(x)} = {rollup}"
            for x in (mj.DELIVERY_PERFORMANCE_SQL, mj.ORDER_PAYMENT_BREAKDOWN_SQL,
                      mj.ORDER_FULFILLMENT_ANALYSIS_SQL)
        ),
        "rollup_counts": " AND ".join(
            f"{total(x, c)} = {rollup}"
            for x, c in ((daily, "total_orders"), (mj.CUSTOMER_ANALYTICS_SQL, "total_orders"),
                         (mj.REVIEW_INSIGHTS_SQL, "total_orders"),
                         (mj.PAYMENT_ANALYTICS_SQL, "total_transactions"))
        ),
        "delivered_counts": " AND ".join(
            f"{total(x, c)} = {delivered}"
            for x, c in ((mj.PRODUCT_PERFORMANCE_SQL, "total_sales"), (cat, "total_orders"),
                         (seller, "total_orders"))
        ),
        "revenue_agrees": " AND ".join(
            (close(*revenue, *sales), close(*revenue, *seller_rev), close(*sales, *seller_rev))
        ),
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, ({law}) AS passed" for name, law in laws.items()
    )


MART_CONSISTENCY_CHECK_SQL = _consistency_sql()


def late_delivery_risk_model(spark: SparkSession, location: str) -> DataFrame:
    """Train on delivered orders and score every open order's risk of arriving late."""
    from marketlens.operators import risk
    from marketlens.sources.tables import read_order_items, read_order_payments, read_products

    features = risk.order_risk_features(
        read_shop_orders(spark, location),
        read_order_items(spark, location),
        read_products(spark, location),
        read_order_payments(spark, location),
    )
    model = risk.train_late_delivery_model(features)
    return risk.score_open_orders(model, features)
