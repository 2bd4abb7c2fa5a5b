"""Each model job against a DuckDB statement of its definition."""

import pytest

from marketlens.plans import model_jobs as mj
from tests.compare import assert_rows_equal, duckdb_rows

CASES = [
    ("kept_orders", mj.join_customers_orders, mj.KEPT_ORDERS_SQL),
    ("order_lines", mj.join_order_items, mj.ORDER_LINES_SQL),
    ("categorised_lines", mj.join_products, mj.CATEGORISED_LINES_SQL),
    ("paid_lines", mj.join_payments, mj.PAID_LINES_SQL),
    ("reviewed_lines", mj.join_reviews, mj.REVIEWED_LINES_SQL),
    ("enriched", mj.enriched_order_lines, mj.ENRICHED_SQL),
    ("delivered", mj.filter_delivered, mj.DELIVERED_SQL),
    ("order_features", mj.add_order_features, mj.ORDER_FEATURES_SQL),
    ("order_rollup", mj.order_rollup, mj.ORDER_ROLLUP_SQL),
    ("delay_flag", mj.feature_delay_flag, mj.DELAY_FLAG_SQL),
    ("fact_sales_daily", mj.fact_sales_daily, mj.FACT_SALES_DAILY_SQL),
    ("customer_analytics", mj.customer_analytics, mj.CUSTOMER_ANALYTICS_SQL),
    ("product_performance", mj.product_performance, mj.PRODUCT_PERFORMANCE_SQL),
    ("delivery_performance", mj.delivery_performance, mj.DELIVERY_PERFORMANCE_SQL),
    ("review_insights", mj.review_insights, mj.REVIEW_INSIGHTS_SQL),
    ("payment_analytics", mj.payment_analytics, mj.PAYMENT_ANALYTICS_SQL),
    ("order_payment_breakdown", mj.order_payment_breakdown, mj.ORDER_PAYMENT_BREAKDOWN_SQL),
    (
        "product_category_performance",
        mj.product_category_performance,
        mj.PRODUCT_CATEGORY_PERFORMANCE_SQL,
    ),
    ("seller_performance", mj.seller_performance, mj.SELLER_PERFORMANCE_SQL),
    ("shipping_cost_analysis", mj.shipping_cost_analysis, mj.SHIPPING_COST_ANALYSIS_SQL),
    (
        "order_fulfillment_analysis",
        mj.order_fulfillment_analysis,
        mj.ORDER_FULFILLMENT_ANALYSIS_SQL,
    ),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    location = f"{data_root}/{folder}"
    actual = job(spark, location).collect()
    expected = duckdb_rows(sql, location)
    assert_rows_equal(actual, expected)


def test_daily_sales_are_in_date_order(spark, data_root):
    rows = mj.fact_sales_daily(spark, f"{data_root}/sf0.01").collect()
    dates = [r.order_date for r in rows]
    assert dates == sorted(dates)
    assert len(set(dates)) == len(dates)


@pytest.mark.parametrize(
    "name,job,sql",
    [c for c in CASES if c[0] in ("order_rollup", "fact_sales_daily", "seller_performance",
                                  "shipping_cost_analysis", "order_features")],
    ids=lambda v: v if isinstance(v, str) else "",
)
def test_results_do_not_depend_on_session_settings(spark, data_root, name, job, sql):
    location = f"{data_root}/odd"
    saved = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        actual = job(spark, location).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert_rows_equal(actual, duckdb_rows(sql, location))


def test_marts_from_shared_totals_match_sql(spark, data_root):
    from marketlens.operators.marts import MARTS
    from marketlens.plans.common import order_model

    location = f"{data_root}/odd"
    model = order_model(spark, location)
    for name, sql in (
        ("product_performance", mj.PRODUCT_PERFORMANCE_SQL),
        ("product_category_performance", mj.PRODUCT_CATEGORY_PERFORMANCE_SQL),
        ("seller_performance", mj.SELLER_PERFORMANCE_SQL),
        ("shipping_cost_analysis", mj.SHIPPING_COST_ANALYSIS_SQL),
    ):
        assert_rows_equal(MARTS[name](model).collect(), duckdb_rows(sql, location))
