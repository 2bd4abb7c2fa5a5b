"""Dashboard cube, baskets, buyer scores, routes and words against DuckDB, and forecasts on held-out weeks."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators import forecast, insights
from marketlens.operators.model import OrderModel
from marketlens.plans import insight_jobs as jobs
from marketlens.plans.common import order_model
from tests.compare import assert_rows_equal, duckdb_rows
from tests.fixtures import micro_tables

CASES = {
    "sales_dashboard_cube": jobs.SALES_DASHBOARD_CUBE_SQL,
    "products_bought_together": jobs.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_rfm_scores": jobs.CUSTOMER_RFM_SCORES_SQL,
    "seller_state_flows": jobs.SELLER_STATE_FLOWS_SQL,
    "review_terms": jobs.REVIEW_TERMS_SQL,
    "product_abc_classes": jobs.PRODUCT_ABC_CLASSES_SQL,
    "order_backlog_daily": jobs.ORDER_BACKLOG_DAILY_SQL,
    "sales_star_schema": jobs.SALES_STAR_SCHEMA_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, data_root, name, folder):
    location = f"{data_root}/{folder}"
    actual = getattr(jobs, name)(spark, location).collect()
    assert_rows_equal(actual, duckdb_rows(CASES[name], location))


def test_large_orders_are_cut_into_parts(spark, data_root):
    model = order_model(spark, f"{data_root}/sf0.01")
    whole = insights.products_bought_together(model)
    assert_rows_equal(insights.products_bought_together(model, block=1).collect(), whole.collect())


@pytest.mark.parametrize("values", [[], [3], [1, 1, 1, 1], [1, 1, 1, 2], list(range(-40, 60)), [0] * 9 + [10**9]])
def test_scores_go_by_the_share_of_worse_values(spark, values):
    limits = insights.score_limits(spark.createDataFrame([(v,) for v in values], "v long"), span=7)
    for v in values:
        assert 1 + sum(v >= limit for limit in limits) == 1 + 5 * sum(w < v for w in values) // len(values)


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    sales = forecast.daily_category_sales(order_model(spark, f"{data_root}/sf0.1")).persist()
    error = forecast.forecast_errors(sales).first()
    assert error.orders_error < 0.9 * error.repeated_orders_error
    assert error.revenue_error < 0.9 * error.repeated_revenue_error
    coming = forecast.forecast_sales(sales)
    assert coming.count() == 28 * sales.select("product_category_name").distinct().count()
    assert coming.where("expected_orders is null or expected_orders < 0").count() == 0


def test_no_sales_no_forecast(spark):
    sales = forecast.daily_category_sales(OrderModel.from_raw(micro_tables(spark)))
    assert forecast.forecast_sales(sales.limit(0)).count() == 0
    assert forecast.forecast_sales(sales).count() == 28 * 2


def test_forecast_computes_the_sales_once(spark):
    sales = forecast.daily_category_sales(OrderModel.from_raw(micro_tables(spark)))
    forecast.forecast_sales(sales)
    assert sales.is_cached


def test_subtotals_of_rows_dealt_by_key_shuffle_only_sums(spark):
    rows = [("a", "m1", "s", "c"), ("a", "m1", "s", "d"), ("b", "m1", "s", "c")]
    cells = spark.createDataFrame(rows, ["order_id", *insights.CUBE]).repartition("order_id")
    totals = insights.distinct_subtotals(cells, ["order_id"], {"orders": F.count("*")})
    assert "Join" not in totals._jdf.queryExecution().executedPlan().toString()
    assert totals.where("grain = 0").agg(F.sum("orders")).first()[0] == 2
