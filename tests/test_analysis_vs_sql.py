"""True-grain marts, reports and audits against DuckDB statements."""

import math

import pytest

from marketlens.plans import analysis_jobs as aj
from marketlens.plans.common import ORDER_MODEL_SQL
from tests.compare import assert_rows_equal, duckdb_rows

CASES = [
    ("sales_daily_order_grain", aj.sales_daily_order_grain, aj.SALES_DAILY_ORDER_GRAIN_SQL),
    ("product_performance_item_grain", aj.product_performance_item_grain,
     aj.PRODUCT_PERFORMANCE_ITEM_GRAIN_SQL),
    ("seller_performance_item_grain", aj.seller_performance_item_grain,
     aj.SELLER_PERFORMANCE_ITEM_GRAIN_SQL),
    ("payment_analytics_order_grain", aj.payment_analytics_order_grain,
     aj.PAYMENT_ANALYTICS_ORDER_GRAIN_SQL),
    ("customer_analytics_person_grain", aj.customer_analytics_person_grain,
     aj.CUSTOMER_ANALYTICS_PERSON_GRAIN_SQL),
    ("seller_delay_rate", aj.seller_delay_rate, aj.SELLER_DELAY_RATE_SQL),
    ("seller_scorecard_monthly", aj.seller_scorecard_monthly, aj.SELLER_SCORECARD_MONTHLY_SQL),
    ("repeat_customer_rate", aj.repeat_customer_rate, aj.REPEAT_CUSTOMER_RATE_SQL),
    ("payment_reconciliation", aj.payment_reconciliation, aj.PAYMENT_RECONCILIATION_SQL),
    ("category_performance_english", aj.category_performance_english,
     aj.CATEGORY_PERFORMANCE_ENGLISH_SQL),
    ("shipping_cost_analysis_english", aj.shipping_cost_analysis_english,
     aj.SHIPPING_COST_ANALYSIS_ENGLISH_SQL),
    ("monthly_category_sales", aj.monthly_category_sales, aj.MONTHLY_CATEGORY_SALES_SQL),
    ("review_score_by_delay_flag", aj.review_score_by_delay_flag,
     aj.REVIEW_SCORE_BY_DELAY_FLAG_SQL),
    ("top_sellers_by_revenue", aj.top_sellers_by_revenue, aj.TOP_SELLERS_BY_REVENUE_SQL),
    ("cumulative_daily_revenue", aj.cumulative_daily_revenue, aj.CUMULATIVE_DAILY_REVENUE_SQL),
    ("orphan_orders_report", aj.orphan_orders_report, aj.ORPHAN_ORDERS_REPORT_SQL),
    ("fanout_grain_audit", aj.fanout_grain_audit, aj.FANOUT_GRAIN_AUDIT_SQL),
    ("mart_consistency_check", aj.mart_consistency_check, aj.MART_CONSISTENCY_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    location = f"{data_root}/{folder}"
    actual = job(spark, location).collect()
    expected = duckdb_rows(sql, location)
    assert_rows_equal(actual, expected)


def _within(estimate, exact):
    if exact <= 30:
        return abs(estimate - exact) <= 3
    return abs(estimate - exact) <= 0.1 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_customers_daily(spark, data_root, folder):
    location = f"{data_root}/{folder}"
    got = {r.order_date: r for r in aj.approx_distinct_customers_daily(spark, location).collect()}
    exact = duckdb_rows(
        ORDER_MODEL_SQL
        + "SELECT order_date, count(DISTINCT customer_id), count(DISTINCT order_id)"
        " FROM rollup_exact GROUP BY order_date",
        location,
    )
    assert set(got) == {d for d, _, _ in exact}
    for d, customers, orders in exact:
        assert _within(got[d].customers, customers)
        assert _within(got[d].orders, orders)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_orders_by_category(spark, data_root, folder):
    location = f"{data_root}/{folder}"
    got = {
        r.product_category_name: r
        for r in aj.approx_distinct_orders_by_category(spark, location).collect()
    }
    exact = duckdb_rows(
        ORDER_MODEL_SQL
        + "SELECT product_category_name, count(DISTINCT order_id), count(DISTINCT seller_id)"
        " FROM delivered GROUP BY product_category_name",
        location,
    )
    assert set(got) == {c for c, _, _ in exact}
    for c, orders, sellers in exact:
        assert _within(got[c].orders, orders)
        assert _within(got[c].sellers, sellers)


def _exact_quantile(values, q):
    values = sorted(values)
    n = len(values)
    q = min(max(q, 0.0), 1.0)
    need = max(1, math.ceil(q * n - 1e-12))
    return values[need - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_delivery_time_quantiles(spark, data_root, folder):
    location = f"{data_root}/{folder}"
    got = {
        r.product_category_name: r
        for r in aj.approx_delivery_time_quantiles(spark, location).collect()
    }
    pairs = duckdb_rows(
        ORDER_MODEL_SQL
        + "SELECT DISTINCT product_category_name, order_id, delivery_time FROM delivered",
        location,
    )
    by_cat = {}
    for c, _, t in pairs:
        by_cat.setdefault(c, []).append(t / 60)
    assert set(got) == set(by_cat)
    for c, values in by_cat.items():
        r = got[c]
        assert r.orders == len(values)
        for q, est in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            lo, hi = _exact_quantile(values, q - 0.01), _exact_quantile(values, q + 0.01)
            assert lo <= est <= hi, (c, q, lo, est, hi)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_time_by_state(spark, data_root, folder):
    location = f"{data_root}/{folder}"
    got = {r.customer_state: r for r in aj.delivery_time_by_state(spark, location).collect()}
    pairs = duckdb_rows(
        ORDER_MODEL_SQL
        + """, states AS (SELECT DISTINCT customer_id, customer_state FROM shop_customers
                         WHERE customer_id IS NOT NULL AND customer_state IS NOT NULL)
        SELECT DISTINCT s.customer_state, r.order_id, r.delivery_time
        FROM (SELECT DISTINCT order_id, customer_id, delivery_time FROM rollup_exact) r
        JOIN states s ON s.customer_id = r.customer_id""",
        location,
    )
    by_state = {}
    for state, order_id, t in pairs:
        by_state.setdefault(state, []).append((order_id, t / 86400))
    assert set(got) == set(by_state)
    for state, rows in by_state.items():
        r = got[state]
        days = [d for _, d in rows]
        assert r.orders == len({o for o, _ in rows})
        assert math.isclose(r.avg_delivery_days, sum(days) / len(days), rel_tol=1e-9)
        for q, est in ((0.5, r.p50_delivery_days), (0.9, r.p90_delivery_days)):
            assert _exact_quantile(days, q - 0.01) <= est <= _exact_quantile(days, q + 0.01)
