"""Reading and cleaning jobs against DuckDB statements of their definitions."""

import pytest

from marketlens.plans import cleaning_jobs as cj
from tests.compare import assert_rows_equal, duckdb_rows

CASES = [
    ("read_shop_orders", cj.read_shop_orders, cj.READ_SHOP_ORDERS_SQL),
    ("read_order_items", cj.read_order_items, cj.READ_ORDER_ITEMS_SQL),
    ("read_shop_customers", cj.read_shop_customers, cj.READ_SHOP_CUSTOMERS_SQL),
    ("read_order_payments", cj.read_order_payments, cj.READ_ORDER_PAYMENTS_SQL),
    ("read_order_reviews", cj.read_order_reviews, cj.READ_ORDER_REVIEWS_SQL),
    ("read_products", cj.read_products, cj.READ_PRODUCTS_SQL),
    ("select_required_columns", cj.select_required_columns, cj.SELECT_REQUIRED_COLUMNS_SQL),
    ("drop_null_rows", cj.drop_null_rows, cj.DROP_NULL_ROWS_SQL),
    ("drop_duplicate_rows", cj.drop_duplicate_rows, cj.DROP_DUPLICATE_ROWS_SQL),
    ("clean_orders", cj.clean_orders, cj.CLEAN_ORDERS_SQL),
    ("clean_order_items", cj.clean_order_items, cj.CLEAN_ORDER_ITEMS_SQL),
    ("clean_customers", cj.clean_customers, cj.CLEAN_CUSTOMERS_SQL),
    ("clean_payments", cj.clean_payments, cj.CLEAN_PAYMENTS_SQL),
    ("clean_products", cj.clean_products, cj.CLEAN_PRODUCTS_SQL),
    ("clean_reviews", cj.clean_reviews, cj.CLEAN_REVIEWS_SQL),
    ("cleaning_report", cj.cleaning_report, cj.CLEANING_REPORT_SQL),
    ("quarantine_rejected_rows", cj.quarantine_rejected_rows, cj.QUARANTINE_REJECTED_ROWS_SQL),
    ("validate_required_columns", cj.validate_required_columns, cj.VALIDATE_REQUIRED_COLUMNS_SQL),
    ("feature_order_date", cj.feature_order_date, cj.FEATURE_ORDER_DATE_SQL),
    ("feature_shipping_time", cj.feature_shipping_time, cj.FEATURE_SHIPPING_TIME_SQL),
    ("feature_delivery_time", cj.feature_delivery_time, cj.FEATURE_DELIVERY_TIME_SQL),
    ("feature_approval_time", cj.feature_approval_time, cj.FEATURE_APPROVAL_TIME_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    location = f"{data_root}/{folder}"
    actual = job(spark, location).collect()
    expected = duckdb_rows(sql, location)
    assert_rows_equal(actual, expected)


def test_cleaning_report_law(spark, data_root):
    rows = cj.cleaning_report(spark, f"{data_root}/odd").collect()
    assert len(rows) == 6
    for r in rows:
        assert r.rows_read == r.rows_incomplete + r.rows_duplicate + r.rows_kept
        assert min(r.rows_incomplete, r.rows_duplicate, r.rows_kept) >= 0
