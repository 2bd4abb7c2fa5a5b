"""The eleven marts on eight hand-made orders, against hand-computed results."""

import datetime as dt

import pytest

from marketlens.operators.marts import MARTS
from marketlens.operators.model import OrderModel
from tests.compare import assert_rows_equal
from tests.fixtures import micro_tables

D = dt.date

EXPECTED = {
    "fact_sales_daily": [(D(2018, 1, 1), 3, 310.0, 103.333), (D(2018, 1, 2), 1, 80.0, 80.0)],
    "customer_analytics": [("c1", 3, 3.6666666666666665), ("c2", 1, 4.0)],
    "product_performance": [("p1", 3, 86.667, 3.667), ("p2", 3, 43.333, 4.333)],
    "delivery_performance": [
        ("o1", 5760.0, "on time"),
        ("o2", 7200.0, "delayed"),
        ("o2", 7200.0, "delayed"),
        ("o3", 2880.0, "on time"),
    ],
    "review_insights": [(3, 2, 7200.0), (4, 1, 2880.0), (5, 1, 5760.0)],
    "payment_analytics": [
        ("bank_slip", 1, 88.0, 44.0, 44.0),
        ("credit_card", 2, 265.0, 1233.0, 616.5),
        ("voucher", 1, 100.0, 20.0, 20.0),
    ],
    "order_payment_breakdown": [
        ("o1", "credit_card", 1173.0),
        ("o2", "credit_card", 60.0),
        ("o2", "voucher", 20.0),
        ("o3", "bank_slip", 44.0),
    ],
    "product_category_performance": [("books", 260.0, 3, 86.667), ("toys", 130.0, 3, 43.333)],
    "seller_performance": [("s1", 3, 260.0, 6720.0, 3.67), ("s2", 3, 130.0, 3840.0, 4.33)],
    "shipping_cost_analysis": [("books", 16.667, 86.667, 19.23), ("toys", 4.333, 43.333, 10.0)],
    "order_fulfillment_analysis": [
        ("o1", 30.0, 1440.0, 5760.0),
        ("o2", 0.5, 2880.0, 7200.0),
        ("o2", 0.5, 2880.0, 7200.0),
        ("o3", 240.0, -60.0, 2880.0),
    ],
}


@pytest.fixture(scope="module")
def model(spark):
    return OrderModel.from_raw(micro_tables(spark))


@pytest.mark.parametrize("name", list(EXPECTED))
def test_mart(model, name):
    assert_rows_equal(MARTS[name](model).collect(), EXPECTED[name])


def test_model_sizes(model):
    assert model.enriched.count() == 7
    assert model.delivered.count() == 6
    assert model.rollup.count() == 4
    assert model.rollup.select("order_id").distinct().count() == 3


def test_daily_sales_sorted(model):
    dates = [r.order_date for r in MARTS["fact_sales_daily"](model).collect()]
    assert dates == sorted(dates)


def test_results_do_not_depend_on_partitioning(spark, model):
    before = {n: sorted(map(tuple, MARTS[n](model).collect())) for n in EXPECTED}
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        fresh = OrderModel.from_raw(micro_tables(spark))
        after = {n: sorted(map(tuple, MARTS[n](fresh).collect())) for n in EXPECTED}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_join_operators_match_the_model_chain(model):
    from marketlens.operators.joins import join_payments, join_products, join_reviews

    categorised = join_products(model.order_lines, model.clean.products)
    assert sorted(map(tuple, categorised.collect())) == sorted(map(tuple, model.categorised_lines.collect()))
    assert categorised.columns == model.categorised_lines.columns
    reviewed = join_reviews(join_payments(categorised, model.clean.payments), model.clean.reviews)
    assert sorted(map(tuple, reviewed.collect())) == sorted(map(tuple, model.reviewed_lines.collect()))
