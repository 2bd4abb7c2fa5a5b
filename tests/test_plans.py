"""Shape of the physical plans: pushdown, pruning, no fan-out, no Python."""

import re

import pytest

from marketlens.operators import marts
from marketlens.plans.common import order_model

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark, data_root):
    return order_model(spark, f"{data_root}/sf0.01")


@pytest.mark.parametrize("name", list(marts.MARTS))
def test_marts_use_no_cartesian_product_or_python(model, name):
    plan = _plan(marts.MARTS[name](model))
    assert not [f for f in FORBIDDEN if f in plan]


def test_status_filter_reaches_the_orders_scan(model):
    plan = _plan(model.delivered_orders)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(order_status,delivered\)", plan)


def test_scans_read_only_needed_columns(model):
    plan = _plan(marts.seller_performance(model.weighted_lines))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        assert "order_estimated_delivery_date" not in schema
        assert "review_comment_message" not in schema
        assert "payment_installments" not in schema
        assert "product_weight_g" not in schema


def test_delivered_row_marts_never_carry_payment_and_review_rows_together(model):
    # The item × payment × review product is never built for these marts:
    # payments and reviews reach them only as per-order counts, so no plan
    # node outputs a payment value next to a review id.
    for build in (marts.product_performance, marts.seller_performance,
                  marts.product_category_performance, marts.shipping_cost_analysis):
        plan = _plan(build(model.weighted_lines))
        for line in plan.splitlines():
            assert not ("payment_value" in line and "review_id" in line), line


def test_hot_product_join_is_split_and_results_hold(spark, data_root):
    from pyspark.sql import functions as F

    from marketlens.operators.marts import seller_performance
    from marketlens.operators.model import OrderModel
    from marketlens.sources.tables import RawTables, load_raw_tables

    raw = load_raw_tables(spark, f"{data_root}/sf0.01")
    # Made-up skew for the test: one product takes a third of all item lines.
    hot = F.pmod(F.xxhash64("order_id", "order_item_id"), F.lit(3)) == 0
    items = raw.order_items.withColumn(
        "product_id", F.when(hot, F.lit("hot")).otherwise(F.col("product_id"))
    )
    products = raw.products.unionByName(raw.products.limit(1).withColumn("product_id", F.lit("hot")))
    skewed = RawTables(raw.shop_orders, items, raw.shop_customers, raw.order_payments,
                       raw.order_reviews, products)

    def result(model):
        lines = model.lines.groupBy("product_category_name").count()
        sellers = seller_performance(model.weighted_lines)
        return lines, sorted(map(tuple, lines.collect())), sorted(map(tuple, sellers.collect()))

    _, base_lines, base_sellers = result(OrderModel.from_raw(skewed))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        lines_df, lines, sellers = result(OrderModel.from_raw(skewed))
        plan = _plan(lines_df)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in plan
    assert lines == base_lines
    assert sellers == base_sellers


def test_tables_joined_by_order_are_shuffled_once(model):
    joined = model.clean.payments.join(model.clean.reviews.hint("merge"), "order_id")
    assert _plan(joined).count("Exchange hashpartitioning") == 2
