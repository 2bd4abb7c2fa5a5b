"""Edge cases of cleaning, fan-out, rounding, time zones and publishing."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.operators import marts
from marketlens.operators.features import add_order_features
from marketlens.operators.model import OrderModel
from marketlens.operators.refresh import publish, refresh_all_marts
from marketlens.sources.sinks import ParquetTableSink
from marketlens.sources.tables import RawTables
from tests.fixtures import ITEMS_DDL, ORDERS_DDL, table, ts

NAN = float("nan")


def _raw(spark, orders, items, payments, reviews, products, customers=None):
    customers = customers or sorted({(o[1],) for o in orders})
    return RawTables(
        shop_orders=table(spark, "shop_orders", ORDERS_DDL, orders),
        order_items=table(spark, "order_items", ITEMS_DDL, items),
        shop_customers=table(spark, "shop_customers", "customer_id string", customers),
        order_payments=table(
            spark, "order_payments", "order_id string, payment_type string, payment_value double",
            payments,
        ),
        order_reviews=table(
            spark, "order_reviews", "review_id string, order_id string, review_score string", reviews
        ),
        products=table(spark, "products", "product_id string, product_category_name string", products),
    )


def _order(oid, day="2020-01-10", cust="c1", status="delivered"):
    return (
        oid, cust, status, ts(f"{day} 10:00:00"), ts(f"{day} 11:00:00"),
        ts(f"{day} 18:00:00"), ts(f"{day} 23:00:00"),
    )


def _item(oid, n, pid, price, freight=1.0, seller="s1"):
    return (oid, n, pid, seller, ts("2020-01-11 00:00:00"), price, freight)


def test_nan_and_null_money_rows_are_dropped_zero_stays(spark):
    raw = _raw(
        spark,
        [_order("o1")],
        [_item("o1", 1, "p1", NAN), _item("o1", 2, "p1", 5.0, None), _item("o1", 3, "p1", 0.0, 0.0),
         _item("o1", 4, "p1", 7.0)],
        [("o1", "credit_card", 7.0)],
        [("r1", "o1", "5")],
        [("p1", "books")],
    )
    lines = OrderModel.from_raw(raw).clean.items.collect()
    assert sorted(r.order_item_id for r in lines) == [3, 4]


def test_product_with_two_categories_doubles_its_items(spark):
    raw = _raw(
        spark,
        [_order("o1")],
        [_item("o1", 1, "p1", 10.0)],
        [("o1", "credit_card", 10.0)],
        [("r1", "o1", "5")],
        [("p1", "books"), ("p1", "Books "), ("p1", "books")],
    )
    model = OrderModel.from_raw(raw)
    assert model.categorised_lines.count() == 2
    cats = {r.product_category_name: r.total_orders
            for r in marts.product_category_performance(model.weighted_lines).collect()}
    assert cats == {"books": 1, "Books ": 1}
    # The rollup row carries the doubled price, as the joined rows do.
    assert model.rollup.first().total_order_price == 20.0


def test_two_review_scores_give_two_rollup_rows_with_the_full_price(spark):
    raw = _raw(
        spark,
        [_order("o1")],
        [_item("o1", 1, "p1", 10.0), _item("o1", 2, "p1", 5.5)],
        [("o1", "credit_card", 15.5)],
        [("r1", "o1", "5"), ("r2", "o1", "2")],
        [("p1", "books")],
    )
    rows = OrderModel.from_raw(raw).rollup.collect()
    assert sorted((r.review_score, r.total_order_price) for r in rows) == [(2, 15.5), (5, 15.5)]


def test_zero_price_category_gives_null_freight_share(spark):
    raw = _raw(
        spark,
        [_order("o1")],
        [_item("o1", 1, "p1", 0.0, 3.0), _item("o1", 2, "p2", 10.0, 1.0)],
        [("o1", "voucher", 4.0)],
        [("r1", "o1", "4")],
        [("p1", "gifts"), ("p2", "books")],
    )
    rows = {r.product_category_name: r for r in
            marts.shipping_cost_analysis(OrderModel.from_raw(raw).weighted_lines).collect()}
    assert rows["gifts"].freight_percentage is None
    assert rows["books"].freight_percentage == 10.0


def test_mean_price_on_a_half_rounds_up(spark):
    prices = [10.0, 10.0, 10.0, 10.0, 10.0, 10.0, 10.01, 10.01]  # sum 80.02, mean 10.0025
    raw = _raw(
        spark,
        [_order("o1")],
        [_item("o1", n + 1, "p1", p) for n, p in enumerate(prices)],
        [("o1", "credit_card", 80.02)],
        [("r1", "o1", "5")],
        [("p1", "books")],
    )
    row = marts.product_performance(OrderModel.from_raw(raw).weighted_lines).first()
    assert row.average_price == 10.003


def test_durations_ignore_the_session_time_zone(spark):
    # Noon to noon across the start of daylight saving time in New York.
    df = spark.createDataFrame(
        [("c1", "o1", "delivered", ts("2024-03-09 12:00:00"), ts("2024-03-10 12:00:00"),
          ts("2024-03-09 13:00:00"), ts("2024-03-10 12:00:00"))],
        "customer_id string, order_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = add_order_features(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.delivery_time == 86400
    assert row.approval_time == 3600
    assert row.shipping_time == 82800
    assert row.order_date == dt.date(2024, 3, 9)


def test_empty_inputs_give_eleven_empty_marts_with_their_schemas(spark, scratch):
    raw = _raw(spark, [], [], [], [], [], customers=[])
    sink = ParquetTableSink(scratch)
    counts = {r.mart: r.row_count for r in refresh_all_marts(spark, OrderModel.from_raw(raw), sink).collect()}
    assert list(counts) == list(marts.MARTS)
    assert set(counts.values()) == {0}
    assert sink.read(spark, "fact_sales_daily").columns == [
        "order_date", "total_orders", "total_revenue", "average_order_value"
    ]
    assert dict(sink.read(spark, "seller_performance").dtypes) == {
        "seller_id": "string", "total_orders": "bigint", "total_revenue": "double",
        "avg_delivery_time": "double", "avg_rating": "double",
    }


def test_publishing_replaces_earlier_contents(spark, scratch):
    sink = ParquetTableSink(scratch)
    first = spark.range(5).select(F.col("id").alias("other"), F.lit("x").alias("extra"))
    publish(spark, sink, "fact_sales_daily", first)
    second = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 1, 2.5, 2.5)],
        "order_date date, total_orders bigint, total_revenue double, average_order_value double",
    )
    back = publish(spark, sink, "fact_sales_daily", second)
    assert back.columns == second.columns
    assert [tuple(r) for r in back.collect()] == [(dt.date(2020, 1, 1), 1, 2.5, 2.5)]
    again = publish(spark, sink, "fact_sales_daily", second)
    assert again.count() == 1


def test_validation_reports_a_missing_column(spark):
    from marketlens.operators.cleaning import validate_required_columns

    frames = {
        "shop_orders": spark.createDataFrame(
            [("o1", None, "delivered")], "order_id string, customer_id string, order_status string"
        ),
        "order_items": spark.createDataFrame([("o1", float("nan"))], "order_id string, price double"),
        "shop_customers": spark.createDataFrame([("c1",), (None,)], "customer_id string"),
        "order_payments": spark.createDataFrame([("o1",)], "order_id string"),
        "order_reviews": spark.createDataFrame(
            [("o1", "r1", "n/a"), ("o1", "r2", " 5")],
            "order_id string, review_id string, review_score string",
        ),
        "products": spark.createDataFrame([("p1", None)], "product_id string, product_category_name string"),
    }
    rows = {(r.table_name, r.column_name): (r.present, r.unusable_rows)
            for r in validate_required_columns(frames).collect()}
    assert len(rows) == 23
    assert rows[("shop_orders", "customer_id")] == (True, 1)
    assert rows[("shop_orders", "order_approved_at")] == (False, 1)
    assert rows[("order_items", "price")] == (True, 1)
    assert rows[("shop_customers", "customer_id")] == (True, 1)
    assert rows[("order_reviews", "review_score")] == (True, 1)
    assert rows[("products", "product_category_name")] == (True, 1)


def test_catalog_sink_replaces_a_managed_table(spark):
    from marketlens.sources.sinks import CatalogTableSink

    sink = CatalogTableSink()
    publish(spark, sink, "mart_probe", spark.range(3).withColumnRenamed("id", "n"))
    back = publish(spark, sink, "mart_probe", spark.range(2).withColumnRenamed("id", "n"))
    assert sorted(r.n for r in back.collect()) == [0, 1]


def test_cleaning_is_idempotent(spark, data_root):
    from marketlens.operators.cleaning import clean_table
    from marketlens.sources.tables import load_raw_tables

    raw = load_raw_tables(spark, f"{data_root}/odd")
    for name, df in raw.items():
        once = clean_table(df, name)
        if name == "order_reviews":
            # Scores are integers after one pass; compare on the parsed rows.
            twice = clean_table(once.withColumn("review_score", F.col("review_score").cast("string")), name)
        else:
            twice = clean_table(once, name)
        assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0, name


def test_recommended_partitions_follow_input_size():
    from marketlens.session import recommended_settings

    assert recommended_settings(10 * 1024**2)["spark.sql.shuffle.partitions"] == "200"
    big = int(recommended_settings(100 * 1024**4)["spark.sql.shuffle.partitions"])
    assert big == 20_000


def test_settings_of_the_user_are_kept(spark):
    from marketlens.session import apply_recommended_settings

    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    changed = recommended = None
    try:
        apply_recommended_settings(spark, 100 * 1024**4)
        changed = spark.conf.get("spark.sql.files.maxPartitionBytes")
        recommended = spark.conf.get("spark.sql.shuffle.partitions")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
        for key in ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.streaming.stateStore.providerClass"):
            spark.conf.unset(key)
    assert recommended == "8"  # set when the test session was built
    assert changed == str(1024**3)


def test_a_database_counts_its_own_rows():
    from marketlens.sources.sinks import JdbcTableSink

    statement = JdbcTableSink("jdbc:postgresql://db/marts").count_statement("fact_sales_daily")
    assert statement == "SELECT count(*) AS row_count FROM fact_sales_daily"


def test_latest_cohorts_are_marked_incomplete(spark, data_root):
    from marketlens.plans import analysis_jobs

    rows = analysis_jobs.repeat_customer_rate(spark, f"{data_root}/sf0.001").orderBy("cohort_month").collect()
    assert rows[0].window_complete and not rows[-1].window_complete
