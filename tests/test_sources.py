"""Readers: by-name matching, declared types, CSV quirks, missing columns."""

import os

import pytest

from marketlens.plans.common import order_model
from marketlens.sources.tables import MissingColumnError, read_order_reviews, read_table


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_reviews_keep_multiline_comments_and_parse_scores(spark, scratch):
    # Made-up reviews; the second comment holds a quoted newline and quotes.
    _write(
        scratch,
        "order_reviews.csv",
        "review_id,order_id,review_score,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp\n"
        'r1,o1, 4 ,,"fine",2018-01-02 00:00:00,2018-01-03 10:00:00\n'
        'r2,o2,5,Top,"line one\nline ""two""",2018-01-02 00:00:00,\n'
        "r3,o3,abc,,,2018-01-02 00:00:00,\n"
        "r4,o4,4 estrelas,,,2018-01-02 00:00:00,\n",
    )
    rows = {r.review_id: r for r in read_order_reviews(spark, scratch, fmt="csv").collect()}
    assert len(rows) == 4
    assert rows["r1"].review_score == 4
    assert rows["r2"].review_score == 5
    assert rows["r2"].review_comment_message == 'line one\nline "two"'
    assert rows["r3"].review_score is None
    assert rows["r4"].review_score is None


def test_csv_columns_by_name_with_byte_order_mark(spark, scratch):
    # Made-up orders; columns reordered, an extra column, a byte-order mark.
    _write(
        scratch,
        "shop_orders.csv",
        "\ufeffextra,order_status,order_id,customer_id,order_purchase_timestamp,order_approved_at,"
        "order_delivered_carrier_date,order_delivered_customer_date\n"
        "x,delivered,o1,c1,2018-01-01 10:00:00,2018-01-01 11:00:00,2018-01-02 10:00:00,"
        "2018-01-05 10:00:00\n",
    )
    df = read_table(spark, scratch, "shop_orders", fmt="csv")
    assert df.columns[:3] == ["order_id", "customer_id", "order_status"]
    assert "extra" in df.columns
    row = df.first()
    assert row.order_id == "o1" and row.extra == "x"
    assert dict(df.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"


def test_missing_required_column_names_table_and_column(spark, scratch):
    df = spark.createDataFrame([("o1", "c1")], "order_id string, customer_id string")
    df.write.parquet(os.path.join(scratch, "shop_orders.parquet"))
    with pytest.raises(MissingColumnError) as err:
        read_table(spark, scratch, "shop_orders")
    assert "shop_orders" in str(err.value) and "order_status" in str(err.value)


def test_parquet_and_csv_give_the_same_marts(spark, data_root, scratch):
    location = f"{data_root}/sf0.001"
    for table in (
        "shop_orders", "order_items", "shop_customers", "order_payments", "order_reviews", "products"
    ):
        df = spark.read.parquet(f"{location}/{table}.parquet")
        (
            df.write.option("header", True)
            .option("escape", '"')
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(os.path.join(scratch, f"{table}.csv"))
        )
    from marketlens.operators.marts import MARTS

    parquet_model = order_model(spark, location)
    csv_model = order_model(spark, scratch, fmt="csv")
    for name, build in MARTS.items():
        a = sorted(map(tuple, build(parquet_model).collect()))
        b = sorted(map(tuple, build(csv_model).collect()))
        assert a == b, name


def test_csv_with_inferred_types_gives_declared_types(spark, scratch):
    _write(
        scratch,
        "order_items.csv",
        "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
        "o1,1,p1,s1,2018-01-02 00:00:00,10.5,1\n",
    )
    df = read_table(spark, scratch, "order_items", fmt="csv", infer_schema=True)
    types = dict(df.dtypes)
    assert types["price"] == "double" and types["order_item_id"] == "int"
    assert types["freight_value"] == "double"
    assert types["shipping_limit_date"] == "timestamp_ntz"
    assert df.first().freight_value == 1.0


def test_table_stored_as_a_folder_of_part_files(spark, data_root, scratch):
    location = f"{data_root}/sf0.001"
    spark.read.parquet(f"{location}/order_items.parquet").repartition(4).write.parquet(
        os.path.join(scratch, "order_items.parquet")
    )
    single = read_table(spark, location, "order_items")
    parts = read_table(spark, scratch, "order_items")
    assert parts.columns == single.columns
    assert parts.exceptAll(single).count() == 0 and single.exceptAll(parts).count() == 0
