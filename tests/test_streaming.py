"""Streaming jobs on small files landing one per micro-batch."""

import datetime as dt
import os

import pytest

from marketlens.operators.upsert import read_keyed
from marketlens.sources.tables import MissingColumnError
from marketlens.streaming import orders as order_streams
from marketlens.streaming import payments, reviews, sales
from marketlens.streaming.runner import finish, stop_after
from marketlens.streaming.sources import stream_table
from tests.fixtures import ITEMS_DDL, ts

ORDERS_FULL_DDL = (
    "order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
    "order_estimated_delivery_date timestamp_ntz"
)


def _land(spark, folder, batches, ddl):
    """Write each batch of rows as its own file, in order."""
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(folder, f"b{n:03d}"))
    return folder


def _land_flat(spark, folder, batches, ddl):
    """Land batches as files directly inside ``folder``."""
    staging = os.path.join(folder, "_staging")
    _land(spark, staging, batches, ddl)
    target = os.path.join(folder, "landing")
    os.makedirs(target)
    for n in range(len(batches)):
        part = next(f for f in os.listdir(os.path.join(staging, f"b{n:03d}")) if f.endswith(".parquet"))
        os.link(os.path.join(staging, f"b{n:03d}", part), os.path.join(target, f"{n:03d}.parquet"))
    return target


def _orders_folder(spark, scratch):
    rows = [
        ("o1", "c1", "delivered", ts("2020-01-01 10:00:00"), ts("2020-01-01 11:00:00"),
         ts("2020-01-02 10:00:00"), ts("2020-01-05 10:00:00"), ts("2020-01-10 00:00:00")),
        ("o2", "c1", "delivered", ts("2020-01-02 10:00:00"), ts("2020-01-02 11:00:00"),
         ts("2020-01-03 10:00:00"), ts("2020-01-06 10:00:00"), ts("2020-01-10 00:00:00")),
        ("o3", "c2", "shipped", ts("2020-01-02 12:00:00"), ts("2020-01-02 13:00:00"),
         ts("2020-01-03 10:00:00"), None, ts("2020-01-10 00:00:00")),
    ]
    spark.createDataFrame(rows, ORDERS_FULL_DDL).write.parquet(os.path.join(scratch, "shop_orders.parquet"))
    return scratch


def _item(oid, n, price):
    return (oid, n, "p1", "s1", ts("2020-01-03 00:00:00"), price, 1.0)


def test_sales_daily_counts_repeats_once_across_batches_and_restarts(spark, scratch):
    location = _orders_folder(spark, scratch)
    batches = [
        [_item("o1", 1, 10.0), _item("o1", 2, 5.0)],
        [_item("o1", 1, 10.0), _item("o2", 1, 7.25)],   # the first line again
        [_item("o3", 1, 99.0), _item("o2", 2, float("nan"))],  # not delivered; incomplete
        [_item("o2", 1, 7.25), _item("o9", 1, 1.0)],    # repeat; unknown order
        [_item("o1", 3, 0.5)],
    ]
    folder = _land_flat(spark, os.path.join(scratch, "items"), batches, ITEMS_DDL)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    args = (spark, folder, location, out, ck)
    first = sales.start_sales_daily(*args, max_files_per_trigger=1, available_now=False)
    stop_after(first, batches=2)
    finish(sales.start_sales_daily(*args, max_files_per_trigger=1))
    rows = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert rows == [(dt.date(2020, 1, 1), 3, 15.5), (dt.date(2020, 1, 2), 1, 7.25)]


def test_orders_that_arrive_after_the_start_count(spark, scratch):
    location = _orders_folder(spark, scratch)
    folder = _land_flat(spark, os.path.join(scratch, "items"), [[_item("o9", 1, 4.0)], [_item("o1", 1, 1.0)]], ITEMS_DDL)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    query = sales.start_sales_daily(spark, folder, location, out, ck, max_files_per_trigger=2, available_now=False)
    stop_after(query, batches=1)
    assert spark.read.parquet(out).count() == 1
    late = ("o9", "c1", "delivered", *[ts(f"2020-02-0{day} 10:00:00") for day in range(1, 6)])
    spark.createDataFrame([late], ORDERS_FULL_DDL).write.mode("append").parquet(f"{location}/shop_orders.parquet")
    more = spark.createDataFrame([_item("o1", 2, 1.0)], ITEMS_DDL)
    more.coalesce(1).write.mode("append").parquet(folder)
    finish(sales.start_sales_daily(spark, folder, location, out, ck))
    rows = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert rows == [(dt.date(2020, 1, 1), 2, 2.0), (dt.date(2020, 2, 1), 1, 4.0)]


def test_dedup_reviews_removes_copies_arriving_far_apart(spark, scratch):
    ddl = (
        "review_id string, order_id string, review_score string, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"
    )
    day = ts("2020-01-05 00:00:00")
    a = ("r1", "o1", "5", None, "good", day, None)
    b = ("r1", "o2", "5", None, "good", day, None)  # same review id on another order
    c = ("r2", "o3", " 4 ", None, None, day, None)
    folder = _land_flat(spark, os.path.join(scratch, "rev"), [[a, c], [b], [a], [c, a]], ddl)
    out = os.path.join(scratch, "out")
    finish(reviews.start_dedup_reviews(spark, folder, out, os.path.join(scratch, "ck"),
                                       max_files_per_trigger=1))
    got = sorted((r.review_id, r.order_id, r.review_score) for r in spark.read.parquet(out).collect())
    assert got == [("r1", "o1", "5"), ("r1", "o2", "5"), ("r2", "o3", " 4 ")]


def test_review_scores_daily_counts_late_rows(spark, scratch):
    ddl = "review_id string, order_id string, review_score string, review_creation_date timestamp_ntz"
    d1, d2 = ts("2020-01-01 00:00:00"), ts("2020-02-01 00:00:00")
    batches = [
        [("r1", "o1", "5", d2), ("r2", "o2", "abc", d2)],
        [("r3", "o3", "3", d1)],            # arrives after newer rows
        [("r1", "o1", "5", d2), ("r4", "o4", "4", d2)],
    ]
    folder = _land_flat(spark, os.path.join(scratch, "rev"), batches, ddl)
    out = os.path.join(scratch, "out")
    finish(reviews.start_review_scores_daily(spark, folder, out, os.path.join(scratch, "ck"),
                                             max_files_per_trigger=1))
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(dt.date(2020, 1, 1), 1, 3.0), (dt.date(2020, 2, 1), 2, 4.5)]


def test_payments_by_type(spark, scratch):
    ddl = "order_id string, payment_sequential int, payment_type string, payment_value double"
    batches = [
        [("o1", 1, "credit_card", 10.0), ("o1", 2, "voucher", 5.0)],
        [("o1", 3, "voucher", 5.0), ("o2", 1, "voucher", 5.0), ("o3", 1, "credit_card", None)],
        [("o2", 2, "voucher", 2.5)],
    ]
    folder = _land_flat(spark, os.path.join(scratch, "pay"), batches, ddl)
    out = os.path.join(scratch, "out")
    finish(*payments.start_payments_by_type(spark, folder, out, os.path.join(scratch, "ck"),
                                            max_files_per_trigger=1))
    got = sorted(tuple(r) for r in payments.read_payments_by_type(spark, out).collect())
    assert got == [("credit_card", 1, 1, 10.0), ("voucher", 3, 2, 12.5)]


def test_latest_status_never_goes_back_and_alerts_once(spark, scratch):
    est = ts("2020-01-10 00:00:00")
    shipped = ("o1", "c1", "shipped", ts("2020-01-01 10:00:00"), ts("2020-01-01 11:00:00"),
               ts("2020-01-02 10:00:00"), None, est)
    delivered = ("o1", "c1", "delivered", ts("2020-01-01 10:00:00"), ts("2020-01-01 11:00:00"),
                 ts("2020-01-02 10:00:00"), ts("2020-01-14 09:00:00"), est)
    later = ("o1", "c1", " Delivered", ts("2020-01-01 10:00:00"), ts("2020-01-01 11:00:00"),
             ts("2020-01-02 10:00:00"), ts("2020-01-16 09:00:00"), est)
    on_time = ("o2", "c2", "delivered", ts("2020-01-01 10:00:00"), ts("2020-01-01 11:00:00"),
               ts("2020-01-02 10:00:00"), ts("2020-01-10 23:00:00"), est)
    batches = [[delivered], [shipped, on_time], [later], [delivered]]
    folder = _land_flat(spark, os.path.join(scratch, "orders"), batches, ORDERS_FULL_DDL)
    out = os.path.join(scratch, "status")
    finish(order_streams.start_order_latest_status(
        spark, folder, out, os.path.join(scratch, "ck1"), max_files_per_trigger=1))
    current = {r.order_id: r for r in order_streams.read_table_or_empty(spark, out, ORDERS_FULL_DDL).collect()}
    assert set(current) == {"o1", "o2"}
    # Both o1 delivered snapshots rank equal on status and filled milestones;
    # the later estimated date is equal too, so the row values break the tie.
    assert current["o1"].order_status.strip().lower() == "delivered"
    alerts_out = os.path.join(scratch, "alerts")
    finish(order_streams.start_late_delivery_alerts(
        spark, folder, alerts_out, os.path.join(scratch, "ck2"), max_files_per_trigger=1))
    alerts = [tuple(r) for r in read_keyed(spark, alerts_out).collect()]
    assert alerts == [("o1", 6)]


def test_sales_daily_with_published_clean_orders(spark, scratch):
    from marketlens.operators.cleaning import clean_table
    from marketlens.sources.tables import read_table

    location = _orders_folder(spark, scratch)
    published = os.path.join(scratch, "clean_orders")
    clean_table(read_table(spark, location, "shop_orders"), "shop_orders").write.parquet(published)
    batches = [[_item("o1", 1, 10.0)], [_item("o2", 1, 2.5), _item("o1", 1, 10.0)]]
    folder = _land_flat(spark, os.path.join(scratch, "items"), batches, ITEMS_DDL)
    out = os.path.join(scratch, "out")
    finish(sales.start_sales_daily(
        spark, folder, location, out, os.path.join(scratch, "ck"), max_files_per_trigger=1,
        clean_orders=spark.read.parquet(published),
    ))
    rows = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert rows == [(dt.date(2020, 1, 1), 1, 10.0), (dt.date(2020, 1, 2), 1, 2.5)]


def test_a_missing_column_stops_the_stream_at_its_start(spark, data_root, scratch):
    items = spark.read.parquet(f"{data_root}/sf0.001/order_items.parquet")
    items.drop("seller_id").write.parquet(f"{scratch}/items")
    with pytest.raises(MissingColumnError, match="order_items.*seller_id"):
        stream_table(spark, f"{scratch}/items", "order_items")
