"""Marts released together, from a refresh or from streams whose rows come in any order."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators.marts import MARTS
from marketlens.operators.model import OrderModel
from marketlens.operators.releases import control_totals, release_all_marts, released, released_tables
from marketlens.schemas import ANALYTIC_COLUMNS, INPUT_TABLES
from marketlens.sources.tables import MissingColumnError, load_raw_tables
from marketlens.streaming import marts as streamed
from marketlens.streaming.runner import finish
from tests.compare import assert_rows_equal
from tests.fixtures import micro_tables


def assert_marts_equal(spark, root, model):
    tables = released_tables(spark, root)
    for name, build in MARTS.items():
        assert_rows_equal(tables.read(spark, name).collect(), build(model).collect())


def test_a_failed_refresh_leaves_the_earlier_release(spark, scratch):
    model = OrderModel.from_raw(micro_tables(spark))
    with pytest.raises(FileNotFoundError):
        released_tables(spark, scratch)
    release_all_marts(spark, model, scratch)
    before = released(spark, scratch)

    def fail(model):
        raise RuntimeError("made to fail")

    broken = {**MARTS, "payment_analytics": fail}
    with pytest.raises(RuntimeError):
        release_all_marts(spark, model, scratch, marts=broken)
    assert released(spark, scratch) == before
    assert_marts_equal(spark, scratch, model)
    assert release_all_marts(spark, model, scratch).count() == len(MARTS)
    assert released(spark, scratch)[0] == 2
    totals = {r.mart: (r.row_count, r.control_total) for r in control_totals(spark, scratch).collect()}
    assert totals["order_payment_breakdown"] == (
        model.rollup_exact.count(), model.rollup_exact.agg(F.sum("payment_value")).first()[0]
    )


def _arriving(raw, keep):
    parts = [
        raw.get(t).where(keep(t)).select(F.struct(*ANALYTIC_COLUMNS[t]).alias(t)) for t in INPUT_TABLES
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows


# Which tables come in the first, second and third batch; the others are dealt by a hash.
ORDERS_OF_ARRIVAL = [
    {"order_reviews": 0, "products": 0, "shop_orders": 2},
    {"shop_orders": 0, "order_items": 0, "products": 2, "shop_customers": 1},
]


@pytest.mark.parametrize("arrival", ORDERS_OF_ARRIVAL)
def test_any_order_of_arrival_gives_the_batch_marts(spark, data_root, scratch, arrival):
    raw = load_raw_tables(spark, f"{data_root}/odd")
    for number in range(3):
        def comes_now(table, number=number):
            own = F.pmod(F.xxhash64(*ANALYTIC_COLUMNS[table]), F.lit(3))
            return F.lit(arrival[table] == number) if table in arrival else own == number

        batch = _arriving(raw, comes_now)
        assert streamed.apply_batch(spark, batch, number, f"{scratch}/rows", f"{scratch}/marts")
        # The same batch again, as after a stop before the stream noted that it was done.
        assert streamed.apply_batch(spark, batch, number, f"{scratch}/rows", f"{scratch}/marts") is None
    assert_marts_equal(spark, f"{scratch}/marts", OrderModel.from_raw(raw))


def test_a_batch_joins_its_orders_once_and_repeated_rows_add_nothing(spark, scratch, monkeypatch):
    raw, built, init = micro_tables(spark), [], OrderModel.__init__
    monkeypatch.setattr(OrderModel, "__init__", lambda self, *args: built.append(self) or init(self, *args))
    store, marts = f"{scratch}/rows", f"{scratch}/marts"
    first = _arriving(raw, lambda table: F.lit(True))
    # Customers and products come again, as in a source that sends them whole every time.
    again = _arriving(raw, lambda table: F.lit(table in ("shop_customers", "products")))
    for number, batch in enumerate((first, again)):
        streamed.apply_batch(spark, batch, number, store, marts)
    assert len(built) == 2
    for table in (streamed.KNOWN_ORDERS, streamed.KNOWN_LINES):
        assert streamed.stored_rows(spark, store, table, "= 0").count() > 0
        assert streamed.stored_rows(spark, store, table, "= 1").count() == 0
    assert_marts_equal(spark, marts, OrderModel.from_raw(raw))


def test_stream_goes_on_where_it_stopped(spark, scratch):
    raw = micro_tables(spark)
    args = (spark, f"{scratch}/landing", f"{scratch}/marts", f"{scratch}/checkpoint")
    for late in (False, True):
        for table in INPUT_TABLES:
            rows = raw.get(table).withColumn("_late", F.xxhash64(*ANALYTIC_COLUMNS[table]) % 2 == 0)
            rows.where(F.col("_late") == late).drop("_late").coalesce(1).write.mode("append").parquet(
                os.path.join(scratch, "landing", table)
            )
        finish(streamed.start_all_marts(*args))
    assert released(spark, f"{scratch}/marts")[0] == 2
    assert_marts_equal(spark, f"{scratch}/marts", OrderModel.from_raw(raw))


def test_missing_column_is_named(spark, scratch):
    raw = micro_tables(spark)
    for table in INPUT_TABLES:
        raw.get(table).drop("payment_value").write.parquet(os.path.join(scratch, table))
    with pytest.raises(MissingColumnError, match="order_payments.*payment_value"):
        streamed.start_all_marts(spark, scratch, f"{scratch}/marts", f"{scratch}/checkpoint")
