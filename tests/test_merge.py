"""Keyed upserts and the incremental daily sales merge against full rebuilds."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import marts
from marketlens.operators.incremental import merge_sales_daily
from marketlens.operators.model import OrderModel
from marketlens.operators.refresh import publish
from marketlens.operators.snapshots import latest_snapshots, upsert_snapshots
from marketlens.operators.upsert import read_keyed
from marketlens.sources.sinks import ParquetTableSink
from marketlens.sources.tables import RawTables, load_raw_tables, read_shop_orders
from tests.compare import assert_rows_equal


def _in_batch(df):
    """About one row in ten, chosen by a hash of the whole row."""
    return F.pmod(F.xxhash64(*df.columns), F.lit(10)) == 0


def test_upsert_in_two_steps_equals_one_pick(spark, data_root, scratch):
    orders = read_shop_orders(spark, f"{data_root}/odd")
    late = F.col("order_purchase_timestamp") >= F.lit("2023-06-01").cast("timestamp_ntz")
    path = os.path.join(scratch, "orders")
    upsert_snapshots(spark, path, latest_snapshots(orders.where(~late)))
    upsert_snapshots(spark, path, orders.where(late))
    # Replaying the same batch changes nothing.
    upsert_snapshots(spark, path, orders.where(late))
    assert_rows_equal(read_keyed(spark, path).collect(), latest_snapshots(orders).collect())


def test_incremental_merge_equals_rebuild(spark, data_root, scratch):
    raw = load_raw_tables(spark, f"{data_root}/odd")
    earlier = RawTables(**{t: df.where(~_in_batch(df)) for t, df in raw.items()})
    batch = RawTables(**{t: df.where(_in_batch(df)) for t, df in raw.items()})
    sink = ParquetTableSink(scratch)
    publish(spark, sink, "fact_sales_daily",
            marts.fact_sales_daily(OrderModel.from_raw(earlier).rollup_exact))
    before = sink.read(spark, "fact_sales_daily").collect()
    merged = merge_sales_daily(spark, earlier, batch, sink).collect()
    rebuilt = marts.fact_sales_daily(OrderModel.from_raw(raw).rollup_exact).collect()
    assert_rows_equal(merged, rebuilt)
    assert sorted(map(tuple, before)) != sorted(map(tuple, rebuilt))


class _FullDisk(ParquetTableSink):
    """Fails while writing the folders whose name ends in ``suffix``."""

    def __init__(self, root, suffix):
        super().__init__(root)
        self.suffix = suffix

    def _save(self, path, df):
        if path.endswith(self.suffix):
            df = df.withColumn("item", F.when(F.rand() >= 0, F.raise_error(F.lit("disk full"))))
        super()._save(path, df)


@pytest.mark.parametrize("suffix", ["t", ".copy"])
def test_a_failed_replacement_keeps_a_complete_table(spark, scratch, suffix):
    sink = ParquetTableSink(scratch)
    sink.write("t", spark.range(3))
    for _ in range(2):
        with pytest.raises(Exception, match="disk full"):
            _FullDisk(scratch, suffix).replace("t", spark.range(5))
        # The table itself fails only after its new contents are safe in the copy.
        assert sink.count(spark, "t") == (5 if suffix == "t" else 3)
    merged = sink.read(spark, "t").unionByName(spark.range(10, 12)).checkpoint()
    expected = merged.count()
    sink.replace("t", merged)
    assert sink.count(spark, "t") == spark.read.parquet(f"{scratch}/t").count() == expected


def test_merge_after_a_failed_write_equals_rebuild(spark, data_root, scratch):
    raw = load_raw_tables(spark, f"{data_root}/odd")
    earlier = RawTables(**{t: df.where(~_in_batch(df)) for t, df in raw.items()})
    batch = RawTables(**{t: df.where(_in_batch(df)) for t, df in raw.items()})
    sink = ParquetTableSink(scratch)
    publish(spark, sink, "fact_sales_daily",
            marts.fact_sales_daily(OrderModel.from_raw(earlier).rollup_exact))
    with pytest.raises(Exception, match="disk full"):
        merge_sales_daily(spark, earlier, batch, _FullDisk(scratch, "fact_sales_daily"))
    merged = merge_sales_daily(spark, earlier, batch, sink).collect()
    assert_rows_equal(merged, marts.fact_sales_daily(OrderModel.from_raw(raw).rollup_exact).collect())
