"""The wide table by month: late rows rewrite only the months they change."""

import os

from pyspark.sql import functions as F

from marketlens.operators import monthly
from marketlens.operators.model import OrderModel
from marketlens.schemas import INPUT_TABLES
from marketlens.sources.tables import RawTables, load_raw_tables
from tests.compare import assert_rows_equal
from tests.fixtures import micro_tables


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_late_rows_rewrite_only_their_months(spark, data_root, scratch):
    raw = load_raw_tables(spark, f"{data_root}/odd")
    path = f"{scratch}/lines"
    reviewed = OrderModel.from_raw(raw).enriched.orderBy("order_date", "order_id").select("order_id", "order_date").first()
    late = raw.order_reviews.where(F.col("order_id") == reviewed.order_id)
    earlier = RawTables(**{t: raw.get(t) for t in INPUT_TABLES} | {"order_reviews": raw.order_reviews.exceptAll(late)})
    arrived = RawTables(**{t: raw.get(t).limit(0) for t in INPUT_TABLES} | {"order_reviews": late})
    monthly.write_changed_months(spark, path, OrderModel.from_raw(earlier).enriched)
    before = _files(path)

    assert monthly.add_rows(spark, path, earlier, arrived) == [reviewed.order_date.replace(day=1)]
    month = f"month={reviewed.order_date:%Y-%m}-01"
    assert {f for f in before if month not in f} == {f for f in _files(path) if month not in f}
    whole = OrderModel.from_raw(raw).enriched
    assert_rows_equal(monthly.read_months(spark, path).select(*whole.columns).collect(), whole.collect())

    # The same reviews again are equal to earlier ones.
    after = _files(path)
    assert monthly.add_rows(spark, path, raw, arrived) == []
    assert _files(path) == after
    one = monthly.read_months(spark, path).where(F.col("month") == reviewed.order_date.replace(day=1))
    assert "PartitionFilters: [isnotnull(month" in one._jdf.queryExecution().executedPlan().toString()


def test_first_write_compares_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(monthly, "_contents", None)
    enriched = OrderModel.from_raw(micro_tables(spark)).enriched
    months = monthly.write_changed_months(spark, f"{scratch}/lines", enriched)
    assert months == sorted({r.order_date.replace(day=1) for r in enriched.collect()})
    assert monthly.read_months(spark, f"{scratch}/lines").count() == enriched.count()
