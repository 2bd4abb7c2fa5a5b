"""The consistency laws detect a damaged mart."""

from pyspark.sql import functions as F

from marketlens.operators.audit import mart_consistency_check
from marketlens.operators.refresh import refresh_all_marts
from marketlens.plans.common import order_model
from marketlens.sources.sinks import ParquetTableSink


def test_laws_hold_then_fail_on_a_damaged_mart(spark, data_root, scratch):
    model = order_model(spark, f"{data_root}/sf0.001")
    sink = ParquetTableSink(scratch)
    refresh_all_marts(spark, model, sink)
    verdicts = {r.check_name: r.passed for r in mart_consistency_check(model, spark, sink).collect()}
    assert verdicts == {
        "rollup_row_marts": True, "rollup_counts": True,
        "delivered_counts": True, "revenue_agrees": True,
    }
    # Drop one day's sales from the published table.
    damaged_daily = sink.read(spark, "fact_sales_daily").checkpoint(eager=True)
    first_day = damaged_daily.agg(F.min("order_date")).first()[0]
    sink.write("fact_sales_daily", damaged_daily.where(F.col("order_date") != first_day))
    verdicts = {r.check_name: r.passed for r in mart_consistency_check(model, spark, sink).collect()}
    assert verdicts["rollup_counts"] is False
    assert verdicts["revenue_agrees"] is False
    assert verdicts["rollup_row_marts"] is True
