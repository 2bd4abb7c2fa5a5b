"""Jobs that publish marts to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import marts
from marketlens.operators.refresh import publish
from marketlens.operators.refresh import refresh_all_marts as refresh
from marketlens.plans.common import order_model
from marketlens.session import shared_folder
from marketlens.sources.sinks import ParquetTableSink, TableSink


def publish_mart_overwrite(spark: SparkSession, location: str) -> DataFrame:
    """Publish the daily sales mart to a table and return the table's rows."""
    sink = ParquetTableSink(shared_folder(spark, "marts"))
    mart = marts.fact_sales_daily(order_model(spark, location).rollup_exact)
    return publish(spark, sink, "fact_sales_daily", mart)


def refresh_all_marts_into(
    spark: SparkSession, location: str, sink: TableSink, fmt: str = "parquet"
) -> DataFrame:
    """The whole job: read the six raw tables under ``location``, rebuild and
    publish all eleven marts to ``sink``; returns (mart, row_count) per table.

    Rerunning after an interrupted run needs no cleanup: every table is
    replaced whole, so stale and half-written tables are overwritten.
    """
    return refresh(spark, order_model(spark, location, fmt), sink)


def refresh_all_marts(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild and publish the eleven marts under a fresh shared folder."""
    return refresh_all_marts_into(spark, location, ParquetTableSink(shared_folder(spark, "marts")))
