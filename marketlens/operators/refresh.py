"""Rebuilding and publishing the eleven marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.marts import MARTS
from marketlens.operators.model import OrderModel
from marketlens.sources.sinks import TableSink


def publish(spark: SparkSession, sink: TableSink, name: str, df: DataFrame) -> DataFrame:
    """Create or replace table ``name`` with ``df``; return what the table holds."""
    sink.write(name, df)
    return sink.read(spark, name)


def refresh_all_marts(
    spark: SparkSession,
    model: OrderModel,
    sink: TableSink,
    durable: bool = False,
    marts: Mapping[str, Callable[[OrderModel], DataFrame]] = MARTS,
) -> DataFrame:
    """Build the eleven marts from one model and replace each published table.

    The tables the marts share are kept for the duration of the refresh (see
    :meth:`OrderModel.keep_shared`; ``durable`` checkpoints the large ones),
    so each input is cleaned and joined once instead of once per mart.  Marts
    are written in publication order and a failed write stops the refresh by
    raising.  Returns one row per mart with the row count read back from its
    table.
    """
    release = model.keep_shared(durable)
    try:
        for name, build in marts.items():
            sink.write(name, build(model))
    finally:
        release()
    counts = [(name, sink.count(spark, name)) for name in marts]
    return spark.createDataFrame(counts, "mart string, row_count bigint")
