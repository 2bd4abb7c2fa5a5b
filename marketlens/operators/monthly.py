"""The wide table of enriched order lines, stored by purchase month.

New raw rows can change old months: a late review adds rows to the month its order was bought in.
An update joins only the months that new rows can reach, and writes only those whose rows differ
from the stored ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.incremental import combine, restrict_to_days, touched_days
from marketlens.operators.model import OrderModel
from marketlens.session import names_in
from marketlens.sources.tables import RawTables

MONTH = "month"


def _month(day: str) -> Column:
    return F.trunc(day, "month").cast("date")


def _contents(rows: DataFrame) -> DataFrame:
    """(month, rows, and two sums of row hashes): equal for the same rows in any order, repeats counted."""
    columns = sorted(c for c in rows.columns if c != MONTH)
    hashes = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")).alias(f"hash{seed}") for seed in (1, 2)]
    return rows.groupBy(MONTH).agg(F.count("*").alias("rows"), *hashes)


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """The stored table.  A condition on ``month`` reads only the months it allows."""
    return spark.read.parquet(path)


def _stored_months(spark: SparkSession, path: str) -> list:
    names = [name.partition("=") for name in names_in(spark, path)]
    return sorted(dt.date.fromisoformat(value) for column, _, value in names if column == MONTH)


def _write_months(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)


def write_changed_months(spark: SparkSession, path: str, enriched: DataFrame) -> list:
    """Store the months of ``enriched`` that differ from those at ``path``; returns them, sorted.

    ``enriched`` must hold all rows of its months.  Other months keep their files.  A write that
    fails may leave months missing; the same call then finds that they differ and writes them.
    The rows are joined once: the first write compares nothing, later ones keep them meanwhile.
    """
    rows = enriched.withColumn(MONTH, _month("order_date"))
    rows = rows.repartition(MONTH, F.pmod(F.xxhash64("order_id"), F.lit(8)))  # a few files a month
    if not _stored_months(spark, path):
        _write_months(rows, path)
        return _stored_months(spark, path)
    rows.persist()
    try:
        new = _contents(rows)
        changed = new.join(_contents(read_months(spark, path)), new.columns, "left_anti")
        months = sorted(r[MONTH] for r in changed.select(MONTH).collect())  # one row a month
        if months:
            _write_months(rows.where(F.col(MONTH).isin(months)), path)
    finally:
        rows.unpersist()
    return months


def add_rows(spark: SparkSession, path: str, earlier: RawTables, arrived: RawTables) -> list:
    """Bring the table at ``path``, built from ``earlier``, up to date with ``arrived``; returns changed months."""
    together = combine(earlier, arrived)
    days = touched_days(together, arrived).select(_month("order_date").alias("first")).distinct()
    days = days.select(F.explode(F.sequence("first", F.last_day("first"))).alias("order_date"))
    return write_changed_months(spark, path, OrderModel.from_raw(restrict_to_days(together, days)).enriched)


def month_totals(spark: SparkSession, path: str) -> DataFrame:
    """(month, row_count, total_price) of the stored table."""
    price = F.sum(F.col("price").cast("decimal(18,2)")).cast("double").alias("total_price")
    return read_months(spark, path).groupBy(MONTH).agg(F.count("*").alias("row_count"), price)
