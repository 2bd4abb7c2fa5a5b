"""Keyed upserts into a Parquet table, without a table format that offers MERGE.

The table is partitioned by a hash bucket of its key, below a partition that
records the number of buckets, so every merge places a key where earlier ones
did.  A merge reads only the buckets the update touches, picks one row per key
from the old rows and the update, and rewrites exactly those buckets with
dynamic partition overwrite.  The merged rows are staged in a hidden folder of
the table first, so the write never reads the files it replaces.  The staged rows
are removed once the table holds them.  After a failed write they stay: readers
take them in place of the buckets that may be damaged, and the next merge writes
those again first.  One job at a time may merge into a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import create_file, delete_folder, names_in

BUCKETS = "_buckets"
BUCKET = "_bucket"
STAGED = "_staged-"
REPAIRED = "_repaired-"


def pick_latest(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row greatest under ``order``, then all columns.

    A ``max`` over a struct whose leading fields are the ordering: partial
    aggregation runs map-side, so a key with very many rows is reduced before
    the shuffle.  Remaining ties break on the row's own values, so the pick is
    deterministic.
    """
    values = [c for c in df.columns if c != key]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(c) for c in values],
    )
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in values]).select(*df.columns)


def _placed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    return df.withColumn(BUCKETS, F.lit(buckets)).withColumn(BUCKET, bucket)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The table with its bucket columns; staged rows stand for the buckets of a write that failed."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        table = None
    for staged in _unfinished(spark, path):
        rows = spark.read.parquet(staged)
        if table is not None:
            # At most one number per bucket reaches the driver.
            buckets = [r[0] for r in rows.select(BUCKET).distinct().collect()]
            rows = rows.unionByName(table.where(~F.col(BUCKET).isin(buckets)))
        table = rows
    return table


def _unfinished(spark: SparkSession, path: str) -> list[str]:
    """Complete staged rows that the table may not hold yet: one folder at most."""
    names = set(names_in(spark, path))
    left = [n for n in names if n.startswith(STAGED) and n.replace(STAGED, REPAIRED) not in names]
    return [f"{path}/{n}" for n in left if "_SUCCESS" in names_in(spark, f"{path}/{n}")]


def _write_buckets(spark: SparkSession, path: str, staged: str) -> None:
    (
        spark.read.parquet(staged)
        .repartition(BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKETS, BUCKET)
        .parquet(path)
    )


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` without its bucket columns, or None if there is none."""
    table = _read(spark, path)
    return None if table is None else table.drop(BUCKETS, BUCKET)


def recorded_buckets(table: DataFrame) -> int:
    """The number of buckets a keyed table was created with."""
    if BUCKETS not in table.columns:
        raise ValueError(f"the table records no bucket count in {BUCKETS}; write it anew with upsert")
    return table.select(BUCKETS).first()[0]


def rows_in_buckets(table: DataFrame, numbers: Sequence[int]) -> DataFrame:
    """Rows of the given buckets; the literal list prunes all other folders from the scan."""
    return table.where(F.col(BUCKET).isin(list(numbers))).drop(BUCKETS, BUCKET)


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str,
    resolve: Callable[[DataFrame], DataFrame] | None = None,
    buckets: int = 64,
) -> None:
    """Merge ``updates`` into the keyed table at ``path``.

    ``resolve`` reduces old and new rows to one row per key; by default a new
    row replaces the old one (``updates`` must then hold one row per key).
    Keys absent from ``updates`` keep their rows; new keys are inserted.  An
    empty update leaves the table as it is.  ``buckets`` applies when the table
    is created; an existing table keeps its own number.
    """
    for staged in _unfinished(spark, path):
        _write_buckets(spark, path, staged)
        create_file(spark, staged.replace(STAGED, REPAIRED))
    current = _read(spark, path)
    if current is not None:
        buckets = recorded_buckets(current)
    # At most one number per bucket reaches the driver.
    touched = [r[0] for r in _placed(updates, key, buckets).select(BUCKET).distinct().collect()]
    if not touched:
        return
    merged = updates
    if current is not None:
        old = rows_in_buckets(current, touched).select(*updates.columns)
        if resolve is None:
            old = old.join(updates.select(key), key, "left_anti")
        merged = old.unionByName(updates)
    if resolve is not None:
        merged = resolve(merged)
    staged = f"{path}/{STAGED}{uuid.uuid4().hex[:12]}"
    _placed(merged, key, buckets).write.parquet(staged)
    _write_buckets(spark, path, staged)
    delete_folder(spark, staged)
