"""Shared helpers: reading, intermediate tables, hot-key-safe lookups."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import shared_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


# Rows that Spark sends to a Python worker at once; its default suits short values.
TEXTS_PER_BATCH = 2000


def send_few_texts(spark: SparkSession) -> None:
    """Lower the session's Arrow batches so that a batch of long texts fits a worker's memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, TEXTS_PER_BATCH)


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return it as read back.

    Cuts lineage, so a lost executor costs a re-read instead of a recomputation,
    and gives the planner the table's true size: it then broadcasts the table in
    a join only below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = df.sparkSession
    send_few_texts(spark)
    path = shared_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_spread(rows: DataFrame, table: DataFrame, key: str, by: str, share: int = 200) -> DataFrame:
    """Inner join of ``rows`` with ``table`` on ``key``, also if a few keys hold most rows.

    ``table`` has one row for each key.  A key that more than one in ``share`` rows hold is dealt
    over several tasks by a hash of the column ``by``, and its row of ``table`` is sent to each of
    them.  There are fewer than ``share`` such keys, whatever the size, so their list is
    broadcast.  ``rows`` is read three times: pass a stored table.
    """
    total = rows.count()
    counts = rows.groupBy(key).agg(F.count("*").alias("__n")).where(F.col("__n") * share > total)
    parts = F.ceil(F.col("__n") * share / F.lit(max(total, 1))).cast("int")
    hot = F.broadcast(counts.select(key, parts.alias("__parts")))
    part = F.coalesce(F.pmod(F.xxhash64(by), F.col("__parts")), F.lit(0)).cast("int")
    dealt = rows.join(hot, key, "left").withColumn("__part", part).drop("__parts")
    every = F.explode(F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1))
    copied = table.join(hot, key, "left").withColumn("__part", every).drop("__parts")
    return dealt.join(copied, [key, "__part"]).drop("__part")


# Largest filter that tasks receive: 2 ** 30 bits, 128 MB.  A smaller one is taken for fewer keys.
MAX_FILTER_BITS = 30
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class KeyFilter:
    """Tells which 64-bit keys can't be in a set; its size is bounded, whatever the set's.

    Each key of the set marks one of ``2 ** bits`` places.  Others may meet a marked place by
    chance, so what passes still has to be joined or counted exactly.
    """

    bits: int
    marks: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = (keys.astype(np.uint64) * _STEP) >> np.uint64(64 - self.bits)
        return self.marks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) != 0

    def column(self, key: str) -> Column:
        """Whether the long column ``key`` passes."""
        return F.arrow_udf(lambda keys: pa.array(self.may_hold(keys.to_numpy())), "boolean")(key)


def key_filter(keys: DataFrame) -> KeyFilter:
    """A filter of the one long column of ``keys``, which is read twice."""
    bits = min(MAX_FILTER_BITS, max(10, (16 * keys.count()).bit_length()))

    def place(keys: pa.Array) -> pa.Array:
        places = (keys.to_numpy().astype(np.uint64) * _STEP) >> np.uint64(64 - bits)
        return pa.array(places.astype(np.int64))

    placed = keys.select(F.arrow_udf(place, "long")(keys.columns[0]).alias("place"))
    one = F.expr("shiftleft(1L, cast(place & 63 as int))")
    found = placed.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(one).alias("word")).toArrow()
    marks = np.zeros(1 << (bits - 6), np.uint64)
    marks[found["at"].to_numpy()] = found["word"].to_numpy().view(np.uint64)
    return KeyFilter(bits, marks)
