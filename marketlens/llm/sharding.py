"""Placement of records in shards of equal size by fixed virtual slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
# How far above the mean a shard may stay when a map is edited.
TOLERANCE = 0.01

# Gives the largest slot left to the shard with the fewest bytes, again and again.
PLACE_LARGEST_FIRST = """
aggregate(
  moving,
  struct(loads AS loads, CAST(array() AS array<int>) AS shards),
  (done, slot) -> struct(
    transform(done.loads, (load, i) ->
      load + if(i + 1 = array_position(done.loads, array_min(done.loads)), slot.bytes, 0L)) AS loads,
    array_append(done.shards, CAST(array_position(done.loads, array_min(done.loads)) - 1 AS int)) AS shards
  ),
  done -> done.shards
)
"""


def slot_of(keys: list[str], slots: int = SLOTS) -> Column:
    """The virtual slot of a record: its keys decide, now and after any rebalancing."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def edit_slot_map(totals: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """(slot, shard): which of ``shards`` shards holds each slot.

    ``totals`` has columns slot and bytes, ``current`` is an earlier map.  Slots stay where
    they are unless their shard is gone or over its equal part; those move, and new ones
    come, to the emptiest shard.  Both tables have a row for each slot at most, so placing
    them is the work of one task.
    """
    if current is None:
        current = totals.select("slot", F.lit(None).cast("int").alias("shard")).where("false")
    known = totals.select("slot", F.col("bytes").cast("long")).join(current.select("slot", "shard"), "slot", "left")
    mean = F.sum("bytes").over(Window.partitionBy()) / shards
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy("slot"))
    stays = F.coalesce((F.col("shard") < shards) & (filled <= mean * (1 + TOLERANCE)), F.lit(False))
    marked = known.withColumn("stays", stays)
    load = [F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == i), F.col("bytes"))), F.lit(0)) for i in range(shards)]
    leaving = F.collect_list(F.when(~F.col("stays"), F.struct((-F.col("bytes")).alias("less"), "slot", "bytes")))
    one = marked.agg(F.array(*load).cast("array<bigint>").alias("loads"), F.array_sort(leaving).alias("moving"))
    moved = one.select(F.explode(F.arrays_zip(F.col("moving.slot").alias("slot"), F.expr(PLACE_LARGEST_FIRST).alias("shard"))).alias("to"))
    return marked.where("stays").select("slot", "shard").union(moved.select("to.slot", "to.shard"))


def save_slot_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Store a version of the map; an existing version is never changed."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """(slot, shard) of one version, the newest unless given."""
    stored = spark.read.schema("slot int, shard int, version int").parquet(path)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == version).drop("version")


def slot_totals(records: DataFrame) -> DataFrame:
    """(slot, bytes, records) of a table with columns virtual_slot and size."""
    return records.groupBy(F.col("virtual_slot").alias("slot")).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("records")
    )


def place_records(records: DataFrame, totals: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """``records`` with ``shard`` and ``position``, numbered from 0 without gaps in each shard.

    ``records`` has a column virtual_slot.  Positions follow the slots of a shard and then
    ``order``; only records of one slot are sorted together.  The map and the totals have a
    row for each slot, so they are always small enough to send everywhere.
    """
    earlier = F.sum("records").over(Window.partitionBy("shard").orderBy("slot")) - F.col("records")
    places = totals.join(slot_map, "slot").select(F.col("slot").alias("virtual_slot"), "shard", earlier.alias("__before"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    ranked = records.withColumn("__rank", rank).join(F.broadcast(places), "virtual_slot")
    return ranked.withColumn("position", F.col("__rank") + F.col("__before")).drop("__rank", "__before")


def measured_documents(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot): one row for each document, without its text.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.  Rows that
    share a doc_id are spread by their texts.
    """
    text = F.coalesce("text", F.lit(""))
    measured = documents.select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return measured.withColumn("virtual_slot", slot_of(["doc_id", "text_crc32"], slots))


def write_shards(documents: DataFrame, slot_map: DataFrame, path: str, slots: int = SLOTS) -> None:
    """Write ``documents`` to a folder ``shard=N`` each, whole texts and all columns."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    slotted = documents.withColumn("__crc", crc).withColumn("__slot", slot_of(["doc_id", "__crc"], slots))
    placed = slotted.join(F.broadcast(slot_map.toDF("__slot", "shard")), "__slot").drop("__crc")
    placed.repartition("__slot").drop("__slot").write.partitionBy("shard").parquet(path)
