import zlib

from pyspark.sql import functions as F

from marketlens.llm import jobs, sharding
from tests.llm.rows import documents, odd_documents


def totals_of(spark, sizes):
    return spark.createDataFrame(list(enumerate(sizes)), "slot int, bytes long")


def loads(slot_map, sizes, shards):
    load = [0] * shards
    for row in slot_map.collect():
        load[row.shard] += sizes[row.slot]
    return load


def test_shards_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.document_shards(spark, folder).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {d: (len(t) + 1, zlib.crc32(t)) for d, t in texts.items()}
    size = [sum(r.size for r in rows if r.shard == i) for i in range(16)]
    assert max(size) - min(size) < 0.01 * sum(size) / 16
    for i in range(16):
        own = sorted(r.slot for r in rows if r.shard == i)
        assert own == list(range(len(own)))


def test_growing_moves_little_and_only_what_must(spark):
    sizes = [1000 + i * 37 % 500 for i in range(600)]
    totals = totals_of(spark, sizes)
    first = sharding.edit_slot_map(totals, 5)
    before = dict(first.collect())
    assert len(before) == 600 and max(loads(first, sizes, 5)) - min(loads(first, sizes, 5)) <= max(sizes)
    grown = sharding.edit_slot_map(totals, 6, first)
    after = dict(grown.collect())
    moved = {slot for slot in before if before[slot] != after[slot]}
    assert sum(sizes[s] for s in moved) < 1.1 * sum(sizes) / 6
    assert max(loads(grown, sizes, 6)) < 1.02 * sum(sizes) / 6
    shrunk = dict(sharding.edit_slot_map(totals, 4, first).collect())
    assert set(shrunk.values()) == {0, 1, 2, 3}
    assert all(shrunk[s] == shard for s, shard in before.items() if shard < 4)
    assert dict(sharding.edit_slot_map(totals, 5, first).collect()) == before


def test_map_versions(spark, scratch):
    for version, shard in ((1, 0), (2, 7)):
        one = spark.createDataFrame([(3, shard)], "slot int, shard int")
        sharding.save_slot_map(one, scratch + "/maps", version)
    assert sharding.load_slot_map(spark, scratch + "/maps").collect() == [(3, 7)]
    assert sharding.load_slot_map(spark, scratch + "/maps", 1).collect() == [(3, 0)]


def test_written_shards_hold_whole_rows(spark, scratch):
    docs = documents(spark, [f"text {i}" * i for i in range(50)])
    totals = sharding.slot_totals(sharding.measured_documents(docs, 64))
    slot_map = sharding.edit_slot_map(totals, 3)
    sharding.write_shards(docs, slot_map, scratch + "/out", 64)
    stored = spark.read.parquet(scratch + "/out")
    assert sorted(stored.select(docs.columns).collect()) == sorted(docs.collect())
    assert stored.select("shard").distinct().count() == 3


def test_odd_rows(spark):
    for rows in (odd_documents(spark), odd_documents(spark).where("false")):
        measured = sharding.measured_documents(rows)
        totals = sharding.slot_totals(measured)
        placed = sharding.place_records(measured, totals, sharding.edit_slot_map(totals, 4), ["doc_id", "size"])
        assert placed.count() == rows.count()
        gapless = (F.count_distinct("position") == F.count("*")) & (F.max("position") + 1 == F.count("*"))
        assert placed.groupBy("shard").agg(gapless.alias("gapless")).where("NOT gapless").isEmpty()


def test_runs_without_python(spark):
    measured = sharding.measured_documents(documents(spark, ["x"]))
    totals = sharding.slot_totals(measured)
    placed = sharding.place_records(measured, totals, sharding.edit_slot_map(totals, 4), ["doc_id"])
    plan = placed._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
