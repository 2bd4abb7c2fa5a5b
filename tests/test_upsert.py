"""The keyed upsert and the pick of one row per key."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from marketlens.operators import upsert as upserts
from marketlens.operators.upsert import pick_latest, read_keyed, rows_in_buckets, upsert
from marketlens.session import shared_base

DDL = "k string, v int, note string"


def _rows(spark, path):
    return sorted(tuple(r) for r in read_keyed(spark, path).collect())


def test_pick_latest_keeps_the_greatest_row_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), ("b", None, "n"), ("b", 0, "m")], DDL
    )
    got = sorted(tuple(r) for r in pick_latest(df, "k", [F.col("v")]).collect())
    # Ties on v break on the remaining values; null orders lowest.
    assert got == [("a", 3, "z"), ("b", 0, "m")]


def test_upsert_replaces_by_key_and_inserts_new_keys(spark, scratch):
    path = os.path.join(scratch, "t")
    upsert(spark, path, spark.createDataFrame([("a", 1, "old"), ("b", 2, "old")], DDL), "k", buckets=4)
    upsert(spark, path, spark.createDataFrame([("b", 20, "new"), ("c", 3, "new")], DDL), "k", buckets=4)
    assert _rows(spark, path) == [("a", 1, "old"), ("b", 20, "new"), ("c", 3, "new")]


def test_upsert_with_a_winner_rule_ignores_older_rows(spark, scratch):
    path = os.path.join(scratch, "t")

    def newest(df):
        return pick_latest(df, "k", [F.col("v")])

    upsert(spark, path, spark.createDataFrame([("a", 5, "v5")], DDL), "k", newest, buckets=4)
    upsert(spark, path, spark.createDataFrame([("a", 2, "v2"), ("b", 1, "v1")], DDL), "k", newest, buckets=4)
    assert _rows(spark, path) == [("a", 5, "v5"), ("b", 1, "v1")]


def test_empty_update_leaves_the_table(spark, scratch):
    path = os.path.join(scratch, "t")
    upsert(spark, path, spark.createDataFrame([], DDL), "k", buckets=4)
    assert read_keyed(spark, path) is None
    upsert(spark, path, spark.createDataFrame([("a", 1, "x")], DDL), "k", buckets=4)
    upsert(spark, path, spark.createDataFrame([], DDL), "k", buckets=4)
    assert _rows(spark, path) == [("a", 1, "x")]


def test_a_table_keeps_its_bucket_count(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = [(f"k{i}", i, "old") for i in range(200)]
    upsert(spark, path, spark.createDataFrame(rows, DDL), "k", buckets=8)
    for buckets in (16, 4, 8):
        update = spark.createDataFrame([(f"k{buckets}", -1, "new")], DDL)
        upsert(spark, path, update, "k", buckets=buckets)
    got = _rows(spark, path)
    assert len(got) == len({k for k, _, _ in got}) == 200
    assert sorted(k for k, _, note in got if note == "new") == ["k16", "k4", "k8"]


def test_a_small_update_leaves_other_buckets_alone(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = [(f"k{i}", i, "old") for i in range(200)]
    upsert(spark, path, spark.createDataFrame(rows, DDL), "k", buckets=8)
    files = set(glob.glob(f"{path}/*/*/*.parquet"))
    upsert(spark, path, spark.createDataFrame([("k1", -1, "new")], DDL), "k")
    gone = files - set(glob.glob(f"{path}/*/*/*.parquet"))
    assert len({os.path.dirname(f) for f in gone}) == 1
    plan = rows_in_buckets(spark.read.parquet(path), [3])._jdf.queryExecution().executedPlan()
    scans = [line for line in plan.toString().splitlines() if "PartitionFilters" in line]
    assert scans and all("= 3)" in line or "IN (3)" in line for line in scans)


def test_staged_rows_are_removed(spark, scratch):
    upsert(spark, os.path.join(scratch, "t"), spark.createDataFrame([("a", 1, "x")], DDL), "k")
    assert not glob.glob(f"{shared_base(spark)}/marketlens/upsert-staged-*")


def test_a_write_that_dies_midway_loses_nothing(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "t")
    rows = [(f"k{i}", i, "old") for i in range(50)]
    upsert(spark, path, spark.createDataFrame(rows, DDL), "k", buckets=4)
    write = upserts._write_buckets

    def die(spark, path, staged):
        # A bucket is gone and its new files aren't there yet.
        shutil.rmtree(glob.glob(f"{path}/_buckets=4/_bucket=*")[0])
        raise RuntimeError("made to fail")

    monkeypatch.setattr(upserts, "_write_buckets", die)
    update = spark.createDataFrame([(f"k{i}", -i, "new") for i in range(40, 60)], DDL)
    with pytest.raises(RuntimeError):
        upsert(spark, path, update, "k")
    merged = sorted(rows[:40] + [(f"k{i}", -i, "new") for i in range(40, 60)])
    assert _rows(spark, path) == merged
    monkeypatch.setattr(upserts, "_write_buckets", write)
    upsert(spark, path, update, "k")
    assert _rows(spark, path) == merged
    upsert(spark, path, spark.createDataFrame([("k1", 7, "newer")], DDL), "k")
    assert _rows(spark, path) == sorted([r for r in merged if r[0] != "k1"] + [("k1", 7, "newer")])
