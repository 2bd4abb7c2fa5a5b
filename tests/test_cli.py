"""The command line refresh on the smallest raw tables."""

import os

import pytest

from marketlens.cli import main, parse_sink
from marketlens.operators.marts import MARTS
from marketlens.sources.sinks import JdbcTableSink, ParquetTableSink


def test_cli_publishes_every_mart(spark, data_root, scratch, capsys):
    root = os.path.join(scratch, "marts")
    assert main(["--input", f"{data_root}/sf0.001", "--sink", f"parquet:{root}"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in lines] == list(MARTS)
    for line in lines:
        name, count = line.split("\t")
        assert spark.read.parquet(os.path.join(root, name)).count() == int(count)


def test_sink_specs():
    class Args:
        jdbc_property = ["user=etl"]
        jdbc_batch_size = 500
        jdbc_num_partitions = 4
        jdbc_truncate = True

    assert isinstance(parse_sink("parquet:/tmp/x", Args), ParquetTableSink)
    jdbc = parse_sink("jdbc:postgresql://host/db", Args)
    assert isinstance(jdbc, JdbcTableSink)
    assert jdbc.properties == {"user": "etl"}
    assert jdbc.write_options() == {"batchsize": "500", "truncate": "true", "numPartitions": "4"}
    with pytest.raises(ValueError):
        parse_sink("ftp://nowhere", Args)


def test_durable_refresh_publishes_the_same_tables(spark, data_root, scratch):
    from marketlens.operators.refresh import refresh_all_marts
    from marketlens.plans.common import order_model

    location = f"{data_root}/odd"
    cached = ParquetTableSink(os.path.join(scratch, "cached"))
    durable = ParquetTableSink(os.path.join(scratch, "durable"))
    refresh_all_marts(spark, order_model(spark, location), cached)
    refresh_all_marts(spark, order_model(spark, location), durable, durable=True)
    for name in MARTS:
        a, b = cached.read(spark, name), durable.read(spark, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
