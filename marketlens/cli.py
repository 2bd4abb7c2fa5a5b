"""Command line entry point for the whole refresh.

    spark-submit marketlens/cli.py --input s3a://exports/2024-06-30 \\
        --sink parquet:s3a://marts
    python -m marketlens --input /data/exports --sink jdbc:postgresql://db/marts \\
        --jdbc-property user=etl --jdbc-property password=... --jdbc-num-partitions 8

``--format csv`` reads CSV exports instead of Parquet.  The job reads the six
raw tables, rebuilds the eleven marts and replaces each published table,
printing one line per mart with the row count read back.  A failed write stops
the job with a non-zero exit status; rerunning it repairs every table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marketlens.sources.sinks import CatalogTableSink, JdbcTableSink, ParquetTableSink, TableSink


def parse_sink(spec: str, args: argparse.Namespace) -> TableSink:
    """``parquet:<root>``, ``catalog:<database>`` or a ``jdbc:`` URL."""
    if spec.startswith("parquet:"):
        return ParquetTableSink(spec[len("parquet:"):])
    if spec.startswith("catalog:"):
        return CatalogTableSink(spec[len("catalog:"):] or None)
    if spec.startswith("jdbc:"):
        props = dict(p.split("=", 1) for p in args.jdbc_property)
        return JdbcTableSink(
            spec,
            props,
            batch_size=args.jdbc_batch_size,
            num_partitions=args.jdbc_num_partitions,
            truncate=args.jdbc_truncate,
        )
    raise ValueError(f"unknown sink {spec!r}: use parquet:<root>, catalog:<db> or a jdbc: URL")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description="Rebuild and publish the marts.")
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet or .csv")
    parser.add_argument("--sink", required=True, help="parquet:<root>, catalog:<db> or jdbc:<url>")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--jdbc-property", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--jdbc-batch-size", type=int, default=10_000)
    parser.add_argument("--jdbc-num-partitions", type=int, default=None)
    parser.add_argument("--jdbc-truncate", action="store_true")
    parser.add_argument(
        "--durable", action="store_true",
        help="checkpoint the shared tables to spark.checkpoint.dir instead of caching them",
    )
    args = parser.parse_args(argv)

    from marketlens.operators.refresh import refresh_all_marts
    from marketlens.plans.common import order_model
    from marketlens.session import apply_recommended_settings, folder_bytes

    spark = SparkSession.builder.appName("marketlens-refresh").getOrCreate()
    apply_recommended_settings(spark, folder_bytes(spark, args.input))
    sink = parse_sink(args.sink, args)
    model = order_model(spark, args.input, args.format)
    result = refresh_all_marts(spark, model, sink, durable=args.durable)
    for row in result.collect():
        print(f"{row.mart}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
