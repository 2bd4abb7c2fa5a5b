"""Publishing tables.

A sink replaces a named table with a DataFrame and reads it back.  Three kinds:

* :class:`ParquetTableSink` — one Parquet folder per table under a root folder
  (any Hadoop-compatible file system the cluster shares).
* :class:`CatalogTableSink` — managed tables in the session catalog.
* :class:`JdbcTableSink` — tables in a relational database through JDBC, the
  way the marts are served to dashboards.

Overwrite replaces all earlier contents, including tables left half written by
an interrupted run.  Publishing is per table, not across tables: rerunning a
failed refresh repairs every table.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import path_exists


class TableSink(Protocol):
    def write(self, name: str, df: DataFrame) -> None: ...

    def replace(self, name: str, df: DataFrame) -> None:
        """Like ``write``, for contents that cannot be rebuilt from the raw tables alone."""

    def read(self, spark: SparkSession, name: str) -> DataFrame: ...

    def count(self, spark: SparkSession, name: str) -> int: ...


class ParquetTableSink:
    """Tables as Parquet folders: ``<root>/<name>``.

    ``replace`` writes the new contents to ``<root>/<name>.copy`` before it touches
    the table.  Whichever write fails, one of the two folders is complete, and
    ``read`` returns that one.  The copy stays beside the table.
    """

    def __init__(self, root: str, compression: str = "snappy"):
        self.root = root.rstrip("/")
        self.compression = compression

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _save(self, path: str, df: DataFrame) -> None:
        (
            df.write.mode("overwrite")
            .option("compression", self.compression)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(path)
        )

    def _complete(self, spark: SparkSession, path: str) -> bool:
        return path_exists(spark, f"{path}/_SUCCESS")

    def write(self, name: str, df: DataFrame) -> None:
        if path_exists(df.sparkSession, f"{self.path(name)}.copy"):
            self.replace(name, df)
        else:
            self._save(self.path(name), df)

    def replace(self, name: str, df: DataFrame) -> None:
        spark, table = df.sparkSession, self.path(name)
        copy = f"{table}.copy"
        if self._complete(spark, table) or not self._complete(spark, copy):
            self._save(copy, df)
            self._save(table, spark.read.parquet(copy))
        else:
            # An earlier write of the table failed: the copy stays until the table is whole.
            self._save(table, df)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        table = self.path(name)
        if not self._complete(spark, table) and self._complete(spark, f"{table}.copy"):
            return spark.read.parquet(f"{table}.copy")
        return spark.read.parquet(table)

    def count(self, spark: SparkSession, name: str) -> int:
        return self.read(spark, name).count()

    def __repr__(self) -> str:
        return f"ParquetTableSink({self.root!r})"


class CatalogTableSink:
    """Managed tables in the session catalog, optionally inside a database."""

    def __init__(self, database: str | None = None, fmt: str = "parquet"):
        self.database = database
        self.fmt = fmt

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def write(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").format(self.fmt).saveAsTable(self._qualified(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """As safe as the catalog's own overwrite: use a table format with transactions."""
        self.write(name, df)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self._qualified(name))

    def count(self, spark: SparkSession, name: str) -> int:
        return self.read(spark, name).count()


class JdbcTableSink:
    """Tables in a database reached through JDBC.

    ``num_partitions`` caps the concurrent connections of a write (Spark
    coalesces to it), ``batch_size`` sets rows per insert batch, and ``truncate``
    keeps the table definition and only empties it on overwrite.
    """

    def __init__(
        self,
        url: str,
        properties: dict[str, str] | None = None,
        batch_size: int = 10_000,
        num_partitions: int | None = None,
        truncate: bool = False,
    ):
        self.url = url
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.num_partitions = num_partitions
        self.truncate = truncate

    def write_options(self) -> dict[str, str]:
        opts = {"batchsize": str(self.batch_size), "truncate": str(self.truncate).lower()}
        if self.num_partitions:
            opts["numPartitions"] = str(self.num_partitions)
        return opts

    def write(self, name: str, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").options(**self.write_options())
        writer.jdbc(self.url, name, properties=self.properties)

    def replace(self, name: str, df: DataFrame) -> None:
        """Not atomic: Spark empties the table first and inserts over many connections."""
        self.write(name, df)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.jdbc(self.url, name, properties=self.properties)

    def count_statement(self, name: str) -> str:
        return f"SELECT count(*) AS row_count FROM {name}"

    def count(self, spark: SparkSession, name: str) -> int:
        """Counted by the database, so that no rows pass through the one connection."""
        counted = f"({self.count_statement(name)}) counted"
        return int(spark.read.jdbc(self.url, counted, properties=self.properties).first()[0])
