"""Streaming reads of raw tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.schemas import LAYOUTS
from marketlens.sources.tables import conform


def layout_schema(table: str) -> StructType:
    """Declared schema of a raw table (streaming reads need one up front)."""
    ddl = ", ".join(f"`{c.name}` {c.type}" for c in LAYOUTS[table].columns)
    return StructType.fromDDL(ddl)


def stream_table(
    spark: SparkSession,
    folder: str,
    table: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``folder``.

    ``file_glob`` picks the table's files when the folder holds several
    tables; ``max_files_per_trigger`` bounds the size of one micro-batch.
    Parquet columns bind by name, so files may hold more columns.  Files present
    at the start that lack a required column raise
    :class:`~marketlens.sources.tables.MissingColumnError`, as batch reads do.
    """
    landed = spark.read.option("mergeSchema", "false")
    if file_glob:
        landed = landed.option("pathGlobFilter", file_glob)
    try:
        found = landed.parquet(folder)
    except AnalysisException:
        found = None  # nothing has landed yet
    if found is not None:
        conform(found, LAYOUTS[table])
    reader = spark.readStream.schema(layout_schema(table))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
