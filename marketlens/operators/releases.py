"""Publishing tables together, so that readers never see old and new ones mixed.

Every release has a folder of its own.  It counts once a marker file for it exists, which is
created in one step after all its tables are written.  Readers take the release with the highest
marker, so a failed refresh changes nothing for them and the next one needs no repair.

Earlier releases stay readable for queries that still run on them; whoever owns the storage
removes them, for instance by age.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketlens.operators.marts import MARTS
from marketlens.operators.model import OrderModel
from marketlens.operators.refresh import refresh_all_marts
from marketlens.session import create_file, names_in
from marketlens.sources.sinks import ParquetTableSink

MARKERS = "_released"


def released(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the current release under ``root``; (0, None) before the first."""
    markers = [name for name in names_in(spark, f"{root}/{MARKERS}") if name[0].isdigit()]
    if not markers:
        return 0, None
    number, _, folder = max(markers).partition("-")
    return int(number), f"{root}/{folder}"


def new_release_folder(root: str) -> str:
    """A folder to write the next release to; nobody reads it before :func:`mark_released`."""
    return f"{root}/release-{uuid.uuid4().hex[:12]}"


def mark_released(spark: SparkSession, root: str, folder: str, number: int) -> None:
    """Make ``folder`` the current release, if ``number`` is the highest so far."""
    create_file(spark, f"{root}/{MARKERS}/{number:012d}-{folder.rsplit('/', 1)[1]}")


def released_tables(spark: SparkSession, root: str) -> ParquetTableSink:
    """The tables of the current release.  They stay those of one release, also if another follows."""
    folder = released(spark, root)[1]
    if folder is None:
        raise FileNotFoundError(f"nothing has been released under {root}")
    return ParquetTableSink(folder)


def release_all_marts(
    spark: SparkSession,
    model: OrderModel,
    root: str,
    durable: bool = False,
    marts: Mapping[str, Callable[[OrderModel], DataFrame]] = MARTS,
) -> DataFrame:
    """Refresh all marts and publish them under ``root`` at once; returns (mart, row_count).

    If anything fails, the error is raised and the earlier release stays the current one.
    """
    folder = new_release_folder(root)
    counts = refresh_all_marts(spark, model, ParquetTableSink(folder), durable, marts)
    mark_released(spark, root, folder, released(spark, root)[0] + 1)
    return counts


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    """(mart, row_count, control_total) of the current release, to compare with another run.

    The control total is the sum of the mart's last numeric column, null if it has no value.
    """
    tables, totals = released_tables(spark, root), []
    for name in MARTS:
        table = tables.read(spark, name)
        last = [f.name for f in table.schema if isinstance(f.dataType, NumericType)][-1]
        totals.append(table.agg(
            F.lit(name).alias("mart"),
            F.count("*").alias("row_count"),
            F.sum(F.col(last).cast("double")).alias("control_total"),
        ))
    return reduce(DataFrame.union, totals)
