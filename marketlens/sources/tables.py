"""Reading the raw marketplace tables by column name with declared types.

Files may hold more columns than the analytics need, in any order.  Readers
select by name, cast each known column to its declared type and keep extra
columns as given.  A missing required column fails the read with an error that
names the table and the column.

Parquet is the default format.  CSV exports are read as text and converted with
``try_cast``, so a stray value becomes null instead of failing the job or
turning the whole column into text; the reviews file is parsed as multi-line
CSV because comments contain quoted newlines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.scores import parse_score
from marketlens.schemas import LAYOUTS, TableLayout


class MissingColumnError(ValueError):
    """A raw table lacks a column the analytics require."""

    def __init__(self, table: str, column: str):
        super().__init__(f"table {table} is missing required column {column}")
        self.table = table
        self.column = column


def table_path(location: str, table: str, fmt: str = "parquet") -> str:
    """Path of a raw table inside a folder of exports: ``<location>/<table>.<fmt>``."""
    return f"{location.rstrip('/')}/{table}.{fmt}"


def conform(df: DataFrame, layout: TableLayout, strict: bool = True) -> DataFrame:
    """Match ``df`` to ``layout`` by column name.

    Known columns come first, in the layout's order and cast to their declared
    types; missing optional columns are added as typed nulls; columns the layout
    does not know follow unchanged.  Raises :class:`MissingColumnError` for a
    missing required column; with ``strict=False`` missing columns, required or
    not, are simply left out.
    """
    present = {c: t for c, t in df.dtypes}
    if strict:
        for name in layout.required:
            if name not in present:
                raise MissingColumnError(layout.name, name)
    known = []
    for col in layout.columns:
        if col.name not in present:
            if strict:
                known.append(F.lit(None).cast(col.type).alias(col.name))
        elif present[col.name] == col.type:
            known.append(F.col(col.name))
        else:
            known.append(F.col(col.name).try_cast(col.type).alias(col.name))
    names = {c.name for c in layout.columns}
    extra = [F.col(c) for c in df.columns if c not in names]
    return df.select(*known, *extra)


def read_table(
    spark: SparkSession,
    location: str,
    table: str,
    fmt: str = "parquet",
    path: str | None = None,
    strict: bool = True,
    infer_schema: bool = False,
) -> DataFrame:
    """Read one raw table and conform it to its declared layout (see :func:`conform`).

    CSV columns are read as text and converted to their declared types by
    default; ``infer_schema`` lets Spark infer types first (an extra pass over
    the file), after which declared types still apply.
    """
    layout = LAYOUTS[table]
    path = path or table_path(location, table, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        # Quotes inside quoted fields are doubled (RFC 4180).
        reader = (
            spark.read.option("header", True)
            .option("encoding", "UTF-8")
            .option("escape", '"')
        )
        if table == "order_reviews":
            reader = reader.option("multiLine", True)
        if infer_schema:
            reader = reader.option("inferSchema", True)
        df = reader.csv(path)
        # A byte-order mark would otherwise stick to the first header name.
        df = df.toDF(*[c.lstrip("\ufeff") for c in df.columns])
    else:
        raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")
    return conform(df, layout, strict)


def read_shop_orders(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Raw orders, every row as given (repeats, nulls, status text unchanged)."""
    return read_table(spark, location, "shop_orders", fmt)


def read_order_items(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Raw order items; null and NaN prices and repeated lines stay."""
    return read_table(spark, location, "order_items", fmt)


def read_shop_customers(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Raw customer accounts; zip prefixes stay text with leading zeros."""
    return read_table(spark, location, "shop_customers", fmt)


def read_order_payments(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Raw payments; sequence numbers and instalments as integers."""
    return read_table(spark, location, "order_payments", fmt)


def read_order_reviews(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Raw reviews with the score text turned into an integer or null."""
    raw = read_table(spark, location, "order_reviews", fmt)
    return raw.withColumn("review_score", parse_score("review_score"))


def read_products(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Raw products; category text kept exactly as given."""
    return read_table(spark, location, "products", fmt)


def read_category_names(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Category translation lookup (one English name per category)."""
    return read_table(spark, location, "category_names", fmt)


@dataclass(frozen=True)
class RawTables:
    """The six raw inputs of the order analytics.

    ``order_reviews`` keeps its raw score text; cleaning parses it.
    """

    shop_orders: DataFrame
    order_items: DataFrame
    shop_customers: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    products: DataFrame

    def get(self, table: str) -> DataFrame:
        return getattr(self, table)

    def items(self):
        from marketlens.schemas import INPUT_TABLES

        return [(t, self.get(t)) for t in INPUT_TABLES]


def load_raw_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> RawTables:
    """Read the six inputs from ``location``; required columns are checked eagerly."""
    return RawTables(
        shop_orders=read_table(spark, location, "shop_orders", fmt),
        order_items=read_table(spark, location, "order_items", fmt),
        shop_customers=read_table(spark, location, "shop_customers", fmt),
        order_payments=read_table(spark, location, "order_payments", fmt),
        order_reviews=read_table(spark, location, "order_reviews", fmt),
        products=read_table(spark, location, "products", fmt),
    )
