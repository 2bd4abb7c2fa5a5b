"""Projection and cleaning of the raw tables.

Cleaning a table is three steps, in this order: keep the analytic columns
(projection first, so rows that differ only in a dropped column become equal),
drop rows where any kept value is missing, then keep one copy of each distinct
row.  On its own, the row-level distinct is a two-phase hash aggregate: copies
collapse map-side before the shuffle.  Tables that are joined by order afterwards
are dealt by order first (:func:`distinct_by`): equal rows then meet in one
partition, and neither the distinct nor the joins move them again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.scores import parse_score
from marketlens.schemas import ANALYTIC_COLUMNS, INPUT_TABLES, LAYOUTS
from marketlens.sources.tables import MissingColumnError, RawTables

# Review scores count as missing when the text is not a whole number.
_PARSED = {"order_reviews": {"review_score": parse_score}}


def select_required_columns(df: DataFrame, table: str) -> DataFrame:
    """Keep the analytic columns of ``table`` by name; one row per input row.

    Review scores are parsed from text to integers here.  Raises
    :class:`MissingColumnError` when a column is absent.
    """
    cols = []
    for name in ANALYTIC_COLUMNS[table]:
        if name not in df.columns:
            raise MissingColumnError(table, name)
        parser = _PARSED.get(table, {}).get(name)
        cols.append(parser(name).alias(name) if parser else F.col(name))
    return df.select(*cols)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows where any column is null, or NaN for floating point columns."""
    return df.dropna(how="any")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row; nulls compare equal to nulls."""
    return df.dropDuplicates()


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One copy of each distinct row, with all rows of a ``key`` in one partition.

    Joins and groupings on ``key`` that follow need no further shuffle.
    """
    return drop_duplicate_rows(df.repartition(key))


def complete_rows(df: DataFrame, table: str) -> DataFrame:
    """The analytic columns of the rows that lack none of them; repeated rows stay."""
    return drop_null_rows(select_required_columns(df, table))


def clean_table(df: DataFrame, table: str) -> DataFrame:
    """Projection, null removal and row-level distinct of one input table."""
    return drop_duplicate_rows(complete_rows(df, table))


def missing_value(table: str, column: str) -> Column:
    """True where a raw value of ``column`` is unusable for the analytics."""
    kind = LAYOUTS[table].type_of(column)
    parser = _PARSED.get(table, {}).get(column)
    value = parser(column) if parser else F.col(column)
    missing = value.isNull()
    if kind in ("double", "float"):
        missing = missing | F.isnan(F.col(column))
    return missing


def incomplete_row(table: str) -> Column:
    """True where any analytic column of a raw row is unusable."""
    return reduce(lambda a, b: a | b, [missing_value(table, c) for c in ANALYTIC_COLUMNS[table]])


@dataclass(frozen=True)
class CleanTables:
    """The cleaned inputs; each is the distinct set of complete projected rows.

    ``order_rows`` still holds repeated rows, for joins on another key than the order: the joined
    rows are made distinct when they are dealt by order.
    """

    orders: DataFrame
    items: DataFrame
    customers: DataFrame
    payments: DataFrame
    products: DataFrame
    reviews: DataFrame
    order_rows: DataFrame

    BY_TABLE = {
        "shop_orders": "orders",
        "order_items": "items",
        "shop_customers": "customers",
        "order_payments": "payments",
        "products": "products",
        "order_reviews": "reviews",
    }

    def for_table(self, table: str) -> DataFrame:
        return getattr(self, self.BY_TABLE[table])


def clean_all(raw: RawTables) -> CleanTables:
    orders = complete_rows(raw.shop_orders, "shop_orders")
    return CleanTables(
        orders=distinct_by(orders, "order_id"),
        items=distinct_by(complete_rows(raw.order_items, "order_items"), "order_id"),
        customers=clean_table(raw.shop_customers, "shop_customers"),
        payments=distinct_by(complete_rows(raw.order_payments, "order_payments"), "order_id"),
        products=clean_table(raw.products, "products"),
        reviews=distinct_by(complete_rows(raw.order_reviews, "order_reviews"), "order_id"),
        order_rows=orders,
    )


def cleaning_report(raw: RawTables) -> DataFrame:
    """Per input table: rows read, dropped as incomplete, dropped as copies, kept.

    All six tables are counted in one job: each contributes per-row indicator
    columns, the union is summed per table (partial sums map-side), and
    ``rows_duplicate`` is the remainder, so the law
    ``rows_read = rows_incomplete + rows_duplicate + rows_kept`` holds by
    construction.
    """
    parts = []
    for table in INPUT_TABLES:
        df = raw.get(table)
        parts.append(
            df.select(
                F.lit(table).alias("table_name"),
                F.lit(1).alias("read"),
                incomplete_row(table).cast("int").alias("incomplete"),
                F.lit(0).alias("kept"),
            )
        )
        parts.append(
            clean_table(df, table).select(
                F.lit(table).alias("table_name"),
                F.lit(0).alias("read"),
                F.lit(0).alias("incomplete"),
                F.lit(1).alias("kept"),
            )
        )
    counts = reduce(DataFrame.unionAll, parts).groupBy("table_name").agg(
        F.sum("read").cast("bigint").alias("rows_read"),
        F.sum("incomplete").cast("bigint").alias("rows_incomplete"),
        F.sum("kept").cast("bigint").alias("rows_kept"),
    )
    return counts.select(
        "table_name",
        "rows_read",
        "rows_incomplete",
        (F.col("rows_read") - F.col("rows_incomplete") - F.col("rows_kept")).alias(
            "rows_duplicate"
        ),
        "rows_kept",
    )


def quarantine_rejected_rows(raw: RawTables) -> DataFrame:
    """Every raw row cleaning drops as incomplete, with the columns at fault.

    ``record_id`` is the row's value in its table's first id column;
    ``missing_columns`` lists the unusable analytic columns sorted by name.
    Repeated raw rows give repeated output rows.  Purely row-wise: no shuffle.
    """
    parts = []
    for table in INPUT_TABLES:
        layout = LAYOUTS[table]
        cols = sorted(ANALYTIC_COLUMNS[table])
        flagged = F.filter(
            F.array(*[F.when(missing_value(table, c), F.lit(c)) for c in cols]),
            lambda x: x.isNotNull(),
        )
        parts.append(
            raw.get(table)
            .where(incomplete_row(table))
            .select(
                F.lit(table).alias("table_name"),
                F.col(layout.record_id).cast("string").alias("record_id"),
                flagged.alias("missing_columns"),
            )
        )
    return reduce(DataFrame.unionAll, parts)


def validate_required_columns(raw_by_table: dict[str, DataFrame]) -> DataFrame:
    """For each input table and analytic column: present, and rows without a usable value.

    Takes the tables as read without layout checks, so a missing column is
    reported (``present`` false, every row counted unusable) instead of failing.
    One aggregation per table counts all its columns in a single pass.
    """
    parts = []
    for table in INPUT_TABLES:
        df = raw_by_table[table]
        cols = ANALYTIC_COLUMNS[table]
        here = [c for c in cols if c in df.columns]
        aggs = [F.count(F.lit(1)).alias("__rows")]
        aggs += [
            F.sum(missing_value(table, c).cast("int")).cast("bigint").alias(c) for c in here
        ]
        wide = df.agg(*aggs)
        entries = []
        for c in cols:
            if c in here:
                entries.append(
                    F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"),
                             F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("unusable_rows"))
                )
            else:
                entries.append(
                    F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("present"),
                             F.col("__rows").cast("bigint").alias("unusable_rows"))
                )
        parts.append(
            wide.select(F.explode(F.array(*entries)).alias("e")).select(
                F.lit(table).alias("table_name"),
                "e.column_name",
                "e.present",
                "e.unusable_rows",
            )
        )
    return reduce(DataFrame.unionAll, parts)
