"""Readers for the raw tables and writers ("sinks") for published tables."""

from marketlens.sources.sinks import (
    CatalogTableSink,
    JdbcTableSink,
    ParquetTableSink,
    TableSink,
)
from marketlens.sources.tables import (
    MissingColumnError,
    RawTables,
    conform,
    load_raw_tables,
    read_category_names,
    read_order_items,
    read_order_payments,
    read_order_reviews,
    read_products,
    read_shop_customers,
    read_shop_orders,
    read_table,
    table_path,
)

__all__ = [
    "CatalogTableSink",
    "JdbcTableSink",
    "MissingColumnError",
    "ParquetTableSink",
    "RawTables",
    "TableSink",
    "conform",
    "load_raw_tables",
    "read_category_names",
    "read_order_items",
    "read_order_payments",
    "read_order_reviews",
    "read_products",
    "read_shop_customers",
    "read_shop_orders",
    "read_table",
    "table_path",
]
