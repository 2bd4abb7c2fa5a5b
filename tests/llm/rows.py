"""Documents made up for the tests, with the odd rows that every operator must accept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, line int"
ODD_TEXTS = [None, "", " \n\t ", "...", "é", "a\n\na\na", "x" * 50_000, "word " * 20_000]


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """One row for each text, with two extra columns whose names operators might want."""
    sources = sources or ["site"] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), "h", 1) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty, blank and very long texts, repeated rows, and nulls in every column."""
    rows = documents(spark, ODD_TEXTS)
    return rows.union(rows).union(spark.createDataFrame([(None,) * 7, (None, "some text", *(None,) * 5)], SCHEMA))
