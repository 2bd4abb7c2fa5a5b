"""From raw documents to packed training sequences, one stored table after each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, language, line_dedup, packing, simhash
from marketlens.llm.common import materialise, read_table
from marketlens.llm.jobs import tokenizer_path, trained_language_model


def keep_identified(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents in known languages, one or several; those without a letter go."""
    model = trained_language_model(documents)
    found = language.identify(F.col("text"), model)
    named = documents.withColumn("__found", found)
    return named.where(F.col("__found.lang") != language.UNDETERMINED).drop("__found")


def remove_boilerplate(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Texts without their source's boilerplate lines, and n_chars to match."""
    return line_dedup.drop_boilerplate_lines(documents).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(documents)


def remove_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(documents, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents and their places in training sequences."""
    return packing.pack_documents(documents, tokenizer_path())


STAGES = [
    ("language identification", keep_identified),
    ("boilerplate lines", remove_boilerplate),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each starts from its predecessor's table."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = materialise(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
