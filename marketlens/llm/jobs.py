"""Ready-made jobs: each takes (spark, folder of tables) and covers whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    collocations,
    decontamination,
    language,
    line_dedup,
    line_quality,
    minhash,
    packing,
    page_text,
    periodic_runs,
    repeated_passages,
    secret_scan,
    sharding,
    simhash,
)
from marketlens.llm.common import materialise, read_table
from marketlens.session import shared_folder

SHARDS = 16


def tokenizer_path() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path(), with_ids=False)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def trained_language_model(documents: DataFrame) -> language.LanguageModel:
    """Learn from labelled documents, leaving out a quarter by id to measure accuracy on."""
    return language.train(documents.where(~held_out()))


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document and its share of the letters."""
    documents = read_table(spark, folder, "documents")
    found = language.identify(F.col("text"), trained_language_model(documents))
    return documents.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.size("found.spans").alias("n_spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return decontamination.find_benchmark_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that their sources repeat from page to page."""
    return line_dedup.drop_boilerplate_lines(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, out of 16 of equal size, and its place there."""
    rows = materialise(sharding.measured_documents(read_table(spark, folder, "documents")), "measured")
    totals = materialise(sharding.slot_totals(rows), "slot-totals")
    maps = shared_folder(spark, "slot-map")
    sharding.save_slot_map(sharding.edit_slot_map(totals, SHARDS), maps, version=1)
    placed = sharding.place_records(
        rows, totals, sharding.load_slot_map(spark, maps), ["doc_id", "text_crc32", "size"]
    )
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the known forms, and where all spans lie."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index(secret_scan.RANDOM))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(secret_scan.KINDS)
    ]
    return found.select(
        "doc_id",
        *counts[:-1],
        F.sha2(secret_scan.written(known), 256).alias("base_sha256"),
        secret_scan.written(F.col("spans")).alias("spans"),
        counts[-1],
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line statistics of every document, and whether the quality rules keep it."""
    return line_quality.judge_documents(read_table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = page_text.extract_main_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere.

    A string may end inside a character; ``text`` has a replacement character for such a rest.
    """
    rows = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return rows.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document among those that share 80 % of their two-word shingles."""
    return minhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def run_digests(documents: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(documents)
    longest = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    )
    written = F.array_join(
        F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), ""
    )
    length = -F.col("longest.shorter")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        length.alias("length"),
        "longest.period",
        F.call_function("div", 1000 * length, F.col("longest.period")).alias("exponent_milli"),
        F.sha2(written, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def collocations_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.mine_collocations(read_table(spark, folder, "documents"))
