"""Review streams: exact deduplication and daily score statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.scores import parse_score
from marketlens.streaming.runner import replace_table, start
from marketlens.streaming.sources import stream_table


def dedup_reviews_stream(reviews: DataFrame) -> DataFrame:
    """Raw review rows with exact repeats removed, however far apart they arrive.

    All seven columns form the key (nulls equal), so a review id recurring on
    another order stays.  State keeps one key per distinct row, with SHA-256
    hashes in place of the two comment texts.
    """
    texts = {"_title": "review_comment_title", "_message": "review_comment_message"}
    keyed = reviews.withColumns({short: F.sha2(text, 256) for short, text in texts.items()})
    key = [c for c in keyed.columns if c not in texts.values()]
    return keyed.dropDuplicates(key).drop(*texts)


def start_dedup_reviews(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each new distinct review row to the Parquet table at ``output``.

    The file sink commits each batch through its own log, so readers see
    every row exactly once, also across restarts.
    """
    reviews = stream_table(spark, folder, "order_reviews", file_glob, max_files_per_trigger)
    return start(
        dedup_reviews_stream(reviews), checkpoint, "append", path=output, available_now=available_now
    )


def review_scores_daily_stream(reviews: DataFrame) -> DataFrame:
    """Running review count and mean score per review creation day.

    Reviews are cleaned as in the batch job: unusable scores dropped and equal
    (order, review, score) triples counted once across batches.  No watermark:
    late rows for old days still count, and the aggregation state holds one
    row per day.
    """
    scored = reviews.select(
        "order_id",
        "review_id",
        parse_score("review_score").alias("review_score"),
        "review_creation_date",
    ).dropna(subset=["order_id", "review_id", "review_score"])
    unique = scored.dropDuplicates(["order_id", "review_id", "review_score"])
    return unique.groupBy(F.to_date("review_creation_date").alias("review_date")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_score"),
    )


def start_review_scores_daily(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reviews = stream_table(spark, folder, "order_reviews", file_glob, max_files_per_trigger)
    return start(
        review_scores_daily_stream(reviews),
        checkpoint,
        "complete",
        batch_writer=replace_table(output),
        available_now=available_now,
    )
