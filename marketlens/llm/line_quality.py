"""Quality rules: word statistics of a text, and how much of it is its host's boilerplate."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm.common import materialise
from marketlens.llm.line_dedup import BOILERPLATE_RATIO, common_lines, measured_line, site_key

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
# Odd factors for each word of a window.
FACTORS = np.random.default_rng(7).integers(1, 2**63, REPEAT_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)

DIGITS = re.compile(rb"[0-9]+")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURED = pa.struct([*((name, pa.int64()) for name in COUNTS), ("lines", pa.list_(pa.int64())), ("words", pa.list_(pa.int32()))])


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of eight that occurs twice or more, the first included."""
    n = len(words) - REPEAT_WORDS + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i, factor in enumerate(FACTORS):
        windows += codes[i : i + n] * factor
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = order[np.r_[same, False] | np.r_[False, same]]
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
        starts + REPEAT_WORDS, minlength=len(words) + 1
    )
    return int(np.count_nonzero(np.cumsum(edges)))


def measured(text: str) -> dict:
    """The counts of one text, and a hash and a number of words for each normalised line."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    normal = [b" ".join(DIGITS.sub(b"0", line.lower()).split()) for line in lines]
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, WHITE_SPACE)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "lines": [xxh64_intdigest(line) - 2**63 for line in normal],
        "words": [line.count(b" ") + 1 for line in normal],
    }


def measure(text: Column) -> Column:
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([measured(t.as_py() or "") for t in texts], MEASURED)

    counts = ", ".join(f"{name}: bigint" for name in COUNTS)
    return F.arrow_udf(of_batch, f"struct<{counts}, lines: array<bigint>, words: array<int>>")(text)


def judge_documents(
    documents: DataFrame,
    host: str = "source",
    max_ratio: float = BOILERPLATE_RATIO,
    min_documents: int = 5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_left: float = 0.5,
) -> DataFrame:
    """(doc_id, counts, n_words_left, base_failed, kept) for every row of ``documents``.

    A text fails at once with fewer than ``min_words`` words or when repeated windows of
    eight words hold more than ``max_repeat_percent`` of them.  Others lose the lines that
    occur in more than ``max_ratio`` of their host's different texts, and in
    ``min_documents`` at least, near copies counting as one; one that keeps less than ``min_left`` of its words is
    depleted and rejected too.  Lines compare without case, with every number equal and
    white space as one blank.

    Null and empty texts have no words and fail; repeated rows are judged alike; rows
    without a host share one.
    """
    written = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    rows = documents.select(
        "doc_id",
        site_key(host).alias("site"),
        F.monotonically_increasing_id().alias("page"),
        F.xxhash64("text").alias("text_hash"),
        F.transform(written, measured_line).alias("texts"),
        measure(F.col("text")).alias("m"),
    )
    rows = materialise(rows.select("doc_id", "site", "page", "text_hash", "texts", "m.*"), "line-quality")
    lines = F.zip_with("lines", "texts", lambda line, text: F.struct(line.alias("line"), text.alias("text")))
    pages = rows.dropna(subset=["texts"]).select("site", "page", "text_hash", lines.alias("lines"))
    common = materialise(common_lines(pages, max_ratio, min_documents), "common-lines")
    left = F.zip_with("lines", "words", lambda line, n: F.when(F.array_contains("common", line), 0).otherwise(n))
    left = F.when(F.col("common").isNull(), F.col("n_words")).otherwise(
        F.aggregate(left, F.lit(0).cast("long"), lambda total, n: total + n)
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        rows.join(common, "site", "left")
        .select("doc_id", *COUNTS, left.alias("n_words_left"), failed.alias("base_failed"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_words_left") >= min_left * F.col("n_words")))
    )
