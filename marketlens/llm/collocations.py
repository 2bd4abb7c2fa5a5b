"""Phrases whose words keep company more often than chance, mined from next-word counters."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm.common import KeyFilter, key_filter, materialise, send_few_texts

LONGEST = 5
UNKNOWN_LANGUAGE = "und"

PIECE_END = b"\n"
_ENDS = b".,;:!?\x0b\x0c\r"
_SPLIT = bytes.maketrans(_ENDS + b"\t", PIECE_END * len(_ENDS) + b" ")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_and_ends(text: bytes) -> list[bytes]:
    """Lower-case words of a text, with ``PIECE_END`` after each piece."""
    spaced = text.lower().translate(_SPLIT).replace(PIECE_END, b" \n ")
    return [*filter(None, spaced.split(b" ")), PIECE_END]


class Phrases:
    """The phrases of one language in a list of words, longer ones made from shorter ones.

    ``value`` has a hash of the phrase at each place and ``there`` the places that count: those in
    one piece, all of whose parts may be in the filters of ``known``, which has one for some sizes.
    """

    def __init__(self, lang: str, words: list[bytes], known: dict[int, KeyFilter]):
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[PIECE_END]
        self.number = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        self.word_hash = np.fromiter(map(xxh64_intdigest, numbers), np.uint64, len(numbers))[self.number]
        self.value = np.array([xxh64_intdigest(lang)], np.uint64) * _STEP + self.word_hash
        self.known, self.size = known, 1
        self._keep(np.flatnonzero(self.number))

    def _keep(self, there: np.ndarray) -> None:
        if self.size in self.known:
            there = there[self.known[self.size].may_hold(self.value[there])]
        self.there = there

    def lengthen(self) -> None:
        """Go on to phrases of one more word."""
        self.size += 1
        next_too = np.flatnonzero(np.diff(self.there) == 1)
        there = self.there[next_too]
        self.value = self.value[:-1] * _STEP + self.word_hash[self.size - 1 :]
        before = self.number
        self._keep(there)
        # Two phrases are equal if both their overlapping parts are.
        self.number = np.zeros(before.size, np.int64)
        pairs = before[self.there] * before.size + before[self.there + 1]
        self.number[self.there] = np.unique(pairs, return_inverse=True)[1]


def phrase_hashes(lang: str, words: list[bytes], size: int, known: dict[int, KeyFilter]) -> pa.RecordBatch:
    """(lang, hash, n) of the phrases of ``size`` words."""
    phrases = Phrases(lang, words, known)
    while phrases.size < size:
        phrases.lengthen()
    hashes, n = np.unique(phrases.value[phrases.there], return_counts=True)
    return pa.record_batch([pa.array([lang] * n.size, pa.string()), hashes.view(np.int64), n], ["lang", "hash", "n"])


def stripes_of(lang: str, words: list[bytes], known: dict[int, KeyFilter]) -> pa.RecordBatch:
    """(lang, prefix, next, size, n) of phrases of all sizes: how often each word follows each prefix."""
    phrases, entries = Phrases(lang, words, known), []
    while phrases.there.size:
        size, there = phrases.size, phrases.there
        _, first, count = np.unique(phrases.number[there], return_index=True, return_counts=True)
        for at, n in zip(there[first].tolist(), count.tolist()):
            entries.append((lang, b" ".join(words[at : at + size - 1]).decode(), words[at + size - 1].decode(), size, n))
        if size == LONGEST:
            break
        phrases.lengthen()
    kinds = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64()]
    columns = zip(*entries) if entries else [[]] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "prefix", "next", "size", "n"])


def counted(documents: DataFrame, count: Callable[[str, list[bytes]], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``count`` finds in the words of each language, added up over all texts.

    Each batch of texts is counted before anything is sent on.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: defaultdict[str, list[bytes]] = defaultdict(list)
            for lang, text in zip(batch["lang"], batch["text"]):
                by_lang[lang.as_py()] += words_and_ends(text.as_py())
            for lang, words in by_lang.items():
                yield count(lang, words)

    send_few_texts(documents.sparkSession)
    texts = documents.dropna(subset=["text"]).select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text")
    )
    found = texts.mapInArrow(count_batches, schema)
    return found.groupBy(*[c for c in found.columns if c != "n"]).agg(F.sum("n").alias("n"))


def frequent_stripes(documents: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Next-word counters of all prefixes, and (lang, words) totals.

    Counters hold the entries that reach ``min_count``, one in each row, so that the counter of a
    frequent prefix spreads over tasks.  A phrase is at most as frequent as its parts: hashes of
    words, then of pairs of frequent words are counted first, and only phrases made of frequent
    pairs are counted in full.
    """
    known, hashed = {}, []
    for size in (1, 2):
        count = partial(phrase_hashes, size=size, known=dict(known))
        found = counted(documents, count, "lang string, hash long, n long")
        if size == 2:
            found = found.where(F.col("n") >= min_count)
        hashed.append(materialise(found, "phrase-hashes"))
        known[size] = key_filter(hashed[-1].where(F.col("n") >= min_count).select("hash"))
    stripes = counted(
        documents, partial(stripes_of, known=known), "lang string, prefix string, next string, size int, n long"
    )
    phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), "next").alias("phrase")
    totals = hashed[0].groupBy("lang").agg(F.sum("n").alias("words"))
    return stripes.where(F.col("n") >= min_count).select("*", phrase), totals


def _exact(c: str) -> Column:
    return F.col(c).cast("decimal(19,0)")


def mine_collocations(documents: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Needs columns ``text`` and ``lang``; null texts count nothing and null languages are ``und``.
    A-Z count as a-z.  Pieces end at punctuation and line ends, words at spaces and tabs, and
    phrases never cross pieces.  Phrases of two to five words that occur ``a`` >= ``min_count``
    times are scored at their weakest cut, into parts that occur l and r times, by
    1000 * a * n / (l * r) rounded down, where n is the language's number of words.  A phrase
    that a longer one contains every time isn't listed.  Ties go to the higher a, then to the
    phrase that sorts first.  An empty table gives no rows.
    """
    stripes, totals = frequent_stripes(documents, min_count)
    stripes = materialise(stripes, "frequent-phrases")
    longer = stripes.where("size > 1")
    tail = F.expr("substring(phrase, locate(' ', phrase) + 1)")
    # A phrase is the prefix of its extensions to the right and the tail of those to the left.
    extended = longer.select("lang", F.col("prefix").alias("phrase"), "n").union(longer.select("lang", tail, "n"))
    largest = extended.groupBy("lang", "phrase").agg(F.max("n").alias("largest"))
    listed = longer.join(largest, ["lang", "phrase"], "left").where("largest is null or largest < n")

    parts = F.split("phrase", " ")
    cuts = listed.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice(parts, 1, F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(parts, F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("rest"),
    )
    counts = stripes.select("lang", "phrase", "n")
    scored = (
        cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"])
        .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .join(F.broadcast(totals), "lang")  # one row for each language
        .withColumn("score", F.call_function("div", 1000 * _exact("a") * _exact("words"), _exact("l") * _exact("r")))
    )
    weakest = scored.groupBy("lang", "phrase", "a", "words").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "at.l", "at.r", F.col("words").alias("n"), "at.score"
    )
