"""Search for benchmark items inside documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import send_few_texts

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Windows as similar as MIN_SIMILARITY differ in about 10 of 64 bits, seldom in over 20.
MAX_BITS = 20
# Items searched in one pass over the documents.
ITEMS_PER_PASS = 5_000
FILTER_SIZE = 1 << 22
# Windows compared with all items at once.
WINDOWS_AT_ONCE = 2048
BLOCK_BITS = 8
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
FOUND = pa.list_(
    pa.struct(
        [("item", pa.int32()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("similarity", pa.float64())]
    )
)


def normal_words(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(None, MARKS).split()


def window_prints(hashes: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """SimHash of each run of ``size`` hashes from ``first`` on."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=ones[1:])
    common = 2 * (ones[first + size] - ones[first]) > size[:, None]
    return np.packbits(common, axis=1, bitorder="little").view("<u8").ravel()


class ItemIndex:
    """Benchmark items by fingerprint, and the shingles that they hold."""

    def __init__(self, texts: list[str], max_bits: int = MAX_BITS, min_similarity: float = MIN_SIMILARITY):
        self.max_bits, self.min_similarity = max_bits, min_similarity
        self.numbers: dict[bytes, int] = {}
        rng = np.random.default_rng(5)
        self.factors = rng.integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
        items = []
        self.short: dict[int, dict[tuple, list[int]]] = {}
        for item, text in enumerate(texts):
            numbers = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in normal_words(text)]
            items.append(self.shingles(numbers))
            if 0 < len(numbers) < SHINGLE_WORDS:
                self.short.setdefault(len(numbers), {}).setdefault(tuple(numbers), []).append(item)
        self.counts = [Counter(s.tolist()) for s in items]
        self.sizes = np.unique([len(s) for s in items if len(s)]).astype(int)
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *items]))
        # Tells most other shingles apart by their last bits, before the exact look-up.
        self.maybe = np.zeros(FILTER_SIZE, bool)
        self.maybe[self.known & np.uint64(FILTER_SIZE - 1)] = True
        lengths = np.array([len(s) for s in items], np.int64)
        self.totals, self.filled = lengths, np.flatnonzero(lengths)
        lengths = lengths[self.filled]
        self.prints = window_prints(np.concatenate([np.zeros(0, np.uint64), *items]), np.cumsum(lengths) - lengths, lengths)
        # Fingerprints that differ in max_bits or fewer differ in their part of those bits, or
        # fewer, in one block at least.  For each value of a block: the items near it.
        value = np.arange(1 << BLOCK_BITS, dtype=np.uint64)[:, None]
        self.shifts = range(0, 64, BLOCK_BITS)
        self.tables = [
            np.bitwise_count(value ^ (self.prints >> np.uint64(shift) & np.uint64(len(value) - 1))) <= max_bits // len(self.shifts)
            for shift in self.shifts
        ]

    def shingles(self, numbers: np.ndarray | list[int]) -> np.ndarray:
        """Hash of each run of SHINGLE_WORDS words, given as numbers; 0 is an unknown word."""
        n = max(0, len(numbers) - SHINGLE_WORDS + 1)
        word, mixed = np.asarray(numbers, np.uint64), np.zeros(n, np.uint64)
        for i, factor in enumerate(self.factors):
            mixed = (mixed ^ (word[i : i + n] * factor)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``prints``, item) of all pairs that differ in max_bits or fewer."""
        windows, items = [], []
        for start in range(0, len(prints), WINDOWS_AT_ONCE):
            some = prints[start : start + WINDOWS_AT_ONCE]
            found = np.zeros((len(some), len(self.prints)), bool)
            for table, shift in zip(self.tables, self.shifts):
                found |= table[some >> np.uint64(shift) & np.uint64((1 << BLOCK_BITS) - 1)]
            window, item = np.nonzero(found)
            close = np.bitwise_count(some[window] ^ self.prints[item]) <= self.max_bits
            windows.append(window[close] + start)
            items.append(self.filled[item[close]])
        return np.concatenate(windows), np.concatenate(items)

    def search(self, text: str) -> list[dict]:
        """The best window for each item that the text holds."""
        words = normal_words(text)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        return self.search_short(numbers) + self.search_shingles(numbers)

    def search_short(self, numbers: np.ndarray) -> list[dict]:
        """The first place of each item of too few words for a shingle, word for word."""
        found = {}
        for size, items in self.short.items():
            firsts = np.array([item[0] for item in items], np.uint64)
            for at in np.flatnonzero(np.isin(numbers[: max(0, len(numbers) - size + 1)], firsts)).tolist():
                for item in items.get(tuple(numbers[at : at + size].tolist()), ()):
                    found.setdefault(item, {"item": item, "first_word": at, "n_words": size, "similarity": 1.0})
        return [found[item] for item in sorted(found)]

    def search_shingles(self, numbers: np.ndarray) -> list[dict]:
        hashes = self.shingles(numbers)
        at = np.flatnonzero(self.maybe[hashes & np.uint64(FILTER_SIZE - 1)])
        if not at.size or not self.known.size:
            return []
        place = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        at = at[self.known[place] == hashes[at]]
        if not at.size or at.size < self.min_similarity * min(self.sizes[0], len(hashes)):
            return []
        shared = np.zeros(len(hashes) + 1, np.int64)
        shared[at + 1] = 1
        shared = np.cumsum(shared)
        windows = []
        for size in np.unique(np.minimum(self.sizes, len(hashes))):
            # A window as similar as asked for shares that part of its shingles with an item.
            within = shared[size:] - shared[:-size]
            first = np.flatnonzero(within >= self.min_similarity * size)
            windows.append(np.stack([first, np.full(first.size, size), within[first]]))
        first, size, within = np.concatenate(windows, axis=1)
        if not first.size:
            return []
        begin, end = first.min(), (first + size).max()
        window, item = self.near(window_prints(hashes[begin:end], first - begin, size))
        total = self.totals[item]
        most = np.minimum(within[window], total) / np.maximum(size[window], total)
        best: dict[int, tuple] = {}
        for i in np.lexsort((first[window], -most)):
            at, found = int(window[i]), int(item[i])
            if most[i] < max(self.min_similarity, best.get(found, (0,))[0]):
                continue
            shingles, other = Counter(hashes[first[at] : first[at] + size[at]].tolist()), self.counts[found]
            both = sum(min(n, other[s]) for s, n in shingles.items())
            similarity = both / (int(size[at]) + other.total() - both)
            if similarity >= self.min_similarity:
                place = (similarity, -int(first[at]), int(size[at]) + SHINGLE_WORDS - 1)
                best[found] = max(best.get(found, place), place)
        return [
            {"item": item, "first_word": -first, "n_words": n, "similarity": similarity}
            for item, (similarity, first, n) in sorted(best.items())
        ]


def held_items(text: Column, index: ItemIndex) -> Column:
    """array(struct(item, first_word, n_words, similarity)) for a text column."""

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([index.search(t.as_py() or "") for t in texts], FOUND)

    returned = "array<struct<item: int, first_word: int, n_words: int, similarity: double>>"
    return F.arrow_udf(of_batch, returned)(text)


def indexed_items(benchmark: DataFrame, max_bits: int, min_similarity: float) -> Iterator[tuple[list, ItemIndex]]:
    """(item ids, index) for passes of at most ITEMS_PER_PASS items or so."""
    send_few_texts(benchmark.sparkSession)
    items = benchmark.select("item_id", "text").dropna(subset=["text"]).distinct()
    passes = -(-items.count() // ITEMS_PER_PASS)
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        rows = part.orderBy("item_id", "text").collect()
        yield [r.item_id for r in rows], ItemIndex([r.text for r in rows], max_bits, min_similarity)


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, max_bits: int = MAX_BITS, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity) for each item in a document.

    ``documents`` has columns doc_id and text, ``benchmark`` item_id and text.  Every
    window of a document that is as long as some item is fingerprinted if it shares enough
    word shingles with the items to be similar to one; the index returns every item within
    ``max_bits``, and the similarity of the shingles, repeats weighted by their number,
    decides.  Case and ASCII punctuation don't count.  The best window of each item and
    document is returned, the first of equal ones.  Repeated documents are each returned;
    null and empty texts hold nothing.  Items of fewer than five words are found word for word.

    Items are searched in passes of about 5,000, which bounds what each task holds.
    """
    item_type = benchmark.schema["item_id"].dataType
    found = documents.where("false").select(
        "doc_id",
        F.lit(None).cast(item_type).alias("item_id"),
        *(F.lit(0).alias(name) for name in ("first_word", "n_words")),
        F.lit(0.0).alias("similarity"),
    )
    for ids, index in indexed_items(benchmark, max_bits, min_similarity):
        hits = documents.select("doc_id", F.explode(held_items(F.col("text"), index)).alias("hit"))
        item_id = F.get(F.array(*map(F.lit, ids)), F.col("hit.item")).alias("item_id")
        found = found.union(
            hits.select("doc_id", item_id, "hit.first_word", "hit.n_words", "hit.similarity")
        )
    return found


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, max_bits: int = MAX_BITS, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """``documents`` without those that hold a benchmark item; other rows are unchanged."""
    for _, index in indexed_items(benchmark, max_bits, min_similarity):
        documents = documents.where(F.size(held_items(F.coalesce("text", F.lit("")), index)) == 0)
    return documents
