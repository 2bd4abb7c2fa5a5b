"""Exact removal of long repeated passages by sorting suffixes.

Sorting every suffix of a large corpus would shuffle it many times over.  Two equal strings
contain the same anchor, the short substring with the smallest hash, so only suffixes around
anchors that occur more than once have to be sorted against each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import join_spread, materialise

# Bytes of a removed string, if not given.
LENGTH = 400
# Texts are read in segments, so that a position fits in the low bits of an anchor's hash.
POSITION_BITS = 20
SEGMENT = 1 << POSITION_BITS
# Suffixes are sorted by this many bytes before tries take over, and so many at a time.
SHALLOW_BYTES = 16
SUFFIXES_AT_ONCE = 1_000_000
# Pairs of suffixes that are compared at a time.
PAIRS_AT_ONCE = 1 << 16
# Different surroundings of one anchor that one task sorts; those of others are spread.
MAX_SURROUNDINGS = 5000

RUN_FIELDS = ("anchor", "content", "start", "count")
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2 ** 64."""
    steps = [np.full(size, b, np.uint64) for b in (BASE, pow(BASE, -1, 2**64))]
    for step in steps:
        step[0] = 1
    return tuple(np.multiply.accumulate(step) for step in steps)


class Hashes:
    """Hashes of all substrings of a byte array, each from two sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(SEGMENT.bit_length() - 1, int(data.size).bit_length())
        up, self.down = powers(size)
        self.sums = np.zeros(data.size + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * up[: data.size], out=self.sums[1:])

    def of(self, start: np.ndarray, length) -> np.ndarray:
        mixed = (self.sums[start + length] - self.sums[start]) * self.down[start]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    blocks = -(-values.size // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: values.size] = values
    rows = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = values.size - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_runs(text: bytes, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring starts of ``length``-byte strings that share an anchor.

    ``anchor`` hashes bytes that all strings of the run have in common, at a fixed distance
    from the anchor: equal strings always have equal values.  ``content`` hashes the whole
    stretch that the run's strings cover.
    """
    gram = length // 4
    half = (length - gram) // 2
    found = []
    for base in range(0, max(0, len(text) - length + 1), SEGMENT - length + 1):
        data = np.frombuffer(text, np.uint8, min(SEGMENT, len(text) - base), base)
        hashes = Hashes(data)
        place = np.arange(data.size - gram + 1)
        low = np.uint64(SEGMENT - 1)
        smallest = window_minimum((hashes.of(place, gram) & ~low) | place.astype(np.uint64), length - gram + 1)
        at = (smallest & low).astype(np.int64)  # where each string's anchor is
        far = at - np.arange(at.size) > half
        start = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (far[1:] != far[:-1])])
        count = np.diff(np.r_[start, at.size])
        at, far = at[start], far[start]
        # Strings that start far before the anchor share what precedes it, others what follows.
        common = hashes.of(np.where(far, at - half - 1, at), np.where(far, half + 1 + gram, length - half))
        content = hashes.of(start, count - 1 + length) + count.astype(np.uint64)
        found.append((common ^ far.astype(np.uint64), content, start + base, count))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
    return {name: column.view(np.int64) for name, column in zip(RUN_FIELDS, columns)}


def runs(text: Column, length: int) -> Column:
    """array(struct(anchor, content, start, count)) for a binary column."""
    kind = pa.struct([(name, pa.int64()) for name in RUN_FIELDS])

    def of_batch(texts: pa.Array) -> pa.Array:
        parts = [anchored_runs(t.as_py() or b"", length) for t in texts]
        offsets = np.cumsum([0, *(p["start"].size for p in parts)]).astype(np.int32)
        values = [pa.array(np.concatenate([p[name] for p in parts])) for name in RUN_FIELDS]
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(values, fields=list(kind)))

    return F.arrow_udf(of_batch, f"array<struct<{', '.join(f'{n}: bigint' for n in RUN_FIELDS)}>>")(text)


def regrouped(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal keys together, without keys that occur once, and group numbers."""
    order = np.lexsort(keys).astype(np.int32)
    new = np.ones(order.size + 1, bool)  # where a group begins, and the end
    new[1:-1] = False
    for key in keys:
        key = key[order]
        new[1:-1] |= key[1:] != key[:-1]
    several = ~(new[:-1] & new[1:])
    return order[several], np.cumsum(new[:-1], dtype=np.int32)[several]


def shared_bytes(hashes: Hashes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes, up to ``length``, each suffix at ``a`` has in common with the one at ``b``."""
    found = np.zeros(a.size, np.int32)
    for at in range(0, a.size, PAIRS_AT_ONCE):
        left, right = a[at : at + PAIRS_AT_ONCE], b[at : at + PAIRS_AT_ONCE]
        shared, end = np.zeros(left.size, np.int32), np.full(left.size, length + 1, np.int32)
        while (open_ := end - shared > 1).any():
            middle = np.where(open_, (shared + end) // 2, shared)
            equal = hashes.of(left, middle) == hashes.of(right, middle)
            shared, end = np.where(equal, middle, shared), np.where(equal | ~open_, end, middle)
        found[at : at + PAIRS_AT_ONCE] = shared
    return found


def repeated_suffixes(data: np.ndarray, start: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes at ``start`` share ``length`` bytes with another of their group.

    Deep-shallow sorting: multikey steps sort by eight bytes at a time down to
    SHALLOW_BYTES.  Suffixes that are still equal there go into blind tries, all groups at
    once.  A trie keeps only where a suffix leaves its group's first one and by which byte;
    suffixes that leave alike form the next smaller groups.
    """
    repeated = np.zeros(start.size, bool)
    words = np.ndarray(data.size - 7, ">u8", data, strides=(1,))
    left = np.arange(start.size, dtype=np.int32)
    for depth in range(0, min(SHALLOW_BYTES, length - 8), 8):
        order, group = regrouped(words[start[left] + depth].astype(np.uint64), group)
        left = left[order]
    hashes = Hashes(data)
    while left.size:
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        leader = left[np.repeat(first, np.diff(np.r_[first, left.size]))]
        shared = shared_bytes(hashes, start[left], start[leader], length)
        same = (shared == length) & (left != leader)
        repeated[left[same]] = repeated[leader[same]] = True
        apart = shared < length
        left, group, shared = left[apart], group[apart], shared[apart]
        order, group = regrouped(data[start[left] + shared], shared, group)
        left = left[order]
    return repeated


def sort_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated strings inside stretches of text that are sorted by anchor.

    Takes columns anchor, content and bytes, returns anchor, content, first and count: runs
    of starts, counted from the start of the stretch, whose strings occur elsewhere.
    Up to SUFFIXES_AT_ONCE suffixes are sorted together, or those of one anchor if it has more.
    """
    held: list[tuple[int, int, bytes]] = []
    starts = 0  # suffixes held
    whole = whole_starts = 0  # stretches and suffixes of the anchors before the last one

    def sorted_out(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(b) for _, _, b in held], np.int32)
        data = np.frombuffer(b"".join(b for _, _, b in held) + bytes(8), np.uint8)
        counts = sizes - np.int32(length - 1)
        anchor = np.array([a for a, _, _ in held])
        group = np.cumsum(np.r_[False, anchor[1:] != anchor[:-1]], dtype=np.int32)
        # A stretch has length - 1 bytes more than suffixes to sort.
        start = np.repeat(np.arange(len(held), dtype=np.int32) * np.int32(length - 1), counts)
        start += np.arange(start.size, dtype=np.int32)
        repeated = np.flatnonzero(repeated_suffixes(data, start, np.repeat(group, counts), length))
        ends = np.cumsum(counts)
        owner = np.searchsorted(ends, repeated, "right")
        inside = repeated - (ends - counts)[owner]
        first = np.flatnonzero(np.r_[np.ones(min(1, owner.size), bool), (np.diff(owner) != 0) | (np.diff(inside) != 1)])
        content = np.array([c for _, c, _ in held])
        return pa.record_batch(
            {
                "anchor": anchor[owner[first]],
                "content": content[owner[first]],
                "first": inside[first],
                "count": np.diff(np.r_[first, owner.size]),
            }
        )

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if held and row[0] != held[-1][0]:
                whole, whole_starts = len(held), starts
            held.append(row)
            starts += len(row[2]) - length + 1
            if whole and starts > SUFFIXES_AT_ONCE:
                yield sorted_out(held[:whole])
                held, starts, whole = held[whole:], starts - whole_starts, 0
    if held:
        yield sorted_out(held)


def string_hashes(stretch: Column, length: int) -> Column:
    """array(long): a hash of each ``length``-byte string of a binary column, by its start."""

    def of_batch(stretches: pa.Array) -> pa.Array:
        sizes = pc.binary_length(stretches).to_numpy()
        counts = sizes - length + 1
        ends = np.cumsum(counts)
        inside = np.arange(counts.sum()) - np.repeat(ends - counts, counts)
        start = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
        data = np.frombuffer(b"".join(stretches.to_pylist()), np.uint8)
        return pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), pa.array(Hashes(data).of(start, length).view(np.int64)))

    return F.arrow_udf(of_batch, "array<bigint>")(stretch)


def match_spread(stretches: DataFrame, length: int) -> DataFrame:
    """What ``sort_stretches`` finds, for anchors with too many surroundings for one task.

    Their strings are dealt over all tasks by hash and counted.  This moves more data than
    sorting suffixes, but no task holds more than its share, whatever a single anchor has.
    """
    strings = stretches.select("anchor", "content", F.posexplode(string_hashes(F.col("bytes"), length)).alias("at", "hash"))
    strings = materialise(strings, "strings")
    several = strings.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    found = join_spread(strings, several, "hash", "content")
    run = F.col("at") - F.row_number().over(Window.partitionBy("anchor", "content").orderBy("at"))
    return (
        found.withColumn("run", run)
        .groupBy("anchor", "content", "run")
        .agg(F.min("at").cast("long").alias("first"), F.count("*").alias("count"))
        .drop("run")
    )


def cut(text: Column, removed: Column, length: int) -> Column:
    """struct(kept, n_removed, n_spans): ``text`` without the strings that start in ``removed``."""
    kind = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    def without(data: bytes, starts: list[dict] | None) -> tuple[bytes, int, int]:
        kept, at, spans = [], 0, 0
        previous = -1
        for start, end in sorted((r["start"], r["start"] + r["count"] - 1 + length) for r in starts or ()):
            if start > previous:
                spans += 1
                kept.append(data[at:start])
            previous = at = max(previous, end)
        kept.append(data[at:])
        rest = b"".join(kept)
        return rest, len(data) - len(rest), spans

    def of_batch(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array([without(t.as_py() or b"", r.as_py()) for t, r in zip(texts, removed)], kind)

    return F.arrow_udf(of_batch, "struct<kept: binary, n_removed: bigint, n_spans: bigint>")(text, removed)


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``documents``.

    Texts are UTF-8 bytes.  Every byte goes that lies in a string of ``length`` bytes which
    also starts anywhere else, in the same text or another; all copies go, and what is left
    is not looked at again.  ``kept`` holds the remaining bytes and ``n_spans`` counts the
    removed stretches.  Null texts count as empty; a repeated row repeats its whole text.

    Stretches of text with equal content are reduced to one before suffixes are sorted.  A task
    holds the different surroundings of one anchor, some 1.4 ``length`` bytes each; beyond
    MAX_SURROUNDINGS of them, strings are matched by hash over all tasks instead.
    """
    text = F.col("text").cast("binary")
    key = [F.col("doc_id").alias("of"), F.xxhash64("text").alias("page")]
    found = documents.select(*key, F.explode(runs(text, length)).alias("run")).select("of", "page", "run.*")
    found = materialise(found, "anchors")

    # One row for each different stretch, with a place where it can be read.
    place = F.min(F.struct("of", "page", "start", "count")).alias("place")
    stretches = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), place)
    per_anchor = stretches.groupBy("anchor").agg(F.count("*").alias("different"), F.max("copies").alias("most"))
    shared = per_anchor.where("different > 1 OR most > 1")
    stretches = materialise(stretches.join(shared, "anchor").drop("most"), "stretches")

    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("page"))

    def read(wanted: DataFrame) -> DataFrame:
        places = wanted.groupBy("place.of", "place.page").agg(
            F.collect_list(F.struct("anchor", "content", "place.start", "place.count")).alias("reads")
        )
        rows = documents.select("doc_id", "text").join(places, same)
        # Repeated rows are read once each, which adds no repeat: all their strings are repeats already.
        rows = rows.select(text.alias("bytes"), F.explode("reads").alias("r"))
        size = (F.col("r.count") + length - 1).cast("int")
        return rows.select("r.anchor", "r.content", F.substring("bytes", F.col("r.start").cast("int") + 1, size).alias("bytes"))

    few = read(stretches.where(f"different BETWEEN 2 AND {MAX_SURROUNDINGS}"))
    sorted_ = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: sort_stretches(batches, length), "anchor long, content long, first long, count long"
    )
    many = stretches.where(f"different > {MAX_SURROUNDINGS}")
    if not many.isEmpty():
        sorted_ = sorted_.union(match_spread(read(many), length))
    whole = stretches.where("copies > 1").selectExpr("anchor", "content", "0L AS first", "place.count AS count")
    repeated = materialise(whole.union(sorted_), "repeated").withColumnRenamed("count", "n")

    removed = found.join(repeated, ["anchor", "content"]).groupBy("of", "page").agg(
        F.collect_list(F.struct((F.col("start") + F.col("first")).alias("start"), F.col("n").alias("count"))).alias("removed")
    )
    removed = materialise(removed, "removed")
    result = cut(text, F.col("removed"), length).alias("result")
    rows = documents.select("doc_id", "text").join(removed, same, "left").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), result)
    return rows.select("doc_id", "n_bytes", "result.n_removed", "result.n_spans", "result.kept")
