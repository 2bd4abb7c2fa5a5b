"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm.common import materialise
from marketlens.llm.components import connected_components

BITS = 64
EVEN_BITS = 0x5555555555555555
SEED = 42
# Cells of up to this many fingerprints are compared side by side, larger ones grown.
SMALL_CELL = 48


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text's word shingles; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash column: a bit is set if it is set in over half the shingles' hashes.

    A-Z count as a-z; words end at ASCII white space.  A text of fewer words is one
    shingle; null and empty texts have fingerprint 0.
    """

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(of_batch, "long")(text.cast("binary"))


def segment_counts(value: Column) -> Column:
    """Ones in each two-bit segment of a fingerprint, as 32 two-bit numbers in a long.

    The sum of differences between two such vectors (their Manhattan distance) is at
    most the number of differing bits.
    """
    low = value.bitwiseAND(F.lit(EVEN_BITS))
    high = F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(EVEN_BITS))
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))


def grid_masks(distance: int, shared: int) -> list[int]:
    """Masks over segment counts, one for each choice of ``shared`` bands.

    The segments form ``distance + shared`` bands.  Vectors at Manhattan distance
    ``distance`` or less differ in at most ``distance`` bands, so they agree in some
    choice of ``shared`` bands: they share at least one grid cell.
    """
    bands = np.array_split(np.arange(BITS // 2), distance + shared)
    masks = [sum(3 << int(2 * i) for i in band) for band in bands]
    signed = (sum(chosen) for chosen in combinations(masks, shared))
    return [m - 2**64 if m >= 2**63 else m for m in signed]


def near_links(fingerprints: DataFrame, distance: int, shared: int = 2) -> DataFrame:
    """Links (a, b) that connect all ``fingerprints`` within ``distance`` bits.

    Takes one long column of distinct values.  Every pair within the distance is
    connected, directly or over further links, and every link is part of a chain of
    such pairs.  Each fingerprint goes to the grid cells of its segment counts; inside
    a cell the exact bit distance decides.  A cell returns one link per member at most,
    never its pairs.  Beyond some 100 million fingerprints raise ``shared`` to 3 or 4:
    more but much smaller cells, with the same links.
    """
    (name,) = fingerprints.columns
    counts = segment_counts(F.col(name))
    cells = F.explode(
        F.array(*(
            F.struct(F.lit(i).cast("short").alias("grid"), counts.bitwiseAND(F.lit(mask)).alias("cell"))
            for i, mask in enumerate(grid_masks(distance, shared))
        ))
    )
    placed = fingerprints.select(F.col(name).alias("point"), cells.alias("at")).select("at.*", "point")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grid, cell, point in whole_cells(batches):
            a, b = cell_links(grid, cell, point.view(np.uint64), distance)
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    by_cell = placed.repartition("grid", "cell").sortWithinPartitions("grid", "cell")
    return by_cell.mapInArrow(link, "a long, b long").distinct()


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Regroup sorted batches so that none ends inside a cell."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        grid, cell, _ = columns
        if held and (held[-1][0][-1], held[-1][1][-1]) == (grid[-1], cell[-1]):
            held.append(columns)
            continue
        other = np.flatnonzero((grid != grid[-1]) | (cell != cell[-1]))
        cut = int(other[-1]) + 1 if other.size else 0
        held.append([c[:cut] for c in columns])
        yield [np.concatenate(parts) for parts in zip(*held)]
        held = [[c[cut:] for c in columns]]
    if held:
        yield [np.concatenate(parts) for parts in zip(*held)]


def cell_links(
    grid: np.ndarray, cell: np.ndarray, point: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links of whole cells: each linked point with the smallest it reaches in its cell."""
    if not point.size:
        return point, point
    starts = np.flatnonzero(np.r_[True, (grid[1:] != grid[:-1]) | (cell[1:] != cell[:-1])])
    sizes = np.diff(np.r_[starts, point.size])
    left, right = [], []
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        for group in grown(point[start : start + size], distance):
            left.append(group)
            right.append(np.full(group.size, group.min()))
    few = np.repeat(sizes <= SMALL_CELL, sizes)
    run, near = np.repeat(np.arange(sizes.size), sizes)[few], point[few]
    root, pairs = np.arange(near.size), []
    for step in range(1, int(sizes[sizes <= SMALL_CELL].max(initial=1))):
        at = np.flatnonzero(run[step:] == run[:-step])
        at = at[np.bitwise_count(near[at] ^ near[at + step]) <= distance]
        pairs.append(np.stack([at, at + step]))
    if pairs:
        low, high = np.concatenate(pairs, axis=1)
        while low.size:
            least = np.minimum(root[low], root[high])
            if (root[low] == least).all() and (root[high] == least).all():
                break
            np.minimum.at(root, low, least)
            np.minimum.at(root, high, least)
    linked = np.flatnonzero(root != np.arange(near.size))
    return np.concatenate([*left, near[linked]]), np.concatenate([*right, near[root[linked]]])


def grown(points: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Groups of two or more points that links connect.

    Each point is compared only with those that no group has reached yet, so a dense
    group of copies is settled after a few passes instead of all its pairs.
    """
    left = points
    while left.size:
        group, left, done = [left[:1]], left[1:], 0
        waiting = [int(group[0][0])]
        while done < len(waiting) and left.size:
            near = np.bitwise_count(left ^ np.uint64(waiting[done])) <= distance
            done += 1
            if near.any():
                group.append(left[near])
                waiting.extend(group[-1].tolist())
                left = left[~near]
        if len(group) > 1:
            yield np.concatenate(group)


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    Needs columns ``doc_id`` and ``text``.  Documents whose fingerprints differ in
    ``distance`` bits or fewer are linked; ``component_id`` is the smallest doc_id that
    links reach, over any number of steps.  Equal texts are equal fingerprints, which
    are reduced to one before any comparison.  Null and empty texts have fingerprint 0
    and are linked like others; repeated rows stay repeated; a null doc_id never becomes
    a component_id unless its whole group has none.
    """
    return grouped_rows(documents, shingle_words, distance).select("doc_id", "fingerprint", "component_id")


def grouped_rows(documents: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """As :func:`near_duplicate_groups`, with a hash of each text and a number of each group."""
    rows = materialise(
        documents.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    firsts = materialise(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    groups = connected_components(near_links(firsts.select("fingerprint"), distance))
    member = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    heads = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = materialise(member.join(heads, "component").select("fingerprint", "component", "component_id"), "groups")
    return rows.join(named, "fingerprint")


def keep_one_per_group(documents: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``documents`` without near duplicates: the smallest doc_id of each group stays.

    Rows are told apart by doc_id and text, so different texts under one id, or without an id,
    each stay unless they are near duplicates.  All columns and texts stay as they are; of
    repeated rows one is kept.  The texts are shuffled once: rows are reduced to one per id and
    text, then looked up by the same key.
    """
    groups = grouped_rows(documents, shingle_words, distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    chosen = groups.groupBy("component").agg(first)
    kept = materialise(chosen.select(F.struct("first.doc_id", "first.text_hash").alias("__id")), "kept")
    # Null ids are equal inside a struct.
    id_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("__id")
    rows = documents.select("*", id_key).dropDuplicates(["__id"])
    return rows.join(kept, "__id", "left_semi").drop("__id")
