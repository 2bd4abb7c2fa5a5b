"""Near-duplicate documents by MinHash signatures from two permutations, one of them circulant."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm.common import join_spread, key_filter, materialise
from marketlens.llm.components import connected_components

# Two sets that share 80 % of their shingles agree in a band of six coordinates with
# probability 0.8 ** 6, and miss all 40 bands once in 190,000 pairs.
BANDS, ROWS = 40, 6
COORDINATES = BANDS * ROWS
# Shingles are dealt to this many places, which the second permutation reorders.
PLACE_BITS = 20
# Shingles, over all its texts, of a group that one task compares.
BLOCK_SHINGLES = 1_000_000

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct two-word shingles; of one word if there is only one."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    return np.unique(hashes if len(words) < 2 else hashes[:-1] * _PAIR + hashes[1:])


@lru_cache(4)  # neighbouring pairs mostly repeat one of their texts
def recent_set(text: bytes | None) -> np.ndarray:
    return shingle_set(text)


@cache
def shifted_permutation() -> np.ndarray:
    """Row p holds where place p goes under the permutation and each of its circular shifts."""
    order = np.random.default_rng(11).permutation(1 << PLACE_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.r_[order, order[: COORDINATES - 1]], COORDINATES)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates of a non-empty set: its smallest place under each shift.

    The first permutation breaks up any structure of the set, so the shifts of one second
    permutation do the work of many independent ones.
    """
    places = (shingles * _SPREAD) >> np.uint64(64 - PLACE_BITS)
    shifts = shifted_permutation()
    least = [shifts[places[i : i + 2048]].min(axis=0) for i in range(0, places.size, 2048)]
    return np.min(least, axis=0)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each band of a signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = (keys ^ column) * _SPREAD
        keys ^= keys >> np.uint64(29)
    return keys


def signed_texts(text: Column) -> Column:
    """(n_shingles, bands) of a text; one without words has no bands."""

    def of_batch(texts: pa.Array) -> pa.Array:
        sizes, bands = [], []
        for value in texts:
            shingles = shingle_set(value.as_py())
            sizes.append(shingles.size)
            bands.append(band_keys(signature(shingles)).view(np.int64) if shingles.size else [])
        columns = [pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "bands"])

    return F.arrow_udf(of_batch, "n_shingles long, bands array<long>")(text.cast("binary"))


def similar_texts(a: Column, b: Column, percent: int) -> Column:
    """Whether the full shingle sets of two texts share ``percent`` of their union or more."""

    def of_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        alike = []
        for x, y in zip(left, right):
            one, other = recent_set(x.as_py()), recent_set(y.as_py())
            both = np.intersect1d(one, other, assume_unique=True).size
            alike.append(100 * both >= percent * (one.size + other.size - both))
        return pa.array(alike, pa.bool_())

    return F.arrow_udf(of_batch, "boolean")(a.cast("binary"), b.cast("binary"))


def texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` that may be in the one column of ``nodes``: few others are shuffled then."""
    return texts.where(key_filter(nodes).column("node"))


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose texts are similar enough."""
    needed = texts_of(pairs.select("a").union(pairs.select("b")), texts)
    named = join_spread(pairs, needed.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a", by="b")
    both = named.join(needed.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return both.where(similar_texts(F.col("text_a"), F.col("text_b"), percent)).select("a", "b")


def mixed_groups(shared: DataFrame, components: DataFrame) -> DataFrame:
    """(around, node, component) for all nodes in buckets that still hold several components.

    Such buckets are put together if the same component has most of their members, so that a
    large group meets its neighbours once and not in every band.
    """
    component = F.coalesce("component", "node").alias("component")
    larger = shared.where("members > 2").join(components, "node", "left").select("bucket", "node", component)
    larger = materialise(larger, "larger-buckets")
    held = larger.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    most = held.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("held"))
    mixed = most.where("held > 1").select("bucket", F.col("most.component").alias("around"))
    return materialise(larger.join(mixed, "bucket").select("around", "node", "component").distinct(), "mixed-groups")


def links_across(groups: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different components of a group, by their full sets.

    A group with more than ``BLOCK_SHINGLES`` is cut into parts, and each two parts meet in a
    task of their own.  Only links are returned, one for each text and component.
    """
    members = groups.join(texts_of(groups.select("node"), texts).select("node", "text", "n_shingles"), "node")
    sizes = texts.select("node", "n_shingles").join(groups, "node").groupBy("around").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts")
    )
    dealt = members.join(sizes, "around").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "around", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part", "node", "component", F.col("text").cast("binary").alias("text"),
    )
    keys = ["around", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            yield from new_links(group, percent)

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of equal keys, each whole, of rows sorted by them."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy() for k in keys]
        new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def new_links(group: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each text outside the main component to the other components of its group."""
    node, component, part = (group[c].to_numpy() for c in ("node", "component", "part"))
    across = group["low"][0] != group["high"][0]
    sets = [shingle_set(text.as_py()) for text in group["text"]]
    size = np.array([s.size for s in sets])
    ends = size.cumsum()
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    present = np.zeros(shingle.max() + 1, np.uint8)
    for i in np.flatnonzero(component != group["around"][0].as_py()):
        own = shingle[ends[i] - size[i] : ends[i]]
        present[own] = 1
        both = np.add.reduceat(present[shingle], ends - size, dtype=np.int64)
        present[own] = 0
        near = (component != component[i]) & (100 * both >= percent * (size + size[i] - both))
        if across:
            near &= part != part[i]
        near = np.flatnonzero(near)
        if near.size:
            found = node[near[np.unique(component[near], return_index=True)[1]]]
            yield pa.record_batch({"a": np.full(found.size, node[i]), "b": found})


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Needs columns ``doc_id`` and ``text``.  A text's set is its distinct two-word shingles, with
    A-Z as a-z and words ending at ASCII white space; a single word is a shingle.  Texts whose
    sets share ``percent`` of their union or more are linked; ``component_id`` is the smallest
    doc_id that links reach.  Null texts and texts without words have no shingles and stay
    alone.  Repeated rows stay repeated, and a document is ``kept`` if it is the smallest.

    Equal texts are compared once.  In each bucket of texts that agree in a band, all are first
    compared with one of them, which settles large groups of near copies without their pairs.
    Only where a bucket still holds several components are their members compared with each
    other.  Similarity is always that of full sets.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = F.unhex(F.md5("text")).alias("key")
    unique = rows.groupBy(key).agg(F.any_value("text").alias("text"), F.min("doc_id").alias("first"))
    signed = unique.withColumn("signed", signed_texts(F.col("text")))
    texts = materialise(
        signed.select(F.monotonically_increasing_id().alias("node"), "key", "first", "text", "signed.*"), "texts"
    )

    placed = texts.select("node", F.explode("bands").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(F.min("node").alias("pivot"), F.count("*").alias("members"))
    buckets = materialise(buckets.where("members > 1"), "buckets")
    shared = materialise(placed.join(buckets, "bucket"), "shared-buckets")
    stars = shared.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = materialise(confirmed(materialise(stars, "pairs"), texts, percent), "links")
    groups = mixed_groups(shared, materialise(connected_components(links), "components"))
    links = links.union(links_across(groups, texts, percent))

    found = connected_components(links)
    named = texts.select("node", "key", "first", "n_shingles").join(found, "node", "left")
    component = F.coalesce("component", "node").alias("component")
    named = materialise(named.select("key", "first", "n_shingles", component), "named")
    heads = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = materialise(named.join(heads, "component").select("key", "n_shingles", "component_id"), "named")
    keyed = materialise(rows.select("doc_id", key), "document-keys")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return join_spread(keyed, named, "key", by="doc_id").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")
    )
