import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import simhash
from marketlens.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, odd_documents


def brute_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(values, distance=4):
    group = {v: v for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    ordered = sorted(group)
    for i, a in enumerate(ordered):
        for b in ordered[:i]:
            if (a ^ b).bit_count() <= distance:
                group[top(a)] = top(b)
    return {v: top(v) for v in values}


def test_fingerprints_match_their_definition():
    for text in [*ODD_TEXTS[:6], "one two", "one two three four", "A b C d e f A b C d", "é É ß x y z\x0bq"]:
        got = simhash.fingerprint_of(text and text.encode(), 4) % 2**64
        assert got == brute_fingerprint(text)


@pytest.mark.parametrize("small_cell", [1, 48])
def test_links_connect_exactly_what_is_near(spark, monkeypatch, small_cell):
    monkeypatch.setattr(simhash, "SMALL_CELL", small_cell)
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1}
    for _ in range(3):  # chains and dense groups around some values
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for v in rng.sample(sorted(values), 90)}
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "f long"), 4)
    found = {r.node % 2**64: r.component % 2**64 for r in connected_components(links).collect()}
    expected = defaultdict(set)
    for value, group in brute_groups(values).items():
        expected[group].add(value)
    got = defaultdict(set)
    for value in values:
        got[found.get(value, value)].add(value)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, expected.values()))


def test_a_dense_cell_returns_one_link_a_member():
    rng = np.random.default_rng(1)
    points = np.unique(np.bitwise_xor(np.uint64(12345), np.uint64(1) << rng.integers(0, 30, 500, np.uint64)))
    points = np.unique(np.r_[points, points ^ np.uint64(1 << 40), points ^ np.uint64(1 << 50)])
    zeros = np.zeros(points.size, np.int64)
    a, _ = simhash.cell_links(zeros, zeros, points, 4)
    assert points.size > simhash.SMALL_CELL and a.size == points.size


def test_a_cell_may_span_batches():
    import pyarrow as pa

    cells = [[0, 0, 1], [1, 1], [1, 1], [1, 2], [3]]
    batches = [pa.record_batch({"g": [0] * len(c), "c": c, "p": c}) for c in cells]
    seen = [part[1].tolist() for part in simhash.whole_cells(iter(batches))]
    assert [c for part in seen for c in part] == [0, 0, 1, 1, 1, 1, 1, 1, 2, 3]
    assert all(not set(a) & set(b) for i, a in enumerate(seen) for b in seen[:i])


def test_components_of_chains_stars_and_loops(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (None, 3), (300, 200)]
    links += [(200, 300), (500, 500)]
    got = dict(connected_components(spark.createDataFrame(links, "x int, y int")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 300: 200}


def test_groups_of_documents(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = {r.doc_id: brute_fingerprint(r.text) for r in table.collect()}
    group = brute_groups(list(rows.values()))
    first = defaultdict(lambda: 10**9)
    for doc, value in rows.items():
        first[group[value]] = min(first[group[value]], doc)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(table).collect()}
    assert got == {doc: (value, first[group[value]]) for doc, value in rows.items()}
    kept = simhash.keep_one_per_group(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {doc for doc, (_, head) in got.items() if doc == head}


def test_odd_rows(spark):
    rows = odd_documents(spark)
    groups = simhash.near_duplicate_groups(rows).collect()
    assert len(groups) == rows.count()
    assert {r.component_id for r in groups if r.fingerprint == 0} == {0}
    kept = simhash.keep_one_per_group(rows)
    assert kept.columns == rows.columns and kept.groupBy("doc_id").count().where("count > 1").isEmpty()
    none = rows.where("false")
    assert simhash.near_duplicate_groups(none).isEmpty() and simhash.keep_one_per_group(none).isEmpty()


def test_copies_leave_one(spark):
    texts = ["the same words in each of these texts " * 3] * 5 + ["quite another text about other matters"]
    kept = simhash.keep_one_per_group(documents(spark, texts)).select(F.sort_array(F.collect_list("doc_id"))).first()[0]
    assert kept == [0, 5]
