import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from marketlens.llm import repeated_passages as passages
from tests.llm.rows import ODD_TEXTS, documents, odd_documents


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def result(rows):
    return [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows.orderBy("doc_id").collect()]


@pytest.mark.parametrize("length, surroundings", [(40, 5000), (60, 5000), (40, 1), (60, 6)])
def test_matches_a_plain_search(spark, monkeypatch, length, surroundings):
    monkeypatch.setattr(passages, "SUFFIXES_AT_ONCE", 300)
    monkeypatch.setattr(passages, "MAX_SURROUNDINGS", surroundings)
    rng = random.Random(length)
    made_up = lambda n, letters="abcdé ": "".join(rng.choices(letters, k=n))
    shared = [made_up(n) for n in (30, 45, 61, 90, 200, 400)]
    texts = [made_up(rng.randint(0, 150)) + rng.choice(shared) + made_up(rng.randint(0, 90)) + rng.choice(shared) for _ in range(60)]
    for text in texts[:20]:  # near copies, and passages cut off at random places
        at = rng.randrange(len(text))
        texts += [text[:at] + "#" + text[at + 1 :], text[at:], text[:at] + made_up(20)]
    texts += ["ab" * 100, "a" * 75, "a" * 39, "a" * 40, "b" * 40, made_up(300, "xy"), texts[3], texts[3], None, ""]
    assert result(passages.remove_repeated_passages(documents(spark, texts), length)) == brute(texts, length)


def test_matches_a_plain_search_of_the_table(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    texts = [r.text for r in table.orderBy("doc_id").collect()]
    expected = brute(texts, 400)
    assert any(n for _, n, _, _ in expected)
    assert result(passages.remove_repeated_passages(table)) == expected


def test_texts_longer_than_a_segment():
    rng = random.Random(9)
    text = bytes(rng.choices(b"abcdefgh", k=passages.SEGMENT + 3000))
    found = passages.anchored_runs(text, 400)
    assert found["count"].sum() == len(text) - 399
    assert (found["start"][1:] == found["start"][:-1] + found["count"][:-1]).all()


def near_copies(rng, anchors, copies):
    """Made-up stretches of 550 bytes; those of an anchor differ in one byte each."""
    rows = []
    for anchor in range(anchors):
        text = bytes(rng.choices(b"abcdefgh", k=550))
        for _ in range(copies):
            at = rng.randrange(550)
            rows.append((anchor, len(rows), text[:at] + b"#" + text[at + 1 :]))
    return pa.record_batch([pa.array(c) for c in zip(*rows)], ["anchor", "content", "bytes"])


def test_sorts_no_more_suffixes_at_once_than_allowed(monkeypatch):
    sizes = []
    search = passages.repeated_suffixes
    monkeypatch.setattr(passages, "repeated_suffixes", lambda data, start, *a: sizes.append(start.size) or search(data, start, *a))
    monkeypatch.setattr(passages, "SUFFIXES_AT_ONCE", 4000)
    list(passages.sort_stretches(iter([near_copies(random.Random(1), 10, 20)]), 400))
    assert sum(sizes) == 10 * 20 * 151
    assert max(sizes) <= 4000


def test_memory_of_one_large_anchor():
    batch = near_copies(random.Random(2), 1, 2000)
    passages.powers(2 * passages.SEGMENT)
    tracemalloc.start()
    try:
        list(passages.sort_stretches(iter([batch]), 400))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 120 * 2000 * 151  # bytes for each suffix


def test_odd_rows(spark):
    rows = odd_documents(spark)
    got = result(passages.remove_repeated_passages(rows.where("doc_id IS NOT NULL")))
    assert got == [r for r in brute(ODD_TEXTS[:4] + ODD_TEXTS[4:6], 400) for _ in (0, 1)] + [(50_000, 50_000, 1, b"")] * 2 + [(100_000, 100_000, 1, b"")] * 2
    assert passages.remove_repeated_passages(rows).count() == rows.count()
    assert passages.remove_repeated_passages(rows.where("false")).isEmpty()
