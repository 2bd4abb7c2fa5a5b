import random

import numpy as np

from marketlens.llm import minhash
from tests.llm.rows import ODD_TEXTS, documents, odd_documents


def brute_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def brute_components(texts, percent=80):
    sets = [brute_set(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]


def made_up_texts(rng):
    words = [f"w{i}" for i in range(400)]
    bases = [rng.choices(words, k=rng.choice([3, 12, 60, 200])) for _ in range(25)]
    texts = [" ".join(b) for b in bases]
    for _ in range(120):  # copies with some words changed, and copies of those
        copy = texts[rng.randrange(len(texts))].split()
        for _ in range(rng.randrange(max(2, len(copy) // 12))):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    return texts + texts[:9] + ["One two", "one  TWO\n", "one", "One", "two one", "É é", "é é"]


def test_components_match_a_comparison_of_all_pairs(spark):
    texts = made_up_texts(random.Random(5)) + ODD_TEXTS[:6]
    found = sorted(map(tuple, minhash.near_duplicate_groups(documents(spark, texts)).collect()))
    assert found == brute_components(texts)


def test_small_blocks_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 100)
    texts = made_up_texts(random.Random(6))
    found = sorted(map(tuple, minhash.near_duplicate_groups(documents(spark, texts)).collect()))
    assert found == brute_components(texts)


def test_share_of_equal_coordinates_is_the_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    for shared in (300, 800, 950):
        a, b = pool[:1000], pool[1000 - shared : 2000 - shared]
        agree = (minhash.signature(a) == minhash.signature(b)).mean()
        assert abs(agree - shared / (2000 - shared)) < 0.12


def test_odd_rows_each_get_a_result(spark):
    rows = odd_documents(spark)
    found = minhash.near_duplicate_groups(rows).collect()
    assert len(found) == rows.count()
    assert all(r.component_id == r.doc_id for r in found if not r.n_shingles)


def test_empty_table(spark):
    assert minhash.near_duplicate_groups(documents(spark, ["a"]).limit(0)).count() == 0
