import random
import tracemalloc
from collections import Counter

import numpy as np

from marketlens.llm.decontamination import ItemIndex, drop_contaminated, find_benchmark_items, normal_words
from tests.llm.rows import documents, odd_documents

WORDS = [f"w{i}" for i in range(3000)]


def made_up(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")


def test_finds_planted_items_and_nothing_else(spark):
    rng = random.Random(4)
    items = [made_up(rng, n) for n in (15, 20, 33, 58, 58)]
    changed = items[3].split()
    changed[20] = "other"  # five of 54 shingles differ
    far = items[4].split()
    far[::6] = ["other"] * len(far[::6])
    texts = [
        made_up(rng, 300),
        made_up(rng, 80) + "\n" + items[0].upper().replace(" ", ", ") + "! " + made_up(rng, 90),
        items[2] + " " + made_up(rng, 40) + " " + items[1],
        made_up(rng, 50) + " " + " ".join(changed) + " " + made_up(rng, 50),
        " ".join(far),
        items[1],
    ]
    docs, items = documents(spark, texts), benchmark(spark, items)
    found = sorted((r.doc_id, r.item_id, r.first_word, r.n_words) for r in find_benchmark_items(docs, items).collect())
    assert [f[:2] for f in found] == [(1, 0), (2, 1), (2, 2), (3, 3), (5, 1)]
    assert found[0][2:] == (80, 15) and found[2][2:] == (0, 33)
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 4]


def test_index_returns_all_within_the_radius():
    rng = random.Random(5)
    index = ItemIndex([made_up(rng, rng.randint(15, 60)) for _ in range(200)], max_bits=12)
    prints = [int(p) for p in index.prints]
    near = [rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 16))) for _ in range(300)]
    found = set(zip(*(x.tolist() for x in index.near(np.array(near, np.uint64)))))
    assert found == {(i, k) for i, v in enumerate(near) for k, p in enumerate(prints) if (p ^ v).bit_count() <= 12}


def test_every_exact_passage_of_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    joined = {i.item_id: b" ".join(normal_words(i.text)) for i in items.collect()}
    exact = {
        (d.doc_id, item) for d in docs.collect() for text in [b" ".join(normal_words(d.text))] for item, words in joined.items() if words in text
    }
    found = {(r.doc_id, r.item_id): r.similarity for r in find_benchmark_items(docs, items).collect()}
    assert exact and exact <= found.keys()
    assert all(found[pair] == 1 for pair in exact)


def test_odd_rows(spark):
    rows = odd_documents(spark)
    items = benchmark(spark, [None, "", "too short", "word " * 30, "word " * 30])
    found = find_benchmark_items(rows, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(7, 3), (7, 4)} and len(found) == 4
    assert drop_contaminated(rows, items).count() == rows.count() - 2
    assert find_benchmark_items(rows.where("false"), items).isEmpty()
    assert find_benchmark_items(rows, items.where("false")).isEmpty()
    assert drop_contaminated(rows, items.where("false")).count() == rows.count()


def test_short_items_are_found_word_for_word():
    index = ItemIndex(["Who, me?", "forty two", "a b c d e f g"])
    found = index.search("he asked: who me again and FORTY-two, no, forty two!")
    assert [(f["item"], f["first_word"], f["n_words"]) for f in found] == [(0, 2, 2), (1, 8, 2)]
    assert ItemIndex(["forty two"]).search("two forty") == []


def test_near_copies_are_found_as_a_plain_search_finds_them():
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(500)]
    items = [rng.choices(vocabulary, k=rng.randrange(30, 120)) for _ in range(60)]
    index = ItemIndex([" ".join(item) for item in items])
    shingles = lambda words: Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    expected = found = 0
    for number, item in enumerate(items * 4):
        copy = list(item)
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(len(copy))] = "changed"
        text = rng.choices(vocabulary, k=20) + copy + rng.choices(vocabulary, k=20)
        own = shingles(item)
        best = max(
            (own & other).total() / (own | other).total()
            for other in (shingles(text[i : i + len(item)]) for i in range(len(text) - len(item) + 1))
        )
        hits = {hit["item"] for hit in index.search(" ".join(text))}
        assert hits <= {number % 60}
        expected += best >= 0.8
        found += best >= 0.8 and bool(hits)
    assert expected > 100 and found >= 0.97 * expected


def test_a_copy_of_all_items_in_one_text():
    rng = random.Random(9)
    items = [" ".join(f"w{rng.randrange(3000)}" for _ in range(60)) for _ in range(2000)]
    tracemalloc.start()
    found = ItemIndex(items).search("\n".join(items))
    assert [f["item"] for f in found] == list(range(2000))
    assert tracemalloc.get_traced_memory()[1] < 400e6
    tracemalloc.stop()
