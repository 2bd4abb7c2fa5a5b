import random

from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm import periodic_runs as runs
from tests.llm.rows import documents, odd_documents


def brute_runs(words, shortest):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(
                all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period)
            )
            if end - start >= period and length >= shortest and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def brute_lyndon(values):
    def is_lyndon(word):
        return all(word < word[i:] for i in range(1, len(word)))

    return [
        max(n for n in range(1, len(values) - i + 1) if is_lyndon(values[i : i + n])) for i in range(len(values))
    ]


@given(st.lists(st.integers(0, 2), max_size=40))
def test_grouping_gives_the_longest_lyndon_words(values):
    assert runs.lyndon_lengths(values) == brute_lyndon(values)
    reverse = [-v for v in values]
    assert runs.lyndon_lengths(reverse) == brute_lyndon(reverse)


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60), st.sampled_from([2, 4, 12]))
def test_runs_match_a_plain_search(words, shortest):
    assert runs.runs_of_words(words, shortest) == brute_runs(words, shortest)


def test_runs_in_longer_texts(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(30)]
    texts = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randrange(200))
        for _ in range(rng.randrange(3)):
            root = rng.choices(vocabulary, k=rng.randrange(1, 20)) * rng.randrange(2, 8)
            at = rng.randrange(len(words) + 1)
            words[at:at] = root[: len(root) - rng.randrange(len(root) // 3 + 1)]
        texts.append("  ".join(words))
    found = {r.doc_id: r for r in runs.collapse_runs(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        expected = brute_runs(words, 12)
        dropped = {j for start, length, period in expected for j in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == expected
        assert found[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped)
    assert any(r.runs for r in found.values())


def test_odd_rows_and_empty_table(spark):
    rows = odd_documents(spark)
    found = runs.collapse_runs(rows).collect()
    assert len(found) == rows.count()
    assert [tuple(r.runs[0]) for r in found if r.runs] == [(0, 20_000, 1)] * 2
    assert runs.collapse_runs(rows.limit(0)).collect() == []
