import random
import re
from collections import Counter

import pytest

from marketlens.llm import collocations, common
from tests.llm.rows import documents, odd_documents


def brute(texts, langs, min_count, top):
    counts, words = {}, Counter()
    for text, lang in zip(texts, langs):
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                for i in range(len(found) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(found[i : i + size])] += 1
    result = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if a >= min_count}
        rows = []
        for p, a in often.items():
            inside = any(
                len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in often.items()
            )
            if len(p) < 2 or inside:
                continue
            score, _, left, right = min(
                (1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                for k in range(1, len(p))
            )
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("top", [7, 2000])
def test_phrases_match_a_plain_count(spark, top):
    rng = random.Random(2)
    vocabulary = ["New", "york", "new", "city", "é", "É", "a b", "of", "the", "the", "the", "x"]
    texts = []
    for _ in range(150):
        words = rng.choices(vocabulary, k=rng.randrange(1, 40))
        words[rng.randrange(len(words))] += rng.choice([",", ".", "!\n", "\r\n", "\t", "  ", " the Old Town Hall "])
        texts.append(" ".join(words))
    texts += [None, "", " ", "..", "la la la la la la la la la la la la"]
    langs = [rng.choice(["en", "fr", None]) for _ in texts]
    rows = spark.createDataFrame(list(zip(texts, langs)), "text string, lang string").repartition(5)
    found = sorted(map(tuple, collocations.mine_collocations(rows, min_count=6, top=top).collect()))
    assert len(found) > 10
    assert found == brute(texts, langs, 6, top)


def test_a_crowded_filter_loses_nothing(spark, monkeypatch):
    texts = ["one two three four five six", "two three one"] * 20
    expected = brute(texts, ["en"] * 40, 10, 2000)
    monkeypatch.setattr(common, "MAX_FILTER_BITS", 6)
    found = collocations.mine_collocations(documents(spark, texts), min_count=10)
    assert sorted(map(tuple, found.collect())) == expected


def test_odd_rows_and_empty_table(spark):
    assert collocations.mine_collocations(odd_documents(spark)).collect()
    assert collocations.mine_collocations(odd_documents(spark).limit(0)).collect() == []
