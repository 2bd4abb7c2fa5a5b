import random
import re
from collections import Counter

from marketlens.llm.line_quality import judge_documents
from tests.llm.rows import ODD_TEXTS, documents, odd_documents
from tests.llm.test_line_dedup import boilerplate, story, with_measured_lines

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def counts(row):
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words


def test_matches_plain_counts(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    texts = {r.doc_id: r for r in table.collect()}
    rows = judge_documents(table).collect()
    assert len(rows) == len(texts)
    normal = lambda line: " ".join(WORD.findall(re.sub("[0-9]+", "0", re.sub("[A-Z]+", lambda m: m[0].lower(), line))))
    common = boilerplate(with_measured_lines(table), normal)
    for row in rows:
        doc = texts[row.doc_id]
        assert counts(row) == brute(doc.text)
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        left = sum(len(line.split(" ")) for line in map(normal, doc.text.split("\n")) if line and line not in common[doc.source])
        assert row.n_words_left == left and row.kept == (not row.base_failed and left >= 0.5 * row.n_words)


def test_depleted_documents_are_rejected(spark):
    menu = "home about contact imprint privacy terms\nhelp search login basket orders account\nnews sport weather jobs cars homes 12"
    own = "this one tells a {} story about something else today\nand goes {} on with other words than the menu has"
    texts = [f"{menu}{i}\nshort {c} tail" for i, c in enumerate("abcdefghij")]
    texts += [own.format(c, c) + "\n" + menu for c in "abcdefghij"]
    rows = judge_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in rows)
    assert [r.kept for r in rows] == [False] * 10 + [True] * 10


def test_near_copies_are_not_depleted(spark):
    rng = random.Random(5)
    shared = story(rng, 24)
    texts = [f"{shared}\nversion {c}{d}" for c in "abcdefgh" for d in "abcdefgh"] + [story(rng) for _ in range(30)]
    assert all(r.kept for r in judge_documents(documents(spark, texts)).collect())


def test_notices_on_few_documents_count(spark):
    rng = random.Random(6)
    notice = "this page is provided as it is without any warranty and all rights remain with the owners of the site"
    texts = [f"{notice}\n{story(rng, 1)}" for _ in range(2)] + [f"{story(rng)}\n{notice}" for _ in range(6)]
    texts += [story(rng) for _ in range(300)]
    rows = judge_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [False] * 2 + [True] * 306


def test_odd_rows(spark):
    rows = odd_documents(spark)
    judged = judge_documents(rows).collect()
    assert len(judged) == rows.count()
    for row in judged:
        if row.doc_id is not None:
            assert counts(row) == brute(ODD_TEXTS[row.doc_id]) and row.base_failed and not row.kept
    assert judge_documents(rows.where("false")).isEmpty()
