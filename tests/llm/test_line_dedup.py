import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm.line_dedup import drop_boilerplate_lines, measured_line
from tests.llm.rows import documents, odd_documents


def page_weights(rows, normal, min_pages=5):
    """Weight of each row, whose ``measured`` has each line's (chars, pieces)."""
    pages, on_pages, piece_on = [], Counter(), Counter()
    for r in rows:
        measured = zip((r.text or "").split("\n"), r.measured or ())
        pages.append([(normal(line), *m) for line, m in measured if normal(line)])
        on_pages.update({(r.source, line) for line, _, _ in pages[-1]})
    for r, lines in zip(rows, pages):
        if any(on_pages[r.source, line] >= min_pages for line, _, _ in lines):
            piece_on.update({(r.source, p) for _, _, pieces in lines for p in pieces})
    weights = []
    for r, lines in zip(rows, pages):
        own = [m for line, *m in lines if on_pages[r.source, line] < min_pages]
        weights.append(0)
        if len(own) == len(lines):
            weights[-1] = 1
            continue
        if own and sum(chars for chars, _ in own) >= 0.1 * sum(chars for _, chars, _ in lines):
            copies = sorted(n for _, pieces in own for n in ([piece_on[r.source, p] for p in pieces] or [1]))
            weights[-1] = 1 / copies[math.ceil(0.7 * len(copies)) - 1]
    return weights


def with_measured_lines(table):
    return table.withColumn("measured", F.transform(F.split("text", "\n"), measured_line)).collect()


def boilerplate(rows, normal, max_ratio=0.001, min_pages=5):
    """{source: lines} that are boilerplate there."""
    total, seen, found_in = Counter(), defaultdict(Counter), defaultdict(lambda: defaultdict(set))
    for r, weight in zip(rows, page_weights(rows, normal, min_pages)):
        total[r.source] += weight
        for line in {normal(line) for line in (r.text or "").split("\n")} - {""}:
            seen[r.source][line] += weight
            found_in[r.source][line].add(r.text)
    common = lambda source, line, n: round(n, 3) >= max(min_pages, 0.25 * len(found_in[source][line])) and n > max_ratio * total[source]
    return {source: {line for line, n in lines.items() if common(source, line, n)} for source, lines in seen.items()}


def test_matches_a_plain_count(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = with_measured_lines(table)
    common = boilerplate(rows, lambda line: line.strip(" "))
    expected = {
        r.doc_id: r.text if r.text is None else "\n".join(x for x in r.text.split("\n") if x.strip(" ") not in common[r.source])
        for r in rows
    }
    cleaned = drop_boilerplate_lines(table)
    assert cleaned.columns == table.columns
    got = {r.doc_id: r.text for r in cleaned.collect()}
    assert got == expected and any(got[r.doc_id] != r.text for r in table.collect())


def test_only_lines_common_on_their_site_go(spark):
    texts = [f"Home | About\nstory number {i}\n  Home | About " for i in range(8)] + ["Home | About\nelsewhere"]
    got = drop_boilerplate_lines(documents(spark, texts, ["a"] * 8 + ["b"])).orderBy("doc_id").collect()
    assert [r.text for r in got] == [f"story number {i}" for i in range(8)] + ["Home | About\nelsewhere"]


def test_copies_of_a_page_count_once(spark):
    texts = ["first line\nsecond line"] * 10 + ["another page"]
    assert [r.text for r in drop_boilerplate_lines(documents(spark, texts)).orderBy("doc_id").collect()] == texts


def story(rng, sentences=12):
    """Sentences of random words, made up for the test, four to a line."""
    made = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(8)) + "." for _ in range(sentences)]
    return "\n".join(" ".join(made[i : i + 4]) for i in range(0, sentences, 4))


def test_near_copies_count_as_one_page(spark):
    rng = random.Random(3)
    words = story(rng, 24).split(" ")
    copies = []
    for i in range(60):
        # Two words differ in each copy, anywhere in the text.
        changed = dict.fromkeys(rng.sample([k for k, w in enumerate(words) if "." not in w], 2), f"new{i}")
        copies.append(" ".join(changed.get(k, w) for k, w in enumerate(words)))
    others = [story(rng) for _ in range(40)]
    notice = "All rights reserved by the site"
    got = drop_boilerplate_lines(documents(spark, copies + [f"{t}\n{notice}" for t in others])).orderBy("doc_id").collect()
    assert [r.text for r in got] == copies + others


@pytest.mark.parametrize("menu, own", [(6, 2), (3, 3), (20, 1)])
def test_menus_go_also_where_they_are_most_of_the_page(spark, menu, own):
    rng = random.Random(5)
    stories = ["\n".join(story(rng, own * 4).split("\n")) for _ in range(300)]
    menus = "\n".join(f"Section {i}" for i in range(menu))
    got = drop_boilerplate_lines(documents(spark, [f"{menus}\n{t}" for t in stories])).orderBy("doc_id").collect()
    assert [r.text for r in got] == stories


def test_near_copies_in_long_texts_without_punctuation_stay(spark):
    rng = random.Random(6)
    lines = [story(rng, 1).strip(".") for _ in range(80)]
    copies = []
    for i in range(200):
        changed = list(lines)
        for at in rng.sample(range(80), 2):
            words = lines[at].split(" ")
            words[rng.randrange(8)] = f"new{i}"
            changed[at] = " ".join(words)
        copies.append("\n".join(changed))
    got = drop_boilerplate_lines(documents(spark, copies)).orderBy("doc_id").collect()
    assert [r.text for r in got] == copies


def test_notices_of_rare_languages_go(spark):
    rng = random.Random(4)
    others = [story(rng, 4) for _ in range(400)]
    notice = "Tous droits réservés"
    texts = [f"{t}\n{notice}" if i < 8 else t for i, t in enumerate(others)]
    assert [r.text for r in drop_boilerplate_lines(documents(spark, texts)).orderBy("doc_id").collect()] == others


def test_odd_rows(spark):
    rows = odd_documents(spark)
    got = drop_boilerplate_lines(rows)
    assert sorted(map(str, got.collect())) == sorted(map(str, rows.collect()))
    assert drop_boilerplate_lines(rows.where("false")).isEmpty()


def test_runs_without_python(spark):
    plan = drop_boilerplate_lines(documents(spark, ["x"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
