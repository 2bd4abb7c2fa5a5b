import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import jobs, packing
from tests.llm.rows import ODD_TEXTS, documents, odd_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.tokenizer_path())


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def check_places(rows, window):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= window
    return len(sequences)


def test_round_trip_and_padding(spark, data_root, tokenizer):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = packing.pack_documents(table, jobs.tokenizer_path()).collect()
    by_doc = defaultdict(dict)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        by_doc[r.doc_id][r.start] = r
    for doc in table.collect():
        pieces = [by_doc[doc.doc_id][start] for start in sorted(by_doc[doc.doc_id])]
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == ids_of(tokenizer, doc.text)
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    total = sum(r.length for r in rows)
    assert check_places(rows, 4096) <= -(-total // 4096) + 1


def test_words_encode_as_whole_texts_do(tokenizer):
    tokens = packing.WordTokens(jobs.tokenizer_path())
    assert tokens.by_word and tokens._word != tokens._ids
    texts = ["It's THE dog's, isn't it?", "don't.'s ...end", "ÉTÉ, İstanbul ǅ ß ẞ", "été, x", "a b c d\u0085e"]
    texts += ["<|endoftext|> x<|startoftext|>", "1234.5 ab12 \x00 \x1c x", "ΟΔΟΣ ΟΔΟΣ, Σ.", "日本語 text", "​x​ y", "😀!! 😀"]
    for text in texts:
        assert np.frombuffer(tokens.of(text), "<u4").tolist() == ids_of(tokenizer, text)[:-1], text


def test_every_word_of_the_tables(spark, data_root, tokenizer):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    tokens = packing.WordTokens(jobs.tokenizer_path())
    for text, expected in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert tokens.of(text) == np.array(expected.ids, "<u4").tobytes()


def test_fullest_window_matches_a_full_search():
    rng = random.Random(6)
    for _ in range(200):
        window = rng.randint(5, 40)
        counts = np.zeros(window + 1, np.int64)
        for length in rng.choices(range(1, window + 1), k=rng.randint(1, 9)):
            counts[length] += 1
        longest = int(np.flatnonzero(counts)[-1])
        sums = {longest}
        rest = [n for n in range(1, window + 1) for _ in range(counts[n] - (n == longest))]
        for n in rest:
            sums |= {s + n for s in sums if s + n <= window}
        chosen = packing.fullest_window(counts, window)
        assert longest in chosen and all(counts[n] >= times for n, times in chosen.items())
        assert sum(n * times for n, times in chosen.items()) == max(sums)


def test_plan_does_not_grow_with_the_number_of_pieces():
    lengths = np.zeros(4097, np.int64)
    lengths[[4096, 3000, 1500, 1096, 700, 3]] = [10**9, 10**8, 10**9, 10**9, 7, 10**10]
    patterns = list(packing.window_patterns(lengths, 4096))
    assert len(patterns) < 100 and not lengths.any()


def test_odd_rows(spark, tokenizer):
    rows = odd_documents(spark)
    packed = packing.pack_documents(rows, jobs.tokenizer_path(), window=128).collect()
    check_places(packed, 128)
    assert sum(r.length for r in packed) == sum(len(ids_of(tokenizer, r.text)) for r in rows.collect())
    assert packing.pack_documents(rows.where("false"), jobs.tokenizer_path()).isEmpty()


def test_many_pieces_of_one_length(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 7)
    packed = packing.pack_documents(documents(spark, ["one two three"] * 1000), jobs.tokenizer_path(), window=10)
    assert check_places(packed.collect(), 10) == 500
