import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import jobs, language
from tests.llm.rows import odd_documents


def model_of(scores):
    return language.LanguageModel(["a", "b", "c"], scores, np.zeros((len(language.SCRIPTS), 3), np.float32))


def test_accuracy_on_documents_left_out_of_training(spark, data_root):
    found = jobs.document_languages(spark, f"{data_root}/sf0.01")
    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    row = found.where("held_out").join(known, "doc_id").agg(right, F.min("score"), F.max("score")).first()
    assert row[0] > 0.98 and 0 <= row[1] <= row[2] <= 1


def test_best_paths_match_a_full_search():
    from itertools import product

    rng = np.random.default_rng(2)
    sizes = [5, 1, 7, 3, 7]
    text = np.repeat(np.arange(len(sizes)), sizes)
    scores = rng.normal(0, 3, (text.size, 3)).astype(np.float32)
    got = language.best_paths(scores, text, 2.0)
    for number in range(len(sizes)):
        own = scores[text == number]
        value = lambda path: sum(own[i, k] for i, k in enumerate(path)) - 2 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(product(range(3), repeat=len(own)), key=value)
        assert value(got[text == number]) == pytest.approx(value(best), abs=1e-4)


def test_spans_of_mixed_text(spark):
    english, greek = "the cat and the dog ", "και η γάτα με τον σκύλο "
    french = "le chat avec les chiens et les souris "
    rows = [(english * 20, "en"), (greek * 20, "el"), (french * 20, "fr"), (None, "en"), ("x", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["el", "en", "fr"]
    text = "... " + english * 3 + greek + french * 4
    (found,) = language.identify_texts([text], model).to_pylist()
    assert found["lang"] == "fr" and 0.4 < found["score"] < 0.7
    assert [text[s["start"] : s["end"]].strip() for s in found["spans"]] == [(english * 3).strip(), greek.strip(), (french * 4).strip()]
    assert [s["lang"] for s in found["spans"]] == ["en", "el", "fr"]


def test_odd_rows(spark):
    rows = odd_documents(spark)
    for labelled in (rows, rows.where("false")):
        model = language.train(labelled)
        found = [r[0] for r in rows.select(language.identify(F.col("text"), model)).collect()]
        assert len(found) == rows.count()
        texts = [r.text for r in rows.collect()]
        for text, f in zip(texts, found):
            lettered = any(map(str.isalpha, text or ""))
            assert (f.lang == "und") == (not lettered or not model.languages)
            assert bool(f.spans) == (f.lang != "und")
    assert rows.where("false").select(language.identify(F.col("text"), model)).isEmpty()


def test_capitals_with_longer_lower_case_keep_offsets():
    words = language.Words.of(["İİ ab", "c"])
    assert words.start.tolist() == [0, 3, 0] and words.length.tolist() == [2, 2, 1] and words.text.tolist() == [0, 0, 1]
