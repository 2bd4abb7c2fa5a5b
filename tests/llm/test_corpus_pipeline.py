import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_texts_in_three_languages_stay(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    long = table.where("n_chars > 800").groupBy("lang").agg(F.first("text").alias("text")).orderBy("lang").limit(3).collect()
    assert len(long) == 3
    # Made up for the test: parts of three documents in one, none with half of the letters.
    mixed = "\n".join(row.text[:size] for row, size in zip(long, (800, 700, 500)))
    rows = [(-1, mixed, long[0].lang), (-2, "123 ...", long[0].lang)]
    added = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    documents = table.unionByName(added, allowMissingColumns=True)
    kept = corpus_pipeline.keep_identified(spark, documents, "")
    assert [r.doc_id for r in kept.where("doc_id < 0").collect()] == [-1]


def test_whole_run_keeps_every_different_clean_text(spark, data_root, scratch):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    benchmark = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    english = [r.text for r in table.where("lang = 'en' and n_chars > 900").orderBy("doc_id").limit(8).collect()]
    # Made up for the test: each text turned round is a text of its own.
    clean = ["\n".join(" ".join(line.split(" ")[::-1]) for line in text.split("\n")[::-1]) for text in english]
    leak = benchmark.orderBy(F.length("text").desc()).first().text
    ids = [None, None, -5, -5, -6, -7, -8, -9]
    rows = [(i, t, "en", f"own{k}") for k, (i, t) in enumerate(zip(ids, clean))]
    rows += [(-1, clean[0], "en", "copy"), (-2, f"{clean[1]} {leak}", "en", "leak"), (-3, "12 ?!", "en", "no words"), (-4, None, None, None)]
    added = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    folder = os.path.join(scratch, "tables")
    table.unionByName(added, allowMissingColumns=True).write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")

    documents = table.unionByName(added, allowMissingColumns=True)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, folder)
        assert documents.columns == table.columns
    kept = documents.where("doc_id is null or doc_id < 0").collect()
    assert sorted(r.text for r in kept) == sorted(clean)
    assert {r.doc_id for r in kept if r.text == clean[0]} == {-1}  # the copy with an id stands for both

    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()


def test_whole_run_over_an_empty_table(spark, data_root, scratch):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
