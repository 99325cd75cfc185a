"""Stages on made-up documents whose ids are missing or come again."""

import corpus_pipeline


def made_up(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


def test_missing_and_repeated_ids(spark, tmp_path):
    rows = [(None, made_up("a")), (None, made_up("b")), (7, made_up("b")), (5, made_up("c")), (5, made_up("c")), (5, made_up("d")), (None, made_up("e")), (None, made_up("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    kept = [(None, made_up("a")), (7, made_up("b")), (5, made_up("c")), (5, made_up("d")), (None, made_up("e"))]
    assert sorted(map(tuple, left.collect()), key=lambda r: r[1]) == kept
    spark.createDataFrame([(1, made_up("a")), (2, made_up("d"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_leaks(spark, left, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=lambda r: r[1]) == [kept[1], kept[2], kept[4]]


def test_no_documents(spark, tmp_path):
    tables = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
