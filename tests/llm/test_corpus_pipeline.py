import corpus_pipeline

#: Made up for the tests, as are the rows below.
ITEM = "which of the seven lamps in the harbour tower was lit first by the keeper on the night of the long storm"
PROSE = "a quiet street leads from the mill past two gardens to the square where farmers sell apples and honey each week"
SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, key int, count int"


def rows_of(spark, texts):
    return spark.createDataFrame([(i, t, "a", "en", len(t or ""), 0, 0) for i, t in texts], SCHEMA).repartition(3)


def kept(df):
    return sorted((r["doc_id"] or 0, r["text"]) for r in df.collect())


def test_texts_stay_where_no_language_is_named(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(corpus_pipeline.queries, "vocabulary", lambda: vocabulary)
    docs = rows_of(spark, [(1, PROSE), (2, "12 - 34"), (3, None), (4, ""), (5, "日本語")]).selectExpr("* EXCEPT (lang)", "CAST(NULL AS string) AS lang")
    assert kept(corpus_pipeline.keep_known_languages(spark, docs, "")) == [(1, PROSE), (5, "日本語")]


def test_one_of_each_group_stays(spark):
    docs = rows_of(spark, [(3, PROSE), (2, PROSE), (2, PROSE), (None, PROSE), (None, ITEM), (None, ITEM), (5, "honey"), (6, "apples"), (7, ""), (8, None)])
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert kept(found) == sorted([(0, ITEM), (2, PROSE), (5, "honey"), (6, "apples"), (7, "")])


def test_leaks_go_with_or_without_an_id(spark, tmp_path):
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak = f"{PROSE} {ITEM} {PROSE}"
    docs = rows_of(spark, [(1, leak), (None, leak), (None, PROSE), (2, PROSE), (1, "honey"), (3, None)])
    found = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in found.collect()} == {(None, PROSE), (2, PROSE), (1, "honey"), (3, None)}


def test_all_stages_on_odd_and_empty_tables(spark, odd, tmp_path, vocabulary):
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{tmp_path}/odd/benchmark.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    for name, docs in (("odd", odd), ("none", odd.limit(0))):
        docs.selectExpr("*", "length(text) AS n_chars").write.parquet(f"{tmp_path}/{name}/documents.parquet")
    found = {r["doc_id"]: r["decoded"] for r in corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()}
    assert {1, None, 8, 9, 10} <= set(found) and not {2, 3, 4, 7} & set(found)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
