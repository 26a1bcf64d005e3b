"""The pipeline's stages on the small sample tables and on odd rows."""

import corpus_pipeline as pipeline


def test_stages_keep_columns_and_clean_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (10 ** 9, None, "en", "s", 0), (10 ** 9 + 1, "", "en", "s", 0)],
                                docs.schema)
    docs = docs.union(odd).cache()
    counts = [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        after = pipeline.stored(stage(spark, docs, tiny), "stage")
        assert after.columns == docs.columns and after.dtypes == docs.dtypes, name
        assert after.join(docs, "doc_id", "left_anti").where("doc_id is not null").count() == 0
        docs = after
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.4 * counts[0]
    packed = pipeline.pack(spark, docs, tiny).toPandas()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048


def test_contaminated_documents_without_id_go(spark, tiny):
    passage = spark.read.parquet(f"{tiny}/benchmark.parquet").where("length(text) > 100").first().text
    docs = spark.createDataFrame([(None, passage, 1), (None, "nothing in common", 2), (7, passage, 3), (7, "nor here", 4)],
                                 "doc_id long, text string, n_hit int")
    left = pipeline.drop_benchmark_passages(spark, docs, tiny)
    assert left.columns == docs.columns and sorted(r.n_hit for r in left.collect()) == [2, 4]


def test_texts_with_a_reused_id_stay(spark, tiny):
    one, two, three, four = (" ".join(f"{word}{k}" for k in range(60)) for word in ("red", "blue", "green", "pink"))
    rows = [(5, one), (5, two), (5, two), (3, two + " end"), (8, one), (None, one), (9, three), (9, four)]
    left = pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), tiny)
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [
        (0, one), (3, two + " end"), (5, one), (9, three), (9, four)]
