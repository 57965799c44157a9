import corpus_pipeline


def test_stages_take_effect(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    docs, left = documents.drop("nothing"), [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, mid_dir).checkpoint()
        assert docs.schema.names == documents.schema.names
        left.append(docs.count())
    assert left[0] > left[1] == left[2] > left[3] > left[4] > 0.5 * left[0]
    last = corpus_pipeline.run(spark, mid_dir)
    assert last.count() == left[-1]


def test_odd_rows(spark, tmp_path):
    for table, rows, schema in (
            ("documents", [(1, None, None, None, None), (2, "", "en", "s", 0), (2, "", "en", "s", 0), (3, "some text\n" * 9, "en", None, 90)],
             "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", [(1, None), (3, 0)], "doc_id long, toxic int"), ("benchmark", [(1, None)], "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 4


def test_clashing_columns_and_short_items(spark, tmp_path):
    """Columns named like the stages' own keep their values; one shared word is no leak."""
    texts = ["word " * 50_000, "a word of its own\nand another line here", "what is left to say about it", "how much is seven times nine in all"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "mine", -1, -2, "r", True) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, flagged string, toxic_score int, "
                                 "n_lines int, row string, id boolean")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "word"), (2, "how much is seven times nine")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    given = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    assert docs.schema.names == given.schema.names
    assert sorted(docs.collect()) == sorted(r for r in given.collect() if r.doc_id != 3)


def test_empty_tables(spark, tmp_path):
    for table, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                          ("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
