"""The stages from documents to token ids, on small made-up texts."""

import corpus_pipeline


def test_stages_keep_other_columns_and_clean_documents(spark, scratch):
    words = [f"word{i}" for i in range(60)]
    item = " ".join(f"item{i}" for i in range(12))
    key = "AKIA" + "Q7" * 8  # made up for this test
    near = " ".join(words[:-1] + ["changed"])
    texts = [(1, " ".join(words)), (2, near), (3, "clean and short"), (3, near), (4, f"before {item} after"), (5, f"the key {key} is here"),
             (6, None), (7, "another clean text"), (7, "another clean text")]
    docs = spark.createDataFrame([(i, t, "mine", 7, "xx", "web", 0) for i, t in texts],
                                 "doc_id long, text string, score string, secrets int, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, int(i != 3), 0) for i in range(1, 8)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")

    good = corpus_pipeline.keep_good(spark, docs, scratch)
    assert good.columns == docs.columns and {(r.score, r.secrets) for r in good.collect()} == {("mine", 7)}
    alone = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    # Document 3 has two texts, one of them a near copy, and goes with both.
    assert sorted(r.doc_id for r in alone.collect()) == [1, 4, 5, 6, 7, 7]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, alone, scratch)
    assert sorted(r.doc_id for r in clean.collect()) == [1, 5, 6, 7, 7]
    told = corpus_pipeline.mask_secrets(spark, clean, scratch)
    assert told.columns == docs.columns
    found = {r.doc_id: r for r in told.collect()}
    assert found[5].text == "the key [SECRET] is here" and found[5].n_chars == 24 and found[7].text == "another clean text"
    assert {(r.score, r.secrets, r.lang) for r in found.values()} == {("mine", 7, "xx")}
    ids = corpus_pipeline.to_token_ids(spark, told, scratch)
    assert ids.count() == 5 and "text" not in ids.columns
