import corpus_pipeline

from growthlens.llm.storage import stored

from tests.llm.rows import documents, prose


def test_stages_hand_on_documents(spark, data_root, tmp_path):
    """Every stage runs on what the one before kept; the made-up corpus holds copies, benchmark text and clean text."""
    passage = prose(900, 40)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    texts = {n: prose(n, 80) for n in range(30)} | {50: prose(3, 80), 60: "intro " + passage, 70: None}
    docs = documents(spark, texts.items())
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, str(tmp_path)), "test")
        kept[name] = {r["doc_id"] for r in docs.collect()}
        if name != "best_fit_packing":
            assert docs.columns == before.columns
    assert kept["toxicity"] == kept["line_dedup"] == set(texts)
    assert kept["simhash_near_dedup"] == set(texts) - {50}
    assert kept["benchmark_decontamination"] == kept["best_fit_packing"] == set(texts) - {50, 60}
    assert {"sequence_id", "offset"} <= set(docs.columns)
