"""Every stage of the corpus pipeline on odd rows, and the whole run."""

import corpus_pipeline


def test_stages_take_odd_and_empty_tables(spark, odd_docs, no_docs, tmp_path):
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        columns = docs.columns
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            result = stage(spark, docs, "")
            if i < len(corpus_pipeline.STAGES) - 1:
                assert result.columns == columns
            result.write.parquet(str(tmp_path / f"{name}{i}"))
            docs = spark.read.parquet(str(tmp_path / f"{name}{i}"))
        assert (docs.count() > 0) == (name == "odd")


def test_one_of_each_group_stays(spark, odd_docs):
    clean = odd_docs.where("doc_id < 40")
    kept = corpus_pipeline.drop_near_duplicates(spark, clean, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(40))


def test_whole_run(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).where("n_tokens > 0").count() > 500
