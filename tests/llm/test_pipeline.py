"""The corpus pipeline over the sample tables."""

import corpus_pipeline


def test_stages_only_remove_until_the_mixture(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == docs.columns
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    kept = [r.doc_id for r in result.select("doc_id").collect()]
    assert kept and set(kept) < ids


def test_every_stage_takes_odd_and_empty_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    odd = spark.createDataFrame(
        [(1, None, None, None, None), (1, None, None, None, None), (None, "x", "en", "s", 1), (2, "", "en", None, 0)],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    for _, stage in corpus_pipeline.STAGES:
        for docs in (odd, odd.limit(0)):
            out = stage(spark, docs, folder)
            assert out.columns == docs.columns
            assert out.count() <= 3 * docs.count()
