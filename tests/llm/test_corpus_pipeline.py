"""The stages in a row over the smallest documents table."""

import corpus_pipeline
from conftest import sf_dir


def test_stages(spark):
    d = sf_dir("sf0.001")
    docs = spark.read.parquet(d + "/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, d)
        assert kept.columns == docs.columns
        assert left * 0.5 < kept.count() <= left
        docs, left = kept, kept.count()
    out = corpus_pipeline.run(spark, d)
    assert out.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and out.count() > 0
