"""Each filtering stage of the corpus pipeline keeps whole rows, columns with clashing names included."""

from __future__ import annotations

import corpus_pipeline


def test_filtering_stages_keep_rows_as_they_are(spark, sf0001, scratch_dir):
    given = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("*", "doc_id id", "lang content", "source digest", "n_chars root")
    docs = given
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, sf0001).write.parquet(f"{scratch_dir}/{k}")
        kept = spark.read.parquet(f"{scratch_dir}/{k}")
        assert kept.columns == docs.columns, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
        rest = [c for c in docs.columns if c not in ("text", "n_chars", "root")]
        assert kept.select(rest).exceptAll(docs.select(rest)).isEmpty(), name
        docs = kept
    assert docs.count() < given.count()
