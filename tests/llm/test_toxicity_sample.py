"""Which labelled documents the toxicity network learns from."""

from __future__ import annotations

from aerowx.llm import toxicity


def test_whole_documents_within_the_bound(spark, monkeypatch):
    learnt = [i for i in range(20) if not toxicity.is_held_out(i)][:4]
    texts = [" ".join(f"w{k}" for k in range(n)) for n in (4000, 30, 12, 9)]
    docs = spark.createDataFrame([*zip(learnt, texts, strict=True), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, n % 2) for n, i in enumerate(learnt)], "doc_id long, toxic int")
    word, pieces, toxic, _ = toxicity._training_windows(docs, labels)
    assert sorted(toxic) == [0] * 500 + [1] * 4  # windows of 16 words, one every 8
    assert len(word) == len(pieces) == 504
    monkeypatch.setattr(toxicity, "TRAIN_BYTES", 1000)
    assert sorted(toxicity._training_windows(docs, labels)[2]) == [0, 1, 1, 1, 1]
