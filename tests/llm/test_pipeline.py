"""The corpus pipeline as a whole, on a small table of the test data."""

from __future__ import annotations

import corpus_pipeline
from layerwise.llm.common import read_documents


def test_stages_keep_what_they_should(spark, data_root):
    base = f"{data_root}/sf0.001"
    docs = first = read_documents(spark, base)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == first.columns, name
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert after and after <= before, name
    packed = corpus_pipeline.run(spark, base).collect()
    assert {r.doc_id for r in packed} == after
    used: dict[int, int] = {}
    for piece in packed:
        used[piece.sequence_id] = used.get(piece.sequence_id, 0) + piece.length
    assert max(used.values()) <= 1024
    assert corpus_pipeline.good_quality(spark, first.where("false"), base).count() == 0
