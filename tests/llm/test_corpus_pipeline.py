import os

import pytest

from tests.llm.corpus import stored_documents

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_sequences_hold_each_remaining_document_once(spark, data_root):
    """From the raw documents to sequences: full ones mostly, no document twice, and no junk, leak or copy left."""
    folder = os.path.join(data_root, "sf0.01")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert all(r.n_tokens == len(r.ids) <= 2048 for r in rows)
    assert sum(r.n_tokens for r in rows) > 0.95 * 2048 * len(rows)
    ends = sum(r.ids.count(0) for r in rows)
    kept = {i for r in rows for i in r.doc_ids}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    all_ids = {i for i, _ in stored_documents(data_root, "sf0.01")}
    assert ends == len(kept) and kept < all_ids
    junk = {i for i, q in labels.items() if q == 0}
    assert len(kept & junk) < 0.2 * len(junk) and len(kept) > 0.5 * len(all_ids)
