import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import frame, prose, stored_documents
from tickerlake.llm import repeated_passages


def brute_force(docs):
    """For each row, (bytes, removed, spans, hash of the rest), by looking up every window's first document."""
    first = {}
    texts = [(i, (t or "").encode()) for i, t in docs]
    for i, b in texts:
        if i is not None:
            for k in range(len(b) - 49):
                first[b[k:k + 50]] = min(i, first.get(b[k:k + 50], i))
    out = []
    for i, b in texts:
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if i is not None and first[b[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((str(i), len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def digests(rows):
    return sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows)


@pytest.mark.parametrize("sf,range_bytes", [("sf0.01", 12 << 20), ("odd", 200_000)])
def test_whole_table(spark, data_root, sf, range_bytes, monkeypatch):
    monkeypatch.setattr(repeated_passages, "RANGE_BYTES", range_bytes)
    rows = repeated_passages.passage_deduplicated_digests(spark, os.path.join(data_root, sf)).collect()
    assert digests(rows) == brute_force(stored_documents(data_root, sf))


def test_passages_of_all_lengths_and_odd_rows(spark, tmp_path):
    r = random.Random(2)
    source = prose(1, 400)
    docs = [(1, source), (None, source), (900, None), (901, ""), (902, "é" * 60), (903, "é" * 40), (904, "aab" * 500), (905, "baa" * 300)]
    for i in range(2, 120):
        at, size = r.randrange(1500), r.choice([30, 48, 49, 50, 51, 52, 75, 99, 150])
        docs.append((i, prose(1000 + i, r.randrange(12)) + source[at:at + size] + prose(2000 + i, r.randrange(12))))
    docs += [(50, source[100:220]), (50, source[100:220]), (1, source)]
    frame(spark, docs).selectExpr("*", "1 as copy", "2 as spans").write.parquet(f"{tmp_path}/documents.parquet")
    rows = repeated_passages.passage_deduplicated_digests(spark, str(tmp_path)).collect()
    assert digests(rows) == brute_force(docs)
    assert repeated_passages.remove_repeated_passages(frame(spark, docs).limit(0)).count() == 0


def test_many_different_texts_around_one_common_string_stay():
    """A common string with a very low hash is the anchor of all windows around it, 300,000 different ones."""
    rng = np.random.default_rng(1)
    letters = rng.integers(97, 123, 2_000_000, dtype=np.uint8)
    runs = repeated_passages.Runs(letters[:100], np.array([0, 100]))
    runs.sums = np.concatenate([[np.uint64(0)], np.cumsum(repeated_passages._VALUES[letters] * repeated_passages.powers(
        repeated_passages._BASE, len(letters)), dtype=np.uint64)])
    runs.inverse = repeated_passages.powers(repeated_passages._INVERSE, len(letters) + 1)
    starts = np.arange(len(letters) - 24)
    at = int(runs.hashes(starts, starts + 24).argmin())
    n = 300_000
    sides = rng.integers(97, 123, (n, 52), dtype=np.uint8)
    texts = np.concatenate([sides[:, :26], np.tile(letters[at:at + 24], (n, 1)), sides[:, 26:]], axis=1)
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(n)), pa.array(np.arange(n)), pa.array([t.tobytes().decode() for t in texts])],
                                       names=["doc_id", "row_key", "text"])
    packed = pa.Table.from_batches(repeated_passages._run_batches(iter([batch]), 1))
    told = repeated_passages._first_holders(packed, 1)
    assert not any(repeated_passages.REPEATED in codes for codes in told.column("codes").to_pylist())
