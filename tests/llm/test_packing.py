import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import frame, stored_documents
from tickerlake.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.vocabulary_file())


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def check_packing(rows, docs, tokenizer):
    """Every token is placed once, sequences have no gaps, and only long documents are cut."""
    expected = []
    for i, text in docs:
        ids = ids_of(tokenizer, text)
        for k, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at:at + 2048]
            expected.append((i, k, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    order = lambda x: tuple((v is not None, v or 0) for v in x)
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows), key=order) == sorted(expected, key=order)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    return len(sequences), -(-sum(p[3] for p in expected) // 2048)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, sf, tokenizer):
    rows = packing.packed_documents(spark, os.path.join(data_root, sf)).collect()
    used, least = check_packing(rows, stored_documents(data_root, sf), tokenizer)
    assert used <= least + 1


def test_odd_texts_round_trip(spark, tokenizer):
    docs = [(1, None), (2, ""), (3, "it's<|endoftext|>WE'LL  see  x"), (4, "İstanbul ΣΑΣ é ́a"), (None, "lost"),
            (5, "a b " * 5000), (5, "twice"), (5, "twice"), (6, "tab\tand\x1cline\r\nend 123,45")]
    df = frame(spark, docs).selectExpr("*", "1 as length", "2 as ids")
    pieces = packing.stored(packing.token_pieces(df, packing.vocabulary_file()), "test-pieces")
    check_packing(packing.place_pieces(pieces).collect(), docs, tokenizer)
    sequences = packing.packed_sequences(df, packing.vocabulary_file()).collect()
    assert sum(r.n_tokens for r in sequences) == sum(len(ids_of(tokenizer, t)) for _, t in docs)
    texts = {tuple(part) for r in sequences for part in np.split(np.array(r.ids), np.flatnonzero(np.array(r.ids) == 0) + 1)}
    assert tuple(ids_of(tokenizer, docs[3][1])) in texts
    assert packing.packed_sequences(df.limit(0), packing.vocabulary_file()).count() == 0


def test_plan_holds_the_histogram_in_nearly_the_fewest_sequences():
    r = random.Random(4)
    for n in (50, 5_000, 400_000):
        counts = np.zeros(2049, np.int64)
        for _ in range(min(n, 5_000)):
            counts[min(2048, int(r.lognormvariate(6.2, 0.9)) + 1)] += max(1, n // 5_000)
        plan = packing.plan_packing(counts)
        held = np.zeros_like(counts)
        for pattern, times in plan:
            assert sum(pattern) <= 2048
            for size in pattern:
                held[size] += times
        assert (held == counts).all()
        least = -(-int((counts * np.arange(2049)).sum()) // 2048)
        assert sum(t for _, t in plan) <= least * 1.002 + 1
