import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import frame, prose, stored_documents
from tickerlake.llm import near_duplicates
from tickerlake.llm.sketch import similarity_sketch
from tickerlake.llm.words import mix64

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    """Components over every pair that shares a shingle."""
    sets = {i: shingles(t) for i, t in docs}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= 75 * (len(s) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(df).collect()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_components_match_brute_force(spark, data_root, sf):
    docs = stored_documents(data_root, sf)
    df = spark.read.parquet(os.path.join(data_root, sf, "documents.parquet"))
    assert found(df) == brute_force(docs)


def edited(text, edits, seed):
    words, r = text.split(), random.Random(seed)
    for i in r.sample(range(len(words)), edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def test_small_blocks_and_buckets_give_the_same_components(spark, monkeypatch):
    base = prose(1, 200)
    texts = [edited(base, i % 12, i) for i in range(120)] + [base] * 30 + [prose(5, 40) + " " + prose(100 + i, 50) for i in range(60)]
    expected = brute_force(list(enumerate(texts)))
    assert found(frame(spark, texts)) == expected
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3_000)
    monkeypatch.setattr(near_duplicates, "BUCKET_NODES", 8)
    assert found(frame(spark, texts)) == expected


def test_a_pair_that_meets_only_in_a_very_large_band_is_a_candidate(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_NODES", 8)
    rng = np.random.default_rng(4)
    marks = rng.integers(0, 256, (30, 256)).astype(np.uint8)
    marks[21, 64:] = marks[3, 64:]
    nodes = spark.createDataFrame([(i, bytearray(m.tobytes()), [7, 1000 + i]) for i, m in enumerate(marks)],
                                  "doc_id long, coordinates binary, bands array<long>")
    assert [tuple(r) for r in near_duplicates._candidates(nodes).collect()] == [(21, 3)]


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one TWO "), (6, "one two three"), (None, "one two"),
            (7, "É five words are here"), (8, "é five words are here"), (9, "long " * 30_000), (10, "long " * 40_000)]
    got = found(frame(spark, docs))
    assert got == {1: (0, 1, True), 2: (0, 2, True), 3: (0, 3, True), 4: (1, 4, True), 5: (1, 4, False), 6: (1, 6, True),
                   None: (1, None, True), 7: (1, 7, True), 8: (1, 8, True), 9: (1, 9, True), 10: (1, 9, False)}
    assert found(frame(spark, docs).limit(0)) == {}


def test_dropping_keeps_columns_and_one_row_of_repeats(spark):
    text = prose(3)
    df = frame(spark, [(4, text), (4, text), (9, text + " end"), (None, text), (11, None)]).selectExpr("*", "'x' as label", "1 as src")
    kept = near_duplicates.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in kept.collect()) == [(False, 0), (True, 4), (True, 11)]


def test_sketch_estimates_similarity_and_fills_every_coordinate():
    values = mix64(np.arange(1, 1501, dtype=np.uint64))
    a, b = similarity_sketch(values[:1200], 1024), similarity_sketch(values[300:], 1024)
    assert abs((a == b).mean() - 0.6) < 0.08
    assert (similarity_sketch(values[:1], 256) != np.uint64(0xFFFFFFFFFFFFFFFF)).all()
