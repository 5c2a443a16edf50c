import math
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from tests.llm.corpus import frame, prose, stored_documents
from tickerlake.llm import target_resampling as tr

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def brute_force(docs, target):
    met = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in met for b in f), Counter(b for x in target for b in features(x)[1])
    total, wanted = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * wanted)))
    rows = []
    for i, n, f in met:
        u = (int(sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(map(gain, f)) // len(f) if f else 0
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None, n >= 20])
    enough = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for k, r in enumerate(enough[:25 * len(enough) // 100]):
        r[4] = k + 1
    return sorted((tuple(r[:5]) for r in rows), key=str)


def found(df):
    return sorted(((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in df.collect()), key=str)


@pytest.mark.parametrize("sf,head", [("sf0.01", None), ("odd", 8)])
def test_scores_and_ranks_match_brute_force(spark, data_root, sf, head, monkeypatch):
    """A head of eight words and pairs leaves nearly all features to the tail; the results stay."""
    if head:
        monkeypatch.setattr(tr, "HEAD_WORDS", head)
        monkeypatch.setattr(tr, "HEAD_PAIRS", head)
    folder = os.path.join(data_root, sf)
    target = [t for t, in duckdb.sql(f"select text from '{folder}/benchmark.parquet'").fetchall()]
    assert found(tr.benchmark_like_documents(spark, folder)) == brute_force(stored_documents(data_root, sf), target)


def test_odd_rows(spark):
    docs = [(None, prose(0)), (1, None), (2, ""), (3, "?! \n"), (4, "Été ÉTÉ a1-B2\x00c"), (5, prose(5)), (5, prose(5)), (6, "word " * 300_000)]
    docs += [(i, prose(i % 7, 19 + i % 3)) for i in range(10, 40)]
    df = frame(spark, docs).selectExpr("*", "1 as score", "2 as target", "3 as number")
    target = [prose(3), None, ""]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    assert found(tr.target_resample(df, wanted)) == brute_force(docs, target)
    assert found(tr.target_resample(df, wanted.limit(0))) == brute_force(docs, [])
    assert tr.target_resample(df.limit(0), wanted).count() == 0


def test_any_head_gives_the_same_buckets():
    words = tr.words_of("The lake, the lamp; the LAKE é 12 the".encode())
    plain = [zlib.crc32(f) % tr.BUCKETS for f in words + [a + b" " + b for a, b in zip(words, words[1:])]]
    for head in (tr.Head([], []), tr.Head([b"the"], []), tr.Head([b"the", b"lake"], [b"the lake", b"12 the"])):
        assert head.buckets(words).tolist() == plain
    assert tr.Head([], []).buckets([]).tolist() == []
