import os
from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest

from tests.llm.corpus import SCHEMA
from tickerlake.llm import manifest as m


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """The root above ``leaves`` and each one's path, by the plain definition."""
    paths, spans, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for i in spans[k]:
                    paths[i].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        nodes, spans = [h(*(nodes[k] for k in run)) for run in runs], [[i for k in run for i in spans[k]] for run in runs]
    return nodes[0], paths


def brute_force(rows, received):
    """Rows are (doc_id, source, lang, n_chars, text); ``received`` gives a row's text in the copy."""
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append(row)
    sources = sorted(by_source, key=order)
    members = {s: sorted(by_source[s], key=lambda r: (order(r[0]), leaf(r))) for s in sources}
    trees = {s: tree([leaf(r) for r in members[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    out = []
    for s, higher in zip(sources, above):
        for row, path in zip(members[s], trees[s][1]):
            folded = leaf((*row[:4], received(row)))
            for left, right in path + higher:
                folded = h(left, folded, right)
            out.append((row[0], leaf(row), trees[s][0], root, h(*(a + b for a, b in path + higher)), folded, folded == root))
    return out


def found(df):
    columns = ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


@pytest.mark.parametrize("sf,height", [("sf0.01", m.HEIGHT), ("odd", 2)])
def test_every_proof_matches_the_plain_definition(spark, data_root, sf, height):
    """Small subtrees need several layers, as large sources do; half of the texts lose their line feeds."""
    path = os.path.join(data_root, sf, "documents.parquet")
    rows = duckdb.sql(f"select doc_id, source, lang, n_chars, text from '{path}'").fetchall()
    changed = lambda r: r[4].replace("\n", "") if r[4] and r[0] % 2 else r[4]
    docs = spark.read.parquet(path).selectExpr("*", "if(doc_id % 2 = 1, replace(text, '\n', ''), text) as there")
    assert found(m.manifest(docs, {"text": "there"}, height)) == sorted(brute_force(rows, changed), key=str)


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (1, None, "en", 1, "a"), (1, "b", "en", 1, "a"), (1, "b", "en", 1, "a"), (2, "é", None, 0, ""),
            (3, "alone", "en", 5, "x\n" * 500_000), (None, "b", "en", 2, "-"), (7, "z", "1:", 2, "1:a"), (8, "Z", "1", 2, ":1:a")]
    docs = spark.createDataFrame([(i, t, lang, s, n) for i, s, lang, n, t in rows], SCHEMA).selectExpr("*", "'x' as tree", "0 as at")
    assert found(m.manifest(docs)) == sorted(brute_force(rows, lambda r: r[4]), key=str)
    assert all(r.verified for r in m.manifest(docs).collect())
    assert m.manifest(docs.limit(0)).count() == 0
    one = docs.where("doc_id = 3")
    assert found(m.manifest(one)) == brute_force(rows[5:6], lambda r: r[4])
