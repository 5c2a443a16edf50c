import os
from collections import defaultdict

import duckdb
import numpy as np

from tickerlake.llm import neighbours


def brute_force(rows, k=20):
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = (matrix * matrix[i]).sum(axis=1)
        others = np.flatnonzero(ids != ids[i])
        out[ids[i]] = [(ids[j], scores[j]) for j in others[np.lexsort((ids[others], -scores[others]))][:k]]
    return out


def by_query(df):
    out = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out[r.query_id].append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_and_order_on_the_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    true = brute_force(duckdb.sql(f"select vec_id, embedding from '{folder}/embeddings.parquet'").fetchall())
    found = by_query(neighbours.embedding_neighbours(spark, folder))
    assert set(found) == set(true) and all(len(v) == 20 and v == sorted(v, key=lambda x: (-x[1], x[0])) for v in found.values())
    recall = np.mean([len({i for i, _ in found[q]} & {i for i, _ in true[q]}) / 20 for q in true])
    print("recall", recall)
    assert recall >= 0.9


def test_ties_odd_vectors_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 3)
    rng = np.random.default_rng(3)
    rows = [(i, [1.0, 0.5, 0.0] if i % 3 == 0 else rng.normal(size=3).tolist()) for i in range(200)]
    odd = [(200, None), (220, [0.0, 0.0, 0.0]), (240, [1.0, None, 0.0]), (260, [float("nan"), 1.0, 0.0]), (None, [1.0, 1.0, 1.0]),
           (280, [float("inf"), 1.0, 0.0]), (300, [1.0]), (320, [])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, part int")
    is_query = neighbours.F.col("vec_id") % 20 == 0
    found = by_query(neighbours.nearest_neighbours(df, is_query))
    assert found == {q: v for q, v in brute_force(rows).items()}
    few = by_query(neighbours.nearest_neighbours(df.where("vec_id < 8"), is_query))
    assert few == brute_force(rows[:8])
    assert neighbours.nearest_neighbours(df.limit(0), is_query).count() == 0


def test_parts_are_balanced_and_follow_the_graph():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 16)) * 4
    vectors = np.concatenate([c + rng.normal(size=(100, 16)) for c in centres])
    part = neighbours.balanced_parts(neighbours._neighbour_graph(vectors, 8), 4)
    assert (np.bincount(part) == 100).all()
    assert np.mean([np.bincount(part[i:i + 100]).max() / 100 for i in range(0, 400, 100)]) > 0.8


def test_queries_meet_a_smaller_share_of_a_larger_table(spark, monkeypatch):
    """Made-up vectors around well separated centres, twice the partitions for four times the rows."""
    monkeypatch.setattr(neighbours, "PARTITIONS", 8)
    monkeypatch.setattr(neighbours, "ROWS_PER_GROWTH", 500)
    shares, measured = [], neighbours._visits
    monkeypatch.setattr(neighbours, "_visits", lambda rows, queries, k, parts, recall: shares.append(
        (measured(rows, queries, k, parts, recall), parts)) or shares[-1][0])
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(64, 16)) * 5
    for n in (900, 3_600):
        rows = [(i, (centres[i % 64] + rng.normal(size=16)).tolist()) for i in range(n)]
        df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        found, true = by_query(neighbours.nearest_neighbours(df, neighbours.F.col("vec_id") % 20 == 0, k=10)), brute_force(rows, 10)
        assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in true[q]}) / 10 for q in true]) >= 0.9
    (few, of_few), (many, of_many) = shares
    assert (of_few, of_many) == (8, 16) and many / of_many < few / of_few
    assert neighbours.partitions_for(10 ** 12) == neighbours.SAMPLE // 8
