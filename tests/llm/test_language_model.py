import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import frame, prose, stored_documents
from tickerlake.llm import language_model as lm

WORD = re.compile("[^\x20\x09-\x0d]+")


def tokens(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")) + [None]


def check_base(rows, docs):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in docs if not held(i) for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((str(i), len(tokens(t)), sum(w in counts for w in tokens(t)), held(i),
                       sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(t))) for i, t in docs)
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.held_out, r.base_score) for r in rows)
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    np.testing.assert_allclose([g[4] for g in got], [e[4] for e in expected], rtol=1e-9)
    assert {r.train_tokens for r in rows} <= {total}


@pytest.mark.parametrize("sf,frequent", [("sf0.01", lm.FREQUENT), ("odd", 500)])
def test_counts_are_exact_and_held_out_texts_are_predicted_better(spark, data_root, sf, frequent, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    rows = lm.document_scores(spark, os.path.join(data_root, sf)).collect()
    check_base(rows, stored_documents(data_root, sf))
    unseen = [r for r in rows if r.held_out]
    print(sum(r.score for r in unseen) / sum(r.n_tokens for r in unseen), sum(r.base_score for r in unseen) / sum(r.n_tokens for r in unseen))
    assert sum(r.score for r in unseen) > 0.97 * sum(r.base_score for r in unseen)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, " \n"), (None, "no id here"), (4, "A b c"), (4, "A b c"), (5, "word " * 200_000), (6, prose(1))]
    df = frame(spark, docs).selectExpr("*", "1 as word", "2 as n_tokens")
    check_base(lm.score_texts(df).collect(), docs)
    assert lm.score_texts(df.limit(0)).count() == 0


def test_probabilities_add_up_and_follow_the_triples():
    rng = np.random.default_rng(0)
    first, second = rng.integers(0, 20, 5_000), rng.integers(0, 20, 5_000)
    triples, counts = np.unique((first * 60 + second) * 60 + (second + 3) % 20, return_counts=True)
    model = lm.train_log_bilinear(triples, counts, 60)
    far, near, token = np.indices((60, 60, 60)).reshape(3, -1)
    table = model.log10(far, near, token).reshape(60, 60, 60)
    np.testing.assert_allclose((10.0 ** table).sum(axis=2), 1, rtol=1e-4)
    assert (table[:20, :20].argmax(axis=2) == (np.arange(20) + 3) % 20).mean() > 0.95


def test_the_model_grows_with_the_corpus(spark, monkeypatch):
    sizes = [10 ** k for k in range(3, 14)]
    assert all(lm.own_words(10 * n) > 1.5 * lm.own_words(n) for n in sizes)
    learned, train = [], lm.train_on_table
    monkeypatch.setattr(lm, "train_on_table", lambda triples, classes: learned.append(
        triples.groupBy().sum("n").first()[0]) or train(triples, classes))
    docs = [(i, "word and " * 300_000) for i in range(4)]
    rows = lm.score_texts(frame(spark, docs)).collect()
    assert learned == [rows[0].train_tokens] and learned[0] > 1_000_000


def test_tasks_find_the_slopes_that_one_process_finds(spark):
    rng = np.random.default_rng(0)
    triples, counts = np.unique(rng.integers(0, 60 ** 3, 50_000), return_counts=True)
    vectors = rng.normal(0, 0.3, (60, 3 * lm.WIDTH + 1)).astype(np.float32)
    table = spark.createDataFrame(list(zip(triples.tolist(), counts.tolist())), "triple long, n long").repartition(5)
    np.testing.assert_allclose(lm.table_slopes(table, vectors), lm.triple_slopes(vectors, triples, counts), atol=0.05)


def test_case_does_not_change_a_score(spark):
    """Words that are equal but for the case of A-Z are one token in every class."""
    docs = [(i, prose(i)) for i in range(60)] + [(100, "tax lake TAX"), (101, "TAX lake tax"), (102, "Tax LAKE taX")]
    scores = {r.doc_id: r.score for r in lm.score_texts(frame(spark, docs)).collect()}
    assert scores[100] == scores[101] == scores[102]


def test_counts_reach_one_process_as_columns(spark, monkeypatch):
    """Gathered as rows, half a million counts take some 300 MB of the driver's Python."""
    docs = frame(spark, [(i, prose(i)) for i in range(20)])
    monkeypatch.setattr(type(docs), "toPandas", lambda self: pytest.fail("gathered as rows"))
    assert lm.score_texts(docs).count() == 20
