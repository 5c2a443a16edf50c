import os

import duckdb
import numpy as np

from tests.llm.corpus import frame, prose
from tickerlake.llm import quality
from tickerlake.llm.frames import kth_largest


def test_labelled_documents_are_told_apart(spark, data_root):
    """Labels of half of the documents are withheld; the others' show what is good."""
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    taken = {r.doc_id: r.taken for r in quality.resample(docs, labels.where("doc_id % 2 = 0")).collect()}
    assert len(taken) == docs.count()
    held_out = duckdb.sql(f"select doc_id, quality, toxic from '{folder}/labels.parquet' where doc_id % 2 = 1").fetchall()
    good = np.mean([taken[i] for i, q, t in held_out if q == 1 and t == 0])
    junk = np.mean([taken[i] for i, q, t in held_out if q == 0])
    toxic = np.mean([taken[i] for i, q, t in held_out if q == 1 and t == 1])
    print("kept good", good, "kept junk", junk, "kept toxic", toxic)
    assert good > 0.98 and junk < 0.2
    assert toxic < 0.15


def test_insults_and_odd_rows(spark):
    """Made-up insults, spread thinly over otherwise ordinary texts, keep a document out."""
    docs = [(i, prose(i, 80) + (" utter nitwit" if i % 10 == 0 else "")) for i in range(600)]
    docs += [(1000, None), (1001, ""), (None, "no id"), (7, "again " * 20), (7, "again " * 20), (1002, prose(9, 50_000))]
    df = frame(spark, docs).selectExpr("*", "1 as quality", "'x' as weight")
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(400)] + [(5, None, None), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    kept = quality.keep_quality(df, labels)
    assert kept.columns == df.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 1002 in ids and None in ids and not {i for i in range(0, 600, 10)} & set(ids)
    assert len({i for i in range(600) if i % 10} & set(ids)) >= 530
    assert quality.keep_quality(df.limit(0), labels).count() == 0
    assert quality.keep_quality(df, labels.limit(0)).count() == df.count()


def test_long_clean_texts_stay(spark):
    """A made-up insult that clean texts use now and then is no sign of toxicity in a text as long as many of them."""
    docs = [(i, prose(i, 80) + (" nitwit " + prose(-i, 3) if i % 10 == 0 or i == 77 else "")) for i in range(400)]
    clean = " ".join(t for i, t in docs if i % 10)
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    df = frame(spark, docs + [(1000, clean), (1001, clean + " nitwit" * 20), (1002, prose(1002, 80) + " nitwit")])
    decent = {r.doc_id for r in quality.keep_quality(df, labels).collect()}
    assert 1000 in decent and not {1001, 1002, *range(0, 400, 10)} & decent


def test_kth_largest(spark):
    values = [float(x) for x in np.random.default_rng(1).normal(size=500)] + [0.25] * 40
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 7, 200, 540):
        assert kth_largest(df, "v", k, bins=8) == sorted(values)[-k]
