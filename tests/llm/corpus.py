"""Small made-up corpora and readers shared by the tests of the corpus operators."""

import os
import random

import duckdb

WORDS = "lake river stone cloud bird grain copper field harbor lamp paper window garden morning winter road".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=60):
    """Invented text; the same seed gives the same words."""
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(50)) for _ in range(words))


def frame(spark, texts, first=0):
    """A documents table over texts given as a list, or as (doc_id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (first + i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA)


def stored_documents(data_root, sf):
    path = os.path.join(data_root, sf, "documents.parquet")
    return duckdb.sql(f"select doc_id, text from '{path}'").fetchall()
