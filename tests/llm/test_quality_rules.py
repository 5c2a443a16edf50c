import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import frame, prose, stored_documents
from tickerlake.llm import quality_rules as q

WORD = re.compile("[^\x20\x09-\x0d]+")
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(docs):
    out = []
    for i, text in docs:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        out.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    return sorted(out, key=str)


def found(df):
    return sorted(((r.doc_id, *(r[c] for c in BASE), r.base_failed) for r in df.collect()), key=str)


@pytest.mark.parametrize("sf,looked_up", [("sf0.01", q.LOOKED_UP), ("odd", 0)])
def test_counts_match_brute_force(spark, data_root, sf, looked_up, monkeypatch):
    monkeypatch.setattr(q, "LOOKED_UP", looked_up)
    assert found(q.document_verdicts(spark, os.path.join(data_root, sf))) == brute_force(stored_documents(data_root, sf))


def test_junk_is_told_from_good_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    share = {(r.quality, r.toxic): r.share for r in q.document_verdicts(spark, folder).where("n_words >= 50").join(labels, "doc_id").groupBy(
        "quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1, 0] >= 0.99 and share[0, 0] <= 0.01 and share[1, 1] < 0.5


def test_odd_rows(spark):
    """Made-up rows: nulls, white space alone, a long text that repeats itself, an insult, symbols, columns named like counts."""
    clean = " ".join(f"{a} the {b}" for a, b in zip(prose(1, 60).split(), prose(2, 60).split()))
    docs = [(None, clean), (1, None), (2, ""), (3, " \n\t"), (4, "a b"), (5, "a b c a b c"), (6, "x y z " * 100_000), (7, clean + " You idiot!"),
            (8, clean.replace(" ", " | ")), (9, clean), (9, clean), (10, "same line\n same line\nsame line\n\n"), (11, "a\x0bb\xa0c\x85d \U0001f600#")]
    df = frame(spark, docs).selectExpr("*", "1 as n_words", "'x' as c", "false as kept")
    rows = q.judged(df)
    assert found(rows) == brute_force(docs)
    verdicts = {(r.doc_id, r.kept) for r in rows.collect()}
    assert {i for i, k in verdicts if k} == {None, 9}
    left = q.drop_low_quality(df)
    assert left.columns == df.columns and sorted(str(r.doc_id) for r in left.collect()) == ["9", "9", "None"]
    assert q.judged(df.limit(0)).count() == 0


def test_a_table_of_ones_own(spark):
    df = frame(spark, [(1, prose(1, 80)), (2, prose(2, 80) + " $ $")])
    rule = q.Rule("no symbols", "n_symbols", None, None, 0)
    assert {r.doc_id: r.broken_rules for r in q.judged(df, [rule]).collect()} == {1: [], 2: ["no symbols"]}
