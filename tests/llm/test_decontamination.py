import os
import re

import duckdb

from tests.llm.corpus import frame, prose, stored_documents
from tickerlake.llm import decontamination

QUESTION = ("A train leaves the old station in Dover at 40 km per hour and another train leaves Calais at 60 km per hour, "
            "how many hours pass until the first train from Dover has gone 120 km along the coast?")


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_every_planted_passage_is_found_and_nothing_else(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    plain = lambda t: " ".join(re.findall(r"\S+", (t or "").lower()))
    passages = {i: plain(t) for i, t in duckdb.sql(f"select item_id, text from '{folder}/benchmark.parquet'").fetchall()}
    expected = {(d, i) for d, t in stored_documents(data_root, "sf0.01") for i, p in passages.items() if p in plain(t)}
    assert expected and {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(spark, folder).collect()} == expected


def test_other_names_and_numbers_are_seen_through(spark):
    changed = QUESTION.replace("Dover", "Hull").replace("Calais", "Bergen").replace("40", "35").replace("60", "70").replace("120", "105")
    mixed = QUESTION.replace("in Dover", "in Hull").replace("from Dover", "from Bergen").replace("at 40 km", "at 35 miles")
    docs = [(1, prose(1) + ". " + changed + " " + prose(2)), (2, prose(3)), (3, QUESTION.upper()), (None, QUESTION),
            (4, None), (5, ""), (6, prose(4, 30_000) + ", " + QUESTION), (7, QUESTION[:40]), (8, QUESTION), (8, QUESTION), (9, mixed),
            (10, QUESTION.lower()), (11, QUESTION.title())]
    df = frame(spark, docs).selectExpr("*", "1 as item_id", "2 as window")
    benchmark = items(spark, [QUESTION, None, "", "too short to tell", "1 2 3 4 5 6 7 8 9 10 11 12"])
    found = {r.doc_id: r for r in decontamination.contaminated_pairs(df, benchmark).collect()}
    assert {1, 3, 6, 8, 10, 11} <= set(found) <= {1, 3, 6, 8, 9, 10, 11}
    assert all(r.item_id == 0 and r.coverage > 0.9 and r.consistency > 0.9 for i, r in found.items() if i in (1, 3, 6, 8, 10, 11))
    kept = decontamination.drop_contaminated(df, benchmark)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in docs} - set(found)


def test_a_copy_among_variants_is_found(spark):
    """A made-up worksheet asks the question as it is and with other values."""
    variants = [QUESTION.replace("Dover", a).replace("Calais", b).replace("40", c).replace("60", d).replace("120", e)
                for a, b, c, d, e in (("Hull", "Bergen", "35", "70", "105"), ("Cork", "Brest", "20", "90", "80"))]
    docs = [QUESTION + " " + prose(1) + ". " + variants[0], " ".join([variants[0], QUESTION, variants[1]]), prose(2)]
    found = decontamination.contaminated_pairs(frame(spark, docs), items(spark, [QUESTION]))
    assert {r.doc_id for r in found.collect()} == {0, 1}


def test_short_items_and_items_of_numbers(spark):
    numbers = "1 2 3 4 5 6 7 8 9 10 11 12"
    docs = [prose(1) + ". What is 12 + 7? " + prose(2), "what is 12 - 7?", prose(3) + " " + numbers + ".", numbers[:-3], None]
    found = decontamination.contaminated_pairs(frame(spark, docs), items(spark, ["What is 12 + 7?", numbers, "?", None]))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (2, 1)}


def test_inconsistent_values_are_only_alike_in_form(spark):
    item = "Then 5 birds met 5 fish near the lake while 5 cats and 5 dogs ran past 5 old boats near the lake"
    other = "Then 1 birds met 2 fish near the lake while 3 cats and 4 dogs ran past 6 old boats near the lake"
    same = item.replace("5", "9")
    found = decontamination.contaminated_pairs(frame(spark, [item, other, same]), items(spark, [item]))
    assert {r.doc_id for r in found.collect()} == {0, 2}


def test_empty_tables(spark):
    df = frame(spark, [QUESTION])
    assert decontamination.drop_contaminated(df.limit(0), items(spark, [QUESTION])).count() == 0
    assert decontamination.drop_contaminated(df, items(spark, [QUESTION]).limit(0)).count() == 1
