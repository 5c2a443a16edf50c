import hashlib
import os
from collections import defaultdict

import pytest

from tests.llm.corpus import frame, stored_documents
from tickerlake.llm import repeated_lines

BLANK = "\t\n\x0b\x0c\r "


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def brute_force(docs):
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_digests_match_brute_force(spark, data_root, sf):
    rows = repeated_lines.line_deduplicated_digests(spark, os.path.join(data_root, sf)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in rows} == brute_force(stored_documents(data_root, sf))


def test_odd_rows_keep_their_place_and_columns(spark):
    common = "This line is found in far too many of the made-up documents"
    docs = [(i, f"head {i}\n  {common.upper()}\t\n\n{common}\ntail") for i in range(6)]
    docs += [(None, common), (20, None), (21, ""), (22, "short\nshort"), (5, "again\n" + common)]
    df = frame(spark, docs).selectExpr("*", "'x' as keeper", "7 as a", "8 as drop", "9 as Drop_", "1 as _lines")
    out = repeated_lines.drop_common_lines(df)
    assert out.columns == df.columns
    texts = {(r.doc_id, r.text) for r in out.collect()}
    assert texts == {(i, f"head {i}\n\ntail") for i in range(5)} | {d for d in docs if d[0] in (None, 5, 20, 21, 22)}
    assert repeated_lines.drop_common_lines(df.limit(0)).count() == 0
