import os
import zlib
from collections import Counter, defaultdict

from tests.llm.corpus import frame, prose, stored_documents
from tickerlake.llm import sharding


def check_layout(rows, docs, shards=8):
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in docs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == expected
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    homes = defaultdict(set)
    for r in rows:
        homes[r.size, r.text_crc32].add(r.shard)
    assert all(len(h) == 1 for h in homes.values())


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = sharding.document_shards(spark, folder).collect()
    check_layout(rows, stored_documents(data_root, "sf0.01"))
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
        assert (r.law, r.grown_shard) == ("bytes", None)
    assert max(sizes.values()) - min(sizes.values()) < 0.001 * sum(sizes.values()) / 8


def test_hot_text_and_odd_rows(spark):
    docs = [(i, "the same made-up text " * 20) for i in range(200)] + [(1000 + i, prose(i, 12)) for i in range(300)]
    docs += [(None, None), (5000, None), (5001, ""), (5002, "x" * 300_000), (7, "again"), (7, "again")]
    df = frame(spark, docs).selectExpr("*", "'x' as parcel", "1 as shard")
    check_layout(sharding.shard_documents(df).collect(), docs)
    assert sharding.shard_documents(df.limit(0)).count() == 0


def test_best_fit_decreasing():
    bins = sharding.best_fit_decreasing({"a": 6, "b": 5, "c": 4, "d": 3, "e": 2}, 10)
    assert [sorted(b) for b in bins] == [["a", "c"], ["b", "d", "e"]]
    even = sharding.even_bins({"hot": 1000, **{i: 10 for i in range(70)}}, 8)
    assert sorted(map(len, even)) == [1] + [10] * 7
