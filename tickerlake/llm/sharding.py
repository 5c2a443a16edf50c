"""Deal documents into a fixed number of shards of nearly equal size, equal texts together.

A group of equal texts is indivisible.  Groups are placed by best-fit
decreasing: the largest first, each into the fullest shard that still has room
for it.  A driver-side plan of bounded size does that for any corpus: groups
above a 20,000th of all bytes are placed one by one (so there are at most
20,000), all smaller ones travel in 8,192 parcels dealt by hash.

The capacity is the least for which the shards suffice; a group larger than a
fair share has a shard to itself and the others share the rest.

Nulls and odd rows: a null text has no bytes and goes with the empty texts.
Repeated rows are equal texts like any others; a null ``doc_id`` is allowed.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Hashable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import numbered, read_table, stored, wide_hash

SHARDS = 8
LARGE_GROUPS = 20_000
PARCELS = 8_192


def best_fit_decreasing(sizes: dict[Hashable, int], capacity: int) -> list[list[Hashable]]:
    """Pack items into as few bins of ``capacity`` as the rule finds; no item may be larger.

    Open bins are kept in order of free room, so the tightest that fits is
    found by bisection.
    """
    bins: list[list[Hashable]] = []
    room: list[tuple[int, int]] = []
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], str(x[0]))):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, k = room.pop(at)
        else:
            free, k = capacity, len(bins)
            bins.append([])
        bins[k].append(item)
        insort(room, (free - size, k))
    return bins


def even_bins(sizes: dict[Hashable, int], count: int) -> list[list[Hashable]]:
    """Pack items into ``count`` bins whose largest is as small as best-fit decreasing finds."""
    rest, alone = dict(sizes), []
    while rest and len(alone) < count - 1:
        largest = max(rest, key=lambda x: (rest[x], str(x)))
        if rest[largest] * (count - len(alone)) <= sum(rest.values()):
            break
        alone.append([largest])
        del rest[largest]
    bins = count - len(alone)
    low = max([-(-sum(rest.values()) // bins), *rest.values(), 1])
    high, best = 2 * low, None
    while best is None or low < high:
        middle = (low + high) // 2 if best is not None else high
        packed = best_fit_decreasing(rest, middle)
        if len(packed) <= bins:
            best, high = packed, middle
        elif best is None:
            high *= 2
        else:
            low = middle + 1
        if best is not None and high - low <= high // 100_000:
            break
    return alone + best + [[] for _ in range(bins - len(best))]


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row: doc_id, size (bytes of the text plus 1), text_crc32, shard, and slot in the shard from 0."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(documents.select(
        F.col("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), wide_hash(text).alias("text_hash")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
    large = groups.where(F.col("size") > total // LARGE_GROUPS)
    parcel = F.pmod(F.col("text_hash.a"), F.lit(PARCELS)).cast("int")
    large_sizes = {(r.a, r.b): r.size for r in large.select("text_hash.a", "text_hash.b", "size").collect()}
    parcels = groups.where(F.col("size") <= total // LARGE_GROUPS).groupBy(parcel.alias("parcel")).agg(
        F.sum("size").alias("size")).collect()
    bins = even_bins(large_sizes | {r.parcel: r["size"] for r in parcels}, shards)
    spark = documents.sparkSession
    placed = [(*unit, k) for k, units in enumerate(bins) for unit in units if isinstance(unit, tuple)]
    dealt = [(unit, k) for k, units in enumerate(bins) for unit in units if not isinstance(unit, tuple)]
    own = spark.createDataFrame(placed, "a long, b long, own_shard int").select(
        F.struct("a", "b").alias("text_hash"), "own_shard")
    shared = spark.createDataFrame(dealt, "parcel int, parcel_shard int")
    sharded = rows.withColumn("parcel", parcel).join(F.broadcast(own), "text_hash", "left") \
        .join(F.broadcast(shared), "parcel", "left") \
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "parcel_shard").alias("shard"))
    return numbered(stored(sharded, "sharded"), ["shard"], ["doc_id", "text_crc32", "size"], "slot")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and slot, with shards of nearly equal bytes."""
    return shard_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
