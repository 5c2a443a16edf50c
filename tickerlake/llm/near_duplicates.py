"""Near-duplicate documents: similarity sketches, banding, and exact verification.

Documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.75; a component is whatever links connect.

1. Every document gets its shingle set's size, a 128-bit fingerprint of the
   set, a 256-coordinate similarity sketch and 32 band keys (four coordinates
   each).  Equal sets are one node from here on.  A pair at exactly 0.75
   shares no band with probability 5e-6, and less above.
2. Nodes that share a band are compared by their sketches.  Pairs estimated at
   0.62 or more (nearly five standard deviations below the threshold) hang
   together as candidates.  A band shared by very many nodes, as a passage that
   many documents quote makes it, is first split by each second band that its
   nodes share, with 16 further bands from the unused half of the sketch.  A
   pair at exactly 0.75 that meets in such a band only and shares no second one
   (probability below 2e-7) is missed.
3. The full shingle sets of each group of candidates meet in one task, or, for
   a group of many shingles, in one task for each pair of its blocks, where
   links are confirmed exactly.  No list of pairs is ever built: a search from
   document to document only meets those it has not reached yet.

Nulls and odd rows: a null or blank text has an empty set and no links.  Rows
with a null ``doc_id`` link with nothing, have a null component and are kept.
Rows that share a ``doc_id`` are each judged by their own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import if_small, key_runs, read_table, stored
from tickerlake.llm.sketch import band_keys, similarity_sketch
from tickerlake.llm.words import hash_words, mix64, shingle_sets, text_slices
from tickerlake.operators.correlation import connected_components

SIMILARITY_PERCENT = 75
SKETCH_SIZE = 256
BANDED = 128
FURTHER_BANDS = 16
ESTIMATE_SHARE = 0.62
BUCKET_NODES = 2_000
BLOCK_SHINGLES = 2_000_000

_SKETCH_SCHEMA = ("doc_id long, n_shingles long, set_a long, set_b long, coordinates binary, bands array<long>")


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, raw, offsets in text_slices(texts):
        yield from shingle_sets(*hash_words(raw, offsets))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, coordinates, bands = [], [], [], []
        for elements in _sets(batch.column("text")):
            sizes.append(len(elements))
            if len(elements):
                sketch = similarity_sketch(elements, SKETCH_SIZE)
                prints.append((elements.sum(dtype=np.uint64), mix64(elements).sum(dtype=np.uint64)))
                coordinates.append(mix64(sketch).astype(np.uint8).tobytes())
                bands.append(band_keys(sketch[:BANDED]).view(np.int64))
            else:
                prints.append((np.uint64(0), np.uint64(0)))
                coordinates.append(b"")
                bands.append(np.zeros(0, np.int64))
        marks = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        offsets = np.cumsum([0, *map(len, bands)], dtype=np.int32)
        keys = pa.array(np.concatenate(bands) if bands else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]),
             pa.array(coordinates, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), keys)],
            names=["doc_id", "n_shingles", "set_a", "set_b", "coordinates", "bands"])


def _reach(count: int, alike) -> np.ndarray:
    """The group number of each of ``count`` items; ``alike(i, others)`` says which others item i links with."""
    group = np.full(count, -1)
    rest = np.arange(count)
    while len(rest):
        seed, rest = int(rest[0]), rest[1:]
        group[seed] = seed
        queue = [seed]
        while queue and len(rest):
            linked = alike(queue.pop(), rest)
            found = rest[linked]
            if len(found):
                group[found] = seed
                queue.extend(found.tolist())
                rest = rest[~linked]
    return group


def _stars(docs: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each grouped document with the smallest id of its group, without the smallest itself."""
    least = np.full(len(docs), np.iinfo(np.int64).max)
    np.minimum.at(least, group, docs)
    roots = least[group]
    return docs[docs != roots], roots[docs != roots]


def _edges_batch(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])


def _candidate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    least = int(ESTIMATE_SHARE * SKETCH_SIZE)
    for bucket in key_runs(batches, "key"):
        docs = bucket.column("doc_id").to_numpy()
        marks = np.frombuffer(b"".join(bucket.column("coordinates").to_pylist()), np.uint8).reshape(-1, SKETCH_SIZE)
        group = _reach(len(docs), lambda i, others: (marks[others] == marks[i]).sum(axis=1) >= least)
        yield _edges_batch(*_stars(docs, group))


def _exact_groups(sets: list[np.ndarray]) -> np.ndarray:
    """Group shingle sets by links, comparing each reached set with all not yet reached."""
    sizes = np.array([len(s) for s in sets])
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    codes = np.split(codes.astype(np.int32), ends[:-1])
    marked = np.zeros(len(vocabulary), dtype=bool)
    cache: dict = {"others": None}

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        if cache["others"] is not others:
            cache.update(others=others, codes=np.concatenate([codes[j] for j in others.tolist()]),
                         starts=np.concatenate([[0], np.cumsum(sizes[others])[:-1]]))
        marked[codes[i]] = True
        both = np.add.reduceat(marked[cache["codes"]], cache["starts"], dtype=np.int64)
        marked[codes[i]] = False
        return 100 * both >= SIMILARITY_PERCENT * (sizes[i] + sizes[others] - both)

    return _reach(len(sets), alike)


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in key_runs(batches, "cell"):
        docs = block.column("doc_id").to_numpy()
        sets = list(_sets(block.column("text")))
        yield _edges_batch(*_stars(docs, _exact_groups(sets)))


def _bucket_rows(keys: DataFrame) -> DataFrame:
    """Rows of keys that at least two nodes share, with the number of those nodes."""
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("nodes"), F.min("doc_id").alias("hub")).where("nodes > 1")
    return keys.join(shared, "key")


def _second_bands(nodes: DataFrame, banded: DataFrame, large: DataFrame) -> DataFrame:
    """(doc_id, second): the bands by which nodes of very large bands are told apart."""
    further = F.array(*[F.xxhash64(F.lit(i), F.substring("coordinates", BANDED + 1 + 4 * i, 4)) for i in range(FURTHER_BANDS)])
    more = nodes.join(large.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.explode(further).alias("second"))
    return banded.select("doc_id", F.col("key").alias("second")).unionByName(more)


def _candidates(nodes: DataFrame) -> DataFrame:
    """Edges that connect all nodes whose sketches come near the threshold."""
    banded = stored(_bucket_rows(nodes.select("doc_id", F.explode("bands").alias("key"))), "bands")
    large = banded.where(F.col("nodes") > BUCKET_NODES).select("doc_id", F.col("key").alias("first"))
    split = _bucket_rows(large.join(_second_bands(nodes, banded, large), "doc_id")
                         .where("first != second")
                         .select("doc_id", F.xxhash64(F.least("first", "second"), F.greatest("first", "second"))
                                 .alias("key")).distinct())
    split = stored(split, "split-bands")
    small = banded.where(F.col("nodes") <= BUCKET_NODES).unionByName(split.where(F.col("nodes") <= BUCKET_NODES))
    compared = small.select("key", "doc_id").join(nodes.select("doc_id", "coordinates"), "doc_id") \
        .repartition("key").sortWithinPartitions("key").mapInArrow(_candidate_batches, "src long, dst long")
    # Nodes that agree on eight coordinates in great numbers are nearly alike: one star joins them.
    stars = split.where((F.col("nodes") > BUCKET_NODES) & (F.col("doc_id") != F.col("hub"))) \
        .select(F.col("doc_id").alias("src"), F.col("hub").alias("dst"))
    return compared.unionByName(stars).distinct()


def _cells(groups: DataFrame) -> DataFrame:
    """Where each candidate is compared: its group's cell, or one cell for each pair of blocks of a large group."""
    blocks = groups.groupBy("label").agg(F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = groups.join(blocks, "label").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return placed.select("doc_id", "label", "block", other).select(
        "doc_id", F.xxhash64("label", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (smallest linked doc_id) and kept."""
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(_sketch_batches, _SKETCH_SCHEMA), "sketches")
    real = sketches.where("n_shingles > 0 and doc_id is not null")
    firsts = real.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    nodes = real.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi") \
        .dropDuplicates(["doc_id", "set_a", "set_b"])
    nodes = stored(nodes, "nodes")
    groups = connected_components(_candidates(nodes)).withColumnRenamed("v", "doc_id")
    sizes = nodes.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles"))
    cells = stored(_cells(groups.join(sizes, "doc_id")), "cells")
    links = docs.join(if_small(cells), "doc_id").repartition("cell").sortWithinPartitions("cell") \
        .mapInArrow(_link_batches, "src long, dst long")
    components = connected_components(links)
    labelled = firsts.join(components, firsts["first"] == components["v"], "left").select(
        "set_a", "set_b", F.coalesce("label", "first").alias("component_id"))
    # A blank text and a null id are components of their own.
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    out = sketches.drop("coordinates", "bands").join(labelled, ["set_a", "set_b"], "left").withColumn(
        "component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
    return out.select("doc_id", "n_shingles", "component_id",
                      F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each group of near duplicates: that of the smallest ``doc_id``.

    Of repeated rows with one ``doc_id`` one stays.  All columns pass through.
    """
    groups = stored(near_duplicate_groups(documents), "near-duplicates")
    dropped = groups.where("not kept").select("doc_id").distinct()
    rest = documents.join(if_small(dropped), "doc_id", "left_anti")
    repeated = groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return rest
    again = stored(repeated.select("doc_id"), "repeated")
    once = documents.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rest.join(again, "doc_id", "left_anti").unionByName(
        once.join(if_small(dropped), "doc_id", "left_anti"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))
