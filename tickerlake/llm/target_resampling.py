"""Choose documents whose words are distributed like those of a target corpus, by importance resampling.

A text's features are its words and its pairs of neighbouring words, each in the
bucket of its CRC-32.  Counts of the corpus's and the target's features give every
bucket a gain, a document's weight is the mean gain of its features, and Gumbel
noise fixed by ``doc_id`` turns the largest scores into a sample without
replacement.

Most features are made of few words.  These form the head of the vocabulary, which
every task gets: the CRC state after each frequent word and its space, from which
the CRC of any pair that begins with it goes on, and the buckets of frequent words
and pairs.  All other features, the tail, take the CRC of their bytes.  Both ways
give the same bucket, so totals are exact whatever the head holds.  The head is
chosen by counts over all texts; its size is fixed.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.

Nulls and odd rows: a null text has no features and weight 0.  A null ``doc_id``
takes the noise of an empty one.  Repeated rows count and are drawn as often as
they occur.  Without target texts all buckets share the same target count.
"""

from __future__ import annotations

import gc
import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import wraps
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import kth_largest, ordered_numbers, read_table, stored

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = "7"
HEAD_WORDS = 1 << 13
HEAD_PAIRS = 1 << 15
#: A task counts at most so many different features at a time while it looks for frequent ones.
COUNTED = 1 << 16

#: Bytes of words stay, A-Z in lower case; all others become spaces.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text").cast(pa.large_binary()):
        yield text.as_py() or b""


class Head:
    """The frequent words and pairs; sent to tasks as plain text and built there."""

    def __init__(self, words: list[bytes], pairs: list[bytes]):
        #: A word's CRC state after its space, and its bucket.
        self.words = {w: (crc32(w + b" "), crc32(w) % BUCKETS) for w in words}
        self.pairs = {tuple(p.split(b" ")): crc32(p) % BUCKETS for p in pairs}

    def __reduce__(self):
        return Head, (list(self.words), [b" ".join(p) for p in self.pairs])

    def buckets(self, words: list[bytes]) -> np.ndarray:
        """The bucket of every word and pair of a text."""
        known = [k or (crc32(w + b" "), crc32(w) % BUCKETS) for w, k in zip(words, map(self.words.get, words))]
        frequent = map(self.pairs.get, zip(words, words[1:]))
        return np.array([k[1] for k in known] + [
            crc32(second, k[0]) % BUCKETS if pair is None else pair for pair, second, k in zip(frequent, words[1:], known)], np.int64)


def _acyclic(task: Callable) -> Callable:
    """Pause Python's search for reference cycles during ``task``; it makes none, but many short-lived tuples."""
    @wraps(task)
    def run(*args):
        gc.disable()
        try:
            yield from task(*args)
        finally:
            gc.enable()

    return run


def _without_rare(counts: Counter, most: int) -> Counter:
    """``counts`` without what occurred once; if that leaves too many, only the ``most`` most frequent."""
    kept = {f: n for f, n in counts.items() if n > 1}
    return Counter(kept) if len(kept) <= COUNTED else Counter(dict(Counter(kept).most_common(most)))


@_acyclic
def _frequent_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's most frequent words and pairs, with their counts; rare ones are forgotten whenever there are too many."""
    single, double = Counter(), Counter()
    for batch in batches:
        for text in _texts(batch):
            words = words_of(text)
            for at in range(0, len(words), COUNTED):
                part = words[at:at + COUNTED + 1]
                single.update(part[:COUNTED])
                double.update(zip(part, part[1:]))
                if len(single) > 2 * COUNTED:
                    single = _without_rare(single, HEAD_WORDS)
                if len(double) > 2 * COUNTED:
                    double = _without_rare(double, HEAD_PAIRS)
    rows = single.most_common(HEAD_WORDS // 2) + [(b" ".join(p), n) for p, n in double.most_common(HEAD_PAIRS // 2) if n > 1]
    yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in rows], pa.binary()), pa.array([n for _, n in rows], pa.int64())],
                                     names=["feature", "n"])


def frequent_features(texts: DataFrame) -> Head:
    """The head of the vocabulary of ``texts``; at most ``HEAD_WORDS`` words and ``HEAD_PAIRS`` pairs reach the driver."""
    counted = stored(texts.mapInArrow(_frequent_batches, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n")),
                     "frequent-features")
    is_pair = F.locate(" ", F.decode("feature", "ISO-8859-1")) > 0

    def top(rows: DataFrame, most: int) -> list[bytes]:
        least = kth_largest(rows, "n", most + 1) if rows.count() > most else 0
        return [bytes(r.feature) for r in rows.where(F.col("n") > least).collect()]

    return Head(top(counted.where(~is_pair), HEAD_WORDS), top(counted.where(is_pair), HEAD_PAIRS))


@_acyclic
def _total_batches(batches: Iterator[pa.RecordBatch], head) -> Iterator[pa.RecordBatch]:
    """One row for each bucket that a task met."""
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for text, target in zip(_texts(batch), batch.column("target").to_pylist()):
            np.add.at(counts[int(target)], head.value.buckets(words_of(text)), 1)
    met = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[0, met]), pa.array(counts[1, met])], names=["bucket", "s", "t"])


def bucket_gains(documents: DataFrame, target: DataFrame, head) -> np.ndarray:
    """1,000 times the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    texts = documents.select("text", F.lit(False).alias("target")).union(target.select("text", F.lit(True).alias("target")))
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for r in texts.mapInArrow(lambda b: _total_batches(b, head), "bucket long, s long, t long").groupBy("bucket").agg(
            F.sum("s").alias("s"), F.sum("t").alias("t")).collect():
        counts[:, r.bucket] = r.s, r.t
    corpus, wanted = (float(n + BUCKETS) for n in counts.sum(axis=1).tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * corpus / ((s + 1) * wanted))) for s, t in counts.T.tolist()], dtype=np.int64)


@_acyclic
def _weight_batches(batches: Iterator[pa.RecordBatch], head, gains) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in _texts(batch):
            words = words_of(text)
            buckets = head.value.buckets(words)
            rows.append((len(words), len(buckets), int(gains.value[buckets].sum()) // max(1, len(buckets))))
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)],
                                         names=["doc_id", "n_words", "n_features", "weight"])


def _noise(doc_id: Column) -> Column:
    """1,000 times standard Gumbel noise, rounded down, fixed by ``doc_id``."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def target_resample(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row; ``rank`` counts the drawn documents from 1, others have none.

    ``percent`` of the documents with at least ``LEAST_WORDS`` words are drawn from among these.
    """
    sc = documents.sparkSession.sparkContext
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    wanted = target.select(F.col("text").cast("string").alias("text"))
    head = sc.broadcast(frequent_features(docs.select("text")))
    gains = sc.broadcast(bucket_gains(docs, wanted, head))
    weighed = docs.mapInArrow(lambda b: _weight_batches(b, head, gains), "doc_id long, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"))).withColumn("short", F.col("n_words") < LEAST_WORDS)
    # Long enough documents come first, so their numbers are their ranks.
    ranked = ordered_numbers(stored(scored, "target-scores"), [], ["short", F.desc("score"), "doc_id"], "number")
    drawn = ranked.where("not short").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("number") < drawn, F.col("number") + 1).alias("rank"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they read like the benchmark's texts."""
    return target_resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
