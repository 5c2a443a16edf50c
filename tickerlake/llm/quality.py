"""Choose documents that read like a target corpus, by importance resampling.

Documents are bags of hashed one- and two-word n-grams.  The target model is
fitted on documents labelled good, the raw model on all documents; a document's
weight is the mean log-likelihood ratio of its n-grams times ``SPAN``, so long
and short documents count alike.  Gumbel noise, fixed by ``doc_id``, is added
and the ``k`` largest are taken, which samples without replacement in
proportion to the weights' exponentials.  ``k`` is the number of documents whose
weight reaches that of all but ``MISSED`` of the good examples.

Insults are rare words that such means hide.  A phrase of one or two words is an
insult if it occurs almost only in documents labelled toxic, by more than chance
allows.  A document is never taken if it holds more insults than a clean text of
its length would by chance, going by the non-toxic examples.  Phrases are told apart by
64-bit hashes, without case and punctuation, and near copies of a toxic document
count once for each different surroundings of the phrase.

The models are fitted on all documents; of the labels at most
``LABELLED_DOCUMENTS``, chosen by a hash of ``doc_id``, are used, which bounds
what every task receives.  A model is a count for each of 65,536 buckets.

Nulls and odd rows: a text without words has weight 0 and is judged like any
other.  Rows with a null ``doc_id`` can't be sampled by it: ``resample`` leaves
them out and ``keep_quality`` keeps them.  Without good examples everything is
taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import if_small, kth_largest, read_table, stored
from tickerlake.llm.words import hash_words, mix64, text_slices

BUCKETS = 1 << 16
LABELLED_DOCUMENTS = 100_000
COUNTING_TASKS = 8
SPAN = 256.0
MISSED = 0.005
CHANCE = 1e-7
EXCLUSIVE = 20.0
FALSE_ALARMS = 0.05
GOOD, ALL = 0, 1


def _grams(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a slice's one- and two-word n-grams, and each one's text number."""
    words, ends = hash_words(raw, offsets)
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    pairs = mix64(words[:-1] * np.uint64(3) + words[1:]) if len(words) > 1 else words[:0]
    inside = owner[:-1] == owner[1:] if len(words) > 1 else np.zeros(0, bool)
    grams = np.concatenate([words, pairs[inside]]) >> np.uint64(48)
    return grams.astype(np.int64), np.concatenate([owner, owner[:-1][inside] if len(words) > 1 else owner[:0]])


def _label(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).fill_null(-1).to_numpy(zero_copy_only=False)


def _is_good(batch: pa.RecordBatch) -> np.ndarray:
    return (_label(batch, "quality") == 1) & (_label(batch, "toxic") != 1)


def _phrases(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words without case and punctuation, of the pairs that begin with them, and each word's text number.

    The last word of a text begins no pair; its pair is 0.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}]+", " ")
    _, raw, offsets = next(text_slices(plain, limit=1 << 62))
    words, ends = hash_words(raw, offsets)
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    pairs = np.zeros_like(words)
    pairs[:-1] = np.where(owner[:-1] == owner[1:], mix64(words[:-1] * np.uint64(3) + words[1:]), np.uint64(0))
    return words, pairs, owner


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _toxic_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct phrases, with the words around one place of each."""
    for batch in batches:
        for first, _, offsets in text_slices(batch.column("text")):
            words, pairs, owner = _phrases(batch.column("text").slice(first, len(offsets) - 1))
            if not len(words):
                continue
            at = np.arange(len(words))
            beside = lambda i: np.where(owner[np.clip(i, 0, len(words) - 1)] == owner, words[np.clip(i, 0, len(words) - 1)], 0)
            before = mix64(beside(at - 1) * np.uint64(5) + np.uint64(1))
            around = np.concatenate([before + beside(at + 1), before + beside(at + 2)])
            phrases, owners = np.concatenate([words, pairs]), np.concatenate([owner, owner])
            _, one = np.unique(mix64(phrases + mix64(owners.astype(np.uint64) + np.uint64(1))), return_index=True)
            one = one[phrases[one] != 0]
            yield pa.RecordBatch.from_arrays([pa.array(phrases[one].view(np.int64)), pa.array(around[one].view(np.int64))],
                                             names=["phrase", "around"])


def _harmless_batches(batches: Iterator[pa.RecordBatch], suspects) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each suspected phrase occurs."""
    suspected = suspects.value
    counts = np.zeros(len(suspected), dtype=np.int64)
    for batch in batches:
        for first, _, offsets in text_slices(batch.column("text")):
            words, pairs, owner = _phrases(batch.column("text").slice(first, len(offsets) - 1))
            phrases, owners = np.concatenate([words, pairs]), np.concatenate([owner, owner])
            met = _is_in(phrases, suspected)
            which = np.unique(owners[met] * len(suspected) + np.searchsorted(suspected, phrases[met])) % max(1, len(suspected))
            counts += np.bincount(which, minlength=len(suspected))
    met = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(suspected[met].view(np.int64)), pa.array(counts[met])], names=["phrase", "n"])


def _insults(labelled: DataFrame) -> np.ndarray:
    """Hashes of the phrases that are almost exclusive to toxic examples, in order.

    Phrases are counted in ``COUNTING_TASKS`` tasks, as each sends a count for every suspected one.
    """
    labelled = stored(labelled.where("toxic in (0, 1)").select("text", "toxic"), "labelled-texts")
    size = {r.toxic: (r.texts, r.length) for r in labelled.groupBy("toxic").agg(
        F.count(F.lit(1)).alias("texts"), F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("length")).collect()}
    (n_toxic, toxic_length), (n_harmless, harmless_length) = size.get(1, (0, 0)), size.get(0, (0, 0))
    if not toxic_length or not harmless_length:
        return np.zeros(0, np.uint64)
    by_chance = toxic_length / (toxic_length + harmless_length)
    least = int(np.ceil(np.log(CHANCE) / np.log(by_chance)))
    found = labelled.where("toxic = 1").mapInArrow(_toxic_batches, "phrase long, around long").distinct() \
        .groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).toPandas()
    phrases = found["phrase"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(phrases)
    phrases, toxic = phrases[order], found["n"].to_numpy(np.float64)[order]
    suspects = labelled.sparkSession.sparkContext.broadcast(phrases)
    met = labelled.where("toxic = 0").repartition(COUNTING_TASKS).mapInArrow(
        lambda batches: _harmless_batches(batches, suspects), "phrase long, n long") \
        .groupBy("phrase").agg(F.sum("n").alias("n")).toPandas()
    harmless = np.zeros(len(phrases))
    harmless[np.searchsorted(phrases, met["phrase"].to_numpy(np.int64).view(np.uint64))] = met["n"]
    share = toxic / (toxic + harmless)
    surprise = toxic * np.log(share / by_chance) + harmless * np.log(np.maximum(1 - share, 1e-300) / (1 - by_chance))
    return phrases[(toxic / n_toxic >= EXCLUSIVE * harmless / n_harmless) & (surprise >= -np.log(CHANCE))]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each model and bucket that a task met."""
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        good = _is_good(batch)
        for first, raw, offsets in text_slices(batch.column("text")):
            grams, owner = _grams(raw, offsets)
            counts[ALL] += np.bincount(grams, minlength=BUCKETS)
            counts[GOOD] += np.bincount(grams[good[first + owner]], minlength=BUCKETS)
    kind, bucket = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(kind, pa.int32()), pa.array(bucket, pa.int32()), pa.array(counts[kind, bucket])],
                                     names=["kind", "bucket", "n"])


def _model(counts: np.ndarray) -> np.ndarray:
    """Two target-to-raw log ratios for each bucket.

    The second ratio is for the target examples themselves and leaves one
    occurrence out, so that they score like documents the model hasn't seen.
    """
    share = (counts + 1) / (counts.sum(axis=1, keepdims=True) + BUCKETS)
    ratio = np.log(share[GOOD] / share[ALL])
    without_one = ratio + np.log(np.maximum(counts[GOOD], 1) / (counts[GOOD] + 1))
    return np.stack([ratio, without_one]).astype(np.float32)


def _score_batches(batches: Iterator[pa.RecordBatch], models) -> Iterator[pa.RecordBatch]:
    ratio, insults = models.value
    for batch in batches:
        example = _is_good(batch).astype(np.int64)
        weight, insulting = np.zeros(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
        length = np.zeros(batch.num_rows, dtype=np.int64)
        for first, raw, offsets in text_slices(batch.column("text")):
            grams, owner = _grams(raw, offsets)
            n = len(offsets) - 1
            size = np.maximum(np.bincount(owner, minlength=n), 1)
            weight[first:first + n] = SPAN * np.bincount(owner, ratio[example[first + owner], grams], n) / size
            words, pairs, owner = _phrases(batch.column("text").slice(first, n))
            insult = _is_in(words, insults)
            alone = _is_in(pairs, insults) & ~insult
            alone[:-1] &= ~insult[1:]
            length[first:first + n] = np.bincount(owner, minlength=n)
            insulting[first:first + n] = np.bincount(owner[insult | alone], minlength=n)
        labels = [batch.column(c) for c in ("doc_id", "quality", "toxic")]
        yield pa.RecordBatch.from_arrays([*labels, pa.array(weight), pa.array(insulting), pa.array(length)],
                                         names=["doc_id", "quality", "toxic", "weight", "insults", "words"])


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, quality, toxic, weight, insults, words) for every row; the labels are null where there are none."""
    chosen = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"),
                                                                    F.max("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)
    chosen = F.broadcast(stored(chosen, "labels"))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labelled = docs.join(chosen, "doc_id", "left").select("doc_id", "text", "quality", "toxic")
    counted = labelled.mapInArrow(
        _count_batches, "kind int, bucket int, n long").groupBy("kind", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, BUCKETS))
    counts[counted["kind"], counted["bucket"]] = counted["n"]
    models = documents.sparkSession.sparkContext.broadcast((_model(counts), _insults(labelled)))
    return stored(labelled.mapInArrow(lambda batches: _score_batches(batches, models),
                                      "doc_id long, quality int, toxic int, weight double, insults long, words long"), "quality-scores")


def _is_decent(scores: DataFrame) -> Column:
    """Whether a clean text of the document's length would hold as many insults with a probability of ``FALSE_ALARMS``.

    Insults in clean texts are taken as Poisson distributed, at their rate in
    the non-toxic examples; Stirling's formula stands for the factorial.
    """
    clean = scores.where("toxic = 0").agg(F.sum("insults").alias("insults"), F.sum("words").alias("words")).first()
    expected = F.greatest(F.col("words") * ((clean.insults or 0) / (clean.words or 1)), F.lit(1e-300))
    n = F.col("insults")
    surprise = n * F.log(n / expected) - n + expected + F.log(2 * np.pi * n) / 2
    return F.when(n <= expected, True).when(n > 0, surprise < -float(np.log(FALSE_ALARMS))).otherwise(True)


def resample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, weight, taken) for every document with a ``doc_id``."""
    scores = score_documents(documents, labels).where("doc_id is not null")
    good = scores.where("quality = 1 and coalesce(toxic, 0) != 1")
    n_good = good.count()
    if not n_good:
        return scores.select("doc_id", "weight", F.lit(True).alias("taken"))
    decent = _is_decent(scores)
    least = kth_largest(good, "weight", n_good - int(MISSED * n_good))
    k = scores.where(decent & (F.col("weight") >= least)).count()
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = stored(scores.select("doc_id", "weight", decent.alias("decent"),
                                 (F.col("weight") - F.log(-F.log(uniform))).alias("key")), "sampling-keys")
    last = kth_largest(keyed.where("decent"), "key", k)
    return keyed.select("doc_id", "weight", (F.col("decent") & (F.col("key") >= last)).alias("taken"))


def keep_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without the rows that resampling does not take."""
    rejected = stored(resample(documents, labels).where("not taken").select("doc_id").distinct(), "rejected")
    return documents.join(if_small(rejected), "doc_id", "left_anti").select(*documents.columns)


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that resampling takes, with their weights."""
    return resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")) \
        .where("taken").select("doc_id", "weight")
