"""Score texts with a log-bilinear language model learned from the corpus.

A token is a word (A-Z as a-z) or the end of a text.  The most frequent words and
the end are classes of their own; every other word belongs to one of 48 classes by
its last two bytes.  The model predicts a token's class from the two before it:
their vectors, each through its position's matrix, add up to a prediction that is
compared with every class's target vector.  Matrix products give the normalising
sum of every context.  Within a class a word has its share of the training tokens,
plus one, and an unknown word the share of a single one, so all probabilities of a
context add up to 1.

The model learns from every training token.  Class triples are counted over all
training texts; each step of the training takes the exact slope of their
log-likelihood, added up over the counts in tasks, so that one process only moves the
vectors.  The model grows with the corpus: of N training tokens, it has vectors for
the ``12 * N ** (1/5)`` most frequent words.

Word counts are as large as the corpus's vocabulary.  At most ``FREQUENT`` words,
the most frequent ones, go to every task; rarer words meet their counts in a
join, which therefore has no hot keys.

Nulls and odd rows: a null text is empty and consists of its end.  Rows with a
null ``doc_id`` belong to the training texts.  Repeated rows count and are
scored as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import kth_largest, read_table, stored
from tickerlake.llm.words import hash_words, text_slices, word_endings

ENDINGS = 48
END_CLASS = ENDINGS
FIRST_OWN = ENDINGS + 1
FREQUENT = 1 << 17
WIDTH = 32
#: So few different triples are counted out to one process, which then learns faster than tasks would.
GATHERED_TRIPLES = 1 << 19
#: Slopes are added up as whole numbers of this size, so that their order does not matter.
SLOPE_UNIT = 2.0 ** -16
HELD_OUT_FOLD, FOLDS = 2, 7


def own_words(tokens: int) -> int:
    """How many words get a vector of their own, for a number of training tokens."""
    return int(12 * tokens ** 0.2)


def _ending_class(endings: np.ndarray) -> np.ndarray:
    return (endings * 40_503 >> 4) % ENDINGS


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, classes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, raw, offsets in text_slices(batch.column("text")):
            words.append(hash_words(raw, offsets)[0])
            classes.append(_ending_class(word_endings(raw, offsets)))
        found, first, n = np.unique(np.concatenate(words), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.concatenate(classes)[first], pa.int32()),
                                          pa.array(n, pa.int64())], names=["word", "ending_class", "n"])


class Vocabulary:
    """The frequent words' counts and classes, for use in tasks."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, own: int):
        order = np.argsort(words.view(np.uint64))
        self.words = np.append(words.view(np.uint64)[order], np.uint64(0xFFFFFFFFFFFFFFFF))
        self.log_counts = np.append(np.log10(counts[order] + 1), 0)
        self.own = np.full(len(self.words), -1)
        ranked = np.lexsort((self.words[:-1], -counts[order]))[:own]
        self.own[ranked] = FIRST_OWN + np.arange(len(ranked))
        self.classes = FIRST_OWN + len(ranked)

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is frequent, its log10(count + 1) if so, and its class."""
        at = np.searchsorted(self.words[:-1], words)
        known = self.words[at] == words
        own = np.where(known, self.own[at], -1)
        return known, np.where(known, self.log_counts[at], 0), np.where(own >= 0, own, _ending_class(endings))


def _class_sequence(classes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Classes of a slice's tokens, ends included, with those one and two before; and each token's text."""
    texts = len(offsets) - 1
    tokens = np.insert(classes, offsets[1:], END_CLASS)
    starts = offsets[:-1] + np.arange(texts)
    owner = np.repeat(np.arange(texts), np.diff(offsets) + 1)
    place = np.arange(len(tokens)) - starts[owner]
    near = np.where(place > 0, np.roll(tokens, 1), END_CLASS)
    far = np.where(place > 1, np.roll(tokens, 2), END_CLASS)
    return far, near, tokens, owner


def _triple_batches(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    size = vocabulary.value.classes
    for batch in batches:
        found, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, raw, offsets in text_slices(batch.column("text")):
            words, ends = hash_words(raw, offsets)
            far, near, tokens, _ = _class_sequence(vocabulary.value.look_up(words, word_endings(raw, offsets))[2], ends)
            triples, n = np.unique((far * size + near) * size + tokens, return_counts=True)
            found.append(triples)
            counts.append(n)
        triples, at = np.unique(np.concatenate(found), return_inverse=True)
        n = np.bincount(at, np.concatenate(counts), len(triples)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(triples // size), pa.array(triples), pa.array(n)], names=["context", "triple", "n"])


class LogBilinear:
    """Vectors of all classes, and the normalising sum of each pair of classes as a context."""

    def __init__(self, far: np.ndarray, near: np.ndarray, target: np.ndarray, bias: np.ndarray):
        self.far, self.near = far.astype(np.float32), near.astype(np.float32)
        self.target, self.bias = target.astype(np.float32), bias.astype(np.float32)
        self.log_sums = np.empty((len(bias), len(bias)), np.float32)
        for i, vector in enumerate(self.far):
            scores = (vector + self.near) @ self.target.T + self.bias
            most = scores.max(axis=1)
            self.log_sums[i] = most + np.log(np.exp(scores - most[:, None]).sum(axis=1))

    def log10(self, far: np.ndarray, near: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """The log10 probability of each token's class after the two classes before it."""
        scores = np.einsum("ij,ij->i", self.far[far] + self.near[near], self.target[tokens]) + self.bias[tokens]
        return (scores - self.log_sums[far, near]).astype(np.float64) / np.log(10)


def triple_slopes(vectors: np.ndarray, triples: np.ndarray, counts: np.ndarray, block: int = 1_024) -> np.ndarray:
    """How the log-likelihood of counted triples, in ascending order, rises with each class's vectors.

    A class's row holds its vector two places before, one place before and as the target, and its bias.
    """
    classes = len(vectors)
    far, near, target, bias = np.split(vectors, [WIDTH, 2 * WIDTH, 3 * WIDTH], axis=1)
    slopes = np.zeros(vectors.shape)
    contexts, starts = np.unique(triples // classes, return_index=True)
    starts = np.append(starts, len(triples))
    for i in range(0, len(contexts), block):
        first, second = contexts[i:i + block] // classes, contexts[i:i + block] % classes
        edges = starts[i:i + block + 1]
        here, owner = slice(edges[0], edges[-1]), np.repeat(np.arange(len(first)), np.diff(edges))
        predicted = far[first] + near[second]
        excess = predicted @ target.T + bias[:, 0]
        np.exp(excess - excess.max(axis=1, keepdims=True), out=excess)
        # What was counted, less what the model expects for as many tokens in that context.
        excess *= (-np.bincount(owner, counts[here]) / excess.sum(axis=1)).astype(excess.dtype)[:, None]
        excess[owner, triples[here] % classes] += counts[here]
        back = excess @ target
        np.add.at(slopes[:, :WIDTH], first, back)
        np.add.at(slopes[:, WIDTH:2 * WIDTH], second, back)
        slopes[:, 2 * WIDTH:3 * WIDTH] += excess.T @ predicted
        slopes[:, 3 * WIDTH] += excess.sum(axis=0)
    return slopes


def _fit(seen: np.ndarray, slopes_at: Callable[[np.ndarray], np.ndarray], steps: int = 40, rate: float = 0.1, seed: int = 11) -> LogBilinear:
    """Climb the log-likelihood of all triples; ``seen`` counts each class as a target, ``slopes_at`` gives the slopes."""
    rng = np.random.default_rng(seed)
    classes, total = len(seen), seen.sum()
    values = {"context": rng.normal(0, 0.1, (classes, WIDTH)), "target": rng.normal(0, 0.1, (classes, WIDTH)),
              "near": np.eye(WIDTH), "far": np.eye(WIDTH) * 0.5, "bias": np.log((seen + 1.0) / (total + classes))[:, None]}
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in values.items()}

    def vectors() -> list[np.ndarray]:
        return [values["context"] @ values["far"], values["context"] @ values["near"], values["target"], values["bias"]]

    for step in range(1, steps + 1 if total else 1):
        slopes = slopes_at(np.hstack(vectors()).astype(np.float32)) / total
        far, near, target, bias = np.split(slopes, [WIDTH, 2 * WIDTH, 3 * WIDTH], axis=1)
        parts = {"target": target, "bias": bias, "context": far @ values["far"].T + near @ values["near"].T,
                 "near": values["context"].T @ near, "far": values["context"].T @ far}
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, slope in parts.items():
            m, v = moments[k]
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            values[k] += pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    far, near, target, bias = vectors()
    return LogBilinear(far, near, target, bias[:, 0])


def train_log_bilinear(triples: np.ndarray, counts: np.ndarray, classes: int) -> LogBilinear:
    """Learn from different class triples, in ascending order, and how often each occurs."""
    return _fit(np.bincount(triples % classes, counts, classes), lambda vectors: triple_slopes(vectors, triples, counts))


def _slope_batches(batches: Iterator[pa.RecordBatch], vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    slopes = np.zeros(vectors.shape)
    for batch in batches:
        slopes += triple_slopes(vectors, batch.column("triple").to_numpy(), batch.column("n").to_numpy())
    units = np.rint(slopes / SLOPE_UNIT).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(units))), *map(pa.array, np.ascontiguousarray(units.T))],
                                     names=["class", *(f"s{i}" for i in range(units.shape[1]))])


def table_slopes(triples: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Like :func:`triple_slopes`, from a table (triple, n) of any size."""
    columns = [f"s{i}" for i in range(vectors.shape[1])]
    sums = triples.select("triple", "n").sortWithinPartitions("triple").mapInArrow(
        lambda b: _slope_batches(b, vectors), ", ".join(f"{c} long" for c in ["class", *columns])) \
        .groupBy("class").agg(*[F.sum(c).alias(c) for c in columns]).toArrow().to_pandas().sort_values("class")
    return sums[columns].to_numpy(np.float64) * SLOPE_UNIT


def train_on_table(triples: DataFrame, classes: int) -> LogBilinear:
    """Like :func:`train_log_bilinear`, from a stored table (triple, n) of any size."""
    if triples.count() <= GATHERED_TRIPLES:
        few = triples.select("triple", "n").toArrow().to_pandas().sort_values("triple")
        return train_log_bilinear(few["triple"].to_numpy(np.int64), few["n"].to_numpy(np.int64), classes)
    seen = np.zeros(classes)
    for r in triples.groupBy((F.col("triple") % classes).alias("class")).agg(F.sum("n").alias("n")).collect():
        seen[r["class"]] = r.n
    return _fit(seen, lambda vectors: table_slopes(triples, vectors))


def _score_batches(batches: Iterator[pa.RecordBatch], vocabulary, model) -> Iterator[pa.RecordBatch]:
    classifier, class_logs, log_total, log_end = model.value
    for batch in batches:
        n = batch.num_rows
        out = {k: np.zeros(n) for k in ("n_tokens", "n_frequent", "base", "model")}
        rare, sizes = [np.zeros(0, np.uint64)], []
        for first, raw, offsets in text_slices(batch.column("text")):
            words, ends = hash_words(raw, offsets)
            known, logs, classes = vocabulary.value.look_up(words, word_endings(raw, offsets))
            far, near, tokens, owner = _class_sequence(classes, ends)
            texts = len(offsets) - 1
            here, of_word = slice(first, first + texts), np.repeat(np.arange(texts), np.diff(ends))
            out["n_tokens"][here] = np.diff(ends) + 1
            out["n_frequent"][here] = np.bincount(of_word, known, texts)
            out["base"][here] = np.bincount(of_word, logs - log_total, texts) + log_end - log_total
            within = np.where(classes >= FIRST_OWN, 0, logs - class_logs[np.minimum(classes, ENDINGS - 1)])
            out["model"][here] = np.bincount(owner, classifier.log10(far, near, tokens), texts) + np.bincount(of_word, within, texts)
            rare.append(words[~known])
            sizes.append(np.bincount(of_word[~known], minlength=texts))
        cuts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1)
        rare_words = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate(rare).view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("held_out"), *map(pa.array, out.values()), rare_words],
            names=["doc_id", "held_out", *out, "rare"])


def score_texts(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score (word frequencies) and score (the model's)."""
    sc = documents.sparkSession.sparkContext
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            F.coalesce(fold == HELD_OUT_FOLD, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out").select("doc_id", "text")
    words = stored(training.mapInArrow(_count_batches, "word long, ending_class int, n long").groupBy("word").agg(
        F.first("ending_class").alias("ending_class"), F.sum("n").alias("n")), "word-counts")
    totals = words.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    texts = training.count()
    train_tokens, distinct = (totals.tokens or 0) + texts, totals.words + (texts > 0)
    least = kth_largest(words, "n", FREQUENT + 1) if totals.words > FREQUENT else 0
    frequent = words.where(F.col("n") > least).toArrow().to_pandas()
    vocabulary = sc.broadcast(Vocabulary(frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64),
                                         own_words(train_tokens)))
    # All triples of a context lie together, so that its normalising sum is taken once a step.
    triples = stored(training.select("text").mapInArrow(lambda b: _triple_batches(b, vocabulary), "context long, triple long, n long")
                     .repartition("context").groupBy("context", "triple").agg(F.sum("n").alias("n"))
                     .select("triple", "n"), "class-triples")
    classifier = train_on_table(triples, vocabulary.value.classes)
    # A class's mass is that of its words' counts, each plus one, and one for unknown words.
    mass = np.ones(ENDINGS)
    for r in words.groupBy("ending_class").agg(F.sum(F.col("n") + 1).alias("mass")).collect():
        mass[r.ending_class] += r.mass
    own = vocabulary.value.own[:-1] >= 0
    alone = dict(zip(vocabulary.value.words[:-1][own].view(np.int64).tolist(), vocabulary.value.own[:-1][own].tolist()))
    for word, ending_class, n in frequent[["word", "ending_class", "n"]].itertuples(index=False):
        if word in alone:
            mass[ending_class] -= n + 1
    model = sc.broadcast((classifier, np.log10(mass), np.log10(train_tokens + distinct + 1), np.log10(texts + 1)))
    scored = stored(docs.mapInArrow(
        lambda b: _score_batches(b, vocabulary, model), "doc_id long, held_out boolean, n_tokens double, n_frequent double, "
        "base double, model double, rare array<long>").withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words.where(F.col("n") <= least).select("word", "n"), "word") \
        .groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", F.col("n_tokens").cast("long").alias("n_tokens"),
        (F.col("n_frequent") + zero(F.col("n_rare")) + int(texts > 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + zero(F.col("log_rare"))).alias("base_score"),
        (F.col("model") + zero(F.col("log_rare"))).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return score_texts(read_table(spark, sf_dir, "documents"))
