"""Pack tokenized documents into as few fixed-length training sequences as possible.

Each document's token ids end with an end-of-text id.  Documents longer than a
sequence are cut into full sequences and a shorter last piece; all others stay
whole.

Only the histogram of piece lengths, at most one number for each length,
reaches the driver.  Patterns of two to four lengths that fill a sequence
exactly are enumerated, their repeat counts fitted to the histogram by
non-negative least squares and rounded down, and what remains is packed by
best-fit decreasing, many equal pieces at a time.  The resulting plan says
which numbered pieces of each length go to which sequences and offsets.

Nulls and odd rows: a null text is empty and becomes the end-of-text id alone.
Repeated rows are packed as often as they occur; a null ``doc_id`` is allowed.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import if_small, numbered, read_table, stored

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
CACHED_WORDS = 100_000
#: A task holds the ids of about so many tokens before it hands them on.
HELD_TOKENS = 1 << 19
VOCABULARY = "word_bpe_49k.json"
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: Words whose letters normalising leaves alone, with one point or comma at most behind them.
PLAIN_WORD = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,]?)")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write a byte as its Latin-1 character, or from U+0100 on if that isn't printable."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of whole texts for a vocabulary whose tokens never span a space.

    Words recur, so each distinct one is tokenized once and remembered, as are its
    letters without case and punctuation; the memory holds a bounded number of them.
    """

    def __init__(self, vocabulary_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.letters = _byte_letters()
        self.forget()

    def forget(self) -> None:
        self.ids: dict[str, bytes] = {"": b""}
        self.letter_ids: dict[str, bytes] = {"": b""}

    def _of_letters(self, word: str) -> bytes:
        word = word.lower()
        found = self.letter_ids.get(word)
        if found is None:
            written = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            tokens = self.tokenizer.model.tokenize(written)
            found = self.letter_ids[word] = array("I", [t.id for t in tokens]).tobytes()
        return found

    def _learn(self, words: list[str]) -> None:
        mixed = []
        for w in words:
            plain = PLAIN_WORD.fullmatch(w)
            if plain:
                self.ids[w] = self._of_letters(plain[1]) + self._of_letters(plain[2])
            else:
                mixed.append(w)
        for w, e in zip(mixed, self.tokenizer.encode_batch_fast(mixed, add_special_tokens=False)):
            self.ids[w] = np.array(e.ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.ids)
        if new:
            if len(self.ids) > CACHED_WORDS:
                self.forget()
                new = set(words) - {""}
            self._learn(list(new))
        return b"".join(map(self.ids.__getitem__, words))


_tokenizers: dict[int, WordTokenizer] = {}


def _piece_batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    *columns, ids = list(zip(*rows)) or [[]] * 6
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    arrays = [pa.array(c, t) for c, t in zip(columns, types)]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    if with_ids:
        offsets = pa.array(np.cumsum([0, *(len(x) // 4 for x in ids)]), pa.int32())
        arrays.append(pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())))
        names.append("ids")
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _piece_batches(batches: Iterator[pa.RecordBatch], vocabulary, length: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    json_text = vocabulary.value
    key = zlib.crc32(json_text.encode())
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(json_text)
    tokenizer = _tokenizers[key]
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    rows: list[tuple] = []
    held = 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            tokens = tokenizer.encode(text.as_py() or "") + end
            for k, at in enumerate(range(0, len(tokens), 4 * length)):
                part = tokens[at:at + 4 * length]
                rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else b""))
                held += len(part) // 4
                if held >= HELD_TOKENS:
                    yield _piece_batch(rows, with_ids)
                    rows, held = [], 0
    yield _piece_batch(rows, with_ids)
    # The worker lives on and may serve other jobs.
    tokenizer.forget()


def token_pieces(documents: DataFrame, vocabulary_path: str, length: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` tokens: doc_id, piece, start, length, ids_crc32 and, if asked for, the ids."""
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(lambda batches: _piece_batches(batches, vocabulary, length, with_ids),
                           PIECE_SCHEMA + (", ids array<int>" if with_ids else ""))


def _exact_patterns(counts: np.ndarray, length: int, limit: int = 60_000) -> np.ndarray:
    """Patterns of two to four present lengths that sum to ``length``, as rows padded with 0."""
    present = np.flatnonzero(counts)
    present = present[(present > 0) & (present < length)]
    have = np.zeros(length + 1, dtype=bool)
    have[present] = True
    two = present[(present * 2 <= length) & have[length - present]]
    found = [np.stack([length - two, two, 0 * two, 0 * two], axis=1)]
    # For three and four parts, one or two freely chosen parts are completed by those that fit, on an even grid.
    grid = present[:: max(1, len(present) // 256)] if len(present) else present
    a, b = (x.ravel() for x in np.meshgrid(present, grid))
    c = length - a - b
    ok = (a >= b) & (c > 0) & (c <= b)
    a, b, c = a[ok], b[ok], c[ok]
    ok = have[c]
    found.append(np.stack([a[ok], b[ok], c[ok], 0 * c[ok]], axis=1))
    small = grid[grid * 4 <= length][::4]
    for d in small.tolist():
        a, b = (x.ravel() for x in np.meshgrid(grid[::2], grid[::4]))
        c = length - a - b - d
        ok = (a >= b) & (b >= c) & (c >= d)
        a, b, c = a[ok], b[ok], c[ok]
        ok = have[c]
        found.append(np.stack([a[ok], b[ok], c[ok], np.full(ok.sum(), d)], axis=1))
    rows = np.concatenate(found)
    return rows[:: max(1, -(-len(rows) // limit))]


def _fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: repeats whose lengths add up to ``counts`` as nearly as possible."""
    wanted = counts.astype(float).copy()
    wanted[0] = 0
    inside = patterns > 0

    def gathered(per_length: np.ndarray) -> np.ndarray:
        return (per_length[patterns] * inside).sum(axis=1)

    x = np.full(len(patterns), wanted.sum() / max(1, inside.sum()))
    aim = gathered(wanted)
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(wanted))
        made[0] = 0
        x *= aim / np.maximum(gathered(made), 1e-12)
    return x


def plan_packing(counts: np.ndarray, length: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """(pattern of lengths, number of sequences) pairs that hold exactly ``counts[n]`` pieces of each length n."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    if left[length]:
        plan.append(((length,), int(left[length])))
        left[length] = 0
    patterns = _exact_patterns(left, length)
    if len(patterns):
        repeats = np.floor(_fit_repeats(patterns, left)).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable").tolist():
            if repeats[k] <= 0:
                break
            parts = patterns[k][patterns[k] > 0]
            sizes, times = np.unique(parts, return_counts=True)
            n = int(min(repeats[k], (left[sizes] // times).min()))
            if n > 0:
                left[sizes] -= n * times
                plan.append((tuple(parts.tolist()), n))
    # Best fit for the rest: open sequences of one kind are filled together.
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for size in range(length - 1, 0, -1):
        n = int(left[size])
        for room in range(size, length):
            while n and open_by_room.get(room):
                pattern, have = open_by_room[room].pop()
                used = min(n, have)
                if have > used:
                    open_by_room[room].append((pattern, have - used))
                open_by_room[room - size].append((pattern + (size,), used))
                n -= used
            if not n:
                break
        while n:
            each = min(n, length // size)
            used = n // each
            open_by_room[length - each * size].append(((size,) * each, used))
            n -= used * each
    return plan + [x for kinds in open_by_room.values() for x in kinds]


def place_pieces(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces`` (doc_id, piece, length, ids_crc32, ...)."""
    counts = np.zeros(length + 1, dtype=np.int64)
    for r in pieces.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    rows, used, first = [], np.zeros(length + 1, dtype=np.int64), 0
    for pattern, n in plan_packing(counts, length):
        offset = 0
        for size in pattern:
            rows.append((size, int(used[size]), int(used[size]) + n, first, offset))
            used[size] += n
            offset += size
        first += n
    plan = pieces.sparkSession.createDataFrame(
        rows, "plan_length long, rank_from long, rank_to long, first_sequence long, offset long")
    ranked = numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "_rank")
    return ranked.join(F.broadcast(plan), (F.col("length") == F.col("plan_length")) & (
        F.col("_rank") >= F.col("rank_from")) & (F.col("_rank") < F.col("rank_to"))).select(
        *pieces.columns, (F.col("first_sequence") + F.col("_rank") - F.col("rank_from")).alias("sequence_id"), "offset")


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary's path in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_sequences(documents: DataFrame, vocabulary_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The training sequences themselves: sequence_id, n_tokens, ids, and the doc_ids in order of their pieces."""
    pieces = stored(token_pieces(documents, vocabulary_path, length, with_ids=True).withColumn(
        "piece_key", F.monotonically_increasing_id()), "token-pieces")
    placed = stored(place_pieces(pieces.drop("ids"), length).select("piece_key", "sequence_id", "offset"), "placed")
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.join(if_small(placed), "piece_key").groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")).select(
        "sequence_id", F.size("ids").alias("n_tokens"), "ids", "doc_ids")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its token ids."""
    pieces = stored(token_pieces(read_table(spark, sf_dir, "documents"), vocabulary_file()), "token-pieces")
    return place_pieces(pieces)
