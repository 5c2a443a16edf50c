"""Remove passages of 50 bytes or more that an earlier document already has.

All 50-byte windows of the corpus have to be sorted, equal ones together, to see
which document holds each first.  Only as much is sorted as that takes, most
significant digit first:

* The leading digit of a window is its anchor: the 24-byte string in it with the
  least hash.  Equal windows have equal anchors at equal places, and neighbouring
  windows mostly share theirs, so a run of windows is sorted as one element.
  Anchors that occur in one document only are done after this pass.
* The second digit is the run's whole text.  A run that an earlier document has
  too is repeated with all its windows.
* A window has 13 bytes or more before its anchor or after it.  Runs of one anchor
  that differ can only share windows if they agree on one of these sides.  Where
  they do, as at the ends of copied passages, the first holders' single windows
  are sorted by all 50 bytes.

Each pass ships only digits, sixteen bytes for a run or a window, and
sorts them by ranges of their hashes.  Documents are dealt into groups of a few
megabytes, and a range sends each group one row of answers.  Answers keep the
order of the text, so that a document can match them with what it finds again in
itself.  Texts are compared by hashes of 64 bits, those of runs beside their anchor's.

Nulls and odd rows: a null text is empty.  Rows that share a ``doc_id`` are parts
of one document and repeat nothing of each other.  Rows with a null ``doc_id``
are neither searched nor changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.frames import read_table, stored
from tickerlake.llm.words import mix64, powers, text_slices

WINDOW = 50
ANCHOR = 24
SIDE = (WINDOW - ANCHOR) // 2
RANGE_BYTES = 12 << 20
_LOW = np.uint64(0xFFFFFFFF)
GROUP_BYTES = 4 << 20
REPEATED, UNSURE = 1, 2

_VALUES = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE_BITS = 28


class Runs:
    """The runs of windows with a common anchor in a slice of whole texts."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray):
        n = len(raw)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[raw] * powers(_BASE, n), dtype=np.uint64)])
        self.inverse = powers(_INVERSE, n + 1)
        self.first = self.last = self.text = np.zeros(0, np.int64)
        self.anchor = self.content = np.zeros(0, np.uint64)
        self.sides = np.zeros(0, np.uint32)
        if n < WINDOW:
            return
        starts = np.arange(n - ANCHOR + 1)
        anchors = self.hashes(starts, starts + ANCHOR)
        least = (anchors >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | starts.astype(np.uint64)
        span, width = WINDOW - ANCHOR + 1, 1
        while width * 2 <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if span > width:
            least = np.minimum(least[:width - span], least[span - width:])
        whole = np.ones(len(least), dtype=bool)
        for edge in offsets[1:-1].tolist():
            whole[max(0, edge - WINDOW + 1):edge] = False
        at = np.flatnonzero(whole)
        if not len(at):
            return
        chosen = least[at]
        cuts = np.flatnonzero(chosen[1:] != chosen[:-1]) + 1
        heads = np.concatenate([[0], cuts])
        self.first, self.last = at[heads], at[np.concatenate([cuts, [len(at)]]) - 1]
        place = (chosen[heads] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        self.text = np.searchsorted(offsets, self.first, side="right") - 1
        self.anchor = mix64(anchors[place] + np.uint64(1))
        self.content = mix64(self.hashes(self.first, self.last + WINDOW) + (place - self.first).astype(np.uint64))
        before, after = self.first <= place - SIDE, self.last + WINDOW >= place + ANCHOR + SIDE
        before = np.where(before, self.hashes(np.where(before, place - SIDE, place), place) >> np.uint64(48) | np.uint64(1), 0)
        end = place + ANCHOR
        after = np.where(after, self.hashes(end, np.where(after, end + SIDE, end)) >> np.uint64(48) | np.uint64(1), 0)
        self.sides = (before.astype(np.uint32) << np.uint32(16)) | after.astype(np.uint32)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def _packed(docs: pa.RecordBatch | pa.Table, place: np.ndarray, text: np.ndarray, digit: np.ndarray, side: np.ndarray) -> pa.RecordBatch:
    """One row for each range, with its digits in the order of documents and places."""
    order = np.argsort(place, kind="stable")
    place, text, digit, side = place[order], text[order], digit[order], side[order]
    doc_id, row_key = docs.column("doc_id").to_numpy(), docs.column("row_key").to_numpy()
    rows = []
    for part in np.split(np.arange(len(place)), np.flatnonzero(place[1:] != place[:-1]) + 1) if len(place) else []:
        heads = np.flatnonzero(np.diff(text[part], prepend=-1))
        held = text[part][heads]
        sizes = np.diff(np.append(heads, len(part))).astype(np.int32)
        rows.append((place[part[0]], doc_id[held].tobytes(), row_key[held].tobytes(), sizes.tobytes(),
                     digit[part].tobytes(), side[part].tobytes()))
    columns = list(zip(*rows)) or [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                                      names=["range", "doc_ids", "row_keys", "sizes", "digits", "sides"])


_PACKED_SCHEMA = "range int, doc_ids binary, row_keys binary, sizes binary, digits binary, sides binary"
_ANSWER_SCHEMA = "group long, range int, row_keys binary, sizes binary, codes binary"
_SPAN_SCHEMA = "doc_id long, spans array<struct<start: long, end: long>>, kept binary"


def _run_batches(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
        for first, raw, offsets in text_slices(batch.column("text")):
            runs = Runs(raw, offsets)
            digits = (runs.anchor << np.uint64(32)) | (runs.content >> np.uint64(32))
            sides = (runs.sides.astype(np.uint64) << np.uint64(32)) | (runs.content & _LOW)
            found.append((_range_of(runs.anchor, ranges), runs.text + first, digits, sides))
        yield _packed(batch, *map(np.concatenate, zip(*found)))


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(ranges)).astype(np.int64)


def _side_sharers(anchors: np.ndarray, holders: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Which of the distinct runs agree on their anchor and one side with another document's run."""
    sharing = np.zeros(len(anchors), dtype=bool)
    for side in (sides >> np.uint32(16), sides & np.uint32(0xFFFF)):
        there = np.flatnonzero(side)
        keys = (anchors[there] << np.uint64(16)) | side[there].astype(np.uint64)
        order = np.argsort(keys, kind="stable")
        keys, holder = keys[order], holders[there][order]
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        if len(heads):
            several = np.minimum.reduceat(holder, heads) != np.maximum.reduceat(holder, heads)
            sharing[there[order]] |= np.repeat(several, np.diff(np.append(heads, len(keys))))
    return sharing


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _first_holders(table: pa.Table, groups: int) -> pa.Table:
    """Tell each group of documents which digits in one range an earlier document has, and which runs are still unsure."""
    doc_ids, row_keys = _joined(table, "doc_ids", np.int64), _joined(table, "row_keys", np.int64)
    sizes, digits = _joined(table, "sizes", np.int32), _joined(table, "digits", np.uint64)
    owners = np.repeat(doc_ids, sizes)
    # The anchor and half of the run's hash; the sides and the other half.
    sides = _joined(table, "sides", np.uint64)
    order = np.lexsort((owners, sides & _LOW, digits))
    digit, owner, rest = digits[order], owners[order], sides[order] & _LOW
    new = np.append(True, (digit[1:] != digit[:-1]) | (rest[1:] != rest[:-1]))
    group, heads = np.cumsum(new) - 1, np.flatnonzero(new)
    sides = (sides[order[heads]] >> np.uint64(32)).astype(np.uint32)
    unsure = _side_sharers(digit[heads] >> np.uint64(32), owner[heads], sides)
    codes = np.zeros(len(digits), dtype=np.uint8)
    codes[order] = np.where(owner > owner[heads][group], REPEATED, np.where(unsure[group], UNSURE, 0))
    ends = np.cumsum(sizes, dtype=np.int64)
    told = np.flatnonzero(np.add.reduceat(codes, ends - sizes, dtype=np.int64))
    group = row_keys[told] % groups
    order = np.argsort(group, kind="stable")
    told, group = told[order], group[order]
    parts = np.split(told, np.flatnonzero(group[1:] != group[:-1]) + 1) if len(told) else []
    return pa.table({
        "group": pa.array([row_keys[p[0]] % groups for p in parts], pa.int64()),
        "range": pa.array([table.column("range")[0].as_py()] * len(parts), pa.int32()),
        "row_keys": pa.array([row_keys[p].tobytes() for p in parts], pa.binary()),
        "sizes": pa.array([sizes[p].tobytes() for p in parts], pa.binary()),
        "codes": pa.array([codes[_ranges_of((ends - sizes)[p], ends[p] - 1)].tobytes() for p in parts], pa.binary())})


class Answers:
    """What the ranges told a group's documents about their runs or windows."""

    def __init__(self, told: pa.Table, row_keys: np.ndarray, ranges: int):
        self.ranges = ranges
        self.sizes, self.codes = _joined(told, "sizes", np.int32), _joined(told, "codes", np.uint8)
        order = np.argsort(row_keys)
        self.text = order[np.searchsorted(row_keys[order], _joined(told, "row_keys", np.int64))]
        self.range = np.repeat(told.column("range").to_numpy(), [len(k) // 8 for k in told.column("row_keys").to_pylist()])

    def of(self, first: int, texts: int, text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The codes for the runs or windows of ``texts`` texts from number ``first`` on, in their order."""
        places = text * self.ranges + _range_of(hashes, self.ranges)
        order = np.argsort(places, kind="stable")
        mine = (self.text >= first) & (self.text < first + texts)
        starts = np.searchsorted(places[order], (self.text[mine] - first) * self.ranges + self.range[mine])
        codes = np.zeros(len(text), dtype=np.uint8)
        codes[order[_ranges_of(starts, starts + self.sizes[mine] - 1)]] = self.codes[np.repeat(mine, self.sizes)]
        return codes


def _coded_slices(docs: pa.Table, told: pa.Table, ranges: int):
    """A group's slices, the codes of their runs, and the unsure runs' windows: places, texts and hashes."""
    answers = Answers(told, docs.column("row_key").to_numpy(), ranges)
    for first, raw, offsets in text_slices(docs.column("text")):
        runs = Runs(raw, offsets)
        codes = answers.of(first, len(offsets) - 1, runs.text, runs.anchor)
        unsure = codes == UNSURE
        at = _ranges_of(runs.first[unsure], runs.last[unsure])
        text = np.repeat(runs.text[unsure], (runs.last - runs.first + 1)[unsure])
        yield first, raw, offsets, runs, codes, at, text, runs.hashes(at, at + WINDOW)


def _ranges_of(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each first to its last."""
    sizes = last - first + 1
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _windows(docs: pa.Table, told: pa.Table, ranges: int) -> pa.Table:
    """The windows of a group's unsure runs, packed by range."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for first, _, _, _, _, _, text, windows in _coded_slices(docs, told, ranges):
        found.append((_range_of(windows, ranges), text + first, windows))
    place, text, windows = map(np.concatenate, zip(*found))
    return pa.Table.from_batches([_packed(docs, place, text, windows, np.zeros(len(windows), np.uint64))])


def _spans(docs: pa.Table, told: pa.Table, ranges: int) -> pa.Table:
    """The repeated byte ranges of a group's documents, and the bytes that remain."""
    single = told.column("single").to_numpy(zero_copy_only=False).astype(bool)
    answers = Answers(told.filter(pa.array(single)), docs.column("row_key").to_numpy(), ranges)
    spans, kept = [], []
    for first, raw, offsets, runs, codes, at, text, windows in _coded_slices(docs, told.filter(pa.array(~single)), ranges):
        known = answers.of(first, len(offsets) - 1, text, windows)
        repeated, alone = codes == REPEATED, at[known == REPEATED]
        depth = np.bincount(np.append(runs.first[repeated], alone), minlength=len(raw) + 1)
        depth -= np.bincount(np.append(runs.last[repeated], alone) + WINDOW, minlength=len(raw) + 1)
        covered = np.cumsum(depth)[:-1] > 0
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            edges = np.flatnonzero(np.diff(covered[a:b].astype(np.int8), prepend=0, append=0))
            spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
            kept.append(raw[a:b][~covered[a:b]].tobytes())
    return pa.table({"doc_id": docs.column("doc_id"), "kept": pa.array(kept, pa.binary()), "spans": pa.array(
        spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}).select(["doc_id", "spans", "kept"])


def _with_copies(documents: DataFrame) -> DataFrame:
    """(doc_id, copy, text): rows that share a ``doc_id`` are told apart by ``copy``."""
    docs = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs.select("doc_id", F.lit(0).alias("copy"), "text")
    again = docs.join(repeated, "doc_id", "left_semi").select(
        "doc_id", F.row_number().over(Window.partitionBy("doc_id").orderBy("text")).alias("copy"), "text")
    return docs.join(repeated, "doc_id", "left_anti").select("doc_id", F.lit(0).alias("copy"), "text").unionByName(again)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, spans, kept): the byte ranges that repeat earlier documents, and the remaining bytes."""
    docs = _with_copies(documents)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges, groups = max(1, -(-size // RANGE_BYTES)), max(1, -(-size // GROUP_BYTES))
    docs = docs.select("doc_id", F.xxhash64("doc_id", "copy").alias("row_key"), "text")
    grouped = docs.withColumn("group", F.pmod("row_key", F.lit(groups)).cast("long")).groupBy("group")

    def answered(packed: DataFrame, name: str) -> DataFrame:
        return stored(packed.groupBy("range").applyInArrow(lambda t: _first_holders(t, groups), _ANSWER_SCHEMA), name)

    runs = answered(docs.mapInArrow(lambda b: _run_batches(b, ranges), _PACKED_SCHEMA), "run-codes")
    windows = answered(grouped.cogroup(runs.groupBy("group")).applyInArrow(
        lambda d, told: _windows(d, told, ranges), _PACKED_SCHEMA), "window-codes")
    told = runs.withColumn("single", F.lit(False)).unionByName(windows.withColumn("single", F.lit(True)))
    found = grouped.cogroup(told.groupBy("group")).applyInArrow(lambda d, told: _spans(d, told, ranges), _SPAN_SCHEMA)
    unknown = documents.where("doc_id is null").select(
        F.lit(None).cast("long").alias("doc_id"), F.array().cast("array<struct<start: long, end: long>>").alias("spans"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("kept"))
    return found.unionByName(unknown)


def passage_deduplicated_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its bytes, the bytes and maximal runs removed, and the hash of what remains."""
    found = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
