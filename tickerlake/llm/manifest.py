"""A manifest of a dataset: one hash tree over all documents, with a proof for each.

Every document is a leaf, the hash of its fields.  The leaves of a source, in order
of ``doc_id``, are hashed three at a time, then the results, until one node remains:
the source's root.  The sources' roots are hashed into the dataset's root likewise.
A document's proof, the nodes beside its path, shows that it belongs to the root.

The tree is worked through by time-forward processing.  A node's digest is a message
to its parent, a priority queue hands messages out in the order of the nodes that
they are for, and so every node finds its children's digests together.  Then a sweep
in reverse order sends every node the part of the proof above it, down to the leaves.
Spark's shuffle and sort are the queue's external part: a task holds the messages of
one subtree of at most ``ARITY ** HEIGHT`` leaves, however many documents a source has.

Nulls and odd rows: a null field is hashed as ``-``.  The null source is a source of
its own and comes first, as do null ``doc_id`` in a source.  Rows with equal
``doc_id`` are ordered by leaf.  Other columns count for nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import ordered_numbers, read_table, stored

ARITY = 3
HEIGHT = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "tree string, at long, size long, digest string"
#: ``subroot``: the source's root that a path leads through, if it begins below one.
PATHS = "tree string, at long, lefts array<string>, rights array<string>, subroot string"
PROOFS = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def leaf_digest(columns: dict[str, str]) -> Column:
    """The hash of a document's fields, each as its length in bytes and its value; ``columns`` says where fields are not in their own."""
    def written(name: str) -> Column:
        value = F.col(columns.get(name, name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, FIELDS)).cast("binary"), 256)


def _levels(size: int, height: int) -> int:
    """Levels above ``size`` nodes until one remains, but at most the ``height`` of a subtree."""
    levels = 0
    while size > 1 and levels < height:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def sweep_up(digests: list[str], height: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest above all ``digests`` after ``height`` levels, and each inner node's children by (level, place)."""
    queue = [(1, i // ARITY, i, d) for i, d in enumerate(digests)]
    children: dict[tuple[int, int], list[str]] = {}
    while queue[0][0] <= height:
        level, place = node = queue[0][:2]
        children[node] = met = []
        while queue and queue[0][:2] == node:
            met.append(heapq.heappop(queue)[3])
        heapq.heappush(queue, (level + 1, place // ARITY, place, sha256("".join(met).encode()).hexdigest()))
    return queue[0][3], children


Path = tuple[tuple[str, str], ...]


def sweep_down(children: dict[tuple[int, int], list[str]], above: Path, height: int) -> Iterator[tuple[int, Path]]:
    """Each leaf's place and its path: the digests left and right of it and of the nodes above, from the leaf on."""
    queue = [(-height, 0, above)]
    while queue:
        level, place, path = heapq.heappop(queue)
        if not level:
            yield -place, path
            continue
        met = children[-level, -place]
        for k in range(len(met)):
            beside = ("".join(met[:k]), "".join(met[k + 1:]))
            heapq.heappush(queue, (level + 1, place * ARITY - k, (beside, *path)))


def _up(key: tuple, nodes: pa.Table, height: int) -> pa.Table:
    nodes = nodes.sort_by("at")
    size = nodes.column("size")[0].as_py()
    digest, _ = sweep_up(nodes.column("digest").to_pylist(), _levels(size, height))
    return pa.table({"tree": pa.array([key[0].as_py()]), "at": pa.array([key[1].as_py()], pa.int64()),
                     "size": pa.array([-(-size // ARITY ** height)], pa.int64()), "digest": pa.array([digest])})


def _paths(nodes: pa.Table, above: pa.Table, height: int) -> Iterator[tuple[int, Path]]:
    """The path of each node of a subtree, whose own path is ``above``, by its row in sorted ``nodes``."""
    levels = _levels(nodes.column("size")[0].as_py(), height)
    top = tuple(zip(above.column("lefts")[0].as_py(), above.column("rights")[0].as_py()))
    return sweep_down(sweep_up(nodes.column("digest").to_pylist(), levels)[1], top, levels)


def _down(nodes: pa.Table, above: pa.Table, height: int) -> pa.Table:
    nodes = nodes.sort_by("at")
    found = sorted(_paths(nodes, above, height))
    return pa.table({
        "tree": nodes.column("tree"), "at": nodes.column("at"),
        "lefts": pa.array([[a for a, _ in path] for _, path in found], pa.list_(pa.string())),
        "rights": pa.array([[b for _, b in path] for _, path in found], pa.list_(pa.string())),
        "subroot": pa.array(above.column("subroot").to_pylist() * len(found), pa.string())})


def fold(digest: str, path: Path) -> str:
    """The root that ``digest`` leads to along ``path``."""
    for left, right in path:
        digest = sha256((left + digest + right).encode()).hexdigest()
    return digest


def _prove(nodes: pa.Table, above: pa.Table, height: int) -> pa.Table:
    nodes = nodes.sort_by("at")
    shown = nodes.column("shown").to_pylist()
    proofs, folded = [""] * len(shown), [""] * len(shown)
    for i, path in _paths(nodes, above, height):
        proofs[i] = sha256("".join(a + b for a, b in path).encode()).hexdigest()
        folded[i] = fold(shown[i], path)
    return pa.table({
        "doc_id": nodes.column("doc_id"), "leaf": nodes.column("digest"),
        "subroot": pa.array(above.column("subroot").to_pylist() * len(shown), pa.string()),
        "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def _subtree(height: int) -> Column:
    return F.floor(F.col("at") / ARITY ** height).cast("long").alias("subtree")


def build_up(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Layers of ``nodes`` (tree, at, size, digest), each the roots of the last one's subtrees; the last has one node a tree."""
    layers = [nodes]
    while layers[-1].where("size > 1").limit(1).count():
        layers.append(stored(layers[-1].select("tree", "at", "size", "digest").groupBy("tree", _subtree(height)).applyInArrow(
            lambda key, nodes: _up(key, nodes, height), NODES), "tree-nodes"))
    return layers


def _with_paths(nodes: DataFrame, above: DataFrame, find, schema: str, height: int) -> DataFrame:
    """Apply ``find`` to every subtree of ``nodes`` and the path of its root."""
    return nodes.groupBy("tree", _subtree(height)).cogroup(above.groupBy("tree", "at")).applyInArrow(
        lambda nodes, above: find(nodes, above, height), schema)


def paths_down(layers: list[DataFrame], roots: DataFrame, height: int) -> DataFrame:
    """The path of every node in the second layer, given those of the trees' roots."""
    for nodes in layers[-2:0:-1]:
        roots = stored(_with_paths(nodes, roots, _down, PATHS, height), "tree-paths")
    return roots


def manifest(documents: DataFrame, received: dict[str, str] | None = None, height: int = HEIGHT) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row.

    To verify a copy of the documents, put its values into further columns and name
    these by field in ``received``, such as ``{"text": "text_there"}``.
    """
    # The null source's key sorts before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    hashed = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf_digest({}).alias("digest"),
                                     leaf_digest(received or {}).alias("shown")), "document-hashes")
    leaves = stored(ordered_numbers(hashed, ["tree"], ["doc_id", "digest"], "at", "size"), "leaves")
    by_source = build_up(leaves, height)
    subroots = by_source[-1].select(F.col("tree").alias("source"), F.col("digest").alias("subroot"))
    sources = stored(ordered_numbers(stored(subroots, "source-roots"), [], ["source"], "at", "size"), "sources")
    over_sources = build_up(sources.select(F.lit("").alias("tree"), "at", "size", F.col("subroot").alias("digest")), height)
    root = over_sources[-1].first()
    if root is None:
        return documents.sparkSession.createDataFrame([], PROOFS).select(
            "doc_id", "leaf", "subroot", F.col("subroot").alias("root"), "proof_sha256", "folded_root", F.lit(True).alias("verified"))
    top = documents.sparkSession.createDataFrame([("", 0, [], [], None)], PATHS)
    paths = _with_paths(over_sources[0], paths_down(over_sources, top, height), _down, PATHS, height).select("at", "lefts", "rights")
    of_sources = sources.join(paths, "at").select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"), "lefts", "rights", "subroot")
    proved = _with_paths(leaves, paths_down(by_source, stored(of_sources, "source-paths"), height), _prove, PROOFS, height)
    return proved.select("doc_id", "leaf", "subroot", F.lit(root.digest).alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == root.digest).alias("verified"))
