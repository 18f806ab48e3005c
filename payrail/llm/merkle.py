"""A Merkle tree over a dataset: proofs for each document, and the root that a changed one gives.

Each document is a leaf. The leaves of a language, in order of doc_id, are hashed in runs of
``RUN`` nodes, level by level, until one node remains, the language's subroot. The subroots, in
order of their languages, give the dataset's root in the same way. All digests are SHA-256 in
lower-case hex, and a parent hashes the text of its children's digests.

A parent keeps a copy of its hash state before each child. When a child changes, hashing resumes
from the copy before it, with the new digest and the children to its right.

Tasks work on blocks of neighbouring nodes: upwards once to find the blocks'
own digests, and downwards with what lies above each block. So no task holds more than one block
and the path above it, however many documents there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrail.llm.storage import written

RUN = 8
LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<slot:int,children:array<string>>>"
ARROW_PATH = pa.list_(pa.struct([("slot", pa.int32()), ("children", pa.list_(pa.string()))]))


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's fields; ``changed`` gives other values for some of them.

    Each field is hashed as its length in bytes, a colon and its text, or as ``-`` where null.
    """

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(changed.get(x, F.col(x))) for x in FIELDS]), 256)


class Parent:
    """The digest of a run of nodes, and the hash states before each of them."""

    def __init__(self, children: list[str]) -> None:
        self.children = children
        self.states = []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def with_child(self, slot: int, digest: str) -> str:
        """The digest that the run has with another node in one place."""
        state = self.states[slot].copy()
        state.update("".join([digest, *self.children[slot + 1:]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.children[:slot] + self.children[slot + 1:])


Path = list[tuple[Parent, int]]


def grow(digests: list[str], levels: int) -> tuple[str, Callable[[int], Path]]:
    """The digest that stands ``levels`` above a block of nodes, and each node's path to it."""
    runs = []
    for _ in range(levels):
        runs.append([Parent(digests[at:at + RUN]) for at in range(0, len(digests), RUN)])
        digests = [x.digest for x in runs[-1]]
    top, = digests
    return top, lambda k: [(parents[k // RUN ** (level + 1)], k // RUN ** level % RUN)
                           for level, parents in enumerate(runs)]


def fold(path: Path, digest: str) -> str:
    """What stands above ``path`` when its lowest node is ``digest``."""
    for parent, slot in path:
        digest = parent.with_child(slot, digest)
    return digest


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their position in their tree, by ``order``, and the levels above them."""
    ordered = written(nodes.repartitionByRange("tree", *order)
                      .sortWithinPartitions("tree", *order)
                      .withColumn("row", F.monotonically_increasing_id()), "ordered-nodes")
    part = F.shiftrightunsigned("row", 33).alias("part")  # the task that numbered the row
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
             .select("tree", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0))
                     .alias("before"), F.sum("n").over(whole).alias("nodes")))
    # RUN is 8, so the levels above n nodes are the octal digits of n - 1.
    height = F.when(F.col("nodes") == 1, 0).otherwise(F.length(F.conv(F.col("nodes") - 1, 10, RUN)))
    return (ordered.withColumn("part", part).join(parts, ["tree", "part"])
            .withColumn("pos", F.col("row") - F.col("first") + F.col("before"))
            .withColumn("height", height).drop("part", "row", "first", "before", "nodes"))


def in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("pos") / RUN ** levels))


def above(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each block of ``nodes``: ``levels`` higher, or the root of a smaller tree."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        tree, at, height = (block[x][0].as_py() for x in ("tree", "block", "height"))
        digest, _ = grow(block["digest"].to_pylist(), min(height, levels))
        return pa.table({"tree": [tree], "pos": [at], "height": pa.array(
            [max(0, height - levels)], pa.int32()), "digest": [digest]})

    return written(in_blocks(nodes.select("tree", "pos", "height", "digest"), levels)
                   .groupBy("tree", "block")
                   .applyInArrow(top, "tree string, pos long, height int, digest string"), "nodes")


def climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the nodes above them, one table for every ``levels``, up to the roots."""
    tables = [nodes]
    while tables[-1].agg(F.max("height")).first()[0]:
        tables.append(above(tables[-1], levels))
    return tables


def _above_block(blocks: pa.Table) -> tuple[str | None, Path]:
    return blocks["subroot"][0].as_py(), [
        (Parent(x["children"]), x["slot"]) for x in blocks["path"][0].as_py()]


def _beneath(nodes: DataFrame, paths: DataFrame, levels: int, work: Callable,
             schema: str) -> DataFrame:
    """``work`` on each block of ``nodes`` with the path above it."""
    blocks = paths.select("tree", F.col("pos").alias("block"), "subroot", "path")
    return (in_blocks(nodes, levels).groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
            .applyInArrow(work, schema))


def paths_below(nodes: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """The path to the dataset's root from each of ``nodes``, given those from their blocks."""

    def work(block: pa.Table, blocks: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        subroot, higher = _above_block(blocks)
        _, path_of = grow(block["digest"].to_pylist(), min(block["height"][0].as_py(), levels))
        paths = [[{"slot": slot, "children": parent.children} for parent, slot in path_of(k) + higher]
                 for k in range(len(block))]
        return pa.table({"tree": block["tree"], "pos": block["pos"], "digest": block["digest"],
                         "subroot": pa.array([subroot] * len(block), pa.string()),
                         "path": pa.array(paths, ARROW_PATH)})

    return written(_beneath(nodes, paths, levels, work, "tree string, pos long, digest string,"
                                                f" subroot string, path {PATH}"), "paths")


def document_proofs(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Proof and verification of each document.

    ``leaves`` has doc_id, lang, leaf (the digest that the tree is built from) and found (that
    of the document as it is now). Returns doc_id, leaf, subroot, root, proof_sha256 (of the
    siblings on the way to the root), folded_root (the root with ``found`` in the leaf's place)
    and verified, whether that is the dataset's root.

    Documents without a language come first, and so do null doc_ids. Rows that share a doc_id are
    leaves of their own, in order of their digests. No rows give no proofs. A task holds up to
    ``RUN ** levels`` nodes at once.
    """
    # "=" before a language keeps their order, and tells an empty one from none.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    compact = written(leaves.select(tree.alias("tree"), F.col("doc_id").cast("long"),
                                    F.col("leaf").alias("digest"), "found"), "leaves")
    documents = climb(numbered(compact, "doc_id", "digest"), levels)
    subroots = numbered(documents[-1].select(
        F.lit("").alias("tree"), F.col("tree").alias("language"), "digest"), "language")
    languages = climb(subroots, levels)

    paths = languages[-1].select("tree", "pos", "digest", F.lit(None).cast("string").alias("subroot"),
                                 F.array().cast(PATH).alias("path"))
    for nodes in reversed(languages[:-1]):
        paths = paths_below(nodes, paths, levels)
    paths = (paths.join(subroots.select("pos", "language"), "pos")
             .select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("pos"), "digest",
                     F.col("digest").alias("subroot"), "path"))
    for nodes in reversed(documents[1:-1]):
        paths = paths_below(nodes, paths, levels)

    def prove(block: pa.Table, blocks: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        subroot, higher = _above_block(blocks)
        digests, founds = block["digest"].to_pylist(), block["found"].to_pylist()
        top, path_of = grow(digests, min(block["height"][0].as_py(), levels))
        root = fold(higher, top)
        proofs, folded = [], []
        for k, (digest, found) in enumerate(zip(digests, founds)):
            path = path_of(k) + higher
            proof = "".join([parent.siblings(slot) for parent, slot in path])
            proofs.append(hashlib.sha256(proof.encode()).hexdigest())
            folded.append(root if found == digest else fold(path, found))
        return pa.table({"doc_id": block["doc_id"], "leaf": block["digest"],
                         "subroot": [subroot] * len(block), "root": [root] * len(block),
                         "proof_sha256": proofs, "folded_root": folded,
                         "verified": [x == root for x in folded]})

    return _beneath(documents[0], paths, levels, prove,
                    "doc_id long, leaf string, subroot string, root string, proof_sha256 string,"
                    " folded_root string, verified boolean")
