"""A Merkle tree over a dataset: one root for all rows, and for each row the proof that it is in it."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from specrail.llm.shared import placed, stored

#: Leaves that one task turns into a subtree: a power of two.
BLOCK = 1 << 12
#: A step of a proof: what stands before and after the node when its parent is hashed.
STEP = "struct<before: string, after: string>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else byte count, colon and the value as text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(witness: Column) -> Column:
    """The digests of a proof, one after the other from the leaf's neighbour up."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "")


class Subtree:
    """Takes nodes one at a time and keeps a witness for each, up to ``height`` levels.

    Open subtrees are complete ones that still lack a right sibling. When it comes, the two are
    joined: every node on the left gets the right root into its witness, and the other way round.
    """

    def __init__(self, nodes: int, height: int):
        self.before = np.zeros((nodes, height), "S64")
        self.after = np.zeros((nodes, height), "S64")
        self.height, self.size = height, 0
        self.open: list[tuple[int, int, bytes]] = []

    def append(self, root: bytes) -> None:
        level, start = 0, self.size
        self.size += 1
        while self.open and self.open[-1][0] == level:
            level, start, root = self._joined(self.open.pop(), level, start, root)
        self.open.append((level, start, root))

    def _joined(self, left: tuple[int, int, bytes], level: int, start: int, root: bytes) -> tuple[int, int, bytes]:
        _, first, other = left
        self.after[first:start, level] = root
        self.before[start : self.size, level] = other
        return level + 1, first, hashlib.sha256(other + root).hexdigest().encode()

    def close(self) -> bytes:
        """Lift what is left without a sibling, so that one root remains at the full height."""
        level, start, root = self.open.pop()
        while level < self.height:
            if self.open and self.open[-1][0] == level:
                level, start, root = self._joined(self.open.pop(), level, start, root)
            else:
                level, root = level + 1, hashlib.sha256(root).hexdigest().encode()
        return root


def _subtree(nodes: pa.Table) -> tuple[pa.Table, Subtree, bytes]:
    nodes = nodes.sort_by("position")
    size = nodes["size"][0].as_py()
    tree = Subtree(len(nodes), (min(size, BLOCK) - 1).bit_length())
    for digest in nodes["digest"].to_pylist():
        tree.append(digest.encode())
    return nodes, tree, tree.close()


def _root_of_block(nodes: pa.Table) -> pa.Table:
    first = nodes.slice(0, 1)
    size = -(-first["size"][0].as_py() // BLOCK)
    block = first["position"][0].as_py() // BLOCK
    return pa.table({"tree": first["tree"], "position": [block], "size": [size], "digest": [_subtree(nodes)[2].decode()]})


def _extended(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Nodes with their witness: the steps within the block, then those of the block's root."""
    nodes, tree, _ = _subtree(nodes)
    upper = above["witness"][0].as_py()
    n, inner, steps = len(nodes), tree.height, tree.height + len(upper)
    sides = []
    for side, own in (("before", tree.before), ("after", tree.after)):
        texts = np.empty((n, steps), object)
        texts[:, :inner] = own.astype("U64")
        texts[:, inner:] = [s[side] for s in upper]
        sides.append(pa.array(texts.ravel(), pa.string()))
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * steps)
    witness = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, fields=list(_STEPS.value_type)))
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * n, pa.string()))
    return nodes.append_column("witness", witness)


def _witnessed(nodes: DataFrame, finish) -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness``; the roots of blocks are the nodes of the next round.

    ``finish`` completes the trees' roots once one node a tree is left.
    """
    block = F.floor(F.col("position") / BLOCK).alias("block")
    roots = nodes.select("tree", "position", "size", "digest").groupBy("tree", block)
    roots = stored(roots.applyInArrow(_root_of_block, "tree string, position long, size long, digest string"), "subtree-roots")
    above = finish(roots) if roots.where("size > 1").isEmpty() else _witnessed(roots, finish)
    schema = StructType([*nodes.schema, *_single(nodes).schema[-3:]])
    pairs = nodes.groupBy("tree", block).cogroup(above.groupBy("tree", F.col("position").alias("block")))
    return pairs.applyInArrow(_extended, schema)


def _single(nodes: DataFrame) -> DataFrame:
    return nodes.select("*", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(f"array<{STEP}>").alias("witness"))


def _under_one_root(subroots: DataFrame) -> DataFrame:
    """Hang the trees' roots, in the order of their names, under one root."""
    named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = _witnessed(stored(placed(named, "tree", ["name"]), "subroots"), _single)
    return top.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "root", "witness")


def merkle_manifest(leaves: DataFrame, digest_col: str = "leaf", id_col: str = "doc_id", tree_col: str = "lang") -> DataFrame:
    """Build one hash tree per value of ``tree_col``, and one over their roots.

    ``leaves`` has a SHA-256 digest (hexadecimal text) per row, see :func:`leaf_digest`. In each
    tree the leaves stand in ascending order of ``id_col``, nulls first. Two neighbours at a time
    are hashed into their parent, a last one without a neighbour by itself, until one is left.
    The trees' roots, ordered by the tree's name with null first, are joined in the same way.

    Returns all columns of ``leaves`` and ``subroot``, ``root`` and ``witness``: for each level up
    to the root, the digest that stands ``before`` or ``after`` the node there (both empty
    where it is alone). :func:`folded` works the root out again from a leaf and its witness, so a
    single row can be checked without the others. Rows with equal ids stand in the order of their
    digests; repeated rows are leaves of their own. An empty table gives an empty result. Columns
    of ``leaves`` named like one of the three added ones are replaced.

    Work is split into blocks of neighbouring leaves. No task sees more than one block, however
    large a tree is.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    rows = leaves.select(name.alias("tree"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), F.struct("*").alias("row"))
    nodes = stored(placed(stored(rows, "leaves"), "tree", ["id", "digest"]), "placed-leaves")
    grown = _witnessed(nodes, _under_one_root)
    kept = [F.col(f"row.`{c}`") for c in leaves.columns if c not in ("subroot", "root", "witness")]
    return grown.select(*kept, "subroot", "root", "witness")
