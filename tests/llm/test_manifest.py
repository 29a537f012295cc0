"""Manifest roots and proofs against a plain hash tree."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from specrail.llm import manifest
from specrail.llm.manifest import folded, leaf_digest, merkle_manifest, siblings


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root of a list of digests, and for each of them its siblings from the bottom up."""
    proofs, at = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(at):
            for leaf in members if i ^ 1 < len(nodes) else []:
                proofs[leaf] += nodes[i ^ 1]
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        at = [sum(at[i : i + 2], []) for i in range(0, len(at), 2)]
    return nodes[0], proofs


def documents(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string, size int, tree string")
    return frame.withColumn("leaf", leaf_digest("doc_id", "lang", "text"))


@pytest.mark.parametrize("block", [2, 4, 4096])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    draw = random.Random(3)
    sizes = {None: 1, "": 2, "de": 37, "en": 64, "é": 5, "z": 3}
    # Texts made up for the test; some are null or empty, one is long.
    rows = [(i, lang, draw.choice([None, "", "ß:-", "x" * 100_000, str(i)]), "other", 1, None) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "de", "no id", None, None, None), (7, "de", "same id", None, None, None), (7, "de", "same id", None, None, None)]
    draw.shuffle(rows)
    made = merkle_manifest(documents(spark, rows).repartition(5)).withColumn("folded", folded(F.col("leaf"), F.col("witness")))
    found = made.select("doc_id", "lang", "text", "leaf", "subroot", "root", "folded", siblings(F.col("witness")).alias("proof"), "size").collect()

    trees = {}
    for lang in sorted(sizes, key=lambda t: (t is not None, (t or "").encode())):
        own = [(r[0] is not None, r[0] or 0, plain_leaf(*r[:3])) for r in rows if r[1] == lang]
        trees[lang] = plain_tree([leaf for *_, leaf in sorted(own)]), sorted(own)
    root, upper = plain_tree([tree[0] for tree, _ in trees.values()])
    expected = sorted(
        (leaf, tree[0], root, proof + above)
        for (tree, leaves), above in zip(trees.values(), upper)
        for (*_, leaf), proof in zip(leaves, tree[1])
    )
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == expected
    assert all(r.folded == root and r.leaf == plain_leaf(r.doc_id, r.lang, r.text) for r in found)


def test_an_altered_row_is_found(spark):
    made = merkle_manifest(documents(spark, [(i, "en", "text", None, None, None) for i in range(9)]))
    other = made.withColumn("now", leaf_digest("doc_id", "lang", F.when(F.col("doc_id") == 4, "changed").otherwise(F.col("text"))))
    assert [r.doc_id for r in other.where(folded(F.col("now"), F.col("witness")) != F.col("root")).collect()] == [4]


def test_small_and_empty_tables(spark):
    one = merkle_manifest(documents(spark, [(1, "en", None, None, None, None)])).first()
    assert one.root == one.subroot == one.leaf and one.witness == []
    assert merkle_manifest(documents(spark, [])).count() == 0
