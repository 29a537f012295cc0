"""Near copies of a text: SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrail.llm.components import connected_components
from specrail.llm.shared import stored, whole_text

HASH_SEED = 42
BITS = 64
#: A block key shared by more fingerprints than this is searched bit by bit, not pair by pair.
CROWDED = 2000


def simhash(text: str, words: int = 3) -> int:
    """The 64-bit fingerprint of a text, as a signed integer.

    A bit is 1 if it is set in more than half of the hashes of the text's shingles of ``words``
    words, repeats included. A shorter text is one shingle; a text without words gives 0.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        after = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
        starts = [0, *after[:-words].tolist()]
        hashes = [xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in zip(starts, (after[words - 1 :] - 1).tolist())]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i : i + (1 << 16)], np.uint64)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _blocks(distinct: int, distance: int) -> int:
    """How many blocks to cut fingerprints into, so that a key is rarely shared by chance."""
    blocks = distance + 2
    while distinct > 2 ** (BITS * (blocks - distance) / blocks) and blocks < 2 * distance + 4:
        blocks += 1
    return blocks


def close_pairs(prints: DataFrame, distance: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``distance`` bits of each other.

    ``prints`` has one row per distinct fingerprint: ``fingerprint`` and its ``node``. Fingerprints
    are cut into blocks; two that differ in ``distance`` bits agree in all other blocks at least,
    so they meet in a join on some choice of blocks, where their distance is checked.

    Where a key holds more than ``crowded`` fingerprints, those are not paired with one another.
    Each of them instead names every value within half the distance (rounded down: near) and
    within the rest (far). Two fingerprints are close exactly if one's near values meet the
    other's far ones, and all that name a value which is near to one of them belong together, so
    a link from each to one of them is enough. That grows with the number of fingerprints, not
    with its square, and loses no connection.
    """
    blocks = _blocks(prints.count(), distance)
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - distance):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    keys = prints.select("node", "fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("choice", "mask")).select(
        "node", "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")
    )
    shared = stored(keys.groupBy("choice", "key").agg(F.count("*").alias("n")).where("n > 1"), "block-keys")
    few = keys.join(shared.where(F.col("n") <= crowded), ["choice", "key"])
    differ = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint")))
    same = (F.col("x.choice") == F.col("y.choice")) & (F.col("x.key") == F.col("y.key"))
    close = (
        few.alias("x")
        .join(few.alias("y"), same & (F.col("x.node") < F.col("y.node")) & (differ <= distance))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    many = shared.where(F.col("n") > crowded)
    if many.isEmpty():
        return close
    dense = keys.join(many, ["choice", "key"]).select("node", "fingerprint").distinct()
    return close.unionByName(_links_by_flips(dense, distance))


def _links_by_flips(prints: DataFrame, distance: int) -> DataFrame:
    near, far = distance // 2, distance - distance // 2
    flips = []
    for n in range(far + 1):
        for bits in combinations(range(BITS), n):
            mask = sum(1 << b for b in bits)
            flips.append((mask - (1 << BITS) if mask >> (BITS - 1) else mask, n <= near))
    flips = prints.sparkSession.createDataFrame(flips, "flip long, near boolean")
    all_flips = flips.agg(F.collect_list(F.struct("flip", "near")).alias("flips")).first()["flips"]
    options = F.array(*[F.struct(F.lit(f["flip"]).alias("flip"), F.lit(f["near"]).alias("near")) for f in all_flips])
    named = prints.select("node", "fingerprint", F.explode(options).alias("o")).select(
        "node", F.col("fingerprint").bitwiseXOR(F.col("o.flip")).alias("value"), F.col("o.near").alias("near")
    )
    centres = named.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("node"))).alias("b"), F.count("*").alias("n"))
    return named.join(centres.where("n > 1 and b is not null"), "value").select(F.col("node").alias("a"), "b").where("a != b").distinct()


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 3,
    distance: int = 3,
    crowded: int = CROWDED,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: ``<id_col>``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that can be reached over such links, the row's own
    included. Equal fingerprints are joined first and take part in the search once, so a large
    group of copies costs no more than one document. Texts without words, null ones too, have the
    fingerprint 0. Rows with a null id get a fingerprint but no part in the search; repeated ids
    are one document. Other columns of ``docs`` are not read.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, words) for t in batch], dtype="int64")

    rows = stored(docs.select(F.col(id_col).alias("id"), fingerprints(whole_text(text_col)).alias("fingerprint")), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("node")), "distinct-fingerprints")
    found = connected_components(close_pairs(prints.where("node is not null"), distance, crowded))
    groups = prints.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return rows.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
