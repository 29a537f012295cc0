"""Exact copies, near copies and components against plain searches over all pairs."""

import hashlib
import random
import re

import pytest
import xxhash

from specrail.llm.components import connected_components
from specrail.llm.exact_copies import exact_copies
from specrail.llm.near_copies import close_pairs, near_copies

SCHEMA = "doc_id long, text string, keep_id string, n string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts], SCHEMA)


# Texts made up for the test: copies that differ in white space, ties, nulls and a long one.
TEXTS = [
    (7, "one two"), (3, "one  two\n"), (9, " one two\t"), (1, "onetwo"), (4, None), (5, ""), (6, " \x0b\r\f"), (8, "one two"),
    (10, "ab"), (11, "ba"), (12, "word " * 50_000), (13, "word" * 50_000), (14, "x" * 80 + "1"), (15, "x" * 80 + "2"), (16, "é é"), (17, "éé"),
]


@pytest.mark.parametrize("filter_bits", [1, 1 << 23])
@pytest.mark.parametrize("digest_all", [True, False])
def test_exact_copies(spark, filter_bits, digest_all):
    found = {r.doc_id: r for r in exact_copies(frame(spark, TEXTS), digest_all=digest_all, filter_bits=filter_bits).collect()}
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in TEXTS}
    size = {i: len(t or "") for i, t in TEXTS}
    assert len(found) == len(TEXTS)
    for i, text in bare.items():
        group = [j for j in bare if bare[j] == text]
        keep = min(group, key=lambda j: (-size[j], j))
        row = found[i]
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(group), i == keep)
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert row.text_sha256 == digest if digest_all or len(group) > 1 else row.text_sha256 in (None, digest)


def test_repeated_ids_stay_together_and_empty_tables_work(spark):
    rows = exact_copies(frame(spark, [(1, "a"), (1, "a"), (2, "a")])).collect()
    assert sorted((r.doc_id, r.kept, r.group_size) for r in rows) == [(1, True, 3), (1, True, 3), (2, False, 3)]
    assert exact_copies(frame(spark, [])).count() == 0
    assert near_copies(frame(spark, [])).count() == 0


def plain_simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    lowest = {n: n for n in nodes}
    while any(lowest[a] != lowest[b] for a, b in links):
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_near_copies(spark):
    draw = random.Random(1)
    texts = [(i, t) for i, t in TEXTS if i != 12]
    for base in range(12):
        words = [draw.choice(["red", "Öl", "blue", "green", "one", "TWO", "três"]) + str(draw.randrange(40)) for _ in range(draw.choice([2, 5, 60, 200]))]
        for copy in range(4):
            texts.append((100 + 10 * base + copy, " ".join(words)))
            words[draw.randrange(len(words))] = "changed"
    prints = {i: plain_simhash(t) for i, t in texts}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    wanted = components(prints, links)
    found = near_copies(frame(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{p:016x}", wanted[i]) for i, p in prints.items()}
    assert len(found) == len(texts)


@pytest.mark.parametrize("crowded", [1, 2000])
def test_close_pairs_connect_what_all_pairs_connect(spark, crowded):
    draw, prints = random.Random(2), []
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 9)):
            prints.append(value)
            for _ in range(draw.randrange(1, 5)):
                value ^= 1 << draw.randrange(64)
    prints = sorted(set(prints))
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = close_pairs(spark.createDataFrame(signed, "node long, fingerprint long"), 3, crowded).collect()
    plain = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert components(range(len(prints)), [(r.a, r.b) for r in links]) == components(range(len(prints)), plain)


def test_connected_components(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(400 + i, 401 + i) for i in range(40)] + [(5, 5), (7, None), (1, 2), (2, 1), (1, 2)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert found == components({n for link in real for n in link}, real)
