"""Packing documents into training windows of near-equal length by differencing."""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specrail.llm.shared import whole_text

#: Tokens of one piece of a document that is too long for a window and is cut anyway.
GRAIN = 64
#: Share of a batch's tokens that has to be in such small pieces for the windows to come out even.
GRAIN_SHARE = 0.12
#: Windows that are balanced against each other at a time.
BATCH_WINDOWS = 128
#: Encoded words that a task remembers.
REMEMBERED_WORDS = 1_000_000
#: How byte-level tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The byte behind each character of their vocabulary: printable ones stand for themselves, the
#: others are numbered from 256 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}

PIECES = T.StructType(
    [
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)


class WordEncoder:
    """Token ids of a text as little-endian 32-bit integers, remembering the ids of each word.

    Reads a byte-level tokenizer file and gives the ids that its own library gives. Such a
    tokenizer never joins a word with what stands before the space in front of it, so the ids of
    ``space + word`` do not depend on the rest of the text. That fails only where white space
    precedes the space or a special token is spelled out; such a text is encoded by the library.
    New words are merged by the tokenizer's ranks directly, which is several times faster.
    """

    def __init__(self, tokenizer_file: str, remembered: int = REMEMBERED_WORDS):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered = Tokenizer.from_file(tokenizer_file), remembered
        self.known: dict[str, bytes | None] = {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(BYTE_OF.__getitem__, t)): i for t, i in vocabulary.items() if t not in self.special}
        self.merges = Encoding(tokenizer_file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        (self.line_end,) = self.merges.encode_ordinary("\n")

    def _learn(self, words: set[str]) -> None:
        lines = [w for w in words if w and len(w.split()) == 1 and not w[0].isspace() and not w[-1].isspace()]
        ids = np.array(self.merges.encode_ordinary("\n ".join(["", *lines, ""])), "<u4")
        breaks = (np.flatnonzero(ids == self.line_end) * 4).tolist()
        joined = ids.tobytes()
        self.known.update((w, joined[i + 4 : j]) for w, i, j in zip(lines, breaks, breaks[1:]))
        for w in words.difference(lines):
            plain = w and not w[-1].isspace()
            self.known[w] = array("I", self.merges.encode_ordinary(f" {w}")).tobytes() if plain else None

    def encode(self, text: str) -> bytes:
        if len(self.known) > self.remembered:
            self.known.clear()
        first, *rest = text.split(" ")
        if not first[-1:].isspace() and not any(t in text for t in self.special):
            if new := set(rest).difference(self.known):
                self._learn(new)
            try:
                return array("I", self.merges.encode_ordinary(first)).tobytes() + b"".join(map(self.known.__getitem__, rest))
            except TypeError:  # a word without ids of its own
                pass
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def differencing(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items into ``windows`` groups of near-equal sum; returns the items of each group.

    Every item starts as a partial partition with one filled group. The two partitions with the
    largest differences are merged again and again, the fullest groups of one with the emptiest of
    the other, so that their differences cancel.
    """
    size = itemgetter(0)
    heap = [(-n, i, [(n, i)]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        if len(b) > len(a):
            a, b = b, a
        over = max(0, len(a) + len(b) - windows)
        mixed = [(x[0] + y[0], (x[1], y[1])) for x, y in zip(a[:over], reversed(b[:over]))]
        merged = sorted(a[over:] + mixed + b[over:], key=size)
        order += 1
        heapq.heappush(heap, ((merged[0][0] if len(merged) == windows else 0) - merged[-1][0], order, merged))
    groups = []
    for _, items in heap[0][2] if heap else []:
        group, open_ = [], [items]
        while open_:
            x = open_.pop()
            if isinstance(x, tuple):
                open_ += x
            else:
                group.append(x)
        groups.append(sorted(group))
    return groups


def even_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Groups of near-equal sum, none above ``capacity``: one more group whenever one would be."""
    total = sum(lengths)
    windows = math.ceil(total / capacity)
    while True:
        groups = differencing(lengths, windows)
        most = max((sum(lengths[i] for i in g) for g in groups), default=0)
        if most <= capacity:
            return groups
        windows += 1


def _cut(pieces: list[tuple], capacity: int, grain: int) -> list[tuple]:
    """Cut the pieces of long documents small, and as many others as it takes for even windows."""
    wanted = GRAIN_SHARE * sum(p[2] for p in pieces)
    done = []
    for doc, start, length, tokens in sorted(pieces, key=lambda p: (p[3] <= capacity, -p[2])):
        if length > grain and (tokens > capacity or wanted > 0):
            wanted -= length
            done += [(doc, start + i, min(grain, length - i), tokens) for i in range(0, length, grain)]
        else:
            done.append((doc, start, length, tokens))
    return done


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    grain: int = GRAIN,
    batch_windows: int = BATCH_WINDOWS,
) -> DataFrame:
    """Tokenize documents and pack them into windows of at most ``capacity`` tokens.

    A document is its token ids followed by ``end_id``. Whole windows are cut off long documents
    first. What is left is dealt into windows by multiway differencing, ``batch_windows`` windows
    at a time: documents that fit a window stay whole, apart from the few that are needed to even
    the windows out; remainders of longer ones are cut into pieces of ``grain`` tokens.

    Each task packs the documents it reads as it goes, so nothing is shuffled, and a task that is
    run again gives the same windows. Returns one row per piece: ``<id_col>``, ``start`` (the
    document's ids before it), ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in that window). A null or empty text is just
    ``end_id``. Every input row is packed, rows with the same or a null id too; other columns of
    ``docs`` are not read. ``tokenizer_file`` must exist on every executor.
    """
    id_field = T.StructField(id_col, docs.schema[id_col].dataType)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 33
        kept: dict[int, tuple[object, bytes]] = {}
        waiting: list[tuple] = []
        count = tokens = 0
        schema = None

        def rows_of(windows: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            out = [[] for _ in range(7)]
            for window in windows:
                offset = 0
                for doc, start, length, total in window:
                    name, ids = kept[doc]
                    values = name, start, length, ids[4 * start : 4 * (start + length)], total, sequence, offset
                    for column, value in zip(out, values):
                        column.append(value)
                    offset += length
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)

        def even() -> pa.RecordBatch:
            pieces = _cut(waiting, capacity, grain)
            groups = even_windows([p[2] for p in pieces], capacity)
            return rows_of([[pieces[i] for i in g] for g in groups])

        for batch in batches:
            schema = schema or pa.schema(
                [
                    pa.field(id_col, batch.schema.field(0).type),
                    *(pa.field(n, pa.int64()) for n in ("start", "length")),
                    pa.field("ids", pa.binary()),
                    *(pa.field(n, pa.int64()) for n in ("doc_tokens", "sequence_id", "offset")),
                ]
            )
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                kept[count] = (name, ids)
                whole = total - total % capacity
                if whole:
                    yield rows_of([[(count, s, capacity, total)] for s in range(0, whole, capacity)])
                if total > whole:
                    waiting.append((count, whole, total - whole, total))
                    tokens += total - whole
                count += 1
                if tokens >= batch_windows * capacity:
                    yield even()
                    kept.clear()
                    waiting.clear()
                    tokens = 0
        if waiting:
            yield even()

    return docs.select(F.col(id_col), whole_text(text_col).alias("text")).mapInArrow(pack, T.StructType([id_field, *PIECES.fields]))
