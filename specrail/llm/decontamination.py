"""Benchmark passages in documents: latent and rare-word search, then word order and answer checks."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from specrail.llm.shared import whole_text

#: Words of a searched window and from one window's start to the next.
WINDOW, STEP = 48, 16
#: Words of a long text that are searched at a time; stretches overlap by more than a passage.
STRETCH = 100_000
#: Dimensions of the latent space, and further random ones while it is found.
RANK, SPARE, PASSES = 96, 16, 2
#: Cosine from which a window is compared word by word.
COSINE = 0.7
#: Least share of a passage's words that a document has in the same order.
IN_ORDER = 0.7
#: Without an answer of its own, a passage's rarest words stand for it; this share must be there.
RAREST, ANSWER = 6, 0.5
#: Passages that are searched for in one pass over the documents.
BLOCK = 5000
_WORDS = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def common_in_order(places: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``places[w]`` has a bit for each place of ``w``."""
    every = row = (1 << size) - 1
    for w in words:
        if m := places.get(w):
            both = row & m
            row = (row + both | row - both) & every
    return size - row.bit_count()


def span_of(size):
    """Words of a document in which a passage of ``size`` words is looked for."""
    return size + size // 4 + 2


def latent_space(spark: SparkSession, rows: list[np.ndarray], weights: np.ndarray, rank: int) -> np.ndarray:
    """The main directions of the weighted word counts of passages, by randomised SVD on Spark.

    A random basis is multiplied by the passages' Gram matrix again and again, each task adding the
    part of its own passages, and made orthogonal in between; the small matrix that is left is
    decomposed exactly. Returns a matrix of words by dimensions.
    """
    size = min(rank + SPARE, len(rows), len(weights))
    data = spark.createDataFrame([(r.astype("<i4").tobytes(),) for r in rows], "words binary").repartition(min(8, 1 + len(rows) // 500))

    def times_gram(basis: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(basis.shape, np.float32)
            for batch in batches:
                for row in batch.column(0).to_pylist():
                    at, counts = np.unique(np.frombuffer(row, "<i4"), return_counts=True)
                    x = counts * weights[at]
                    x /= np.linalg.norm(x)
                    total[at] += np.outer(x, x @ basis[at])
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

        parts = data.mapInArrow(part, "part binary").toLocalIterator()
        return sum(np.frombuffer(p["part"], np.float32).reshape(basis.shape).astype(float) for p in parts)

    basis = np.linalg.qr(np.random.default_rng(11).normal(size=(len(weights), size)))[0]
    for _ in range(PASSES):
        basis = np.linalg.qr(times_gram(basis))[0]
    values, turn = np.linalg.eigh(basis.T @ times_gram(basis))
    return basis @ turn[:, np.argsort(-values)[:rank]]


@dataclass
class PassageIndex:
    """Benchmark passages in latent space, with what their exact check needs.

    ``number`` gives each benchmark word its number from 1; all other words are 0.
    """

    number: dict[str, int]
    weighted: np.ndarray
    latent: np.ndarray
    items: list
    passages: list[np.ndarray]
    answers: list[set[int]]
    signs: list[tuple[list[int], int]]
    cosine: float
    in_order: float

    def __post_init__(self):
        self.places = []
        for passage in self.passages:
            places = defaultdict(int)
            for i, w in enumerate(passage.tolist()):
                places[w] |= 1 << i
            self.places.append(dict(places))
        of = np.repeat(np.arange(len(self.signs), dtype=np.int32), [len(s) for s, _ in self.signs])
        words = np.concatenate([s for s, _ in self.signs])
        self.signed = of[np.argsort(words, kind="stable")]
        self.n_signed = np.bincount(words, minlength=len(self.number) + 1)
        self.first_signed = np.cumsum(self.n_signed) - self.n_signed
        self.needed = np.array([n for _, n in self.signs])
        self.spans = span_of(np.array([len(p) for p in self.passages]))

    def found(self, text: str) -> dict[int, float]:
        """The passages that a text has, with the share of their words that it has in order."""
        words = words_of(text)
        ids = np.fromiter(map(self.number.get, words, repeat(0)), np.int32, len(words))
        best: dict[int, float] = {}
        for i in range(0, max(1, len(ids)), STRETCH):
            for passage, share in self._found(ids[i : i + STRETCH + 2 * WINDOW]).items():
                best[passage] = max(share, best.get(passage, 0.0))
        return best

    def _found(self, ids: np.ndarray) -> dict[int, float]:
        at = np.flatnonzero(ids)
        if len(at) < 3:
            return {}
        steps = at // STEP
        starts = np.flatnonzero(np.r_[True, steps[1:] != steps[:-1]])
        windows = np.zeros((steps[-1] + WINDOW // STEP, self.weighted.shape[1]), np.float32)
        sums = np.add.reduceat(self.weighted[ids[at]], starts, axis=0)
        for k in range(WINDOW // STEP):
            windows[steps[starts] + k] += sums
        size = np.sqrt(np.einsum("ij,ij->i", windows, windows))
        near = np.argwhere(windows @ self.latent.T > self.cosine * np.maximum(size, 1e-6)[:, None])
        best: dict[int, float] = {}
        last, words_here = -1, set()
        for end, passage in near.tolist():
            answer = self.answers[passage]
            if end != last:
                start = (end + 1) * STEP - WINDOW
                last, words_here = end, set(ids[max(0, start - WINDOW) : start + 2 * WINDOW].tolist())
            if best.get(passage, 0) < 1 and len(answer & words_here) >= ANSWER * len(answer):
                size = len(self.passages[passage])
                share = self._share(ids, start - size, start + WINDOW + size, passage)
                if share >= self.in_order and share > best.get(passage, 0):
                    best[passage] = share
        for passage, start, end in self._signed(ids, at):
            if best.get(passage, 0) < 1:
                share = self._share(ids, start, end, passage)
                if share >= self.in_order and share > best.get(passage, 0):
                    best[passage] = share
        return best

    def _signed(self, ids: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Passages with the stretches where enough of their signs stand close together.

        No stretch that passes the order and answer checks has fewer, so none is missed, however
        short the passage and however many others there are.
        """
        times = self.n_signed[ids[at]]
        at, times = at[times > 0], times[times > 0]
        ends = np.cumsum(times)
        if not len(ends):
            return
        place = np.repeat(at, times)
        passage = self.signed[np.arange(ends[-1]) + np.repeat(self.first_signed[ids[at]] - ends + times, times)]
        enough = (np.bincount(passage, minlength=len(self.needed)) >= self.needed)[passage]
        place, passage = place[enough], passage[enough]
        order = np.argsort(passage, kind="stable")
        place, passage = place[order], passage[order]
        last = np.arange(len(place)) + self.needed[passage] - 1
        inside = np.minimum(last, len(place) - 1)
        close = (last == inside) & (passage[inside] == passage) & (place[inside] - place < self.spans[passage])
        place, passage = place[close], passage[close]
        if not len(place):
            return
        span = self.spans[passage]
        new = np.flatnonzero(np.r_[True, (passage[1:] != passage[:-1]) | (place[1:] - place[:-1] >= span[1:])])
        until = np.r_[new[1:], len(place)] - 1
        yield from zip(passage[new].tolist(), (place[new] - span[new]).tolist(), (place[until] + 2 * span[new]).tolist())

    def _share(self, ids: np.ndarray, start: int, end: int, passage: int) -> float:
        """The best match of a passage with a stretch of about its own length between two places."""
        size, places, answer = len(self.passages[passage]), self.places[passage], self.answers[passage]
        span, most = span_of(size), 0.0
        near = ids[max(0, start) : max(0, end)].tolist()
        for i in range(0, max(1, len(near) - span + 1 + span // 8), max(1, span // 8)):
            part = near[i : i + span]
            if len(answer.intersection(part)) >= ANSWER * len(answer):
                most = max(most, common_in_order(places, size, part) / size)
        return most


def signs_of(passage: np.ndarray, weights: np.ndarray, answered: bool, in_order: float) -> tuple[list[int], int]:
    """A passage's rarest words, and how many of them any stretch that repeats it must have.

    A stretch may lack so many of the passage's words; what it has of the signs beyond those is
    certain. If the rarest words also stand for the answer, their least share is certain too.
    """
    missing = int(len(passage) * (1 - in_order) + 1e-9)
    words = sorted(set(passage.tolist()), key=lambda w: (-weights[w], w))[: RAREST + missing * answered]
    return words, max(1, len(words) - missing, 0 if answered else math.ceil(ANSWER * len(words)))


def passage_index(
    spark: SparkSession, benchmark: list[tuple], cosine: float = COSINE, in_order: float = IN_ORDER, rank: int = RANK
) -> PassageIndex | None:
    """Index (id, text, answer or None) items; None if no item has three words or more.

    Items longer than a window are searched for by each window of their own.
    """
    items, texts, given = [], [], []
    for item, text, answer in benchmark:
        words = words_of(text or "")
        for start in range(0, max(1, len(words) - WINDOW // 2), WINDOW):
            part = words[start : start + WINDOW + WINDOW // 2]
            if len(part) >= 3:
                items.append(item)
                texts.append(part)
                given.append(set(words_of(answer or "")))
    if not texts:
        return None
    spread = Counter(w for t in texts for w in set(t))
    spread.update(w for g in given for w in g if w not in spread)
    number = {w: i for i, w in enumerate(sorted(spread), 1)}
    weights = np.array([0.0, *(np.log((1 + len(texts)) / spread[w]) for w in sorted(spread))])
    passages = [np.array([number[w] for w in t], np.int32) for t in texts]
    signs = [signs_of(p, weights, bool(g), in_order) for g, p in zip(given, passages)]
    answers = [{number[w] for w in g} if g else set(s) for g, (s, _) in zip(given, signs)]
    weighted = (weights[:, None] * latent_space(spark, passages, weights, rank)).astype(np.float32)
    latent = np.stack([weighted[p].sum(0) for p in passages])
    latent /= np.linalg.norm(latent, axis=1, keepdims=True).clip(1e-6)
    return PassageIndex(number, weighted, latent, items, passages, answers, signs, cosine, in_order)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    answer_col: str | None = None,
    cosine: float = COSINE,
    in_order: float = IN_ORDER,
    block: int = BLOCK,
) -> DataFrame:
    """Find the documents that repeat or paraphrase a benchmark item.

    Every whole text is searched in overlapping windows. A window close to an item in the latent
    space of the benchmark's word weights is compared with it, and so is every stretch of about the
    item's length that has enough of its rarest words: the longest common subsequence must hold
    ``in_order`` of the item's words, and the item's answer must be there too (its rarest words where
    the benchmark has no answers).

    Returns ``<id_col>``, ``item_id`` and ``overlap`` (that share), one row per document row and item
    found. The benchmark is read in blocks of ``block`` items, each sent to all tasks and searched for
    in a pass of its own, so a large benchmark takes longer but a task needs no more memory; the driver
    keeps the index of every block. Word weights come from the items of a block, so a paraphrase close to a
    limit may be found with one choice of blocks and not with another. Null and empty texts and items of
    fewer than three words match nothing; equal items are all reported; other columns are not read.
    """
    spark = docs.sparkSession
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_col).alias("item"), whole_text(text_col).alias("text"), answer.alias("answer"))
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("item_id", benchmark.schema[item_col].dataType),
            T.StructField("overlap", T.DoubleType()),
        ]
    )
    texts = docs.select(F.col(id_col), whole_text(text_col).alias("text"))
    result = spark.createDataFrame([], schema)
    waiting: list[tuple] = []

    def search(part: list[tuple]) -> DataFrame:
        index = passage_index(spark, part, cosine, in_order)
        if index is None:
            return spark.createDataFrame([], schema)
        item_type = to_arrow_schema(T.StructType([schema[1]])).field(0).type

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names, found, shares = [], [], []
                for name, text in zip(batch.column(0), batch.column(1)):
                    best: dict = {}
                    for passage, share in index.found(text.as_py()).items():
                        item = index.items[passage]
                        best[item] = max(share, best.get(item, 0.0))
                    names += [name.as_py()] * len(best)
                    found += best
                    shares += best.values()
                columns = [pa.array(names, batch.schema.field(0).type), pa.array(found, item_type), pa.array(shares, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return texts.mapInArrow(scan, schema)

    for row in items.toLocalIterator():
        waiting.append(tuple(row))
        if len(waiting) == block:
            result = result.unionByName(search(waiting))
            waiting = []
    return result.unionByName(search(waiting)) if waiting else result
