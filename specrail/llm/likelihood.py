"""How likely a text is under a hierarchical Pitman-Yor model of the corpus."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specrail.llm.shared import stored, whole_text

#: The most frequent words, whose restaurants are kept as one table, and the groups that the others form by their endings.
HEAD, ENDINGS = 1792, 256
UNITS = HEAD + ENDINGS
#: A word is frequent if at least one token in so many is that word; there are never more such words than this.
FREQUENT = 1 << 21
DISCOUNT = STRENGTH = 0.75
SWEEPS, KEPT = 8, 4
#: The end of a text counts as a word with this key.
END = 0
#: Tokens, or distinct words, that a task gathers before it adds them up.
HELD = 1 << 21
#: Most texts whose pairs of words are sent on together.
PLACES = 1 << 15


class _Keys(dict):
    """64-bit keys of words: a hash whose lowest bits are the group of the word's last two letters."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD // 8:
            self.clear()
        ending = zlib.crc32(word.decode()[-2:].encode()) % ENDINGS
        self[word] = key = (xxhash.xxh3_64_intdigest(word) >> 9) * ENDINGS + ending
        return key

    def of(self, text: str) -> np.ndarray:
        """The keys of a text's words with A-Z made small, and of its end."""
        words = text.encode().lower().split()
        return np.fromiter((*map(self.__getitem__, words), END), np.int64, len(words) + 1)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    keys = _Keys()
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            yield part, [keys.of(t.as_py()) for t in part.column("text")]


def seated(customers: np.ndarray, pull: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Draw how many tables the customers of each dish take in their restaurant.

    They come one after the other and open a new table with a chance of ``pull`` against those
    already seated, less the discount for each table. Of many customers, an eighth of those already
    seated come at once.
    """
    tables = np.minimum(customers, 1)
    left, here = np.flatnonzero(customers > 1), 1
    while len(left):
        come = np.minimum(max(1, here // 8), customers[left] - here)
        chance = pull[left] / (pull[left] + here - DISCOUNT * tables[left])
        tables[left] += draw.binomial(come, chance)
        here += max(1, here // 8)
        left = left[customers[left] > here]
    return tables


def _predicted(customers: np.ndarray, tables: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """A restaurant's chances of each dish, a restaurant in each row."""
    new = STRENGTH + DISCOUNT * tables.sum(-1, keepdims=True)
    return (np.maximum(customers - DISCOUNT * tables, 0) + new * parents) / (STRENGTH + customers.sum(-1, keepdims=True))


def sampled_chances(follows: np.ndarray, endings: np.ndarray, sweeps: int = SWEEPS, kept: int = KEPT) -> np.ndarray:
    """The chance of each unit after each unit, averaged over ``kept`` Gibbs samples of the seating.

    ``follows[u, w]`` counts how often w follows u. Each of the first units has a restaurant of its
    own. Its parent is the restaurant of its ending, ``endings[u]``, which it shares with the other
    words of that ending, the rare ones too; their common parent is one restaurant for all texts.
    A table in a restaurant is a customer in its parent.
    """
    draw, head = np.random.default_rng(11), len(endings)
    own, shared = follows[:head], follows[head:]
    units = follows.shape[1]
    root = np.full((1, units), 1 / units)
    middle = np.repeat(root, len(shared), 0)
    opened = np.minimum(own, 1)
    opened_middle = np.minimum(shared, 1)
    total = np.zeros(follows.shape)
    at, below = np.nonzero(own), np.nonzero(np.ones_like(shared))
    for sweep in range(sweeps):
        pull = (STRENGTH + DISCOUNT * opened.sum(1))[at[0]] * middle[endings[at[0]], at[1]]
        opened[at] = seated(own[at], pull, draw)
        customers = shared.copy()
        np.add.at(customers, endings, opened)
        pull = (STRENGTH + DISCOUNT * opened_middle.sum(1))[below[0]] * root[0, below[1]]
        opened_middle = seated(customers.ravel(), pull, draw).reshape(customers.shape)
        guests = opened_middle.sum(0, keepdims=True)
        tables = seated(guests[0], np.full(units, (STRENGTH + DISCOUNT * np.count_nonzero(guests)) / units), draw)
        root = _predicted(guests, tables[None], np.full((1, units), 1 / units))
        middle = _predicted(customers, opened_middle, root)
        if sweep >= sweeps - kept:
            total[head:] += middle
            for i in range(0, head, 256):
                rows = slice(i, min(i + 256, head))
                total[rows] += _predicted(own[rows], opened[rows], middle[endings[rows]])
    return total / kept


@dataclass
class WordModel:
    """Frequent words with their counts and units, and the chances of units after one another."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    within: np.ndarray
    chances: np.ndarray | None = None

    def found(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key stands among the frequent words (-1: nowhere), and its unit."""
        at = np.searchsorted(self.words, keys).clip(max=len(self.words) - 1)
        at = np.where(self.words[at] == keys, at, -1)
        return at, np.where(at >= 0, self.units[at], HEAD + (keys & (ENDINGS - 1)))


def _counted_words(docs: DataFrame) -> DataFrame:
    """Every word's key with its occurrences in all texts and in those to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch, texts in _batches(batches):
            learn = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), [len(t) for t in texts])
            held.append((np.concatenate(texts), learn))
            size += len(learn)
            if size > HELD:
                yield summed(held)
                held, size = [], 0
        if held:
            yield summed(held)

    def summed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        learnt = np.bincount(at, np.concatenate([x for _, x in held]), len(words)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.bincount(at)), pa.array(learnt)], ["word", "n", "learnt"])

    parts = docs.select("learn", "text").mapInArrow(count, "word long, n long, learnt long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("learnt").alias("learnt"))


def _followers(docs: DataFrame, model: WordModel) -> np.ndarray:
    """How often each unit follows each unit; a text starts after an end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(UNITS * UNITS, np.int64)
        for _, texts in _batches(batches):
            units = model.found(np.r_[END, np.concatenate(texts)])[1]
            np.add.at(sums, units[:-1] * UNITS + units[1:], 1)
        pairs = np.flatnonzero(sums)
        for i in range(0, len(pairs), 1 << 18):
            part = pairs[i : i + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(sums[part])], ["pair", "n"])

    pairs = docs.where("learn").select("text").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    follows = np.zeros(UNITS * UNITS, np.int64)
    follows[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    return follows.reshape(UNITS, UNITS)


def fit_words(docs: DataFrame, words: DataFrame, tokens: int) -> WordModel:
    """Fit a model on the texts marked ``learn``. Its size is bounded, whatever the size of the corpus.

    ``words`` are all words with their counts, and ``tokens`` is the sum of those.
    """
    frequent = words.where(F.col("n") * FREQUENT >= tokens).toArrow().sort_by("word")
    keys, counts = frequent["word"].to_numpy(), frequent["learnt"].to_numpy()
    units = HEAD + (keys & (ENDINGS - 1))
    head = np.lexsort((keys, -counts))[:HEAD]
    units[head] = np.arange(len(head))
    group = (F.col("word").bitwiseAND(F.lit(ENDINGS - 1))).alias("ending")
    within = np.zeros(ENDINGS)
    for row in words.groupBy(group).agg(F.sum("learnt").alias("n")).collect():
        within[row.ending] = row.n
    np.subtract.at(within, keys[head] & (ENDINGS - 1), counts[head])
    model = WordModel(keys, counts, units, within)
    endings = np.zeros(HEAD, np.int64)
    endings[: len(head)] = keys[head] & (ENDINGS - 1)
    model.chances = np.log10(sampled_chances(_followers(docs, model), endings)).astype(np.float32)
    return model


class _Pairs:
    """Gathers what follows the words without a place in the table, and deals it out by the word before."""

    def __init__(self, buckets: int):
        self.buckets, self.part = buckets, TaskContext.get().partitionId() << 32
        self.clear()

    def clear(self) -> None:
        self.texts, self.size, self.held = 0, 0, []

    def add(self, before: np.ndarray, units: np.ndarray, texts: np.ndarray, learn: np.ndarray) -> None:
        """Each pair is the key of the word before with the unit after it in the lowest bits."""
        self.held.append((before << 11 | units, (texts << 1 | learn).astype(np.uint16)))
        self.size += len(units)

    def dealt(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """What was gathered, in one row for each bucket; then start anew."""
        pairs, texts = (np.concatenate(x) for x in zip(*self.held))
        bucket = ((pairs >> 19 & (1 << 45) - 1) % self.buckets).astype(np.min_scalar_type(self.buckets))
        order = np.argsort(bucket, kind="stable")
        ends = np.cumsum(np.bincount(bucket, minlength=self.buckets))
        for i in np.flatnonzero(np.diff(ends, prepend=0)):
            own = order[ends[i - 1] if i else 0 : ends[i]]
            row = {"bucket": int(i), "part": self.part, "places": texts[own].tobytes(), "pairs": pairs[own].tobytes()}
            yield pa.RecordBatch.from_pylist([row], schema)
        self.part += 1
        self.clear()


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def own_chances(pairs: np.ndarray, learn: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The log10 chance of the unit in each pair in the restaurant of the word before it.

    ``pairs`` has all pairs of its words. The parent of a word's restaurant is that of its ending, a row of ``shared``.
    """
    order = np.argsort(pairs)
    ordered = pairs[order]
    dishes = np.flatnonzero(np.diff(ordered, prepend=~ordered[0]))
    words = ordered[dishes] >> 11
    rooms = np.flatnonzero(np.diff(words, prepend=~words[0]))
    room = np.repeat(np.arange(len(rooms)), np.diff(rooms, append=len(words)))
    parents = 10.0 ** shared[words & (ENDINGS - 1), ordered[dishes] & 2047]
    customers = np.add.reduceat(learn[order].astype(np.int64), dishes)
    opened = np.add.reduceat(np.minimum(customers, 1), rooms)
    tables = seated(customers, (STRENGTH + DISCOUNT * opened)[room] * parents, np.random.default_rng(11))
    new = STRENGTH + DISCOUNT * np.add.reduceat(tables, rooms)
    chances = (customers - DISCOUNT * tables + new[room] * parents) / (STRENGTH + np.add.reduceat(customers, rooms)[room])
    found = np.empty(len(pairs))
    found[order] = np.repeat(np.log10(chances), np.diff(dishes, append=len(pairs)))
    return found


def _with_own_chances(parts: DataFrame, shared: np.ndarray) -> DataFrame:
    """Add to the score of each text what its pairs add; all pairs of a word meet in one bucket."""

    def seat(rows: pa.Table) -> pa.Table:
        texts = rows.filter(pc.is_null(rows["pairs"]))
        dealt = rows.filter(pc.is_valid(rows["pairs"]))
        if not len(dealt):
            return texts
        places = _joined(dealt["places"], np.uint16)
        chances = own_chances(_joined(dealt["pairs"], np.int64), places & 1, shared)
        ends = np.cumsum(pc.binary_length(dealt["places"]).to_numpy() // 2)
        sums = []
        for start, end in zip([0, *ends], ends):
            of = places[start:end] >> 1
            first = np.flatnonzero(np.diff(of.astype(np.int64), prepend=-1))
            sums.append((of[first].tobytes(), np.add.reduceat(chances[start:end], first).tobytes()))
        for name, values in zip(("places", "pairs"), zip(*sums)):
            dealt = dealt.set_column(dealt.schema.get_field_index(name), name, pa.array(values, pa.binary()))
        return pa.concat_tables([texts, dealt.cast(texts.schema)])

    def add(rows: pa.Table) -> pa.Table:
        texts = rows.filter(pc.is_null(rows["pairs"]))
        dealt = rows.filter(pc.is_valid(rows["pairs"]))
        more = np.bincount(_joined(dealt["places"], np.uint16), _joined(dealt["pairs"], np.float64), PLACES)
        score = texts["score"].to_numpy() + more[texts["place"].to_numpy()]
        return texts.set_column(texts.schema.get_field_index("score"), "score", pa.array(score)).select(kept.names)

    kept = parts.drop("bucket", "part", "place", "places", "pairs").schema
    return parts.groupBy("bucket").applyInArrow(seat, parts.schema).groupBy("part").applyInArrow(add, kept)


def text_likelihood(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts with a model learnt from those rows for which ``learn`` is true.

    Tokens are the words between white space, with A-Z made small, and one end. The chance of a word
    depends on the one before: every word has a restaurant of its own, whose parent is that of its last
    two letters. Those of the most frequent words are seated by :func:`sampled_chances`, all others by
    :func:`own_chances`. As followers, rare words share a dish by their last two letters; within that group,
    a word's chance follows its own count, and a word never seen counts as ``DISCOUNT`` occurrences. Counts cover all texts. Those of frequent
    words go to every task; the others are joined, and none of them makes up more than one token in
    ``FREQUENT``.

    Returns one row per input row: ``<id_col>``, ``learnt`` (whether it was learnt from),
    ``n_tokens``, ``n_known`` (tokens seen while learning), ``train_tokens``, ``base_score`` (log10
    probability by add-one smoothed counts alone), ``score`` (the model's log10 probability) and
    ``perplexity`` per token. A null text counts as empty: an end and nothing else. A null ``learn``
    is false. Repeated rows count each time. Other columns are not read. With nothing to learn from,
    all words are equally unlikely; an empty table gives an empty result. Words are told apart by
    64-bit hashes.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), whole_text(text_col).alias("text"))
    words = stored(_counted_words(texts), "word-counts")
    sums = words.agg(F.sum("n"), F.sum("learnt"), F.count(F.when(F.col("learnt") > 0, 1))).first()
    tokens, trained, known = (x or 0 for x in sums)
    model = fit_words(texts, words, tokens) if tokens else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _Pairs(buckets)
        for batch, found in _batches(batches):
            if pairs.size > HELD // 2 or pairs.texts + len(found) > PLACES:
                yield from pairs.dealt(schema)
            ends = np.cumsum([len(t) for t in found])
            starts = np.r_[0, ends[:-1]]
            keys = np.concatenate(found)
            at, units = model.found(keys)
            count = np.where(at >= 0, model.counts[at], 0)
            rare = at < 0
            before = np.r_[END, keys[:-1]]
            units_before = np.r_[model.found(before[:1])[1], units[:-1]]
            chance = model.chances[units_before, units].astype(np.float64)
            apart = units_before >= HEAD
            chance[apart] = 0
            places = pairs.texts + np.arange(len(found))
            of = np.repeat(np.arange(len(found)), ends - starts)[apart]
            pairs.add(before[apart], units[apart], places[of], batch.column("learn").to_numpy(zero_copy_only=False)[of])
            grouped = units >= HEAD
            chance[grouped] -= np.log10(model.within[units[grouped] - HEAD] + DISCOUNT)
            chance[grouped & ~rare] += np.log10(np.maximum(count[grouped & ~rare], DISCOUNT))
            own = [np.unique(keys[s:e][rare[s:e]], return_counts=True) for s, e in zip(starts, ends)]
            lengths = pa.array(np.r_[0, np.cumsum([len(k) for k, _ in own])].astype(np.int32))
            lists = [pa.ListArray.from_arrays(lengths, pa.array(np.concatenate([o[i] for o in own]).astype(np.int64))) for i in (0, 1)]
            sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), np.log10(count + 1.0), chance)]
            columns = [batch.column("id"), batch.column("learn"), pa.array(ends - starts), *map(pa.array, sums), *lists]
            n = len(batch)
            where = [pa.array(np.full(n, (pairs.part + (pairs.part >> 32)) % buckets, np.int32)), pa.array(np.full(n, pairs.part)), pa.array(places.astype(np.int32))]
            scored = pa.RecordBatch.from_arrays([*columns, *where, pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())], names)
            schema = scored.schema
            yield scored
            pairs.texts += n
        if pairs.texts:
            yield from pairs.dealt(schema)

    buckets = max(64, tokens // HELD)
    names = ["id", "learnt", "n_tokens", "n_known", "base", "score", "rare", "times", "bucket", "part", "place", "places", "pairs"]
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, learnt boolean, n_tokens long, n_known long, base double, score double, rare array<long>, times array<long>"
    parts = texts.mapInArrow(score, f"{schema}, bucket int, part long, place int, places binary, pairs binary")
    whole_scores = _with_own_chances(parts, model.chances[HEAD:]) if model else parts.select(*names[:8])
    scored = stored(whole_scores.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), "r.times")
    n = F.col("learnt")
    rest = rare.join(words.select("word", "learnt"), "word").groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times"))).alias("known"),
        F.sum(F.col("times") * F.log10(n + 1)).alias("rest_base"),
        F.sum(F.col("times") * F.log10(F.greatest(n, F.lit(DISCOUNT)))).alias("rest_score"),
    )
    whole = scored.join(rest, "row", "left").na.fill(0, ["known", "rest_base", "rest_score"])
    total = F.col("score") + F.col("rest_score")
    return whole.select(
        F.col("id").alias(id_col),
        "learnt",
        "n_tokens",
        (F.col("n_known") + F.col("known")).alias("n_known"),
        F.lit(trained).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rest_base") - F.col("n_tokens") * float(np.log10(trained + known + 1))).alias("base_score"),
        total.alias("score"),
        F.pow(F.lit(10.0), -total / F.col("n_tokens")).alias("perplexity"),
    )
