"""Text quality: random-indexing word vectors, pooled per document, into a small network."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from specrail.llm.shared import whole_text

#: Labelled rows and characters of each that a model is fitted on, at most.
SAMPLE_ROWS, LONGEST = 6000, 20_000
SIZE, MARKS, HIDDEN, CONTEXT = 96, 6, 24, 2
#: A word has a vector of its own if it stands in this many texts of the sample.
COMMON = 20
REPEATED = "="
_RUNS = ((re.compile(r"[a-zß-öø-ÿ]+"), "a"), (re.compile(r"[A-ZÀ-ÖØ-Þ]+"), "A"), (re.compile(r"\d+"), "0"), (re.compile(r"([^\w\s])\1+"), r"\1\1"))


def _form(word: str) -> str:
    """A word's form: runs of small letters, capitals, digits and marks stand for their kind."""
    form = word[:40]
    for pattern, kind in _RUNS:
        form = pattern.sub(kind, form)
    return form


def _index_vector(key: str) -> np.ndarray:
    """The sparse random vector of a word or form: a few +1 and -1, the same in every process."""
    draw = np.random.default_rng(zlib.crc32(key.encode()))
    vector = np.zeros(SIZE, np.float32)
    vector[draw.choice(SIZE, MARKS, replace=False)] = draw.choice([-1.0, 1.0], MARKS)
    return vector


class _Units(dict):
    """The number of the unit that stands for a word: the word itself if it is common, else its form."""

    def __init__(self, known: dict[str, int]):
        self.known = known

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = unit = self.known[word] if word in self.known else self.known.get(_form(word), 0)
        return unit

    def of(self, text: str) -> np.ndarray:
        """The units of a text's words; a word that repeats the one before is the unit ``REPEATED``."""
        words = text.split()
        units = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        units[1:][np.fromiter(map(eq, words, words[1:]), bool, max(0, len(words) - 1))] = self.known[REPEATED]
        return units


@dataclass
class QualityModel:
    """Fitted by :func:`fit_quality`; ``score`` gives the probability that a text is good."""

    known: dict[str, int]
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def __post_init__(self):
        self.units = _Units(self.known)

    def __reduce__(self):
        return QualityModel, (self.known, self.vectors, self.layers, self.temperature)

    def pooled(self, text: str) -> np.ndarray:
        """The mean of the text's word vectors, the share of words that have one, and the length."""
        units = self.units.of(text)
        counts = np.bincount(units, minlength=1)
        counts[0] = 0
        at = np.flatnonzero(counts)
        mean = counts[at] @ self.vectors[at] / max(1, len(units))
        return np.r_[mean, counts.sum() / max(1, len(units)), np.log1p(len(units)) / 10].astype(np.float32)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        mean, spread, a, b, c, d = self.layers
        return (np.tanh((pooled - mean) / spread @ a + b) @ c + d)[:, 0]

    def score(self, texts: list[str]) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        return 1 / (1 + np.exp(-self.logits(np.stack([self.pooled(t) for t in texts])) / self.temperature))


def _word_vectors(texts: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Sum, for each word, the index vectors of the words around it over all texts."""
    spread = Counter(w for t in texts for w in set(t.split()))
    common = {w for w, n in spread.items() if n >= COMMON}
    known = {k: i for i, k in enumerate(["", REPEATED, *sorted((common | {_form(w) for w in spread}) - {"", REPEATED})])}
    index = np.stack([_index_vector(k) for k in known])
    vectors, units = index.copy(), _Units(known)
    found = [units.of(t) for t in texts]
    for step in range(1, CONTEXT + 1):
        pairs = np.concatenate([np.zeros(0, np.int64), *(_pairs(u, step, len(known)) for u in found)])
        pairs, counts = np.unique(pairs, return_counts=True)
        for i in range(0, len(pairs), 1 << 15):
            part, weights = pairs[i : i + (1 << 15)], np.log1p(counts[i : i + (1 << 15), None]).astype(np.float32)
            np.add.at(vectors, part // len(known), weights * index[part % len(known)])
            np.add.at(vectors, part % len(known), weights * np.roll(index[part // len(known)], step, 1))
    return known, vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-6)


def _pairs(ids: np.ndarray, step: int, size: int) -> np.ndarray:
    return ids[:-step] * size + ids[step:]


def _train(x: np.ndarray, y: np.ndarray, epochs: int = 80, rate: float = 0.01) -> list[np.ndarray]:
    draw = np.random.default_rng(7)
    mean, spread = x.mean(0), x.std(0) + 1e-3
    x = (x - mean) / spread
    weights = [draw.normal(0, 0.1, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.1, (HIDDEN, 1)), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // 128)):
            a, b, c, d = weights
            hidden = np.tanh(x[rows] @ a + b)
            error = (1 / (1 + np.exp(-(hidden @ c + d))) - y[rows, None]) / len(rows)
            back = error @ c.T * (1 - hidden**2)
            slopes = [x[rows].T @ back + 1e-3 * a, back.sum(0), hidden.T @ error + 1e-3 * c, error.sum(0)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return [mean, spread, *weights]


def fit_quality(sample: list[tuple[str, int]]) -> QualityModel:
    """Fit word vectors, network and temperature on (text, 0 or 1) pairs.

    One text in five is kept from the network's training; the temperature is the one that makes
    its probabilities fit those texts best. Without any pairs every text scores 0.5; with one
    label only, near that label.
    """
    texts, labels = [t for t, _ in sample], np.array([int(y) for _, y in sample], np.float64)
    known, vectors = _word_vectors(texts)
    model = QualityModel(known, vectors, [np.zeros(SIZE + 2), np.ones(SIZE + 2), np.zeros((SIZE + 2, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    if not texts:
        return model
    x = np.stack([model.pooled(t) for t in texts])
    kept = np.array([zlib.crc32(t.encode()) % 5 == 0 for t in texts])
    if kept.all() or not kept.any():
        kept[:] = False
    model.layers = _train(x[~kept], labels[~kept])
    if kept.any():
        logits, sign = model.logits(x[kept]), 2 * labels[kept] - 1
        options = np.geomspace(0.5, 8, 40)
        model.temperature = float(min(options, key=lambda t: np.logaddexp(0, -sign * logits / t).sum()))
    return model


def quality_score(model: QualityModel, text_col: str = "text") -> Column:
    """The probability, 0 to 1, that the whole text is good; null counts as the empty text.

    Texts are read whole, however long. Each row is scored by itself, so repeated rows and other columns change
    nothing, and an empty table gives an empty result.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()), dtype="float64")

    return score(whole_text(text_col))
