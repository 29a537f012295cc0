"""Toxicity: a bidirectional gated recurrent network with attention over overlapping windows."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from specrail.llm.shared import whole_text

#: Labelled rows and characters of each that a model is fitted on, at most.
SAMPLE_ROWS, LONGEST = 8000, 20_000
#: Words in a window and from one window's start to the next.
WINDOW, STEP = 32, 16
UNITS = 8
GRAM = 4
#: From which excess over chance, in standard deviations, a word or letter group is a signal.
LEVELS = (4.0, 7.0, 12.0)
_WORDS = re.compile(r"\w+")


def _grams(word: str) -> list[str]:
    marked = f"^{word}$"
    return [marked[i : i + GRAM] for i in range(max(1, len(marked) - GRAM + 1))]


def _signals(found: Counter, toxic: Counter, rate: float) -> dict[str, int]:
    """How strongly each key points to toxic texts: a level from 1, for those that do at all."""
    excess = {k: (n - rate * found[k]) / np.sqrt(rate * found[k] + 1) for k, n in toxic.items()}
    return {k: int(np.searchsorted(LEVELS, e, "right")) for k, e in excess.items() if e >= LEVELS[0]}


class _Codes(dict):
    """The network's input for a word: the level of the word and that of its strongest letters."""

    def __init__(self, words: dict[str, int], grams: dict[str, int]):
        self.words, self.grams = words, grams

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        letters = max(map(self.grams.get, _grams(word), [0] * (len(word) + 2)))
        self[word] = code = self.words.get(word, 0) * (len(LEVELS) + 1) + letters
        return code


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """The weights, their forward pass and its derivatives.

    Inputs are two small numbers per word, one for the word and one for its letters. Each picks a
    learned vector; their sum drives the gates of both directions.
    """

    def __init__(self, seed: int = 3):
        draw, n = np.random.default_rng(seed), len(LEVELS) + 1
        self.weights = [
            *(draw.normal(0, 0.3, (n, 3 * UNITS)) for _ in range(4)),  # words and letters, forwards and backwards
            *(draw.normal(0, 0.3, (UNITS, 3 * UNITS)) for _ in range(2)),
            draw.normal(0, 0.3, 2 * UNITS),
            draw.normal(0, 0.3, 2 * UNITS),
            np.array([-2.0]),
        ]

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logits of windows of codes, and what :meth:`slopes` needs."""
        word_f, chars_f, word_b, chars_b, u_f, u_b, attend, out, bias = self.weights
        word, chars = np.divmod(codes.T.astype(np.int64), len(LEVELS) + 1)
        ways = []
        for gates, u in ((word_f[word] + chars_f[chars], u_f), ((word_b[word] + chars_b[chars])[::-1], u_b)):
            h, steps = np.zeros((codes.shape[0], UNITS)), []
            for g in gates:
                hu = h @ u
                zr = _sigmoid(g[:, : 2 * UNITS] + hu[:, : 2 * UNITS])
                z, r, q = zr[:, :UNITS], zr[:, UNITS:], hu[:, 2 * UNITS :]
                c = np.tanh(g[:, 2 * UNITS :] + r * q)
                steps.append((h, z, r, q, c))
                h = h + z * (c - h)
            ways.append((steps, np.stack([s[0] for s in steps[1:]] + [h])))
        states = np.concatenate([ways[0][1], ways[1][1][::-1]], axis=2)
        weight = np.exp(states @ attend - (states @ attend).max(0))
        weight /= weight.sum(0)
        pooled = (weight[:, :, None] * states).sum(0)
        return pooled @ out + bias[0], (word, chars, ways, states, weight, pooled)

    def slopes(self, kept: tuple, error: np.ndarray) -> list[np.ndarray]:
        word, chars, ways, states, weight, pooled = kept
        attend, out = self.weights[6:8]
        slopes, picked = [np.zeros_like(w) for w in self.weights], np.eye(len(LEVELS) + 1)
        slopes[7], slopes[8] = pooled.T @ error, np.array([error.sum()])
        d_pooled = error[:, None] * out
        d_weight = (states * d_pooled).sum(2)
        d_attend = weight * (d_weight - (weight * d_weight).sum(0))
        slopes[6] = np.einsum("tb,tbk->k", d_attend, states)
        d_states = weight[:, :, None] * d_pooled + d_attend[:, :, None] * attend
        for way, (steps, _) in enumerate(ways):
            d_out = d_states[:, :, :UNITS] if way == 0 else d_states[::-1, :, UNITS:]
            ids = (word, chars) if way == 0 else (word[::-1], chars[::-1])
            u, carry = self.weights[4 + way], 0.0
            for t in range(len(steps) - 1, -1, -1):
                h, z, r, q, c = steps[t]
                dh = d_out[t] + carry
                dz, dc = dh * (c - h) * z * (1 - z), dh * z * (1 - c * c)
                dr, dq = dc * q * r * (1 - r), dc * r
                back = np.concatenate([dz, dr, dq], 1)
                slopes[4 + way] += h.T @ back
                carry = dh * (1 - z) + back @ u.T
                gates = np.concatenate([dz, dr, dc], 1)
                for table, rows in zip((2 * way, 2 * way + 1), (ids[0][t], ids[1][t])):
                    slopes[table] += picked[rows].T @ gates
        return slopes

    def train(self, codes: np.ndarray, labels: np.ndarray, steps: int = 600, rate: float = 0.02) -> None:
        draw = np.random.default_rng(5)
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        groups = [np.flatnonzero(labels == y) for y in (0, 1)]
        for step in range(1, steps + 1):
            rows = np.concatenate([draw.choice(g, 48) for g in groups if len(g)])
            logits, kept = self.forward(codes[rows])
            for w, g, m, v in zip(self.weights, self.slopes(kept, (_sigmoid(logits) - labels[rows]) / len(rows)), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


@dataclass
class ToxicityModel:
    """Fitted by :func:`fit_toxicity`; ``score`` gives the probability that a text is toxic."""

    words: dict[str, int]
    grams: dict[str, int]
    network: Network

    def __post_init__(self):
        self.codes = _Codes(self.words, self.grams)

    def __reduce__(self):
        return ToxicityModel, (self.words, self.grams, self.network)

    def windows(self, text: str) -> np.ndarray:
        """The codes of all overlapping windows of a text, the last one filled up."""
        words = _WORDS.findall(text.lower())
        count = max(1, -(-max(0, len(words) - WINDOW) // STEP) + 1)
        codes = np.zeros((count - 1) * STEP + WINDOW, np.uint8)
        codes[: len(words)] = np.fromiter(map(self.codes.__getitem__, words), np.uint8, len(words))
        return np.lib.stride_tricks.sliding_window_view(codes, WINDOW)[::STEP]

    def score(self, texts: list[str]) -> np.ndarray:
        """The highest score of any window of each text; equal windows are computed once."""
        blank = np.zeros((1, WINDOW), np.uint8)
        owners, windows = [np.zeros(0, np.int64)], [blank]
        for i, text in enumerate(texts):
            found = self.windows(text)
            found = found[found.any(1)]
            owners.append(np.full(len(found), i))
            windows.append(found)
        distinct, back = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
        scores = np.concatenate([_sigmoid(self.network.forward(distinct[i : i + 4096])[0]) for i in range(0, len(distinct), 4096)])
        back = back.reshape(-1)
        best = np.full(len(texts), scores[back[0]])
        np.maximum.at(best, np.concatenate(owners), scores[back[1:]])
        return best


def fit_toxicity(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Fit signals and network on (text, 0 or 1) pairs.

    Of a toxic text, the window with the strongest signals is learned as toxic; of other texts,
    all windows that have any signal are learned as harmless, as are windows without one.
    Without toxic texts in the sample every text scores low.
    """
    sample = sorted({t: int(y) for t, y in sample}.items())
    rate = sum(y for _, y in sample) / max(1, len(sample))
    words, toxic_words, grams, toxic_grams = Counter(), Counter(), Counter(), Counter()
    for text, y in sample:
        own = set(_WORDS.findall(text.lower()))
        letters = {g for w in own for g in _grams(w)}
        words.update(own)
        grams.update(letters)
        if y:
            toxic_words.update(own)
            toxic_grams.update(letters)
    model = ToxicityModel(_signals(words, toxic_words, rate), _signals(grams, toxic_grams, rate), Network())
    codes, labels = [np.zeros((1, WINDOW), np.uint8)], [0]
    for text, y in sample:
        found = model.windows(text)
        marked = found[found.any(1)]
        if y and len(marked):
            marked = marked[[marked.astype(int).sum(1).argmax()]]
        codes.append(marked)
        labels += [y] * len(marked)
    model.network.train(np.concatenate(codes), np.array(labels, float))
    return model


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """The probability, 0 to 1, that some part of the whole text is toxic; null counts as empty.

    Texts are read whole, however long. Each row is scored by itself, so repeated rows and other columns change
    nothing, and an empty table gives an empty result.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()), dtype="float64")

    return score(whole_text(text_col))
