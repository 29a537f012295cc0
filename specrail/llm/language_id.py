"""Language identification with one Bloom filter for all languages' letter groups."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Labelled rows and characters of each that a model is fitted on, at most.
SAMPLE_ROWS, LONGEST = 4000, 20_000
GRAM = 4
POSITIONS = 1 << 18
#: Odd multipliers of the two hashes of a letter group.
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: A language holds a letter group if it uses it at least this often, against the language that uses it most.
USE = 0.2
CHUNK = 1 << 20
UNKNOWN = "und"


LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For each code point, whether it is a letter; made once per process."""
    if not LETTERS:
        LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return LETTERS[0]


def _grams(text: str) -> Iterator[np.ndarray]:
    """Letter groups of a text as numbers, a piece of the text at a time.

    Whatever is not a letter counts as a space; groups that start with a space and another one
    are left out. Gives nothing for a text without letters.
    """
    for i in range(0, len(text), CHUNK):
        points = np.frombuffer(text[i : i + CHUNK + GRAM - 1].lower().encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[points]
        if not letter.any():
            continue
        points = np.where(letter, points, 32).astype(np.uint64)
        points = np.r_[np.uint64(32), points, np.uint64(32), np.uint64(32)]
        grams = points[: -GRAM + 1].copy()
        for k in range(1, GRAM):
            grams = grams * np.uint64(0x100000001B3) + points[k : len(points) - GRAM + 1 + k]
        yield grams[(points[: -GRAM + 1] != 32) | (points[1 : len(points) - GRAM + 2] != 32)]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * np.uint64(h)) >> np.uint64(64 - POSITIONS.bit_length() + 1) for h in HASHES]


def _per_language(masks: np.ndarray, languages: int = 64) -> np.ndarray:
    """How many masks have each of their 64 bits set."""
    counts = np.zeros(64)
    if languages <= 16:
        held = np.bincount(masks.astype(np.int64))
        which = np.flatnonzero(held)
        counts[:languages] = [held[which[(which >> b) & 1 == 1]].sum() for b in range(languages)]
    else:
        bits = np.ascontiguousarray(masks).view(np.uint8).reshape(-1, 8)
        for i in range(0, len(bits), 1 << 16):
            counts += np.unpackbits(bits[i : i + (1 << 16)], axis=1, bitorder="little").sum(0)
    return counts


@dataclass
class LanguageModel:
    """``masks`` has one row of slots for every 64 languages, with a bit for each language that has the slot set."""

    languages: list[str]
    masks: np.ndarray

    def __post_init__(self):
        filled = np.concatenate([_per_language(mask) for mask in self.masks])[: len(self.languages)] / POSITIONS
        self.chance = np.minimum(filled ** len(HASHES), 0.99)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language that holds most of the text's letter groups, and the share it holds.

        Hits expected by chance, from how full the language's filter is, are taken off first.
        """
        hits, total = np.zeros(64 * len(self.masks)), 0
        for grams in _grams(text or ""):
            first, second = _slots(grams)
            hits += np.concatenate([_per_language(mask[first] & mask[second], len(self.languages)) for mask in self.masks])
            total += len(grams)
        hits = hits[: len(self.languages)]
        if not total or not self.languages:
            return UNKNOWN, 0.0
        share = np.clip((hits / total - self.chance) / (1 - self.chance), 0, 1)
        return self.languages[share.argmax()], float(share.max())


def fit_languages(sample: list[tuple[str, str]]) -> LanguageModel:
    """Fill the filters from (text, language) pairs, for any number of languages.

    A language's filter gets the letter groups that make up a fair share of its text, compared with
    the language in which they are most frequent, so that foreign passages in a text do no harm.
    """
    languages = sorted({y for _, y in sample})
    use = {}
    for k, language in enumerate(languages):
        found = [g for t, y in sample if y == language for g in _grams(t)]
        grams, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0))
        use[k] = grams, counts / max(1, counts.sum())
    masks = np.zeros((max(1, -(-len(languages) // 64)), POSITIONS), np.uint64)
    every = np.unique(np.concatenate([g for g, _ in use.values()])) if use else np.zeros(0, np.uint64)
    most = np.zeros(len(every))
    for grams, share in use.values():
        at = np.searchsorted(every, grams)
        most[at] = np.maximum(most[at], share)
    for k, (grams, share) in use.items():
        own = grams[share >= USE * most[np.searchsorted(every, grams)]]
        for slots in _slots(own):
            np.bitwise_or.at(masks[k // 64], slots, np.uint64(1 << k % 64))
    return LanguageModel(languages, masks)


def language(model: LanguageModel, text_col: str = "text") -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for the whole text.

    ``und`` with score 0 if the text is null or has no letter. Long texts are read a piece at a time. Each row is worked
    out by itself, so repeated rows and other columns change nothing, and an empty table gives an empty result.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(F.col(text_col))
