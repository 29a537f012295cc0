"""The language model: exact counts, chances that add up, and held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from specrail.llm import likelihood
from specrail.llm.likelihood import DISCOUNT, ENDINGS, HEAD, sampled_chances, seated, text_likelihood


def tokens(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*(w for w in re.split(r"[\x20\x09-\x0D]+", small) if w), None]


def made_up_texts(n):
    """Texts made up for the test: each word mostly fixes the next; some texts are odd."""
    draw, texts = random.Random(2), []
    words = [f"{a}{b}" for a in "kmnprst" for b in ("ana", "Éo", "ild", "oo")]
    for _ in range(n):
        at, text = draw.randrange(len(words)), []
        for _ in range(draw.randint(1, 60)):
            text.append(words[at])
            at = (at * 5 + 1 if draw.random() < 0.8 else draw.randrange(len(words))) % len(words)
        texts.append(" ".join(text))
    return [*texts, None, "", " \t\n", "once", "NEVER\x0bseen\x85before", "kana " * 30_000, "x" * 100_000]


@pytest.mark.parametrize("frequent", [30, 1 << 21])
def test_counts_equal_plain_ones(spark, monkeypatch, frequent):
    monkeypatch.setattr(likelihood, "FREQUENT", frequent)
    rows = [(i, t, i % 4 > 0, 1) for i, t in enumerate(made_up_texts(60))]
    frame = spark.createDataFrame([*rows, rows[1], (None, "once more", None, 1)], "doc_id long, text string, learn boolean, word int")
    counts = Counter(w for _, t, learn, _ in [*rows, rows[1]] if learn for w in tokens(t))
    n = sum(counts.values())
    found = text_likelihood(frame, F.col("learn")).collect()
    assert len(found) == len(rows) + 2
    texts = {i: t for i, t, *_ in rows} | {None: "once more"}
    for row in found:
        own = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in own))
        assert row.score < 0 and row.perplexity == pytest.approx(10 ** (-row.score / len(own)))


def test_chances_of_all_words_add_up_to_one(spark):
    texts = made_up_texts(50)[:50]
    words = sorted({w for t in texts for w in tokens(t) if w})
    keys = [likelihood._Keys().of(w)[0] for w in words]
    rows = [(-1, t, True) for t in texts] + [(i, f"kana {w}", False) for i, w in enumerate([*words, ""])] + [(-2, "kana", False)]
    found = {r.doc_id: r.score for r in text_likelihood(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn")).collect()}
    assert len(set(keys)) == len(words) < HEAD
    # Every word here has a place of its own, so the chances after "kana" are one row of the model's table.
    frame = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    counted = likelihood._counted_words(frame)
    model = likelihood.fit_words(frame, counted, counted.agg(F.sum("n")).first()[0])
    row = 10.0 ** model.chances[model.found(np.array(keys))[1][words.index("kana")]]
    assert row.sum() == pytest.approx(1, abs=1e-3)
    start = model.chances[model.units[np.searchsorted(model.words, 0)]][model.found(np.array(keys))[1][words.index("kana")]]
    assert found[-2] == pytest.approx(start + np.log10(row[model.units[np.searchsorted(model.words, 0)]]), abs=1e-4)


def test_rare_words_learn_what_follows_them(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "HEAD", 4)
    monkeypatch.setattr(likelihood, "UNITS", 4 + ENDINGS)
    monkeypatch.setattr(likelihood, "HELD", 1 << 7)
    # Made-up words: all first ones end alike, and only the word itself tells which one follows.
    seconds = ["kulo", "kumi", "kuna", "kupe", "kuro", "kusi"]
    learnt = [f"{'bcdfgh'[i]}ast {w}" for i, w in enumerate(seconds)] * 20 + ["a", "b c"] * 150
    texts = [f"{'bcdfgh'[i]}ast {w}" for i in range(6) for w in seconds]
    rows = [(-1, t, True) for t in learnt] + [(i, t, False) for i, t in enumerate(texts)]
    found = text_likelihood(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn"))
    scores = {r.doc_id: r.score for r in found.where("doc_id >= 0").collect()}
    for i in range(6):
        assert all(scores[7 * i] > scores[6 * i + j] + 1 for j in range(6) if i != j)


def test_tables_follow_the_restaurant_process():
    draw = np.random.default_rng(1)
    for customers, pull in ((1, 0.5), (2, 0.5), (7, 2.0), (60, 1.5)):
        plain = []
        for _ in range(4000):
            tables = 1
            for here in range(1, customers):
                tables += draw.random() < pull / (pull + here - DISCOUNT * tables)
            plain.append(tables)
        quick = seated(np.full(4000, customers), np.full(4000, pull), draw)
        assert quick.mean() == pytest.approx(np.mean(plain), rel=0.05)
        assert quick.min() >= 1 and quick.max() <= customers


def test_rare_contexts_lean_on_their_parents():
    follows = np.zeros((4 + ENDINGS, 6), np.int64)
    follows[0] = [90, 10, 0, 0, 0, 0]
    follows[1, 2] = 1
    chances = sampled_chances(follows, np.array([7, 7, 9, 9]))
    assert np.allclose(chances.sum(1), 1)
    assert chances[0, 0] > 0.8
    # A word that shares the ending of the first one expects what follows there; others less so.
    assert chances[1, 0] > chances[1, 3] and chances[1, 2] > chances[0, 2]


def test_held_out_texts_are_likelier_than_by_counts_alone(spark):
    rows = [(i, t, i % 3 > 0) for i, t in enumerate(made_up_texts(300)[:300])]
    found = text_likelihood(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn"))
    new = found.where("not learnt").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base"), F.sum("n_tokens").alias("n")).first()
    assert new.score / new.n > new.base / new.n + 0.5


def test_nothing_to_learn_from(spark):
    schema = "doc_id string, text string"
    assert text_likelihood(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    row = text_likelihood(spark.createDataFrame([("a", "some words")], schema), F.lit(False)).first()
    assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score) == ("a", 3, 0, 0, 0) and row.score < 0
