"""Spelling variants against a plain comparison of all words."""

import random
import re
from collections import Counter

import pytest

from specrail.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, shortest, rarest, ahead):
    small = re.compile("[A-Z]")
    runs = [small.sub(lambda m: m[0].lower(), r) for t in texts for r in re.findall(r"[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= shortest and n >= rarest}
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ahead * n else None
        rows[word] = n, len(near)
    for word in rows:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, *rows[word], counts.get(forms[word]))
    return rows


@pytest.mark.parametrize("shortest,rarest,ahead", [(1, 1, 1.5), (1, 2, 5), (3, 1, 2), (6, 5, 5)])
def test_variants_equal_a_plain_comparison(spark, shortest, rarest, ahead):
    draw = random.Random(5)
    # Words made up for the test, over a small alphabet so that many are near and letters repeat.
    words = ["".join(draw.choice("aabÉé") for _ in range(draw.randint(1, 5))) for _ in range(150)]
    words += ["letter", "leter", "lettre", "lettter", "Letters", "bettor", "better"] * 3
    texts = [" ".join(draw.choices(words, k=30, weights=[1 / (i + 1) for i in range(len(words))])) for _ in range(40)]
    texts += [None, "", "letter " * 5000, "x" * 3000, "12 ß$ -", "leter leter leter LETER leter", "leer " * 7]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, word string, n int")
    found = spelling_variants(frame, shortest=shortest, rarest=rarest, ahead=ahead).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain_variants(texts * 2, shortest, rarest, ahead)
    assert len(found) == len({r.word for r in found})


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
