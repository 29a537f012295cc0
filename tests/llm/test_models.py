"""Fitted models on texts they have not seen, and on odd input."""

import os

import pytest

from specrail.llm import corpus, language_id, quality, toxicity
from specrail.llm.shared import fair_shares, labelled_sample


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def labelled(spark, folder, scored):
    return scored.where("held_out").join(corpus.table(spark, folder, "labels"), "doc_id").collect()


def test_quality_on_held_out_documents(spark, folder):
    rows = labelled(spark, folder, corpus.quality_of_documents(spark, folder))
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows) > 0
    assert all(r.predicted for r in rows if r.quality)


def test_toxicity_on_held_out_documents(spark, folder):
    rows = labelled(spark, folder, corpus.toxicity_of_documents(spark, folder))
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows) > 0
    assert sum(r.predicted for r in rows if r.toxic) >= 0.6 * sum(r.toxic for r in rows)


def test_toxic_words_are_found_anywhere_in_a_long_text(spark, folder):
    model = corpus.fitted_toxicity(spark, folder)
    calm = "the river and the hill " * 4000
    word = max(model.words, key=model.words.get)
    low, high, empty = model.score([calm, f"{calm} {word} {word} {calm}", ""])
    assert low < 0.5 <= high and empty < 0.5


def test_language_of_held_out_documents(spark, folder):
    rows = corpus.language_of_documents(spark, folder).where("held_out").join(corpus.table(spark, folder, "documents"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def test_rare_labels_are_drawn_whole(spark):
    labels = spark.range(4000).selectExpr("id doc_id", "int(id % 100 = 7) toxic")
    docs = labels.selectExpr("doc_id", "string(doc_id) text")
    drawn = labelled_sample(docs, labels, "toxic", "doc_id", "text", 200, 100, by_label=True)
    assert sum(y for _, y in drawn) == 40 and 120 < len(drawn) - 40 < 200
    assert fair_shares([40, 3960], 200) == [1, 160 / 3960] and fair_shares([5, 5], 200) == [1, 1] and fair_shares([], 5) == []
    assert labelled_sample(docs, labels.limit(0), "toxic", "doc_id", "text", 200, 100, by_label=True) == []


@pytest.mark.parametrize("languages", [20, 70, 130])
def test_any_number_of_languages(languages):
    texts = {f"l{i}": " ".join(chr(0x4E00 + 50 * i + k) * 3 for k in range(40)) for i in range(languages)}
    model = language_id.fit_languages([(t, y) for y, t in texts.items()])
    assert all(model.predict(t)[0] == y for y, t in texts.items())


def test_models_take_any_text(spark):
    odd = [(None, "a"), ("", "b"), ("123 !?", "c"), ("é" * 100_000, "d")]
    docs = spark.createDataFrame(odd, "text string, score string")
    found = docs.select(language_id.language(language_id.fit_languages([("le chat noir", "fr")])).alias("p")).collect()
    assert [r.p.lang_pred for r in found][:3] == ["und"] * 3
    for sample in ([], [("good text", 1)], [("good text", 1), ("bad!! text!!", 0)]):
        for score in (quality.quality_score(quality.fit_quality(sample)), toxicity.toxicity_score(toxicity.fit_toxicity(sample))):
            assert all(0 <= r.score <= 1 for r in docs.withColumn("score", score).collect())
    assert docs.limit(0).select(quality.quality_score(quality.fit_quality([]))).count() == 0


def test_network_slopes_match_differences():
    import numpy as np

    network = toxicity.Network()
    codes = np.random.default_rng(0).integers(0, 16, (5, 7)).astype(np.uint8)
    labels = np.array([0.0, 1, 0, 1, 1])

    def loss():
        logits = network.forward(codes)[0]
        return float((np.logaddexp(0, logits) - labels * logits).sum())

    logits, kept = network.forward(codes)
    for w, slope in zip(network.weights, network.slopes(kept, 1 / (1 + np.exp(-logits)) - labels)):
        at = tuple(n // 2 for n in w.shape)
        before = w[at]
        w[at] = before + 1e-5
        up = loss()
        w[at] = before - 1e-5
        down = loss()
        w[at] = before
        assert abs((up - down) / 2e-5 - slope[at]) < 1e-5
