import math
import re
from collections import Counter

import numpy as np
import pytest

from dropzone.llm import language_model
from dropzone.llm.recurrent import Trainer, log_likelihoods, new_network

WORD = r"[^\x20\x09-\x0D]+"


def small_network():
    net = new_network(np.array([0, 1, 4, 6]), 5, np.arange(6.0), seed=1)
    net.words[:] = np.random.default_rng(2).normal(size=net.words.shape)
    return net


def test_gradients_equal_small_differences():
    net, text = small_network(), np.array([1, 3, 5, 2, 4, 4, 0])
    net.__dict__.update({k: v.astype(float) for k, v in vars(net).items() if k != "first"})
    before = np.append(0, text[:-1])
    _, rows, slopes = Trainer(net, 0, 0.1)._window(np.zeros((1, 5)), before[:, None], text[:, None])
    slopes[0], inputs = np.zeros_like(net.inputs), slopes[0]
    slopes[0][rows] = inputs
    for weights, slope in zip(net.weights(), slopes):
        for at in np.ndindex(weights.shape):
            scores = []
            for step in (0.01, -0.02):
                weights[at] += step
                scores.append(log_likelihoods(net, [text], 0)[0])
            weights[at] += 0.01
            assert slope[at] == pytest.approx((scores[1] - scores[0]) / 0.02 / len(text), abs=1e-4)


def test_probabilities_of_all_next_words_add_up_to_one():
    net = small_network()
    texts = [np.array([2, 5, w]) for w in range(6)]
    start = log_likelihoods(net, [np.array([2, 5])], 0)[0]
    assert np.exp(log_likelihoods(net, texts, 0) - start).sum() == pytest.approx(1, abs=1e-4)
    # Long texts cross many windows, and lanes hold several texts.
    long = np.tile([1, 2, 3, 4, 5], 3000)
    alone = log_likelihoods(net, [long], 0)[0]
    assert log_likelihoods(net, [texts[0], long, texts[1]] * 40, 0)[1] == pytest.approx(alone, rel=1e-5)


def test_counts_equal_a_plain_count(spark):
    texts = ["The cat sat", "the CAT é É", None, "", "dog " * 30, "bird cat unknown", "a\x0bb\tc"] + [f"word{i} the" for i in range(50)]
    rows = [(i, t, i % 5 != 0) for i, t in enumerate(texts)] + [(1, texts[1], True), (None, "cat", None)]
    words = lambda t: re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for _, t, learn in rows if learn for w in words(t))
    total = sum(counts.values())
    plain = lambda t: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words(t))
    expected = sorted((str(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), total, round(plain(t), 6)) for i, t, _ in rows)
    for sample in (1, 8_000_000):
        found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), sample).collect()
        assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
