"""Word finding on bytes and chain models against plain versions."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa

from orderlens.llm import chain_crf, words
from orderlens.llm.chain_crf import ChainModel, Items, fit_chain_model

TEXTS = ["The cat, the CAT", "", "été-été 12", None, "a" * 700_000 + " end", "cat"]


def test_words_are_those_of_a_pattern_and_equal_words_have_equal_ids():
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS)], names=["text"])
    found, ids = [], {}
    for rows, data, offsets in words.text_blocks(iter([batch]), block_bytes=20):
        w = words.find_words(data, offsets)
        for k in range(len(rows)):
            part = []
            for i in range(w.bounds[k], w.bounds[k + 1]):
                word = bytes(data[w.starts[i] : w.ends[i]]).decode().lower()
                assert ids.setdefault(word, w.ids[i]) == w.ids[i]
                part.append(word)
            found.append(part)
    assert found == [re.findall(r"[0-9a-zé]+", (t or "").lower()) for t in TEXTS]
    assert len(set(ids.values())) == len(ids)


def test_a_sliced_batch_gives_the_texts_of_the_slice():
    batch = pa.RecordBatch.from_arrays([pa.array(["one", "two", "three"])], names=["text"]).slice(1, 2)
    ((_, data, offsets),) = words.text_blocks(iter([batch]))
    assert bytes(data) == b"twothree" and list(offsets) == [0, 3, 8]


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    model = ChainModel(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    lengths = [0, 5, 1, 0, 6]
    items = Items(rng.integers(0, 9, 24), np.arange(0, 24, 2), np.cumsum([0, *lengths]))
    got = model.marginals(items)
    scores = model.weights[items.features].reshape(12, 2, 3).sum(axis=1)
    for i, j in zip(items.bounds[:-1], items.bounds[1:]):
        expected = np.zeros((j - i, 3))
        for labels in itertools.product(range(3), repeat=j - i):
            total = sum(scores[i + k, y] for k, y in enumerate(labels))
            weight = np.exp(total + sum(model.transitions[a, b] for a, b in zip(labels, labels[1:])))
            for k, y in enumerate(labels):
                expected[k, y] += weight
        assert np.allclose(got[i:j], expected / np.maximum(expected.sum(axis=1, keepdims=True), 1e-300))


def test_long_chains_do_not_depend_on_where_they_are_cut(monkeypatch):
    rng = np.random.default_rng(4)
    model = ChainModel(rng.normal(size=(5, 2)), 2 * rng.normal(size=(2, 2)))
    items = Items(rng.integers(0, 5, 700), np.arange(700), np.array([0, 3, 650, 700]))
    one = model.marginals(items)
    monkeypatch.setattr(chain_crf, "STRETCH", 1000)
    assert np.allclose(one, model.marginals(items))


def test_learned_transitions_carry_a_label_over_items_without_evidence():
    # Feature 0 marks label 0 and feature 1 label 1; feature 2 says nothing. Labels come in runs of ten.
    truth = np.tile(np.repeat([0, 1], 10), 50)
    features = np.where(np.arange(1000) % 5 == 0, truth, 2)
    items = Items(features, np.arange(1000), np.arange(0, 1001, 100))
    model = fit_chain_model(items, truth, 3, 2, epochs=30, chains_per_step=2)
    assert (model.marginals(items).argmax(axis=1) == truth).mean() > 0.75
    assert model.transitions[0, 0] > model.transitions[0, 1]
