"""Linear-chain conditional random fields over sparse binary features.

A chain is a sequence of items (words of a text, lines of a document). Each item
has any number of features, given as row numbers of a weight table; a label's
score is the sum of their weights, and a learned matrix scores each change of
label between neighbours. Forward-backward gives every item's label
probabilities given the whole chain.

Many chains are computed together. Long chains are cut into stretches whose
transfer matrices are built side by side, so a text of a million words takes no
more sequential steps than a stretch plus the number of stretches. The result
is the exact one.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

STRETCH = 32


class Items(NamedTuple):
    """Feature rows of all items in one array, where each item's begin, and the item range of each chain."""

    features: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


@dataclass
class ChainModel:
    """Weights per feature and label, and log-scores of passing from one label to the next."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, items: Items) -> np.ndarray:
        """The probability of each label at each item, a row per item."""
        potentials = self._potentials(items)
        ahead, back = _both_ways(potentials, items.bounds, np.exp(self.transitions))
        joint = ahead * back / potentials
        return joint / joint.sum(axis=1, keepdims=True)

    def _potentials(self, items: Items) -> np.ndarray:
        if not len(items.starts):
            return np.ones((0, self.weights.shape[1]))
        scores = np.add.reduceat(self.weights[items.features], items.starts, axis=0).astype(np.float64)
        scores -= scores.max(axis=1, keepdims=True)
        return np.exp(np.maximum(scores, -50))


def _both_ways(potentials: np.ndarray, bounds: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward messages, and backward messages that include the item's own potential; both scaled freely."""
    ahead = _forward(potentials, bounds, steps)
    back = _forward(potentials[::-1], len(potentials) - bounds[::-1], steps.T)[::-1]
    return ahead, back


def _forward(potentials: np.ndarray, bounds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    n, labels = potentials.shape
    lengths = np.diff(bounds)
    stretches = -(-lengths // STRETCH)
    first = np.concatenate(([0], np.cumsum(stretches)))
    within = np.arange(n) - np.repeat(bounds[:-1], lengths)
    at = within % STRETCH, np.repeat(first[:-1], lengths) + within // STRETCH
    grid = np.ones((STRETCH, first[-1], labels))
    grid[at] = potentials
    prior = np.ones((first[-1], labels))
    longer = np.flatnonzero(stretches > 1)
    if len(longer):
        # What each stretch does to whatever message enters it.
        transfer = grid[0][:, None, :] * np.eye(labels)
        for k in range(1, STRETCH):
            transfer = (transfer.reshape(-1, labels) @ steps).reshape(transfer.shape) * grid[k][:, None, :]
            if k % 4 == 3:
                transfer /= transfer.max(axis=(1, 2), keepdims=True)
        longer = longer[np.argsort(-stretches[longer], kind="stable")]
        left = stretches[longer]
        for k in range(1, int(left[0])):
            here = first[longer[: np.searchsorted(-left, -k, side="left")]] + k
            entering = np.einsum("ci,cij->cj", prior[here - 1], transfer[here - 1]) @ steps
            prior[here] = entering / entering.max(axis=1, keepdims=True)
    message = grid[0] * prior
    grid[0] = message
    for k in range(1, STRETCH):
        message = (message @ steps) * grid[k]
        message /= message.max(axis=1, keepdims=True)
        grid[k] = message
    return grid[at]


def fit_chain_model(
    items: Items,
    labels: np.ndarray,
    feature_count: int,
    label_count: int,
    epochs: int = 6,
    chains_per_step: int = 200,
    rate: float = 0.1,
    decay: float = 1e-4,
    seed: int = 1,
) -> ChainModel:
    """Maximises the likelihood of the items' ``labels`` by adaptive gradient steps over groups of chains."""
    model = ChainModel(np.zeros((feature_count, label_count), np.float32), np.zeros((label_count, label_count)))
    squares = [np.full(x.shape, 1e-6) for x in (model.weights, model.transitions)]
    chains = len(items.bounds) - 1
    ends = np.append(items.starts[1:], len(items.features))
    rng = np.random.default_rng(seed)
    groups = np.arange(0, chains, chains_per_step)
    for _ in range(epochs):
        for low in rng.permutation(groups):
            bounds = items.bounds[low : low + chains_per_step + 1]
            i, j = bounds[0], bounds[-1]
            if i == j:
                continue
            begin = items.starts[i]
            part = Items(items.features[begin : ends[j - 1]], items.starts[i:j] - begin, bounds - i)
            gradients = _gradients(model, part, labels[i:j])
            for value, gradient, square in zip((model.weights, model.transitions), gradients, squares):
                gradient = gradient / (j - i) - decay * value
                square += gradient**2
                value += rate * gradient / np.sqrt(square)
    return model


def _gradients(model: ChainModel, items: Items, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed minus expected counts of each feature with each label, and of each label pair."""
    potentials, steps = model._potentials(items), np.exp(model.transitions)
    ahead, back = _both_ways(potentials, items.bounds, steps)
    joint = ahead * back / potentials
    missed = np.eye(steps.shape[0])[labels] - joint / joint.sum(axis=1, keepdims=True)
    widths = np.diff(np.append(items.starts, len(items.features)))
    each = np.repeat(missed, widths, axis=0)
    rows = model.weights.shape[0]
    features = np.stack([np.bincount(items.features, each[:, k], rows) for k in range(each.shape[1])], axis=1)
    follows = np.ones(len(labels), bool)
    follows[items.bounds[:-1][items.bounds[:-1] < len(labels)]] = False
    after = np.flatnonzero(follows)
    pairs = ahead[after - 1][:, :, None] * steps * back[after][:, None, :]
    expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    observed = np.zeros_like(expected)
    np.add.at(observed, (labels[after - 1], labels[after]), 1)
    return features, observed - expected
