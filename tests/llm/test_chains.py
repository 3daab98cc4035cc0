"""Linear-chain models against all labellings of short sequences."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from postlens.llm.chains import fit_chain, marginals, viterbi

LENGTHS = np.array([3, 0, 1, 5, 2, 5])


def labellings(scores, switch):
    """Every labelling of one sequence with its score."""
    for labels in product(range(scores.shape[1]), repeat=len(scores)):
        yield labels, sum(scores[i, a] for i, a in enumerate(labels)) + sum(switch[a, b] for a, b in zip(labels, labels[1:], strict=False))


@pytest.fixture(scope="module")
def chain():
    rng = np.random.default_rng(8)
    return rng.normal(size=(LENGTHS.sum(), 3)) * 3, rng.normal(size=(3, 3)) * 2


def sequences(scores):
    return [part for part in np.split(scores, np.cumsum(LENGTHS)[:-1]) if len(part)]


def test_best_labels(chain):
    scores, switch = chain
    best = [max(labellings(part, switch), key=lambda x: x[1])[0] for part in sequences(scores)]
    assert viterbi(scores, LENGTHS, switch).tolist() == [label for labels in best for label in labels]
    # Ties go to the smaller label, and no sequences give no labels.
    assert viterbi(np.zeros((4, 2)), np.array([4]), np.zeros((2, 2))).tolist() == [0] * 4
    assert len(viterbi(np.zeros((0, 2)), np.array([0, 0]), np.zeros((2, 2)))) == 0


def test_best_labels_where_every_change_costs_the_same():
    rng = np.random.default_rng(5)
    table, rows = -rng.integers(0, 9, (7, 3)).astype(np.float32), rng.integers(0, 7, LENGTHS.sum())
    switch = 4 * (np.eye(3, dtype=np.float32) - 1)
    found = viterbi(table, LENGTHS, switch, rows)
    for part, labels in zip(sequences(table[rows]), sequences(found), strict=True):
        every = {labels: score for labels, score in labellings(part, switch)}
        ties = [labels for labels, score in every.items() if score == max(every.values())]
        # Ties are broken from the end of a sequence, to the smaller label.
        assert tuple(labels) == min(ties, key=lambda x: x[::-1])


def test_probabilities_and_switches(chain):
    scores, switch = chain
    wanted, pairs, log_total = [], np.zeros((3, 3)), 0.0
    for part in sequences(scores):
        every = [(labels, np.exp(score)) for labels, score in labellings(part, switch)]
        total = sum(weight for _, weight in every)
        log_total += np.log(total)
        of_part = np.zeros(part.shape)
        for labels, weight in every:
            of_part[np.arange(len(labels)), labels] += weight / total
            np.add.at(pairs, (labels[:-1], labels[1:]), weight / total)
        wanted.append(of_part)
    found = marginals(scores, LENGTHS, switch)
    assert np.allclose(found[0], np.concatenate(wanted)) and np.allclose(found[1], pairs) and found[2] == pytest.approx(log_total)


def test_long_sequences_do_not_underflow():
    found, _, log_total = marginals(np.full((50_000, 2), -40.0), np.array([50_000]), np.zeros((2, 2)))
    assert np.allclose(found, 0.5) and log_total == pytest.approx(50_000 * (np.log(2) - 40))


def test_a_fitted_chain_uses_neighbours():
    # Labels alternate, but only the first element of a sequence shows its own.
    labels = np.array([(start + i) % 2 for start in (0, 1, 1, 0, 1, 0) for i in range(6)])
    features = np.eye(2)[labels] * (np.arange(36) % 6 == 0)[:, None]
    weights, switch = fit_chain(features, labels, np.full(6, 6), 2)
    assert viterbi(features @ weights, np.full(6, 6), switch).tolist() == labels.tolist()
