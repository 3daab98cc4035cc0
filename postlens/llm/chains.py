"""Linear-chain models over many short sequences at once, in numpy.

Sequences lie one after another in flat arrays, with their lengths beside.
Every step over time handles all sequences that are still running.
"""

from __future__ import annotations

import numpy as np


def _schedule(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths with the longest first, and how many run at each step."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    starts, lengths = starts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(steps), side="left")
    return starts, lengths, running


def viterbi(scores: np.ndarray, lengths: np.ndarray, switch: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """The best label of every element.

    ``scores`` has a row per element and a column per label, or ``rows`` says
    which row each element has. ``switch[a, b]`` is added where label b follows
    label a. Ties go to the smaller label.
    """
    labels = np.zeros(len(scores) if rows is None else len(rows), np.uint8)
    starts, lengths, running = _schedule(np.asarray(lengths))
    if not len(starts):
        return labels
    # The elements of a step lie together, so that each step works on one stretch.
    ends = np.cumsum(running)
    at = np.repeat(np.arange(len(running)), running) + starts[np.arange(ends[-1]) - np.repeat(ends - running, running)]
    best = scores[at if rows is None else rows[at]]
    steps = [slice(start, end) for start, end in zip((ends - running).tolist(), ends.tolist(), strict=True)]
    # Where every change costs the same, only the best label before it matters.
    changes = switch[~np.eye(len(switch), dtype=bool)]
    alike = len(changes) and changes[0] <= 0 and (changes == changes[0]).all() and not switch.diagonal().any()
    before = best[steps[0]]
    for step in steps[1:]:
        now = best[step]
        before = before[: len(now)]
        now += np.maximum(before, before.max(1, keepdims=True) + changes[:1]) if alike else (before[:, :, None] + switch).max(1)
        before = now
    # This is right for the last element of each sequence, and the others follow from it.
    chosen, into = best.argmax(1).astype(np.uint8), switch.T.copy()
    after = chosen[steps[-1]]
    for step in steps[-2::-1]:
        found = chosen[step]
        found[: len(after)] = (best[step][: len(after)] + into.take(after, 0)).argmax(1)
        after = found
    labels[at] = chosen
    return labels


def marginals(scores: np.ndarray, lengths: np.ndarray, switch: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward-backward: label probabilities, expected switches, log partition.

    Each step is scaled to sum to one, so long sequences don't underflow.
    """
    k = scores.shape[1]
    starts, lengths, running = _schedule(np.asarray(lengths))
    probabilities, pairs = np.zeros(scores.shape), np.zeros((k, k))
    if not len(starts):
        return probabilities, pairs, 0.0
    top = scores.max(1, keepdims=True)
    local, move = np.exp(scores - top), np.exp(switch)
    scale = np.ones(len(scores))
    forward = np.zeros(scores.shape)
    now = local[starts]
    for t in range(len(running)):
        n = running[t]
        at = starts[:n] + t
        if t:
            now = (now[:n] @ move) * local[at]
        total = now.sum(1)
        now = now / total[:, None]
        forward[at], scale[at] = now, total
    after = np.ones((len(starts), k))
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        probabilities[at] = forward[at] * after[:n]
        if t:
            message = local[at] * after[:n] / scale[at][:, None]
            pairs += (forward[at - 1].T @ message) * move
            after[:n] = message @ move.T
    return probabilities, pairs, float(np.log(scale).sum() + top.sum())


def fit_chain(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, classes: int, rounds: int = 300, ridge: float = 1e-3, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Train a conditional random field by full-batch Adam on its likelihood.

    Returns the emission weights (features by classes) and the switch scores.
    """
    n = max(1, len(labels))
    wanted = np.eye(classes)[labels]
    inside = np.ones(len(labels), bool)
    ends = np.cumsum(lengths)
    inside[ends[lengths > 0] - 1] = False  # the last element of a sequence has no follower
    first = np.flatnonzero(inside)
    seen = np.zeros((classes, classes))
    np.add.at(seen, (labels[first], labels[first + 1]), 1)
    parts = [np.zeros((features.shape[1], classes)), np.zeros((classes, classes))]
    mean = [np.zeros_like(p) for p in parts]
    square = [np.zeros_like(p) for p in parts]
    for step in range(1, rounds + 1):
        likely, pairs, _ = marginals(features @ parts[0], lengths, parts[1])
        slopes = [features.T @ (likely - wanted) / n + ridge * parts[0], (pairs - seen) / n + ridge * parts[1]]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope**2
            parts[i] = parts[i] - rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return parts[0], parts[1]
