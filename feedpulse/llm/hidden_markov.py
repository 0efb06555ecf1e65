"""A hidden Markov model of symbol sequences: expected counts for training, exact likelihoods for scoring.

Sequences are handled side by side, one time step after another, longest first,
so that a step's active sequences are always the first rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class HiddenMarkov:
    """start (state), move (state, next state) and emit (symbol, state); each state's probabilities add up to 1."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def initial_model(counts: np.ndarray, states: int, seed: int = 0) -> HiddenMarkov:
    """A model near the symbols' own frequencies, with some noise that tells the states apart."""
    noise = np.random.default_rng(seed)
    emit = np.maximum(counts, 1e-3)[:, None] * noise.uniform(0.5, 1.5, (len(counts), states))
    move = noise.uniform(0.5, 1.5, (states, states))
    return HiddenMarkov(np.full(states, 1 / states), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def updated_model(start: np.ndarray, move: np.ndarray, emit: np.ndarray, counts: np.ndarray) -> HiddenMarkov:
    """The model that expected counts give, smoothed with one pseudo-count per state spread by ``counts``."""
    start, move = start + 1e-3, move + 1e-3
    emit = emit + (np.maximum(counts, 1e-3) / np.maximum(counts, 1e-3).sum())[:, None]
    return HiddenMarkov(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def model_from_pairs(pairs: np.ndarray, classes: np.ndarray, counts: np.ndarray, states: int, starts: int = 4, most: int = 500) -> HiddenMarkov:
    """The model that best explains how often symbols of one class follow those of another.

    Expectation maximisation on the table of pairs is cheap, so it runs from several
    random starts and long enough to leave the plateau on which all states are alike.
    """
    total, best, chosen = max(1.0, pairs.sum()), -np.inf, None
    for seed in range(starts):
        noise = np.random.default_rng(seed)
        joint = noise.dirichlet(np.ones(states * states)).reshape(states, states)
        emit = noise.dirichlet(np.ones(len(pairs)), states).T
        for _ in range(most):
            expected = emit @ joint @ emit.T + 1e-300
            ratio = pairs / total / expected
            left, right = emit * (ratio @ emit @ joint.T), emit * (ratio.T @ emit @ joint)
            joint = joint * (emit.T @ ratio @ emit) + 1e-12
            emit = left + right + 1e-12
            joint, emit = joint / joint.sum(), emit / emit.sum(axis=0)
        log = (pairs * np.log(emit @ joint @ emit.T + 1e-300)).sum()
        if log > best:
            best, chosen = log, (joint, emit)
    joint, emit = chosen
    # Within a class, symbols share its probability by their counts.
    own = np.maximum(counts, 1e-3)
    spread = emit[classes] * (own / np.bincount(classes, own, len(pairs))[classes])[:, None]
    return updated_model(joint.sum(axis=1), joint * total, spread * joint.sum(axis=1) * total, counts)


def _packed(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by falling length; symbols step by step; where each step begins."""
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")  # sequences longer than the step
    begins = np.concatenate([[0], np.cumsum(active)])
    flat = np.empty(begins[-1], np.int64)
    for k, s in enumerate(order):
        flat[begins[:lengths[s]] + k] = sequences[s]
    return order, flat, begins


def _forward(model: HiddenMarkov, flat: np.ndarray, begins: np.ndarray, keep: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward recursion: natural-log likelihoods, and with ``keep`` all state probabilities and scales."""
    states = np.empty((len(flat) if keep else 0, len(model.start)))
    scales = np.empty(len(states))
    logs, alpha = np.zeros(begins[1]), None
    for a, b in zip(begins[:-1], begins[1:], strict=True):
        alpha = (model.start if alpha is None else alpha[:b - a] @ model.move) * model.emit[flat[a:b]]
        scale = alpha.sum(axis=1)
        alpha /= scale[:, None]
        logs[:b - a] += np.log(scale)
        if keep:
            states[a:b], scales[a:b] = alpha, scale
    return logs, states, scales


def log_likelihoods(model: HiddenMarkov, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural logarithm of each non-empty sequence's probability."""
    order, flat, begins = _packed(sequences)
    logs = np.empty(len(sequences))
    logs[order] = _forward(model, flat, begins, keep=False)[0]
    return logs


def expected_counts(model: HiddenMarkov, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected numbers of starts, moves and emissions (Baum-Welch) over non-empty sequences."""
    return expected_counts_and_log(model, sequences)[:3]


def expected_counts_and_log(model: HiddenMarkov, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """The expected counts, and the natural logarithm of the sequences' probability."""
    _, flat, begins = _packed(sequences)
    logs, states, scales = _forward(model, flat, begins, keep=True)
    move, later = np.zeros_like(model.move), None
    for t in range(len(begins) - 2, -1, -1):
        a, b = begins[t], begins[t + 1]
        beta = np.ones((b - a, len(model.start)))
        if later is not None:
            beta[:len(later)] = later @ model.move.T
            move += states[a:a + len(later)].T @ later
        later = beta * model.emit[flat[a:b]] / scales[a:b, None]
        states[a:b] *= beta  # now the probability of each state given the whole sequence
    emit = np.stack([np.bincount(flat, states[:, k], len(model.emit)) for k in range(states.shape[1])], axis=1)
    return states[:begins[1]].sum(axis=0), move * model.move, emit, float(logs.sum())


def in_batches(sequences: list[np.ndarray], symbols: int) -> list[np.ndarray]:
    """Indexes of the sequences by falling length, in batches of about ``symbols`` symbols."""
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    ends = np.flatnonzero(np.diff(np.cumsum(lengths[order]) // symbols)) + 1
    return [batch for batch in np.split(order, ends) if len(batch)]
