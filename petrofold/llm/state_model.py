"""Hidden Markov chains over word classes: training counts and exact likelihoods.

A sequence starts in a hidden state that emits nothing; every code is then
emitted by the state that follows. Sequences are cut into segments. The
product of a segment's step matrices carries the forward and backward
variables over it, so many segments advance together, whatever the length of
the sequences, and results do not depend on the cuts. The last axis of the
arrays in the inner loops is the segment, which keeps NumPy's loops long.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SEGMENT = 32
_RESCALE = 8
_PART = 1024  # segments whose arrays fit a processor's cache


class Chain(NamedTuple):
    """Probabilities of the silent first state, of moves (from, to), and of codes (code, state)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def first_guess(codes: np.ndarray, states: int, seed: int = 7) -> Chain:
    """A chain that tends to stay in a state, with randomly tilted code frequencies."""
    tilt = np.random.default_rng(seed).gamma(2.0, size=(len(codes), states))
    emit = (codes[:, None] + 0.5) * tilt
    move = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
    return Chain(np.full(states, 1 / states), move, emit / emit.sum(0))


class _Segments:
    """Segments of sequences, longest first, and the same segments by their place in the sequence."""

    def __init__(self, first: np.ndarray):
        count = -(-np.diff(first) // SEGMENT)
        sequence = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(sequence)) - np.repeat(np.cumsum(count) - count, count)
        begin = first[sequence] + place * SEGMENT
        size = np.minimum(first[sequence + 1] - begin, SEGMENT)
        order = np.argsort(-size, kind="stable")
        self.begin, self.size, self.sequence = begin[order], size[order], sequence[order]
        self.active = np.searchsorted(-self.size, -np.arange(1, SEGMENT + 1), "right")
        by_place = np.argsort(place[order], kind="stable")
        self.steps = np.split(by_place, np.cumsum(np.bincount(place))[:-1]) if len(place) else []

    def parts(self, codes: np.ndarray, emit: np.ndarray) -> Iterator[tuple[int, int, list[np.ndarray], list[np.ndarray]]]:
        """Runs of segments that fit a processor's cache, each with its codes and their probabilities at every place."""
        for low in range(0, len(self.begin), _PART):
            high = min(low + _PART, len(self.begin))
            counts = np.clip(self.active - low, 0, high - low)
            code = [codes[self.begin[low : low + n] + j] for j, n in enumerate(counts.tolist()) if n]
            yield low, high, code, [emit.take(c, axis=1) for c in code]


def _carry(chain: Chain, codes: np.ndarray, first: np.ndarray) -> tuple[_Segments, np.ndarray, np.ndarray, np.ndarray]:
    """The segments, their scaled step products, the state before each, and each sequence's log likelihood."""
    at, states = _Segments(first), len(chain.start)
    product = np.empty((len(at.begin), states, states))
    log = np.zeros(len(at.begin))
    onward = np.ascontiguousarray(chain.move.T)
    for low, high, _, emits in at.parts(codes, np.ascontiguousarray(chain.emit.T)):
        # Axes: state after the segment, state before it, segment.
        now = np.repeat(np.eye(states)[:, :, None], high - low, axis=2)
        for j, emit in enumerate(emits):
            n = emit.shape[1]
            if n < now.shape[2]:
                product[low + n : low + now.shape[2]] = now[:, :, n:].transpose(2, 1, 0)
                now = np.ascontiguousarray(now[:, :, :n])
            now = (onward @ now.reshape(states, -1)).reshape(now.shape)
            now *= emit[:, None, :]
            if j % _RESCALE == _RESCALE - 1:
                scale = now.sum((0, 1))
                now /= scale
                log[low : low + n] += np.log(scale)
        product[low : low + now.shape[2]] = now.transpose(2, 1, 0)
    now = np.tile(chain.start, (len(first) - 1, 1))
    total = np.zeros(len(first) - 1)
    enter = np.empty((len(at.begin), states))
    for step in at.steps:
        who = at.sequence[step]
        enter[step] = now[who]
        after = np.einsum("ns,nst->nt", now[who], product[step])
        scale = after.sum(1)
        now[who] = after / scale[:, None]
        total[who] += log[step] + np.log(scale)
    return at, product, enter, total


def likelihood(chain: Chain, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log likelihood of each sequence ``codes[first[i]:first[i + 1]]``; no sequence is empty."""
    return _carry(chain, codes, first)[3]


def expected_counts(chain: Chain, codes: np.ndarray, first: np.ndarray) -> Chain:
    """Expected numbers of first states, moves and emissions (one Baum-Welch step's counts) over the sequences."""
    at, product, enter, _ = _carry(chain, codes, first)
    states = len(chain.start)
    now = np.ones((len(first) - 1, states))
    leave = np.empty_like(enter)
    for step in reversed(at.steps):
        who = at.sequence[step]
        leave[step] = now[who]
        before = np.einsum("nst,nt->ns", product[step], now[who])
        now[who] = before / before.sum(1, keepdims=True)
    start = now * chain.start
    start = (start / start.sum(1, keepdims=True)).sum(0)

    onward = np.ascontiguousarray(chain.move.T)
    move, emitted = np.zeros((states, states)), np.zeros((states, len(chain.emit)))
    for low, high, code, emits in at.parts(codes, np.ascontiguousarray(chain.emit.T)):
        forward = [np.ascontiguousarray(enter[low:high].T)]
        for emit in emits:
            after = (onward @ forward[-1][:, : emit.shape[1]]) * emit
            forward.append(after / after.sum(0))
        back = np.ascontiguousarray(leave[low:high].T)
        for j in reversed(range(len(emits))):
            n = emits[j].shape[1]
            seen = forward[j + 1] * back[:, :n]
            seen /= seen.sum(0)
            for s in range(states):
                emitted[s] += np.bincount(code[j], seen[s], len(chain.emit))
            after = emits[j] * back[:, :n]
            before = chain.move @ after
            here = forward[j][:, :n]
            move += (here / (here * before).sum(0)) @ after.T
            back[:, :n] = before / before.sum(0)
    return Chain(start, move * chain.move, emitted.T)


def from_counts(counts: Chain) -> Chain:
    """The most likely chain for expected counts, with a little added to each so that nothing is impossible."""
    start, move, emit = counts.start + 0.1, counts.move + 0.1, counts.emit + 0.1
    return Chain(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
