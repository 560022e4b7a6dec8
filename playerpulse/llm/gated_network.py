"""A small gated recurrent network over word numbers, in numpy.

It predicts every word of a document from the words before it. The output is
factored: first the word's class, then the word within its class. Documents run
side by side in streams and start from a zero state; within a document the state
is carried from window to window, however long it is. Training goes back through
one window at a time (truncated backpropagation).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

HIDDEN = 24
CLASSES, CLASS_WORDS = 48, 48
VOCABULARY = CLASSES * CLASS_WORDS
RARE, END = 0, 1
SCORING = 256, 64  # streams, window
TRAINING = 64, 24
LEARNING_RATE = 0.08
SHAPES = {"embedding": (VOCABULARY, HIDDEN), "inward": (HIDDEN, 3 * HIDDEN), "around": (HIDDEN, 3 * HIDDEN), "gate_bias": (3 * HIDDEN,),
          "classes": (HIDDEN, CLASSES), "class_bias": (CLASSES,), "words": (CLASSES, CLASS_WORDS, HIDDEN), "word_bias": (CLASSES, CLASS_WORDS)}
SIZE = sum(int(np.prod(s)) for s in SHAPES.values())
# The logistic function is a hyperbolic tangent of half its argument.
HALVES = np.float32([0.5, 0.5, 1])[:, None, None]


def parts(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Named views of a vector of all weights."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        out[name] = flat[at:at + int(np.prod(shape))].reshape(shape)
        at += int(np.prod(shape))
    return out


def initial(counts: np.ndarray) -> np.ndarray:
    """Weights that give every word its share of ``counts``, whatever came before."""
    rng, flat = np.random.default_rng(3), np.zeros(SIZE, np.float32)
    net = parts(flat)
    net["embedding"][:] = rng.normal(0, 0.3, SHAPES["embedding"])
    for name in ("inward", "around"):
        net[name][:] = rng.normal(0, HIDDEN ** -0.5, SHAPES[name])
    share = (counts + 0.5).reshape(CLASSES, CLASS_WORDS)
    net["class_bias"][:] = np.log(share.sum(1) / share.sum())
    net["word_bias"][:] = np.log(share / share.sum(1, keepdims=True))
    return flat


@dataclass
class Streams:
    """Documents laid end to end in streams, the longest stream first."""

    before: np.ndarray  # the word before each word; END starts a document
    target: np.ndarray
    begins: np.ndarray
    lengths: np.ndarray
    order: list[int]  # documents as they lie in ``target``

    def windows(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places in ``target``, whether they are in use) by step and stream."""
        for at in range(0, int(self.lengths.max(initial=0)), width):
            active = np.searchsorted(-self.lengths, -at)
            steps = at + np.arange(min(width, int(self.lengths[0]) - at))[:, None]
            used = steps < self.lengths[:active]
            yield np.where(used, self.begins[:active] + steps, self.begins[:active]), used


def streams(documents: list[np.ndarray], width: int) -> Streams:
    """Spread documents, each ending in END, evenly over at most ``width`` streams."""
    heap = [(0, s, []) for s in range(min(width, len(documents)))]
    for d in sorted(range(len(documents)), key=lambda d: -len(documents[d])):
        size, s, held = heap[0]
        held.append(d)
        heapq.heapreplace(heap, (size + len(documents[d]), s, held))
    heap.sort(key=lambda s: -s[0])
    order = [d for _, _, held in heap for d in held]
    target = np.concatenate([np.zeros(0, np.int32), *[documents[d] for d in order]]).astype(np.int32)
    lengths = np.array([s[0] for s in heap], np.int64)
    return Streams(np.concatenate([[END], target[:-1]]).astype(np.int32), target, np.cumsum(lengths) - lengths, lengths, order)


def _lasts(before: np.ndarray) -> np.ndarray:
    return (before != END).astype(np.float32)[..., None]


def _by_gate(weights: np.ndarray) -> np.ndarray:
    """Weights of all gates side by side, as one matrix for each gate."""
    return np.ascontiguousarray(weights.reshape(-1, 3, HIDDEN).transpose(1, 0, 2))


def _run(net: dict[str, np.ndarray], gates: np.ndarray, lasts: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The states after each step, and what going back needs: the states before, the open gates and the candidates' inner part.

    ``gates`` holds the inputs by gate, step and stream, scaled by HALVES; it is overwritten with the update and
    reset gates and the new candidates. ``lasts`` is 0 where a document starts and the state before does not last, else 1.
    """
    around = _by_gate(net["around"]) * HALVES
    out, before, inner = np.empty((3, *lasts.shape[:2], HIDDEN), np.float32)
    found = np.empty((3, *state.shape), np.float32)
    for t in range(len(out)):
        np.multiply(state, lasts[t], out=before[t])
        np.matmul(before[t], around, out=found)
        both, new, state = gates[:2, t], gates[2, t], out[t]
        both += found[:2]
        np.tanh(both, out=both)
        both *= np.float32(0.5)
        both += np.float32(0.5)
        inner[t] = found[2]
        found[2] *= both[1]
        new += found[2]
        np.tanh(new, out=new)
        np.subtract(before[t], new, out=state)
        state *= both[0]
        state += new
    return out, before, gates, inner


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Of every column; overwrites the logits."""
    logits -= logits.max(0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(0)
    return logits


def _log_chance(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of every column's chosen entry after a softmax; overwrites the logits."""
    logits -= logits.max(0)
    own = logits[chosen, np.arange(len(chosen))]
    return own - np.log(np.exp(logits, out=logits).sum(0))


def _by_class(target: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that brings the words of a class together, and the place of every class in it."""
    classes = (target // CLASS_WORDS).astype(np.uint8)
    cuts = np.cumsum(np.bincount(classes, minlength=CLASSES)).tolist()
    return np.argsort(classes, kind="stable"), [(c, slice(a, b)) for c, (a, b) in enumerate(zip([0, *cuts], cuts)) if b > a]


def _with_one(states: np.ndarray) -> np.ndarray:
    """The states and a last column of ones, which stands for the bias."""
    out = np.ones((len(states), HIDDEN + 1), np.float32)
    out[:, :HIDDEN] = states
    return out


def _within_class(words: np.ndarray, states: np.ndarray, places: list[tuple[int, slice]]) -> np.ndarray:
    """The logits of the words of every state's class, one column for each state; words and states include the bias."""
    logits = np.empty((CLASS_WORDS, len(states)), np.float32)
    for c, rows in places:
        np.matmul(words[c], states[rows].T, out=logits[:, rows])
    return logits


def log_chances(flat: np.ndarray, documents: list[np.ndarray]) -> np.ndarray:
    """The natural logarithm of every document's chance."""
    net, laid = parts(flat), streams(documents, SCORING[0])
    table = (net["embedding"] @ _by_gate(net["inward"]) + _by_gate(net["gate_bias"])) * HALVES
    to_classes = np.concatenate([net["classes"], net["class_bias"][None]]).T
    to_words = np.concatenate([net["words"], net["word_bias"][..., None]], 2)
    chance, state = np.zeros(len(laid.target), np.float64), np.zeros((len(laid.lengths), HIDDEN), np.float32)
    for at, used in laid.windows(SCORING[1]):
        before = laid.before[at]
        states = _run(net, np.take(table, before, axis=1), _lasts(before), state[:at.shape[1]])[0]
        places, state = at[used], states[-1]
        order, classes = _by_class(laid.target[places])
        places, states = places[order], _with_one(states.reshape(-1, HIDDEN)[np.flatnonzero(used)[order]])
        target = laid.target[places]
        chance[places] = (_log_chance(to_classes @ states.T, target // CLASS_WORDS)
                          + _log_chance(_within_class(to_words, states, classes), target % CLASS_WORDS))
    sizes = np.array([len(documents[d]) for d in laid.order], np.int64)
    out = np.zeros(len(documents))
    if len(sizes):
        out[laid.order] = np.add.reduceat(chance, np.cumsum(sizes) - sizes)
    return out


def train(flat: np.ndarray, documents: list[np.ndarray], spread: np.ndarray) -> None:
    """One pass of truncated backpropagation over the documents; changes the weights and their summed squared gradients."""
    net, seen, laid = parts(flat), parts(spread), streams(documents, TRAINING[0])

    def step(name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        seen[name][rows] += gradient * gradient
        net[name][rows] -= LEARNING_RATE * gradient / np.sqrt(seen[name][rows] + np.float32(1e-6))

    state = np.zeros((len(laid.lengths), HIDDEN), np.float32)
    for at, used in laid.windows(TRAINING[1]):
        before, shape = laid.before[at], (*at.shape, HIDDEN)
        lasts, inputs, inward = _lasts(before), net["embedding"][before].reshape(-1, HIDDEN), _by_gate(net["inward"])
        gates = (inputs @ (inward * HALVES) + _by_gate(net["gate_bias"]) * HALVES).reshape(3, *shape)
        states, earlier, (keep, reset, new), inner = _run(net, gates, lasts, state[:at.shape[1]])
        state, target = states[-1], laid.target[at[used]]
        order, classes = _by_class(target)
        places, target = np.flatnonzero(used)[order], target[order]
        states, rows, scale = _with_one(states.reshape(-1, HIDDEN)[places]), np.arange(len(target)), np.float32(1 / len(target))

        words = np.concatenate([net["words"], net["word_bias"][..., None]], 2)
        wrong = _softmax(np.concatenate([net["classes"], net["class_bias"][None]]).T @ states.T)
        wrong[target // CLASS_WORDS, rows] -= 1
        wrong_word = _softmax(_within_class(words, states, classes))
        wrong_word[target % CLASS_WORDS, rows] -= 1
        back = wrong.T @ net["classes"].T
        to_classes, to_words = (wrong @ states).T * scale, np.zeros_like(words)
        for c, own in classes:
            back[own] += wrong_word[:, own].T @ net["words"][c]
            np.matmul(wrong_word[:, own], states[own], out=to_words[c])
        to_words *= scale
        step("classes", to_classes[:-1])
        step("class_bias", to_classes[-1])
        step("words", to_words[..., :-1])
        step("word_bias", to_words[..., -1])

        out = np.zeros(shape, np.float32)
        out.reshape(-1, HIDDEN)[places] = back
        # What a change of the state means for the gates is known for all steps; only the change itself goes back step by step.
        to_new = (1 - keep) * (1 - new * new)
        to_inner = np.stack([(earlier - new) * keep * (1 - keep), to_new * inner * reset * (1 - reset), to_new * reset])
        around, carried = _by_gate(net["around"]).transpose(0, 2, 1).copy(), np.zeros(shape[1:], np.float32)
        for t in reversed(range(len(at))):
            out[t] += carried
            to_inner[:, t] *= out[t]
            carried = (to_inner[:, t] @ around).sum(0)
            carried += out[t] * keep[t]
            carried *= lasts[t]
        to_inner = to_inner.reshape(3, -1, HIDDEN)
        side_by_side = lambda by_gate: by_gate.transpose(1, 0, 2).reshape(-1, 3 * HIDDEN)
        step("around", side_by_side(earlier.reshape(-1, HIDDEN).T @ to_inner) * scale)
        # The candidates' inputs do not pass the reset gate.
        np.multiply(out, to_new, out=to_inner[2].reshape(shape))
        to_inner *= scale
        step("inward", side_by_side(inputs.T @ to_inner))
        step("gate_bias", to_inner.sum(1).ravel())
        to_inputs = (to_inner @ inward.transpose(0, 2, 1)).sum(0)
        order = np.argsort(before.ravel().astype(np.uint16), kind="stable")
        words, first = np.unique(before.ravel()[order], return_index=True)
        step("embedding", np.add.reduceat(to_inputs[order], first), words)
