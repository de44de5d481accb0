"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Windows of characters go in, and the probability of every tag for every
character comes out.  Both directions are computed side by side.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from shopflow.llm.language import marginals

#: Character classes: padding, ASCII without case and with one class for digits, other letters, and the rest.
CLASSES = 130
_CLASS = np.full(0x250, 129)
_CLASS[:128] = [1 + ord("0") if chr(c).isdigit() else 1 + ord(chr(c).lower()) for c in range(128)]
_CLASS[[c for c in range(128, 0x250) if chr(c).isalpha()]] = 0x7F


class CharTagger(NamedTuple):
    """Weights: by direction for the LSTM (input, forget, output, then cell gates) and its output; then for the tags."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transition: np.ndarray


def character_classes(text: str) -> np.ndarray:
    """Class of every code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CLASS[np.minimum(points, len(_CLASS) - 1)]


def _emissions(model: CharTagger, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """Scores (window, place, tag), hidden states (direction, place, window, unit) and what backpropagation needs."""
    size, length = windows.shape
    units = model.recurrent.shape[1]
    both = np.stack([windows, windows[:, ::-1]])
    way = np.arange(2)[:, None]
    h = c = np.zeros((2, size, units), np.float32)
    hidden, steps = np.empty((2, length, size, units), np.float32), []
    for t in range(length):
        z = model.inputs[way, both[:, :, t]] + h @ model.recurrent
        gates = 0.5 * np.tanh(0.5 * z[..., :3 * units]) + 0.5
        cell = np.tanh(z[..., 3 * units:])
        kept, before = c, h
        c = gates[..., units:2 * units] * c + gates[..., :units] * cell
        bent = np.tanh(c)
        h = gates[..., 2 * units:] * bent
        hidden[:, t] = h
        steps.append((gates, cell, kept, before, bent))
    scores = hidden[0] @ model.output[0] + hidden[1, ::-1] @ model.output[1] + model.bias
    return scores.transpose(1, 0, 2), hidden, steps


def tag_probabilities(model: CharTagger, windows: np.ndarray) -> np.ndarray:
    """Probability of each tag at each place of each window; class 0 pads the end."""
    return marginals(_emissions(model, windows)[0], model.transition, windows > 0)[0]


def _gradients(model: CharTagger, windows: np.ndarray, tags: np.ndarray) -> CharTagger:
    """Gradient of the mean negative log-likelihood of the tags."""
    scores, hidden, steps = _emissions(model, windows)
    there = windows > 0
    chance, pairs = marginals(scores.astype(np.float64), model.transition.astype(np.float64), there, with_pairs=True)
    np.subtract.at(chance, (*np.indices(tags.shape), tags), 1)
    follows = there[:, 1:]
    np.subtract.at(pairs, (tags[:, :-1][follows], tags[:, 1:][follows]), 1)
    away = (chance * there[:, :, None] / len(windows)).transpose(1, 0, 2).astype(np.float32)
    states = np.stack([hidden[0], hidden[1, ::-1]])
    output = np.einsum("dtbu,tbk->duk", states, away, optimize=True)
    back = np.stack([away @ model.output[0].T, (away @ model.output[1].T)[::-1]])
    units = model.recurrent.shape[1]
    recurrent = np.zeros_like(model.recurrent)
    inner = np.empty((2, len(steps), len(windows), 4 * units), np.float32)
    dh = dc = np.zeros((2, len(windows), units), np.float32)
    for t in reversed(range(len(steps))):
        gates, cell, kept, before, bent = steps[t]
        enter, forget, leave = np.split(gates, 3, axis=-1)
        dh = dh + back[:, t]
        dc = dc + dh * leave * (1 - bent ** 2)
        slope = np.concatenate([dc * cell, dc * kept, dh * bent], axis=-1) * gates * (1 - gates)
        inner[:, t] = np.concatenate([slope, dc * enter * (1 - cell ** 2)], axis=-1)
        recurrent += before.transpose(0, 2, 1) @ inner[:, t]
        dh, dc = inner[:, t] @ model.recurrent.transpose(0, 2, 1), dc * forget
    both = np.stack([windows.T, windows[:, ::-1].T]).reshape(2, 1, -1)
    one_hot = (np.arange(CLASSES)[:, None] == both).astype(np.float32)
    return CharTagger(one_hot @ inner.reshape(2, -1, 4 * units), recurrent, output, away.sum(axis=(0, 1)),
                      (pairs / len(windows)).astype(np.float32))


def train_char_tagger(draw: Callable[[np.random.Generator], tuple[np.ndarray, np.ndarray]], tags: int,
                      impossible: np.ndarray, units: int = 16, steps: int = 400, rate: float = 0.01) -> CharTagger:
    """Learn from ``steps`` batches of windows and their tags, which ``draw`` makes.

    ``impossible`` (tag, tag) marks pairs of neighbours that never occur.
    """
    random = np.random.default_rng(0)
    shapes = ((2, CLASSES, 4 * units), (2, units, 4 * units), (2, units, tags), (tags,), (tags, tags))
    model = CharTagger(*[random.normal(0, 0.1, shape).astype(np.float32) for shape in shapes])
    model.transition[impossible] = -30
    moments = [np.zeros_like(w) for w in model]
    scales = [np.zeros_like(w) for w in model]
    for step in range(1, steps + 1):
        slow = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for weights, slope, moment, scale in zip(model, _gradients(model, *draw(random)), moments, scales):
            moment += 0.1 * (slope - moment)
            scale += 0.01 * (slope ** 2 - scale)
            weights -= slow * (moment / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-6)
        model.transition[impossible] = -30
    return model
