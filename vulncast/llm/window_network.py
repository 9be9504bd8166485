"""A small neural network that predicts a symbol from its left and right context.

The context embeddings feed one ReLU hidden layer. The output is a two-level hierarchical softmax (group, then member of
that group), so a symbol's exact probability costs two small softmaxes instead of one large one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from vulncast.llm.batches import lengths_to_offsets

BOUNDARY_SYMBOL = 0
SYMBOL_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class Windows:
    """Context windows over ``symbols``. Each target position in ``places`` has ``reach`` symbols on either side."""

    symbols: np.ndarray
    places: np.ndarray
    reach: int

    @classmethod
    def from_texts(
        cls, symbols: np.ndarray, offsets: np.ndarray, reach: int
    ) -> Windows:
        """Build windows from concatenated texts, padding both ends of each text with ``BOUNDARY_SYMBOL``."""
        positions = np.arange(len(symbols)) + reach * np.repeat(
            np.arange(1, len(offsets)), np.diff(offsets)
        )
        padded = np.full(
            len(symbols) + reach * len(offsets), BOUNDARY_SYMBOL, SYMBOL_TYPE
        )
        padded[positions] = symbols
        return cls(padded, positions, reach)

    @classmethod
    def from_chunks(cls, data: np.ndarray, offsets: np.ndarray, reach: int) -> Windows:
        """Deserialise windows from concatenated ``chunk`` outputs."""
        symbols = data.view(SYMBOL_TYPE)
        boundaries = offsets // SYMBOL_TYPE.itemsize
        is_target = np.ones(len(symbols), bool)
        is_target.put(
            boundaries[:, None] + np.arange(-reach, reach), False, mode="clip"
        )
        return cls(symbols, np.flatnonzero(is_target), reach)

    def __len__(self) -> int:
        return len(self.places)

    def chunk(self, start: int, end: int) -> bytes:
        """Serialise consecutive windows of one text, including the leading and trailing context."""
        return self.symbols[
            self.places[start] - self.reach : self.places[end - 1] + self.reach + 1
        ].tobytes()

    def shuffled(self, rng: np.random.Generator) -> Windows:
        return Windows(self.symbols, rng.permutation(self.places), self.reach)

    def batches(self, batch_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the contexts and targets of all windows in batches of about ``batch_size``."""
        context_offsets = np.delete(np.arange(-self.reach, self.reach + 1), self.reach)[
            :, None
        ]
        for positions in (
            np.array_split(self.places, -(-len(self) // batch_size))
            if len(self)
            else ()
        ):
            yield self.symbols.take(positions + context_offsets).T, self.symbols.take(
                positions
            )


class Layers(NamedTuple):
    """Per-layer views of a flat weight or gradient vector."""

    embeddings: np.ndarray
    hidden: np.ndarray
    groups: np.ndarray
    members: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """A network architecture with ``reach`` context symbols per side. Weights are a flat vector for easy averaging."""

    reach: int = 2
    embedding: int = 8
    hidden: int = 24
    groups: int = 32
    members: int = 40

    def __post_init__(self) -> None:
        if self.symbols > np.iinfo(SYMBOL_TYPE).max:
            raise ValueError("A symbol must fit in 16 bits.")

    @property
    def symbols(self) -> int:
        return self.groups * self.members

    def layers(self, weights: np.ndarray) -> Layers:
        offsets = lengths_to_offsets([prod(shape) for shape in self._shapes()])
        return Layers(
            *[
                weights[a:b].reshape(shape)
                for (a, b), shape in zip(pairwise(offsets), self._shapes())
            ]
        )

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return random embedding and hidden weights, with output biases set from the frequencies in ``counts``."""
        weights = np.zeros(sum(map(prod, self._shapes())), np.float32)
        layers = self.layers(weights)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.5, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, (2 / layers.hidden.shape[1]) ** 0.5, layers.hidden.shape
        )
        smoothed_counts = (counts + 1.0).reshape(self.groups, self.members)
        layers.groups[:, 0] = np.log(
            smoothed_counts.sum(axis=1) / smoothed_counts.sum()
        )
        layers.members[:, :, 0] = np.log(
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        )
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its row of ``contexts``.

        If ``gradient`` is given, it is filled with the gradient of the mean loss.
        """
        layers = self.layers(weights)
        # Store examples as columns sorted by group, so each group's member logits need only one matrix product.
        order = np.argsort(targets, kind="stable")
        contexts, (group, member) = contexts.take(order, axis=0), np.divmod(
            targets[order], self.members
        )
        spans = [
            slice(*span)
            for span in pairwise(np.searchsorted(group, np.arange(self.groups + 1)))
        ]

        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(order), -1)
        activations = layers.hidden @ inputs.T
        np.maximum(activations, 0, out=activations)
        activations[0] = 1  # This unit's outgoing weights are the biases.
        group_logits = layers.groups @ activations
        member_logits = np.empty((self.members, len(order)), weights.dtype)
        for member_weights, span in zip(layers.members, spans):
            np.matmul(member_weights, activations[:, span], out=member_logits[:, span])
        log_probs = np.empty(len(order), weights.dtype)
        compute_grad = gradient is not None
        log_probs[order] = _softmax(group_logits, group, compute_grad) + _softmax(
            member_logits, member, compute_grad
        )
        if not compute_grad:
            return log_probs

        layer_grads = self.layers(gradient)
        activation_grads = layers.groups.T @ group_logits
        layer_grads.groups[:] = group_logits @ activations.T
        for member_weights, member_grad, span in zip(
            layers.members, layer_grads.members, spans
        ):
            member_grad[:] = member_logits[:, span] @ activations[:, span].T
            activation_grads[:, span] += member_weights.T @ member_logits[:, span]
        activation_grads *= activations > 0
        activation_grads[0] = 0
        layer_grads.hidden[:] = activation_grads @ inputs
        input_grads = (layers.hidden.T @ activation_grads).reshape(
            2 * self.reach, self.embedding, -1
        )
        context_ids = contexts.T.ravel().astype(np.intp)
        for dim in range(self.embedding):
            layer_grads.embeddings[:, dim] = np.bincount(
                context_ids, input_grads[:, dim].ravel(), self.symbols
            )
        gradient /= len(order)
        return log_probs

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.symbols, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.groups, self.hidden),
            (self.groups, self.members, self.hidden),
        ]


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return each column's target log-probability. Overwrites ``logits`` (with loss gradients if ``compute_grad``)."""
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / exp_sums
        logits.ravel()[flat_indices] -= 1
    return target_logits - np.log(exp_sums)


class Trainer:
    """Trains a copy of ``weights`` on mini-batches with the Adam optimiser (Kingma and Ba, 2015)."""

    def __init__(
        self, network: WindowNetwork, weights: np.ndarray, learning_rate: float
    ):
        self.weights = weights.copy()
        self._network = network
        self._rate = learning_rate
        self._steps = 0
        self._gradient, self._mean, self._square = np.zeros(
            (3, len(weights)), weights.dtype
        )

    def step(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        self._network.log_probabilities(self.weights, contexts, targets, self._gradient)
        self._steps += 1
        self._mean += 0.1 * (self._gradient - self._mean)
        self._square += 0.01 * (self._gradient**2 - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)
