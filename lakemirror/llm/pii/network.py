"""NumPy implementation of a character-level bidirectional LSTM with a conditional random field (BiLSTM-CRF).

Arrays are time-major with the batch axis last, so every step works on contiguous rows. Tag 0 is non-PII text.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# The vocabulary is the ASCII codes plus one symbol shared by all non-ASCII characters.
NUM_SYMBOLS = 129
_CHARACTER_CLASSES = (
    str.isdigit,
    str.islower,
    str.isupper,
    str.isspace,
    "@".__eq__,
    ".".__eq__,
    "-".__eq__,
)


class Network(NamedTuple):
    """BiLSTM-CRF weights. `gates` and `emit` hold the forward direction first and the backward direction second."""

    embedding: np.ndarray
    gates: np.ndarray
    emit: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, n_tags: int, emb_dim: int, hidden: int, rng: np.random.Generator
    ) -> Network:
        embedding = rng.normal(0, 0.5, (emb_dim, NUM_SYMBOLS))
        embedding[:, [code for code in range(128) if chr(code).isalnum()]] *= 0.2
        for row, is_in_class in zip(embedding, _CHARACTER_CLASSES, strict=False):
            row[[code for code in range(128) if is_in_class(chr(code))]] += 1.5
        gates = rng.normal(
            0, (emb_dim + hidden) ** -0.5, (2, 4 * hidden, emb_dim + hidden + 1)
        )
        gates[:, hidden : 2 * hidden, -1] += 1.5
        weights = (
            embedding,
            gates,
            rng.normal(0, 0.2, (2, n_tags, hidden)),
            np.zeros((n_tags, 1)),
            2 * np.eye(n_tags),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return emission scores with shape (time, tag, window). `cache` collects activations for backpropagation."""
        steps, batch_size = symbols.shape
        emb_dim = len(self.embedding)
        hidden = self.emit.shape[2]
        dtype = self.gates.dtype
        # The sigmoid is a scaled tanh, so one call activates all four gates.
        weights = (
            self.gates * np.repeat(np.array([0.5, 0.5, 0.5, 1], dtype), hidden)[:, None]
        )
        inputs = np.zeros((2, emb_dim + hidden + 1, batch_size), dtype)
        inputs[:, -1] = 1
        output = inputs[:, emb_dim:-1]
        gates = np.empty((2, 4 * hidden, batch_size), dtype)
        sigmoids, (in_gate, forget_gate, out_gate, candidate) = gates[
            :, : 3 * hidden
        ], np.split(gates, 4, axis=1)
        cell = np.zeros((2, hidden, batch_size), dtype)
        scores = np.broadcast_to(self.bias, (steps, len(self.bias), batch_size)).copy()
        for step in range(steps):
            self.embedding.take(
                symbols[step], axis=1, out=inputs[0, :emb_dim], mode="wrap"
            )
            self.embedding.take(
                symbols[~step], axis=1, out=inputs[1, :emb_dim], mode="wrap"
            )
            np.tanh(np.matmul(weights, inputs, out=gates), out=gates)
            sigmoids *= 0.5
            sigmoids += 0.5
            if cache is not None:
                cache.append((inputs.copy(), gates.copy(), cell.copy()))
            cell *= forget_gate
            cell += np.multiply(in_gate, candidate, out=output)
            np.tanh(cell, out=output)
            output *= out_gate
            forward, backward = self.emit @ output
            scores[step] += forward
            scores[~step] += backward
        return scores

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for each window using Viterbi decoding, with shape (time, window)."""
        scores = self.emissions(symbols)
        # Relative to tag 0, a path with no PII scores exactly 0, so only higher-scoring paths need backtracking.
        scores -= scores[:, :1].copy()
        transitions = self.transitions - self.transitions[0, 0]
        for step in range(1, len(scores)):
            scores[step] += (scores[step - 1][:, None] + transitions[:, :, None]).max(
                axis=0
            )
        tags = np.zeros(symbols.shape, np.uint8)
        pii_windows = np.flatnonzero(scores[-1].max(axis=0) > 0)
        transition_scores = 0
        for step in reversed(range(len(scores) if pii_windows.size else 0)):
            tags[step, pii_windows] = best_tags = (
                scores[step][:, pii_windows] + transition_scores
            ).argmax(axis=0)
            transition_scores = transitions[:, best_tags]
        return tags

    def gradient(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, Network]:
        """Return the negative log-likelihood of the true `tags`, averaged over windows, and its gradient."""
        cache: list = []
        loss, d_scores, d_transitions = _crf_loss_and_gradients(
            self.emissions(symbols, cache), self.transitions, tags
        )
        inputs, gates, prev_cells = map(np.stack, zip(*cache, strict=True))
        emb_dim = len(self.embedding)
        hidden = self.emit.shape[2]
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        cell_tanh = np.tanh(prev_cells * forget_gate + in_gate * candidate)

        d_emissions = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = self.emit.mT @ d_emissions
        cell_derivative = out_gate * (1 - cell_tanh**2)
        sigmoids = gates[:, :, : 3 * hidden]
        d_gates = np.concatenate(
            [candidate, prev_cells, cell_tanh, in_gate * (1 - candidate**2)], axis=2
        )
        d_gates[:, :, : 3 * hidden] *= sigmoids * (1 - sigmoids)
        d_inputs = np.empty_like(inputs)
        d_output_next = d_cell_next = 0
        for step in reversed(range(len(symbols))):
            d_output = d_outputs[step] + d_output_next
            d_cell = d_output * cell_derivative[step] + d_cell_next
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_output, d_cell], axis=1)
            np.matmul(self.gates.mT, d_gates[step], out=d_inputs[step])
            d_output_next = d_inputs[step, :, emb_dim : emb_dim + hidden]
            d_cell_next = d_cell * forget_gate[step]

        d_chars = d_inputs[:, 0, :emb_dim] + d_inputs[::-1, 1, :emb_dim]
        gradients = (
            np.stack(
                [
                    np.bincount(symbols.ravel(), d_chars[:, row].ravel(), NUM_SYMBOLS)
                    for row in range(emb_dim)
                ]
            ),
            (d_gates @ inputs.mT).sum(axis=0),
            (d_emissions @ (out_gate * cell_tanh).mT).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        )
        batch_size = symbols.shape[1]
        return loss / batch_size, Network(
            *(array.astype(self.gates.dtype) / batch_size for array in gradients)
        )

    def trained(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> Network:
        """Return a copy trained with one Adam step for each batch of (symbols, tags) and its learning rate."""
        network = Network(*(array.copy() for array in self))
        first_moments, second_moments = (
            [np.zeros_like(array) for array in self] for _ in range(2)
        )
        for step, (lr, batch) in enumerate(
            zip(learning_rates, batches, strict=False), 1
        ):
            _, gradients = network.gradient(*batch)
            clip_scale = 5 / max(
                5, float(sum((gradient**2).sum() for gradient in gradients)) ** 0.5
            )
            for weights, gradient, m, v in zip(
                network, gradients, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (clip_scale * gradient - m)
                v += 0.02 * ((clip_scale * gradient) ** 2 - v)
                weights -= (
                    lr * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.98**step)) + 1e-6)
                )
        return network


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its emission and transition gradients using the forward-backward algorithm."""
    steps, ntags, _ = scores.shape
    shifted = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(shifted)
    exp_trans = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    normalizers = np.empty_like(exp_scores[:, :1])
    for step in range(steps):
        if step:
            forward[step] *= exp_trans.T @ forward[step - 1]
        normalizers[step] = forward[step].sum(axis=0)
        forward[step] /= normalizers[step]
    exp_scores /= normalizers
    for step in reversed(range(steps - 1)):
        backward[step] = exp_trans @ (exp_scores[step + 1] * backward[step + 1])

    one_hot = tags[:, None] == np.arange(ntags)[:, None]
    true_trans = np.bincount(
        (tags[:-1].astype(int) * ntags + tags[1:]).ravel(), minlength=ntags**2
    ).reshape(ntags, -1)
    expected_trans = exp_trans * (forward[:-1] @ (exp_scores * backward)[1:].mT).sum(
        axis=0
    )
    loss = (
        np.log(normalizers).sum()
        - shifted[one_hot].sum()
        - (true_trans * transitions).sum()
    )
    return (
        float(loss),
        (forward * backward - one_hot).round(12).astype(scores.dtype),
        expected_trans - true_trans,
    )
