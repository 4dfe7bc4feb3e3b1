"""A bidirectional LSTM for binary sequence labelling.

Sequences are batched and packed by time step in descending length order, so each step is a single
matrix multiplication over the active sequences in both directions.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tickloom.llm.batches import lengths_to_offsets, lengths_to_segment_ids, ranges

Weights = dict[str, np.ndarray]


class _ForwardCache(NamedTuple):
    """Forward activations by direction and packed position; `places` maps these to input rows."""

    places: np.ndarray
    bounds: list[int]
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray


def init_weights(num_features: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise weights. Input weights are zero, so features unseen in training have no effect."""
    weights = {
        "input": np.zeros((2, num_features, 4 * hidden)),
        "recurrent": rng.normal(0, hidden**-0.5, (2, hidden, 4 * hidden)),
        "gate_bias": np.zeros((2, 1, 4 * hidden)),
        "output": rng.normal(0, 0.5, (2, hidden)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_logits(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a logit for each row of `inputs`, which holds concatenated sequences of `lengths`."""
    return _apply_output_layer(weights, _forward(weights, inputs, lengths))


def train(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    hidden: int,
    steps: int,
    batch_size: int = 24,
    learning_rate: float = 0.02,
    weight_decay: float = 0.02,
) -> Weights:
    """Train on `(inputs, labels)` sequences with Adam and weight decay, using a fixed seed."""
    rng = np.random.default_rng(0)
    weights = init_weights(sequences[0][0].shape[1], hidden, rng)
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in weights.items()
    }
    for step in range(1, steps + 1):
        inputs, labels = zip(
            *(sequences[i] for i in rng.choice(len(sequences), batch_size))
        )
        lengths = np.array([len(seq_labels) for seq_labels in labels])
        gradients = compute_gradients(
            weights, np.concatenate(inputs), lengths, np.concatenate(labels)
        )
        step_size = learning_rate * min(1, 2 * (steps + 1 - step) / steps)
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-4)
            )
            weights[name] -= step_size * (update + weight_decay * weights[name])
    return weights


def compute_gradients(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
    cache = row_idx, step_offsets, gates, cells, states = _forward(
        weights, inputs, lengths
    )
    d_logits = (
        (_sigmoid(_apply_output_layer(weights, cache)) - labels) / len(labels)
    ).astype(inputs.dtype)
    d_states = d_logits[row_idx, None] * weights["output"][:, None]
    d_cells = np.zeros_like(cells)
    d_gates = np.empty_like(gates)
    d_recurrent = np.zeros_like(weights["recurrent"])
    for step in reversed(range(len(step_offsets) - 1)):
        curr, prev = _step_slices(step_offsets, step)
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates[:, curr])
        cell_tanh = np.tanh(cells[:, curr])
        d_cell = d_cells[:, curr] + d_states[:, curr] * output_gate * (1 - cell_tanh**2)
        d_input_gate, d_forget_gate, d_output_gate, d_candidate = _split_gates(
            d_gates[:, curr]
        )
        d_input_gate[:] = d_cell * candidate * input_gate * (1 - input_gate)
        d_forget_gate[:] = (
            d_cell * cells[:, prev] * forget_gate * (1 - forget_gate) if step else 0
        )
        d_output_gate[:] = (
            d_states[:, curr] * cell_tanh * output_gate * (1 - output_gate)
        )
        d_candidate[:] = d_cell * input_gate * (1 - candidate**2)
        if step:
            d_cells[:, prev] = d_cell * forget_gate
            d_states[:, prev] += d_gates[:, curr] @ weights["recurrent"].mT
            d_recurrent += states[:, prev].mT @ d_gates[:, curr]
    return {
        "input": inputs[row_idx].mT @ d_gates,
        "recurrent": d_recurrent,
        "gate_bias": d_gates.sum(axis=1, keepdims=True),
        "output": (states * d_logits[row_idx, None]).sum(axis=1),
        "output_bias": d_logits.sum(keepdims=True),
    }


def _forward(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray
) -> _ForwardCache:
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    seq_idx = longest_first[ranges(np.zeros_like(batch_sizes), batch_sizes)]
    time_idx = lengths_to_segment_ids(batch_sizes)
    seq_offsets = lengths_to_offsets(lengths)
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    row_idx = np.stack(
        [seq_offsets[seq_idx] + time_idx, seq_offsets[seq_idx + 1] - 1 - time_idx]
    )

    gates = (inputs @ weights["input"])[[[0], [1]], row_idx] + weights["gate_bias"]
    hidden = weights["output"].shape[1]
    cells, states = np.zeros((2, 2, len(inputs), hidden), inputs.dtype)
    for step in range(len(batch_sizes)):
        curr, prev = _step_slices(step_offsets, step)
        step_gates = gates[:, curr]
        if step:
            step_gates += states[:, prev] @ weights["recurrent"]
        step_gates[..., :-hidden] = _sigmoid(step_gates[..., :-hidden])
        step_gates[..., -hidden:] = np.tanh(step_gates[..., -hidden:])
        input_gate, forget_gate, output_gate, candidate = _split_gates(step_gates)
        cells[:, curr] = input_gate * candidate + (
            forget_gate * cells[:, prev] if step else 0
        )
        states[:, curr] = output_gate * np.tanh(cells[:, curr])
    return _ForwardCache(row_idx, step_offsets, gates, cells, states)


def _apply_output_layer(weights: Weights, cache: _ForwardCache) -> np.ndarray:
    logits_by_direction = (cache.states * weights["output"][:, None]).sum(axis=2)
    return (
        np.bincount(cache.places.ravel(), logits_by_direction.ravel())
        + weights["output_bias"]
    )


def _step_slices(step_offsets: list[int], step: int) -> tuple[slice, slice]:
    """Return the packed row slices for `step` and for the same sequences at the previous step."""
    start = step_offsets[step]
    stop = step_offsets[step + 1]
    prev_start = step_offsets[step - 1]
    return slice(start, stop), slice(prev_start, prev_start + stop - start)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden = gates.shape[-1] // 4
    return [
        gates[..., start : start + hidden] for start in range(0, 4 * hidden, hidden)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
