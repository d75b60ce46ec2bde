"""NumPy implementation of a GRU (Cho et al. 2014) that trains on and scores the symbols of a single task.

Symbol IDs are assigned by descending frequency, except for END, and consecutive IDs form classes of equal size. The
output is factored as P(class) * P(symbol | class) (Goodman 2001), so a prediction costs two small softmaxes. END
terminates every text and is also the input before its first symbol, where the hidden state is zero.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from patronmap.llm.batches import lengths_to_offsets, concat_ranges, find_run_offsets

END = 0
SCORING_WINDOW = 2**13
MAX_GRADIENT_NORM = 1.0
# The gates' sigmoid is 1 / (1 + e^-x), and the candidate's tanh is 2 / (1 + e^-2x) - 1, which NumPy computes faster.
EXPONENT_FACTORS = np.array([-1, -1, -2], np.float32).reshape(3, 1, 1)


@dataclass(frozen=True)
class NetworkShape:
    """The hidden state size and the number of classes, which is also the number of symbols per class."""

    hidden: int
    classes: int

    def layout(self) -> dict[str, tuple[int, ...]]:
        """Return the weight shapes. A leading axis of 3 indexes the reset gate, update gate and candidate."""
        hidden, classes = self.hidden, self.classes
        return {
            "embedding": (classes**2, hidden),
            "input": (3, hidden, hidden),
            "recurrent": (3, hidden, hidden),
            "gate_bias": (3, 1, hidden),
            "class_output": (classes, hidden),
            "class_bias": (classes, 1),
            "symbol_output": (classes, classes, hidden),
            "symbol_bias": (classes, classes, 1),
        }

    def named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Return named views into a flat vector of weights or gradients."""
        layout = self.layout()
        chunks = np.split(
            flat, np.cumsum([math.prod(shape) for shape in layout.values()])[:-1]
        )
        return {
            name: chunk.reshape(shape)
            for (name, shape), chunk in zip(layout.items(), chunks, strict=True)
        }

    def initial(self, unigram_probs: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the unigram distribution, with memory timescales of 1 to 50 steps."""
        flat = np.zeros(sum(map(math.prod, self.layout().values())), np.float32)
        weights = self.named(flat)
        rng = np.random.default_rng(seed)
        for name, std in (
            ("embedding", 0.1),
            ("input", self.hidden**-0.5),
            ("recurrent", 0.5 * self.hidden**-0.5),
        ):
            weights[name][:] = rng.normal(0, std, weights[name].shape)
        weights["gate_bias"][1] = np.linspace(-2, 4, self.hidden)
        probs_by_class = unigram_probs.clip(
            min=1e-12 * unigram_probs[unigram_probs > 0].min()
        ).reshape(self.classes, self.classes, 1)
        weights["class_bias"][:] = np.log(probs_by_class.sum(axis=1))
        weights["symbol_bias"][:] = np.log(
            probs_by_class / probs_by_class.sum(axis=1, keepdims=True)
        )
        return flat


def _reverse_sigmoid_inplace(values: np.ndarray, top: int = 1) -> None:
    """Compute top / (1 + e^x) in place."""
    np.exp(values, out=values)
    values += 1
    np.divide(top, values, out=values)


def _softmax(
    states, targets, weight, bias, gradients=None
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return target log probabilities. Given weight and bias gradient buffers, fill them and return state gradients too."""
    logits = weight @ states.T
    logits += bias
    logits -= logits.max(axis=0)
    target_indices = targets, np.arange(len(targets))
    log_probs = logits[target_indices]
    normalizers = np.exp(logits, out=logits).sum(axis=0)
    log_probs -= np.log(normalizers)
    if gradients is None:
        return log_probs, None
    logits /= normalizers
    logits[target_indices] -= 1
    gradients[0][:], gradients[1][:] = logits @ states, logits.sum(
        axis=1, keepdims=True
    )
    return log_probs, logits.T @ weight


class GruNetwork:
    """A GRU that holds its own copy of a flat weight vector, which ``train`` updates in place."""

    def __init__(self, shape: NetworkShape, flat: np.ndarray) -> None:
        self.shape, self.flat = shape, flat.copy()
        self.weights = shape.named(self.flat)
        self._mean = np.zeros_like(flat)
        self._square = np.zeros_like(flat)
        self._updates = 0

    def _exponents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-symbol input projections and the recurrent weights, both scaled by EXPONENT_FACTORS."""
        table = (
            self.weights["embedding"] @ self.weights["input"]
            + self.weights["gate_bias"]
        )
        return table * EXPONENT_FACTORS, self.weights["recurrent"] * EXPONENT_FACTORS

    @staticmethod
    def _step(
        table: np.ndarray, recurrent: np.ndarray, inputs: np.ndarray, state: np.ndarray
    ) -> tuple:
        """Return the next state, the gate and candidate activations, and the candidate's pre-reset recurrent term."""
        activations = table.take(inputs, axis=1)
        recurrent_terms = state @ recurrent
        gates, candidate = activations[:2], activations[2]
        gates += recurrent_terms[:2]
        _reverse_sigmoid_inplace(gates)
        candidate += gates[0] * recurrent_terms[2]
        _reverse_sigmoid_inplace(candidate, top=2)
        candidate -= 1
        return (
            candidate + gates[1] * (state - candidate),
            activations,
            recurrent_terms[2],
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradients: dict | None = None
    ):
        """Apply ``_softmax`` over the classes, then over the symbols of each target's class, and sum the results."""
        class_ids, class_offsets = np.divmod(targets, self.shape.classes)

        def get_layer(arrays: dict | None, level: str, index=...):
            return arrays and (
                arrays[f"{level}_output"][index],
                arrays[f"{level}_bias"][index],
            )

        log_probs, state_grads = _softmax(
            states,
            class_ids,
            *get_layer(self.weights, "class"),
            get_layer(gradients, "class"),
        )
        order = np.argsort(class_ids, kind="stable")
        sorted_states = states.take(order, axis=0)
        class_offsets = class_offsets[order]
        class_results = []
        for start, end in pairwise(find_run_offsets(class_ids[order])):
            class_id = class_ids[order[start]]
            arrays = *get_layer(self.weights, "symbol", class_id), get_layer(
                gradients, "symbol", class_id
            )
            class_results.append(
                _softmax(sorted_states[start:end], class_offsets[start:end], *arrays)
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        for total, chunks in zip(
            (log_probs, state_grads), zip(*class_results, strict=True), strict=True
        ):
            if total is not None:
                total += np.concatenate(chunks).take(inverse_order, axis=0)
        return log_probs, state_grads

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and final state for one window of shape (steps, batch size).

        Backpropagation through time is truncated at the window's initial state.
        """
        flat_grad = np.zeros_like(self.flat)
        weights = self.weights
        gradients = self.shape.named(flat_grad)
        hidden = self.shape.hidden
        table, recurrent = self._exponents()
        states = np.empty((*inputs.shape, hidden), flat_grad.dtype)
        forward_cache = []
        state = state.copy()
        for step, symbols in enumerate(inputs):
            prev_state = state
            text_starts = np.flatnonzero(symbols == END)
            prev_state[text_starts] = 0
            state, gate_buffer, recurrent_term = self._step(
                table, recurrent, symbols, prev_state
            )
            states[step] = state
            forward_cache.append((prev_state, gate_buffer, recurrent_term, text_starts))
        log_probs, output_grads = self._predict(
            states.reshape(-1, hidden), targets.ravel(), gradients
        )

        table_grad = np.zeros_like(table)
        state_grad = np.zeros_like(state)
        gate_buffer = np.empty_like(gate_buffer)
        table_indices = np.arange(table[0].size).reshape(-1, hidden)
        recurrent_transposed = recurrent.transpose(0, 2, 1).copy()
        for step in reversed(range(len(inputs))):
            prev_state, (reset, update, candidate), recurrent_term, text_starts = (
                forward_cache.pop()
            )
            state_grad += output_grads.reshape(states.shape)[step]
            carry_grad = state_grad * update
            candidate_grad = state_grad - carry_grad
            np.multiply(
                candidate_grad, 0.5 * (candidate * candidate - 1), out=gate_buffer[2]
            )
            np.multiply(
                candidate_grad * update, candidate - prev_state, out=gate_buffer[1]
            )
            recurrent_term_grad = gate_buffer[2] * reset
            np.multiply(
                recurrent_term_grad * recurrent_term, reset - 1, out=gate_buffer[0]
            )
            input_indices = table_indices.take(inputs[step], axis=0).ravel()
            for total, gate_grad in zip(table_grad, gate_buffer, strict=True):
                np.add.at(total.reshape(-1), input_indices, gate_grad.ravel())
            gate_buffer[2] = recurrent_term_grad
            gradients["recurrent"] += prev_state.T @ gate_buffer
            state_grad = sum(gate_buffer @ recurrent_transposed, carry_grad)
            state_grad[text_starts] = 0
        table_grad *= EXPONENT_FACTORS
        gradients["recurrent"] *= EXPONENT_FACTORS
        gradients["gate_bias"][:] = table_grad.sum(axis=1, keepdims=True)
        gradients["input"][:] = weights["embedding"].T @ table_grad
        gradients["embedding"][:] = (
            table_grad @ weights["input"].transpose(0, 2, 1)
        ).sum(axis=0)
        return -float(log_probs.sum()), flat_grad, state

    def _update(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Clip the gradient and apply one Adam step (Kingma and Ba 2015)."""
        gradient /= max(float(np.linalg.norm(gradient)) / MAX_GRADIENT_NORM, 1)
        gradient += 1e-12  # Keep the moments of unused symbols from becoming subnormal floats, which are very slow
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        learning_rate *= math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        self.flat -= learning_rate * self._mean / (np.sqrt(self._square) + 1e-5)

    def train(
        self, symbols: np.ndarray, batch_size: int, window: int, learning_rate: float
    ) -> None:
        """Train for one epoch on concatenated texts, split into parallel sequences whose states persist across windows.

        The last sequences are padded by wrapping around to the first few symbols.
        """
        positions = (
            np.arange(batch_size * math.ceil(len(symbols) / batch_size))
            .reshape(batch_size, -1)
            .T
        )
        state = np.zeros((batch_size, self.shape.hidden), self.flat.dtype)
        for start in range(0, len(positions), window):
            window_positions = np.ascontiguousarray(positions[start : start + window])
            inputs = symbols.take(window_positions - 1, mode="wrap")
            targets = symbols.take(window_positions, mode="wrap")
            _, gradient, state = self.backpropagate(inputs, targets, state)
            self._update(gradient / (batch_size * window), learning_rate)

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log of each text's probability, carrying the hidden state through the whole text.

        Texts are processed as one batch sorted by descending length, so the active ones are always the leading rows.
        States are buffered for about SCORING_WINDOW symbols, and their targets are then scored in a single call.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        scaled_weights = self._exponents()
        totals = np.zeros(len(lengths))
        state = np.zeros((len(lengths), self.shape.hidden), self.flat.dtype)
        for steps in np.split(
            np.arange(len(active_counts)),
            find_run_offsets(lengths_to_offsets(active_counts)[:-1] // SCORING_WINDOW)[
                1:-1
            ],
        ):
            batch_sizes = active_counts[steps]
            text_indices = order[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
            positions = offsets[text_indices] + np.repeat(steps, batch_sizes)
            inputs = symbols[positions - 1].astype(np.intp)
            states = []
            start = 0
            for batch_size in batch_sizes.tolist():
                state = self._step(
                    *scaled_weights,
                    inputs[start : start + batch_size],
                    state[:batch_size],
                )[0]
                states.append(state)
                start += batch_size
            totals += np.bincount(
                text_indices,
                self._predict(np.concatenate(states), symbols[positions])[0],
                len(totals),
            )
        return totals
