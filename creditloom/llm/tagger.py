"""A character-level BiLSTM-CRF tagger, with training and inference in NumPy.

Each letter and digit has its own embedding, so the network also learns the context words around a value.
Tag 0 is the outside (O) tag, and tag ``k`` marks a span of the ``k``-th kind. Array axes are ordered
(step, direction, feature, window), so one matrix multiplication advances every window in both directions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from creditloom.llm import arrays

Span = tuple[str, int, int]

# ASCII character classes. Class 0 is padding, and two extra classes cover other ASCII and non-ASCII characters.
CHARACTER_CLASSES = (
    *(letter + letter.upper() for letter in string.ascii_lowercase),
    *string.digits,
    "\t\n\r",
    *' @.-+()_%/:,="',
)

EMBEDDING_DIM = 10
HIDDEN_DIM = 16
TRAINING_STEPS = 1500

# Windows overlap by 2 * MARGIN, so every character is scored with at least MARGIN characters of context per side.
STRIDE = 240
MARGIN = 24

# Clipping transition scores lets decoding skip characters that are clearly outside any span.
MAX_TRANSITION = 1.0

_INFERENCE_BATCH_SIZE = 1024
_TRAINING_WIDTH = 72
_TRAINING_BATCH_SIZE = 48


def classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Map each code point to its character class ID."""
    lookup = np.full(129, len(CHARACTER_CLASSES) + 1, np.uint8)
    lookup[128] += 1
    for class_id, chars in enumerate(CHARACTER_CLASSES, 1):
        lookup[list(chars.encode())] = class_id
    return lookup[np.minimum(code_points, 128)]


@dataclass(frozen=True)
class Tagger:
    """The span kinds and weights of a BiLSTM-CRF. Gate rows are ordered input, forget, output, candidate."""

    kinds: tuple[str, ...]
    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [self.embedding, self.gates, self.output, self.bias, self.transitions]

    def emissions(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Compute emission scores ``(step, tag, window)`` from class IDs ``(step, window)``.

        If ``trace`` is given, each step's activations are appended to it for backpropagation.
        """
        num_steps, batch_size = windows.shape
        # sigmoid(x) = 0.5 * tanh(x / 2) + 0.5, so a single tanh call computes all four gates.
        scaled_weights = self.gates.copy()
        scaled_weights[:, : 3 * HIDDEN_DIM] *= 0.5
        inputs = np.zeros(
            (2, HIDDEN_DIM + EMBEDDING_DIM + 1, batch_size), scaled_weights.dtype
        )
        inputs[:, -1] = 1
        cell = np.zeros_like(inputs[:, :HIDDEN_DIM])
        scores = np.zeros((num_steps, len(self.bias), batch_size), scaled_weights.dtype)
        for step in range(num_steps):
            for direction, position in enumerate((step, num_steps - 1 - step)):
                self.embedding.take(
                    windows[position],
                    axis=1,
                    out=inputs[direction, HIDDEN_DIM:-1],
                    mode="clip",
                )
            gates = scaled_weights @ inputs
            np.tanh(gates, out=gates)
            sigmoids = gates[:, : 3 * HIDDEN_DIM]
            sigmoids *= 0.5
            sigmoids += 0.5
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            if trace is not None:
                trace.append((inputs.copy(), gates, prev_cell, tanh_cell))
            forward, backward = self.output @ np.multiply(
                output_gate, tanh_cell, out=inputs[:, :HIDDEN_DIM]
            )
            scores[step] += forward
            scores[num_steps - 1 - step] += backward
        scores += self.bias[:, None]
        return scores

    def _doubtful(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate span positions and their emission scores, taken from each window's central region.

        A position is pruned if tag 0 outscores every other tag by more than the maximum possible transition
        gain, since the Viterbi path is then guaranteed to assign it tag 0.
        """
        lengths = np.diff(offsets)
        window_counts = -(-lengths // STRIDE)
        padded_offsets = (
            arrays.lengths_to_offsets(window_counts * STRIDE + MARGIN) + MARGIN
        )
        class_ids = np.zeros(padded_offsets[-1], np.uint8)
        class_ids[arrays.concat_ranges(padded_offsets[:-1], lengths)] = (
            classify_characters(code_points)
        )
        local_starts = STRIDE * arrays.concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        window_starts = (
            np.repeat(padded_offsets[:-1], window_counts) + local_starts - MARGIN
        )
        source_starts = np.repeat(offsets[:-1], window_counts) + local_starts

        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        positions = [np.empty(0, np.int64)]
        scores = [np.empty((0, len(max_gain)), transitions.dtype)]
        batches = np.array_split(
            np.arange(len(window_starts)),
            max(round(len(window_starts) / _INFERENCE_BATCH_SIZE), 1),
        )
        for batch in batches if len(window_starts) else ():
            windows = class_ids[
                np.arange(STRIDE + 2 * MARGIN)[:, None] + window_starts[batch]
            ]
            central_scores = self.emissions(windows)[MARGIN:-MARGIN]
            span_upper_bound = (central_scores[:, 1:] + max_gain[1:, None]).max(axis=1)
            window_idx, step_idx = np.nonzero(
                (
                    (span_upper_bound >= central_scores[:, 0])
                    & (windows[MARGIN:-MARGIN] > 0)
                ).T
            )
            positions.append(source_starts[batch][window_idx] + step_idx)
            scores.append(central_scores[step_idx, :, window_idx])
        return np.concatenate(positions), np.concatenate(scores)

    def spans(self, code_points: np.ndarray, offsets: np.ndarray) -> list[list[Span]]:
        """Return the spans in each text, decoded from a single Viterbi path across all of its windows."""
        positions, scores = self._doubtful(code_points, offsets)
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        run_ids = np.cumsum(
            arrays.run_start_mask(positions - np.arange(len(positions)), text_ids)
        )
        tags = viterbi(scores, arrays.run_offsets(run_ids), self.transitions)
        spans_by_text = [[] for _ in offsets[1:]]
        for run_start, run_end in pairwise(arrays.run_offsets(run_ids, tags).tolist()):
            if tags[run_start]:
                start = int(positions[run_start] - offsets[text_ids[run_start]])
                spans_by_text[text_ids[run_start]].append(
                    (
                        self.kinds[tags[run_start] - 1],
                        start,
                        start + run_end - run_start,
                    )
                )
        return spans_by_text


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [gates[:, i * HIDDEN_DIM : (i + 1) * HIDDEN_DIM] for i in range(4)]


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tags for a batch of sequences, assuming tag 0 before and after each one."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    starts, lengths = offsets[order], lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = transitions[0] + scores[starts]
    backpointers = np.zeros(scores.shape, np.int8)
    for step, num_active in enumerate(active_counts[1:], 1):
        path_scores = best_scores[:num_active, :, None] + transitions
        rows = starts[:num_active] + step
        backpointers[rows], best_scores[:num_active] = (
            path_scores.argmax(axis=1),
            path_scores.max(axis=1) + scores[rows],
        )
    tags = np.zeros(len(scores), np.int8)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step, num_active in reversed(list(enumerate(active_counts))):
        rows = starts[:num_active] + step
        tags[rows], current_tags[:num_active] = (
            current_tags[:num_active],
            backpointers[rows, current_tags[:num_active]],
        )
    return tags


def _crf_gradients(
    scores: np.ndarray, gold: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute CRF negative log-likelihood gradients for the scores and transitions using forward-backward."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    alpha = np.empty_like(exp_scores)
    beta = np.ones_like(exp_scores)
    normalizers = np.empty_like(exp_scores[:, :1])
    for step in range(len(scores)):
        unnormalized = exp_scores[step] * (
            exp_transitions.T @ alpha[step - 1] if step else 1
        )
        normalizers[step] = unnormalized.sum(axis=0)
        alpha[step] = unnormalized / normalizers[step]
    exp_scores /= normalizers
    for step in range(len(scores) - 1, 0, -1):
        beta[step - 1] = exp_transitions @ (exp_scores[step] * beta[step])
    sum_axes = ([0, 2], [0, 2])
    expected_counts = exp_transitions * np.tensordot(
        alpha[:-1], (exp_scores * beta)[1:], sum_axes
    )
    return alpha * beta - gold, expected_counts - np.tensordot(
        gold[:-1], gold[1:], sum_axes
    )


def compute_gradients(
    tagger: Tagger, windows: np.ndarray, tags: np.ndarray
) -> list[np.ndarray]:
    """Compute loss gradients with respect to :attr:`Tagger.weights` using backpropagation through time.

    The loss adds per-character cross-entropy to the CRF loss, which encourages confident tag 0 scores outside spans.
    """
    trace = []
    scores = tagger.emissions(windows, trace)
    gold = (tags[:, None] == np.arange(len(tagger.bias))[:, None]).astype(scores.dtype)
    d_scores, d_transitions = _crf_gradients(scores, gold, tagger.transitions)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    d_scores += exp_scores / exp_scores.sum(axis=1, keepdims=True) - gold

    inputs, gates, prev_cell, tanh_cell = map(np.stack, zip(*trace, strict=True))
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    d_directional_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_lstm_output = tagger.output.mT @ d_directional_scores
    d_hidden_d_cell = output_gate * (1 - tanh_cell**2)
    local_grads = [
        candidate * input_gate * (1 - input_gate),
        prev_cell * forget_gate * (1 - forget_gate),
        tanh_cell * output_gate * (1 - output_gate),
    ]
    d_gates = np.stack([*local_grads, input_gate * (1 - candidate**2)], axis=2)
    recurrent_weights = tagger.gates[:, :, :HIDDEN_DIM].mT.copy()
    d_hidden = 0
    d_cell = 0
    for step in reversed(range(len(windows))):
        d_hidden = d_hidden + d_lstm_output[step]
        d_cell = d_cell + d_hidden * d_hidden_d_cell[step]
        d_gates[step] *= np.stack([d_cell, d_cell, d_hidden, d_cell], axis=1)
        d_hidden = recurrent_weights @ d_gates[step].reshape(gates.shape[1:])
        d_cell = d_cell * forget_gate[step]
    d_gates = d_gates.reshape(gates.shape)

    d_embedded = tagger.gates[:, :, HIDDEN_DIM:-1].mT @ d_gates
    one_hot = np.eye(tagger.embedding.shape[1], dtype=scores.dtype)[windows]
    return [
        ((d_embedded[:, 0] + d_embedded[::-1, 1]) @ one_hot).sum(axis=0),
        (d_gates @ inputs.mT).sum(axis=0),
        (d_directional_scores @ (output_gate * tanh_cell).mT).sum(axis=0),
        d_scores.sum(axis=(0, 2)),
        d_transitions,
    ]


def init_tagger(kinds: Sequence[str], rng: np.random.Generator) -> Tagger:
    """Initialize a tagger with small random weights, a positive forget gate bias and an output bias towards tag 0."""
    num_tags = len(kinds) + 1
    gates = rng.normal(0, 0.3, (2, 4 * HIDDEN_DIM, HIDDEN_DIM + EMBEDDING_DIM + 1))
    gates[:, HIDDEN_DIM : 2 * HIDDEN_DIM, -1] += 1.5
    weights = (
        rng.normal(0, 1, (EMBEDDING_DIM, len(CHARACTER_CLASSES) + 3)),
        gates,
        rng.normal(0, 0.1, (2, num_tags, HIDDEN_DIM)),
        3.0 * (np.arange(num_tags) == 0),
        np.eye(num_tags),
    )
    return Tagger(tuple(kinds), *(param.astype(np.float32) for param in weights))


def train(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Tagger:
    """Train a tagger with Adam on windows sampled from texts labelled with ``(kind, start, end)`` spans."""
    rng = np.random.default_rng(seed)
    tagger = init_tagger(kinds, rng)
    padding = np.zeros(MARGIN // 3, np.uint8)
    class_ids = [np.zeros(_TRAINING_WIDTH, np.uint8)]
    tags = [np.zeros(_TRAINING_WIDTH, np.uint8)]
    for text, spans in examples:
        text_tags = np.zeros(len(text), np.uint8)
        for kind, start, end in spans:
            text_tags[start:end] = 1 + tagger.kinds.index(kind)
        class_ids += [
            classify_characters(np.frombuffer(text.encode("utf-32-le"), np.uint32)),
            padding,
        ]
        tags += [text_tags, padding]
    class_ids = np.concatenate(class_ids)
    tags = np.concatenate(tags)

    # Exclude windows that start or end inside a span, since truncated spans would train the network to guess.
    valid_starts = np.flatnonzero(
        (tags[: len(tags) - _TRAINING_WIDTH + 1] == 0)
        & (tags[_TRAINING_WIDTH - 1 :] == 0)
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in tagger.weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = np.arange(_TRAINING_WIDTH)[:, None] + rng.choice(
            valid_starts, _TRAINING_BATCH_SIZE
        )
        grads = compute_gradients(tagger, class_ids[batch_indices], tags[batch_indices])
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads)) + 1e-6
        learning_rate = (
            0.04
            * min(1, 2.5 * (1.02 - step / steps))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            tagger.weights, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad / grad_norm - first_moment)
            second_moment += 0.01 * (np.square(grad / grad_norm) - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        np.clip(
            tagger.transitions, -MAX_TRANSITION, MAX_TRANSITION, out=tagger.transitions
        )
    return tagger
