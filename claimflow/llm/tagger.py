"""A character-level bidirectional LSTM with a linear-chain CRF layer, with manual backpropagation in NumPy.

Characters are encoded by class, so the network learns word shapes rather than words. Label 0 is "outside" and has
a fixed score of 0. Gates use hard sigmoids and the cell state is clipped, which is several times cheaper than
exponentials. In all arrays the last axis is the batch axis, and an axis of length 2 indexes the two directions.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from claimflow.llm.arrays import lengths_to_offsets, is_run_start
from claimflow.llm.training import Parameters, optimize_with_adam

PADDING = 0
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    *string.punctuation,
]
NUM_SYMBOLS = len(_CHAR_CLASSES) + 2
_SYMBOL_LOOKUP = np.full(129, NUM_SYMBOLS - 1, np.uint8)
for _symbol, _characters in enumerate(_CHAR_CLASSES, 1):
    _SYMBOL_LOOKUP[list(_characters.encode())] = _symbol

WINDOW = 512
MARGIN = 32
_WINDOWS_PER_BATCH = 1024

# Cap gates below 1 so the cell state decays and behaves the same on long windows as on short training sequences.
_GATE_OPEN_LEVEL = 0.95


def encode_symbols(text: str) -> np.ndarray:
    """Map each character to its class id. All non-ASCII characters share one class."""
    return _SYMBOL_LOOKUP.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF sequence tagger.

    Weights include ``embedding``, ``gates`` (input, forget, output, candidate), ``emission`` and ``transitions``.
    """

    weights: Parameters

    @classmethod
    def untrained(
        cls,
        num_labels: int,
        hidden_size: int = 12,
        embedding_dim: int = 5,
        seed: int = 0,
    ) -> "Tagger":
        """Initialize random weights, with gates about half open and a higher forget-gate bias to retain cell state."""
        rng = np.random.default_rng(seed)
        gates = rng.normal(
            0, 0.1, (2, 4 * hidden_size, hidden_size + embedding_dim + 1)
        )
        gates[:, 3 * hidden_size :] *= 3
        gates[:, :, -1] = np.repeat([0.5, 0.75, 0.6, 0], hidden_size)
        weights = {
            "embedding": rng.normal(0, 0.7, (embedding_dim, NUM_SYMBOLS)),
            "gates": gates,
            "emission": rng.normal(0, 0.3, (2, num_labels - 1, hidden_size)),
            "bias": np.full((num_labels - 1, 1), -2.0),
            "transitions": np.zeros((num_labels, num_labels)),
        }
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    def _steps(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield inputs, gates, cell state and output per time step for both directions. Padding resets the cell."""
        embedding = self.weights["embedding"]
        weights = self.weights["gates"]
        hidden_size = weights.shape[1] // 4
        cell = output = np.zeros((2, hidden_size, symbols.shape[1]), weights.dtype)
        for step_symbols in np.stack([symbols, symbols[::-1]], axis=1):
            inputs = np.empty((2, weights.shape[2], symbols.shape[1]), weights.dtype)
            inputs[:, :hidden_size], inputs[:, hidden_size:-1], inputs[:, -1] = (
                output,
                embedding.take(step_symbols, axis=1).swapaxes(0, 1),
                1,
            )
            gates = (weights @ inputs).reshape(2, 4, hidden_size, -1)
            gates[:, :3].clip(0, _GATE_OPEN_LEVEL, out=gates[:, :3])
            gates[:, 3].clip(-1, 1, out=gates[:, 3])
            cell = gates[:, 1] * cell
            cell += gates[:, 0] * gates[:, 3]
            cell.clip(-1, 1, out=cell)
            cell *= (step_symbols != PADDING).astype(cell.dtype)[:, None]
            output = gates[:, 2] * cell
            yield inputs, gates, cell, output

    def _emissions(
        self, outputs: Iterator[np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        scores = np.tile(self.weights["bias"], (shape[0], 1, shape[1]))
        for step, output in enumerate(outputs):
            forward, backward = self.weights["emission"] @ output
            scores[step] += forward
            scores[-1 - step] += backward
        return scores

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Map (time, batch) symbols to (time, label, batch) emission scores, excluding label 0."""
        return self._emissions(
            (step[-1] for step in self._steps(symbols)), symbols.shape
        )

    def loss_and_gradients(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Parameters]:
        """Compute the negative log-likelihood of the labels and its gradients by backpropagation through time."""
        inputs, gates, cells, outputs = map(np.stack, zip(*self._steps(symbols)))
        scores = np.pad(
            self._emissions(outputs, symbols.shape), [(0, 0), (1, 0), (0, 0)]
        )
        loss, d_scores, d_transitions = _crf_loss_and_gradients(
            scores, self.weights["transitions"], labels
        )
        d_scores = np.stack([d_scores[:, 1:], d_scores[::-1, 1:]], axis=1)

        hidden_size = cells.shape[2]
        bidirectional_symbols = np.stack([symbols, symbols[::-1]], axis=1)
        d_outputs = self.weights["emission"].mT @ d_scores
        cell_grad_mask = (np.abs(cells) < 1) & (bidirectional_symbols != PADDING)[
            :, :, None
        ]
        gate_min, gate_max = np.array(
            [[0, 0, 0, -1], [*[_GATE_OPEN_LEVEL] * 3, 1]], gates.dtype
        )[:, :, None, None]
        gate_grad_mask = (gates > gate_min) & (gates < gate_max)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        d_gates = (
            np.stack([gates[:, :, 3], prev_cells, cells, gates[:, :, 0]], axis=2)
            * gate_grad_mask
        )
        flat_d_gates = d_gates.reshape(len(symbols), 2, 4 * hidden_size, -1)
        d_inputs = np.empty_like(inputs)
        d_output = 0
        d_cell = 0
        for step in reversed(range(len(symbols))):
            d_output = d_output + d_outputs[step]
            d_cell = (d_cell + d_output * gates[step, :, 2]) * cell_grad_mask[step]
            d_gates[step] *= np.stack([d_cell, d_cell, d_output, d_cell], axis=1)
            d_inputs[step] = self.weights["gates"].mT @ flat_d_gates[step]
            d_output = d_inputs[step, :, :hidden_size]
            d_cell = d_cell * gates[step, :, 1]

        d_embedded = np.moveaxis(d_inputs[:, :, hidden_size:-1], 2, 0)
        return loss, {
            "embedding": np.array(
                [
                    np.bincount(bidirectional_symbols.ravel(), row.ravel(), NUM_SYMBOLS)
                    for row in d_embedded
                ]
            ),
            "gates": (flat_d_gates @ inputs.mT).sum(axis=0),
            "emission": (d_scores @ outputs.mT).sum(axis=0),
            "bias": d_scores[:, 0].sum(axis=(0, 2))[:, None],
            "transitions": d_transitions,
        }

    def tag(self, texts: Sequence[str]) -> list[list[tuple[int, int, int]]]:
        """Return the predicted (label, start, end) spans of each text.

        The network runs on overlapping windows, and each character takes its scores from the window in which
        it has a margin on both sides. A single best path is then decoded over the whole text, so spans are
        neither split nor duplicated at window boundaries.
        """
        stride = WINDOW - 2 * MARGIN
        symbols = [encode_symbols(text) for text in texts]
        text_offsets = lengths_to_offsets(
            [(len(sequence) // stride + 1) * stride for sequence in symbols]
        )
        padded = np.full(text_offsets[-1] + 2 * MARGIN, PADDING, np.uint8)
        for start, sequence in zip(text_offsets + MARGIN, symbols):
            padded[start : start + len(sequence)] = sequence
        windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[
            ::stride
        ].copy()
        windows[text_offsets[:-1] // stride, :MARGIN] = PADDING

        prune_threshold = _max_transition_loss(self.weights["transitions"])
        positions = []
        scores = []
        for window_indices in np.array_split(
            np.arange(len(windows)), len(windows) // _WINDOWS_PER_BATCH + 1
        ):
            batch = np.ascontiguousarray(windows[window_indices].T)
            batch_scores = self.scores(batch)[MARGIN:-MARGIN]
            window, offset = np.nonzero(
                (
                    (batch_scores.max(axis=1) >= -prune_threshold)
                    & (batch[MARGIN:-MARGIN] != PADDING)
                ).T
            )
            positions.append(window_indices[window] * stride + offset)
            scores.append(batch_scores[offset, :, window])
        positions = np.concatenate(positions)
        segment_ids = positions - np.arange(len(positions))
        labels = viterbi_decode(
            np.concatenate(scores),
            np.flatnonzero(is_run_start(segment_ids)),
            self.weights["transitions"],
        )

        run_offsets = np.append(
            np.flatnonzero(is_run_start(segment_ids) | is_run_start(labels)),
            len(labels),
        )
        spans = [[] for _ in texts]
        for run in np.flatnonzero(labels[run_offsets[:-1]]):
            text_index = (
                np.searchsorted(text_offsets, positions[run_offsets[run]], side="right")
                - 1
            )
            start = int(positions[run_offsets[run]] - text_offsets[text_index])
            spans[text_index].append(
                (
                    int(labels[run_offsets[run]]),
                    start,
                    start + int(run_offsets[run + 1] - run_offsets[run]),
                )
            )
        return spans


def _max_transition_loss(transitions: np.ndarray) -> float:
    """Return the largest possible drop in a path's transition score when one of its labels is replaced with 0.

    Wherever all other labels score more than this below 0, the best path is guaranteed to have the outside label.
    """
    two_step_scores = transitions[:, :, None] + transitions[None, :, :]
    return float((two_step_scores - two_step_scores[:, :1]).max())


def viterbi_decode(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best labels for segments that are preceded and followed by the outside label.

    ``scores`` has shape (position, label) and excludes label 0.
    """
    lengths = np.diff(starts, append=len(scores))
    longest_first = np.argsort(-lengths, kind="stable")
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.empty((len(scores), len(transitions)), np.uint8)
    for step, count in enumerate(active_counts):
        candidates = best_scores[:count, None, :] + transitions.T
        positions = starts[:count] + step
        backpointers[positions], best_scores[:count] = candidates.argmax(
            axis=2
        ), candidates.max(axis=2)
        best_scores[:count, 1:] += scores[positions]
    labels = np.empty(len(scores), np.uint8)
    current = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step in reversed(range(len(active_counts))):
        positions = starts[: active_counts[step]] + step
        labels[positions] = current[: len(positions)]
        current[: len(positions)] = backpointers[positions, labels[positions]]
    return labels


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF negative log-likelihood and its score and transition gradients using forward-backward."""
    one_hot = (labels[:, None] == np.arange(len(transitions))[:, None]).astype(
        scores.dtype
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(np.maximum(scores, -40))
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    exp_scores /= scales
    for step in range(len(scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    return float(loss), forward * backward - one_hot, expected_counts - observed_counts


def fit_tagger(
    symbols: np.ndarray,
    labels: np.ndarray,
    num_labels: int,
    steps: int,
    batch_size: int = 32,
) -> Tagger:
    """Train a tagger on equal-length sequences, given as arrays of shape (time, sequence).

    Transitions are clipped to a narrow range. This forces the emission scores alone to be confident on plain
    text, so decoding can skip it.
    """
    tagger = Tagger.untrained(num_labels)
    rng = np.random.default_rng(0)
    transitions = tagger.weights["transitions"]

    def compute_gradients() -> Parameters:
        transitions.clip(-0.75, 0.75, out=transitions)
        batch_indices = rng.integers(symbols.shape[1], size=batch_size)
        gradients = tagger.loss_and_gradients(
            symbols[:, batch_indices], labels[:, batch_indices]
        )[1]
        norm = np.sqrt(
            sum(
                np.square(gradient, dtype=np.float64).sum()
                for gradient in gradients.values()
            )
        )
        return {name: gradient / max(norm, 1.0) for name, gradient in gradients.items()}

    optimize_with_adam(tagger.weights, compute_gradients, steps, rate=0.02)
    return tagger
