"""A linear-chain conditional random field (CRF) for batched sequence tagging.

Tokens are represented as *forms*, such as word shapes, from a small vocabulary. Features are
extracted once per form, and each time step is vectorized across all sequences.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

# A token's tag depends on the forms within this radius. Sequences are padded with `PADDING_TOKEN`.
CONTEXT_RADIUS = 2
OFFSETS = range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
PADDING_TOKEN = b""

FeatureExtractor = Callable[[bytes], Iterable[str]]


class Batch:
    """Sequences concatenated into one array, separated by padding tokens."""

    def __init__(self, sequences: Iterable[Iterable[bytes]]):
        tokens = [PADDING_TOKEN] * CONTEXT_RADIUS
        starts = []
        for sequence in sequences:
            starts.append(len(tokens))
            tokens += sequence
            tokens += [PADDING_TOKEN] * CONTEXT_RADIUS
        form_ids = defaultdict(count().__next__)
        self.tokens = np.fromiter(
            map(form_ids.__getitem__, tokens), np.intp, len(tokens)
        )
        self.forms = list(form_ids)
        self.starts = np.array(starts, np.intp)
        self.lengths = np.diff(self.starts, append=len(tokens)) - CONTEXT_RADIUS

    def steps(self) -> list[np.ndarray]:
        """Return the token positions at each time step, longest sequence first."""
        order = np.argsort(-self.lengths, kind="stable")
        starts = self.starts[order]
        lengths = self.lengths[order]
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        return [starts[:size] + step for step, size in enumerate(batch_sizes)]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with `weights` indexed by (offset, feature, tag) and tag-to-tag `transitions`."""

    describe: FeatureExtractor
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def design(self, batch: Batch) -> np.ndarray:
        """Build the binary design matrix, with one row per form and one column per feature."""
        matrix = np.zeros((len(batch.forms), len(self.features)), self.weights.dtype)
        for row, form in zip(matrix, batch.forms):
            row[
                [
                    self.features[name]
                    for name in self.describe(form)
                    if name in self.features
                ]
            ] = 1
        return matrix

    def emissions(self, batch: Batch, design_matrix: np.ndarray) -> np.ndarray:
        """Compute the emission score of each tag at each position."""
        scores = np.zeros(
            (len(batch.tokens), len(self.transitions)), self.weights.dtype
        )
        for offset, form_scores in zip(OFFSETS, design_matrix @ self.weights):
            scores += form_scores.take(np.roll(batch.tokens, -offset), axis=0)
        return scores

    def decode(self, batch: Batch) -> np.ndarray:
        """Return the Viterbi-decoded tag at each position, or 0 for padding."""
        emissions = self.emissions(batch, self.design(batch))
        steps = batch.steps()
        transitions = self.transitions[:, :, None]
        trellis = []
        for positions in steps:
            scores = np.ascontiguousarray(emissions.take(positions, axis=0).T)
            if trellis:
                scores += (trellis[-1][:, None, : len(positions)] + transitions).max(
                    axis=0
                )
            trellis.append(scores)
        tags = np.zeros(len(batch.tokens), np.intp)
        next_tags = np.zeros(0, np.intp)
        for positions, scores in zip(reversed(steps), reversed(trellis)):
            scores[:, : len(next_tags)] += self.transitions.take(next_tags, axis=1)
            tags[positions] = next_tags = scores.argmax(axis=0)
        return tags


def fit(
    sequences: Sequence[Sequence[bytes]],
    tags: Sequence[Sequence[int]],
    n_tags: int,
    extract_features: FeatureExtractor,
    l2_penalty: float = 0.3,
    iterations: int = 120,
) -> LinearChainCRF:
    """Train a CRF by maximizing the L2-regularized log-likelihood with AdaGrad."""
    batch = Batch(sequences)
    features = sorted({name for form in batch.forms for name in extract_features(form)})
    weights = np.zeros((len(OFFSETS), len(features), n_tags), np.float32)
    transitions = np.zeros((n_tags, n_tags), np.float32)
    model = LinearChainCRF(
        extract_features, dict(zip(features, count())), weights, transitions
    )
    design, steps = model.design(batch), batch.steps()

    targets = np.zeros((len(batch.tokens), n_tags))
    observed = np.zeros((n_tags, n_tags))
    for start, sequence_tags in zip(batch.starts, map(list, tags)):
        targets[start + np.arange(len(sequence_tags)), sequence_tags] = 1
        np.add.at(observed, (sequence_tags[:-1], sequence_tags[1:]), 1)
    indices = [
        np.roll(batch.tokens, -o)[:, None] * n_tags + np.arange(n_tags) for o in OFFSETS
    ]

    accumulators = [np.full_like(weights, 1.0), np.full_like(transitions, 1.0)]
    for _ in range(iterations):
        marginals, expected = _forward_backward(
            model.emissions(batch, design), transitions, steps
        )
        errors = (marginals - targets).ravel()
        form_errors = np.array(
            [np.bincount(idx.ravel(), errors) for idx in indices], np.float32
        )
        grads = (
            design.T @ form_errors.reshape(len(OFFSETS), -1, n_tags),
            expected - observed,
        )
        for params, grad, accumulator in zip(
            (weights, transitions), grads, accumulators
        ):
            grad += l2_penalty * params
            accumulator += grad**2
            params -= 0.5 * grad / np.sqrt(accumulator)
    return model


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal tag probabilities per position and the expected transition counts."""
    unary = np.exp(emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64)
    pairwise = np.exp(transitions, dtype=np.float64)
    forward = []
    for positions in steps:
        alpha = unary[positions] * (
            forward[-1][: len(positions)] @ pairwise if forward else 1
        )
        forward.append(alpha / alpha.sum(axis=1, keepdims=True))
    marginals = np.zeros_like(unary)
    counts = np.zeros_like(pairwise)
    next_probs = unary[:0]
    for positions, probs in zip(reversed(steps), reversed(forward)):
        active_probs = probs[: len(next_probs)]
        posterior_ratio = next_probs / (active_probs @ pairwise)
        counts += pairwise * (active_probs.T @ posterior_ratio)
        active_probs *= posterior_ratio @ pairwise.T
        marginals[positions] = next_probs = probs
    return marginals, counts
