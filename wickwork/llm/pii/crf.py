"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A labelling is a set of non-overlapping typed segments. Its score is the sum of their feature
weights, plus a transition weight for each adjacent pair. Tokens outside any segment score 0.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np

from wickwork.llm.pii.patterns import Span
from wickwork.llm.pii.segments import NUM_FEATURE_BUCKETS, MAX_TOKENS, Tokens

# Bias term: the score of a segment whose feature weights are all zero.
_PRIOR = -6.0
_LOG_ZERO = -1e4
_TOKENS_PER_CHUNK = 2048
_TOKENS_PER_BOUND_CHUNK = 2**19
# Well above the floating-point error from summing the same weights in a different order.
_ROUNDING_TOLERANCE = 0.01
_BATCH_SIZE = 48
_LEARNING_RATE = 0.7


class Segment(NamedTuple):
    """The token range [`first`, `stop`), scored as one entity kind."""

    stop: int
    first: int
    kind: int
    score: float


class SpanModel(NamedTuple):
    """CRF parameters: `weights` by feature bucket and kind, and `transitions` between kinds."""

    kinds: Sequence[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each segment for each entity kind."""
        return (
            sum(self.weights.take(buckets, axis=0) for buckets in features.T) + _PRIOR
        )

    def spans(self, tokens: Tokens) -> list[Span]:
        """Return the spans in the highest-scoring labelling of each sequence."""
        sequences = groupby(
            self._hopeful(tokens), lambda segment: tokens.stretch[segment.first]
        )
        return [
            Span(
                self.kinds[kind], int(tokens.starts[first]), int(tokens.ends[stop - 1])
            )
            for _, segments in sequences
            for stop, first, kind, _ in viterbi_decode(segments, self.transitions)
        ]

    def _hopeful(self, tokens: Tokens) -> Iterator[Segment]:
        """Yield segments that could score above 0 with transitions; no others can be optimal.

        A start token is pruned only if an upper bound from the weights rules out all its segments.
        """
        if not self.kinds:
            return
        min_score = -2 * max(self.transitions.max(), 0)
        # For small inputs, scoring every token is faster than scanning the weights for a bound.
        max_weights = (
            reduce(np.maximum, self.weights.T)
            if len(tokens) > _TOKENS_PER_CHUNK
            else None
        )
        for offset in range(0, len(tokens), _TOKENS_PER_BOUND_CHUNK):
            starts = tokens.openers(offset, offset + _TOKENS_PER_BOUND_CHUNK)
            if len(starts) > _TOKENS_PER_CHUNK:
                threshold = min_score - _PRIOR - _ROUNDING_TOLERANCE
                starts = starts[
                    tokens.ceilings(starts, max_weights, threshold) > threshold
                ]
            for i in range(0, len(starts), _TOKENS_PER_CHUNK):
                first, length, features = tokens.segments(
                    starts[i : i + _TOKENS_PER_CHUNK]
                )
                scores = self.scores(features)
                stop = first + length
                rows, kinds = np.nonzero(scores > min_score)
                yield from map(
                    Segment, stop[rows], first[rows], kinds, scores[rows, kinds]
                )


def viterbi_decode(
    segments: Iterable[Segment], transitions: np.ndarray
) -> list[Segment]:
    """Run Viterbi decoding over segments, choosing their boundaries and kinds jointly."""
    # A path is a tuple of (score, last segment, previous path).
    best_stops, best_paths = [-1], [(0.0, None, None)]
    paths_by_stop = defaultdict(list)
    for segment in sorted(segments):
        non_adjacent = best_paths[bisect_left(best_stops, segment.first) - 1]
        candidates = [(non_adjacent[0], non_adjacent)] + [
            (path[0] + transitions[path[1].kind, segment.kind], path)
            for path in paths_by_stop[segment.first]
        ]
        score, prev_path = max(candidates, key=lambda candidate: candidate[0])
        path = (score + segment.score, segment, prev_path)
        paths_by_stop[segment.stop].append(path)
        if path[0] > best_paths[-1][0]:
            best_stops.append(segment.stop)
            best_paths.append(path)
    decoded, (_, segment, prev_path) = [], best_paths[-1]
    while segment:
        decoded.append(segment)
        _, segment, prev_path = prev_path
    return decoded[::-1]


def marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginal probabilities and expected transition counts by forward-backward.

    `scores` is indexed by (first token, length - 1, kind, example).
    """
    n_tokens, max_length, n_kinds, n_examples = scores.shape
    # Index `n_kinds` is the outside (O) state; transitions into and out of it have zero weight.
    padded = np.pad(transitions, (0, 1))[:, :, None]
    alpha = np.full((n_tokens + 1, n_kinds + 1, n_examples), _LOG_ZERO)
    alpha[0, n_kinds] = 0
    alpha_start = np.zeros_like(alpha)
    beta_start = np.full_like(alpha, _LOG_ZERO)
    for t in range(n_tokens):
        alpha_start[t] = _logsumexp(alpha[t, :, None] + padded)
        lag = np.arange(min(max_length, t + 1))
        alpha[t + 1, :n_kinds] = _logsumexp(
            alpha_start[t - lag, :n_kinds] + scores[t - lag, lag]
        )
        alpha[t + 1, n_kinds] = alpha_start[t, n_kinds]
    log_z = _logsumexp(alpha[n_tokens])

    beta = np.full((n_tokens + max_length, n_kinds + 1, n_examples), _LOG_ZERO)
    beta[n_tokens], probs = 0, np.empty_like(scores)
    for t in reversed(range(n_tokens)):
        suffix = scores[t] + beta[t + 1 : t + 1 + max_length, :n_kinds]
        probs[t] = np.exp(alpha_start[t, :n_kinds] + suffix - log_z)
        beta_start[t, :n_kinds], beta_start[t, n_kinds] = (
            _logsumexp(suffix),
            beta[t + 1, n_kinds],
        )
        beta[t] = _logsumexp(beta_start[t, :, None] + padded.swapaxes(0, 1))
    pairs = (
        alpha[:, :n_kinds, None]
        + padded[:n_kinds, :n_kinds]
        + beta_start[:, None, :n_kinds]
        - log_z
    )
    return probs, np.exp(pairs).sum(axis=(0, 3))


def train(examples: Sequence[tuple[str, Sequence[Span]]], epochs: int = 4) -> SpanModel:
    """Fit a model on short labelled texts by maximum likelihood, using mini-batch Adagrad.

    Spans that do not match a candidate segment are ignored.
    """
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    shape = (NUM_FEATURE_BUCKETS, len(kinds))
    model = SpanModel(kinds, np.zeros(shape, np.float32), np.zeros((len(kinds),) * 2))
    weight_sum_sq = np.ones(shape, np.float32)
    transition_sum_sq = np.ones_like(model.transitions)
    tokenised = [(Tokens(text, [(0, len(text))]), spans) for text, spans in examples]
    batches = [
        _TrainingBatch(tokenised[start : start + _BATCH_SIZE], kinds)
        for start in range(0, len(tokenised), _BATCH_SIZE)
    ]
    for batch in batches * epochs if kinds else ():
        weight_grad, transition_grad = batch.gradients(model)
        _adagrad_step(model.weights, weight_sum_sq, batch.slots, weight_grad)
        _adagrad_step(
            model.transitions, transition_sum_sq, np.arange(len(kinds)), transition_grad
        )
    return model


class _TrainingBatch:
    """Candidate segments and ground-truth labels for a mini-batch of examples."""

    def __init__(
        self, examples: Sequence[tuple[Tokens, Sequence[Span]]], kinds: list[str]
    ):
        parts = [
            tokens.segments(tokens.openers(0, len(tokens))) for tokens, _ in examples
        ]
        first, length, features = map(np.concatenate, zip(*parts))
        example_ids = np.repeat(
            np.arange(len(parts)), [len(part.first) for part in parts]
        )
        self.slots, inverse = np.unique(features, return_inverse=True)
        self._uses = inverse.reshape(features.shape).astype(np.int32)
        self._cells = (first, length - 1, slice(None), example_ids)
        self._shape = (
            max(len(seq) for seq, _ in examples),
            MAX_TOKENS,
            len(kinds),
            len(parts),
        )

        self._truth = np.zeros((len(first), len(kinds)), bool)
        self._transitions = np.zeros((len(kinds), len(kinds)))
        for example_id, (tokens, spans) in enumerate(examples):
            rows = np.flatnonzero(example_ids == example_id)
            starts = tokens.starts[first[rows]]
            ends = tokens.ends[(first + length - 1)[rows]]
            kind_by_stop = {}
            for span in sorted(spans, key=lambda s: s.start):
                for row in rows[(starts == span.start) & (ends == span.end)]:
                    kind = kind_by_stop[first[row] + length[row]] = kinds.index(
                        span.kind
                    )
                    self._truth[row, kind] = True
                    if first[row] in kind_by_stop:
                        self._transitions[kind_by_stop[first[row]], kind] += 1

    def gradients(self, model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts for the features in `slots` and the transitions."""
        scores = np.full(self._shape, _LOG_ZERO)
        scores[self._cells] = model.scores(self.slots[self._uses])
        probs, expected_transitions = marginals(scores, model.transitions)
        errors = np.repeat(
            self._truth - probs[self._cells], self._uses.shape[1], axis=0
        )
        grads_by_kind = [np.bincount(self._uses.ravel(), column) for column in errors.T]
        return np.column_stack(grads_by_kind), self._transitions - expected_transitions


def _adagrad_step(
    weights: np.ndarray, sum_sq: np.ndarray, rows: np.ndarray, grad: np.ndarray
) -> None:
    sum_sq[rows] += grad**2
    weights[rows] += _LEARNING_RATE * grad / np.sqrt(sum_sq[rows])


def _logsumexp(values: np.ndarray) -> np.ndarray:
    max_value = values.max(axis=0)
    return max_value + np.log(np.exp(values - max_value).sum(axis=0))
