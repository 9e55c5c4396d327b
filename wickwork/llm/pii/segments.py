"""Generate candidate text segments with hashed span-level and context features."""

import re
from bisect import bisect
from collections.abc import Sequence
from functools import cache, partial, reduce
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wickwork.llm.words import BASE, RollingHash, factorize, mix64, ragged_indices

MAX_TOKENS = 15
NUM_FEATURE_BUCKETS = 2**18

_HEXADECIMAL = re.compile("[0-9a-f]+|[0-9A-F]+")
_WORD_CLASSES = (
    "digits",
    "lower",
    "title",
    "upper",
    "mixed case",
    "hex",
    "alphanumeric",
)
_CLASSES = (*_WORD_CLASSES, *"(-.:/),_", "other")
_LENGTH_BIN_EDGES = (2, 3, 5, 8, 16, 32)
# An alphabetic token at least this long may be a secret key that happens to have no digits.
_KEY_LETTERS = 20
# Most tokens are plain words: short, alphabetic and in one of these cases, keyed by an example.
_WORD_SHAPE_CHECKS = {"word": str.islower, "Word": str.istitle, "WORD": str.isupper}
_GLUED, _SPACED, _NEW_LINE = range(3)
_SPACE, _MARK, _LETTER_OR_DIGIT = range(3)
_PADDING_ATTRIBUTES = (0, 0, len(_CLASSES), 0)

# Maps each feature template ID to the values that make up the feature.
_Templates = dict[int, tuple[np.ndarray, ...]]


class Segments(NamedTuple):
    """Token spans, each with its `first` token index, `length` and a row of feature buckets."""

    first: np.ndarray
    length: np.ndarray
    features: np.ndarray


class Tokens:
    """Word, number and single-symbol tokens from independent regions of a text.

    Regions must be in ascending order and must not split a word. Each is surrounded by padding
    tokens, so every token has neighbours and no feature crosses a region boundary. The `stretch`
    attribute holds each token's region index, or -1 for padding.
    """

    def __init__(self, text: str, regions: Sequence[tuple[int, int]]):
        *columns, attributes = _token_columns(text, regions)
        self.starts, self.ends, self._gaps, self._spellings, self.stretch = columns
        self._words, self._shapes, self._classes, digit_counts = attributes.take(
            self._spellings, axis=1
        )
        self._vocabulary = attributes[0]

        positions = np.arange(len(self.starts))
        line_starts = np.flatnonzero(self._gaps == _NEW_LINE)
        self._is_word = self._classes < len(_WORD_CLASSES)
        is_cue = self._is_word | (self.stretch < 0)
        self._word_before = np.roll(np.maximum.accumulate(positions * is_cue), 1) * (
            positions > 0
        )
        self._left_in_line = (
            np.repeat(line_starts[1:], np.diff(line_starts)) - positions[:-1]
        )
        self._digits = np.cumsum(digit_counts, dtype=np.uint32)
        self._spaces = np.cumsum(self._gaps, dtype=np.uint32)
        fine_hashes = mix64(3 * self._shapes.astype(np.uint64) + self._gaps)
        coarse_hashes = mix64((3 * self._classes + self._gaps + 1).astype(np.uint64))
        self._fine = RollingHash(fine_hashes)
        self._coarse = RollingHash(coarse_hashes)
        self._forms = RollingHash(mix64(fine_hashes + coarse_hashes + digit_counts))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def openers(self, start: int, stop: int) -> np.ndarray:
        """Return token indices in `[start, stop)` that can start a candidate: words and `(`."""
        indices = np.arange(start, min(stop, len(self)))
        return indices[
            self._is_word[indices] | (self._classes[indices] == _CLASSES.index("("))
        ]

    def segments(self, start_indices: np.ndarray) -> Segments:
        """Build the candidate segments that start at the given token indices.

        Each candidate spans at most `MAX_TOKENS` tokens on a single line and ends with a word.
        """
        row, offset, class_mask = self._candidates(start_indices)
        first = start_indices[row]
        length_bin = np.searchsorted(
            _LENGTH_BIN_EDGES, self.ends[first + offset] - self.starts[first]
        )
        cue = self._words[self._word_before[first]]
        templates = {
            **_first_word_features(self._words[first]),
            **_second_word_features(self._words[first + (offset > 0)], offset > 0),
            **_last_word_features(self._words[first + offset]),
            **_context_word_features(cue),
            **self._cue_in_context(first),
            **self._before(first),
            **self._after(first + offset),
            **self._form(first, offset, class_mask),
            **_shape_features(
                class_mask,
                length_bin,
                self._spaces[first + offset] - self._spaces[first],
            ),
            **_context_class_features(cue, class_mask),
        }
        features = [
            _hash_features(template_id, templates[template_id])
            for template_id in sorted(templates)
        ]
        return Segments(first, offset + 1, np.array(features, np.int32).T)

    def ceilings(
        self,
        start_indices: np.ndarray,
        weights: np.ndarray,
        prune_threshold: float = -np.inf,
    ) -> np.ndarray:
        """Return an upper bound on the candidate scores for each start token.

        A score is the sum of `weights` over a candidate's feature buckets. A loose bound is
        computed first, then tightened per candidate length only if it exceeds `prune_threshold`.
        """
        pattern_ids, pattern_scores, class_masks = self._weighed_forms(
            start_indices, weights
        )
        start_scores, end_scores = self._weighed_borders(start_indices, weights)
        positions = start_indices - start_indices[0]
        max_end_scores = reduce(
            np.maximum, sliding_window_view(end_scores, MAX_TOKENS).T
        )
        # Bound the one remaining feature (cue crossed with token classes) by the maximum weight.
        bounds = (
            start_scores
            + pattern_scores.max(axis=0)[pattern_ids]
            + max_end_scores[positions]
            + weights.max()
        )

        to_refine = np.flatnonzero(bounds > prune_threshold)
        pattern_ids = pattern_ids[to_refine]
        positions = positions[to_refine]
        cue = self._words[self._word_before[start_indices[to_refine]]]
        best_scores = np.full(len(to_refine), -np.inf, weights.dtype)
        cue_scores = np.zeros_like(best_scores)
        prev_mask = 0
        for offset in range(MAX_TOKENS):
            class_mask = class_masks[offset][pattern_ids]
            changed = np.flatnonzero(class_mask > prev_mask)
            prev_mask = np.maximum(class_mask, prev_mask)
            cue_scores[changed] = _sum_feature_weights(
                weights, _context_class_features(cue[changed], class_mask[changed])
            )
            np.maximum(
                best_scores,
                pattern_scores[offset][pattern_ids]
                + end_scores[offset:][positions]
                + cue_scores,
                out=best_scores,
            )
        bounds[to_refine] = start_scores[to_refine] + best_scores
        return bounds

    def _weighed_borders(
        self, start_indices: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return upper bounds on the start and end boundary scores.

        Start scores cover each start token; end scores cover each token from the first start on.
        These features depend on a single word or a trigram pattern, so each distinct value is
        scored once. Only the cue context is scored for every start token.
        """
        score = partial(_sum_feature_weights, weights)
        vocab = self._vocabulary
        vocab_ids = self._spellings
        window = np.arange(
            max(start_indices[0] - 2, 0), start_indices[-1] + MAX_TOKENS
        ).clip(max=len(self) - 1)
        trigram_ids, unique_indices = factorize(
            self._forms.of(window, np.minimum(len(self) + 1 - window, 3))
        )
        end_scores = score(_last_word_features(vocab))[vocab_ids[window]]
        end_scores += score(self._after(window[unique_indices])).take(trigram_ids)

        left_context_scores = score(
            self._before(np.minimum(window[unique_indices] + 2, len(self)))
        )
        start_scores = left_context_scores.take(
            trigram_ids[start_indices - window[0] - 2]
        )
        # No trigram ends at the very first token, so score it directly.
        start_scores[:1] = score(self._before(start_indices[:1]))
        single_token_scores, multi_token_scores = score(
            _second_word_features(vocab, np.array([[False], [True]]))
        )
        start_scores += np.maximum(
            single_token_scores[vocab_ids[start_indices]],
            multi_token_scores[vocab_ids[start_indices + 1]],
        )
        start_scores += score(_first_word_features(vocab))[vocab_ids[start_indices]]
        start_scores += score(_context_word_features(vocab))[
            vocab_ids[self._word_before[start_indices]]
        ]
        return (
            start_scores + score(self._cue_in_context(start_indices)),
            end_scores[start_indices[0] - window[0] :],
        )

    def _weighed_forms(
        self, start_indices: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each start token's pattern ID, plus candidate scores and class bitmasks.

        Scores and bitmasks are indexed by `[length - 1, pattern ID]`. Token sequences have few
        distinct patterns, and patterns with a common prefix share candidates. Candidates are
        therefore deduplicated from longest to shortest, and each is scored once.
        """
        max_lengths = np.minimum(self._left_in_line[start_indices], MAX_TOKENS)
        pattern_ids, unique_indices = factorize(
            self._forms.of(start_indices, max_lengths)
        )
        start_indices = start_indices[unique_indices]
        max_lengths = max_lengths[unique_indices]
        class_masks = np.zeros((MAX_TOKENS, len(start_indices)), np.uint32)
        class_mask = 0
        for offset in range(MAX_TOKENS):
            end_indices = np.minimum(start_indices + offset, len(self))
            class_mask = class_mask | (1 << self._classes[end_indices])
            class_masks[offset] = class_mask * (
                self._is_word[end_indices] & (offset < max_lengths)
            )

        pattern_scores = np.full(class_masks.shape, -np.inf, weights.dtype)
        representatives = np.arange(len(start_indices))
        distinct = np.arange(0)
        for offset in reversed(range(MAX_TOKENS)):
            active = np.append(distinct, np.flatnonzero(max_lengths == offset + 1))
            prefix_ids, unique_indices = factorize(
                self._forms.of(start_indices[active], offset + 1)
            )
            distinct = active[unique_indices]
            representatives[active] = distinct.take(prefix_ids)
            representatives = representatives[representatives]
            valid = distinct[class_masks[offset][distinct] > 0]
            pattern_scores[offset][valid] = self._weighed(
                start_indices[valid], offset, class_masks[offset][valid], weights
            )
            pattern_scores[offset] = pattern_scores[offset][representatives]
        return pattern_ids.astype(np.intp), pattern_scores, class_masks

    def _weighed(
        self,
        first: np.ndarray,
        offset: int,
        class_mask: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Score each candidate's pattern, taking the maximum over all length bins."""
        spaces = self._spaces[first + offset] - self._spaces[first]
        shape_ids, unique_indices = factorize(class_mask * MAX_TOKENS + spaces)
        length_bins = np.arange(len(_LENGTH_BIN_EDGES) + 1)[:, None]
        shape_scores = _sum_feature_weights(
            weights,
            _shape_features(
                class_mask[unique_indices], length_bins, spaces[unique_indices]
            ),
        ).max(axis=0)
        return (
            _sum_feature_weights(
                weights, self._form(first, np.array([offset]), class_mask)
            )
            + shape_scores[shape_ids]
        )

    def _candidates(
        self, start_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each candidate's row in `start_indices`, last-token offset and class bitmask."""
        row, offset = ragged_indices(
            np.minimum(self._left_in_line[start_indices], MAX_TOKENS)
        )
        ends_with_word = self._is_word[start_indices[row] + offset]
        row = row[ends_with_word]
        offset = offset[ends_with_word]
        windows = np.minimum(start_indices[:, None] + np.arange(MAX_TOKENS), len(self))
        return (
            row,
            offset,
            np.bitwise_or.accumulate(1 << self._classes[windows], axis=1)[row, offset],
        )

    def _cue_in_context(self, first: np.ndarray) -> _Templates:
        cue_index = self._word_before[first]
        word = self._words[cue_index]
        return {
            13: (word, self._shapes[first - 1], self._gaps[first]),
            14: (word, self._words[self._word_before[cue_index]]),
        }

    def _before(self, first: np.ndarray) -> _Templates:
        classes, gaps = self._classes, self._gaps
        return {
            15: (self._shapes[first - 1], gaps[first]),
            17: (classes[first - 2], gaps[first - 1], classes[first - 1], gaps[first]),
        }

    def _after(self, last: np.ndarray) -> _Templates:
        classes = self._classes
        gaps = self._gaps
        after_next = np.minimum(last + 2, len(self))
        return {
            16: (self._shapes[last + 1], gaps[last + 1]),
            18: (
                classes[after_next],
                gaps[after_next],
                classes[last + 1],
                gaps[last + 1],
            ),
        }

    def _form(
        self, first: np.ndarray, offset: np.ndarray, class_mask: np.ndarray
    ) -> _Templates:
        """Return pattern features from a candidate's own token shapes, gaps and digit counts."""
        shapes, last = self._shapes, first + offset
        return {
            1: (offset,),
            2: (shapes[first], self._fine.of(first + 1, offset)),
            3: (self._classes[first], self._coarse.of(first + 1, offset)),
            4: (class_mask,),
            5: (
                class_mask,
                np.minimum(self._digits[last] - self._digits[first - 1], 24),
            ),
            7: (shapes[first], shapes[last]),
        }


def _first_word_features(word: np.ndarray) -> _Templates:
    return {8: (word,)}


def _second_word_features(word: np.ndarray, is_multi_token: np.ndarray) -> _Templates:
    return {9: (word, is_multi_token)}


def _last_word_features(word: np.ndarray) -> _Templates:
    return {10: (word,)}


def _context_word_features(word: np.ndarray) -> _Templates:
    return {11: (word,)}


def _shape_features(
    class_mask: np.ndarray, size: np.ndarray, spaces: np.ndarray
) -> _Templates:
    return {6: (class_mask, size, spaces)}


def _context_class_features(cue: np.ndarray, class_mask: np.ndarray) -> _Templates:
    return {12: (cue, class_mask)}


def _sum_feature_weights(weights: np.ndarray, templates: _Templates) -> np.ndarray:
    return sum(
        weights.take(_hash_features(*template)) for template in templates.items()
    )


def _hash_features(template_id: int, values: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.full(1, template_id, np.uint64)
    for value in values:
        hashes = hashes * np.uint64(BASE) + value.astype(np.uint64)
    return (mix64(hashes) & np.uint64(NUM_FEATURE_BUCKETS - 1)).view(np.int64)


def _token_columns(text: str, regions: Sequence[tuple[int, int]]) -> list[np.ndarray]:
    """Return each token's start, end, gap, vocabulary ID and region, then vocabulary attributes.

    Regions are separated by two padding tokens, which use the last vocabulary ID.
    """
    starts, ends, gaps, tokens = _split(text)
    encoded = tokens.dictionary_encode()
    first, stop = np.searchsorted(starts, np.reshape(regions, (-1, 2))).T
    region_ids, offsets = ragged_indices(stop - first)
    token_indices = first[region_ids] + offsets
    gaps[first] = _NEW_LINE

    is_token = np.zeros(len(token_indices) + 2 * max(len(first), 1), bool)
    is_token[np.arange(len(token_indices)) + 2 * region_ids + 1] = True

    def pad(values: np.ndarray, fill_value: int) -> np.ndarray:
        column = np.full(len(is_token), fill_value, values.dtype)
        column[is_token] = values
        return column

    return [
        pad(starts[token_indices], 0),
        pad(ends[token_indices], 0),
        pad(gaps[token_indices], _NEW_LINE),
        pad(encoded.indices.to_numpy()[token_indices], len(encoded.dictionary)).astype(
            np.intp
        ),
        pad(region_ids, -1),
        _token_attributes(encoded.dictionary),
    ]


def _split(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Tokenize text, returning start and end code point offsets, gap types and token strings."""
    encoded = text.encode()
    data = np.frombuffer(encoded, np.uint8)
    byte_types = np.frombuffer(encoded.translate(_ascii_char_types()), np.uint8).copy()
    # Every byte of a multibyte character gets that character's type.
    non_ascii = np.flatnonzero(data >= 0x80)
    is_leading = data[non_ascii] >= 0xC0
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    char_ids, unique_indices = factorize(code_points)
    char_types = np.array(
        [_char_type(chr(code)) for code in code_points[unique_indices]], np.uint8
    )
    byte_types[non_ascii] = char_types[char_ids][np.cumsum(is_leading) - 1]

    non_space = byte_types != _SPACE
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = (byte_types[:-1] == _LETTER_OR_DIGIT) & (
        byte_types[1:] == _LETTER_OR_DIGIT
    )
    continuation_indices = non_ascii[~is_leading]
    continues_token[continuation_indices] = True
    starts = np.flatnonzero(non_space & ~continues_token[:-1])
    ends = np.flatnonzero(non_space & ~continues_token[1:]) + 1
    gaps = np.full(len(starts) + 1, _SPACED, np.uint8)
    gaps[1:-1][starts[1:] == ends[:-1]] = _GLUED
    gaps[np.searchsorted(starts, np.flatnonzero(data == ord("\n")))] = _NEW_LINE

    offsets = np.append(0, np.cumsum(ends - starts))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[non_space])]
    tokens = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    # Convert byte offsets to code point offsets by subtracting the preceding continuation bytes.
    for positions in (starts, ends):
        continuation_counts = np.bincount(
            positions.searchsorted(continuation_indices), minlength=len(positions) + 1
        )
        positions -= np.cumsum(continuation_counts[:-1])
    return starts, ends, gaps, tokens


def _char_type(char: str) -> int:
    return _LETTER_OR_DIGIT if char.isalnum() else _SPACE if char.isspace() else _MARK


@cache
def _ascii_char_types() -> bytes:
    return bytes(_char_type(chr(code)) for code in range(256))


def _token_attributes(tokens: pa.Array) -> np.ndarray:
    """Return a column of `_describe` attributes per token, plus one for padding.

    Plain words are processed in bulk.
    """
    words = np.asarray(tokens)
    attributes = np.empty((len(_PADDING_ATTRIBUTES), len(words) + 1), np.uint32)
    attributes[:, -1] = _PADDING_ATTRIBUTES
    lowercased = " ".join(words.tolist()).lower().encode().split()
    attributes[0, :-1] = np.fromiter(map(crc32, lowercased), np.uint32)

    lengths = pc.utf8_length(tokens).to_numpy()
    is_alpha_word = (
        np.fromiter(map(str.isalpha, words), bool)
        & (lengths > 1)
        & (lengths < _KEY_LETTERS)
    )
    remaining = np.flatnonzero(is_alpha_word)
    for example, matches_case in _WORD_SHAPE_CHECKS.items():
        is_plain = np.fromiter(map(matches_case, words[remaining]), bool)
        attributes.T[remaining[is_plain], 1:] = _describe(example)[1:]
        remaining = remaining[~is_plain]
    remaining = np.append(remaining, np.flatnonzero(~is_alpha_word))
    remaining_attributes = np.fromiter(
        chain.from_iterable(map(_describe, words[remaining])), np.uint32
    )
    attributes.T[remaining] = remaining_attributes.reshape(-1, len(_PADDING_ATTRIBUTES))
    return attributes


def _describe(token: str) -> tuple[int, int, int, int]:
    """Return a token's word hash, shape hash, class index and digit count."""
    word = token.lower()
    size = bisect(_LENGTH_BIN_EDGES, len(token))
    if token.isdigit():
        token_class, size = "digits", min(len(token), 20)
        word = f"{size} digits from {token[0]}"
    elif token.isalpha() and len(token) < _KEY_LETTERS:
        cases = (token.islower(), token.istitle(), token.isupper(), True)
        token_class = _WORD_CLASSES[1 + cases.index(True)]
        size = len(token) > 1
    elif token.isalnum():
        token_class = "hex" if _HEXADECIMAL.fullmatch(token) else "alphanumeric"
        # Some providers issue keys with a fixed prefix.
        word = (
            word[:4]
            if token_class != "hex" and word[:4].isalpha()
            else f"{token_class} {size}"
        )
    else:
        token_class = token if token in _CLASSES else "other"
        size = token
    shape = f"{token_class} {size}"
    digit_count = 0 if token.isalpha() else sum(map(str.isdigit, token))
    return (
        crc32(word.encode()),
        crc32(shape.encode()),
        _CLASSES.index(token_class),
        digit_count,
    )
