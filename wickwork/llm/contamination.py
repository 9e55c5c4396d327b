"""Benchmark decontamination by word-level approximate matching with a pigeonhole filter.

An item that may differ by k edits is split into k + 1 pieces, so every occurrence contains at least
one piece unchanged. The window around each exact hit is then verified with Myers' bit-parallel edit
distance (1999). Items often share a piece, such as the opening of a question, so a bigram count
filter first prunes those that cannot occur in a text. No occurrence within the edit budget is
missed, and the corpus is not shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wickwork.llm.frames import apply_in_blocks, settle, share, with_fields
from wickwork.llm.words import (
    RollingHash,
    SortedHashes,
    Words,
    mix64,
    ragged_indices,
    run_starts,
    split_words,
)
from wickwork.sinks.folders import delete_materialized

_LEAKS_SCHEMA = "array<struct<item_id:long,distance:int,stop_word:long,whole:boolean>>"
_NON_WORD_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_BYTES_PER_ITEM = 32


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    min_words: int = 4,
    shard_bytes: int = 16 * 2**20,
    excerpt_words: int = 50,
) -> DataFrame:
    """Add a `leaks` column of the benchmark items (`item_id`, `text`) in each document's `text`.

    An item matches if inserting, deleting or substituting at most `error_percent` of its words
    turns it into a passage of the text. Case, punctuation and whitespace are ignored, and in
    scripts without spaces each character is a word. Each leak has the `item_id`, the minimum edit
    `distance` and `stop_word`, the end offset of the first best match. Items shorter than
    `min_words` are skipped, as they occur in clean text by chance. The items are broadcast in
    shards of about `shard_bytes`; each additional shard costs another pass over the documents.

    Long items, such as reading passages, are often quoted in part, so their excerpts of
    `excerpt_words` words, with 50% overlap, are searched for in the same way. If only excerpts of
    an item match, the leak describes the closest one, and `whole` is false.

    Each row is searched independently and in full, so duplicate rows get identical results. A null
    or empty text, or an empty benchmark, produces no leaks. Benchmark items are deduplicated.
    Empty input returns no rows. Other columns, including nulls, pass through unchanged, except
    that an existing `leaks` column is replaced.
    """
    if not 0 <= error_percent < 100 or not 1 <= min_words <= excerpt_words:
        raise ValueError(
            "need 0 <= error_percent < 100 and 1 <= min_words <= excerpt_words"
        )
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 0
    )
    num_shards = total_bytes // shard_bytes + 1
    result = docs.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    checkpoints = []
    for shard in range(num_shards):
        if shard:
            result = settle(result)
            delete_materialized(*checkpoints)
            checkpoints = [result]
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        index = _BenchmarkIndex(
            shard_items.toArrow(), error_percent, min_words, excerpt_words
        )
        search = partial(_search_leaks, pieces=share(docs, index))
        shard_leaks = apply_in_blocks(search, f"leaks {_LEAKS_SCHEMA}", col("text"))[
            "leaks"
        ]
        merged = struct(sort_array(concat("leaks", shard_leaks)).alias("leaks"))
        result = with_fields(result, merged)
    return result


def best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` in `text`."""
    match_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    all_rows_mask = 2 ** len(pattern) - 1
    last_row_mask = 2 ** (len(pattern) - 1)
    # Bit i marks a vertical delta of +1 or -1 from row i to row i + 1 in the current DP column.
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for stop, symbol in enumerate(text, 1):
        matches = match_masks.get(symbol, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
        best = min(best, (distance, stop))
    return best


class _BenchmarkIndex:
    """Benchmark search patterns stored as word hashes, with an inverted index of their pieces."""

    def __init__(
        self, items: pa.Table, error_percent: int, min_words: int, excerpt_words: int
    ):
        words = _tokenize_normalized(items["text"].combine_chunks())
        self.ids = items["item_id"].to_pylist()
        self.words = words.hashes()
        self.items, self.firsts, self.sizes = _build_patterns(words, excerpt_words)
        self.budgets = self.sizes * error_percent // 100
        self._pairs = _hash_bigrams(self.words)

        pattern_idx, piece_idx = ragged_indices(
            np.where(self.sizes >= min_words, self.budgets + 1, 0)
        )
        size = self.sizes[pattern_idx]
        num_pieces = self.budgets[pattern_idx] + 1
        start = piece_idx * size // num_pieces
        stop = (piece_idx + 1) * size // num_pieces
        hashes = RollingHash(self.words).of(
            self.firsts[pattern_idx] + start, stop - start
        )
        order = np.argsort(hashes)
        posting_offsets = np.flatnonzero(run_starts(hashes[order]))
        self._lengths = np.unique(stop - start)
        self._index = SortedHashes(hashes[order][posting_offsets])
        self._holders = np.append(posting_offsets, len(order))
        self._pattern = pattern_idx[order]
        self._start = start[order]

    def hits(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and piece ids of exact piece matches, sorted by position."""
        rolling_hash = RollingHash(word_hashes)
        matches = [
            self._index.find(
                rolling_hash.of(np.arange(len(word_hashes) - length + 1), length)
            )
            for length in self._lengths
        ]
        positions, piece_ids = np.hstack([np.empty((2, 0), np.int64), *matches])
        order = np.argsort(positions)
        return positions[order], piece_ids[order]

    def leaks(
        self, word_hashes: np.ndarray, places: np.ndarray, pieces: np.ndarray
    ) -> list[tuple]:
        """Return the leaks in one text, given its word hashes and its exact piece matches."""
        full_matches, excerpt_matches = {}, {}
        for pattern_idx, starts in self._likely_starts(word_hashes, places, pieces):
            item = self.items[pattern_idx]
            if item in full_matches:
                continue
            match = self._closest(pattern_idx, word_hashes, starts)
            if match[0] <= self.budgets[pattern_idx]:
                best_by_item = full_matches if pattern_idx == item else excerpt_matches
                best_by_item[item] = min(match, best_by_item.get(item, match))
        matches = sorted((full_matches | excerpt_matches).items())
        return [
            (self.ids[item], *match, item in full_matches) for item, match in matches
        ]

    def _closest(
        self, pattern_idx: int, word_hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[int, int]:
        """Return the edit distance and end offset of the best match near the candidate starts."""
        pattern = self.words[self.firsts[pattern_idx] :][
            : self.sizes[pattern_idx]
        ].tolist()
        max_edits = self.budgets[pattern_idx]
        starts, stops = (starts - max_edits).clip(0), starts + len(pattern) + max_edits
        is_new_window = np.append(True, starts[1:] > stops[:-1])
        best = (len(pattern), 0)
        for start, stop in zip(
            starts[is_new_window], stops[np.roll(is_new_window, -1)]
        ):
            distance, end = best_match(pattern, word_hashes[start:stop].tolist())
            best = min(best, (distance, start + end))
        return best

    def _likely_starts(
        self, word_hashes: np.ndarray, places: np.ndarray, pieces: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each pattern with its sorted candidate starts, one at a time to bound memory."""
        order = np.argsort(pieces)
        unique_pieces, offsets = np.unique(pieces[order], return_index=True)
        positions_by_piece = np.split(places[order], offsets[1:])
        piece_idx, posting_idx = ragged_indices(
            self._holders[unique_pieces + 1] - self._holders[unique_pieces]
        )
        posting_idx += self._holders[unique_pieces[piece_idx]]
        patterns = self._pattern[posting_idx]
        pattern_hits = defaultdict(list)
        for row in np.flatnonzero(
            np.isin(patterns, self._plausible(np.unique(patterns), word_hashes))
        ):
            pattern_hits[patterns[row]].append(
                (positions_by_piece[piece_idx[row]], self._start[posting_idx[row]])
            )
        for pattern_idx in sorted(pattern_hits):
            yield pattern_idx, np.unique(
                np.concatenate(
                    [pos - start for pos, start in pattern_hits[pattern_idx]]
                )
            )

    def _plausible(self, patterns: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
        """Keep patterns that pass the bigram count filter. One edit breaks at most two bigrams."""
        candidate_idx, bigram_idx = ragged_indices(self.sizes[patterns] - 1)
        pattern_bigrams = self._pairs[self.firsts[patterns][candidate_idx] + bigram_idx]
        present, _ = SortedHashes(np.unique(_hash_bigrams(word_hashes))).find(
            pattern_bigrams
        )
        num_missing = (
            self.sizes[patterns]
            - 1
            - np.bincount(candidate_idx[present], minlength=len(patterns))
        )
        return patterns[num_missing <= 2 * self.budgets[patterns]]


def _build_patterns(
    items: Words, excerpt_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pattern's item index, start offset and length: full items, then excerpts."""
    sizes = items.counts()
    stride = max(excerpt_words // 2, 1)
    max_offsets = sizes - excerpt_words
    item_idx, excerpt_idx = ragged_indices(
        np.where(max_offsets > 0, -(-max_offsets // stride) + 1, 0)
    )
    excerpt_starts = items.bounds[item_idx] + np.minimum(
        excerpt_idx * stride, max_offsets[item_idx]
    )
    return (
        np.append(np.arange(len(sizes)), item_idx),
        np.append(items.bounds[:-1], excerpt_starts),
        np.append(sizes, np.full(len(item_idx), excerpt_words)),
    )


def _hash_bigrams(word_hashes: np.ndarray) -> np.ndarray:
    return mix64(word_hashes[:-1]) + word_hashes[1:]


def _search_leaks(texts: pa.Array, pieces: Broadcast) -> tuple:
    words = _tokenize_normalized(texts)
    hashes = words.hashes()
    positions, piece_ids = pieces.value.hits(hashes)
    hit_offsets = np.searchsorted(positions, words.bounds)
    leaks = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.diff(hit_offsets)):
        hit_slice, (start, end) = (
            slice(*hit_offsets[row : row + 2]),
            words.bounds[row : row + 2],
        )
        leaks[row] += pieces.value.leaks(
            hashes[start:end], positions[hit_slice] - start, piece_ids[hit_slice]
        )
    return (leaks,)


def _tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into alphanumeric tokens after NFKD normalization and case folding."""
    normalized = pc.utf8_lower(pc.utf8_normalize(texts, "NFKD"))
    normalized = pc.replace_substring(
        pc.replace_substring(normalized, "ß", "ss"), "ς", "σ"
    )
    normalized = pc.replace_substring_regex(normalized, r"[^\x00-\x7f\pL\pN\pM]", " ")
    normalized = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    return split_words(normalized, _NON_WORD_BYTES)
