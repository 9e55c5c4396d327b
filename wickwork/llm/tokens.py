"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

import os
from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wickwork.llm.frames import iter_block_slices, select_id_and_text, share
from wickwork.llm.words import Words, factorize, ragged_indices, split_words

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"

_ID_BYTES = 4
_MAX_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 256
# Synthetic text for checking whether a tokenizer encodes words independently of their context.
_PROBE_TEXT = "The  cat's\tmat,\n\nand 12 3 of the Öl-cans. \r\n ok "


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the result every `capacity` tokens.

    Returns one row per chunk: `doc_id`, `piece` (zero-based chunk index), `start` (token offset in
    the document), `length` and `ids` (little-endian uint32). `tokenizer_path` is a `tokenizers`
    file that only the driver needs; it defaults to `TOKENIZER_FILE` in the directory given by the
    TOKENIZER_DIR environment variable.

    Null or empty text yields only the end id, and long texts are not truncated. Every row is a
    separate document, including duplicates and rows with a null id. Empty input returns no rows.
    Other columns are ignored.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_encoder = _CachedWordEncoder(tokenizer)
    text_encoder = partial(_encode, tokenizer)
    probe = pa.array([_PROBE_TEXT])
    # Workers reuse a broadcast across tasks, which preserves the encoder's word cache.
    encoder = share(
        docs,
        word_encoder if word_encoder(probe) == text_encoder(probe) else text_encoder,
    )
    return select_id_and_text(docs).mapInArrow(
        partial(_tokenize_batches, encoder=encoder, capacity=capacity, end_id=end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, so tokenizer threads would only contend for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    end_token = end_id.to_bytes(_ID_BYTES, "little")
    chunk_bytes = capacity * _ID_BYTES
    for docs in (
        batch[block] for batch in batches for block in iter_block_slices(batch["text"])
    ):
        encoded = [ids + end_token for ids in encoder.value(docs["text"]).to_pylist()]
        lengths = np.array([len(ids) // _ID_BYTES for ids in encoded], np.int64)
        doc_idx, chunk_idx = ragged_indices(-(-lengths // capacity))
        chunks = [
            ids[i : i + chunk_bytes]
            for ids in encoded
            for i in range(0, len(ids), chunk_bytes)
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * capacity,
                "length": np.minimum(lengths[doc_idx] - chunk_idx * capacity, capacity),
                "ids": pa.array(chunks, pa.binary()),
            }
        )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array(
        [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
    )


def _split_trailing_punctuation(words: Words) -> Words:
    """Split off a trailing comma or period after a letter, to reduce word cardinality."""
    data = np.frombuffer(words.data, np.uint8)
    last_byte = data[words.ends - 1]
    prev_lower = data[words.ends - 2] | 0x20
    is_punctuation = (last_byte == ord(",")) | (last_byte == ord("."))
    word_idx = np.flatnonzero(
        is_punctuation & (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    )
    split_offsets = words.ends[word_idx] - 1
    starts = np.insert(words.starts, word_idx + 1, split_offsets)
    ends = np.insert(words.ends, word_idx, split_offsets)
    return Words(
        words.data, starts, ends, words.bounds + np.searchsorted(word_idx, words.bounds)
    )


class _CachedWordEncoder:
    """Equivalent of `_encode` with a per-word cache, for tokenizers that discard whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._ids = pa.array([], pa.binary())
        # Sorted hashes of the cached words, ending in a sentinel, and their indices in `_ids`.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
        for token, token_id in tokenizer.get_vocab().items() if suffix else ():
            self._ends_word[token_id] = token.endswith(suffix)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _split_trailing_punctuation(split_words(texts))
        word_hashes = words.hashes()
        codes, unique_idx = factorize(word_hashes)
        hashes = word_hashes[unique_idx]
        cache_idx = np.zeros_like(unique_idx)

        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        is_miss = self._hashes[slots] != hashes[order]
        misses = order[is_miss]
        cache_idx[order], cache_idx[misses] = self._places[slots], len(
            self._ids
        ) + np.arange(len(misses))
        spans = zip(
            words.starts[unique_idx[misses]].tolist(),
            words.ends[unique_idx[misses]].tolist(),
        )
        uncached_words = pa.array(
            [words.data[start:end] for start, end in spans], pa.string()
        )
        ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        if ids.nbytes <= _MAX_CACHE_BYTES:
            self._ids = ids
            self._hashes = np.insert(self._hashes, slots[is_miss], hashes[misses])
            self._places = np.insert(self._places, slots[is_miss], cache_idx[misses])
        return pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, ids.take(cache_idx[codes])), b""
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_joinable = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        order = np.argsort(is_joinable)
        encoded_batches = [pa.array([], pa.binary())]
        for offset in range(0, len(order), _WORDS_PER_CALL):
            indices = order[offset : offset + _WORDS_PER_CALL]
            fast_path_ids = is_joinable[indices].all() and self._encode_together(
                words.take(indices)
            )
            encoded_batches.append(
                fast_path_ids or _encode(self._tokenizer, words.take(indices))
            )
        return pa.concat_arrays(encoded_batches).take(np.argsort(order))

    def _encode_together(self, words: pa.Array) -> pa.Array | None:
        """Encode words as one string for speed; return None unless each has one end-of-word token."""
        line = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
        ids = _encode(self._tokenizer, line)[0].as_buffer()
        ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, np.uint32)]) + 1
        if len(ends) != len(words):
            return None
        offsets = pa.py_buffer((np.append(0, ends) * _ID_BYTES).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(words), [None, offsets, ids])
