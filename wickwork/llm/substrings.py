"""Substring deduplication: keep the first occurrence of every passage and remove the later ones.

Every window of words gets two Rabin-Karp hashes. One selects a bucket and the other identifies the
window within it, which keeps the false positive rate under 1e-8 per window even at 100 TB.
Each block of documents is deduplicated locally, then emits one packed row of the remaining windows
per bucket. A passage is therefore shuffled to its bucket once per block, however common it is. If
there are too many buckets to pack efficiently, the shuffle takes several steps, as in a radix sort.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from wickwork.llm.frames import (
    iter_block_slices,
    apply_in_blocks,
    select_id_and_text,
    join_by_id,
    settle,
    with_fields,
)
from wickwork.llm.words import SECOND_BASE, RollingHash, mix64, run_starts, split_words

WINDOW_WORDS = 20

_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_TEXT_BYTES_PER_BLOCK = 4 * 2**20
_MAX_FAN_OUT = 5_000
_DUPLICATE_SENTINEL = 0
_PACKED_WINDOWS_SCHEMA = "bucket int, hashes binary, places binary"
_PACKED_WINDOWS_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "hashes": pa.binary(), "places": pa.binary()}
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from each `text` the words covered by a window that occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by position in the text. Words are split on ASCII
    whitespace and compared exactly. Adds `kept_text` (formatting otherwise preserved), `n_words`,
    `n_removed`, and `removed` (the intervals from `find_duplicate_intervals`).

    Null text is treated as empty. Texts shorter than the window are unchanged, and long texts are
    not truncated. Rows sharing a `doc_id` are one document: they get the same removals and are not
    duplicates of each other. Rows with a null id cannot be ordered, so they are excluded from
    matching. Empty input returns no rows. Other columns pass through unless their names collide
    with an output column.
    """
    intervals_by_doc = (
        find_duplicate_intervals(docs, window)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("removed"))
    )
    joined = join_by_id(docs, settle(intervals_by_doc)).withColumn(
        "removed", coalesce("removed", array())
    )
    schema = "kept_text string, n_words long, n_removed long"
    return with_fields(
        joined, apply_in_blocks(_remove_intervals, schema, col("text"), col("removed"))
    )


def find_duplicate_intervals(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the maximal runs of duplicate words as `doc_id` and zero-based [`start`, `stop`)."""
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * (
        total_bytes // (_TEXT_BYTES_PER_BUCKET * num_partitions) + 1
    )
    num_steps = max(ceil(log(num_buckets, _MAX_FAN_OUT)), 1)
    fan_out = ceil(num_buckets ** (1 / num_steps))

    packed = _bucket_windows(texts, window, fan_out)
    for step in range(1, num_steps):
        rebalanced = packed.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        packed = rebalanced.mapInArrow(
            partial(_split_buckets, step=step, parts=fan_out), _PACKED_WINDOWS_SCHEMA
        )
    # Buckets are equally sized, so assigning them round-robin balances the tasks.
    by_bucket = packed.repartitionById(num_partitions, "bucket").groupBy("bucket")
    duplicates = by_bucket.applyInArrow(
        lambda bucket: _find_bucket_duplicates(bucket, window),
        "doc_id long, start long, stop long",
    )
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_start = when(col("start") > coalesce(prev_max_stop, lit(-1)), col("start"))
    return (
        duplicates.withColumn("opening", interval_start)
        .select("doc_id", F.max("opening").over(window_spec).alias("start"), "stop")
        .groupBy("doc_id", "start")
        .agg(F.max("stop").alias("stop"))
    )


def _bucket_windows(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """Pack the windows of all texts by bucket, independently of row order within a partition.

    A window's bucket depends on its block. If a retried task formed different blocks, a window
    could be lost between the buckets that read the first attempt and those that read the second.
    """
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.mapInArrow(
        partial(_pack_batch_windows, window=window, buckets=buckets),
        _PACKED_WINDOWS_SCHEMA,
    )


def _pack_batch_windows(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, first_rows = np.unique(batch["doc_id"].to_numpy(), return_index=True)
        texts = batch["text"].take(first_rows)
        for block in iter_block_slices(texts, _TEXT_BYTES_PER_BLOCK):
            yield _pack_block_windows(ids[block], texts[block], window, buckets)


def _pack_block_windows(
    ids: np.ndarray, texts: pa.Array, window: int, buckets: int
) -> pa.RecordBatch:
    """Pack the windows of a block of texts into one row per bucket. `ids` must be ascending."""
    words = split_words(texts)
    text_idx, starts = words.windows(window)
    word_hashes = words.hashes()
    word_offsets = words.bounds[text_idx] + starts
    hashes = RollingHash(word_hashes).of(word_offsets, window) | np.uint64(1)
    bucket_keys = RollingHash(mix64(word_hashes), SECOND_BASE).of(word_offsets, window)

    # Duplicates within the block need no counting, so bucket them by document id instead of hash.
    hash_order = np.argsort(hashes, kind="stable")
    dup_idx = hash_order[~run_starts(hashes[hash_order], bucket_keys[hash_order])]
    hashes[dup_idx], bucket_keys[dup_idx] = _DUPLICATE_SENTINEL, ids[
        text_idx[dup_idx]
    ].view(np.uint64)
    return _pack_windows(hashes, ids[text_idx], starts, bucket_keys, range(buckets))


def _split_buckets(
    batches: Iterator[pa.RecordBatch], step: int, parts: int
) -> Iterator[pa.RecordBatch]:
    """Split each bucket into `parts` sub-buckets and repack its windows."""
    for batch in batches:
        buckets, offsets, counts = np.unique(
            batch["bucket"], return_index=True, return_counts=True
        )
        for bucket, offset, count in zip(buckets.tolist(), offsets, counts):
            hashes, ids, starts = _unpack_windows(batch.slice(offset, count))
            bucket_keys = (
                np.where(hashes == _DUPLICATE_SENTINEL, ids.view(np.uint64), hashes)
                + step
            )
            yield _pack_windows(
                hashes,
                ids,
                starts,
                bucket_keys,
                range(bucket * parts, (bucket + 1) * parts),
            )


def _find_bucket_duplicates(packed: pa.Table, window: int) -> pa.Table:
    """Return the word intervals covered by a bucket's windows, excluding the first of each hash."""
    hashes, ids, starts = _unpack_windows(packed)
    _, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    rows = np.flatnonzero((counts[codes] > 1) | (hashes == _DUPLICATE_SENTINEL))
    rows = rows[np.lexsort((starts[rows], ids[rows]))]
    _, first_idx, codes = np.unique(codes[rows], return_index=True, return_inverse=True)
    first_rows = rows[first_idx][codes]
    is_duplicate = (ids[rows] != ids[first_rows]) | (starts[rows] != starts[first_rows])
    rows = rows[is_duplicate | (hashes[rows] == _DUPLICATE_SENTINEL)]

    ids, starts = ids[rows], starts[rows]
    is_run_start = run_starts(ids, starts - np.arange(len(starts)))
    stops = starts[np.roll(is_run_start, -1)] + window
    return pa.table(
        {"doc_id": ids[is_run_start], "start": starts[is_run_start], "stop": stops}
    )


def _pack_windows(
    hashes: np.ndarray,
    ids: np.ndarray,
    starts: np.ndarray,
    bucket_keys: np.ndarray,
    buckets: range,
) -> pa.RecordBatch:
    """Hash-partition windows by `bucket_keys` into one packed row per non-empty bucket."""
    bucket_idx = (mix64(bucket_keys) % len(buckets)).astype(
        np.min_scalar_type(len(buckets))
    )
    order = np.argsort(bucket_idx, kind="stable")
    packed_rows = [
        {
            "bucket": buckets[bucket_idx[indices[0]]],
            "hashes": hashes[indices].tobytes(),
            "places": _pack_positions(ids[indices], starts[indices]),
        }
        for indices in np.split(order, np.flatnonzero(run_starts(bucket_idx[order])))[
            1:
        ]
    ]
    return pa.RecordBatch.from_pylist(packed_rows, _PACKED_WINDOWS_ARROW_SCHEMA)


def _unpack_windows(
    packed: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed rows into window hashes, document ids and start offsets."""
    hashes = [
        np.frombuffer(buffer, np.uint64) for buffer in packed["hashes"].to_pylist()
    ]
    ids, starts = np.hstack(
        [*map(_unpack_positions, packed["places"].to_pylist(), map(len, hashes))]
    )
    return np.concatenate(hashes), ids, starts


def _pack_positions(ids: np.ndarray, starts: np.ndarray) -> bytes:
    """Compress positions to about two bytes each: delta-encode ids, byte-shuffle, then zstd."""
    values = np.concatenate([np.diff(ids, prepend=0), starts])
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _unpack_positions(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 16 * count, "zstd"), np.uint8
    ).reshape(8, -1)
    positions = byte_planes.T.copy().view(np.int64).reshape(2, count)
    np.cumsum(positions[0], out=positions[0])
    return positions


def _remove_intervals(texts: pa.Array, removed: pa.Array) -> tuple:
    """Return the texts with the word intervals removed, plus original and removed word counts."""
    words = split_words(texts)
    kept_texts = texts.to_pylist()
    removed_counts = np.zeros(len(texts), np.int64)
    for text_idx, intervals in enumerate(removed.to_pylist()):
        first, end = words.bounds[text_idx : text_idx + 2]
        if not intervals or first == end:
            continue
        # Remove each word together with its trailing whitespace.
        byte_offsets = np.append(words.starts[first:end], words.ends[end - 1])
        clipped = np.minimum(
            [(span["start"], span["stop"]) for span in intervals], end - first
        )
        kept_spans = byte_offsets[[0, *clipped.ravel(), -1]].reshape(-1, 2)
        kept_texts[text_idx] = (
            b"".join(words.data[start:stop] for start, stop in kept_spans)
            .rstrip()
            .decode()
        )
        removed_counts[text_idx] = np.diff(clipped).sum()
    return kept_texts, words.counts(), removed_counts
