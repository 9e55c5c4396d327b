"""Split a series into segments that close as soon as their high-low spread reaches a threshold.

Each segment boundary depends on all previous ones, but chunks can still be processed in parallel:

1. The segment carried into a chunk can only close on a row that sets a new low or high for that
   chunk. Precompute the chunk's exit state for each of these candidate rows.
2. Scan each key's chunk summaries in order to resolve the actual entry state of each chunk.
3. Assign segment IDs within each chunk, starting from its entry state.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, count
from pyspark.sql.types import StructType

from wickwork.functions.clock import floor_div

CHUNK_ROWS = 100_000

_OUTCOME_COLUMNS = ("seen_low", "seen_high", "closed", "exit_low", "exit_high")


@dataclass(frozen=True)
class SpreadRule:
    """The condition for closing a segment.

    `is_full(low, high)` must accept floats and arrays and be monotonic: once true, it stays true
    as the spread widens. If `anchored`, a segment's spread includes the previous segment's closing
    value, or 0 for the first segment.
    """

    is_full: Callable
    anchored: bool = False

    def opening(self, value: float) -> tuple[float, float]:
        """Return the initial (low, high) of the next segment after one closes at `value`."""
        return (value, value) if self.anchored else (inf, -inf)


def with_segments(
    rows: DataFrame,
    key: str,
    value: str,
    rule: SpreadRule,
    chunk_size: int = CHUNK_ROWS,
) -> DataFrame:
    """Add a one-based `segment` ID per key, and `closing_spread` on rows that close a segment.

    Rows are ordered by `position` within each key. The `value` column must be a double.
    """
    key_ddl = f"{key} {rows.schema[key].dataType.simpleString()}"
    chunked = rows.withColumn("_chunk", floor_div(col("position"), chunk_size))

    def summarize_chunk(chunk: pa.Table) -> pa.Table:
        outcomes = _compute_chunk_outcomes(
            chunk.sort_by("position")[value].to_numpy(), rule
        )
        summary = {name: [column] for name, column in zip(_OUTCOME_COLUMNS, outcomes)}
        return pa.table({key: chunk[key][:1], "_chunk": chunk["_chunk"][:1], **summary})

    outcome_ddl = ", ".join(f"{name} array<double>" for name in _OUTCOME_COLUMNS)
    entry_states = (
        chunked.select(key, "_chunk", "position", value)
        .withColumn("_rows", count("*").over(Window.partitionBy(key, "_chunk")))
        .filter(col("_rows") == chunk_size)
        .groupBy(key, "_chunk")
        .applyInArrow(summarize_chunk, f"{key_ddl}, _chunk long, {outcome_ddl}")
        .repartition(key)
        .sortWithinPartitions(key, "_chunk")
        .mapInArrow(
            partial(_propagate_chunk_states, key=key, rule=rule),
            f"{key_ddl}, _chunk long, _entry array<double>",
        )
    )
    schema = (
        StructType(list(rows.schema))
        .add("segment", "long")
        .add("closing_spread", "double")
    )
    return (
        chunked.unionByName(entry_states, allowMissingColumns=True)
        .repartition(key, "_chunk")
        .sortWithinPartitions(key, "_chunk", asc_nulls_first("position"))
        .drop("_chunk")
        .mapInArrow(
            partial(_assign_segments, value=value, rule=rule), schema.toNullable()
        )
    )


def _find_closing_indices(values: np.ndarray, rule: SpreadRule) -> np.ndarray:
    """Return the closing index of a segment starting at each row, or `len(values)` if it stays open.

    Uses binary lifting over a sparse table of range minima and maxima.
    """
    sparse_table = [(values, values)]
    while 2 ** len(sparse_table) <= len(values):
        half = 2 ** (len(sparse_table) - 1)
        lows, highs = sparse_table[-1]
        sparse_table.append(
            (
                np.minimum(lows[:-half], lows[half:]),
                np.maximum(highs[:-half], highs[half:]),
            )
        )
    indices = np.arange(len(values))
    low = values
    high = values
    for level, (lows, highs) in reversed(list(enumerate(sparse_table))):
        next_low = np.minimum(low, lows.take(indices, mode="clip"))
        next_high = np.maximum(high, highs.take(indices, mode="clip"))
        stays_open = (indices < len(lows)) & ~rule.is_full(next_low, next_high)
        low = np.where(stays_open, next_low, low)
        high = np.where(stays_open, next_high, high)
        indices = indices + stays_open * 2**level
    return indices


def _compute_chunk_outcomes(
    values: np.ndarray, rule: SpreadRule
) -> tuple[np.ndarray, ...]:
    """Compute the chunk's outcome for each row that could close the incoming segment.

    Returns the running low and high at that row, the number of segments closed in the chunk, and
    the low and high of the segment still open at the end of the chunk.
    """
    size = len(values)
    start_offset = 0 if rule.anchored else 1
    closing_indices = _find_closing_indices(values, rule).tolist()
    n_closed = [0] * (size + 1)
    last_start = list(range(size + 1))
    for start in reversed(range(size)):
        if closing_indices[start] < size:
            next_start = closing_indices[start] + start_offset
            n_closed[start], last_start[start] = (
                n_closed[next_start] + 1,
                last_start[next_start],
            )

    prefix = values[: closing_indices[0] + 1]
    cum_low = np.minimum.accumulate(prefix)
    cum_high = np.maximum.accumulate(prefix)
    is_new_extreme = (np.diff(cum_low, prepend=inf) < 0) | (
        np.diff(cum_high, prepend=-inf) > 0
    )
    starts = np.flatnonzero(is_new_extreme) + start_offset
    open_segment_starts = np.take(last_start, starts)
    suffix_low = np.append(np.minimum.accumulate(values[::-1])[::-1], inf)
    suffix_high = np.append(np.maximum.accumulate(values[::-1])[::-1], -inf)
    return (
        cum_low[is_new_extreme],
        cum_high[is_new_extreme],
        np.take(n_closed, starts) + 1.0,
        suffix_low[open_segment_starts],
        suffix_high[open_segment_starts],
    )


def _propagate_chunk_states(
    batches: Iterator[pa.RecordBatch], key: str, rule: SpreadRule
) -> Iterator[pa.RecordBatch]:
    """Scan sorted chunk summaries, yielding each next chunk's (segment, low, high) entry state."""
    for batch in batches:
        chunk_ids = batch["_chunk"].to_numpy()
        entry_states = []
        for row_idx, chunk_id in enumerate(chunk_ids):
            if chunk_id == 0:
                segment, (low, high) = 1.0, rule.opening(0.0)
            cum_low, cum_high, n_closed, exit_low, exit_high = (
                batch[name][row_idx].values.to_numpy() for name in _OUTCOME_COLUMNS
            )
            lows = np.minimum(low, cum_low)
            highs = np.maximum(high, cum_high)
            closes_segment = rule.is_full(lows, highs)
            if closes_segment.any():
                idx = closes_segment.argmax()
                segment = segment + n_closed[idx]
                low = exit_low[idx]
                high = exit_high[idx]
            else:
                low, high = lows[-1], highs[-1]
            entry_states.append([segment, low, high])
        yield pa.record_batch(
            {key: batch[key], "_chunk": chunk_ids + 1, "_entry": entry_states}
        )


def _assign_segments(
    batches: Iterator[pa.RecordBatch], value: str, rule: SpreadRule
) -> Iterator[pa.RecordBatch]:
    """Assign segment IDs to the rows of sorted chunks.

    Every chunk except a key's first starts with a seed row containing its entry state.
    """
    should_close = rule.is_full
    for batch in batches:
        entry_states = iter(batch["_entry"].drop_null().to_pylist())
        positions = batch["position"].fill_null(-1).to_numpy().tolist()
        values = batch[value].fill_null(0.0).to_numpy().tolist()
        segments, spreads = [], []
        for position, current in zip(positions, values):
            if position < 0:
                segment, low, high = next(entry_states)
                continue
            if position == 0:
                segment, (low, high) = 1, rule.opening(0.0)
            low = current if current < low else low
            high = current if current > high else high
            segments.append(segment)
            if should_close(low, high):
                spreads.append(high - low)
                segment, (low, high) = segment + 1, rule.opening(current)
            else:
                spreads.append(None)
        yield (
            batch.filter(batch["position"].is_valid())
            .drop_columns("_entry")
            .append_column("segment", pa.array(np.array(segments, dtype=np.int64)))
            .append_column("closing_spread", pa.array(spreads, pa.float64()))
        )
