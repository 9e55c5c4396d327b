"""Best-two-fit packing of token pieces into training sequences (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has
at most `capacity` entries regardless of corpus size. Spark then ranks the pieces within each length
and joins them to the planned slots. The result is equivalent to a single pass over all pieces.
"""

from collections.abc import Iterator, Mapping
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from wickwork.llm.frames import settle
from wickwork.llm.tokens import SEQUENCE_TOKENS

# A bucket count is far smaller than a piece with its ids, so a task can hold this many per piece.
_COUNTS_PER_PIECE = 64
_SLOT_COLUMNS = (
    "length first_rank end_rank per_sequence first_sequence first_offset".split()
)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, starting at 0 with no gaps.

    Expects `doc_id`, `piece` and `length` columns, as produced by `tokenize_documents`. Raises
    ValueError if a length is null or not between 1 and `capacity`. Pieces of equal length are
    placed by a hash of `doc_id` and `piece`, so the result is independent of partitioning.
    Duplicate rows and rows with null ids each get their own slot, and empty input gives empty
    output. Other columns pass through unless their names collide with an output column.
    """
    input_df = settle(pieces.drop("sequence_id", "offset"))
    length = col("length").cast("long")
    histogram = dict(input_df.groupBy(length).count().limit(capacity + 1).collect())
    slots_df = pieces.sparkSession.createDataFrame(
        _build_slot_table(histogram, capacity)
    )

    salt = pmod(xxhash64("doc_id", "piece"), lit(salt_bucket_count(histogram))).alias(
        "lane"
    )
    salted_df = input_df.select(length, salt, struct("*").alias("row"))
    cumsum = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    buckets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .withColumn("before", cumsum - col("count"))
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked_df = salted_df.join(buckets_df, ["length", "lane"]).withColumn(
        "rank", col("before") + row_number().over(bucket_window) - 1
    )
    rank_in_slot = col("rank") - col("first_rank")
    sequence = col("first_sequence") + call_function(
        "div", rank_in_slot, col("per_sequence")
    )
    offset = col("first_offset") + rank_in_slot % col("per_sequence") * col("length")
    return (
        ranked_df.join(broadcast(slots_df), "length")
        .filter((rank_in_slot >= 0) & (col("rank") < col("end_rank")))
        .select("row.*", sequence.alias("sequence_id"), offset.alias("offset"))
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def salt_bucket_count(histogram: Mapping[int, int]) -> int:
    """Return the number of salt buckets per length, used to mitigate skew when ranking pieces.

    One task ranks a bucket's pieces, and one sums the bucket counts for a length. Both workloads
    grow only with the square root of the corpus size.
    """
    return isqrt(_COUNTS_PER_PIECE * max(histogram.values(), default=1))


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield bin layouts in order, as (piece counts by length, number of repeats).

    Each bin is filled greedily, longest first. If it holds multiple pieces, the shortest is swapped
    for the best-fitting pair of unpacked pieces when that wastes less space. A layout is repeated
    until one of its lengths is nearly exhausted, so there are only a few layouts per length.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        if length is None or not 1 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} fits no sequence of {capacity} tokens"
            )
        remaining[length] = count
    while remaining.any():
        layout, gap = _fill_greedily(remaining, capacity)
        required = layout.copy()
        shortest = np.flatnonzero(layout)[0]
        pair = (
            _best_pair(remaining - layout, gap + shortest)
            if gap and layout.sum() > 1
            else []
        )
        if sum(pair) > shortest:
            np.add.at(required, pair, 1)
            layout = required.copy()
            layout[shortest] -= 1
        in_bin = layout > 0
        repeats = int(((remaining - required)[in_bin] // layout[in_bin]).min()) + 1
        remaining -= repeats * layout
        yield layout, repeats


def _fill_greedily(remaining: np.ndarray, gap: int) -> tuple[np.ndarray, int]:
    layout = np.zeros_like(remaining)
    lengths = np.flatnonzero(remaining)
    while len(lengths := lengths[: np.searchsorted(lengths, gap, "right")]):
        lengths, longest = lengths[:-1], lengths[-1]
        layout[longest] = min(remaining[longest], gap // longest)
        gap -= layout[longest] * longest
    return layout, gap


def _best_pair(remaining: np.ndarray, gap: int) -> list[int]:
    """Return the two lengths with the largest sum within `gap`; ties go to the most even pair."""
    lengths = np.flatnonzero(remaining)
    shorter = lengths[2 * lengths <= gap][::-1]
    longer = lengths[np.searchsorted(lengths, gap - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0)
    return [shorter[sums.argmax()], longer[sums.argmax()]] if sums.any() else []


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table from piece length and rank range to sequence and offset."""
    slots = []
    next_rank = np.zeros(capacity + 1, np.int64)
    sequence = 0
    for layout, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length in np.flatnonzero(layout)[::-1]:
            first_rank = next_rank[length]
            count = layout[length]
            next_rank[length] += count * repeats
            slots.append(
                (length, first_rank, next_rank[length], count, sequence, offset)
            )
            offset += count * length
        sequence += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
