"""Test tokenization against the underlying tokenizer, and packing against a naive bin packer."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from wickwork.llm.packing import best_two_fit, salt_bucket_count, pack, build_sequences
from wickwork.llm.tokens import TOKENIZER_FILE, tokenize_documents

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no TOKENIZER_DIR"
)


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        free_space = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= free_space
        ]
        if pairs and len(current_bin) > 1:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                remaining.remove(length)
        bins.append(sorted(current_bin))
    return bins


def expand_packing_plan(lengths: list[int], capacity: int) -> list[list[int]]:
    return [
        np.repeat(np.arange(capacity + 1), length_counts).tolist()
        for length_counts, repeats in best_two_fit(Counter(lengths), capacity)
        for _ in range(repeats)
    ]


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=9))
def test_packing_plan_matches_reference(histogram):
    lengths = list(Counter(histogram).elements())
    assert expand_packing_plan(lengths, 30) == reference_best_two_fit(lengths, 30)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert expand_packing_plan([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


def test_packing_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9) for length in range(1, 513)}
    assert len(list(best_two_fit(histogram, 512))) < 4 * 512


@pytest.mark.parametrize("pieces", [1, 10**4, 10**10])
def test_salt_bucket_size_and_count_are_bounded_for_skewed_lengths(pieces):
    n_buckets = salt_bucket_count({2048: pieces, 7: 1})
    assert pieces / n_buckets < 20_000 and n_buckets < 1_000_000


@needs_tokenizers
@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, file):
    path = f"{os.environ['TOKENIZER_DIR']}/{file}"
    tokenizer_edge_cases = ["It's 'S <|endoftext|>x  \u0301a don't!!", prose(0, 9_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
        *(prose(seed, seed) for seed in range(1, 90)),
    ]
    packed = pack(
        tokenize_documents(make_documents(spark, texts), path, capacity=128),
        capacity=128,
    )
    sequences = {row.sequence_id: row for row in build_sequences(packed).collect()}

    restored_ids = defaultdict(list)
    lengths = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored_ids[row.doc_id]) == 128 * row.piece
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        restored_ids[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
        lengths[row.sequence_id].append(row.length)
    encode = Tokenizer.from_file(path).encode
    assert list(restored_ids.values()) == [
        [*encode(text or "", add_special_tokens=False).ids, 0] for text in texts
    ]
    bins = [sorted(lengths[sequence_id]) for sequence_id in sorted(lengths)]
    assert bins == expand_packing_plan(sum(bins, []), 128)
    for sequence_id, piece_lengths in lengths.items():
        assert sequences[sequence_id].offsets == [
            0,
            *accumulate(sorted(piece_lengths, reverse=True)[:-1]),
        ]


@needs_tokenizers
def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    docs = make_documents_with_ids(spark, [(1, "a b c"), (1, "a b c"), (None, "a b c")])
    pieces = tokenize_documents(
        with_conflicting_columns(docs, ["piece", "length", "ids"])
    )
    rows = pack(
        with_conflicting_columns(
            pieces, ["sequence_id", "offset", "lane", "rank", "row"]
        )
    ).collect()
    assert sorted((row.sequence_id, row.offset) for row in rows) == [
        (0, 0),
        (0, 4),
        (0, 8),
    ]
    assert Counter((row.doc_id, row["rank"]) for row in rows) == {
        (1, "mine"): 2,
        (None, "mine"): 1,
    }
    assert pack(tokenize_documents(docs.limit(0))).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_raises_on_invalid_piece_length(spark, length):
    pieces = spark.createDataFrame(
        [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="fits no sequence"):
        pack(pieces, capacity=10)
