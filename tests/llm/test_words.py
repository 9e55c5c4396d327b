"""Tests for block-wise word splitting and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import WORD
from wickwork.llm.frames import iter_block_slices
from wickwork.llm.words import RollingHash, SortedHashes, split_words

TEXTS = st.lists(st.text("ab \n\t\x00é😀\u00a0", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_regex_and_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["sliced away", *texts], pa.string())[1:])
    expected = [word for text in texts for word in WORD.findall(text)]
    assert [
        words.data[a:b].decode() for a, b in zip(words.starts, words.ends)
    ] == expected
    assert words.counts().tolist() == [len(WORD.findall(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), min_size=4, max_size=40))
def test_rolling_hashes_match_iff_windows_are_equal(values):
    windows = [tuple(values[i : i + 4]) for i in range(len(values) - 3)]
    hashes = (
        RollingHash(np.array(values, np.uint64)).of(np.arange(len(windows)), 4).tolist()
    )
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@settings(deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_sorted_hashes_lookup_matches_set_membership(members, extra_queries):
    hashes = sorted(members)
    queries = [*extra_queries, *members]
    rows, positions = SortedHashes(np.array(hashes, np.uint64)).find(
        np.array(queries, np.uint64)
    )
    expected = [
        (row, hashes.index(query))
        for row, query in enumerate(queries)
        if query in members
    ]
    assert list(zip(rows, positions)) == expected


@settings(deadline=None)
@given(TEXTS)
def test_block_slices_cover_each_text_exactly_once(texts):
    parts = [
        texts[block]
        for block in iter_block_slices(pa.array(texts, pa.string()), size=16)
    ]
    assert sum(parts, []) == texts
    assert all(len("".join(part[:-1]).encode()) < 16 for part in parts)
