"""Test benchmark contamination detection against a dynamic programming edit distance."""

import random
import tracemalloc
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    collect_sorted,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from wickwork.llm import contamination
from wickwork.llm.contamination import (
    _BenchmarkIndex,
    _search_leaks,
    best_match,
    find_leaks,
)


def reference_fuzzy_match(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


def make_benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2), min_size=1), st.lists(st.integers(0, 3)))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert best_match(pattern, text) == reference_fuzzy_match(pattern, text)


@pytest.mark.parametrize("shard_bytes", [2**20, 700])
def test_leaks_match_brute_force(spark, shard_bytes):
    rng = random.Random(3)

    def make_random_text(n_words: int) -> str:
        return " ".join(rng.choices("abcd", k=n_words))

    items = [make_random_text(rng.randint(2, 45)) for _ in range(20)]
    edited_items = (
        apply_random_edits(rng.choice(items) + " a" * 9, seed, seed % 9)
        for seed in range(90)
    )
    texts = [
        f"{make_random_text(rng.randrange(20))} {passage}" for passage in edited_items
    ]
    texts += [item[: len(item) * 9 // 10] for item in items] + [
        item[2:] for item in items
    ]
    result = find_leaks(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        shard_bytes=shard_bytes,
    )
    for row in collect_sorted(result):
        matches = [
            (len(item.split()), reference_fuzzy_match(item.split(), row.text.split()))
            for item in items
        ]
        assert list(map(tuple, row.leaks)) == [
            (item_id, *match, True)
            for item_id, (n_words, match) in enumerate(matches)
            if n_words >= 4 and match[0] <= n_words // 5
        ]


def test_detects_leaks_regardless_of_case_punctuation_and_script(spark):
    items = [
        "Wie groß ist der Fluß, der “durch” Köln fließt?",
        "東京で一番高い建物は何ですか",
        None,
        "",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 50_000)
        + "\nWIE | GROSS | IST | DER | FLUSS | DER | DURCH | KO\u0308LN | FLIESST",
        "問題：東京で一番高い建造物は何ですか。",
    ]
    rows = collect_sorted(
        find_leaks(make_documents(spark, texts), make_benchmark(spark, items))
    )
    actual = [[leak[:2] for leak in row.leaks] for row in rows]
    assert actual == [[]] * len(EDGE_CASE_TEXTS) + [[(0, 0)], [(1, 1)]]


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    item = prose(2, 20)
    items = make_benchmark(spark, [item])
    docs = make_documents_with_ids(
        spark, [(1, item), (1, item), (None, f"{item} {item}"), (2, None)]
    )
    rows = collect_sorted(
        find_leaks(
            with_conflicting_columns(docs, ["leaks", "item_id"]), items.union(items)
        )
    )
    assert [list(map(tuple, row.leaks)) for row in rows] == [[(0, 0, 20, True)]] * 3 + [
        []
    ]
    assert rows[0].item_id == "mine"
    assert [row.leaks for row in find_leaks(docs, items.limit(0)).collect()] == [[]] * 4
    assert find_leaks(docs.limit(0), items).collect() == []


def test_detects_long_item_from_any_long_excerpt(spark):
    item = prose(4, 333)
    words = item.split()
    excerpts = [" ".join(words[start : start + 55]) for start in range(len(words) - 54)]
    edited_excerpt = apply_random_edits(" ".join(words[100:220]), 0, 12)
    passages = [item, " ".join(words[40:70]), edited_excerpt, *excerpts]
    docs = make_documents(
        spark, [f"{prose(5, 30)} {passage} {prose(6, 30)}" for passage in passages]
    )
    rows = collect_sorted(find_leaks(docs, make_benchmark(spark, [prose(7, 80), item])))
    actual = [[(leak.item_id, leak.whole) for leak in row.leaks] for row in rows]
    assert actual == [[(1, True)], []] + [[(1, False)]] * (1 + len(excerpts))


def search(
    texts: list[str], items: list[str], error_percent=20, min_words=4, excerpt_words=50
):
    table = pa.table({"item_id": range(len(items)), "text": items})
    broadcast_stub = SimpleNamespace(
        value=_BenchmarkIndex(table, error_percent, min_words, excerpt_words)
    )
    return _search_leaks(pa.array(texts), broadcast_stub)[0]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text("abc", max_size=30), min_size=1, max_size=3),
    st.lists(st.text("abcd", min_size=1, max_size=14), min_size=1, max_size=4),
    st.integers(0, 70),
)
def test_filters_have_no_false_negatives_at_any_error_threshold(
    texts, items, error_percent
):
    actual = search(
        [*map(" ".join, texts)], [*map(" ".join, items)], error_percent, min_words=1
    )
    for text, leaks in zip(texts, actual, strict=True):
        matches = [
            (item_id, *reference_fuzzy_match(item, text), True)
            for item_id, item in enumerate(items)
        ]
        edit_limits = [len(item) * error_percent // 100 for item in items]
        assert leaks == [
            match for match, limit in zip(matches, edit_limits) if match[1] <= limit
        ]


@settings(deadline=None, max_examples=300)
@given(
    st.text("abc", max_size=30),
    st.lists(st.text("abcd", min_size=7, max_size=20), min_size=1, max_size=3),
    st.integers(0, 50),
)
def test_excerpts_match_brute_force(text, items, error_percent):
    expected = []
    for item_id, item in enumerate(items):
        full_match, starts = reference_fuzzy_match(item, text), [
            *range(0, len(item) - 6, 3),
            len(item) - 6,
        ]
        excerpt_match = min(
            reference_fuzzy_match(item[start : start + 6], text) for start in starts
        )
        if full_match[0] <= len(item) * error_percent // 100:
            expected.append((item_id, *full_match, True))
        elif excerpt_match[0] <= 6 * error_percent // 100:
            expected.append((item_id, *excerpt_match, False))
    item_texts = [*map(" ".join, items)]
    assert search([" ".join(text)], item_texts, error_percent, excerpt_words=6) == [
        expected
    ]


def test_common_prefix_does_not_inflate_memory_or_verification_count(monkeypatch):
    prefix = "Which of the following is true of"
    items = [f"{prefix} {prose(seed, 30)}" for seed in range(500)]
    quiz_text = f"{prefix} it? " * 1000 + apply_random_edits(items[7], 0, 3)
    mock_best_match = Mock(side_effect=lambda pattern, text: (len(pattern), 0))
    with monkeypatch.context() as patch:
        patch.setattr(contamination, "best_match", mock_best_match)
        tracemalloc.start()
        search([quiz_text], items)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert mock_best_match.call_count == 1 and peak_bytes < 8 * 2**20
    assert [leak[0] for leak in search([quiz_text], items)[0]] == [7]
