"""Test substring deduplication against a brute-force reference that tracks every window."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    make_documents,
    collect_sorted,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from wickwork.llm import substrings
from wickwork.llm.substrings import (
    _find_bucket_duplicates,
    _pack_batch_windows,
    _bucket_windows,
    remove_duplicate_substrings,
)
from wickwork.session import scoped_conf


def reference_substring_removal(
    rows: list[tuple], window: int
) -> list[tuple[list[str], set[int]]]:
    seen, results = set(), []
    for _, text in sorted(rows):
        words, removed = WORD.findall(text or ""), set()
        for i in range(len(words) - window + 1):
            if (ngram := tuple(words[i : i + window])) in seen:
                removed.update(range(i, i + window))
            seen.add(ngram)
        results.append((words, removed))
    return results


@pytest.mark.parametrize(
    ("window", "many_buckets"), [(1, False), (3, True), (20, False)]
)
def test_substring_removal_matches_brute_force(
    spark, monkeypatch, window, many_buckets
):
    if many_buckets:
        monkeypatch.setattr(substrings, "_TEXT_BYTES_PER_BUCKET", 10_000)
        monkeypatch.setattr(substrings, "_MAX_FAN_OUT", 5)
    rng = random.Random(1)
    passage = prose(1, 60)
    long_text = prose(2, 40_000)
    random_texts = [
        " ".join(rng.choices(["a", "b", "é", "A\n"], k=size % 60)) for size in range(80)
    ]
    texts_with_passage = [
        f"{prose(seed, seed)}\t{passage}\n{prose(-seed, 9)}" for seed in range(3, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *texts_with_passage,
        long_text,
        long_text,
        f"new {long_text[-900:]}",
        "x " * 99,
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    actual = collect_sorted(
        remove_duplicate_substrings(
            make_documents_with_ids(spark, rows).repartition(5), window
        )
    )
    for row, (words, removed) in zip(
        actual, reference_substring_removal(rows, window), strict=True
    ):
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert WORD.findall(row.kept_text) == [
            w for i, w in enumerate(words) if i not in removed
        ]
        assert {i for start, stop in row.removed for i in range(start, stop)} == removed
        assert all(a.stop < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_preserves_whitespace_within_retained_text(spark):
    docs = make_documents(spark, ["a b c", " Title\n\n\ta b c  the\tend\n"])
    assert (
        collect_sorted(remove_duplicate_substrings(docs, 3))[1].kept_text
        == "Title\n\n\tthe\tend"
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = prose(3, 30)
    docs = make_documents_with_ids(spark, [(None, text), (1, text), (2, text)] * 2)
    baseline_df = remove_duplicate_substrings(docs)
    conflicting_df = remove_duplicate_substrings(
        with_conflicting_columns(
            docs, [*baseline_df.columns, "start", "stop", "bucket"]
        )
    )
    assert [row.n_removed for row in collect_sorted(baseline_df)] == [
        0,
        0,
        0,
        0,
        30,
        30,
    ]
    assert collect_sorted(conflicting_df.select(baseline_df.columns)) == collect_sorted(
        baseline_df
    )
    assert conflicting_df.first()["start"] == "mine"
    assert remove_duplicate_substrings(docs.limit(0)).collect() == []


def test_frequent_passage_does_not_cause_bucket_skew():
    batch = pa.record_batch({"doc_id": range(4000), "text": [prose(4, 20)] * 4000})
    (packed_batch,) = _pack_batch_windows(iter([batch]), window=20, buckets=16)
    sizes = [len(hashes) // 8 for hashes in packed_batch["hashes"].to_pylist()]
    assert sum(sizes) == 4000 and max(sizes) < 2 * 4000 / 16


def test_task_retry_with_reordered_rows_loses_no_windows(spark):
    rows = [(doc_id, prose(4, 20)) for doc_id in range(60)]
    with scoped_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        attempts = [
            _bucket_windows(
                make_documents_with_ids(spark, input_rows).coalesce(1),
                window=20,
                buckets=4,
            ).toArrow()
            for input_rows in (rows, random.Random(1).sample(rows, len(rows)))
        ]
    for attempt_by_bucket in product(attempts, repeat=4):
        buckets = (
            attempt.filter(pc.field("bucket") == i)
            for i, attempt in enumerate(attempt_by_bucket)
        )
        duplicates = pa.concat_tables(
            _find_bucket_duplicates(bucket, 20) for bucket in buckets if len(bucket)
        )
        assert set(duplicates["doc_id"].to_pylist()) == set(range(1, 60))
