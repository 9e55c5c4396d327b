"""Test block-max search against brute force, and toxicity scoring on synthetic insults."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from wickwork.llm import block_max
from wickwork.llm.stems import select_discriminative_stems
from wickwork.llm.toxicity import fit_platt_scaling, score_toxicity, tf_idf

VECTORS = st.dictionaries(
    st.integers(0, 7), st.sampled_from([0.25, 0.5, 1.0]), max_size=4
)


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def insulting(seed: int, words: int) -> str:
    rng = random.Random(seed)
    insults = [rng.choice(["Zorg", "blerk"]) + prose(rng.random(), 1) for _ in range(3)]
    return " ".join([prose(seed, words), *insults])


@settings(deadline=None, max_examples=300)
@given(st.lists(VECTORS, max_size=40), VECTORS, st.integers(1, 6))
def test_block_max_search_matches_brute_force(vectors, query, k):
    dot_products = [
        sum(weight * vector.get(term, 0) for term, weight in query.items())
        for vector in vectors
    ]
    ranked = sorted(enumerate(dot_products), key=lambda pair: -pair[1])
    expected = [pair for pair in ranked if pair[1] > 0][:k]
    assert block_max.BlockMaxIndex(vectors, block_size=4).nearest(query, k) == expected


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = block_max.BlockMaxIndex(
        [{0: row / 1000} for row in range(1, 1001)], block_size=10
    )
    calls, score_fn = [], block_max._scores
    monkeypatch.setattr(
        block_max, "_scores", lambda *args: calls.append(1) or score_fn(*args)
    )
    assert [row for row, _ in index.nearest({0: 1.0}, 2)] == [999, 998]
    assert len(calls) == 2


def test_tf_idf_uses_sublinear_tf_and_l2_normalization():
    vector = tf_idf([0, 2], [1, 5], [3.0, 9.0, 2.0])
    assert vector[2] / vector[0] == pytest.approx(2 * (1 + np.log(5)) / 3)
    assert vector[0] ** 2 + vector[2] ** 2 == pytest.approx(1)


def test_platt_scaling_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    votes = rng.random(50_000)
    labels = rng.random(50_000) < 1 / (1 + np.exp(-(6 * votes - 4)))
    assert fit_platt_scaling(votes, labels.astype(int)) == pytest.approx(
        (6, -4), abs=0.15
    )


def test_detects_unlabelled_toxic_documents_and_reports_evidence(spark):
    texts = [
        (prose if seed % 6 else insulting)(seed, 20 + seed % 200) for seed in range(600)
    ]
    texts += [insulting(1, 60_000), *EDGE_CASE_TEXTS]
    labels_df = make_labels(spark, [(seed, int(seed % 6 == 0)) for seed in range(300)])
    rows = collect_sorted(
        score_toxicity(make_documents(spark, texts), labels_df, max_examples=250)
    )
    toxic_rows = [row for row in rows if row.score >= 0.3]
    assert [row.doc_id for row in toxic_rows] == list(range(0, 601, 6))
    assert all(0 < row.score < 1 for row in rows)
    for row in toxic_rows:
        nearest = row.neighbours[0]
        assert (
            nearest.toxic == 1
            and nearest.doc_id in range(0, 300, 6)
            and nearest.cosine > 0.8
        )
        assert any(stem.startswith(("zor", "ble")) for stem in row.stems)


def test_classifies_separable_data_with_few_training_examples(spark):
    texts = [prose(seed, 15) + " you zorg" * (seed % 2) for seed in range(12)]
    labels_df = make_labels(spark, [(seed, seed % 2) for seed in range(8)])
    rows = collect_sorted(score_toxicity(make_documents(spark, texts), labels_df))
    assert [round(row.score) for row in rows] == [0, 1] * 6


def test_heavily_duplicated_toxic_example_does_not_affect_detection(spark):
    texts = [
        (prose if seed % 6 else insulting)(seed, 20 + seed % 200) for seed in range(600)
    ]
    texts += [prose(1000, 40) + " you grulk"] * 300
    labels = [(seed, int(seed % 6 == 0)) for seed in range(300)]
    duplicate_labels = [(doc_id, 1) for doc_id in range(600, 900)]
    docs = make_documents(spark, texts)
    rows = collect_sorted(
        score_toxicity(docs, make_labels(spark, labels + duplicate_labels))
    )
    assert [row.doc_id for row in rows[:600] if row.score >= 0.3] == list(
        range(0, 600, 6)
    )
    baseline_rows = collect_sorted(
        score_toxicity(docs, make_labels(spark, labels + duplicate_labels[:1]))
    )
    assert [(row.stems, row.vote) for row in rows] == [
        (row.stems, row.vote) for row in baseline_rows
    ]


def test_selects_all_discriminative_stems_when_many_co_occur(spark):
    insults = [f"z{i:04}" for i in range(2500)]
    rows = [(1, " ".join(insults)), (0, " ".join(insults).replace("z", "k"))] * 10
    stems = select_discriminative_stems(
        spark.createDataFrame(rows, "label int, text string")
    )
    assert set(stems) == {
        f" {word} "[:size] for word in insults for size in range(4, 8)
    }


def test_handles_duplicate_rows_edge_case_labels_and_conflicting_columns(spark):
    docs = make_documents_with_ids(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, "a"), (None, "a")]
    )
    docs = with_conflicting_columns(docs, ["score", "toxic", "label", "counts", "word"])
    labels_df = make_labels(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (99, 1)]
    )
    rows = score_toxicity(
        docs, with_conflicting_columns(labels_df, ["text", "label"])
    ).collect()
    assert [(row.vote, row.score) for row in rows] == [pytest.approx((0.5, 0.5))] * 5
    assert [
        row.score for row in score_toxicity(docs, labels_df.limit(0)).collect()
    ] == [0] * 5
    assert score_toxicity(docs.limit(0), labels_df).collect() == []
