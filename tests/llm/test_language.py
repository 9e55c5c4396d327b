"""Test character models against reference Kneser-Ney, and language ID on synthetic languages."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from wickwork.llm.kneser_ney import (
    cross_entropies,
    estimate_ngram_probabilities,
    fit_models,
)
from wickwork.llm.language import fit_identifier

LETTERS = {"aa": "aaaeiklmnt", "bb": "aeeeiklmst", "cc": "абвгдежзик"}


def make_labelled_docs(spark, rows):
    return spark.createDataFrame(list(rows), "lang string, text string")


def trigrams(text: str) -> list[str]:
    padded = "  " + " ".join(text.lower().replace(".", " ").split()) + " "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        Counter(other[1:] for other in counts), ngram[1:]
    )
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = map(list(counts.values()).count, (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, prose(n, 5 + n, letters))
        for lang, letters in LETTERS.items()
        for n in range(200)
    ]
    invalid_rows = [(None, prose(0, 500)), ("dd", None), ("dd", "123")]
    return fit_identifier(
        with_conflicting_columns(
            make_labelled_docs(spark, rows + invalid_rows), ["gram", "n", "measured"]
        )
    )


def test_cross_entropy_matches_reference(spark, monkeypatch):
    monkeypatch.setattr("wickwork.llm.kneser_ney._CHARACTERS_AT_ONCE", 50)
    train_texts = [prose(seed, 30, "abcé") for seed in range(5)]
    models = fit_models(
        make_labelled_docs(spark, [("x", text) for text in train_texts]),
        order=3,
        max_grams=10**6,
    )
    counts = Counter(ngram for text in train_texts for ngram in trigrams(text))
    texts = [prose(9, 20, "abcé").upper(), "a", prose(10, 20, "abcz")]
    lengths, entropies = cross_entropies(pa.array(texts), [models["x"]], order=3)
    expected = [
        np.mean([-math.log2(reference_probability(counts, g)) for g in trigrams(t)])
        for t in texts
    ]
    assert lengths.tolist() == [len(trigrams(text)) for text in texts]
    assert entropies[:, 0] == pytest.approx(expected)


def test_pruned_model_respects_max_grams_and_sums_to_one(spark):
    rows = estimate_ngram_probabilities(
        make_labelled_docs(spark, [("x", prose(1, 3000))]), order=3, max_grams=200
    ).collect()
    assert 0 < max(Counter(len(row.gram) for row in rows).values()) <= 200
    for row in rows:
        probability_mass = sum(
            other.share for other in rows if other.gram[:-1] == row.gram[:-1]
        )
        assert probability_mass + row.backoff == pytest.approx(1)


def test_identifies_unseen_texts_with_high_confidence(spark, identifier):
    cases = [(lang, seed) for lang in LETTERS for seed in range(1000, 1100)]
    texts = [prose(seed, 80, LETTERS[lang]) for lang, seed in cases]
    rows = collect_sorted(identifier.identify(make_documents(spark, texts)))
    assert [row.lang_pred for row in rows] == [lang for lang, _ in cases]
    assert np.mean([row.score for row in rows]) > 0.95
    assert np.mean([row.rejected for row in rows]) < 0.15


def test_rejects_unknown_languages_and_marks_non_alphabetic_texts_undetermined(
    spark, identifier
):
    mixed_language_text = prose(1, 300, LETTERS["aa"]) + prose(2, 60_000, LETTERS["cc"])
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, prose(1, 80), mixed_language_text])
    *edge_case_rows, mixed_language_row = collect_sorted(identifier.identify(docs))
    for row in edge_case_rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.rejected and row.lang_pred in (LETTERS if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    assert mixed_language_row.lang_pred == "cc"


def test_handles_duplicates_null_ids_and_conflicting_columns(spark, identifier):
    text = prose(7, 50, LETTERS["bb"])
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, [(1, text), (1, text), (None, text)]),
        ["lang", "score"],
    )
    rows = identifier.identify(docs).collect()
    actual = [(row.lang, row.lang_pred, row.score) for row in rows]
    assert actual == [("mine", "bb", rows[0].score)] * 3
    assert identifier.identify(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("languages", "expected"), [([], ("und", 0)), (["y", "x"], ("x", 0.5))]
)
def test_rejects_prediction_with_no_languages_or_tied_scores(
    spark, languages, expected
):
    model = fit_identifier(
        make_labelled_docs(spark, [(lang, "same text") for lang in languages])
    )
    row = model.identify(make_documents(spark, ["some text"])).first()
    assert (row.lang_pred, row.score) == expected and row.rejected
