"""Tests for PII patterns, the span model and redaction. All PII values are synthetic."""

import re
from itertools import pairwise
from unittest.mock import patch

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
from wickwork.llm.pii import built_in_model, find_personal_data, fit_model, segments
from wickwork.llm.pii.crf import Segment, viterbi_decode, marginals
from wickwork.llm.pii.examples import generate_synthetic_examples
from wickwork.llm.pii.patterns import pattern_spans
from wickwork.llm.pii.segments import NUM_FEATURE_BUCKETS, Tokens

REDACTIONS = {
    "😀 Write to jo.9@mail.example.com.": "😀 Write to [EMAIL].",
    "From 192.0.2.17, not 192.0.2.256.": "From [IP], not 192.0.2.256.",
    "Pay by 4111 1111 1111 1111 or 4111111111111112.": "Pay by [CARD] or [ACCOUNT].",
    "Try +1 (202) 555-0143 or call (202) 555-0199 now.": "Try [PHONE] or call [LOCAL_PHONE] now.",
    f'Set token = "{"9f3a" * 10}" first.': 'Set token = "[SECRET]" first.',
    f"It runs as AKIA{'QZXW' * 4} by now.": "It runs as [SECRET] by now.",
    "We met Dr. Mira Olvenko at 12 Quillon Street.": "We met Dr. [PERSON] at [ADDRESS].",
    "Was born on 1984-03-12, SSN 000-12-3456.": "Was born on [BIRTH_DATE], SSN [NATIONAL_ID].",
}
FRAGMENTS = [*"a@._+- (é", "0", "1.", "0255.", "256", "b@c.d", "0000000", "18"]
EDGE_CASE_CHARACTERS = "abAB1 \n.(éÉßΣİǅ²٣語😀\xa0\u2028\0"
NON_PII_TEXTS = [
    "So it is. Nobody came by. Later 3 of them did.",
    "Licensed under the Apache License, Version 2.0.",
    "In 2019 the town had 12,400 people and 3 schools.",
    "The meeting on 2031-04-17 at 10:30:00 is in room 204.",
    f"See commit {'9f3a' * 10} for the fix.",
    "Call ini.get('section1', 'name2') and then b64decode, as flake8 says.",
    "Set mode = 'value1' and mask = 0xdeadbeef under C:/Windows/System32.",
    "Seit 2031 gilt die DATENSCHUTZGRUNDVERORDNUNG der Donaudampfschifffahrt.",
    "Copyright (C) 2031 Example Software Foundation",
    "2. Grant of Copyright License. Subject to the Python 2.3 Method Resolution Order.",
]


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char in "0123456789"]

    def is_valid_card(value: str) -> bool:
        reversed_digits = enumerate(extract_digits(value)[::-1])
        luhn_terms = (
            2 * digit - 9 * (digit > 4) if i % 2 else digit
            for i, digit in reversed_digits
        )
        return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_labellings(scores: np.ndarray, start: int = 0):
    """Yield every labelling of the tokens from `start` onward as a list of typed segments."""
    if start == len(scores):
        yield []
        return
    yield from enumerate_labellings(scores, start + 1)
    for (end_offset, kind), score in np.ndenumerate(
        scores[start, : len(scores) - start]
    ):
        for rest in enumerate_labellings(scores, start + end_offset + 1):
            yield [Segment(start + end_offset + 1, start, kind, score), *rest]


def get_transitions(labelling: list[Segment]) -> list[tuple[int, int]]:
    return [(a.kind, b.kind) for a, b in pairwise(labelling) if a.stop == b.first]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_pattern_spans_match_reference(parts):
    assert pattern_spans("".join(parts)) == reference_spans("".join(parts))


def test_patterns_do_not_hang_on_long_character_runs():
    assert pattern_spans("a" * 300_000 + "@ " + "7" * 300_000 + ".1.1.1") == []


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(6, 3, 2))
    transitions = rng.normal(size=(2, 2))
    paths = list(enumerate_labellings(scores))
    totals = np.array([sum(segment.score for segment in path) for path in paths])
    totals += [
        sum(transitions[pair] for pair in get_transitions(path)) for path in paths
    ]
    assert (
        viterbi_decode({s for path in paths for s in path}, transitions)
        == paths[totals.argmax()]
    )

    expected_marginals = np.zeros_like(scores)
    expected_counts = np.zeros_like(transitions)
    for labelling, probability in zip(paths, np.exp(totals) / np.exp(totals).sum()):
        for stop, start, kind, _ in labelling:
            expected_marginals[start, stop - start - 1, kind] += probability
        for pair in get_transitions(labelling):
            expected_counts[pair] += probability
    actual_marginals, actual_counts = marginals(scores[..., None], transitions)
    assert actual_marginals[..., 0] == pytest.approx(expected_marginals)
    assert actual_counts == pytest.approx(expected_counts)


def test_built_in_model_has_high_precision_and_recall_on_unseen_text():
    n_correct = n_predicted = n_expected = 0
    for text, spans in generate_synthetic_examples(600, seed=1):
        predicted = built_in_model().spans(Tokens(text, [(0, len(text))]))
        n_correct += len({*predicted} & {*spans})
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(spans)
    assert n_correct / n_predicted > 0.95 and n_correct / n_expected > 0.95


def test_redacts_pii_and_preserves_other_text(spark):
    long_text = prose(1, 50_000)
    expected = {
        **REDACTIONS,
        **{text: text for text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS, "7, " * 20_000]},
        f"{long_text} 4111111111111112": f"{long_text} [ACCOUNT]",
    }
    rows = collect_sorted(find_personal_data(make_documents(spark, expected)))
    assert [row.redacted_text for row in rows] == list(expected.values())
    assert list(map(tuple, rows[0].spans)) == [("email", 11, 32)]


def test_redacts_names_regardless_of_cue_case_and_whitespace(spark):
    cues = ["Regards,\n", "Sincerely,\n", "Full name: ", "signed by ", "Name:\t"]
    texts = [
        f"{prefix}{cue}Jane Doe"
        for cue in cues
        for prefix in ("", f"{prose(1, 200)}\n")
    ]
    rows = collect_sorted(find_personal_data(make_documents(spark, texts)))
    expected = [text.replace("Jane Doe", "[PERSON]") for text in texts]
    assert [row.redacted_text for row in rows] == expected


def test_fitted_model_detects_pii_without_digits_or_built_in_cues(spark):
    names = [f"{first}{second}ra" for first in "BDKLMNT" for second in "aeiou"]
    rows = [
        (f"{bed} patient {name} now", [("patient", 10, 14)])
        for name in names
        for bed in "abc"
    ]
    schema = "text string, spans array<struct<kind:string,start:int,end:int>>"
    model = fit_model(spark.createDataFrame(rows, schema))
    result_df = find_personal_data(make_documents(spark, ["a patient Zora now"]), model)
    assert result_df.first().redacted_text == "a patient [PATIENT] now"


@pytest.mark.parametrize("seed", range(3))
def test_segment_scores_do_not_exceed_upper_bounds(seed):
    texts = [text for text, _ in generate_synthetic_examples(300, seed)]
    text = " ".join([*texts, *filter(None, EDGE_CASE_TEXTS), prose(seed, 500)])
    tokens = Tokens(text, [(0, len(text))])
    candidate_starts = tokens.openers(0, len(tokens))
    weights = np.random.default_rng(seed).normal(size=NUM_FEATURE_BUCKETS)
    starts, _, features = tokens.segments(candidate_starts)
    bounds = tokens.ceilings(candidate_starts, weights)[
        np.searchsorted(candidate_starts, starts)
    ]
    assert (weights[features].sum(axis=1) <= bounds + 1e-9).all()


@pytest.mark.parametrize("seed", range(3))
def test_loose_and_tight_bounds_prune_same_candidates(seed):
    texts = [
        *(text for text, _ in generate_synthetic_examples(300, seed)),
        "",
        *filter(None, EDGE_CASE_TEXTS),
    ]
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    tokens = Tokens("\n".join(texts), list(pairwise(offsets)))
    candidate_starts = tokens.openers(seed, len(tokens))
    weights = np.random.default_rng(seed).normal(size=NUM_FEATURE_BUCKETS)
    tight = tokens.ceilings(candidate_starts, weights)
    starts, _, features = tokens.segments(candidate_starts)
    assert (
        weights[features].sum(axis=1)
        <= tight[np.searchsorted(candidate_starts, starts)] + 1e-9
    ).all()
    threshold = np.quantile(tight, 0.9)
    loose = tokens.ceilings(candidate_starts, weights, threshold)
    assert (loose > tight).any() and ((loose > threshold) == (tight > threshold)).all()


@settings(deadline=None, max_examples=300)
@given(st.text(st.sampled_from(EDGE_CASE_CHARACTERS) | st.characters(codec="utf-8")))
def test_unicode_token_spans_and_features_match_reference(text):
    expected = list(re.finditer(r"[^\W_]+|\S", text))
    starts, ends, _, vocab_ids, _, features = segments._token_columns(
        text, [(0, len(text))]
    )
    actual = list(zip(starts, ends, *features[:, vocab_ids]))[1:-1]
    assert actual == [
        (*token.span(), *segments._describe(token[0])) for token in expected
    ]


def test_alphabetic_words_skip_per_token_feature_extraction():
    words = [f"{first}{second}ra" for first in "bdklmnß" for second in "aeioué"]
    text = " ".join([*words, *map(str.title, words), *map(str.upper, words)])
    with patch.object(segments, "_describe", wraps=segments._describe) as describe_spy:
        Tokens(text, [(0, len(text))])
    assert describe_spy.call_count <= 3


def test_text_range_features_are_unaffected_by_batching():
    def extract_features(text: str, ranges: list[tuple[int, int]]) -> list:
        tokens = Tokens(text, ranges)
        return tokens.segments(tokens.openers(0, len(tokens))).features.tolist()

    texts = ["Signed by", "Jane Doe", "", "(", "!", *REDACTIONS]
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    expected = [
        row for text in texts for row in extract_features(text, [(0, len(text))])
    ]
    assert extract_features(" ".join(texts), list(pairwise(offsets))) == expected


def test_model_learns_new_entity_type_from_labelled_rows(spark):
    rows = [
        (f"ward {n} has patient P-{n:05} now", [("patient", 21, 28)])
        for n in range(100, 400)
    ]
    schema = "text string, spans array<struct<kind:string,start:int,end:int>>"
    model = fit_model(
        spark.createDataFrame([*rows, (None, None), ("", [])], schema), 200
    )
    result_df = find_personal_data(
        make_documents(spark, ["ward 7 has patient P-00777 now"]), model
    )
    assert result_df.first().redacted_text == "ward 7 has patient [PATIENT] now"


def test_handles_overlapping_spans_duplicate_rows_null_ids_and_conflicting_columns(
    spark,
):
    text = "at 192.0.2.1@example.com or"
    docs = make_documents_with_ids(spark, [(1, text), (1, text), (None, text)])
    rows = find_personal_data(
        with_conflicting_columns(docs, ["spans", "redacted_text", "kind"])
    ).collect()
    actual = [
        ([span.kind for span in row.spans], row.redacted_text, row.kind) for row in rows
    ]
    assert actual == [(["email", "ip"], "at [EMAIL] or", "mine")] * 3
    assert find_personal_data(docs.limit(0)).collect() == []
