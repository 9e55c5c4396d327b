"""Tests for line filtering rules and document quality metrics, using synthetic text."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    make_documents,
    collect_sorted,
    get_physical_plan,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from wickwork.llm.quality import LINE_RULES, QualityRules, evaluate_quality

LINE_CASES = {
    "Home | Products | About | Contact": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  Read more...": "navigation",
    "This site uses cookies to improve your visit.": "boilerplate",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED.": "boilerplate",
    "cheap shoes best price": "punctuation",
    "BUY!! NOW!! WHILE!! STOCKS!! LAST!!": "punctuation",
    "win### big$$$ today.*** ": "punctuation",
    "Wow!": None,
    'She said: "It is late."': None,
    "It ends here. And then it is cut": None,
    "The steps are these:": None,
    "今日は晴れです。": None,
    "Either a | b holds, or it does not.": None,
    prose(1, 60) + " They changed their privacy policy.": None,
    "   ": None,
}


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#é  \n", k=rng.randrange(400))) for _ in range(200)
    ]
    long_text = prose(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 30_000,
        f"{long_text} {long_text[:500]}",
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    rows = collect_sorted(evaluate_quality(make_documents(spark, texts)))
    assert [tuple(row[name] for name in columns) for row in rows] == list(
        map(plain_measures, texts)
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_removes_only_failing_lines_and_counts_them_by_rule(spark):
    before, after = prose(3, 40), prose(4, 40)
    texts = [f"{before}\n{line}\n{after}" for line in LINE_CASES]
    for row, (line, rule) in zip(
        collect_sorted(evaluate_quality(make_documents(spark, texts))),
        LINE_CASES.items(),
    ):
        assert [name for name in LINE_RULES if row[f"n_{name}_lines"]] == [rule] * bool(
            rule
        ), line
        assert row.clean_text == (f"{before}\n{after}" if rule else row.text)
        assert row.removed_chars == len(line) * bool(rule)
        assert row.kept


@pytest.mark.parametrize(("junk_chars", "kept"), [(40, True), (41, False)])
def test_max_loss_percent_is_inclusive(spark, junk_chars, kept):
    valid_line = "One two three four five six seven eight nine ten is enough."
    assert len(valid_line) + 1 == 60
    docs = make_documents(spark, [f"{valid_line}\n{'j' * junk_chars}"])
    assert (
        evaluate_quality(docs, QualityRules(max_loss_percent=40)).first().kept == kept
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = make_documents_with_ids(
        spark, [(1, prose(5, 30))] * 2 + [(None, prose(6, 30)), (2, None)]
    )
    baseline_df = evaluate_quality(docs)
    conflicting_df = evaluate_quality(
        with_conflicting_columns(docs, [*baseline_df.columns, "line", "rule", "hash"])
    )
    assert [row.kept for row in collect_sorted(baseline_df)] == [
        True,
        True,
        True,
        False,
    ]
    assert collect_sorted(conflicting_df.select(baseline_df.columns)) == collect_sorted(
        baseline_df
    )
    assert conflicting_df.first()["rule"] == "mine"
    assert evaluate_quality(docs.limit(0)).collect() == []


def test_physical_plan_has_no_python_udfs_or_shuffles(spark):
    plan = get_physical_plan(
        evaluate_quality(make_documents(spark, ["a"])).where("kept")
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
