"""Line-level quality filtering: drop failing lines, then reject documents with too much removed.

All rules are row-level Spark SQL expressions, so they need no shuffle or Python worker.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wickwork.llm.frames import let, with_fields

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Menu and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "login",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to (?:main )?content",
)
# Common banner and footer phrases.
BOILERPLATE_PHRASES = (
    "accept (?:all )?cookies",
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "javascript is (?:disabled|required)",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of (?:service|use)",
    "todos los derechos reservados",
    "tous droits réservés",
    "uses? cookies",
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_NOISE = r"[!#*$%&<>{}=~^\\]"
_MENU_SEPARATOR = r"[|•·›]| [>»/] "
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]|[:;]\s*+$"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    # Navigation: three or more delimited entries with at most this average length.
    max_menu_entry_chars: int = 30
    # Boilerplate: longer lines are treated as prose that only mentions a boilerplate phrase.
    max_boilerplate_chars: int = 200
    # Punctuation: maximum percentage of symbols such as ! # * $, if a line has more than two.
    max_noise_percent: int = 10
    max_loss_percent: int = 40
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove low-quality lines from each `text` and flag which documents to keep.

    Each line is attributed to the first rule it fails; blank lines are always kept.

    - navigation: a row of short menu entries, or a standalone button label.
    - boilerplate: a short line containing a banner or footer phrase.
    - punctuation: no sentence-ending punctuation, or too high a proportion of symbols.

    Adds `clean_text` (the text without failed lines), `removed_chars` and `n_<rule>_lines`. Also
    adds metrics on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`
    (non-blank duplicates of an earlier line) and `n_repeat_words` (words in duplicate n-grams).
    `base_failed` is true if the text is too short or too repetitive. `kept` is true if it is
    neither and at most `max_loss_percent` of its characters were removed.

    Rows are evaluated independently regardless of length, so duplicate rows get identical results
    and empty input gives empty output. Null text is treated as empty and fails. A value exactly at
    a threshold passes. Other columns pass through, including nulls, unless their names collide
    with an output column.
    """
    text = coalesce("text", lit(""))
    lines = split(text, "\n")
    words = regexp_extract_all(text, lit(_WORD), 0)
    non_blank_lines = F.filter(lines, lambda line: line.rlike(_WORD))
    word_metrics = let(words, lambda tokens: _word_metrics(tokens, rules))
    metrics_df = with_fields(docs, word_metrics).withColumns(
        {
            "n_symbols": _count_chars(text, _SYMBOL).cast("long"),
            "n_dup_lines": let(non_blank_lines, _count_duplicates).cast("long"),
        }
    )
    evaluated_lines = transform(
        lines,
        lambda line: struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("rule")
        ),
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    within_loss_limit = 100 * col("removed_chars") <= rules.max_loss_percent * length(
        text
    ).cast("long")
    return (
        with_fields(metrics_df, let(evaluated_lines, _clean_lines))
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn("kept", ~col("base_failed") & within_loss_limit)
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes all of them."""
    n_chars = length(line).cast("long")
    is_menu = let(
        regexp_count(line, lit(_MENU_SEPARATOR)).cast("long") + 1,
        lambda n_entries: (n_entries >= 3)
        & (n_chars <= rules.max_menu_entry_chars * n_entries),
    )
    is_nav_label = line.rlike(
        rf"(?i)^[\s\p{{P}}<>]*+(?:{'|'.join(NAVIGATION_LABELS)})[\s\p{{P}}<>]*+$"
    )
    has_boilerplate = line.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(BOILERPLATE_PHRASES)})\b"
    )
    is_noisy = let(
        _count_chars(line, _NOISE).cast("long"),
        lambda n_symbols: (n_symbols > 2)
        & (100 * n_symbols > rules.max_noise_percent * n_chars),
    )
    return (
        when(~line.rlike(_WORD), lit(None).cast("string"))
        .when(is_menu | is_nav_label, "navigation")
        .when((n_chars <= rules.max_boilerplate_chars) & has_boilerplate, "boilerplate")
        .when(is_noisy | ~line.rlike(_SENTENCE_END), "punctuation")
    )


def _clean_lines(lines: Column) -> Column:
    """Build the cleaned text and removal counts from an array of (`line`, `rule`) structs."""

    def count_failures(rule: str) -> Column:
        return F.size(
            F.filter(lines["rule"], lambda failed_rule: failed_rule == rule)
        ).cast("long")

    passed = F.filter(lines, lambda line: line["rule"].isNull())["line"]
    failed = F.filter(lines, lambda line: line["rule"].isNotNull())["line"]
    return struct(
        array_join(passed, "\n").alias("clean_text"),
        length(array_join(failed, "")).cast("long").alias("removed_chars"),
        *(count_failures(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
    )


def _word_metrics(words: Column, rules: QualityRules) -> Column:
    ngram_size = rules.repeat_window
    ngram_hashes = transform(
        F.slice(words, 1, greatest(F.size(words) - ngram_size + 1, lit(0))),
        lambda word, i: xxhash64(
            word, *(get(words, i + offset) for offset in range(1, ngram_size))
        ),
    )
    n_repeat_words = let(
        ngram_hashes,
        lambda hashes: when(
            _count_duplicates(hashes) > 0,
            _count_duplicate_ngram_words(hashes, ngram_size),
        ).otherwise(0),
    )
    return struct(
        F.size(words).cast("long").alias("n_words"),
        length(array_join(words, "")).cast("long").alias("word_chars"),
        n_repeat_words.cast("long").alias("n_repeat_words"),
    )


def _count_duplicate_ngram_words(hashes: Column, size: int) -> Column:
    """Count the words covered by n-grams whose hash occurs more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, i + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(size))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    ngrams = transform(hashes, lambda h, i: struct(h.alias("hash"), i.alias("start")))
    return let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(array_distinct(values))


def _count_chars(text: Column, ascii_class: str) -> Column:
    return octet_length(text) - octet_length(regexp_replace(text, ascii_class, ""))
