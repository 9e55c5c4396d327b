"""Select word stems that are predictive of the positive class, and count them in any text.

Texts are normalized to lowercase words with a space on each side. A stem is either a word prefix
with its leading space, or a whole word with both spaces.
"""

from collections import Counter
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    explode,
    left,
    lit,
    log,
    lower,
    regexp_replace,
    split,
    struct,
    trim,
    when,
)

from wickwork.llm.frames import apply_in_blocks, settle

STEM_LENGTHS = range(3, 8)

# A stem must be at least this many times as frequent in positive examples as in negative ones.
_MIN_LIFT = 5
# Critical value for p = 0.001. Small samples may not reach it, so the threshold is capped at half
# the best stem's statistic.
_MIN_G_STATISTIC = 10.83
_MIN_POSITIVE_EXAMPLES = 2


def normalize_words(text: Column) -> Column:
    """Normalize text to lowercase alphanumeric words, each with a single space on both sides."""
    padded = concat(lit(" "), lower(text), lit(" "))
    return regexp_replace(padded, r"[^\p{L}\p{M}\p{N}]+", " ")


def select_discriminative_stems(examples: DataFrame) -> dict[str, float]:
    """Select the stems that distinguish examples (`label`, `text`) with label 1 from the rest.

    Returns each stem's score, highest first. The score is the stem's G-statistic, counting each
    word once per text, multiplied by the smoothed fraction of its positive occurrences that have
    no better stem. This keeps all variants of a stem without double-counting their evidence.
    """
    words = array_distinct(split(trim(normalize_words(col("text"))), " "))
    labelled_words = examples.select("label", explode(words).alias("word")).filter(
        "word != ''"
    )
    word_counts = settle(
        labelled_words.groupBy("word").agg(
            F.sum("label").alias("marked"), count("*").alias("seen")
        )
    )
    corpus_positives, corpus_total = word_counts.agg(
        F.sum("marked"), F.sum("seen")
    ).first()
    if not corpus_positives or corpus_positives == corpus_total:
        return {}

    positives = F.sum("marked")
    total = F.sum("seen")
    prior = corpus_positives / corpus_total
    g_statistic = 2 * (
        _g_statistic_term(positives, total * prior)
        + _g_statistic_term(total - positives, total * (1 - prior))
    )
    meets_min_lift = positives * (1 - prior) >= _MIN_LIFT * (total - positives) * prior
    candidates = settle(
        _with_stems(word_counts)
        .groupBy("stem")
        .agg(
            when(
                meets_min_lift & (positives >= _MIN_POSITIVE_EXAMPLES), g_statistic
            ).alias("strength"),
            positives.alias("support"),
        )
        .dropna()
    )
    max_statistic = candidates.agg(F.max("strength")).first()[0] or 0.0
    significant_stems = candidates.filter(
        col("strength") >= min(_MIN_G_STATISTIC, max_statistic / 2)
    )
    attributed_support = dict(
        _with_stems(word_counts.filter("marked > 0"))
        .join(broadcast(significant_stems), "stem")
        .groupBy("word", "marked")
        .agg(F.max(struct("strength", "stem"))["stem"].alias("stem"))
        .groupBy("stem")
        .sum("marked")
        .collect()
    )
    scores = {
        stem: statistic * (attributed_support.get(stem, 0) + 1) / (support + 1)
        for stem, statistic, support in significant_stems.collect()
    }
    return dict(sorted(scores.items(), key=lambda item: (-item[1], item[0])))


def stem_counts(text: Column, stems: Sequence[str]) -> Column:
    """Return a sparse count vector: `terms` (ascending indices into `stems`) and their `counts`.

    A word counts towards every stem it matches. A final out-of-vocabulary term holds the number
    of unmatched words plus one.
    """
    automaton = ahocorasick.Automaton()
    for term_id, stem in enumerate(stems):
        automaton.add_word(stem, term_id)
    automaton.make_automaton()

    def count_stems(texts: pa.Array) -> tuple:
        terms, counts = [], []
        for normalized_text in texts.to_pylist():
            matches = list(automaton.iter(normalized_text)) if stems else []
            term_counts = Counter(sorted(term_id for _, term_id in matches))
            matched_word_offsets = {
                end - len(stems[term_id]) for end, term_id in matches
            }
            term_counts[len(stems)] = max(
                normalized_text.count(" ") - len(matched_word_offsets), 1
            )
            terms.append(list(term_counts))
            counts.append(list(term_counts.values()))
        return terms, counts

    return apply_in_blocks(
        count_stems, "terms array<int>, counts array<int>", normalize_words(text)
    )


def _with_stems(words_df: DataFrame) -> DataFrame:
    padded_word = concat(lit(" "), "word", lit(" "))
    stems = array(
        *(left(padded_word, lit(1 + length)) for length in STEM_LENGTHS), padded_word
    )
    return words_df.withColumn("stem", explode(array_distinct(stems)))


def _g_statistic_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
