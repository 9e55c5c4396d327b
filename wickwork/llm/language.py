"""Language identification by minimum cross-entropy under character n-gram models, with rejection."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    desc,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from wickwork.llm.frames import apply_in_blocks, let, settle, share, with_fields
from wickwork.llm.kneser_ney import CharacterModel, cross_entropies, fit_models

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 50
_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-10, 7)]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration parameters."""

    models: Mapping[str, CharacterModel]
    order: int
    # Inverse softmax temperature: how fast confidence grows with the cross-entropy margin.
    sharpness: float = 1.0
    # Per-language rejection thresholds on cross-entropy, in bits per character.
    limits: Mapping[str, float] = field(default_factory=dict)

    def identify(self, docs: DataFrame, min_score: float = 0.6) -> DataFrame:
        """Add `lang_pred`, the language in which each `text` has the lowest `cross_entropy`.

        `score` is the calibrated probability of that language among the known ones. A text is
        `rejected` if its score is below `min_score` or its cross-entropy exceeds the language's
        threshold, as is typical of unknown languages. Ties go to the language that sorts first.

        Texts that are null or contain no letters are labelled `und`, scored 0 and rejected, as are
        all texts if there are no models. Rows are scored independently and without truncation, so
        duplicates get identical results and empty input gives empty output. Other columns pass
        through, including nulls, unless their names collide with an output column.
        """
        languages = lit(list(self.models)).cast("array<string>")
        thresholds = lit([self.limits.get(lang, float("inf")) for lang in self.models])

        def predict(stats: Column) -> Column:
            min_entropy = when(stats["characters"] > 0, array_min(stats["entropies"]))
            best_idx = (array_position(stats["entropies"], min_entropy) - 1).cast("int")
            log_probs = _log_probabilities(stats, lit(self.sharpness))
            score = coalesce(exp(get(log_probs, best_idx)), lit(0.0))
            accepted = (score >= min_score) & (min_entropy <= get(thresholds, best_idx))
            return struct(
                coalesce(get(languages, best_idx), lit(UNDETERMINED)).alias(
                    "lang_pred"
                ),
                score.alias("score"),
                min_entropy.alias("cross_entropy"),
                coalesce(~accepted, lit(True)).alias("rejected"),
            )

        return with_fields(docs, let(_score_texts(self, docs), predict))


def fit_identifier(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 4_000_000,
    reject_rate: float = 0.01,
) -> LanguageIdentifier:
    """Fit an identifier on rows with a non-null `lang` and at least one letter in `text`.

    `max_grams` caps the total n-grams across all models, which bounds the broadcast size. For each
    language with enough distinct texts, 10% are held out to calibrate the scores and choose a
    threshold that `reject_rate` of them exceed. Duplicate texts always land in the same split.
    """
    texts = docs.select("lang", "text").dropna().filter(col("text").rlike(r"\p{L}"))
    text_hash = xxhash64("text")
    counts = texts.groupBy("lang").agg(approx_count_distinct(text_hash))
    counts = dict(counts.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    eligible = [
        lang for lang, count in counts.items() if count >= _MIN_CALIBRATION_TEXTS
    ]
    is_holdout = col("lang").isin(eligible) & (
        pmod(text_hash, lit(_CALIBRATION_FOLDS)) == 0
    )

    models = fit_models(
        texts.filter(~is_holdout), order, max_grams // (order * max(len(counts), 1))
    )
    identifier = LanguageIdentifier(models, order)
    return (
        _calibrate(identifier, texts.filter(is_holdout), reject_rate)
        if eligible
        else identifier
    )


def _calibrate(
    identifier: LanguageIdentifier, texts: DataFrame, reject_rate: float
) -> LanguageIdentifier:
    label_idx = (array_position(lit(list(identifier.models)), col("lang")) - 1).cast(
        "int"
    )
    scored_df = settle(
        texts.select("lang", _score_texts(identifier, texts).alias("measured"))
    )
    limit = percentile_approx(get("measured.entropies", label_idx), 1 - reject_rate)
    limits = dict(scored_df.groupBy("lang").agg(limit).collect())

    # As in Platt scaling, bound the probabilities according to the holdout size.
    # Otherwise a perfectly classified holdout set would favour unbounded sharpness.
    epsilon = 1 / (scored_df.count() + 2)
    label_prob = least(exp(get("chances", label_idx)), lit(1 - epsilon))
    log_likelihood = F.round(avg(log(greatest(label_prob, lit(epsilon)))), 9)
    best = (
        scored_df.withColumn("sharpness", explode(lit(_SHARPNESS_GRID)))
        .withColumn("chances", _log_probabilities(col("measured"), col("sharpness")))
        .groupBy("sharpness")
        .agg(log_likelihood.alias("likelihood"))
        .orderBy(desc("likelihood"), "sharpness")
        .first()
    )
    return (
        replace(identifier, sharpness=best["sharpness"], limits=limits)
        if best
        else identifier
    )


def _score_texts(identifier: LanguageIdentifier, docs: DataFrame) -> Column:
    """Return the number of scored `characters` in `text` and its `entropies` in language order."""
    broadcast_models = share(docs, list(identifier.models.values()))
    order = identifier.order

    def score_batch(texts: pa.Array) -> tuple:
        char_counts, entropies = cross_entropies(texts, broadcast_models.value, order)
        return char_counts, entropies.tolist()

    return apply_in_blocks(
        score_batch, "characters long, entropies array<double>", col("text")
    )


def _log_probabilities(stats: Column, sharpness: Column) -> Column:
    """Compute log-softmax over languages. Logits scale with sqrt(length), as noise decreases."""
    entropies = stats["entropies"]
    scale = sharpness * sqrt(stats["characters"])

    def log_softmax(logits: Column) -> Column:
        log_sum_exp = log(_array_sum(transform(logits, lambda logit: exp(logit))))
        return let(
            log_sum_exp,
            lambda log_sum: transform(logits, lambda logit: logit - log_sum),
        )

    def compute_logits(min_entropy: Column) -> Column:
        return transform(entropies, lambda entropy: scale * (min_entropy - entropy))

    return let(let(array_min(entropies), compute_logits), log_softmax)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
