"""Interpolated Kneser-Ney character models, trained in Spark and scored from sorted hash arrays."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    floor,
    left,
    length,
    lit,
    log2,
    right,
    substr,
    when,
)

from wickwork.llm.frames import iter_block_slices, settle
from wickwork.llm.words import BASE, SortedHashes, factorize, run_starts

# Approximate alphabet size, which sets the uniform base probability of unseen characters.
_ALPHABET_SIZE = 2**16
# Prune by log-scale count buckets to keep the histogram small. Counts up to 7 each get a bucket.
_BANDS_PER_DOUBLING = 4
_CHARACTERS_AT_ONCE = 3_000_000


class CharacterModel:
    """A character n-gram model where P(c | h) = share(hc) + backoff(h) * P(c | h[1:])."""

    def __init__(self, estimates: pa.Table):
        ngrams = estimates["gram"].to_pylist()
        self._shares = _build_hash_lookup(ngrams, estimates["share"].to_numpy())
        self._backoffs = _build_hash_lookup(
            [ngram[:-1] for ngram in ngrams], estimates["backoff"].to_numpy()
        )

    def bits(
        self, hashes_by_order: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return per-character surprisal in bits from context and n-gram hashes, unigrams first."""
        probabilities = np.full(len(hashes_by_order[0][0]), 1 / _ALPHABET_SIZE)
        for contexts, ngrams in hashes_by_order:
            rows, lookup_idx = self._backoffs[0].find(contexts)
            probabilities[rows] *= self._backoffs[1][lookup_idx]
            rows, lookup_idx = self._shares[0].find(ngrams)
            probabilities[rows] += self._shares[1][lookup_idx]
        return -np.log2(probabilities)


def fit_models(
    texts: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel]:
    """Fit one model per `lang` on all its `text`, with at most `max_grams` n-grams per order."""
    if order < 2:
        raise ValueError(f"a Kneser-Ney model has an order of 2 or more, not {order}")
    table = estimate_ngram_probabilities(texts, order, max_grams).toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    return {
        lang: CharacterModel(table.filter(pc.field("lang") == lang))
        for lang in languages
    }


def estimate_ngram_probabilities(
    texts: DataFrame, order: int, max_grams: int
) -> DataFrame:
    """Estimate the discounted probability (`share`) and context `backoff` per `lang` and `gram`.

    If an order exceeds `max_grams`, its rarest n-grams are pruned and their probability mass moves
    to the backoff weights, so that every distribution still sums to one.
    """
    counts = settle(_count_ngrams(texts, order))
    n, num_ngrams = col("n"), col("grams")
    order_window = Window.partitionBy("lang", "size")
    singletons, doubletons = (
        F.sum(when(n == k, num_ngrams).otherwise(0)).over(order_window) for k in (1, 2)
    )
    cutoffs = (
        counts.groupBy("lang", "size", floor(_BANDS_PER_DOUBLING * log2(n)))
        .agg(F.min(n).alias("n"), count("*").alias("grams"))
        .withColumn("discount", (singletons + 1) / (singletons + 2 * doubletons + 2))
        .withColumn("as_common", F.sum(num_ngrams).over(order_window.orderBy(n.desc())))
        .filter(col("as_common") <= max_grams)
        .groupBy("lang", "size")
        .agg(F.min(n).alias("least"), F.max("discount").alias("discount"))
    )
    context_window = Window.partitionBy("lang", left("gram", col("size") - 1))
    discounted = when(n >= col("least"), n - col("discount"))
    total = F.sum(n).over(context_window)
    return (
        counts.join(broadcast(cutoffs), ["lang", "size"])
        .withColumns(
            {
                "share": discounted / total,
                "backoff": 1 - F.sum(discounted).over(context_window) / total,
            }
        )
        .select("lang", "gram", "share", "backoff")
        .dropna()
    )


def cross_entropies(
    texts: pa.Array, models: Sequence[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's scored character count and its bits per character under each model."""
    lengths = np.zeros(len(texts), np.int64)
    entropies = np.zeros((len(texts), len(models)))
    for text_idx, codes, ngrams in _iter_ngrams(texts, order):
        hashes = [
            (_polynomial_hash(ngrams[:, -n:-1]), _polynomial_hash(ngrams[:, -n:]))
            for n in range(1, order + 1)
        ]
        starts = np.flatnonzero(run_starts(text_idx))
        lengths[text_idx[starts]] += np.diff(starts, append=len(text_idx))
        for model_idx, model in enumerate(models):
            entropies[text_idx[starts], model_idx] += np.add.reduceat(
                model.bits(hashes)[codes], starts
            )
    return lengths, entropies / np.maximum(lengths, 1)[:, None]


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest-order n-grams and continuation counts for lower orders."""
    highest_order_counts = settle(
        texts.select("lang", "text")
        .mapInArrow(
            partial(_count_block_ngrams, order=order),
            "lang string, gram string, n long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    suffixes = array(*(right("gram", lit(size)) for size in range(2, order + 1)))
    continuation_counts = (
        highest_order_counts.select("lang", explode(suffixes).alias("ending"))
        .distinct()
        .groupBy("lang", substr("ending", lit(2)).alias("gram"))
        .agg(count("*").alias("n"))
    )
    return highest_order_counts.unionByName(continuation_counts).withColumn(
        "size", length("gram")
    )


def _count_block_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for _, codes, ngrams in _iter_ngrams(texts, order):
                ngram_strings = pa.array(ngrams.view(f"<U{order}").ravel(), pa.string())
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngram_strings,
                        "n": np.bincount(codes),
                    }
                )


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield dictionary-encoded n-grams in chunks of (text indices, codes, distinct n-grams).

    Each character has a text index and the code of the n-gram that ends at it. Texts are
    normalized to lowercase words, each followed by a space.
    """
    for block in iter_block_slices(texts):
        normalized = _normalize_texts(texts[block])
        padded = " " * (order - 1) + (" " * order).join(normalized.to_pylist()) + " "
        windows = sliding_window_view(
            np.frombuffer(padded.encode("utf-32-le"), "<u4"), order
        )
        sizes = pc.utf8_length(normalized).to_numpy() + order
        text_idx = np.repeat(np.arange(block.start, block.stop, dtype=np.int32), sizes)
        for start in range(0, len(windows), _CHARACTERS_AT_ONCE):
            chunk = windows[start : start + _CHARACTERS_AT_ONCE]
            # Skip n-grams that end in two spaces, which are padding between texts.
            positions = np.flatnonzero(
                (chunk[:, -1] != ord(" ")) | (chunk[:, -2] != ord(" "))
            )
            codes, unique_idx = factorize(_polynomial_hash(chunk)[positions])
            yield text_idx[start + positions], codes, chunk[positions[unique_idx]]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    return pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), pc.ascii_trim(normalized, " "), ""
    )


def _polynomial_hash(code_points: np.ndarray) -> np.ndarray:
    """Return a polynomial hash of each row. Trailing zero padding does not affect the hash."""
    hashes = np.zeros(len(code_points), np.uint64)
    for column in code_points.T[::-1]:
        hashes += column
        hashes *= np.uint64(BASE)
    return hashes


def _build_hash_lookup(
    ngrams: list[str], values: np.ndarray
) -> tuple[SortedHashes, np.ndarray]:
    code_points = np.array(ngrams).view("<u4").reshape(len(ngrams), -1)
    hashes, rows = np.unique(_polynomial_hash(code_points), return_index=True)
    return SortedHashes(hashes), values[rows]
