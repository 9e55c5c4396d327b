"""Toxicity scoring by k-nearest-neighbour voting, using exact TF-IDF cosine similarity.

Only a few percent of a text's words make it toxic, so neighbours over the full vocabulary would
merely share its topic and language. The vectors therefore have one term per stem that discriminates
the toxic examples, and one pooled term for the rest of the text. With many stems, some appear
discriminative by chance, so each is weighted by the strength of its evidence.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    broadcast,
    col,
    exp,
    explode,
    get,
    lit,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from wickwork.llm.block_max import BlockMaxIndex, Vector
from wickwork.llm.frames import select_id_and_text, settle, share
from wickwork.llm.stems import select_discriminative_stems, stem_counts

# The pooled term has a low weight, so it separates texts only where their stems do not.
POOLED_WEIGHT = 0.25
# Each neighbour's vote is weighted by 1 / (cosine distance + _DISTANCE_OFFSET).
_DISTANCE_OFFSET = 0.05

_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "toxic": pa.int32(), "cosine": pa.float64()}
)
_KNN_VOTE_TYPE = pa.struct(
    {"vote": pa.float64(), "neighbours": pa.list_(_NEIGHBOUR_TYPE)}
)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 9,
    max_examples: int = 40_000,
) -> DataFrame:
    """Score each document's `text` against the examples labelled in `labels` (`doc_id`, `toxic`).

    Returns `doc_id`, `score` (the calibrated probability of label 1) and, as evidence, `vote` (the
    toxic share of the distance-weighted votes), the voting `neighbours` and the matched `stems`.
    Examples are deduplicated by text and label, keeping the lowest id. At most `max_examples` are
    sampled by text hash, which bounds the size of the broadcast index. Every discriminative stem
    in the sample becomes a term. Document frequencies are computed over all documents.

    Examples with equal vectors share their neighbour slots, and other ties are broken by vector,
    never by id. Null text is treated as empty and scores like any text without stems; long texts
    are not truncated. Null labels are ignored, and conflicting labels for a document resolve to 1.
    Without examples all scores are 0. Each input row yields one output row, including duplicates
    and rows with a null id. Empty input returns no rows. Other columns are ignored.
    """
    texts = select_id_and_text(docs).withColumn("digest", xxhash64("text"))
    sample = settle(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max((col("toxic").cast("int") > 0).cast("int")).alias("label"))
        .join(texts.drop("text"), "doc_id")
        .groupBy("digest", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .orderBy("digest", "label")
        .limit(max_examples)
    )

    def join_sample(df: DataFrame) -> DataFrame:
        join_keys = ["doc_id", "digest"]
        return df.join(broadcast(sample), join_keys).dropDuplicates(join_keys)

    stems = select_discriminative_stems(join_sample(texts))
    counts = stem_counts(col("text"), list(stems))
    term_counts = settle(texts.select("doc_id", "digest", counts.alias("counts")))
    examples = join_sample(term_counts)
    weights = _term_weights(term_counts, list(stems.values()))
    knn_index = _KnnIndex(examples.toArrow().to_pylist(), weights, neighbours)
    broadcast_index = share(docs, knn_index)

    leave_one_out_votes = examples.select(
        _knn_vote(broadcast_index, col("label"))["vote"], "label"
    ).toArrow()
    score = _calibrated_probability(
        *(column.to_numpy() for column in leave_one_out_votes.columns)
    )
    display_stems = [
        stem.strip() if stem.endswith(" ") else f"{stem.strip()}*" for stem in stems
    ]
    stem_lookup = lit(display_stems).cast("array<string>")
    matched_stems = array_compact(
        transform("counts.terms", lambda term: get(stem_lookup, term))
    )
    # Repartition: the vectors are so small that scan partitions would hold far too many queries.
    queries = term_counts.repartition(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return queries.withColumn(
        "ballot", _knn_vote(broadcast_index, lit(None).cast("int"))
    ).select("doc_id", score.alias("score"), "ballot.*", matched_stems.alias("stems"))


def tf_idf(
    terms: Sequence[int], counts: Sequence[int], weights: Sequence[float]
) -> Vector:
    """Return the L2-normalised TF-IDF vector, using logarithmic term frequencies."""
    raw = [(1 + math.log(count)) * weights[term] for term, count in zip(terms, counts)]
    norm = math.hypot(*raw)
    return {term: value / norm for term, value in zip(terms, raw)}


def fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the logistic slope and intercept that map votes to probabilities, by Newton's method."""
    num_toxic = labels.sum()
    targets = np.where(
        labels == 1,
        (num_toxic + 1) / (num_toxic + 2),
        1 / (len(labels) - num_toxic + 2),
    )
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-inputs @ coefs))
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        coefs += step / max(1, np.abs(step).max())
    if coefs[0] <= 0:
        return 0.0, math.log(targets.mean() / (1 - targets.mean()))
    return float(coefs[0]), float(coefs[1])


class _ExampleGroup(NamedTuple):
    """Count and lowest id, per label, of the examples that share a vector."""

    sizes: tuple[int, int]
    ids: tuple[int | None, int | None]


class _KnnIndex:
    """Block-max index of the labelled examples, with one entry per distinct vector."""

    def __init__(self, examples: list[dict], weights: list[float], num_neighbours: int):
        self._weights = weights
        self._seats = num_neighbours
        ids_by_vector = defaultdict(lambda: ([], []))
        for example in examples:
            ids_by_vector[self.vector(example["counts"])][example["label"]].append(
                example["doc_id"]
            )
        vectors = sorted(ids_by_vector, key=lambda pairs: list(zip(*pairs)))
        self._index = BlockMaxIndex(list(map(dict, vectors)))
        self._benches = [
            _ExampleGroup(
                tuple(map(len, ids_by_label)),
                tuple(min(ids, default=None) for ids in ids_by_label),
            )
            for ids_by_label in map(ids_by_vector.get, vectors)
        ]

    def vector(self, term_counts: dict) -> tuple[tuple[int, float], ...]:
        """Convert a text's `terms` and `counts` to (term, TF-IDF weight) pairs."""
        return tuple(tf_idf(**term_counts, weights=self._weights).items())

    def ballot(self, vector: tuple, held_out_label: int | None) -> tuple:
        """Return the toxic vote share and the neighbours that contributed to it.

        For a leave-one-out vote on an indexed example, pass its label as `held_out_label`.
        """
        nearest = self._index.nearest(dict(vector), self._seats + 1)
        remaining = self._seats
        votes = [0.0, 0.0]
        neighbours = []
        for rank, (row, cosine) in enumerate(nearest):
            sizes, ids = self._benches[row]
            sizes = [
                size - (rank == 0 and label == held_out_label)
                for label, size in enumerate(sizes)
            ]
            num_selected = min(remaining, sum(sizes))
            remaining = remaining - num_selected
            weight = num_selected / (1 - cosine + _DISTANCE_OFFSET)
            for label in (0, 1):
                if num_selected and sizes[label]:
                    votes[label] += weight * sizes[label] / sum(sizes)
                    neighbours.append((ids[label], label, cosine))
        return votes[1] / sum(votes) if neighbours else 0.0, neighbours


def _term_weights(term_counts: DataFrame, strengths: Sequence[float]) -> list[float]:
    """Return the weight of each stem, followed by the weight of the pooled term.

    A stem's weight is its smoothed IDF times the square root of its relative strength.
    """
    doc_freqs = dict(
        term_counts.select(explode("counts.terms")).groupBy("col").count().collect()
    )
    num_docs = doc_freqs.get(len(strengths), 0)
    max_strength = max(strengths, default=0)
    weights = (
        (1 + math.log((1 + num_docs) / (1 + doc_freqs.get(term, 0))))
        * math.sqrt(strength / max_strength)
        for term, strength in enumerate(strengths)
    )
    return [*weights, POOLED_WEIGHT]


def _knn_vote(knn_index: Broadcast, held_out_label: Column) -> Column:
    def compute_votes(term_counts: pa.Array, labels: pa.Array) -> pa.Array:
        # Cache the votes: most texts have no stems and therefore share the same vector.
        cached_vote = cache(knn_index.value.ballot)
        vectors = map(knn_index.value.vector, term_counts.to_pylist())
        return pa.array(
            list(map(cached_vote, vectors, labels.to_pylist())), _KNN_VOTE_TYPE
        )

    return arrow_udf(compute_votes, from_arrow_type(_KNN_VOTE_TYPE))(
        "counts", held_out_label
    )


def _calibrated_probability(votes: np.ndarray, labels: np.ndarray) -> Column:
    if not len(votes):
        return lit(0.0)
    slope, intercept = fit_platt_scaling(votes, labels)
    return 1 / (1 + exp(-slope * col("ballot.vote") - intercept))
