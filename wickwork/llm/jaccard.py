"""An exact Jaccard self-join on word shingles, with prefix filtering under several orderings.

Two sets can reach the threshold only if their prefixes share a shingle under every global
ordering of the shingles. The join applies this filter under successive orderings:

1. Singleton shingles (those in only one document) from a sample of the hash range first. A prefix
   of only singletons cannot match, which prunes most documents while counting only that sample.
2. Ascending document frequency, among the remaining distinct sets. Sets whose prefixes share a
   shingle are assigned the same leader, which serves as their blocking key.
3. Additional orderings within each leader's group. Only pairs that pass them all are verified.

A large group is partitioned into tiles of bounded size. Members are compared within their own tile
first, and across tiles only if they are not yet connected to the group's largest component.
"""

import hashlib
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wickwork.llm.frames import apply_in_blocks, select_id_and_text, join_by_id, settle
from wickwork.llm.jaccard_tiles import LINK_SCHEMA, prefix_length, find_tile_links
from wickwork.llm.words import (
    RollingHash,
    mix64,
    ragged_indices,
    run_starts,
    split_words,
)
from wickwork.operators.components import connected_components
from wickwork.operators.skew import salted_join, skew_aware_join
from wickwork.sinks.folders import delete_materialized

SETS_PER_TILE = 128
_SHINGLES_PER_TILE = 500_000
# Cross-tile comparison replicates each set to many tiles, so use fewer, larger tiles for it.
_CROSS_TILE_FACTOR = 8
_TILES_PER_BUCKET = 1_000
# Fraction of the hash range sampled by the first filter, as a multiple of the prefix fraction.
_SLICE_MARGIN = Fraction(7, 4)


class SimilarityJoinResult(NamedTuple):
    """The result of `jaccard_join`.

    `groups` has `doc_id`, `n_shingles` and `component_id`, the minimum id in the component.
    `links` has `doc_id`, `other_id` and `jaccard`. Documents with identical sets link to their
    representative, the one with the lowest id, and representatives link to each other.
    """

    groups: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = SETS_PER_TILE,
    all_links: bool = False,
) -> SimilarityJoinResult:
    """Group the documents that are connected by a Jaccard similarity of `threshold` or more.

    Each document becomes a set of `shingle_words`-word shingles, with A-Z lowercased. A shorter
    text is a single shingle, and long texts are not truncated. The threshold is inclusive and is
    compared in integer arithmetic. `tile_sets` bounds the work per task, not the result.
    The returned links are enough to connect each group. With `all_links`, every link between
    distinct sets is returned, which is quadratic in the size of a near-duplicate group. `groups`
    then also has `n_links`, the number of other similar documents, including exact duplicates.

    `groups` has one row per input row, so empty input returns no rows. A null or wordless text has
    no links. Neither does a row with a null id, whose `component_id` is null. Rows with the same
    `doc_id` are treated as one document. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    sets = settle(
        _prefilter_sets(select_id_and_text(docs), shingle_words, min_similarity)
    )
    candidates = sets.filter(col("doc_id").isNotNull() & col("fingerprint").isNotNull())
    distinct_sets = settle(
        candidates.groupBy("fingerprint", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("shingles").alias("shingles"),
        )
    )
    records = _sort_shingles_by_frequency(distinct_sets, min_similarity)
    leader_assignments = settle(_assign_leaders(records, min_similarity))
    links, roots = _find_connected_components(
        records, leader_assignments, min_similarity, tile_sets, all_links
    )

    representatives = _with_component(
        distinct_sets.select("fingerprint", "copies", "doc_id"), roots
    )
    doc_to_representative = skew_aware_join(
        candidates.select("doc_id", "fingerprint"),
        settle(representatives.withColumnRenamed("doc_id", "other_id")),
        "fingerprint",
        weight="copies",
        identity="doc_id",
    )
    components = doc_to_representative.groupBy("doc_id").agg(
        F.min("component").alias("component")
    )
    groups = join_by_id(sets.select("doc_id", "n_shingles"), components).select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )
    if all_links:
        groups = join_by_id(groups, _count_links(doc_to_representative, links)).fillna(
            0, "n_links"
        )
    duplicate_links = doc_to_representative.filter("doc_id != other_id").select(
        "doc_id", "other_id", lit(1.0)
    )
    result = SimilarityJoinResult(
        settle(groups), settle(links.drop("root").union(duplicate_links).distinct())
    )
    delete_materialized(sets, distinct_sets, records, leader_assignments)
    return result


def _prefilter_sets(texts: DataFrame, size: int, least: Fraction) -> DataFrame:
    """Compute `n_shingles` for every row, plus `shingles` and `fingerprint` for candidates."""
    max_hash = np.uint64(min(_SLICE_MARGIN * (1 - least), 1) * (2**64 - 1) // 1)
    sampled = apply_in_blocks(
        partial(_sample_shingles, size=size, top=max_hash),
        "shingles array<long>",
        col("text"),
    )
    singleton_counts = (
        texts.filter(col("doc_id").isNotNull())
        .select("doc_id", explode(sampled["shingles"]).alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    set_struct = apply_in_blocks(
        partial(_describe, size=size, least=least),
        "n_shingles long, fingerprint binary, shingles array<long>",
        col("text"),
        coalesce("private", lit(0)),
    )
    return (
        join_by_id(texts, singleton_counts)
        .withColumn("set", set_struct)
        .select("doc_id", "set.*")
    )


def _sort_shingles_by_frequency(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return the remaining candidate sets, with `shared` shingles in ascending frequency order.

    Singleton shingles sort first in every ordering and never overlap, so they are dropped.
    `prefix` is the number of shared shingles in a set's prefix.
    """
    postings = sets.select("doc_id", "n_shingles", explode("shingles").alias("shingle"))
    frequencies = settle(
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    sorted_shingles = sort_array(collect_list(struct("holders", "shingle")))["shingle"]
    min_overlap = _ceil_div(col("n_shingles") * least.numerator, least.denominator)
    records = settle(
        skew_aware_join(
            postings, frequencies, "shingle", weight="holders", identity="doc_id"
        )
        .filter(col("holders").isNotNull())
        .groupBy("doc_id", "n_shingles")
        .agg(sorted_shingles.alias("shared"))
        .withColumn("n_shared", F.size("shared"))
        .withColumn("prefix", (col("n_shared") - min_overlap + 1).cast("int"))
        .filter("prefix > 0")
    )
    delete_materialized(frequencies)
    return records


def _assign_leaders(records: DataFrame, least: Fraction) -> DataFrame:
    """Assign each set to the leaders of its prefix shingles, so similar sets share a leader.

    A shingle's leader is the set in its posting list with the lowest fraction of singleton
    shingles. In a near-duplicate group, that is the set closest to all the others.
    """
    postings = records.select(
        "doc_id",
        "n_shingles",
        "n_shared",
        posexplode(F.slice("shared", 1, col("prefix"))).alias("position", "shingle"),
    )
    leader_sort_key = struct(-col("n_shared") / col("n_shingles"), "doc_id")
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("n_shingles").alias("smallest"),
        min_by("doc_id", leader_sort_key).alias("leader"),
    )
    # Positional filter: the required overlap must fit from a pair's first common shingle onward.
    max_overlap = (col("n_shared") - col("position")).cast("long")
    min_combined_size = col("n_shingles") + col("smallest")
    return (
        skew_aware_join(
            postings,
            settle(shingle_stats.filter("holders > 1")),
            "shingle",
            "holders",
            "doc_id",
        )
        .filter(
            max_overlap * (least.numerator + least.denominator)
            >= min_combined_size * least.numerator
        )
        .select("leader", "doc_id", "n_shared")
        .distinct()
    )


def _find_connected_components(
    records: DataFrame,
    leader_assignments: DataFrame,
    least: Fraction,
    tile_sets: int,
    all_links: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return links that span the components, and the `root` of each linked non-root `node`."""

    def verify_tiles(tile_assignments: DataFrame) -> DataFrame:
        salt = _ceil_div(col("high") + 1, _TILES_PER_BUCKET)
        tiles = salted_join(tile_assignments, records, "doc_id", salt).groupBy(
            "leader", "low", "high"
        )
        tile_links = tiles.applyInArrow(
            lambda tile: find_tile_links(tile, least, all_links), LINK_SCHEMA
        )
        return settle(tile_links)

    def tile_load(sets_per_tile: int) -> Column:
        """Return a set's load in shingles, at least 1 / `sets_per_tile` of a tile's capacity."""
        return (
            greatest("n_shared", lit(_SHINGLES_PER_TILE // sets_per_tile))
            .cast("long")
            .alias("load")
        )

    def to_edges(links: DataFrame) -> DataFrame:
        endpoints = "doc_id", "root"
        return links.select(
            greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
        )

    num_chunks = _ceil_div(F.sum(tile_load(tile_sets)), _SHINGLES_PER_TILE).alias(
        "chunks"
    )
    group_stats = leader_assignments.groupBy("leader").agg(
        count("*").alias("members"), num_chunks
    )
    members = settle(
        skew_aware_join(
            leader_assignments,
            group_stats,
            "leader",
            weight="members",
            identity="doc_id",
        )
    )
    links = verify_tiles(_assign_primary_tiles(members))
    roots = connected_components(to_edges(links).distinct())

    cross_tile_load = tile_load(_CROSS_TILE_FACTOR * tile_sets)
    multi_tile_members = members.filter("chunks > 1").select(
        "leader", "doc_id", cross_tile_load
    )
    if multi_tile_members.isEmpty():
        return links, roots
    known_roots = roots.limit(0) if all_links else roots
    cross_links = verify_tiles(
        _assign_cross_tiles(settle(_with_component(multi_tile_members, known_roots)))
    )
    if cross_links.isEmpty():
        return links, roots
    return links.union(cross_links), connected_components(
        roots.unionByName(to_edges(cross_links)).distinct()
    )


def _assign_primary_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group's members into tiles, replicating the leader to every tile."""
    chunk = pmod(xxhash64("doc_id"), "chunks").alias("chunk")
    member_and_leader = explode(array("doc_id", "leader")).alias("doc_id")
    assigned = members.select("leader", chunk, member_and_leader).distinct()
    return assigned.withColumns(
        {"low": assigned.chunk, "high": assigned.chunk, "component": assigned.doc_id}
    )


def _assign_cross_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair members outside a group's largest component with all other members."""
    component_stats = members.groupBy("leader", "component").agg(
        count("*").alias("members"), F.sum("load").alias("load")
    )
    group_stats = component_stats.groupBy("leader").agg(
        F.sum("members").alias("members"),
        max_by("component", struct("load", "component")).alias("bulk"),
        _ceil_div(F.max("load"), _SHINGLES_PER_TILE).alias("bulk_chunks"),
        _ceil_div(F.sum("load") - F.max("load"), _SHINGLES_PER_TILE).alias(
            "stray_chunks"
        ),
    )
    minor_chunks = col("stray_chunks")
    main_chunks = col("bulk_chunks")
    id_hash = xxhash64("doc_id")
    is_minor = col("component") != col("bulk")
    chunk = when(is_minor, pmod(id_hash, minor_chunks)).otherwise(
        minor_chunks + pmod(id_hash, main_chunks)
    )
    paired_chunks = sequence(
        lit(0), when(is_minor, minor_chunks + main_chunks).otherwise(minor_chunks) - 1
    )
    return (
        skew_aware_join(
            members, group_stats, "leader", weight="members", identity="doc_id"
        )
        .filter(minor_chunks > 0)
        .select(
            "leader",
            "doc_id",
            "component",
            chunk.alias("chunk"),
            explode(paired_chunks),
        )
        .withColumns({"low": F.least("chunk", "col"), "high": greatest("chunk", "col")})
        .drop("col")
    )


def _count_links(doc_to_representative: DataFrame, links: DataFrame) -> DataFrame:
    """Compute `n_links` per document from set-level links, without enumerating duplicate pairs."""
    members, pairs = (
        df.select("doc_id", "other_id").distinct()
        for df in (doc_to_representative, links)
    )
    self_loops = members.filter("doc_id = other_id")
    edges = pairs.union(pairs.select("other_id", "doc_id")).union(self_loops)
    doc_counts = members.groupBy("other_id").agg(count("*").alias("copies"))
    degrees = edges.groupBy("other_id").agg(count("*").alias("degree"))
    set_stats = settle(doc_counts.join(degrees, "other_id"))
    set_link_counts = (
        skew_aware_join(
            edges, set_stats, "other_id", weight="degree", identity="doc_id"
        )
        .groupBy(col("doc_id").alias("other_id"))
        .agg((F.sum("copies") - 1).alias("n_links"))
        .join(set_stats, "other_id")
    )
    doc_link_counts = skew_aware_join(
        members, settle(set_link_counts), "other_id", weight="copies", identity="doc_id"
    )
    return doc_link_counts.groupBy("doc_id").agg(F.max("n_links").alias("n_links"))


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _ceil_div(value: Column, divisor: int) -> Column:
    return call_function("div", value + (divisor - 1), lit(divisor))


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = split_words(texts)
    words = words._replace(data=words.data.lower())
    lengths = np.minimum(words.counts(), size)
    text_idx, start = ragged_indices(
        np.where(lengths > 0, words.counts() - lengths + 1, 0)
    )
    hashes = mix64(
        RollingHash(words.hashes()).of(
            words.bounds[text_idx] + start, lengths[text_idx]
        )
    )
    sorted_hashes = map(
        np.sort, np.split(hashes, np.searchsorted(text_idx, np.arange(1, len(texts))))
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def _sample_shingles(texts: pa.Array, size: int, top: np.uint64) -> tuple:
    return (
        [
            shingles[shingles <= top].view(np.int64)
            for shingles in _shingle_sets(texts, size)
        ],
    )


def _describe(texts: pa.Array, private: pa.Array, size: int, least: Fraction) -> tuple:
    sets = _shingle_sets(texts, size)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    fingerprints = [None] * len(sets)
    candidate_sets = [None] * len(sets)
    for row in np.flatnonzero(
        (sizes > 0) & (private.to_numpy() < prefix_length(sizes, least))
    ):
        fingerprints[row] = hashlib.blake2b(sets[row], digest_size=16).digest()
        candidate_sets[row] = sets[row].view(np.int64)
    return sizes, fingerprints, candidate_sets
