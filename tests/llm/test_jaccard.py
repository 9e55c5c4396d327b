"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    make_documents,
    apply_random_edits,
    collect_sorted,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from wickwork.llm.jaccard import jaccard_join
from wickwork.llm.jaccard_tiles import find_candidates


def shingles(text: str | None, size: int) -> set:
    words = WORD.findall((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_components(sets: list[set], least: Fraction) -> list[int]:
    labels = list(range(len(sets)))
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= least * (len(left) + len(right) - overlap):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def make_mixed_corpus() -> list[str | None]:
    rng = random.Random(2)
    base = prose(1, 150)
    long_text = prose(2, 20_000)
    edit_chain = [prose(3, 120)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 1))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(base, seed, seed % 5) for seed in range(120)),
        *(f"{base} {prose(seed, seed)}" for seed in range(10, 60)),
        *(" ".join(rng.choices("abAé", k=rng.randrange(1, 14))) for _ in range(120)),
        *edit_chain,
        *(
            long_text,
            apply_random_edits(long_text, 1, 90),
            long_text[:60_000],
            base.upper(),
            "É a",
            "é a",
        ),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("size", "threshold", "tile_sets"), [(4, 0.85, 128), (5, 0.8, 1), (2, 0.4, 2)]
)
def test_groups_match_brute_force_and_links_are_valid(
    spark, size, threshold, tile_sets
):
    texts = make_mixed_corpus()
    sets = [shingles(text, size) for text in texts]
    expected = reference_components(sets, Fraction(str(threshold)))
    groups, links = jaccard_join(
        make_documents(spark, texts), size, threshold, tile_sets
    )
    assert [row[1:] for row in collect_sorted(groups)] == list(
        zip(map(len, sets), expected)
    )

    links = links.collect()
    for a, b, jaccard in links:
        assert jaccard == pytest.approx(len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        assert jaccard >= threshold
    linked_ids = {doc_id for link in links for doc_id in link[:2]}
    assert linked_ids == {
        doc_id for doc_id, label in enumerate(expected) if expected.count(label) > 1
    }


def test_all_links_returns_every_similar_pair_of_distinct_sets(spark):
    texts = [
        apply_random_edits(prose(1, 100), seed, 1 + seed % 3) + f" own{seed}"
        for seed in range(70)
    ]
    sets = [shingles(text, 5) for text in texts]
    links = jaccard_join(
        make_documents(spark, texts), tile_sets=2, all_links=True
    ).links.collect()
    pairs = combinations(enumerate(sets), 2)
    expected = [
        [a, b]
        for (a, left), (b, right) in pairs
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    assert (
        len(expected) > len(texts)
        and sorted(sorted(link[:2]) for link in links) == expected
    )


def test_n_links_counts_each_duplicate_once(spark):
    near_duplicates = [
        apply_random_edits(prose(1, 100), seed % 17, 1 + seed % 17 % 3)
        for seed in range(40)
    ]
    rows = list(
        enumerate(
            [*near_duplicates, *[prose(2, 50)] * 40, prose(3, 50), *EDGE_CASE_TEXTS]
        )
    )
    sets = [shingles(text, 5) for _, text in rows]
    expected = {
        doc_id: (
            sum(5 * len(left & right) >= 4 * len(left | right) for right in sets) - 1
            if left
            else 0
        )
        for doc_id, left in enumerate(sets)
    }
    docs = make_documents_with_ids(spark, [*rows, rows[0], (None, near_duplicates[0])])
    groups = jaccard_join(docs, all_links=True).groups
    assert dict(groups.select("doc_id", "n_links").collect()) == {**expected, None: 0}
    assert groups.count() == docs.count()


def test_handles_threshold_boundary_duplicates_null_ids_and_conflicting_columns(spark):
    def make_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    at_threshold = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (2, make_text("a", 17)),
    ]
    below_threshold = [
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
        (5, "alone"),
        (5, "alone"),
    ]
    docs = make_documents_with_ids(
        spark, [*at_threshold, *below_threshold, (None, make_text("a", 20))]
    )
    conflicting_df = with_conflicting_columns(
        docs, ["n_shingles", "component_id", "shingle", "private", "root"]
    )
    groups = collect_sorted(
        jaccard_join(conflicting_df, shingle_words=1, threshold=0.85).groups
    )
    assert [row.component_id for row in groups] == [None, 1, 1, 1, 3, 4, 5, 5]


def test_empty_input_returns_no_groups_or_links(spark):
    assert [df.collect() for df in jaccard_join(make_documents(spark, []))] == [[], []]


def test_additional_orderings_prune_pairs_sharing_only_their_rarest_shingle():
    sets = [np.array([0, *range(100 * i, 100 * i + 99)]) for i in range(1, 41)]
    candidate_masks = find_candidates(sets, [16] * len(sets))
    assert sum(mask.bit_count() - 1 for mask in candidate_masks) < 0.1 * 40 * 39
