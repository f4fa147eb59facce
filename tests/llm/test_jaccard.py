import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import as_multiset
from titlebook.llm import jaccard, queries, shingle_sets
from titlebook.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)

NEAR_DUPLICATES = [
    (doc_id, replace_random_words(generate_text(20, 150), doc_id, 1 + doc_id % 6))
    for doc_id in range(600)
]


def generate_overlapping_texts(seed, texts):
    """Generate short, small-vocabulary texts so many pairs fall on each side of any threshold."""
    rng = random.Random(seed)
    return [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(1, 9))))
        for doc_id in range(texts)
    ]


@settings(max_examples=200)
@given(st.lists(st.text("aAb é\x00\n", max_size=40), max_size=5), st.integers(1, 5))
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, size):
    hashes, offsets = shingle_sets.shingle([text.encode() for text in texts], size)
    hashed_shingles = [hashes[start:end].tolist() for start, end in pairwise(offsets)]
    raw_shingles = [brute_force.shingles(text, size) for text in texts]
    assert list(map(len, hashed_shingles)) == list(map(len, raw_shingles))
    assert [len({*a} & {*b}) for a, b in combinations(hashed_shingles, 2)] == [
        len(a & b) for a, b in combinations(raw_shingles, 2)
    ]


@pytest.mark.parametrize("direct_ranges", [1, 1000], ids=["relayed", "direct"])
def test_shingles_are_ranked_by_document_frequency_across_blocks(
    monkeypatch, direct_ranges
):
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(shingle_sets, "RANGE_BYTES", 2000)
    monkeypatch.setattr(shingle_sets, "MAX_DIRECT_RANGES", direct_ranges)
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(200)]
    doc_freq = Counter(word for _, text in rows for word in set(text.split()))
    texts = jaccard._prepare_texts(documents(rows * 2), "doc_id", "text")
    assert {
        row.first_id: [rank >> shingle_sets.HASH_BITS for rank in row.shared]
        for row in shingle_sets.build_ranked_sets(texts, words=1, percent=1).collect()
    } == {
        doc_id: sorted(
            filter(
                None, (doc_freq[word].bit_length() - 1 for word in set(text.split()))
            )
        )
        for doc_id, text in rows
    }


def test_groups_edge_case_rows_transitive_matches_and_pairs_at_threshold(
    no_broadcast, monkeypatch
):
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 40_000)
    monkeypatch.setattr(shingle_sets, "RANGE_BYTES", 90_000)
    chain_words = generate_text(10, 400).split()
    threshold_words = generate_text(11, 104).split()
    texts = [
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)],
        *[
            " ".join(words)
            for words in (threshold_words, threshold_words[:79], threshold_words[-78:])
        ],
        replace_random_words(generate_text(1, 30_000), seed=1, edits=100),
        generate_text(4, 30).upper().replace("É", "é").replace(" ", "\n"),
    ]
    rows = [*edge_case_rows(), *enumerate(texts, start=100)]
    actual = as_multiset(near_duplicate_groups(documents(rows)))
    assert actual == as_multiset(brute_force.near_duplicate_groups(rows))
    assert {
        (129, 96, 100),
        (131, 75, 130),
        (132, 74, 132),
        (None, 26, 134),
    } <= actual.keys()


def test_groups_are_complete_when_many_passes_are_needed(monkeypatch):
    monkeypatch.setattr(jaccard, "PIVOT_GROWTH", 4)
    rows = generate_overlapping_texts(seed=1, texts=400)
    groups_df = near_duplicate_groups(documents(rows), words=1, percent=60)
    assert as_multiset(groups_df) == as_multiset(
        brute_force.near_duplicate_groups(rows, size=1, percent=60)
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs whose overlap is computed in each pass."""
    counts, original_links = [], jaccard._links

    def links_spy(candidates, *args):
        counts.append(candidates.count())
        return original_links(candidates, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    return counts


def test_near_duplicates_with_original_need_linear_number_of_comparisons(compared):
    rows = [*NEAR_DUPLICATES, (600, generate_text(20, 150))]
    groups_df = near_duplicate_groups(documents(rows))
    assert as_multiset(groups_df) == as_multiset(
        brute_force.near_duplicate_groups(rows)
    )
    assert sum(compared) < 10 * len(rows)


def test_pairs_just_below_threshold_are_compared_exhaustively(compared):
    # Without the original, a tenth of the copies pass every filter but have almost no matches.
    groups_df = near_duplicate_groups(documents(NEAR_DUPLICATES))
    assert as_multiset(groups_df) == as_multiset(
        brute_force.near_duplicate_groups(NEAR_DUPLICATES)
    )
    assert sum(compared) < math.comb(len(NEAR_DUPLICATES), 2) / 5


def test_below_threshold_candidates_are_pruned_before_shuffling_shingle_sets(compared):
    original = generate_text(21, 400)
    edited_copies = [
        (doc_id, replace_random_words(original, doc_id, 8 + doc_id % 8))
        for doc_id in range(1, 800)
    ]
    rows = [(0, original), *edited_copies]
    groups_df = near_duplicate_groups(documents(rows))
    assert as_multiset(groups_df) == as_multiset(
        brute_force.near_duplicate_groups(rows)
    )
    assert sum(compared) < 2 * len(rows)


def test_matches_sets_with_different_bitmap_lengths(monkeypatch):
    monkeypatch.setattr(shingle_sets, "CACHED_TEXT_BYTES", 100)
    rows = [(size, " ".join(map(str, range(size)))) for size in (0, 95, 96, 128, 129)]
    assert as_multiset(similar_pairs(documents(rows), words=1)) == as_multiset(
        [(95, 96, 95, 96), (96, 128, 96, 128), (128, 129, 128, 129)]
    )


def test_returns_all_similar_pairs_with_intersection_and_union_sizes():
    rows = list(
        {
            text: (doc_id, text)
            for doc_id, text in reversed(generate_overlapping_texts(2, 150))
        }.values()
    )
    word_sets = sorted((doc_id, set(text.split())) for doc_id, text in rows)
    expected = [
        (left_id, right_id, len(left & right), len(left | right))
        for (left_id, left), (right_id, right) in combinations(word_sets, 2)
        if 2 * len(left & right) >= len(left | right)
    ]
    assert as_multiset(
        similar_pairs(documents(rows), words=1, percent=50)
    ) == as_multiset(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns():
    text = generate_text(30, 200)
    expected_rows = [
        (2, replace_random_words(text, 1, 1)),
        (7, None),
        (8, None),
        (None, "alone"),
        (2, "same id"),
    ]
    duplicate_rows = [(5, text), (None, text), expected_rows[0]]
    assert as_multiset(
        drop_near_duplicates(documents(duplicate_rows + expected_rows))
    ) == as_multiset(documents(expected_rows))


def test_empty_table_has_no_groups():
    assert near_duplicate_groups(documents([])).collect() == []


def test_threshold_must_be_a_percentage():
    with pytest.raises(ValueError, match="percent"):
        near_duplicate_groups(documents([]), percent=0)


def test_query_matches_brute_force(spark, medium):
    rows = medium["documents"].select("doc_id", "text").collect()
    groups_df = queries.near_duplicate_groups(spark, medium.folder)
    assert groups_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id")
    ]
    assert as_multiset(groups_df) == as_multiset(
        brute_force.near_duplicate_groups(rows)
    )
