import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import checksum
from tests.llm.corpus import edge_case_rows, documents, generate_text
from tests.support import as_multiset
from titlebook.llm import queries
from titlebook.llm.packing import (
    AttentionCost,
    pack_by_cost,
    pack_documents,
    build_padded_sequences,
)


def assert_contiguous_and_sum_lengths(spans):
    """Sum ``(key, start, length)`` span lengths per key, asserting they are contiguous from 0."""
    total_lengths = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == total_lengths[key] and length > 0
        total_lengths[key] += length
    return total_lengths


def unpack_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def test_assigns_each_document_to_lowest_cost_sequence_with_capacity():
    placements = pack_by_cost(
        [3, 7, 4, 4, 1, 1], capacity=10, cost=AttentionCost(linear=0, quadratic=1)
    )
    # Two documents of length 4 cost less than one of length 7, despite having more tokens in total.
    assert [(piece.document, piece.sequence) for piece in placements] == [
        (1, 0),
        (2, 1),
        (3, 1),
        (0, 0),
        (4, 1),
        (5, 1),
    ]
    by_cost = pack_by_cost(
        [7, 4, 4, 1], capacity=10, cost=AttentionCost(linear=0, quadratic=1)
    )
    by_length = pack_by_cost(
        [7, 4, 4, 1], capacity=10, cost=AttentionCost(linear=1, quadratic=0)
    )
    assert (by_cost[-1].sequence, by_length[-1].sequence) == (1, 0)


@settings(max_examples=300)
@given(st.lists(st.integers(1, 50), max_size=40), st.integers(1, 20))
def test_every_token_is_placed_once_in_the_fewest_sequences(lengths, capacity):
    placements = pack_by_cost(lengths, capacity, AttentionCost())
    doc_lengths = assert_contiguous_and_sum_lengths(
        (piece.document, piece.start, piece.length) for piece in placements
    )
    sequence_lengths = assert_contiguous_and_sum_lengths(
        (piece.sequence, piece.offset, piece.length) for piece in placements
    )
    assert doc_lengths == dict(enumerate(lengths))
    assert len(sequence_lengths) == math.ceil(sum(lengths) / capacity)
    assert all(length <= capacity for length in sequence_lengths.values())


@pytest.mark.parametrize(
    "rows",
    [edge_case_rows() + [(5, generate_text(5, 40))] * 60, []],
    ids=["awkward", "empty"],
)
def test_pieces_contain_exactly_the_input_token_ids(
    vocabulary, library_ids, small_batches, rows
):
    pieces = pack_documents(
        documents(rows), vocabulary, 1, 64, pool_bytes=2000
    ).collect()
    sequence_lengths = assert_contiguous_and_sum_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert max(sequence_lengths.values(), default=0) <= 64
    assert as_multiset(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(unpack_ids(piece.ids), piece.start)
    ) == as_multiset(
        (doc_id, len(ids), *token)
        for doc_id, ids in ((doc_id, [*library_ids(text), 1]) for doc_id, text in rows)
        for token in enumerate(ids)
    )


def test_packing_does_not_depend_on_the_partitioning(vocabulary):
    docs_df = documents(edge_case_rows())
    single_partition_df, multi_partition_df = (
        pack_documents(docs_df.repartition(n), vocabulary, 1, pool_bytes=50_000)
        for n in (1, 5)
    )
    assert as_multiset(single_partition_df) == as_multiset(multi_partition_df)


@pytest.mark.parametrize(("words", "padding"), [(3, 0), (4, 3), (7, 0)])
def test_sequence_is_padded_unless_its_length_is_a_power_of_two(
    vocabulary, library_ids, words, padding
):
    pieces = pack_documents(
        documents([(1, "a " * (words - 1)), (2, None)]), vocabulary, 1, 8
    )
    (sequence,) = build_padded_sequences(pieces, pad_id=9, capacity=8).collect()
    assert sequence.lengths == [words, 1]
    assert (
        unpack_ids(sequence.ids)
        == library_ids("a") * (words - 1) + [1, 1] + [9] * padding
    )


def test_query_packs_all_tokens_with_minimal_padding(spark, small, library_ids):
    token_ids = {
        row.doc_id: [*library_ids(row.text), 1] for row in small["documents"].collect()
    }
    pieces = queries.packed_pieces(spark, small.folder).collect()
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
    doc_lengths = assert_contiguous_and_sum_lengths(
        (piece.doc_id, piece.start, piece.length) for piece in pieces
    )
    sequence_lengths = assert_contiguous_and_sum_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) == math.ceil(sum(doc_lengths.values()) / 2048)
