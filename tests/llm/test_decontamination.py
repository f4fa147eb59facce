import random
from hashlib import sha256
from itertools import pairwise

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import as_multiset, make_df
from titlebook.llm import decontamination, queries
from titlebook.llm.decontamination import drop_contaminated, find_contamination

QUESTION = generate_text(50, 14).split()
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION)),
    (9, " ".join(QUESTION)),
    (10, ", ".join(QUESTION[2:12])),
    (11, "dog's"),
    (12, "123"),
    (None, "one"),
    (13, None),
    (14, "?!"),
    (15, " ".join(generate_text(1, 30_000).split()[-12:])),
]
CONTAMINATED_DOCS = [
    (101, "Q: " + "-".join(QUESTION).replace("k", "K") + ". A: none"),
    (102, " ".join(QUESTION[:9])),
    (103, " ".join(QUESTION[9:])),
    (104, " ".join([*QUESTION[:10], "gap", *QUESTION[4:], *QUESTION[:10]])),
    (105, " ".join(reversed(QUESTION))),
]


def benchmark(items):
    return with_conflicting_columns(make_df("item_id long, text string", items))


def findings(rows, items, window=10):
    for row in find_contamination(documents(rows), benchmark(items), window).collect():
        matched_positions = tuple(
            position for span in row.spans for position in range(*span)
        )
        assert (row.n_hit, row.key) == (len(matched_positions), "extra")
        assert all(
            previous.end < current.start for previous, current in pairwise(row.spans)
        )
        yield row.doc_id, row.n_words, matched_positions, tuple(row["items"])


def test_finds_matches_with_edge_case_rows_and_short_items(no_broadcast):
    rows = edge_case_rows() + CONTAMINATED_DOCS + CONTAMINATED_DOCS[:1]
    actual = as_multiset(findings(rows, BENCHMARK_ITEMS))
    assert actual == as_multiset(brute_force.contamination(rows, BENCHMARK_ITEMS))
    assert actual[101, 17, tuple(range(1, 15)), ("10", "9")] == 2
    assert (102, 9, (), ()) in actual


def test_result_is_exact_with_frequent_shingles_and_saturated_filter(monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    rng = random.Random(0)
    rows, items = (
        [
            (i, " ".join(rng.choices("abc", k=rng.randint(4, max_words))))
            for i in range(num_rows)
        ]
        for num_rows, max_words in [(100, 40), (12, 9)]
    )
    assert as_multiset(findings(rows, items, 6)) == as_multiset(
        brute_force.contamination(rows, items, 6)
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), (CONTAMINATED_DOCS, [])],
    ids=["texts", "items"],
)
def test_handles_empty_documents_or_benchmark_table(rows, items):
    assert as_multiset(findings(rows, items)) == as_multiset(
        brute_force.contamination(rows, items)
    )


def test_drops_only_contaminated_rows():
    clean_rows = [
        CONTAMINATED_DOCS[1],
        (101, "shares only its id"),
        (None, None),
        CONTAMINATED_DOCS[1],
    ]
    result_df = drop_contaminated(
        documents([CONTAMINATED_DOCS[0], *clean_rows]), benchmark(BENCHMARK_ITEMS)
    )
    assert as_multiset(result_df) == as_multiset(documents(clean_rows))


def test_query_matches_brute_force(spark, medium):
    docs_df = medium["documents"].select("doc_id", "text")
    benchmark_df = medium["benchmark"]
    assert as_multiset(
        queries.benchmark_contamination(spark, medium.folder)
    ) == as_multiset(
        (
            *row,
            len(positions),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(positions),
        )
        for *row, positions, item_ids in brute_force.contamination(
            docs_df.collect(), benchmark_df.collect()
        )
    )
