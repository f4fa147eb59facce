"""End-to-end pipeline tests on a synthetic corpus with one scenario per stage."""

import pytest

import corpus_pipeline
from tests.llm.brute_force import checksum
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import as_multiset, make_df
from titlebook.storage.workspace import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BANNER = "Accept all cookies"
QUESTION = generate_text(99, 15)
REPRINT = generate_text(98, 60)
LONG = generate_text(97, 30_000)
PAGES = {doc_id: generate_text(doc_id, 50) for doc_id in range(10, 16)}
TEXTS = [
    (1, None),
    (2, ""),
    (3, generate_text(3, 50).upper()),
    *[(doc_id, f"{BANNER}\n{text}") for doc_id, text in PAGES.items()],
    *[(doc_id, REPRINT) for doc_id in range(20, 26)],
    (30, LONG),
    (30, LONG),
    (31, replace_random_words(LONG, seed=1, edits=50)),
    (40, f"{generate_text(40, 50)} {QUESTION}"),
    (None, generate_text(50, 50)),
]
EXPECTED_TEXTS = PAGES | {
    10: f"{BANNER}\n{PAGES[10]}",
    20: REPRINT,
    30: LONG,
    None: generate_text(50, 50),
}


def write_documents(data_dir, texts):
    rows = [
        (doc_id, text, None, doc_id and f"site {doc_id}", None)
        for doc_id, text in texts
    ]
    make_df(SCHEMA, rows).write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = make_df("item_id long, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, library_ids):
    data_dir = write_documents(tmp_path, TEXTS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_by_stage = {}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(
            stage(spark, with_conflicting_columns(docs_df), data_dir)
        )
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids = as_multiset(docs_df.select("doc_id")) - as_multiset(
            filtered_df.select("doc_id")
        )
        docs_df, removed_by_stage[name] = filtered_df, sorted(
            doc_id for (doc_id,) in removed_ids.elements()
        )

    assert removed_by_stage == {
        "quality_rules": [1, 2, 3],
        "line_dedup": [21, 22, 23, 24, 25],
        "jaccard_join": [30, 31],
        "decontamination": [40],
    }
    assert as_multiset(docs_df.select("doc_id", "text", "n_chars")) == as_multiset(
        (doc_id, text, len(text)) for doc_id, text in EXPECTED_TEXTS.items()
    )
    token_ids = {
        doc_id: [*library_ids(text), 1] for doc_id, text in EXPECTED_TEXTS.items()
    }
    pieces = pack(spark, with_conflicting_columns(docs_df), data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )


@pytest.mark.parametrize(
    ("texts", "packed"), [(TEXTS, EXPECTED_TEXTS), ([], {})], ids=["full", "empty"]
)
def test_run_chains_the_stages(spark, tmp_path, texts, packed):
    pieces = corpus_pipeline.run(spark, write_documents(tmp_path, texts))
    assert {row.doc_id for row in pieces.select("doc_id").collect()} == packed.keys()
