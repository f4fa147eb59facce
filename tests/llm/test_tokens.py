"""Tests for token encoding, counting and storage against full-text tokenizers library output."""

import json
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql.functions import spark_partition_id

from tests.llm.brute_force import checksum
from tests.llm.corpus import EDGE_CASE_TEXTS, edge_case_rows, documents, generate_text
from tests.support import as_multiset, count_scanned_rows
from titlebook.llm import queries, tokens
from titlebook.llm.token_counts import BpeTokenCounter, count_tokens
from titlebook.llm.token_store import read_token_store, write_token_store
from titlebook.llm.tokens import Vocabulary, encode
from titlebook.session import temporary_settings

FRAGMENTS = [
    "a",
    "aa",
    "Th",
    "'s",
    "'",
    ".",
    ",",
    " ",
    "\n",
    "7",
    "İ",
    "Σ",
    "<|endoftext|>",
]
PIECES = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(PIECES, max_size=30).map("".join)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return BpeTokenCounter(vocabulary)


def encode_texts(vocabulary, texts):
    ids, offsets = encode(
        vocabulary, [(text or "").encode() for text in texts], end_id=2
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=500)
@given(texts=st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, library_ids, texts):
    assert encode_texts(vocabulary, texts) == [
        [*library_ids(text), 2] for text in texts
    ]


@settings(max_examples=500)
@given(text=TEXTS)
def test_bpe_token_count_matches_reference_tokenizer(counter, library_ids, text):
    assert counter.read(text) == len(library_ids(text))


def test_token_ids_are_correct_after_cache_overflow(
    vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 4000)
    tokens.worker_memo.cache_clear()
    texts = [generate_text(seed, 40) for seed in range(10)]
    for text in (*texts, generate_text(10, 1000), *texts):
        assert encode_texts(vocabulary, [text]) == [[*library_ids(text), 2]]
        assert (
            0
            < tokens.worker_memo(vocabulary, tokens.TokenIdEncoder)._known.nbytes
            <= 4000
        )


def test_vocabulary_with_cross_word_tokens_falls_back_to_full_text_encoding():
    cross_word_vocab = Vocabulary.load("byte_bpe_50k.json")
    texts = [*filter(None, EDGE_CASE_TEXTS), "two  spaces\n\n and more"]
    expected = [
        encoding.ids
        for encoding in cross_word_vocab.tokenizer().encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_texts(cross_word_vocab, texts) == [[*ids, 2] for ids in expected]
    assert list(map(BpeTokenCounter(cross_word_vocab).read, texts)) == list(
        map(len, expected)
    )


def test_count_tokens_rejects_unsupported_model(vocabulary):
    config = vocabulary.settings()
    config["model"]["ignore_merges"] = True
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(documents([]), Vocabulary(json.dumps(config)))


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_counts_tokens_for_every_row(vocabulary, library_ids, small_batches, rows):
    counts_df = count_tokens(documents(rows), vocabulary)
    assert as_multiset(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "key")
    ) == as_multiset(
        (doc_id, len((text or "").encode()), len(library_ids(text)), "extra")
        for doc_id, text in rows
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_token_store_round_trips_rows_in_sorted_order(
    spark, vocabulary, library_ids, small_batches, tmp_path, rows
):
    path = str(tmp_path / "store")
    write_token_store(documents(rows), path, vocabulary, end_id=2)
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )
    ids_per_doc = [[*library_ids(text), 2] for _, text in sorted_rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    assert read_token_store(spark, path).orderBy("start").collect() == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(sorted_rows, offsets, ids_per_doc)
    ]
    with pytest.raises(FileExistsError):
        write_token_store(documents(rows), path, vocabulary, end_id=2)


def test_token_store_supports_stripe_splits_and_predicate_pushdown(
    spark, vocabulary, tmp_path
):
    path = tmp_path / "store"
    even_id_rows = [(2 * i, generate_text(i, 100)) for i in range(3000)]
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(
            documents(even_id_rows), str(path), vocabulary, 2, stripe_bytes=1 << 16
        )
    (orc_file,) = (orc.ORCFile(part) for part in path.glob("*.orc"))
    assert (orc_file.file_version, orc_file.row_index_stride) == ("0.12", 1000)
    assert orc_file.nstripes > 1

    store_df = read_token_store(spark, str(path))
    assert 0 < count_scanned_rows(store_df.filter("doc_id = 3000")) <= 1000
    # This odd ID is within a row group's min/max range, so only the Bloom filter can prune it.
    assert count_scanned_rows(store_df.filter("doc_id = 3001")) == 0
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        assert store_df.select(spark_partition_id()).distinct().count() > 1


def test_queries_match_reference_tokenizer(spark, small, library_ids):
    rows = sorted(small["documents"].select("doc_id", "text").collect())
    ids_per_doc = [library_ids(text) for _, text in rows]
    offsets = accumulate((len(ids) + 1 for ids in ids_per_doc), initial=0)
    assert as_multiset(queries.stored_token_ids(spark, small.folder)) == as_multiset(
        (row.doc_id, start, len(ids) + 1, checksum([*ids, 2]))
        for row, start, ids in zip(rows, offsets, ids_per_doc)
    )
    assert as_multiset(queries.token_counts(spark, small.folder)) == as_multiset(
        (row.doc_id, len(row.text.encode()), len(ids), len(ids) > 2048)
        for row, ids in zip(rows, ids_per_doc)
    )
