"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from titlebook.llm import (
    boilerplate,
    decontamination,
    jaccard,
    language,
    quality,
    toxicity,
    warc,
)
from titlebook.llm.packing import pack_documents
from titlebook.llm.token_counts import count_tokens
from titlebook.llm.token_store import ids_checksum, read_token_store, write_token_store
from titlebook.llm.tokens import Vocabulary
from titlebook.sources.tables import Tables
from titlebook.storage.workspace import new_scratch_path

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
STORED_END_ID = 2
PACKED_END_ID = 1
TOXICITY_THRESHOLD = 0.7
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["documents"]


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` cast to string. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 over 5-word shingles."""
    return jaccard.near_duplicate_groups(_load_documents(spark, data_dir))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token IDs to ORC, read them back and return each document's offset and checksum."""
    path = f"{new_scratch_path(spark, 'tokens')}/store"
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    write_token_store(_load_documents(spark, data_dir), path, vocabulary, STORED_END_ID)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a third of the labels held out, then score every document."""
    documents = _load_documents(spark, data_dir)
    is_held_out = _in_fold(1, 3)
    model = toxicity.train_toxicity(
        documents, Tables(spark, data_dir)["labels"].filter(~is_held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, those found in five or more sources, from every document."""
    cleaned_df = boilerplate.remove_boilerplate(_load_documents(spark, data_dir))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and checksum."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    packed_df = pack_documents(
        _load_documents(spark, data_dir), vocabulary, PACKED_END_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles with a quarter of the documents held out, then classify every document."""
    documents = _load_documents(spark, data_dir)
    is_held_out = _in_fold(2, 4)
    profiles = language.learn_profiles(documents.filter(~is_held_out))
    return language.identify_language(documents, profiles).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered and items matched."""
    contamination_df = decontamination.find_contamination(
        _load_documents(spark, data_dir), Tables(spark, data_dir)["benchmark"]
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    path = f"{new_scratch_path(spark, 'warc')}/archive"
    warc.write_warc(Tables(spark, data_dir)["pages"], path)
    return warc.read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics and whether it passes the standard quality rules."""
    quality_df = quality.evaluate_quality(
        _load_documents(spark, data_dir), report=BASE_METRICS
    )
    base_failed = (col("n_words") < quality.MIN_WORDS) | (
        100 * col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * col("n_words")
    )
    return quality_df.select(
        "doc_id", *BASE_METRICS, base_failed.alias("base_failed"), "kept"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the sequence length."""
    counts_df = count_tokens(
        _load_documents(spark, data_dir), Vocabulary.load(VOCABULARY_FILE)
    )
    over_limit = col("n_tokens") > SEQUENCE_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )
