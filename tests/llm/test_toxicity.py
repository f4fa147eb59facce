"""Tests for the toxicity classifier. The insults are synthetic test data."""

import zlib
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm.corpus import (
    edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import as_multiset, make_df
from titlebook.llm import queries
from titlebook.llm.toxicity import (
    SubwordBags,
    TrainingConfig,
    fit,
    score_toxicity,
    train_toxicity,
)

SMALL_TRAINING_CONFIG = TrainingConfig(buckets=1 << 14, steps=40)
INSULTS = ["dunderhead", "nincompoop"]
LABELS = np.arange(200) % 4 == 0
TEXTS = [
    generate_text(i, 40) + f" {INSULTS[i % 8 // 4]}!" * int(toxic)
    for i, toxic in enumerate(LABELS)
]


@pytest.fixture(scope="module")
def model():
    return fit(
        [text.encode() for text in TEXTS], LABELS.astype(int), SMALL_TRAINING_CONFIG
    )


def labels(rows):
    return with_conflicting_columns(make_df("doc_id long, toxic int", rows))


def collect_scores(model, texts):
    scored_df = score_toxicity(documents(enumerate(texts)), model)
    return [row.score for row in sorted(scored_df.select("doc_id", "score").collect())]


def test_detects_unseen_misspellings_from_subwords(model):
    clean_text = generate_text(1000, 40)
    clean_score, *toxic_scores = collect_scores(
        model, [clean_text, f"{clean_text} DUNDERHEAAD", f"{clean_text} ninncompoop."]
    )
    assert clean_score < 0.1
    assert min(toxic_scores) > 0.7


def test_score_matches_softmax_of_mean_pooled_embeddings(model):
    bags = SubwordBags(
        [text.encode() for text in TEXTS[:5]], SMALL_TRAINING_CONFIG.buckets
    )
    hidden = np.column_stack([bags.average(column) for column in model.embeddings.T])
    exp_logits = np.exp((hidden @ model.output + model.bias).astype(float))
    assert collect_scores(model, TEXTS[:5]) == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-5
    )


def test_backpropagation_uses_transpose_of_mean_pooling():
    bags = SubwordBags([b"a rose is a rose", b"", "队 ...".encode()], 32)
    np_random = np.random
    bucket_weights = np_random.default_rng(0).random(32)
    text_gradients = np_random.default_rng(1).random(3)
    assert bags.average(bucket_weights) @ text_gradients == pytest.approx(
        bucket_weights @ bags.spread(text_gradients)
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_scores_every_row(model, small_batches, rows):
    scored_rows = score_toxicity(documents(rows), model).collect()
    assert as_multiset(
        (row.doc_id, row.text, row.key) for row in scored_rows
    ) == as_multiset((*row, "extra") for row in rows)
    assert all(0 <= row.score < 0.7 for row in scored_rows)


def test_training_ignores_invalid_labels_and_duplicates(model):
    valid_labels = [(doc_id, int(toxic)) for doc_id, toxic in enumerate(LABELS)]
    invalid_labels = [(0, 0), (1, None), (1, 7), (None, 1), (999, 1)]
    documents_df = documents(
        [*enumerate(TEXTS), (3, TEXTS[3]), (None, "stray")]
    ).repartition(3)
    trained_model = train_toxicity(
        documents_df,
        labels(valid_labels + valid_labels[:9] + invalid_labels),
        SMALL_TRAINING_CONFIG,
    )
    assert trained_model.leanings() == pytest.approx(
        model.leanings(), rel=1e-2, abs=1e-2
    )


@pytest.mark.parametrize(("given", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_model_predicts_constant_when_a_class_is_missing(given, score):
    trained_model = train_toxicity(
        documents([(1, None), (2, "calm")]), labels(given), SMALL_TRAINING_CONFIG
    )
    assert collect_scores(trained_model, ["dunderhead", None]) == pytest.approx(
        [score, score]
    )


def test_query_is_accurate_on_holdout_set_without_label_leakage(
    spark, medium, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    corrupted_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    medium["labels"].withColumn("toxic", corrupted_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    medium["documents"].write.parquet(str(tmp_path / "documents.parquet"))
    scored_rows = queries.toxicity_scores(spark, str(tmp_path)).collect()

    assert len(scored_rows) == medium["documents"].count()
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.7)
    true_labels = dict(
        medium["labels"].filter(is_held_out).select("doc_id", "toxic").collect()
    )
    assert (
        mean(row.predicted for row in scored_rows if true_labels.get(row.doc_id) == 1)
        >= 0.8
    )
    assert (
        mean(row.predicted for row in scored_rows if true_labels.get(row.doc_id) == 0)
        <= 0.02
    )
