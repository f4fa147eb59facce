"""A toxicity classifier that applies a linear softmax layer to mean-pooled subword embeddings.

Each word is represented by itself and its character n-grams, so an unseen misspelling shares most
of its vectors with the known word (Bojanowski et al., "Enriching word vectors with subword
information", and Joulin et al., "Bag of tricks for efficient text classification", both 2017).

Mean pooling and the output layer are both linear. Applying the layer to the embeddings before
pooling gives the same logits, and processes one scalar per subword instead of a vector.
"""

import pickle
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from titlebook.llm.arrays import offsets_from_lengths, segment_sums, mix64, tally
from titlebook.llm.frames import bounded_sample, text_bytes
from titlebook.llm.words import WHITESPACE_SPLIT_TABLE, HASH_MULTIPLIER, Words, parts_of
from titlebook.llm.workers import with_text_metrics, ship_package
from titlebook.storage.workspace import Scratch

NGRAM_SIZES = range(3, 7)
# Pad every bag with this many zero vectors, so a single n-gram cannot dominate a very short text.
PADDING_SUBWORDS = 400
PRIOR_COUNT = 10
DECAY = 0.9
EPSILON = 1e-12


class SubwordBags:
    """Mean pooling in two sparse steps: subword buckets to distinct words, then words to texts."""

    def __init__(self, texts: list[bytes], buckets: int):
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        tokens = pc.ascii_split_whitespace(decoded)
        normalized = pc.utf8_lower(pc.ascii_trim(tokens.flatten(), string.punctuation))
        non_empty = pc.not_equal(normalized, "")
        words = normalized.filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
        text_word_keys, counts = tally(text_indices << 32 | words.indices.to_numpy())
        self._use_words = text_word_keys & 0xFFFFFFFF
        self._use_bounds = np.searchsorted(
            text_word_keys >> 32, np.arange(len(texts) + 1)
        )
        self._size = buckets
        self._buckets, self._word_bounds = _subwords(words.dictionary, buckets)
        subword_counts = segment_sums(
            np.diff(self._word_bounds)[self._use_words] * counts, self._use_bounds
        )
        self._use_weights = (
            counts / (subword_counts[text_word_keys >> 32] + PADDING_SUBWORDS)
        ).astype(np.float32)
        self._subwords = subword_counts

    def average(self, values: np.ndarray) -> np.ndarray:
        """Return the padded mean of each text's subword values, or zero if it has no words."""
        word_sums = segment_sums(values.take(self._buckets), self._word_bounds)
        return segment_sums(
            word_sums.take(self._use_words) * self._use_weights, self._use_bounds
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Return one row per text with the sum and count of its subword values."""
        sums = self.average(values) * (self._subwords + PADDING_SUBWORDS)
        return np.column_stack([sums, self._subwords])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from texts to buckets, as the transpose of :meth:`average`."""
        return self._by_bucket(
            np.repeat(values, np.diff(self._use_bounds)) * self._use_weights
        )

    def occurrences(self, text_mask: np.ndarray) -> np.ndarray:
        """Count bucket occurrences in the selected texts, counting each word once per text."""
        return self._by_bucket(np.repeat(text_mask, np.diff(self._use_bounds)))

    def _by_bucket(self, text_word_values: np.ndarray) -> np.ndarray:
        word_sums = np.bincount(
            self._use_words, text_word_values, len(self._word_bounds) - 1
        )
        subword_values = np.repeat(word_sums, np.diff(self._word_bounds))
        return np.bincount(self._buckets, subword_values, self._size).astype(np.float32)


def _subwords(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of each word and its boundary-marked n-grams, with per-word offsets."""
    padded_words = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(padded_words.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(words).to_numpy() + 2
    offsets = offsets_from_lengths(lengths)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))

    # One row per character, with the n-grams that start there. The last column is the whole word.
    bucket_ids = np.full((len(code_points), len(NGRAM_SIZES) + 1), -1, np.int32)
    bucket_ids[offsets[:-1], -1] = (
        Words([padded_words.encode()], WHITESPACE_SPLIT_TABLE).hashes % buckets
    )
    rolling_hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, NGRAM_SIZES.stop):
        rolling_hashes = rolling_hashes * HASH_MULTIPLIER + np.roll(
            code_points, 1 - size
        )
        if size in NGRAM_SIZES:
            valid_starts = np.flatnonzero(remaining_chars >= size)
            bucket_ids[valid_starts, NGRAM_SIZES.index(size)] = (
                mix64(rolling_hashes[valid_starts]) % buckets
            )
    counts = 1 + sum(np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES)
    return bucket_ids[bucket_ids >= 0].astype(np.intp), offsets_from_lengths(counts)


def average_in_chunks(texts: list[bytes], values: np.ndarray) -> np.ndarray:
    """Compute :meth:`SubwordBags.average` in chunks to limit memory use on long texts."""
    chunk_iters = list(map(parts_of, texts))
    totals = SubwordBags(list(map(next, chunk_iters)), len(values)).totals(values)
    for total, remaining_chunks in zip(totals, chunk_iters):
        for chunk in remaining_chunks:
            total += SubwordBags([chunk], len(values)).totals(values)[0]
    sums, subword_counts = totals.T
    return sums / (subword_counts + PADDING_SUBWORDS)


def _positive_class_probability(margins: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax, which depends only on the difference between the logits."""
    return 0.5 + 0.5 * np.tanh(margins.astype(np.float64) / 2)


@dataclass(frozen=True)
class SubwordModel:
    """One embedding per bucket, and an output layer with a column and a bias for each class."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def leanings(self) -> np.ndarray:
        """Return each bucket's logit margin of class 1 over class 0."""
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0])


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, training sample limits and optimizer settings."""

    buckets: int = 1 << 19
    dimensions: int = 4
    examples_per_class: int = 2000
    sample_bytes: int = 12 << 20
    steps: int = 50
    embedding_rate: float = 20.0
    output_rate: float = 0.1
    seed: int = 0


def _learning_rate_scales(bags: SubwordBags, labels: np.ndarray) -> np.ndarray:
    """Return per-bucket learning rate scales in [0, 1], higher for buckets typical of toxic texts.

    A toxic text may have only a few abusive words among hundreds. With a uniform learning rate, the
    model would overfit to each example's rare words. The rate rises steeply with the log-count
    ratio, as Wang and Manning ("Baselines and bigrams", 2012) use that ratio for linear weights.
    """
    clean, toxic = (bags.occurrences(labels == label) for label in (0, 1))
    total = clean.sum() + toxic.sum()
    clean, toxic = (
        counts * total / max(counts.sum(), 1) + PRIOR_COUNT for counts in (clean, toxic)
    )
    log_ratios = np.log(toxic / clean).clip(min=0)
    return (log_ratios / max(log_ratios.max(), EPSILON)) ** 4


def fit(
    texts: list[bytes], labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Jointly train the embeddings and output layer with Adam on class-balanced cross-entropy."""
    initial_weights = np.random.default_rng(config.seed).normal(
        size=(config.dimensions, 2)
    )
    model = SubwordModel(
        np.zeros((config.buckets, config.dimensions), np.float32),
        initial_weights.astype(np.float32),
        np.zeros(2, np.float32),
    )
    class_sizes = np.bincount(labels, minlength=2)
    if not class_sizes.all():
        model.bias[:] = np.log(class_sizes + 1)
        return model

    bags = SubwordBags(texts, config.buckets)
    parameters = (model.embeddings, model.output, model.bias)
    embedding_rates = (
        config.embedding_rate * _learning_rate_scales(bags, labels)[:, None]
    )
    rates = (embedding_rates, config.output_rate, config.output_rate)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    class_signs = np.array([-1, 1], np.float32)
    for step in range(1, config.steps + 1):
        probabilities = _positive_class_probability(
            bags.average(model.leanings()) + model.bias @ class_signs
        )
        errors = ((probabilities - labels) / class_sizes[labels]).astype(np.float32)
        bucket_gradients = bags.spread(errors)
        gradients = (
            np.outer(bucket_gradients, model.output @ class_signs),
            np.outer(bucket_gradients @ model.embeddings, class_signs),
            errors.sum() * class_signs,
        )
        ema_weight = (1 - DECAY) / (1 - DECAY**step)
        for param, rate, grad, m, v in zip(
            parameters, rates, gradients, first_moments, second_moments
        ):
            m += ema_weight * (grad - m)
            v += ema_weight * (grad * grad - v)
            param -= rate * m / (np.sqrt(v) + EPSILON)
    return model


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> SubwordModel:
    """Train a model in a single task on the full texts of a bounded sample of labelled documents.

    Sampling is hash-based, capped at ``examples_per_class`` and at ``sample_bytes`` in total.
    Labels other than 0 and 1, and those with a null or unknown id, are ignored. An id with both
    labels is toxic, examples are deduplicated, and null text is treated as empty. If a class is
    missing, the model always predicts the smoothed toxic fraction, or 0.5 with no examples at all.
    """
    ship_package(documents.sparkSession)
    valid_labels = (
        labels.select(col(doc_id).alias("id"), col(label).cast("int").alias("label"))
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(documents.select(col(doc_id).alias("id")), "id", "semi")
    )
    clean, toxic = (
        valid_labels.filter(col("label") == value)
        .orderBy(xxhash64("id"))
        .limit(config.examples_per_class)
        for value in (0, 1)
    )
    texts = documents.select(col(doc_id).alias("id"), text_bytes(text).alias("text"))

    def fit_sample(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
        model = fit(sample["text"].to_pylist(), sample["label"].to_numpy(), config)
        return pa.table({"model": [pickle.dumps(model)]})

    with Scratch(documents.sparkSession) as scratch:
        examples = scratch.save(
            texts.join(broadcast(clean.union(toxic)), "id").drop("id")
        )
        sample = bounded_sample(
            examples, 2 * config.examples_per_class, config.sample_bytes
        )
        model_rows = sample.groupBy().applyInArrow(fit_sample, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit([], np.zeros(0, int), config)
    )


def score_toxicity(
    documents: DataFrame, model: SubwordModel, *, text: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each row's full text. Higher means more likely toxic.

    Text that is null or has no words is scored from the bias alone. Duplicate rows are preserved
    and empty input gives empty output. Other columns pass through, but ``score`` is overwritten.
    """
    bucket_margins = model.leanings()
    bias = model.bias[1] - model.bias[0]

    def score_texts(texts: list[bytes]) -> Iterator[tuple[float]]:
        margins = average_in_chunks(texts, bucket_margins) + bias
        return zip(_positive_class_probability(margins).tolist())

    return with_text_metrics(documents, text, score_texts, "score double")
