"""Language identification using rank-order profiles of character n-grams.

A profile ranks the most frequent n-grams of a text or a language. Profiles are compared by
out-of-place distance: the sum of the rank differences over the text's n-grams (Cavnar and Trenkle,
"N-gram-based text categorization", 1994).
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from titlebook.llm.arrays import add_tallies, find_sorted_indices, tally
from titlebook.llm.frames import text_bytes
from titlebook.llm.words import parts_of
from titlebook.llm.workers import with_text_metrics, ship_package, iter_text_slices

UNDETERMINED = "und"
# Three code points fit in a long, so n-grams are encoded exactly and need no hashing.
CODE_POINT_BITS = 21
BOUNDARY = ord(" ")
MAX_LANGUAGES = 500


@cache
def _letter_table() -> np.ndarray:
    """Build a lookup table mapping letters to lowercase and other code points to ``BOUNDARY``."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        ord(char.lower()[0]) if char.isalpha() else BOUNDARY for char in characters
    )
    return np.fromiter(normalized, np.int64)


def character_ngrams(text: bytes) -> np.ndarray:
    """Return the character 1- to 3-grams of each word, padded with a boundary at both ends."""
    utf32 = f" {text.decode(errors='replace')} ".encode("utf-32-le")
    code_points = _letter_table().take(np.frombuffer(utf32, "<u4"))
    is_letter = code_points != BOUNDARY
    bigrams = code_points[:-1] << CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << CODE_POINT_BITS | code_points[2:]
    return np.concatenate(
        [
            code_points[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )


def count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams and counts, expanding one chunk at a time to save memory."""
    return reduce(
        add_tallies, (tally(character_ngrams(chunk)) for chunk in parts_of(text))
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram rank profiles for a set of languages.

    ``ranks[i, j]`` is the rank of ``grams[i]`` in language j, or -1 if it is not in that profile.
    The extra last row of ``ranks`` is a sentinel for n-grams that are not in any profile.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: bytes, top: int) -> tuple[str, float]:
        """Return the closest language and its similarity score, from 0 to 1."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        # Break frequency ties by ascending n-gram value, matching the language profiles.
        top_sort_keys = np.sort(np.arange(len(ngrams)) - counts * len(ngrams))[
            : min(top, self.size)
        ]
        lang_ranks = self.ranks[
            find_sorted_indices(ngrams[top_sort_keys % len(ngrams)], self.grams)
        ]
        text_ranks = np.arange(len(lang_ranks))[:, None]
        distances = np.where(
            lang_ranks < 0, self.size, np.abs(lang_ranks - text_ranks)
        ).sum(axis=0)
        best_index = distances.argmin()
        return self.languages[best_index], 1 - distances[best_index] / (
            len(lang_ranks) * self.size
        )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        texts_by_language: dict[str, list[bytes]] = {}
        for language, text in zip(batch["language"].to_pylist(), texts):
            texts_by_language.setdefault(language, []).append(text)
        for language, language_texts in texts_by_language.items():
            ngrams, counts = count_ngrams(b" ".join(language_texts))
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )


def learn_profiles(
    labelled_docs: DataFrame,
    size: int = 1000,
    *,
    text: str = "text",
    lang: str = "lang",
) -> LanguageProfiles:
    """Build a profile of each language's ``size`` most frequent n-grams from all of its full texts.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    ship_package(labelled_docs.sparkSession)
    rank_window = Window.partitionBy("language").orderBy(desc("count"), "gram")
    top_ngrams = (
        labelled_docs.filter(col(lang).isNotNull())
        .select(
            col(lang).cast("string").alias("language"), text_bytes(text).alias("text")
        )
        .mapInArrow(_count_ngrams_by_language, "language string, gram long, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
        .select("language", "gram", row_number().over(rank_window).alias("place"))
        .filter(col("place") <= size)
        .limit(MAX_LANGUAGES * size + 1)
        .toArrow()
    )
    languages, col_indices = np.unique(
        top_ngrams["language"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang} holds more than {MAX_LANGUAGES} languages")
    ngrams, row_indices = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full(
        (len(ngrams) + 1, len(languages)), -1, np.min_scalar_type(-size - 1)
    )
    ranks[row_indices, col_indices] = top_ngrams["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    top: int = 300,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based on the ``top`` n-grams of its full text.

    The score is 1 for identical profiles and 0 for disjoint ones. The prediction is ``und`` with
    score 0 if the text is null or has no letters, or if ``profiles`` has no languages. Ties resolve
    to the first language in sorted order. Duplicate rows are preserved, and empty input produces
    empty output. Other columns pass through unless they share a name with an output column, which
    replaces them.
    """
    return with_text_metrics(
        documents,
        text,
        lambda texts: (profiles.identify(doc_text, top) for doc_text in texts),
        "lang_pred string, score double",
    )
