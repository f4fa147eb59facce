"""Heuristic text quality filters, run as a cascade that short-circuits on the first rejection.

For independent rules, the cheapest order is by descending ratio of rejection rate to cost
(Hellerstein and Stonebraker, "Predicate migration", 1993). Both are estimated on a sample.
Rule order affects only the runtime and which rule is reported, never which texts are kept.
"""

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, islice, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import DataFrame

from titlebook.llm.frames import bounded_sample, text_bytes
from titlebook.llm.workers import with_text_metrics

SYMBOLS = b"#*$%&|<>"
WHITESPACE = b" \t\n\x0b\x0c\r"
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
# ASCII characters that are neither letters nor whitespace.
NON_LETTERS = re.sub(rb"[A-Za-z\s]", b"", bytes(range(0x80)))
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


class TextMetrics:
    """Lazily computed metrics for a single UTF-8 text."""

    def __init__(self, text: bytes):
        self._text = text

    def _count(self, characters: bytes) -> int:
        return len(self._text) - len(self._text.translate(None, characters))

    @cached_property
    def _words(self) -> list[bytes]:
        return self._text.split()

    def _windows(self) -> Iterator[tuple[bytes, ...]]:
        return zip(
            *(islice(self._words, offset, None) for offset in range(REPEAT_WINDOW))
        )

    @cached_property
    def _lines(self) -> list[bytes]:
        return [line for line in self._text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """Number of words, split on ASCII whitespace."""
        return len(self._words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points across all words."""
        return len(self._text) - self._count(WHITESPACE + UTF8_CONTINUATIONS)

    @cached_property
    def n_symbols(self) -> int:
        return self._count(SYMBOLS)

    @cached_property
    def n_capitals(self) -> int:
        return self._count(ascii_uppercase.encode())

    @cached_property
    def n_small_letters(self) -> int:
        return self._count(ascii_lowercase.encode())

    @cached_property
    def n_lettered_words(self) -> int:
        """Number of words containing an ASCII letter or any non-ASCII character."""
        return len(self._text.translate(None, NON_LETTERS).split())

    @property
    def n_lines(self) -> int:
        """Number of non-blank lines."""
        return len(self._lines)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self._lines) - len(set(self._lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by any occurrence of a repeated word 8-gram."""
        hashes = np.fromiter(map(hash, self._windows()), np.int64)
        sorted_hashes = np.sort(hashes)
        duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if not len(duplicate_hashes):
            return 0
        # Only n-grams with a duplicate hash are held in memory for exact comparison.
        is_candidate = np.isin(hashes, duplicate_hashes).tolist()
        ngram_counts = Counter(compress(self._windows(), is_candidate))
        candidates = compress(enumerate(self._windows()), is_candidate)
        starts = [start for start, ngram in candidates if ngram_counts[ngram] > 1]
        gaps = (
            next_start - start
            for start, next_start in pairwise([*starts, self.n_words])
        )
        return sum(min(gap, REPEAT_WINDOW) for gap in gaps)


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[TextMetrics], bool]


STANDARD_RULES = (
    QualityRule("too_short", lambda text: text.n_words < MIN_WORDS),
    QualityRule(
        "repetition",
        lambda text: 100 * text.n_repeat_words > MAX_REPEAT_PERCENT * text.n_words,
    ),
    QualityRule(
        "repeated_lines", lambda text: text.n_dup_lines >= max(5, 0.6 * text.n_lines)
    ),
    QualityRule("symbols", lambda text: text.n_symbols > 0.2 * text.n_words),
    QualityRule(
        "shouting",
        lambda text: text.n_capitals > max(text.n_small_letters, text.word_chars / 4),
    ),
    QualityRule("few_letters", lambda text: text.n_lettered_words < 0.6 * text.n_words),
    QualityRule(
        "word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 20 * text.n_words,
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and CPU seconds per text, measured on a sample."""

    rule: QualityRule
    rejected: float
    seconds: float


def estimate_rules(
    sample: list[bytes], rules: Sequence[QualityRule]
) -> list[RuleEstimate]:
    """Profile each rule independently on the sample and sort by descending rejection rate per cost."""
    estimates, sample_size = [], max(len(sample), 1)
    for rule in rules:
        start_time = time.thread_time()
        n_rejected = sum(rule.rejects(TextMetrics(text)) for text in sample)
        estimates.append(
            RuleEstimate(
                rule,
                n_rejected / sample_size,
                (time.thread_time() - start_time) / sample_size,
            )
        )
    clock_resolution = time.get_clock_info("thread_time").resolution
    return sorted(
        estimates,
        key=lambda e: (-e.rejected / (e.seconds + clock_resolution), e.seconds),
    )


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    report: Sequence[str] = (),
    *,
    text: str = "text",
    sample_rows: int = 500,
    sample_bytes: int = 4 << 20,
) -> DataFrame:
    """Add the :class:`TextMetrics` listed in ``report``, plus ``rejected_by`` and ``kept`` columns.

    ``kept`` is true if no rule rejects the text. ``rejected_by`` is the first rule to reject it.
    Rule order depends on measured cost, so this can vary between runs if several rules match.

    Null text is treated as empty, which the standard rules reject, and long texts are not truncated.
    Duplicate rows are preserved and empty input yields empty output. Existing columns pass through,
    except that any with the same name as a new column are overwritten.
    """
    texts_df = documents.select(text_bytes(text).alias("text"))
    sample = [
        bytes(row.text)
        for row in bounded_sample(texts_df, sample_rows, sample_bytes).collect()
    ]
    ordered_rules = [estimate.rule for estimate in estimate_rules(sample, rules)]

    def evaluate_batch(texts: list[bytes]) -> Iterator[tuple]:
        for metrics in map(TextMetrics, texts):
            rejected_by = next(
                (rule.name for rule in ordered_rules if rule.rejects(metrics)), None
            )
            yield *(
                getattr(metrics, name) for name in report
            ), rejected_by, rejected_by is None

    metrics_ddl = "".join(f"{name} long, " for name in report)
    return with_text_metrics(
        documents,
        text,
        evaluate_batch,
        f"{metrics_ddl}rejected_by string, kept boolean",
    )
