"""Count byte-pair encoding (BPE) tokens without materializing token IDs."""

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from titlebook.llm.arrays import segment_sums
from titlebook.llm.tokens import Vocabulary, get_tokenizer_steps, worker_memo
from titlebook.llm.workers import with_text_metrics

# Each heap entry packs the merge rank (high bits) and the left symbol's position (low bits).
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
NO_SYMBOL = -1


class BpeTokenCounter:
    """Counts the tokens of a byte-level BPE vocabulary.

    The library only normalizes and splits the text. The merges are made here.
    """

    value_type = pa.int64()

    def __init__(self, vocabulary: Vocabulary):
        config = vocabulary.settings()
        tokenizer = vocabulary.tokenizer()
        _validate_byte_level_bpe(config)
        model = config["model"]
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._symbols = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        # The extra last entry is an empty sentinel for NO_SYMBOL lookups.
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(self._symbols.values()) + 2)
        ]
        self._products: list[int] = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[self._symbols[left]][self._symbols[right]] = rank
            self._products.append(self._symbols[left + right])

    def read(self, text: str) -> int:
        """Return the text's token count. Each special token string counts as one token."""
        parts = self._special.split(text)
        return len(parts) - 1 + sum(sum(self.read_words(part)) for part in parts)

    def read_words(self, text: str) -> list[int]:
        """Return each word's token count: its byte length minus the number of merges."""
        return [
            len(word) - self._merges(word)
            for word, _ in self._split(self._normalize(text))
        ]

    def _merges(self, word: str) -> int:
        """Count the merges of adjacent symbols, applied lowest rank first and leftmost on ties.

        Symbols are stored in a doubly linked list. Stale heap entries, whose pair changed after
        they were pushed, are skipped, so a word of n bytes takes O(n log n) time.
        """
        ranks, merged_ids = self._ranks, self._products
        symbols = [*map(self._symbols.__getitem__, word), NO_SYMBOL]
        symbols[-2] = self._symbols[word[-1] + self._word_end]
        next_idx = list(range(1, len(word) + 2))
        prev_idx = list(range(-1, len(word)))
        heap = [
            rank << POSITION_BITS | left
            for left in range(len(word) - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            entry = heappop(heap)
            rank, left = entry >> POSITION_BITS, entry & POSITION_MASK
            right = next_idx[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            n_merges += 1
            merged_id = symbols[left] = merged_ids[rank]
            symbols[right] = NO_SYMBOL
            predecessor = prev_idx[left]
            successor = next_idx[right]
            next_idx[left], prev_idx[successor] = successor, left
            if (rank := ranks[symbols[predecessor]].get(merged_id)) is not None:
                heappush(heap, rank << POSITION_BITS | predecessor)
            if (rank := ranks[merged_id].get(symbols[successor])) is not None:
                heappush(heap, rank << POSITION_BITS | left)
        return n_merges


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or all(
            step["type"] != "ByteLevel"
            for step in get_tokenizer_steps(config["pre_tokenizer"])
        )
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        or any(
            token["normalized"] and config["normalizer"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "tokens can be counted only for plain byte-level BPE vocabularies"
        )


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns. No BOS or EOS token is added to the count.

    Both are zero for null or empty text, and long texts are not truncated. Duplicate rows are
    preserved and empty input yields empty output. Existing columns pass through, except that any
    with the same name as a new column are overwritten.
    """
    _validate_byte_level_bpe(vocabulary.settings())

    def count_batch(texts: list[bytes]) -> Iterator[tuple[int, int]]:
        counts, offsets = worker_memo(vocabulary, BpeTokenCounter)(texts)
        return zip(map(len, texts), segment_sums(counts.to_numpy(), offsets).tolist())

    return with_text_metrics(
        documents, text_col, count_batch, "n_bytes long, n_tokens long"
    )
