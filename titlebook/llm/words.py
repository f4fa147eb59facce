"""Vectorized tokenization into words and n-grams, as offsets and hashes instead of strings."""

import hashlib
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np

from titlebook.llm.arrays import offsets_from_lengths, mix64

SPACE = 0x20
LIMB_BYTES = 8
LIMB_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(LIMB_BYTES + 1)], np.uint64
)
# Maximum word length for vectorized hashing. Longer words are rare and are hashed one at a time.
VECTOR_WORD_BYTES = 32
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
CHUNK_BYTES = 256 << 10
WHITESPACE = re.compile(rb"\s")


def parts_of(text: bytes) -> Iterator[bytes]:
    """Split a text losslessly at whitespace into one or more chunks of about ``CHUNK_BYTES``."""
    start = 0
    while separator := WHITESPACE.search(text, start + CHUNK_BYTES):
        yield text[start : separator.start()]
        start = separator.start()
    yield text[start:]


def make_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256))).lower()


WHITESPACE_SPLIT_TABLE = make_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_SPLIT_TABLE = make_translation_table(
    rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
)


class Words:
    """A tokenized batch of UTF-8 texts. Text i has word indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: list[bytes], translation_table: bytes):
        self._buffer = b" ".join([b"", *texts, b" " * LIMB_BYTES]).translate(
            translation_table
        )
        in_word = np.frombuffer(self._buffer, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = boundaries[0::2] + 1
        self._ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(
            self._starts, offsets_from_lengths([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def spelled(self, start: int, end: int) -> list[bytes]:
        """Return the words in the non-empty index range ``start:end`` as bytes."""
        return self._buffer[self._starts[start] : self._ends[end - 1]].split()

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        limbs = np.ndarray(
            len(self._buffer) - LIMB_BYTES + 1, "<u8", self._buffer, strides=(1,)
        )
        lengths = self._ends - self._starts
        first_limbs = limbs[self._starts] & LIMB_MASKS.take(lengths, mode="clip")
        hashes = mix64(first_limbs + lengths.view(np.uint64) * HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > LIMB_BYTES)
        for offset in range(LIMB_BYTES, VECTOR_WORD_BYTES, LIMB_BYTES):
            remaining = lengths[pending] - offset
            limb = limbs[self._starts[pending] + offset] & LIMB_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ limb)
            pending = pending[remaining > LIMB_BYTES]
        for index in pending:
            digest = hashlib.blake2b(
                self.spelled(index, index + 1)[0], digest_size=8
            ).digest()
            hashes[index] = int.from_bytes(digest)
        return hashes

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every n-gram of ``size`` words within a text."""
        remaining_words = np.repeat(self.bounds[1:], self.counts) - np.arange(
            self.bounds[-1]
        )
        positions = np.flatnonzero(remaining_words >= size)
        num_windows = max(len(self.hashes) - size + 1, 0)
        rolling_hashes = self.hashes[:num_windows].copy()
        for offset in range(1, size):
            rolling_hashes *= HASH_MULTIPLIER
            rolling_hashes += self.hashes[offset : offset + num_windows]
        return positions, mix64(rolling_hashes[positions])

    def whole(self, texts: np.ndarray) -> np.ndarray:
        """Hash each short text indexed by ``texts`` as a single n-gram of all its words."""
        rolling_hashes = np.zeros(len(texts), np.uint64)
        for offset in range(self.counts[texts].max(initial=0)):
            has_word = self.counts[texts] > offset
            rolling_hashes[has_word] *= HASH_MULTIPLIER
            rolling_hashes[has_word] += self.hashes[
                self.bounds[texts[has_word]] + offset
            ]
        return mix64(rolling_hashes)
