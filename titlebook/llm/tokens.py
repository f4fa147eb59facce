"""Tokenize texts using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats, so when tokens cannot cross word boundaries, each worker caches
results per word and tokenizes only the cache misses. The IDs match those from tokenizing the full text.
"""

import json
import os
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from titlebook.llm.arrays import to_binary_array, offsets_from_lengths

TOKEN_ID = np.dtype("<u4")
# With these settings, no token contains whitespace or combines a letter with a period or comma.
WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
# Cache capacity, enough for about a million words and their token IDs.
MEMO_BYTES = 32 << 20
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 128


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized to the executors with the job."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a ``.json`` tokenizer file from a local directory (default: ``$TOKENIZER_DIR``)."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def settings(self) -> dict:
        return json.loads(self.definition)


def get_tokenizer_steps(stage: dict | None) -> list[dict]:
    """Return the steps in a normalizer or pre-tokenizer config."""
    if stage is None:
        return []
    return stage.get("normalizers", stage.get("pretokenizers", [stage]))


def _is_wordwise(config: dict) -> bool:
    pre_tokenizers = get_tokenizer_steps(config["pre_tokenizer"])
    return (
        pre_tokenizers[:1] == [WORDWISE_SPLIT]
        and bool(config["model"].get("end_of_word_suffix"))
        and [step["type"] for step in pre_tokenizers[1:]] == ["ByteLevel"]
        and all(
            step in WORDWISE_NORMALIZERS
            for step in get_tokenizer_steps(config["normalizer"])
        )
        and not any(
            re.search(r"[\s.,]", token["content"]) for token in config["added_tokens"]
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[1:]`` of spaces, newlines, and periods or commas after a letter."""
    previous, current = data[:-1], data[1:]
    follows_letter = (previous | 0x20) - ord("a") < 26
    is_punctuation = (current == ord(".")) | (current == ord(","))
    return (
        (current == ord(" "))
        | (current == ord("\n"))
        | (follows_letter & is_punctuation)
    )


class PieceEncoder(Protocol):
    """Encodes pieces of text into cacheable values, such as token IDs."""

    value_type: pa.DataType

    def __init__(self, vocabulary: Vocabulary): ...

    def read(self, text: str) -> object:
        """Encode arbitrary text as a single value."""

    def read_words(self, text: str) -> list:
        """Encode a text of letters and spaces, returning one value per pre-tokenized word."""


class PieceCache:
    """Splits texts at boundaries that no token crosses and caches the encoder's output per piece.

    The cache is an Arrow table, which uses a quarter of the memory of a dict.
    """

    def __init__(self, vocabulary: Vocabulary, reader: PieceEncoder):
        self._wordwise = _is_wordwise(vocabulary.settings())
        self._reader = reader
        self._known = pa.schema(
            {"piece": pa.binary(), "value": reader.value_type}
        ).empty_table()

    def __call__(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the encoded value of each piece in order, with per-text offsets."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = offsets_from_lengths([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._wordwise:
            is_boundary[1:-1] = _word_starts(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        values = self._values(pieces.dictionary).take(pieces.indices)
        return values, np.searchsorted(piece_offsets, text_offsets)

    def _values(self, pieces: pa.Array) -> pa.Array:
        # Build the hash table on the small set of distinct pieces, so the cache needs no index.
        match_idx = pc.index_in(self._known["piece"], value_set=pieces)
        cached_values = self._known["value"].filter(match_idx.is_valid())
        hit_idx = match_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(pieces)), hit_idx)
        new_pieces = pieces.take(miss_idx)
        new_values = pa.array(self._read(new_pieces), self._reader.value_type)
        self._remember(pa.table([new_pieces, new_values], schema=self._known.schema))
        inverse_idx = np.empty(len(pieces), np.int64)
        inverse_idx[np.concatenate([hit_idx, miss_idx])] = np.arange(len(pieces))
        return pa.concat_arrays([*cached_values.chunks, new_values]).take(inverse_idx)

    def _remember(self, entries: pa.Table) -> None:
        entries = entries.filter(
            pc.less_equal(pc.binary_length(entries["piece"]), MAX_CACHED_WORD_BYTES)
        )
        if not len(entries) or entries.nbytes > MEMO_BYTES:
            return
        batches = self._known.to_batches()
        cache_bytes = self._known.nbytes + entries.nbytes
        if cache_bytes > MEMO_BYTES:
            # Frequent words are cached early, so evict the newest entries first.
            while batches and cache_bytes > MEMO_BYTES * 3 // 4:
                cache_bytes -= batches.pop().nbytes
        # Each batch adds overhead to every lookup, so coalesce small batches.
        small_tail = (
            [batches.pop()] if batches and batches[-1].nbytes < MEMO_BYTES // 64 else []
        )
        batches.append(pa.concat_batches([*small_tail, *entries.to_batches()]))
        self._known = pa.Table.from_batches(batches)

    def _read(self, pieces: pa.Array) -> list:
        """Encode pieces, batching alphabetic words for a 3x speedup over individual calls."""
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        alpha_idx = [
            index for index, text in enumerate(texts) if text.lstrip(" \n").isalpha()
        ]
        values = {}
        for start in range(0, len(alpha_idx) if self._wordwise else 0, WORDS_PER_CALL):
            batch_idx = alpha_idx[start : start + WORDS_PER_CALL]
            batch_values = self._reader.read_words(
                " ".join(texts[index] for index in batch_idx)
            )
            # Normalization can split a word in two, which misaligns the values with the inputs.
            if len(batch_values) == len(batch_idx):
                values.update(zip(batch_idx, batch_values))
        return [
            values[index] if index in values else self._reader.read(text)
            for index, text in enumerate(texts)
        ]


@lru_cache(maxsize=1)
def worker_memo(vocabulary: Vocabulary, reader: type[PieceEncoder]) -> PieceCache:
    """Return the worker process's single :class:`PieceCache`, which is reused across tasks."""
    return PieceCache(vocabulary, reader(vocabulary))


class TokenIdEncoder:
    """Encodes text with ``tokenizers`` and returns the token IDs as bytes."""

    value_type = pa.binary()

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = vocabulary.tokenizer()
        suffix = vocabulary.settings()["model"].get("end_of_word_suffix") or ""
        token_to_id = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
        self._ends_word[list(token_to_id.values())] = [
            token.endswith(suffix) for token in token_to_id
        ]

    def read(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID).tobytes()

    def read_words(self, text: str) -> list[bytes]:
        id_bytes = self.read(text)
        word_end_idx = np.flatnonzero(
            self._ends_word[np.frombuffer(id_bytes, TOKEN_ID)]
        )
        end_offsets = ((word_end_idx + 1) * TOKEN_ID.itemsize).tolist()
        return [id_bytes[start:end] for start, end in pairwise([0, *end_offsets])]


def encode(
    vocabulary: Vocabulary, texts: list[bytes], end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize UTF-8 texts, appending ``end_id`` to each. Return flat token IDs and per-text offsets."""
    pieces, text_offsets = worker_memo(vocabulary, TokenIdEncoder)(texts)
    offsets = (
        offsets_from_lengths(pc.binary_length(pieces).to_numpy())[text_offsets]
        // TOKEN_ID.itemsize
    )
    # A newly built binary array stores its values contiguously in its last buffer.
    token_ids = np.frombuffer(pieces.buffers()[-1] or b"", TOKEN_ID, offsets[-1])
    return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
