"""Unoptimized reference implementations of the operators in plain Python."""

import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations


def _ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def near_duplicate_groups(rows, size=5, percent=75):
    shingle_sets = [shingles(text, size) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    member_ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    ]
    return [
        (row[0], len(shingle_set), min(ids, default=None))
        for row, shingle_set, ids in zip(rows, shingle_sets, member_ids)
    ]


def checksum(token_ids):
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def contamination(rows, items, window=10):
    """Yield ``(doc_id, word count, matched word positions, matched item IDs)`` for each row."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - window + 1, bool(words))):
            items_by_ngram[tuple(words[i : i + window])].add(item_id)
    ngram_lengths = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for length in ngram_lengths:
            for i in range(len(words) - length + 1):
                if (ngram := tuple(words[i : i + length])) in items_by_ngram:
                    matched_positions.update(range(i, i + length))
                    matched_items |= items_by_ngram[ngram]
        yield doc_id, len(words), tuple(sorted(matched_positions)), tuple(
            sorted(map(str, matched_items - {None}))
        )


def compute_base_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def strip_boilerplate(rows, min_sites):
    """Yield ``(doc_id, cleaned text, n_lines, n_removed)`` for each ``(doc_id, text, site)``."""
    whitespace = " \t\n\x0b\x0c\r"
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if line.strip(whitespace) and site is not None:
                sites_by_line[line.strip(whitespace)].add(site)
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(whitespace)]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )
