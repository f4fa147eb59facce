"""Small test corpora. All text, including the corrupt samples, is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = [
    "ka",
    "lo",
    "mir",
    "ten",
    "shu",
    "vo",
    "ber",
    "ni",
    "gal",
    "zu",
    "é",
    "ost",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE\x0b",
    "one\x00",
    "It's the DOG's, isn't it?... 12.5% off,now.",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "e\N{COMBINING ACUTE ACCENT}. \N{COMBINING ACUTE ACCENT}x İstanbul ΟΔΟΣ STRAẞE ﬁn",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}line\x85next\x1cfield 队伍 \U00020bb7 🙂🙂",
    "a" * 3000,
    "a" * 2999 + "b",
    "!!! ??? 123",
]
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "key id lot digest block pool shard line lines number site line_hash size node ids score "
    "lang_pred kept n_words n_tokens n_bytes n_lines n_hit items spans start component_id"
).split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text: str, seed: int, edits: int) -> str:
    """Return ``text`` with ``edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), edits):
        words[position] = f"edit{rng.randrange(20)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case and very long texts, duplicate rows and IDs, and a null ID."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, None, generate_text(1, 30_000), generate_text(2, 40)],
            start=-3,
        )
    )
    return [*rows, rows[-1], (0, generate_text(3, 25)), (None, generate_text(4, 30))]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(make_df("doc_id long, text string", rows))
