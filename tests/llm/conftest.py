import os
from collections.abc import Callable, Iterator

import pytest
from tokenizers import Tokenizer

from titlebook.llm.queries import VOCABULARY_FILE
from titlebook.llm.tokens import Vocabulary
from titlebook.session import temporary_settings


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that maps a whole text to token IDs using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def small_batches(spark) -> Iterator[None]:
    """Simulate large data with tiny Arrow batches and no shuffle partition coalescing."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with temporary_settings(spark, overrides):
        yield
