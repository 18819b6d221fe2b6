from collections.abc import Callable

import pytest

from hoopframe.llm.queries import TOKENIZER_FILE
from hoopframe.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def encode(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """Return a function that encodes a full text to token IDs by calling the tokenizer directly."""
    tokenizer = vocabulary.tokenizer()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
