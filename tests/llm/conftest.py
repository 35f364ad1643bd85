import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, size string, row string"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs_of(spark):
    """Documents from texts, or from (doc_id, text, source); the columns shard,
    size and row clash with names that operators use."""

    def build(rows):
        full = [row if isinstance(row, tuple) else (i, row, "a") for i, row in enumerate(rows)]
        data = [(i, text, None, source, len(text or ""), 9, "x", "y") for i, text, source in full]
        return spark.createDataFrame(data, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Texts made up for the tests: null, empty, blank, long, repeated and with
    special characters."""
    random.seed(4)
    words = ["Ab", "cd", "the", "ef,", "Größe", "naïve", "日本", "x1", "Σας", "it's", "\x1c", "***"]
    made = [" ".join(random.choices(words, k=k)) for k in (1, 2, 3, 60, 200, 20_000)]
    return [None, "", " \n\t ", "a  b\n\nc", "<|endoftext|>x <|endofTEXT|>", "▁ ▁a", *made, made[3], made[3]]
