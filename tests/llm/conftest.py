"""Documents made up for these tests, with nulls, repeats, ties, long texts and clashing column names."""

import os
import random

import pytest

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, bucket string, node string, measures int"

WORDS = {
    "en": "the of and river stone light walking under green morning people often carry small boats along quiet water while children sing near old houses".split(),
    "de": "der und nicht über straße wälder morgen menschen tragen kleine boote durch stille gewässer während kinder singen neben alten häusern groß".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    made = [draw.choice(WORDS[lang]) + (draw.choice(WORDS[lang]) if draw.random() < 0.7 else "") for _ in range(words)]
    return " ".join(made)


def vocabulary(name: str) -> bytes:
    with open(os.path.join(FOLDER, name), "rb") as f:
        return f.read()


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts; ids count up, columns named like internal ones are present."""

    def make(texts, first_id=0, lang="en"):
        rows = [(first_id + i, t, lang, "made", len(t) if t else None, "x", "y", 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, white space only, one word, non-Latin, odd white space, a very long text, repeats."""
    return [
        None, "", " \n\t ", "word", "世界 こんにちは", "a  b \r\n\x1c c d  ", "é́ ß Σς\n\nTwo  spaces.", "x" * 50_000,
        prose(1, 30_000), prose(2, 80), prose(2, 80),
    ]
