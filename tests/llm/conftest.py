"""Small document tables for the text-corpus operators."""

from __future__ import annotations

import random

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented text, made up for the tests."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "vel", "nor", "pi", "da"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


#: Null, empty, blank, repeated, short, long, accented and unusual texts.
ODD_TEXTS = [None, None, "", " \n\t ", "one", "one", "two words", "é 日本 😀", "a  b\n\nc \x0b d", "<|endoftext|> x",
             "x" * 5000, prose(1, 40), prose(1, 40), prose(2, 6000), "1 " * 300, "word " * 100]


@pytest.fixture
def save_documents(spark, tmp_path):
    """Write (doc_id, text, source) rows as a documents table and return its folder."""

    def save(rows):
        folder = str(tmp_path)
        full = [(i, text, "en", source, len(text or "")) for i, text, source in rows]
        spark.createDataFrame(full, DOCUMENT_SCHEMA).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
        return folder

    return save


@pytest.fixture
def odd_documents(save_documents):
    rows = [(i, text, f"s{i % 3}" if i % 5 else None) for i, text in enumerate(ODD_TEXTS)]
    return save_documents([*rows, (None, "no id here", "s1"), rows[4], rows[11]])
