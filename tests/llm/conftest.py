"""Small made-up documents with odd rows, shared by the tests of this folder."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, part string, fingerprint string"


def as_documents(spark, rows):
    """Documents from (doc_id, text, source) with further columns whose names clash with those the jobs make."""
    data = [(i, t, "en", s, None if t is None else len(t), "x", "y", "z") for i, t, s in rows]
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    rng = random.Random(7)
    words = ["alpha", "Beta", "gamma's", "délta", "12", "straße", "of", "the", "x,y", "<|endoftext|>", "世界", "end."]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    texts = [None, "", "   ", "\n\t", "one", " lead", "trail ", "two  spaces\n\n and more", "x" * 5000]
    texts += [" ".join(rng.choices(words, k=30_000)), *prose, *prose[:9], prose[0].replace(" ", "\n "), prose[0]]
    return [(i * 3 - 5, text, rng.choice(["a", "b", "B", "", None, "é"])) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return as_documents(spark, odd_rows).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return as_documents(spark, [])


@pytest.fixture(scope="session")
def tokenizers_folder():
    return Path(os.environ["TOKENIZER_DIR"])
