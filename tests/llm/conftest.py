"""Fixtures for the text operators."""

import os

import pytest
from tokenizers import Tokenizer

from creditloom.llm.byte_pairs import DEFAULT_TOKENIZER, Vocabulary
from tests.support import settings


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def vocabulary(tokenizer_file) -> Vocabulary:
    with open(tokenizer_file, encoding="utf-8") as file:
        return Vocabulary.parse(file.read())


@pytest.fixture(scope="session")
def true_ids(tokenizer_file):
    """The ids of a text as the `tokenizers` library gives them."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(params=["small", "hot and large"])
def any_scale(request, spark, monkeypatch):
    """Run a test as small data runs, and again on the paths for hot keys and large tables."""
    if request.param == "small":
        yield
        return
    for name, value in {
        "operators.lookup.BROADCAST_ROWS": -1,
        "llm.repeats.SAMPLE_SHARE": 0.7,
        "llm.repeats.HOT_ROWS": 4,
        "llm.components.EDGES_PER_TASK": 40,
        "llm.incidence.HOT_COLUMN_ROWS": 12,
        "llm.incidence.MERGED_ENTRIES": 20,
        "llm.near_copies.STRIPE_ROWS": 5,
        "llm.tile_products.PANEL_COLUMNS": 7,
    }.items():
        monkeypatch.setattr(f"creditloom.{name}", value)
    large = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large):
        yield
