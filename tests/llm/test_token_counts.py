"""Prefix token counts, checked against the `tokenizers` library run on every prefix."""

import os
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.llm.byte_pairs import MIN_VECTORIZED_WORDS, BpeEncoder, Vocabulary
from creditloom.llm.token_counts import count_tokens, count_prefix_tokens, truncate
from tests.llm.support import make_documents, random_text
from tests.support import rows

FRAGMENTS = [
    *["the", " understanding", "a" * 25, "=" * 20, "2019", "٣", "½"],
    *[" ", "  ", "\n", "\n\n", "\t", "\xa0", "\u3000", "\x85", "\x1c", "\0"],
    *["é", "語", "🙂", "\u0301"],
    *["'", "'s", "'ll", "'re", "'ve", "'d", "'m", "'t", "'S", "l", "r", "e", ".", "!?"],
    *["<|endoftext|>", "<|endof", "text|>"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return BpeEncoder(vocabulary)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(TEXTS, min_size=1, max_size=4),
    section_bytes=st.sampled_from([3, 10_000]),
)
def test_token_ids_and_prefix_counts_match_reference(
    encoder, true_ids, texts, section_bytes
):
    column = pa.array(texts, pa.string())
    with mock.patch("creditloom.llm.byte_pairs.SECTION_BYTES", section_bytes):
        encoded = encoder.encode(column)
        prefix_counts = encoder.prefix_counts(column)
    assert [ids.tolist() for ids in encoded] == list(map(true_ids, texts))
    for text, counts in zip(texts, prefix_counts, strict=True):
        data = text.encode()
        prefixes = [
            data[: offset + 1].decode(errors="ignore") for offset in range(len(data))
        ]
        assert counts.tolist() == [len(true_ids(prefix)) for prefix in prefixes]


def test_many_long_words_use_vectorized_encoding(encoder, true_ids):
    text = "。".join(random_text(n, 10 + n % 30).replace(" ", "語") for n in range(600))
    with mock.patch.object(
        encoder, "_solve_one", wraps=encoder._solve_one
    ) as solve_one_spy:
        assert encoder.encode(pa.array([text]))[0].tolist() == true_ids(text)
    assert solve_one_spy.call_count <= MIN_VECTORIZED_WORDS


def test_count_tokens_handles_null_duplicate_and_long_rows(spark, vocabulary, true_ids):
    long_texts = [
        random_text(1, 400_000),
        "ab" * 20_000,
        " " * 30_001 + "x",
        random_text(2, 3000).replace(" ", ""),
    ]
    records = [
        (1, None),
        (2, ""),
        (None, "x"),
        (3, "a<|endoftext|>"),
        (3, "a<|endoftext|>"),
    ]
    records += [*enumerate(long_texts, 10), (20, " a" * 512), (21, " a" * 513)]
    counts_df = count_tokens(make_documents(spark, records), vocabulary)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            n_tokens := len(true_ids(text)),
            n_tokens > 512,
        )
        for doc_id, text in records
    ]
    actual = rows(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert actual == sorted(expected, key=lambda row: row[0] or 0)
    assert count_tokens(make_documents(spark, []), vocabulary).isEmpty()


@pytest.mark.parametrize("limit", [0, 2, 5, 100])
def test_stored_prefix_counts_support_truncation_and_lookup(
    spark, vocabulary, true_ids, limit
):
    texts = [
        "",
        "an understanding they'll reach\n\nsoon",
        "語語🙂 é🙂🙂",
        "a <|endoftext|> b c d",
    ]
    docs_df = make_documents(spark, enumerate(texts)).select("doc_id", "text")
    counts_df = count_tokens(docs_df, vocabulary, limit, keep_table=True).join(
        docs_df, "doc_id"
    )
    result_df = counts_df.select(
        "text",
        "fit_bytes",
        "fit_tokens",
        truncate(F.col("text"), "prefix_tokens", limit).alias("cut"),
        count_prefix_tokens("prefix_tokens", F.lit(limit)).alias("in_prefix"),
    )
    for text, fit_bytes, fit_tokens, truncated, prefix_count in result_df.collect():
        prefixes = [text[:end] for end in range(len(text) + 1)]
        assert (
            truncated
            == [prefix for prefix in prefixes if len(true_ids(prefix)) <= limit][-1]
        )
        assert (fit_bytes, fit_tokens) == (
            len(truncated.encode()),
            len(true_ids(truncated)),
        )
        assert prefix_count == len(
            true_ids(text.encode()[:limit].decode(errors="ignore"))
        )


def test_vocabulary_loads_by_path_or_uri_and_rejects_non_byte_level(
    spark, tokenizer_file
):
    by_uri = Vocabulary.load(spark, f"file://{os.path.abspath(tokenizer_file)}")
    assert by_uri.ids.tolist() == Vocabulary.load(spark).ids.tolist()
    with pytest.raises(ValueError, match="Only byte-level"):
        Vocabulary.load(
            spark, os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
        )
