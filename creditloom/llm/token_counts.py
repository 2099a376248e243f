"""Token counts, truncation points and token budgets, derived from per-prefix token counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import to_list_array, rebatch_by_bytes
from creditloom.llm.byte_pairs import BpeEncoder, Vocabulary
from creditloom.llm.documents import select_texts

TOKEN_LIMIT = 512


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limit: int = TOKEN_LIMIT,
    keep_table: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens`, `over_limit`, `fit_bytes` and `fit_tokens` per row.

    The last two describe the longest prefix of complete characters within `limit` tokens. With
    `keep_table`, `prefix_tokens` holds the token count of every prefix, so `count_prefix_tokens`
    and `truncate` can apply other limits to a stored result without tokenizing again.

    Null text is treated as empty, long texts are counted in full, and each special token counts as
    one token. Null ids and duplicate rows are preserved. Empty input returns no rows; other columns
    are ignored.
    """
    if limit < 0:
        raise ValueError("The limit cannot be negative")

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BpeEncoder(vocabulary)
        for batch in rebatch_by_bytes(batches):
            prefix_counts = encoder.prefix_counts(batch["text"])
            stats = np.array(
                [
                    _summarise_prefix_counts(counts, text.as_buffer(), limit)
                    for counts, text in zip(prefix_counts, batch["text"], strict=True)
                ],
                np.int64,
            )
            columns = [batch["doc_id"], *stats.T]
            if keep_table:
                columns.append(
                    to_list_array(np.concatenate(prefix_counts), stats[:, 0])
                )
            yield pa.record_batch(columns, list(schema))

    schema = dict.fromkeys(
        ["doc_id", "n_bytes", "n_tokens", "fit_bytes", "fit_tokens"], "long"
    )
    if keep_table:
        schema["prefix_tokens"] = "array<int>"
    result = select_texts(docs).mapInArrow(
        count_batch_tokens, ", ".join(map(" ".join, schema.items()))
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return result.select(*result.columns[:3], over_limit, *result.columns[3:])


def count_prefix_tokens(prefix_tokens: Column | str, n_bytes: Column) -> Column:
    """Return the token count of the complete characters in a text's first `n_bytes` bytes."""
    return F.coalesce(
        F.get(prefix_tokens, F.least(n_bytes, F.size(prefix_tokens)) - 1), F.lit(0)
    )


def truncate(text: Column, prefix_tokens: Column | str, limit: int) -> Column:
    """Return the longest prefix of a text that encodes to at most `limit` tokens."""
    data = text.cast("binary")
    valid_lengths = F.transform(
        prefix_tokens, lambda count, i: F.when(count <= limit, i + 1)
    )
    max_length = F.coalesce(F.array_max(valid_lengths), F.lit(0))
    # The longest prefix within the limit can end up to three bytes into a UTF-8 character.
    prefixes = [
        data.substr(F.lit(1), max_length - trim).cast("string") for trim in range(4)
    ]
    return F.coalesce(*map(F.try_validate_utf8, prefixes))


def _summarise_prefix_counts(
    counts: np.ndarray, text: pa.Buffer, limit: int
) -> tuple[int, int, int, int]:
    """Return `(n_bytes, n_tokens, fit_bytes, fit_tokens)` for one text.

    Prefix counts can decrease when a word is completed, so search for the last one within `limit`.
    """
    tokens_by_length = np.append(np.int32(0), counts)
    fit_bytes = np.flatnonzero(tokens_by_length <= limit)[-1]
    while fit_bytes < len(counts) and text[fit_bytes] & 0xC0 == 0x80:
        fit_bytes -= 1
    return len(counts), tokens_by_length[-1], fit_bytes, tokens_by_length[fit_bytes]
