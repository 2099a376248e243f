"""Pack tokenized documents into training sequences, splitting only those that are too long.

Spark tokenizes and splits the documents, then counts the pieces by length. The bin packing search
only needs this histogram, which has at most one row per possible length. The resulting plan lists
the slots for each length, and the n-th piece of a length is assigned to the n-th slot. Packing is
therefore global without collecting any pieces to the driver.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value per row, which
`numpy.frombuffer(ids, TOKEN_ID_DTYPE)` reads without copying.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import to_binary_array, expand_ranges, rebatch_by_bytes
from creditloom.llm.bin_completion import (
    MAX_SEARCH_STEPS,
    PackingPlan,
    count_bins,
    plan_bins,
)
from creditloom.llm.byte_pairs import BpeEncoder, Vocabulary
from creditloom.llm.documents import select_texts
from creditloom.operators.ranking import with_row_number
from creditloom.sources.scratch import checkpoint_to_parquet
from creditloom.sources.tables import create_local_table

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
TOKEN_ID_DTYPE = "<u4"

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = "length long, before long, upto long, each long, first_sequence long, first_offset long"


class PackingResult(NamedTuple):
    """Packed pieces: `short` pieces share sequences, and `full` pieces each fill a sequence."""

    short: DataFrame
    full: DataFrame

    def pieces(self) -> DataFrame:
        """Return all pieces with their `sequence_id` and `offset`, contiguous within a sequence."""
        return self.short.unionByName(self.full)

    def sequences(self) -> DataFrame:
        """Return `n_tokens`, the pieces' `doc_ids` and `offsets`, and `ids` per `sequence_id`."""
        piece_struct = F.struct("offset", "doc_id", "ids")
        grouped_df = self.short.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(piece_struct)).alias("parts"),
        )
        return grouped_df.union(
            self.full.select("sequence_id", "length", F.array(piece_struct))
        ).select(
            "sequence_id",
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            _concat_binary(F.col("parts.ids")).alias("ids"),
        )


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split it into pieces of `capacity` tokens.

    Only a document's first piece may be shorter. Returns one row per piece with `doc_id`, its index
    `piece`, its `start` offset in the document, `length` and `ids`.

    A null or empty text produces only the EOS token, and texts are never truncated. Null ids and
    duplicate rows are processed normally. Empty input returns no rows, and extra columns are
    ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BpeEncoder(vocabulary)
        eos = np.array([eos_token_id], np.uint32)
        for batch in rebatch_by_bytes(batches):
            encoded_docs = encoder.encode(batch["text"])
            token_ids = np.concatenate(
                [part for tokens in encoded_docs for part in (tokens, eos)],
                dtype=TOKEN_ID_DTYPE,
            )
            doc_lengths = np.array([len(tokens) + 1 for tokens in encoded_docs])
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            end_offsets = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            piece_lengths = np.minimum(end_offsets, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": end_offsets - piece_lengths,
                    "length": piece_lengths,
                    "ids": to_binary_array(token_ids, piece_lengths),
                }
            )

    return select_texts(docs).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_steps: int = MAX_SEARCH_STEPS,
) -> PackingResult:
    """Pack the output of `tokenize_into_pieces` into the fewest sequences found in `max_steps`.

    Only `doc_id` and `length` are read; other columns are passed through. Pieces of equal length
    are assigned to slots in id order, nulls first, and duplicate rows each get their own slot. A
    full piece becomes its own sequence without a shuffle; the ids of these sequences are not
    consecutive. Empty input produces no sequences.
    """
    checkpointed_df = checkpoint_to_parquet(
        pieces.withColumn("_row", F.monotonically_increasing_id())
    )
    short_df = checkpointed_df.where(F.col("length") != capacity)
    plan = plan_bins(
        dict(short_df.groupBy("length").count().collect()), capacity, max_steps
    )
    # Use a shuffle hash join built on the narrow side to avoid sorting the rows with token ids.
    assigned_df = short_df.join(
        _assign_positions(short_df, plan).hint("shuffle_hash"), "_row"
    )
    full_df = checkpointed_df.where(F.col("length") == capacity).withColumns(
        {
            "sequence_id": count_bins(plan) + F.col("_row"),
            "offset": F.lit(0).cast("long"),
        }
    )
    return PackingResult(assigned_df.drop("_row"), full_df.drop("_row"))


def _assign_positions(pieces: DataFrame, plan: PackingPlan) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each `_row`."""
    slots = create_local_table(pieces.sparkSession, _iter_slots(plan), _SLOT_SCHEMA)
    ranked_df = with_row_number(
        pieces.select("_row", "doc_id", "length"), ["doc_id", "_row"], ["length"]
    )
    assigned_df = ranked_df.join(F.broadcast(slots), "length").where(
        "place > before AND place <= upto"
    )
    slot_index = F.col("place") - F.col("before") - 1
    return assigned_df.select(
        "_row",
        (F.col("first_sequence") + F.call_function("div", slot_index, "each")).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + slot_index % F.col("each") * F.col("length")).alias(
            "offset"
        ),
    )


def _iter_slots(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and their target positions for each bin pattern and length."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern, num_bins in plan:
        offset = 0
        for length, per_bin in Counter(pattern).items():
            yield length, assigned_counts[length], assigned_counts[
                length
            ] + per_bin * num_bins, per_bin, sequence_id, offset
            assigned_counts[length] += per_bin * num_bins
            offset += per_bin * length
        sequence_id += num_bins


def _concat_binary(blobs: Column) -> Column:
    return F.aggregate(blobs, F.lit(b""), lambda acc, blob: F.concat(acc, blob))
