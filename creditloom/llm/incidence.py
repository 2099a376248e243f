"""Build a sparse document-by-shingle incidence matrix, reduced for similarity search.

The matrix is shuffled as cells of packed arrays. It is first partitioned by column to drop the
shingles (word n-grams) that occur in only one document. The remaining columns are repartitioned by
posting list, and columns with identical posting lists are merged into one weighted column, called a
*passage*. Both steps preserve all pairwise intersection sizes. Only the passages are then
repartitioned by row.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays, repeats
from creditloom.llm.cells import BlockPacker
from creditloom.sources.scratch import checkpoint

# Bytes of input text per block, and the document count at which a column is partitioned by row.
BLOCK_TEXT_BYTES = 10_000_000
HOT_COLUMN_ROWS = 20_000
# Limit on the entries of a single passage that are merged in one block.
MERGED_ENTRIES = 200_000

_COLUMN_BLOCK_LAYOUT = {"doc_id": "<i8", "digest": "<i8", "weight": "<i4"}
_ROW_BLOCK_LAYOUT = {
    "doc_id": "<i8",
    "holders": "<i8",
    "passage": "<i8",
    "anchor": "<i8",
    "weight": "<i4",
}
_ROW_SCHEMA = (
    "doc_id long, size long, passages array<long>, weights array<int>, anchors array<long>, "
    "tight boolean, typicality double, shape binary"
)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit digest of each text's distinct word n-grams.

    Words are split on ASCII whitespace and A-Z is lowercased. A non-blank text with fewer than
    `width` words produces a single n-gram.
    """
    words = arrays.encode_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    lengths = np.bincount(words.owners, minlength=len(texts))
    # Zero-pad each text so that a short text still fills one window.
    starts = arrays.lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.expand_ranges(starts[:-1], lengths)] = arrays.digests(
        words.vocabulary
    )[words.codes]

    counts = np.maximum(lengths - width + 1, lengths > 0)
    digests = arrays.compute_rolling_hashes(padded, width)[
        arrays.expand_ranges(starts[:-1], counts)
    ].view(np.int64)
    for start, end in pairwise(arrays.lengths_to_offsets(counts).tolist()):
        digests[start:end].sort()
    text_indices = np.repeat(np.arange(len(texts)), counts)
    distinct_indices = arrays.find_run_starts(text_indices, digests)
    return text_indices[distinct_indices], digests[distinct_indices]


def build_reduced_matrix(
    docs: DataFrame, width: int, percent: int, block_bytes: int
) -> DataFrame:
    """Build one matrix row per non-blank document. Document ids must be unique.

    `size` is the number of distinct n-grams. If fewer than `percent` percent of them occur in other
    documents, the document cannot reach the threshold and its `shape` is null. Other rows have:

    - `passages` and `weights`: the document's passages and their n-gram counts;
    - `anchors`: for each of its rarest passages, the first document containing that passage. This
      is a prefix filter: a similar document must share one of these passages, and hence an anchor;
    - `tight`: whether it shares enough n-grams to be the smaller document of a similar pair;
    - `typicality`: the mean log document frequency of its n-grams;
    - `shape`: a signature shared by `tight` documents that differ only in n-grams unique to each.
      Such documents are similar to each other and to the same set of other documents.
    """
    sample_df = checkpoint(repeats.sample_for_planning(docs))
    sampled_bytes = sample_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_blocks = max(
        math.ceil(sampled_bytes / repeats.SAMPLE_SHARE / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    sample_shingles = sample_df.mapInArrow(
        partial(_iter_shingle_entries, width), "doc_id long, digest long"
    )
    hot = (
        repeats.find_hot_digests(sample_shingles, HOT_COLUMN_ROWS)
        .toArrow()
        .sort_by("digest")
    )

    column_packer = BlockPacker(num_blocks, _COLUMN_BLOCK_LAYOUT)
    row_packer = BlockPacker(num_blocks, _ROW_BLOCK_LAYOUT)
    # Larger text batches produce fuller cells, but shingling is the most memory-intensive step.
    partition_fn = partial(
        _partition_by_column, width, column_packer, hot, block_bytes // 5 + 1
    )
    cells_df = docs.mapInArrow(partition_fn, column_packer.schema)
    cells_df = column_packer.per_block(
        cells_df,
        partial(_partition_shared_columns, column_packer, hot),
        column_packer.schema,
    )
    cells_df = column_packer.per_block(
        cells_df,
        partial(_merge_columns_into_passages, row_packer, hot),
        row_packer.schema,
    )
    return row_packer.per_block(
        cells_df, lambda _, *entries: _assemble_rows(percent, *entries), _ROW_SCHEMA
    )


class _Columns(NamedTuple):
    """Weighted columns as concatenated posting lists. Only hot column fragments keep a digest."""

    ids: np.ndarray
    lengths: np.ndarray
    digests: np.ndarray
    weights: np.ndarray

    def starts(self) -> np.ndarray:
        return arrays.lengths_to_offsets(self.lengths)[:-1]

    def keys(self) -> np.ndarray:
        """Return an order-independent hash of each posting list."""
        hashes = arrays.mix64(self.ids).view(np.int64)
        return np.add.reduceat(hashes, self.starts()) + self.digests

    def merged(self) -> "_Columns":
        """Merge identical posting lists, summing their weights."""
        _, first_indices, inverse = np.unique(
            self.keys(), return_index=True, return_inverse=True
        )
        ids = self.ids[
            arrays.expand_ranges(
                self.starts()[first_indices], self.lengths[first_indices]
            )
        ]
        weights = np.bincount(inverse, self.weights).astype(np.int32)
        return _Columns(
            ids, self.lengths[first_indices], self.digests[first_indices], weights
        )


def _iter_shingle_entries(
    width: int, batches: Iterator[pa.RecordBatch], text_bytes: int = arrays.SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, text_bytes):
        text_indices, digests = compute_shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(text_indices), "digest": digests}
        )


def _partition_by_column(
    width: int,
    cells: BlockPacker,
    hot: pa.Table,
    text_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition entries by column, or by row for hot columns. A row's first entry stores its size."""
    partition_id = TaskContext.get().partitionId()
    num_blocks = cells.blocks
    for entries in _iter_shingle_entries(width, batches, text_bytes):
        ids = entries["doc_id"].to_numpy()
        digests = entries["digest"].to_numpy()
        row_starts = arrays.find_run_starts(ids)
        sizes = np.zeros(len(ids), np.int32)
        sizes[row_starts] = np.diff(row_starts, append=len(ids))
        target_blocks = digests % num_blocks
        is_hot = arrays.to_numpy_mask(
            pc.is_in(entries["digest"], hot["digest"].combine_chunks())
        )
        target_blocks[is_hot] = _assign_row_blocks(ids[is_hot], num_blocks)
        yield cells.pack(
            partition_id, target_blocks, doc_id=ids, digest=digests, weight=sizes
        )


def _partition_shared_columns(
    cells: BlockPacker, hot: pa.Table, block: int, *entries: np.ndarray
) -> pa.RecordBatch:
    """Repartition a block's shared columns by posting list.

    A column's first entry stores its weight. Each row size is passed on as a single-entry column.
    """
    ids, digests, sizes = entries
    size_indices = np.flatnonzero(sizes)
    size_columns = _Columns(
        ids[size_indices],
        np.ones_like(size_indices),
        np.zeros_like(size_indices),
        sizes[size_indices],
    )

    order = np.argsort(digests)
    digests = digests[order]
    is_hot = np.zeros(len(ids), bool)
    is_hot[arrays.find_matching_indices(digests, hot["digest"].to_numpy())[1]] = True
    equals_next = digests[1:] == digests[:-1]
    shared_indices = np.flatnonzero(
        is_hot | np.append(False, equals_next) | np.append(equals_next, False)
    )
    starts = arrays.find_run_starts(digests[shared_indices])
    column_digests = np.where(
        is_hot[shared_indices[starts]], digests[shared_indices[starts]], 0
    )
    shared_columns = (
        ids[order[shared_indices]],
        np.diff(starts, append=len(shared_indices)),
        column_digests,
        np.ones_like(starts),
    )
    columns = _Columns(*map(np.append, size_columns, shared_columns)).merged()

    # Every block may emit the same long posting list, so salt long lists to avoid skew.
    salt_buckets = -(-columns.lengths * cells.blocks // MERGED_ENTRIES)
    target_blocks = (columns.keys() + block % salt_buckets) % cells.blocks
    headers = {
        name: np.zeros(len(columns.ids), np.int64) for name in ("digest", "weight")
    }
    headers["digest"][columns.starts()] = columns.digests
    headers["weight"][columns.starts()] = columns.weights
    return cells.pack(
        block, np.repeat(target_blocks, columns.lengths), doc_id=columns.ids, **headers
    )


def _merge_columns_into_passages(
    cells: BlockPacker, hot: pa.Table, block: int, *entries: np.ndarray
) -> pa.RecordBatch:
    """Merge columns into passages and repartition by row. Size entries have `holders` set to 0."""
    ids, digests, weights = entries
    starts = np.flatnonzero(weights)
    lengths = np.diff(starts, append=len(ids))
    columns = _Columns(ids, lengths, digests[starts], weights[starts]).merged()
    passage_fields = {
        "holders": np.where(columns.lengths > 1, columns.lengths, 0),
        "passage": columns.keys(),
        "anchor": np.minimum.reduceat(columns.ids, columns.starts()),
        "weight": columns.weights,
    }
    # No block sees an entire hot column, so take its metadata from the sample. The values only need
    # to be consistent across blocks.
    column_indices, hot_indices = arrays.find_matching_indices(
        hot["digest"].to_numpy(), columns.digests
    )
    for name, source in {
        "holders": "rows",
        "passage": "digest",
        "anchor": "doc_id",
    }.items():
        passage_fields[name][column_indices] = hot[source].to_numpy()[hot_indices]

    entry_fields = {
        name: np.repeat(values, columns.lengths)
        for name, values in passage_fields.items()
    }
    return cells.pack(
        block,
        _assign_row_blocks(columns.ids, cells.blocks),
        doc_id=columns.ids,
        **entry_fields,
    )


def _assemble_rows(percent: int, *entries: np.ndarray) -> pa.Table:
    """Sort each document's passages by ascending frequency and apply the size and prefix filters."""
    ids, doc_freqs, passages, anchors, weights = entries
    order = np.lexsort((passages, doc_freqs, ids))
    distinct_indices = arrays.find_run_starts(
        ids[order], doc_freqs[order], passages[order]
    )
    weights = np.add.reduceat(weights[order], distinct_indices, dtype=np.int64)
    ids, passages, anchors = (
        values[order[distinct_indices]] for values in (ids, passages, anchors)
    )
    weighted_log_freqs = weights * np.log1p(doc_freqs[order[distinct_indices]])

    row_starts = arrays.find_run_starts(ids)
    row_ends = np.append(row_starts, len(ids))[1:]
    weight_offsets = arrays.lengths_to_offsets(weights)
    sizes = weights[row_starts]
    shared_counts = weight_offsets[row_ends] - weight_offsets[row_starts + 1]
    is_candidate = 100 * shared_counts >= percent * sizes
    can_be_smaller = (100 + percent) * shared_counts >= 2 * percent * sizes

    signatures = [None] * len(row_starts)
    prefix_anchors = [None] * len(row_starts)
    for row in np.flatnonzero(is_candidate).tolist():
        row_slice = slice(row_starts[row] + 1, row_ends[row])
        in_prefix = (
            100 * (weight_offsets[row_slice.stop] - weight_offsets[row_slice])
            >= percent * sizes[row]
        )
        prefix_anchors[row] = np.unique(anchors[row_slice][in_prefix])
        signature_header = (
            [sizes[row]] if can_be_smaller[row] else [0, ids[row_starts[row]]]
        )
        signatures[row] = xxhash.xxh3_128_digest(
            np.append(signature_header, passages[row_slice]).tobytes()
        )

    lengths = np.where(is_candidate, row_ends - row_starts - 1, 0)
    passage_indices = arrays.expand_ranges(row_starts + 1, lengths)
    return pa.table(
        {
            "doc_id": ids[row_starts],
            "size": sizes,
            "passages": arrays.to_list_array(passages[passage_indices], lengths),
            "weights": arrays.to_list_array(
                weights[passage_indices].astype(np.int32), lengths
            ),
            "anchors": pa.array(prefix_anchors, pa.list_(pa.int64())),
            "tight": can_be_smaller,
            "typicality": np.add.reduceat(weighted_log_freqs, row_starts) / sizes,
            "shape": pa.array(signatures, pa.binary()),
        }
    )


def _assign_row_blocks(ids: np.ndarray, num_blocks: int) -> np.ndarray:
    return arrays.mix64(ids).view(np.int64) % num_blocks
