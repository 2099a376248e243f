"""Passage deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its local minima
within a radius. A boundary depends only on nearby bytes, so a passage is chunked the same way at
any offset, and an insertion affects only adjacent chunks. Unlike mask-based chunking, this produces
no long tail of large chunks. Tiny chunks occur only where a short byte sequence repeats, and such
runs are collapsed into one row.

A passage of short words may contain too few bytes of complete chunks to be detected. This can be
determined from the passage's bytes alone, and only those passages are hashed and compared directly.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.documents import left_join_by_id, deduplicate_by_id, select_texts
from creditloom.llm.repeats import (
    SPANS_TYPE,
    Salter,
    find_duplicate_occurrences,
    merge_spans,
    sample_for_planning,
)

CUT_RADIUS = 16
MIN_PASSAGE_BYTES = 128
MIN_PASSAGE_WORDS = 50

_HASH_BITS = 16
_GEAR_TABLE = arrays.mix64(np.arange(256)).astype(np.uint16)
_SPACE_BYTE = ord(" ")


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_PASSAGE_BYTES,
    radius: int = CUT_RADIUS,
    min_words: int = MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Remove every span of at least `min_bytes` whose chunks all occur earlier in the corpus.

    Returns one row per document: `doc_id`, the remaining `text`, the original `n_bytes`,
    `n_removed_bytes` and `removed_spans` (UTF-8 byte offsets, end-exclusive). Occurrences are
    ordered by id and then offset. An exact duplicate of `min_words` words is always removed,
    regardless of its byte length. About one chunk may remain at each end of a duplicate passage, so
    the defaults detect typical prose from about 40 words and leave single sentences intact.

    Null text is treated as empty, and long texts are processed in full. Duplicate ids keep the
    lexicographically greatest text, and rows with a null id pass through. Empty input returns no
    rows; other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("A passage must have at least one word")

    def build_segments(df: DataFrame) -> DataFrame:
        find_passages = partial(
            _find_short_passages, radius=radius, min_bytes=min_bytes, words=min_words
        )
        return _extract_segments(df, radius, _build_chunk_rows, find_passages)

    unique_docs = deduplicate_by_id(docs)
    docs_with_id = unique_docs.where(F.col("doc_id").isNotNull())
    salter = Salter(build_segments(sample_for_planning(docs_with_id)))
    duplicates = find_duplicate_occurrences(
        build_segments(docs_with_id), salter, "check"
    )
    removals = merge_spans(duplicates, min_bytes, exempt=F.col("check") < 0)

    text = F.col("text")
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    n_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return left_join_by_id(unique_docs, removals).select(
        "doc_id",
        F.when(F.isnull("spans"), text)
        .otherwise(_remove_byte_spans(text, spans))
        .alias("text"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed_bytes"),
        spans.alias("removed_spans"),
    )


def chunk_by_content(docs: DataFrame, radius: int = CUT_RADIUS) -> DataFrame:
    """Return each chunk's `doc_id`, `start` and `end` byte offsets, `digest` and length (`check`).

    Chunks cover each text without gaps and are about twice the radius long. Consecutive duplicates
    of a chunk are collapsed into a second row that spans all of them.
    """
    return _extract_segments(docs, radius, _build_chunk_rows)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + gear[byte]` at every byte, doubling the window on each pass."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the chunk boundary offsets for a buffer of concatenated texts.

    Boundaries fall before whitespace if there is any within the radius, and never split a UTF-8
    character.
    """
    # Pad each text with spaces so its boundaries do not depend on adjacent texts in the batch.
    pad_width = radius + _HASH_BITS
    run_lengths = np.column_stack(
        [np.full(len(offsets), pad_width), np.append(np.diff(offsets), 0)]
    )
    in_text = np.repeat(np.tile([False, True], len(offsets)), run_lengths.ravel())
    padded = np.full(len(in_text), _SPACE_BYTE, np.uint8)
    padded[in_text] = data

    penalty = (padded > _SPACE_BYTE).astype(np.uint32)
    penalty += (padded & 0xC0 == 0x80) | ~in_text
    cost = (penalty << _HASH_BITS) | compute_gear_hashes(padded)
    window_min = _sliding_minimum(cost, radius)
    is_boundary = np.zeros(len(cost), bool)
    is_boundary[radius:-radius] = cost[radius:-radius] <= np.minimum(
        window_min[: -radius - 1], window_min[radius + 1 :]
    )
    is_boundary = np.append((is_boundary & (penalty < 2))[in_text], True)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _extract_segments(
    docs: DataFrame, radius: int, *extractors: Callable[..., tuple]
) -> DataFrame:
    """Chunk the documents and return the segments found by all `extractors`.

    Each extractor returns the starts, ends, digests and checks for a chunked batch.
    """
    if radius < 1:
        raise ValueError("The radius must be at least one byte")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches):
            data, offsets = arrays.strings_to_buffers(batch["text"])
            cuts = find_chunk_boundaries(data, offsets, radius)
            for extract in extractors:
                starts, ends, digests, checks = extract(data, offsets, cuts)
                doc_indices = np.searchsorted(offsets, starts, "right") - 1
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_indices),
                        "start": (starts - offsets[doc_indices]).astype(np.int32),
                        "end": (ends - offsets[doc_indices]).astype(np.int32),
                        "digest": digests.view(np.int64),
                        "check": checks.astype(np.int32),
                    }
                )

    return select_texts(docs).mapInArrow(
        chunk_batches, "doc_id long, start int, end int, digest long, check int"
    )


def _build_chunk_rows(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> tuple:
    chunks = arrays.buffers_to_strings(data, cuts)
    chunk_indices = _collapse_repeated_chunks(chunks, np.searchsorted(cuts, offsets))
    starts = cuts[chunk_indices]
    ends = np.append(cuts[chunk_indices], len(data))[1:]
    return (
        starts,
        ends,
        arrays.digests(chunks.take(chunk_indices)),
        cuts[chunk_indices + 1] - starts,
    )


def _find_short_passages(
    data: np.ndarray,
    offsets: np.ndarray,
    cuts: np.ndarray,
    radius: int,
    min_bytes: int,
    words: int,
) -> tuple:
    """Find passages of `words` words not guaranteed to contain `min_bytes` of complete chunks.

    Only boundaries determined entirely by a passage's own bytes count, so all its occurrences are
    classified the same way. The check is the negated length, which distinguishes passages from
    chunks. Overlapping passages that all occur earlier in the same text are merged into the row of
    the first one.
    """
    starts, ends = _find_word_windows(data, offsets, words)
    first_cut = cuts.take(
        np.searchsorted(cuts, starts + radius + _HASH_BITS - 1), mode="clip"
    )
    last_cut = cuts.take(np.searchsorted(cuts, ends - radius) - 1, mode="clip")
    short_indices = np.flatnonzero(last_cut - first_cut < max(min_bytes, 1))
    starts, ends, view = starts[short_indices], ends[short_indices], memoryview(data)
    hashes = (
        xxhash.xxh3_64_intdigest(view[start:end]) for start, end in zip(starts, ends)
    )
    digests = np.fromiter(hashes, np.uint64, len(short_indices))

    doc_indices = np.searchsorted(offsets, starts, "right")
    is_duplicate = arrays.build_hash_index(
        digests ^ arrays.mix64(doc_indices)
    ).duplicated()
    is_run_boundary = np.ones(len(short_indices) + 1, bool)
    is_run_boundary[1:-1] = ~(
        is_duplicate[1:] & is_duplicate[:-1] & (starts[1:] <= ends[:-1])
    )
    is_run_start = is_run_boundary[:-1]
    is_run_end = is_run_boundary[1:]
    return (
        starts[is_run_start],
        ends[is_run_end],
        digests[is_run_start],
        (starts - ends)[is_run_start],
    )


def _find_word_windows(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple:
    """Return the start and end offsets of every sliding window of `words` words within a text."""
    in_word = data > _SPACE_BYTE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    ends = np.flatnonzero(in_word & ~continues_word[1:])[words - 1 :] + 1
    starts = np.flatnonzero(in_word & ~continues_word[:-1])[: len(ends)]
    within_text = ends <= np.repeat(
        offsets[1:], np.diff(np.searchsorted(starts, offsets))
    )
    return starts[within_text], ends[within_text]


def _collapse_repeated_chunks(chunks: pa.Array, text_starts: np.ndarray) -> np.ndarray:
    """Return chunk indices, skipping any chunk that equals the previous two in the same text."""
    is_duplicate = np.zeros(len(chunks) + 1, bool)
    is_duplicate[1:-1] = arrays.to_numpy_mask(pc.equal(chunks[1:], chunks[:-1]))
    is_duplicate[text_starts] = False
    return np.flatnonzero(~(is_duplicate & np.roll(is_duplicate, 1))[:-1])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _remove_byte_spans(text: Column, spans: Column) -> Column:
    def slice_outside_spans(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.octet_length(data))
        return F.zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )

    # Bind the bytes to a lambda argument so the text is cast once instead of once per span.
    return F.array_join(
        F.transform(F.array(text.cast("binary")), slice_outside_spans)[0], ""
    )
