"""NumPy and Arrow helpers that run inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Encoded words, each with a vocabulary index (`codes`) and a document index (`owners`)."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    def where(self, wanted: np.ndarray) -> "Words":
        """Filter words by `wanted`, a boolean mask over the vocabulary."""
        mask = wanted[self.codes]
        return Words(self.vocabulary, self.codes[mask], self.owners[mask])


def encode_words(docs: pa.Array) -> Words:
    """Dictionary-encode tokenized documents so expensive operations run once per distinct word."""
    encoded = docs.flatten().dictionary_encode()
    doc_indices = np.repeat(
        np.arange(len(docs), dtype=np.int32), docs.value_lengths().to_numpy()
    )
    words = Words(encoded.dictionary, encoded.indices.to_numpy(), doc_indices)
    return words.where(pc.binary_length(words.vocabulary).to_numpy() > 0)


def slice_by_bytes(
    strings: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string array into slices of about `target_bytes` to bound task memory usage."""
    sizes = pc.binary_length(strings).to_numpy().astype(np.int64)
    starts = find_run_starts((np.cumsum(sizes) - sizes) // target_bytes)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(strings)]))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks containing about `target_bytes` of `text` each."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], target_bytes)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least `min_rows` rows. The last may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets that delimit each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offsets (the inverse of `strings_to_buffers`)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_numpy_mask(condition: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask."""
    return condition.to_numpy(zero_copy_only=False)


def digests(strings: pa.Array) -> np.ndarray:
    """Compute the 64-bit xxHash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to evenly distributed 64-bit values using a bijective bit mixer."""
    mixed = values.astype(np.uint64) + _HASH_MULTIPLIER
    for _ in range(3):
        mixed *= _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(31)
    return mixed


def compute_rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of `window_size` 64-bit hashes."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        hashes += values[offset : offset + num_windows]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(31)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into a single flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def find_matching_indices(
    sorted_keys: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find all matches by binary search and return their indices in `probes` and `sorted_keys`."""
    starts = np.searchsorted(sorted_keys, probes, "left")
    counts = np.searchsorted(sorted_keys, probes, "right") - starts
    return np.repeat(np.arange(len(probes)), counts), expand_ranges(starts, counts)


def build_hash_index(values: np.ndarray) -> pd.Index:
    """Build a hash index over unique values. `get_indexer` returns positions, or -1 if absent."""
    return pd.Index(values)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive numeric segments into a binary array Spark can transfer without decoding."""
    return buffers_to_strings(
        values, lengths_to_offsets(lengths) * values.itemsize
    ).cast(pa.binary())
