"""A read-only, string-keyed lookup table stored in a single memory-mapped file.

All tasks on a machine share the file's pages, so a large table adds no per-task memory cost.
The file contains the entry count, sorted xxHash digests, values and key offsets as little-endian
64-bit integers, followed by the UTF-8 keys.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm import arrays


def build_digest_array(keys: pa.Array, values: np.ndarray) -> bytes:
    """Serialize keys and their integer values to the file format. Duplicate keys are allowed."""
    digests = arrays.digests(keys).view(np.int64)
    order = np.argsort(digests)
    key_bytes, offsets = arrays.strings_to_buffers(keys.take(order))
    index = np.concatenate(
        [[len(keys)], digests[order], values[order], offsets], dtype="<i8"
    )
    return index.tobytes() + key_bytes.tobytes()


class DigestArray:
    """Memory-mapped reader for the file format produced by `build_digest_array`."""

    def __init__(self, path: str):
        buffer = np.memmap(path, np.uint8, "r")
        num_entries = int(buffer[:8].view("<i8")[0])
        index = buffer[8 : 8 * (3 * num_entries + 2)].view("<i8")
        self.digests = index[:num_entries]
        self.values = index[num_entries : 2 * num_entries]
        self.keys = arrays.buffers_to_strings(
            buffer[8 + index.nbytes :], index[2 * num_entries :]
        )

    def probe(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into `keys` and the stored value for each matching entry.

        Digest matches are verified against the stored key to rule out hash collisions.
        """
        key_indices, entries = arrays.find_matching_indices(
            self.digests, arrays.digests(keys).view(np.int64)
        )
        is_match = pc.equal(
            keys.take(key_indices).cast(pa.large_binary()), self.keys.take(entries)
        )
        return key_indices[arrays.to_numpy_mask(is_match)], np.asarray(
            self.values[entries[arrays.to_numpy_mask(is_match)]]
        )
