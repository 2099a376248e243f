"""Shuffle large numbers of small entries as packed arrays.

A *cell* is one row holding many entries for the same block. Partitioning a batch directly into a
million blocks would leave one entry per cell. Above `FAN_OUT` blocks, the shuffle therefore runs in
stages: entries first go to an intermediate partition for a range of blocks, which redistributes
them. Each range has as many intermediate partitions as blocks and each sender uses one of them, so
an intermediate partition is about the size of a block and cells stay densely packed.
"""

import math
from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from creditloom.llm import arrays

# Maximum number of cells that one batch of entries is split into.
FAN_OUT = 16_384
# Above this many blocks, a task processes several blocks sequentially.
MAX_TASKS = 100_000


class BlockPacker:
    """Packs entries for `num_blocks` blocks. `layout` maps column names to NumPy dtypes."""

    def __init__(self, num_blocks: int, layout: Mapping[str, str]):
        self.blocks = num_blocks
        self.layout = dict(layout)
        # Number of blocks per range at each shuffle stage.
        self.widths = [math.ceil(num_blocks / FAN_OUT)]
        while self.widths[-1] > 1:
            self.widths.append(math.ceil(self.widths[-1] / FAN_OUT))
        self.schema = self._schema(self.widths[0])

    def pack(
        self, sender_id: int, target_blocks: np.ndarray, **columns: np.ndarray
    ) -> pa.RecordBatch:
        """Pack entries into rows of `schema` that route each entry to its target block.

        Adjacent entries with the same target stay adjacent. A retried task must use the same
        `sender_id`, as downstream tasks may already have read the output of its first attempt.
        """
        return self._pack(
            self.widths[0], sender_id, {**columns, "target": target_blocks}
        )

    def per_block(
        self,
        cells: DataFrame,
        process_block: Callable[..., pa.Table | pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle `cells` and call `process_block` with each block's id and unpacked columns."""

        def make_repacker(
            in_width: int, out_width: int
        ) -> Callable[[pa.Table], pa.Table]:
            return lambda table: pa.table(
                self._pack(out_width, *self._unpack(in_width, table))
            )

        def unpack_and_process(table: pa.Table) -> pa.Table:
            block_id, columns = self._unpack(1, table)
            return pa.table(process_block(block_id, *columns.values()))

        for in_width, out_width in pairwise(self.widths):
            cells = self._grouped(cells).applyInArrow(
                make_repacker(in_width, out_width), self._schema(out_width)
            )
        return self._grouped(cells).applyInArrow(unpack_and_process, schema)

    def _grouped(self, cells: DataFrame) -> GroupedData:
        return cells.repartitionById(min(self.blocks, MAX_TASKS), "block").groupBy(
            "block"
        )

    def _layout(self, width: int) -> dict[str, str]:
        return self.layout if width == 1 else {**self.layout, "target": "<i4"}

    def _schema(self, width: int) -> str:
        return ", ".join(
            ["block int", *(f"{name} binary" for name in self._layout(width))]
        )

    def _pack(
        self, width: int, sender_id: int, columns: Mapping[str, np.ndarray]
    ) -> pa.RecordBatch:
        range_ids = columns["target"] // width
        counts = np.bincount(range_ids)
        order = np.argsort(
            range_ids.astype(np.min_scalar_type(len(counts))), kind="stable"
        )
        nonempty = np.flatnonzero(counts)
        packed = {
            name: arrays.to_binary_array(
                np.asarray(columns[name], dtype)[order], counts[nonempty]
            )
            for name, dtype in self._layout(width).items()
        }
        return pa.record_batch(
            {"block": (nonempty * width + sender_id % width).astype(np.int32), **packed}
        )

    def _unpack(self, width: int, table: pa.Table) -> tuple[int, dict[str, np.ndarray]]:
        def concat_bytes(name: str) -> np.ndarray:
            return np.concatenate(
                [arrays.strings_to_buffers(chunk)[0] for chunk in table[name].chunks]
            )

        columns = {
            name: concat_bytes(name).view(dtype)
            for name, dtype in self._layout(width).items()
        }
        return table["block"][0].as_py(), columns
