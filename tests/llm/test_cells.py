"""Packed entries reach their blocks whole, straight or through relays."""

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import cells
from creditloom.llm.cells import BlockPacker
from tests.support import rows

LAYOUT = {"value": "<i8"}


@pytest.mark.parametrize(("fan_out", "shuffles"), [(23, 1), (5, 2), (3, 3)])
def test_routes_entries_to_target_blocks(spark, monkeypatch, fan_out, shuffles):
    monkeypatch.setattr(cells, "FAN_OUT", fan_out)
    packer = BlockPacker(23, LAYOUT)
    assert len(packer.widths) == shuffles

    def pack_batches(batches):
        for sender_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            values = np.arange(100) + 100 * sender_id
            yield packer.pack(sender_id, values // 2 % 23, value=values)

    def collect_pairs(block, values):
        return pa.table(
            {"block": [block], "pairs": [sorted(values.reshape(-1, 2).tolist())]}
        )

    packed_df = spark.range(10).mapInArrow(pack_batches, packer.schema)
    result_df = packer.per_block(
        packed_df, collect_pairs, "block long, pairs array<array<long>>"
    )
    assert [(block, [*map(list, pairs)]) for block, pairs in rows(result_df)] == [
        (block, [[2 * n, 2 * n + 1] for n in range(block, 500, 23)])
        for block in range(23)
    ]


def test_cells_stay_densely_packed_with_ten_million_blocks():
    packer = BlockPacker(10_000_000, LAYOUT)
    values = np.arange(330_000)
    target_blocks = np.random.default_rng(0).integers(0, packer.blocks, len(values))
    first_batch, second_batch = (
        packer.pack(sender_id, target_blocks, value=values) for sender_id in (7, 8)
    )
    assert len(packer.widths) == 2
    assert len(values) / len(first_batch) > 20
    assert not set(first_batch["block"].to_pylist()) & set(
        second_batch["block"].to_pylist()
    )


def test_empty_input_produces_no_cells():
    empty = np.empty(0, np.int64)
    assert len(BlockPacker(100_000, LAYOUT).pack(0, empty, value=empty)) == 0
