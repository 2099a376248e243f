"""Test bin completion against exhaustive search, and that sequence packing is lossless."""

import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from creditloom.llm import jobs
from creditloom.llm.bin_completion import (
    pack_best_fit_decreasing,
    count_bins,
    compute_waste_lower_bound,
    plan_bins,
)
from creditloom.llm.packing import TOKEN_ID_DTYPE, tokenize_into_pieces, pack_pieces
from tests.llm.support import make_documents, random_text
from tests.support import to_pandas, get_physical_plan, rows


def optimal_bin_count(lengths, capacity):
    states = {()}
    for length in lengths:
        states = {
            tuple(
                sorted(
                    (
                        *bin_loads[:i],
                        sum(bin_loads[i : i + 1]) + length,
                        *bin_loads[i + 1 :],
                    )
                )
            )
            for bin_loads in states
            for i in range(len(bin_loads) + 1)
            if sum(bin_loads[i : i + 1]) + length <= capacity
        }
    return min(map(len, states))


def assert_valid_packing(plan, histogram, capacity):
    packed_counts = Counter()
    for pattern, num_bins in plan:
        assert sum(pattern) <= capacity and num_bins > 0
        for length in pattern:
            packed_counts[length] += num_bins
    assert packed_counts == histogram


def test_small_problems_are_solved_optimally():
    rng, wins_over_best_fit = random.Random(0), 0
    for _ in range(600):
        capacity = rng.randint(8, 30)
        max_length = rng.choice([capacity // 2 + 1, capacity])
        lengths = [
            rng.randint(capacity // 5, max_length) for _ in range(rng.randint(0, 9))
        ]
        plan = plan_bins(Counter(lengths), capacity)
        counts = np.zeros(capacity + 1, int)
        np.add.at(counts, lengths, 1)
        assert_valid_packing(plan, Counter(lengths), capacity)
        assert_valid_packing(
            pack_best_fit_decreasing(counts), Counter(lengths), capacity
        )
        assert count_bins(plan) == optimal_bin_count(lengths, capacity)
        assert compute_waste_lower_bound(counts) <= count_bins(plan) * capacity - sum(
            lengths
        )
        wins_over_best_fit += count_bins(plan) < count_bins(
            pack_best_fit_decreasing(counts)
        )
    assert wins_over_best_fit


def test_plan_for_billions_of_items_is_compact_and_beats_best_fit():
    counts = np.zeros(1025, int)
    counts[200:500] = np.random.default_rng(0).integers(10**7, 10**8, 300)
    histogram = Counter(
        {length: int(count) for length, count in enumerate(counts) if count}
    )
    plan = plan_bins(histogram, 1024)
    assert_valid_packing(plan, histogram, 1024)
    assert len(plan) < 2000
    assert count_bins(plan) < count_bins(pack_best_fit_decreasing(counts))


def test_packing_round_trips_every_document(spark, any_slicing, vocabulary, true_ids):
    capacity = 64
    records = [(n, random_text(n, n % 37)) for n in range(150)] + [
        (200 + n, "same") for n in range(80)
    ]
    records += [
        (300, None),
        (301, " a" * 63),
        (302, " a" * 64),
        (303, random_text(0, 40_000)),
    ]
    packed = pack_pieces(
        tokenize_into_pieces(make_documents(spark, records), vocabulary, capacity),
        capacity,
    )
    sequences, piece_starts = {}, set()
    for sequence_id, n_tokens, doc_ids, offsets, token_ids in rows(packed.sequences()):
        sequences[sequence_id] = np.frombuffer(token_ids, TOKEN_ID_DTYPE).tolist()
        piece_starts.update(
            (sequence_id, *start) for start in zip(doc_ids, offsets, strict=True)
        )
        assert n_tokens == len(sequences[sequence_id])

    restored = {}
    for doc_id, doc_pieces in groupby(
        rows(packed.pieces().drop("ids")), key=lambda piece: piece[0]
    ):
        token_ids = restored[doc_id] = []
        for index, (_, piece, start, length, sequence_id, offset) in enumerate(
            doc_pieces
        ):
            assert (piece, start) == (index, len(token_ids)) and (
                sequence_id,
                doc_id,
                offset,
            ) in piece_starts
            assert length == capacity or index == 0
            token_ids += sequences[sequence_id][offset : offset + length]
    assert restored == {doc_id: [*true_ids(text), 2] for doc_id, text in records}
    total_tokens = sum(map(len, restored.values()))
    assert sum(map(len, sequences.values())) == total_tokens
    assert max(map(len, sequences.values())) == capacity
    assert len(sequences) == -(-total_tokens // capacity)
    assert "Exchange" not in get_physical_plan(packed.full)


def test_job_packs_densely_and_checksums_match_reference_tokens(
    spark, tiny_dir, true_ids
):
    pieces = to_pandas(jobs.sequence_packing(spark, tiny_dir)).sort_values("offset")
    texts = dict(jobs.read_corpus_table(spark, tiny_dir, "documents").collect())
    encoded = {
        doc_id: np.array([*true_ids(text), 2], TOKEN_ID_DTYPE)
        for doc_id, text in texts.items()
    }
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            encoded[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = pieces.groupby("sequence_id")["length"]
    assert (lengths.cumsum() == pieces["offset"] + pieces["length"]).all()
    assert lengths.sum().max() == 1024
    assert (
        pieces["length"].sum()
        == sum(map(len, encoded.values()))
        > 0.99 * 1024 * len(lengths)
    )
    assert len(lengths) <= count_bins(
        pack_best_fit_decreasing(np.bincount(pieces["length"]))
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, vocabulary):
    pieces_df = tokenize_into_pieces(
        make_documents(spark, [(1, "a"), (1, "a"), (None, "")]), vocabulary
    )
    assert rows(
        pack_pieces(pieces_df).pieces(), "doc_id", "length", "sequence_id", "offset"
    ) == [
        (None, 1, 0, 4),
        (1, 2, 0, 0),
        (1, 2, 0, 2),
    ]
    assert (
        pack_pieces(tokenize_into_pieces(make_documents(spark, []), vocabulary))
        .sequences()
        .isEmpty()
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="Every length"):
        plan_bins({9: 1}, 8)
