"""Test the corpus pipeline on synthetic documents, with one injected case per stage."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from creditloom.llm.packing import EOS_TOKEN_ID, TOKEN_ID_DTYPE
from tests.llm.support import make_documents, random_text, table
from tests.support import get_modification_times, rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
CLEAN_DOCS = [(n, random_text(n, 120)) for n in range(60)]
LOW_QUALITY_DOCS = [
    (100 + n, random_text(100 + n, 50).upper().replace(" ", "!! ")) for n in range(30)
]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[1][1]),
    (201, f"{CLEAN_DOCS[2][1]} more"),
    (202, f"{random_text(202, 80)} {random_text(500, 30)}"),
]
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    CLEAN_DOCS[3],
    CLEAN_DOCS[3],
    (4, random_text(4, 100_000)),
    (None, random_text(5, 50)),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    for name, df in {
        "documents": make_documents(
            spark, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS
        ),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(
            spark, [(1, random_text(500, 30))], "item_id long, text string"
        ),
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_drops_expected_documents_per_stage_and_packs_the_rest(
    spark, corpus_dir, tmp_path, true_ids
):
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    removed_by_stage = []
    for name in STAGE_NAMES[:-1]:
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.dtypes == input_df.dtypes
        removed_by_stage.append(rows(input_df.exceptAll(output_df), "doc_id", "text"))
        input_df = output_df
    assert removed_by_stage == [LOW_QUALITY_DOCS, *[[doc] for doc in INJECTED_DOCS]]
    unpacked = []
    for doc_ids, offsets, token_ids in rows(packed_df, "doc_ids", "offsets", "ids"):
        unpacked += zip(
            doc_ids,
            map(list, np.split(np.frombuffer(token_ids, TOKEN_ID_DTYPE), offsets[1:])),
        )
    assert sorted(unpacked) == [
        (doc_id, [*true_ids(text), EOS_TOKEN_ID]) for doc_id, text in CLEAN_DOCS
    ]

    initial_mtimes = get_modification_times(tmp_path)
    assert rows(corpus_pipeline.run(spark, corpus_dir, str(tmp_path))) == rows(
        packed_df
    )
    assert get_modification_times(tmp_path) == initial_mtimes


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES[:-1], ids=STAGE_NAMES[:-1]
)
def test_filter_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, name, stage
):
    expected_ids = [None, 1, 3, 4] if name == "exact_dedup" else [None, 1, 2, 3, 3, 4]
    result_df = stage(spark, make_documents(spark, EDGE_CASE_DOCS), corpus_dir)
    assert [doc_id for (doc_id,) in rows(result_df, "doc_id")] == expected_ids
    assert stage(spark, make_documents(spark, []), corpus_dir).isEmpty()


def test_packing_handles_edge_cases_and_empty_input(spark, corpus_dir, true_ids):
    token_counts, expected = Counter(), Counter()
    for sequence in corpus_pipeline.pack(
        spark, make_documents(spark, EDGE_CASE_DOCS), corpus_dir
    ).collect():
        lengths = np.diff([*sequence.offsets, sequence.n_tokens])
        for doc_id, length in zip(sequence.doc_ids, lengths):
            token_counts[doc_id] += length
    for doc_id, text in EDGE_CASE_DOCS:
        expected[doc_id] += len(true_ids(text)) + 1
    assert token_counts == expected
    assert corpus_pipeline.pack(spark, make_documents(spark, []), corpus_dir).isEmpty()
