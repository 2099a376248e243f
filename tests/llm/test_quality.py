"""Test the k-NN quality classifier against brute force and check its held-out accuracy."""

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm import jobs, quality
from tests.llm.support import make_documents, random_text, table
from tests.support import to_pandas, rows

LABEL_SCHEMA = "doc_id long, quality int"


def low_quality_text(seed):
    # Synthetic spam-like text.
    return random_text(seed, 40).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples(spark):
    records = [
        (n, low_quality_text(n) if n % 4 == 0 else random_text(n, 40))
        for n in range(80)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(80)]
    edge_case_records = [
        (1, random_text(1, 40)),
        (90, None),
        (91, "text"),
        (None, "text"),
    ]
    edge_case_labels = [(1, 1), (90, 0), (91, None), (None, 0), (999, 0)]
    return make_documents(spark, records + edge_case_records), table(
        spark, labels + edge_case_labels, LABEL_SCHEMA
    )


def test_blockwise_knn_matches_brute_force(monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_PRODUCTS", 700)
    rng = np.random.default_rng(0)
    train_vectors, query_vectors = (
        v / np.linalg.norm(v, axis=1)[:, None] for v in rng.normal(size=(2, 100, 6))
    )
    labels = rng.integers(0, 2, 100).astype(float)
    expected = []
    for similarities in query_vectors @ train_vectors.T:
        nearest = np.argsort(-similarities)[:7]
        expected.append(np.average(labels[nearest], weights=similarities[nearest]))
    model = quality.QualityModel(None, train_vectors, labels)
    assert quality.predict_knn(query_vectors, model, 7) == pytest.approx(expected)


def test_knn_includes_all_tied_neighbours():
    model = quality.QualityModel(None, np.ones((4, 1)), np.array([1.0, 0.0, 0.0, 0.0]))
    assert quality.predict_knn(np.ones((1, 1)), model, 1).tolist() == [0.25]


def test_scoring_handles_edge_cases_and_empty_input(spark, examples):
    model = quality.fit_quality_model(*examples)
    assert len(model.labels) == 80
    records = [
        (1, None),
        (2, " "),
        (3, random_text(200, 400_000)),
        *[(4, low_quality_text(201))] * 2,
    ]
    docs_df = make_documents(spark, [*records, (None, random_text(202, 50))])
    scores = rows(quality.score_quality(docs_df, model))
    assert scores == [(None, 1.0), (1, 0.75), (2, 0.75), (3, 1.0), (4, 0.0), (4, 0.0)]
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(filtered_df, "doc_id") == [(None,), (1,), (2,), (3,)]
    assert quality.score_quality(make_documents(spark, []), model).isEmpty()


def test_fit_respects_max_examples_and_handles_empty_labels(spark, examples):
    docs_df, labels_df = examples
    assert (
        0
        < len(quality.fit_quality_model(docs_df, labels_df, max_examples=10).labels)
        <= 10
    )
    empty_model = quality.fit_quality_model(docs_df, table(spark, [], LABEL_SCHEMA))
    assert set(rows(quality.score_quality(docs_df, empty_model), "score")) == {(0.5,)}


def test_classifies_held_out_documents_without_label_leakage(
    spark, large_dir, tmp_path
):
    labels_df = jobs.read_corpus_table(spark, large_dir, "labels")
    score_documents = jobs.quality_scores
    scores = to_pandas(score_documents(spark, large_dir)).sort_values(
        "doc_id", ignore_index=True
    )
    held_out = scores[scores.held_out].merge(to_pandas(labels_df), on="doc_id")
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.97

    shutil.copy(f"{large_dir}/documents.parquet", tmp_path)
    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rerun_scores = to_pandas(score_documents(spark, str(tmp_path))).sort_values(
        "doc_id", ignore_index=True
    )
    assert rerun_scores.equals(scores)
