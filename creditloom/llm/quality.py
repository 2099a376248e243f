"""Text quality scoring by k-nearest neighbours (k-NN) in a latent semantic space.

Terms are a text's words and word shapes, hashed to a fixed number of columns. The latent space is a
truncated singular value decomposition of the training examples' TF-IDF matrix. The examples are
broadcast, and neighbours are found by exact brute-force search, one block of documents at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.documents import sanitize_text, select_texts

MAX_EXAMPLES = 8_000
LATENT_DIMENSIONS = 48
NUM_NEIGHBOURS = 15
MIN_QUALITY_SCORE = 0.3

WORD_COLUMNS = SHAPE_COLUMNS = 512
BLOCK_PRODUCTS = 1_000_000
_MAX_SHAPE_LENGTH = 12
_TIE_TOLERANCE = 1e-6


class QualityModel(NamedTuple):
    """The projection of terms to the latent space, and the examples' unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = LATENT_DIMENSIONS,
) -> QualityModel:
    """Fit the model on up to `max_examples` documents with a `quality` of 0 or 1 in `labels`.

    Examples are sampled by a hash of their id and are not truncated; `max_examples` caps the model
    size. Null ids, null labels and texts without words are excluded. Duplicate ids use the mean
    label and the lexicographically greatest text.
    """
    mean_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    matched = mean_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sampled = matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = (
        select_texts(docs)
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches):
            terms = compute_term_frequencies(batch["text"])
            term_lists = arrays.to_list_array(
                terms.ravel(), np.full(len(terms), terms.shape[1])
            )
            has_words = terms.any(axis=1)
            yield batch.drop_columns("text").append_column("terms", term_lists).filter(
                has_words
            )

    features = examples.agg(F.max("text").alias("text")).mapInArrow(
        extract_features, "doc_id long, label double, terms array<float>"
    )
    table = features.toArrow().sort_by("doc_id")
    terms = (
        pc.list_flatten(table["terms"])
        .to_numpy()
        .reshape(-1, WORD_COLUMNS + SHAPE_COLUMNS)
    )

    idf = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))) + 1
    tfidf = _normalize_rows(terms * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(float))
    projection = (idf[:, None] * eigenvectors[:, -dimensions:]).astype(np.float32)
    return QualityModel(
        projection, _normalize_rows(terms @ projection), table["label"].to_numpy()
    )


def predict_quality(
    spark: SparkSession,
    model: QualityModel,
    text: Column | str,
    neighbours: int = NUM_NEIGHBOURS,
) -> Column:
    """Score a text from 0 to 1 as the cosine-weighted mean label of its nearest neighbours.

    All examples tied with the k-th neighbour are included. Null or blank texts, and texts with no
    similar example, get the mean training label. A model without examples always predicts 0.5.
    """
    if neighbours < 1:
        raise ValueError("At least one neighbour must vote")
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        scores = np.empty(len(texts))
        for batch in arrays.slice_by_bytes(texts):
            vectors = _normalize_rows(
                compute_term_frequencies(texts[batch]) @ local_model.projection
            )
            scores[batch] = predict_knn(vectors, local_model, neighbours)
        return pa.array(scores)

    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and run it twice.
    return score.asNondeterministic()(sanitize_text(text))


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each row's `doc_id` and the `predict_quality` score of its untruncated text.

    Null ids and duplicate rows are preserved. Empty input returns no rows; other columns are
    ignored.
    """
    score = predict_quality(docs.sparkSession, model, "text", neighbours)
    return docs.select("doc_id", score.alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows whose `predict_quality` score is at least `min_score`, preserving all columns."""
    return docs.where(predict_quality(docs.sparkSession, model, "text") >= min_score)


def compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square root of each text's relative term frequency per hash bucket.

    Each word contributes two terms: its lowercase form and its shape (letter case, length and
    trailing punctuation). A word that repeats the previous word goes to a reserved shape bucket.
    """
    vocabulary, word_ids, doc_indices = arrays.encode_words(
        pc.ascii_split_whitespace(texts)
    )
    data, offsets = arrays.strings_to_buffers(vocabulary)
    last_byte = np.append(np.uint8(0), data)[offsets[1:]]
    is_punct = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
    shapes = (
        np.minimum(np.diff(offsets), _MAX_SHAPE_LENGTH) // 2 * 256
        + last_byte * is_punct[last_byte]
    )
    for case_predicate in (pc.ascii_is_lower, pc.ascii_is_upper, pc.ascii_is_title):
        shapes = 2 * shapes + arrays.to_numpy_mask(case_predicate(vocabulary))

    word_buckets = (
        arrays.digests(pc.utf8_lower(vocabulary)).view(np.int64) % WORD_COLUMNS
    )
    shape_buckets = (arrays.mix64(shapes).view(np.int64) % (SHAPE_COLUMNS - 1) + 1)[
        word_ids
    ]
    shape_buckets[1:][
        (word_ids[1:] == word_ids[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ] = 0

    rows = doc_indices.astype(np.int64)

    def count(buckets: np.ndarray, n_buckets: int) -> np.ndarray:
        flat_counts = np.bincount(
            rows * n_buckets + buckets, minlength=len(texts) * n_buckets
        )
        return flat_counts.astype(np.float32).reshape(-1, n_buckets)

    counts = np.hstack(
        [
            count(word_buckets[word_ids], WORD_COLUMNS),
            count(shape_buckets, SHAPE_COLUMNS),
        ]
    )
    counts /= np.maximum(np.bincount(doc_indices, minlength=len(texts)), 1)[:, None]
    return np.sqrt(counts, out=counts)


def predict_knn(
    vectors: np.ndarray, model: QualityModel, neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of each unit vector's nearest neighbours."""
    n_examples = len(model.labels)
    if not n_examples:
        return np.full(len(vectors), 0.5)
    scores = np.full(len(vectors), model.labels.mean())
    block_size = max(BLOCK_PRODUCTS // n_examples, 1)
    kth = max(n_examples - neighbours, 0)
    for start in range(0, len(vectors), block_size):
        cosines = vectors[start : start + block_size] @ model.vectors.T
        cutoff = np.maximum(
            np.partition(cosines, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        rows, neighbour_indices = np.nonzero(cosines >= cutoff)
        weights = cosines[rows, neighbour_indices].astype(float)
        weight_sum = np.bincount(rows, weights, len(cosines))
        label_sum = np.bincount(
            rows, weights * model.labels[neighbour_indices], len(cosines)
        )
        np.divide(
            label_sum,
            weight_sum,
            out=scores[start : start + block_size],
            where=weight_sum > 0,
        )
    return scores


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
