"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditloom.llm.exact_copies import (
    drop_exact_duplicates,
    fold_case_and_spacing,
    mark_duplicates,
)
from tests.llm.support import make_documents, uses_python_udf
from tests.support import get_physical_plan, rows

LONG_TEXT = "word " * 200_000
RECORDS = [
    *[(100 + n, "a very common text") for n in range(40)],
    *[
        (1, "once"),
        (2, "Once"),
        (3, "once "),
        (4, None),
        (5, ""),
        (6, LONG_TEXT + "a"),
        (7, LONG_TEXT + "b"),
    ],
    *[
        (8, LONG_TEXT + "a"),
        (9, "twice"),
        (9, "twice"),
        (None, "twice"),
        (None, "nameless"),
    ],
]


def expected_duplicate_flags(records, select_id):
    ids_by_text = {}
    for doc_id, text in records:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            [doc_id for doc_id in ids if doc_id is not None], default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (n, keep_id, len(ids), i == ids.index(keep_id), digest)
            for i, n in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_marks_every_row_with_its_duplicate_group(spark, any_scale, keep, pick):
    marked_df = mark_duplicates(make_documents(spark, RECORDS), keep=keep)
    assert Counter(rows(marked_df)) == expected_duplicate_flags(RECORDS, pick)


def test_hash_collisions_are_not_treated_as_duplicates(spark, any_scale, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda content: F.length(content).cast("long") % 2
    )
    records = [(n, f"{'same beginning ' * 5}{n % 7}") for n in range(60)]
    docs_df = make_documents(spark, records)
    assert Counter(rows(mark_duplicates(docs_df))) == expected_duplicate_flags(
        records, min
    )
    assert rows(drop_exact_duplicates(docs_df), "doc_id", "text") == records[:7]


def test_deduplication_keeps_one_full_row_per_text(spark, any_scale):
    docs_df = make_documents(spark, RECORDS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert [doc_id for (doc_id,) in rows(deduped_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        9,
        100,
    ]
    assert rows(deduped_df.where("doc_id = 4"), "text", "salt", "row") == [
        (None, "extra", "extra")
    ]


def test_deduplicates_on_normalised_text_and_preserves_original(spark):
    docs_df = make_documents(
        spark, [(1, " Hello\n World"), (2, "hello world"), (3, "hello, world")]
    )
    deduped_df = drop_exact_duplicates(docs_df, fold_case_and_spacing)
    assert rows(deduped_df, "text") == [(" Hello\n World",), ("hello, world",)]


def test_plan_has_one_range_shuffle_and_no_python_udf(spark):
    marked_df = mark_duplicates(
        spark.range(50).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert re.findall(r" Exchange (\w+)", get_physical_plan(marked_df)) == [
        "rangepartitioning"
    ]
    assert not uses_python_udf(marked_df)


def test_handles_empty_input_and_rejects_invalid_keep_option(spark):
    assert mark_duplicates(make_documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="keep must be"):
        mark_duplicates(make_documents(spark, []), keep="newest")
