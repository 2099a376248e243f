"""Test line deduplication against a single-pass, sliding-window reference implementation."""

import random

import pytest

from creditloom.llm.repeated_lines import remove_repeated_lines
from tests.llm.support import make_documents, uses_python_udf
from tests.support import rows


def reference_deduplicate_lines(records, window_size=3):
    seen, result = set(), []
    for doc_id, text in sorted(records):
        lines = text.split("\n") if text else []
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        removed_indices = set()
        for window_indices in zip(
            *[nonblank_indices[shift:] for shift in range(window_size)]
        ):
            window = tuple(lines[i].strip(" \t\r") for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append((doc_id, deduped_text, len(lines), len(removed_indices)))
    return result


@pytest.mark.parametrize("width", [1, 3])
def test_removes_duplicate_windows_after_first_occurrence(spark, any_scale, width):
    rng = random.Random(width)
    lines = ["a", " a\r", "b", "c", "é", "f", "g", "", " "]
    records = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 12)))) for n in range(80)
    ]
    records += [(100 + n, f"{n}\nmenu\nsearch\nlogin\n") for n in range(40)]
    deduped_df = remove_repeated_lines(make_documents(spark, records), width)
    assert rows(deduped_df.drop("removed_spans")) == reference_deduplicate_lines(
        records, width
    )
    assert not uses_python_udf(deduped_df)


def test_overlapping_windows_merge_into_one_span(spark):
    docs_df = make_documents(
        spark, [(2, "x\na\nb\n\nc\nd\ny\na\nb"), (1, "a\nb\nc\nd")]
    )
    assert rows(remove_repeated_lines(docs_df)) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny\na\nb", 9, 5, [(1, 6)]),
    ]


def test_handles_long_document_with_many_duplicate_spans(spark):
    records = [(1, "\n".join(f"line {n}\nsame\nthree\nlines" for n in range(30_000)))]
    deduped_df = remove_repeated_lines(make_documents(spark, records))
    assert rows(deduped_df.drop("removed_spans")) == reference_deduplicate_lines(
        records
    )


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    text = "a\nb\nc"
    docs_df = make_documents(
        spark, [(1, text), (1, text), (2, None), (3, ""), (None, text), (4, text)]
    )
    assert rows(remove_repeated_lines(docs_df), "doc_id", "text", "n_lines") == [
        (None, text, 3),
        (1, text, 3),
        (2, "", 0),
        (3, "", 0),
        (4, "", 3),
    ]
    assert remove_repeated_lines(make_documents(spark, [])).isEmpty()
