"""Test detection of verbatim and re-parameterised benchmark leaks, using synthetic questions."""

import re

import pytest

from creditloom.llm import decontamination, jobs
from creditloom.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import make_documents, random_text, table
from tests.support import get_physical_plan, rows

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{0} walks {2} {3} to see {1}, then {0} and {1} walk {4} {3} back. How far has {5} walked?"
ITEM = QUESTION_TEMPLATE.format("Mara", "Tobin", "12", "miles", "three", "Mara")


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ITEM),
        (1, ITEM),
        (2, random_text(2, 60)),
        (3, "name the largest known prime"),
    ]
    return table(
        spark,
        [*items, (4, None), (5, "too short"), (6, "1 2 3 4 5 6 7 8 9")],
        ITEM_SCHEMA,
    )


def leaks(spark, benchmark_df, *texts):
    prefix = random_text(5000, 9)
    suffix = random_text(5001, 9)
    docs_df = make_documents(
        spark, enumerate(f"{prefix} {text} {suffix}" for text in texts)
    )
    return rows(
        benchmark_matches(docs_df, benchmark_df), "doc_id", "item_id", "changed_slots"
    )


def test_verbatim_matches_ignore_case_and_formatting(spark, benchmark):
    variants = [
        ITEM,
        ITEM.upper(),
        ITEM.lower(),
        ITEM.title(),
        re.sub("[,.?]? ", " \n", ITEM),
    ]
    assert leaks(spark, benchmark, *variants) == [
        (n, 1, 0) for n in range(len(variants))
    ]


def test_substituted_values_match_only_when_consistent(spark, benchmark):
    consistent = QUESTION_TEMPLATE.format("Ines", "Ravi", "7.5", "km", "$40", "Ines")
    merged_names = QUESTION_TEMPLATE.format("Ines", "Ines", "7", "km", "4", "Ines")
    inconsistent = "Al walks 1 km to see Bo, then Cy and Di walk 2 feet back. How far has Ed walked?"
    assert leaks(spark, benchmark, consistent, merged_names, inconsistent) == [
        (0, 1, 9)
    ]


def test_partial_matches_and_short_items_require_minimum_word_count(spark, benchmark):
    words = random_text(2, 60).split()
    texts = [
        " ".join(words[20:33]),
        " ".join(words[20:32]),
        " ".join([*words[:9], "changed", *words[10:19]]),
        "Name the largest known prime.",
        "name the largest known city, too short, 9 8 7 6 5 4 3 2 1",
    ]
    assert leaks(spark, benchmark, *texts) == [(0, 2, 0), (2, 2, 0), (3, 3, 0)]


def test_mostly_numeric_items_match_only_on_exact_values(spark):
    texts = [
        "What is the median of 12, 15, 17, 20, 22, 25, 31, 40, 44, 52, 60?",
        "What is 12 * 34 + 56 - 78?",
        "2 hours 15 minutes 32 seconds",
    ]
    items_df = table(spark, enumerate(texts), ITEM_SCHEMA)
    copies = [*texts, *(text.upper() for text in texts)]
    altered = [text.replace("2", "9") for text in texts]
    docs_df = make_documents(
        spark, enumerate(f"{random_text(1, 9)} {text} end" for text in copies + altered)
    )
    assert rows(benchmark_matches(docs_df, items_df)) == [
        (n, n % 3, word_count, word_count, 0)
        for n, word_count in enumerate([16, 6, 6] * 2)
    ]
    assert rows(drop_contaminated(docs_df, items_df), "doc_id") == [(6,), (7,), (8,)]


def test_large_benchmark_is_searched_in_blocks(spark, benchmark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    assert leaks(spark, benchmark, f"{ITEM} {random_text(2, 60)}") == [
        (0, 1, 0),
        (0, 2, 0),
    ]


def test_plan_has_one_udf_pass_and_no_shuffle(spark, benchmark):
    docs_df = spark.range(50).selectExpr("id AS doc_id", "string(id) AS text")
    for operator in (benchmark_matches, flag_contaminated, drop_contaminated):
        plan = get_physical_plan(operator(docs_df, benchmark))
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_prefix_shared_by_all_items_is_not_contamination(spark):
    prefix = random_text(0, 10)
    items_df = table(
        spark,
        [(n or None, f"{prefix} {random_text(n + 1, 20)}") for n in range(3000)],
        ITEM_SCHEMA,
    )
    assert leaks(spark, items_df, prefix, f"{prefix} {random_text(1, 20)}") == [
        (1, None, 0)
    ]


@pytest.mark.parametrize("block_bytes", [200, decontamination.BLOCK_BYTES])
def test_handles_edge_cases_and_empty_input(spark, benchmark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    split_item_records = [(5, "name the largest"), (6, "known prime")]
    records = [
        (1, None),
        (2, ""),
        (3, ITEM),
        (3, ITEM),
        (3, "clean"),
        (None, ITEM),
        *split_item_records,
    ]
    docs_df = make_documents(
        spark, [*records, (4, f"{random_text(9, 400_000)} {ITEM}")]
    )
    flagged = rows(
        flag_contaminated(docs_df, benchmark), "contaminated", "doc_id", "item_ids"
    )
    assert flagged[:5] == [(False, doc_id, []) for doc_id in (1, 2, 3, 5, 6)]
    assert flagged[5:] == [(True, doc_id, [1]) for doc_id in (None, 3, 3, 4)]
    clean_df = drop_contaminated(
        docs_df.coalesce(1).sortWithinPartitions("doc_id"), benchmark
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert rows(clean_df, "doc_id") == [(1,), (2,), (3,), (5,), (6,)]
    assert drop_contaminated(docs_df, table(spark, [], ITEM_SCHEMA)).count() == 9
    assert flag_contaminated(make_documents(spark, []), benchmark).isEmpty()


def test_job_flags_exactly_the_documents_with_ngram_overlap(spark, large_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(
            zip(*[words[shift:] for shift in range(decontamination.MIN_LEAK_WORDS)])
        )

    def collect_table(name):
        return jobs.read_corpus_table(spark, large_dir, name).collect()

    item_ngrams = set().union(
        *[extract_ngrams(text) for _, text in collect_table("benchmark")]
    )
    expected = sorted(
        (doc_id,)
        for doc_id, text in collect_table("documents")
        if extract_ngrams(text) & item_ngrams
    )
    flagged_df = jobs.benchmark_contamination(spark, large_dir).where("contaminated")
    assert expected and rows(flagged_df, "doc_id") == expected
