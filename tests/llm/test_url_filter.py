"""URL rule matching, checked against a brute-force scan of all rules. All URLs are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import arrays, url_filter
from creditloom.llm.digest_array import DigestArray, build_digest_array
from creditloom.llm.url_filter import apply_url_rules
from tests.llm.support import table
from tests.support import get_physical_plan, rows

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def brute_force_match_url(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return host, path, rule, verdict


@pytest.fixture(params=["one array", "several arrays", "too large to ship"])
def any_rule_size(request, monkeypatch):
    if request.param == "several arrays":
        monkeypatch.setattr(url_filter, "FILE_BYTES", 500)
    if request.param == "too large to ship":
        monkeypatch.setattr(url_filter, "SHIPPED_BYTES", -1)
        monkeypatch.setattr("creditloom.operators.lookup.BROADCAST_ROWS", -1)
        monkeypatch.delattr(url_filter, "build_digest_array")


def test_longest_matching_rule_takes_precedence(spark, any_rule_size):
    rng = random.Random(0)

    def random_host(labels):
        return ".".join(rng.choices(labels, k=rng.randint(1, 3)))

    def random_path(characters):
        return "/" + "".join(rng.choices(characters, k=rng.randint(0, 4)))

    rules = [
        (
            random_host(["a", "b", "ab"]),
            random_path("xé/"),
            rng.choice(["allow", "block"]),
        )
        for _ in range(60)
    ]
    urls = [
        f"http://{random_host(['a', 'B', 'ab', 'É', ''])}{random_path('xXé/?#')}"
        for _ in range(800)
    ]
    urls += [
        None,
        "",
        "a.b/x",
        "://",
        "x://a",
        "x://a?b://c/",
        "x://u@a:80/",
        "x://a/\nx",
    ]
    urls += [f"x://{'b.' * 200_000}a/{'x' * 200_000}"]
    result_df = apply_url_rules(
        table(spark, enumerate(urls), PAGES), table(spark, rules, RULES)
    )
    expected = [
        (page_id, *brute_force_match_url(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert len({row[3] for row in expected}) > 10
    assert rows(result_df) == expected


def test_handles_irregular_rules_duplicate_rows_and_empty_tables(spark, any_rule_size):
    pages_df = table(
        spark, [(1, "x://a.test"), (1, "x://a.test"), (None, "x://b.test/")], PAGES
    )
    rules = [("A.test", None, "allow"), (None, "/", "block"), ("b.test", "/", None)]
    assert rows(
        apply_url_rules(pages_df, table(spark, rules, RULES), "block"),
        "page_id",
        "verdict",
    ) == [
        (None, "block"),
        (1, "allow"),
        (1, "allow"),
    ]
    assert set(rows(apply_url_rules(pages_df, table(spark, [], RULES)), "rule")) == {
        (None,)
    }
    assert apply_url_rules(
        table(spark, [], PAGES), table(spark, rules, RULES)
    ).isEmpty()


def test_pages_are_not_shuffled(spark):
    pages_df = spark.range(5).selectExpr("id AS page_id", "concat('x://', id) AS url")
    assert "Exchange" not in get_physical_plan(
        apply_url_rules(pages_df, table(spark, [("a", "/", "block")], RULES))
    )


def test_digest_collisions_are_resolved_by_key(tmp_path, monkeypatch):
    monkeypatch.setattr(arrays, "digests", lambda keys: np.zeros(len(keys), np.uint64))
    file = tmp_path / "digests"
    file.write_bytes(build_digest_array(pa.array(["a", "bb", "é", "a"]), np.arange(4)))
    digest_array = DigestArray(str(file))
    assert isinstance(digest_array.digests, np.memmap)
    assert sorted(zip(*digest_array.probe(pa.array(["é", "b", "a"])))) == [
        (0, 2),
        (2, 0),
        (2, 3),
    ]
