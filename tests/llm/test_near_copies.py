"""Test the Jaccard similarity join and connected components against a brute-force reference."""

import random
from itertools import combinations

import pytest

from creditloom.llm import jobs, near_copies
from creditloom.llm.components import find_connected_components
from creditloom.llm.near_copies import drop_near_duplicates, find_near_duplicate_groups
from creditloom.llm.tile_products import multiply_tiles
from creditloom.sources.tables import create_local_table
from tests.llm.support import make_documents, random_text
from tests.support import rows


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_near_duplicates(records, shingle_size=5, threshold_percent=80):
    shingles = {}
    for doc_id, text in records:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    roots = find_component_roots(shingles, edges)
    return sorted(
        (n, len(shingles[n]), roots[n], sum(n in edge for edge in edges))
        for n in shingles
    )


def make_near_duplicate_texts(seed):
    """Generate clusters of randomly edited texts with similarities on both sides of any threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id, (length, num_variants) in enumerate(
        [(120, 70), (60, 25), (300, 12), (12, 15), (4, 5)]
    ):
        variants = [random_text(cluster_id, length).split()]
        for _ in range(num_variants):
            words = list(rng.choice(variants[: rng.choice([1, 3, 100])]))
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                start = rng.randrange(len(words) + 1)
                words[start : start + rng.randint(0, 2)] = rng.choices(
                    "xyz", k=rng.randint(0, 2)
                )
            variants.append(words)
        footer = f" {random_text(99, 9)}"
        texts += [" ".join(words) + footer * (rng.random() < 0.3) for words in variants]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 93)])
def test_components_and_link_counts_match_brute_force(spark, any_scale, width, percent):
    records = make_near_duplicate_texts(percent)
    expected = brute_force_near_duplicates(records, width, percent)
    assert len({n_links for *_, n_links in expected}) > 10
    docs_df = make_documents(spark, records)
    assert (
        rows(find_near_duplicate_groups(docs_df, width, percent, count_links=True))
        == expected
    )
    assert rows(find_near_duplicate_groups(docs_df, width, percent)) == [
        row[:3] for row in expected
    ]


@pytest.mark.parametrize("fan_out", [1000, 5], ids=["straight", "through relays"])
def test_groups_match_brute_force_with_multiple_blocks_per_task(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr("creditloom.llm.cells.FAN_OUT", fan_out)
    monkeypatch.setattr("creditloom.llm.repeats.SAMPLE_SHARE", 0.5)
    monkeypatch.setattr("creditloom.llm.cells.MAX_TASKS", 3)
    records = make_near_duplicate_texts(1)
    groups_df = find_near_duplicate_groups(
        make_documents(spark, records), block_bytes=2000
    )
    assert rows(groups_df) == [row[:3] for row in brute_force_near_duplicates(records)]


def test_tile_count_is_linear_for_large_star_cluster(spark, monkeypatch):
    original = random_text(0, 400).split()
    rng = random.Random(0)
    tile_counts = []

    def make_variant(doc_id):
        positions = rng.sample(range(len(original)), 7)
        return " ".join(
            f"{doc_id}" if i in positions else word for i, word in enumerate(original)
        )

    def multiply_tiles_spy(tiles_df, percent):
        tile_counts.append(tiles_df.count())
        return multiply_tiles(tiles_df, percent)

    monkeypatch.setattr(near_copies, "STRIPE_ROWS", 20)
    monkeypatch.setattr(near_copies, "multiply_tiles", multiply_tiles_spy)
    records = [*[(n, make_variant(n)) for n in range(2000)], (2000, " ".join(original))]
    assert set(
        rows(find_near_duplicate_groups(make_documents(spark, records)), "component_id")
    ) == {(0,)}
    assert sum(tile_counts) < 4 * len(records) / 20


def test_handles_edge_case_texts_and_similarity_at_threshold(spark):
    words = random_text(1, 104).split()
    long_text = random_text(2, 150_000)
    texts = [
        *[" ".join(words[:n]) for n in (104, 84, 67)],
        *[
            None,
            "",
            " \t\n",
            "One  Two",
            "\x0bone\ttwo\r",
            "one\xa0two",
            "one two three",
        ],
        *[
            "École",
            "école",
            "a a a a a a a",
            "a a a a a",
            "a a a a",
            long_text,
            f"{long_text} more",
        ],
    ]
    records = list(enumerate(texts))
    actual = rows(
        find_near_duplicate_groups(make_documents(spark, records), count_links=True)
    )
    assert actual == brute_force_near_duplicates(records)
    assert actual[:3] == [(0, 100, 0, 1), (1, 80, 0, 1), (2, 63, 2, 0)]


def test_handles_duplicate_and_null_ids(spark):
    text = random_text(1, 30)
    docs_df = make_documents(
        spark, [(1, text), (1, text), (2, ""), (2, text), (None, text), (3, None)]
    )
    groups_df = find_near_duplicate_groups(docs_df, count_links=True)
    assert rows(groups_df) == [(None,) * 4, (1, 26, 1, 1), (2, 26, 1, 1), (3, 0, 3, 0)]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows(deduped_df, "doc_id") == [(None,), (1,), (1,), (3,)]


def test_job_counts_links_per_document(spark, tmp_path):
    cluster = [(n, f"{random_text(0, 60)} {random_text(n, 1)}") for n in (1, 2, 3)]
    make_documents(spark, [*cluster, (4, random_text(4, 60))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = rows(
        jobs.jaccard_components(spark, str(tmp_path)),
        "doc_id",
        "component_id",
        "n_links",
    )
    assert actual == [(1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 0)]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("edges_per_task", [15, 1000])
def test_finds_components_of_random_path_and_star_graphs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr("creditloom.llm.components.EDGES_PER_TASK", edges_per_task)
    path = random.Random(0).sample(range(40), 40)
    pairs = [
        *zip(path, path[1:]),
        *[(200, leaf) for leaf in range(100, 130)],
        (100, 200),
    ]
    edges_df = create_local_table(
        spark, [(max(p), min(p)) for p in pairs], "node long, smaller long"
    )
    roots = find_component_roots({node for pair in pairs for node in pair}, pairs)
    components_df = find_connected_components(edges_df.repartition(5))
    assert rows(components_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
