"""Find near-duplicates with an exact Jaccard self-join, computed as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix A, the product of A and its transpose contains every
pairwise intersection size. Only tiles whose documents share an anchor (the blocking key, see
`incidence`) can reach the threshold, so all others are skipped. The rows of a hot anchor are split
into stripes of bounded size, and each pair of stripes forms a tile. Document pairs are only
materialized within a tile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.components import find_connected_components
from creditloom.llm.documents import left_join_by_id, deduplicate_by_id, exclude_ids
from creditloom.llm.incidence import BLOCK_TEXT_BYTES, build_reduced_matrix
from creditloom.llm.tile_products import collect_stripe, multiply_tiles
from creditloom.operators.lookup import LookupTable
from creditloom.operators.relational import union_all
from creditloom.sources.scratch import checkpoint

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

STRIPE_ROWS = 256
STRIPE_ENTRIES = 200_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = False,
    block_bytes: int = BLOCK_TEXT_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and optionally `n_links`.

    Two documents are linked when the Jaccard similarity of their word n-gram sets is at least
    `percent` percent. Each connected component is identified by its smallest document id. Words are
    split on ASCII whitespace and A-Z is lowercased; a text shorter than `shingle_words` produces a
    single n-gram.

    Components are always exact. `count_links` adds `n_links`, which also requires the tiles that
    cannot affect the components, at a cost quadratic in cluster size. `block_bytes` sets the amount
    of text per matrix block and does not affect results. A task needs about 20 times that much
    memory.

    Null or blank texts have no n-grams or links, and texts are never truncated. Rows are
    deduplicated by id, keeping the greatest text. Rows with a null id are not compared and have
    nulls in every column. Empty input returns no rows, and extra columns are ignored.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the percentage lies in 1 to 100"
        )
    unique_docs = deduplicate_by_id(docs)
    has_id = F.col("doc_id").isNotNull()
    matrix_df = checkpoint(
        build_reduced_matrix(
            unique_docs.where(has_id), shingle_words, percent, block_bytes
        )
    )
    candidates = matrix_df.where(F.col("shape").isNotNull())
    component_lookup = LookupTable(
        _cluster_shapes(candidates, percent, count_links), ["shape"]
    )

    clustered_df = component_lookup.join_to(
        candidates.select("doc_id", "size", "shape")
    ).drop("shape")
    singletons = matrix_df.where(F.col("shape").isNull()).select("doc_id", "size")
    groups = left_join_by_id(
        unique_docs.select("doc_id"), union_all([clustered_df, singletons])
    ).select(
        "doc_id",
        F.coalesce("size", F.when(has_id, 0)).alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.when(has_id, 0)).alias("n_links"),
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_bytes: int = BLOCK_TEXT_BYTES,
) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. Rows with the same id are kept or dropped together, and rows with a
    null id or no words are kept.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, percent, block_bytes=block_bytes
    )
    return exclude_ids(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def _cluster_shapes(
    candidates: DataFrame, percent: int, count_links: bool
) -> DataFrame:
    """Compute `component_id` and `n_links` per `shape` signature from one representative document."""
    representatives = checkpoint(
        candidates.groupBy("shape").agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            *[
                F.first(name).alias(name)
                for name in candidates.drop("shape", "doc_id").columns
            ],
        )
    )
    members = representatives.withColumn("anchor", F.explode("anchors"))
    partial_results = [
        representatives.select("node", "shape", (F.col("copies") - 1).alias("links"))
    ]
    if count_links:
        spanning_forest = multiply_tiles(_build_tiles(members, F.col("tight")), percent)
        partial_results += [spanning_forest, find_connected_components(spanning_forest)]
    else:
        partial_results.append(_find_component_roots(members, percent))
    result_df = (
        union_all(partial_results)
        .groupBy("node")
        .agg(
            F.max("shape").alias("shape"),
            F.coalesce(F.max("root"), "node").alias("component_id"),
            F.sum("links").alias("n_links"),
        )
    )
    return result_df.drop("node")


def _find_component_roots(members: DataFrame, percent: int) -> DataFrame:
    """Find each node's component root, skipping tiles whose rows are already connected.

    The first pass compares each stripe only with itself and its anchor's highest-`typicality` row,
    which connects most of a near-duplicate cluster in linear time. The second pass compares the
    rows outside that cluster with all other rows of the anchor.
    """
    anchor_stats = members.groupBy("anchor").agg(
        _count_required_stripes(F.lit(True)).alias("parts"),
        F.max_by("node", F.struct("typicality", "size", "node")).alias("pilot"),
    )
    hot_anchors = LookupTable(anchor_stats.where(F.col("parts") > 1), ["anchor"])
    num_stripes = F.col("parts")
    hashed_stripe = F.array(F.coalesce(F.pmod(F.hash("node"), num_stripes), F.lit(0)))
    target_stripes = F.when(
        F.col("node") == F.col("pilot"), F.sequence(F.lit(0), num_stripes - 1)
    ).otherwise(hashed_stripe)
    diagonal_tiles = (
        hot_anchors.join_to(members, "left")
        .withColumn("stripe", F.explode(target_stripes))
        .groupBy("anchor", "stripe")
        .agg(F.array(collect_stripe()).alias("stripes"), F.count("*").alias("rows"))
    )
    roots = find_connected_components(
        multiply_tiles(diagonal_tiles.where(F.col("rows") > 1), percent)
    )
    if not hot_anchors.rows:
        return roots

    hot_members = hot_anchors.join_to(members, "semi").join(roots, "node", "left")
    hot_members = checkpoint(hot_members.withColumn("root", F.coalesce("root", "node")))
    component_stats = hot_members.groupBy("anchor", "root").agg(
        F.count("*").alias("rows"), F.count_if("tight").alias("tight")
    )
    num_outside_largest = F.sum("rows") - F.max("rows")
    unresolved_anchors = component_stats.groupBy("anchor").agg(
        F.when(num_outside_largest < F.sum("tight"), F.max_by("root", "rows")).alias(
            "family"
        ),
        F.least(num_outside_largest, F.sum("tight")).alias("open_rows"),
    )
    unresolved_anchors = LookupTable(
        unresolved_anchors.where(F.col("open_rows") > 0), ["anchor"]
    )
    if not unresolved_anchors.rows:
        return roots
    is_open = F.coalesce(F.col("root") != F.col("family"), "tight")
    spanning_forest = multiply_tiles(
        _build_tiles(unresolved_anchors.join_to(hot_members), is_open), percent
    )
    return find_connected_components(
        spanning_forest.select("node", "smaller").union(roots)
    )


def _build_tiles(members: DataFrame, is_open: Column) -> DataFrame:
    """Build tiles covering every pair of an anchor's rows where at least one satisfies `is_open`.

    For a hot anchor, rows satisfying `is_open` are assigned to the first stripes. The remaining
    stripes are paired only with those.
    """
    anchor_stats = members.groupBy("anchor").agg(
        _count_required_stripes(is_open).alias("opens"),
        _count_required_stripes(~is_open).alias("others"),
        _count_required_stripes(F.lit(True)).alias("parts"),
    )
    hot_anchors = LookupTable(anchor_stats.where(F.col("parts") > 1), ["anchor"])
    num_open_stripes = F.col("opens")
    num_other_stripes = F.col("others")
    node_hash = F.hash("node")
    stripe = F.when(is_open, F.pmod(node_hash, num_open_stripes)).otherwise(
        num_open_stripes + F.pmod(node_hash, num_other_stripes)
    )
    num_partners = F.when(is_open, num_open_stripes + num_other_stripes).otherwise(
        num_open_stripes
    )
    stripes = (
        hot_anchors.join_to(members, "left")
        .withColumns({"stripe": stripe, "partners": num_partners})
        .fillna({"stripe": 0, "partners": 1})
        .where(F.col("partners") > 0)
        .groupBy("anchor", "stripe", "partners")
        .agg(collect_stripe().alias("rows"))
    )
    stripe_pairs = stripes.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    pair_key = F.sort_array(F.array_distinct(F.array("stripe", "partner"))).alias(
        "pair"
    )
    tiles = stripe_pairs.groupBy("anchor", pair_key).agg(
        F.collect_list("rows").alias("stripes")
    )
    # Hashing can leave a stripe empty. Drop its tiles so that its partners are not self-joined again.
    return tiles.where(F.size("stripes") == F.size("pair"))


def _count_required_stripes(wanted: Column) -> Column:
    """Return an aggregate of the stripes needed for rows matching `wanted`, by row and entry count."""
    row_cost = F.greatest(F.size("passages"), F.lit(STRIPE_ENTRIES // STRIPE_ROWS))
    total_cost = F.sum(
        F.when(wanted, F.least(row_cost, F.lit(STRIPE_ENTRIES))).otherwise(0)
    )
    return F.ceil(total_cost / STRIPE_ENTRIES).cast("int")
