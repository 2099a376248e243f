"""URL filtering by host and path allow/block rules, without a shuffle.

Rules are compiled into sorted digest arrays that Spark distributes to each executor's disk once.
Matching first looks up the rule path lengths for each suffix of a URL's host, then probes the path
prefixes of those lengths. Rule sets too large for an executor's disk fall back to shuffle joins
for the same two lookups.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.digest_array import DigestArray, build_digest_array
from creditloom.llm.documents import sanitize_text
from creditloom.operators.lookup import LookupTable
from creditloom.sources.files import write_bytes
from creditloom.sources.scratch import checkpoint, new_scratch_path

VERDICTS = ("allow", "block")
# Target size of one digest array. Larger rule sets are split into files built one at a time.
FILE_BYTES = 128_000_000
# Maximum total size distributed to each executor's disk, about 50 million rules.
SHIPPED_BYTES = 4_000_000_000

_ENTRY_BYTES = 24
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Hosts never contain this character, so it distinguishes rule keys from host keys.
_SEPARATOR = "#"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased text from the first `://` to `/`, `?` or `#`; empty if absent."""
    return _ascii_lower(F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path: the text after the host, up to `?` or `#`."""
    return F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", key: str = "page_id"
) -> DataFrame:
    """Return each page's `key`, the `host` and `path` of its `url`, and its `rule` and `verdict`.

    `rules` has `host`, `path` and a `verdict` of "allow" or "block". A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match takes precedence, with
    ties broken by the longer host and then "block" over "allow". Unmatched URLs get `default`.

    A URL that is null or lacks `://` has an empty host and path, and long URLs are processed in
    full. A null rule path is treated as empty, and rules without a host or a valid verdict are
    ignored. Null keys and duplicate rows are preserved. Empty input returns no rows; other columns
    are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}, not {default!r}")
    entries = _build_rule_entries(rules)
    size, max_host_length = entries.agg(
        F.coalesce(F.sum(F.octet_length("key") + _ENTRY_BYTES), F.lit(0)),
        F.coalesce(F.max(F.length(F.substring_index("key", _SEPARATOR, 1))), F.lit(0)),
    ).first()

    parts = pages.select(
        F.col(key).alias("page"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    if size <= SHIPPED_BYTES:
        classified = _probe_rules(
            parts, _distribute_digest_arrays(entries, size), max_host_length
        )
    else:
        classified = _join_rules(parts, entries, max_host_length)
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return classified.select(
        F.col("page").alias(key), "host", "path", "winner.rule", verdict
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    """Convert the rules to lookup entries with a `key` and an integer `value`.

    Each host has one entry per distinct rule path length, and each rule has one with its verdict.
    """
    valid_rules = rules.select(
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        (F.array_position(F.lit(list(VERDICTS)), F.col("verdict")) - 1).alias(
            "verdict"
        ),
    ).where(F.col("host").rlike("^[^/?#]+$") & (F.col("verdict") >= 0))
    entries = F.stack(
        F.lit(2),
        *("host", F.length("path").cast("long")),
        *(F.concat_ws(_SEPARATOR, "host", "path"), "verdict"),
    )
    return checkpoint(valid_rules.select(entries.alias("key", "value")).distinct())


def _distribute_digest_arrays(entries: DataFrame, size: int) -> list[str]:
    """Write the digest arrays, distribute them to the executors, and return their file names."""
    spark = entries.sparkSession
    n_shards = max(math.ceil(size / FILE_BYTES), 1)
    paths = [new_scratch_path(spark, "url-rules") for _ in range(n_shards)]
    for shard_id, path in enumerate(paths):
        shard = entries.where(F.pmod(F.xxhash64("key"), n_shards) == shard_id).toArrow()
        content = build_digest_array(
            shard["key"].combine_chunks(), shard["value"].to_numpy()
        )
        spark.sparkContext.addFile(write_bytes(spark, path, content))
    return [path.rsplit("/", 1)[1] for path in paths]


def _probe_rules(
    parts: DataFrame, file_names: list[str], max_host_length: int
) -> DataFrame:
    """Add the best matching rule as `winner` by probing the executor-local digest arrays."""

    @F.arrow_udf("rule string, verdict string")
    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        tables = [DigestArray(SparkFiles.get(name)) for name in file_names]
        return _match_rules(tables, hosts, paths, max_host_length)

    return parts.withColumn("winner", match_urls("host", "path"))


def _join_rules(
    parts: DataFrame, entries: DataFrame, max_host_length: int
) -> DataFrame:
    """Add the best matching rule as `winner` using salted joins, matching each distinct URL once."""
    lookup = LookupTable(entries, ["key"])
    labels = F.col("labels")
    suffixes = F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")
    )
    host_keys = (
        checkpoint(parts.select("host", "path").distinct())
        .withColumn(
            "labels", F.split(F.right("host", F.lit(max_host_length + 1)), r"\.")
        )
        .select("host", "path", F.explode(suffixes).alias("key"))
    )
    prefix = F.left("path", F.col("value").cast("int"))
    candidates = lookup.join_to(host_keys).select(
        "host",
        "path",
        F.length("key").alias("host_length"),
        F.concat("key", prefix).alias("rule"),
        F.concat_ws(_SEPARATOR, "key", prefix).alias("key"),
    )
    verdict = F.get(F.lit(list(VERDICTS)), F.col("value").cast("int")).alias("verdict")
    best_match = F.max_by(
        F.struct("rule", verdict), F.struct(F.length("rule"), "host_length", "value")
    )
    matches = (
        lookup.join_to(candidates)
        .groupBy("host", "path")
        .agg(best_match.alias("winner"))
    )
    return LookupTable(matches, ["host", "path"]).join_to(parts, "left")


def _match_rules(
    tables: list[DigestArray], hosts: pa.Array, paths: pa.Array, max_host_length: int
) -> pa.Array:
    def probe(keys: pa.Array) -> np.ndarray:
        return np.hstack([table.probe(keys) for table in tables])

    rows, suffixes = _expand_host_suffixes(hosts.cast(pa.string()), max_host_length)
    host_hits, lengths = probe(suffixes)
    rows = rows[host_hits]
    suffixes = suffixes.take(host_hits)
    prefixes = _get_path_prefixes(paths.cast(pa.string()).take(rows), lengths)
    rule_hits, verdicts = probe(
        pc.binary_join_element_wise(suffixes, prefixes, _SEPARATOR)
    )

    rows = rows[rule_hits]
    suffixes = suffixes.take(rule_hits)
    rules = pc.binary_join_element_wise(suffixes, prefixes.take(rule_hits), "")
    priority_order = np.lexsort(
        (verdicts, pc.utf8_length(suffixes), pc.utf8_length(rules))
    )[::-1]
    matched_rows, first_indices = np.unique(rows[priority_order], return_index=True)
    best_matches = np.full(len(hosts), -1)
    best_matches[matched_rows] = priority_order[first_indices]
    fields = [rules, pa.array(VERDICTS).take(verdicts)]
    match_indices = pa.array(best_matches, mask=best_matches < 0)
    columns = [field.take(match_indices) for field in fields]
    return pa.StructArray.from_arrays(columns, ["rule", "verdict"])


def _expand_host_suffixes(
    hosts: pa.Array, max_length: int
) -> tuple[np.ndarray, pa.Array]:
    """Expand each host into itself and its parent domains, returning row indices and suffixes.

    Hosts too long to equal any rule's host are first truncated from the left.
    """
    rows = [np.arange(len(hosts))]
    suffixes = [pc.utf8_slice_codeunits(hosts, -max_length - 1)]
    while len(suffixes[-1]):
        splits = pc.split_pattern(suffixes[-1], ".", max_splits=1)
        has_parent = splits.value_lengths().to_numpy() == 2
        rows.append(rows[-1][has_parent])
        suffixes.append(pc.list_element(splits.filter(has_parent), 1))
    return np.concatenate(rows), pa.concat_arrays(suffixes)


def _get_path_prefixes(paths: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Truncate each path to the corresponding number of characters in `lengths`."""
    order = np.argsort(lengths, kind="stable")
    groups = np.split(order, arrays.find_run_starts(lengths[order]))[1:]
    prefixes = [
        pc.utf8_slice_codeunits(paths.take(rows), 0, lengths[rows[0]])
        for rows in groups
    ]
    return pa.concat_arrays([paths[:0], *prefixes]).take(np.argsort(order))
