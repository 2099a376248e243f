"""Detect benchmark items in documents, even when numbers, names and units have been changed.

Both sides are converted to templates with typed placeholders for these slots. The templates are
joined on hashed word windows (n-grams), and contiguous windows are merged into a match. A match
counts only if its slots are substituted consistently: a value that repeats in the item must also
repeat in the document. Windows made up almost entirely of slots are too generic as templates, so
they are joined on their literal words.

The benchmark's windows are the broadcast side of the hash join, so documents are checked without a
shuffle. A benchmark larger than `BLOCK_BYTES` takes one pass per block, and the results are joined
back to the documents.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from creditloom.llm import arrays
from creditloom.llm.documents import sanitize_text
from creditloom.operators.relational import union_all
from creditloom.sources.scratch import checkpoint_to_parquet

WINDOW_WORDS = 8
MIN_ITEM_WORDS = 5
MIN_LITERAL_WORDS = 3
# A document is contaminated if it matches this many words of an item, or this fraction of a
# short item.
MIN_LEAK_WORDS = 13
MIN_LEAK_FRACTION = 0.7
MIN_CONSISTENCY = 0.8
BLOCK_BYTES = 16_000_000

# Units of length, area, mass, volume, time, money and ratio; plurals in -s are added.
_UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot
    feet yard mile mm cm km ft acre hectare milligram gram kilogram ounce pound ton tonne mg kg lb
    oz milliliter millilitre liter litre gallon pint quart cup ml second minute hour day week month
    year mph kph dollar euro cent rupee yen usd eur gbp percent degree
""".split()
UNITS = (*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES))
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Words that commonly start a sentence or question and are not names, even when capitalised.
SENTENCE_OPENERS = """
    a after an and as at but by each find for from he her his how i if in it its of on she so that
    the their then there these they this to we what when where which who why with you
""".split()

_FIXED, _NUMBER, _UNIT, _NAME = range(4)
_PLACEHOLDER_HASHES = arrays.mix64(np.arange(4))
_PUNCTUATION = string.punctuation + "“”„‘’«»…–—¿¡€£¥₹"
_COUNT_FIELDS = ("matched_words", "item_words", "changed_slots")
_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), **dict.fromkeys(_COUNT_FIELDS, pa.int32())})
)


class _Template(NamedTuple):
    """Parallel arrays holding each word's source text index, lowercase hash and slot type."""

    owners: np.ndarray
    values: np.ndarray
    slots: np.ndarray


class _BenchmarkIndex(NamedTuple):
    """Item ids and words, plus sorted window digests and start positions for each window width."""

    item_ids: list[int | None]
    words: _Template
    windows: dict[int, np.ndarray]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per document row and leaked item of `benchmark` (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, `matched_words`, `item_words` and `changed_slots` (0 for a
    verbatim copy). Matching ignores case, whitespace and punctuation around words. Items that are
    null or shorter than `MIN_ITEM_WORDS` never match, and duplicate items count once. An item
    window with fewer than `MIN_LITERAL_WORDS` non-slot words, such as a list of numbers, matches
    only if its values are identical.
    """
    docs_with_leaks = _with_leaks(docs.select("doc_id", "text"), benchmark)
    return docs_with_leaks.select("row.doc_id", F.inline("leaks"))


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Flag each row of `docs` for benchmark contamination.

    Returns `doc_id`, `contaminated`, `item_ids`, `matched_words` (of the longest leak) and
    `reparameterised` (whether any leak has different slot values from its item).

    Null or empty texts are clean, and long texts are never truncated. Rows with null or duplicate
    ids are checked independently, and an item without an id is listed as null. Empty input returns
    no rows, an empty benchmark flags nothing, and other columns are ignored.
    """
    return _with_leaks(docs.select("doc_id", "text"), benchmark).select(
        "row.doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.sort_array(F.array_distinct("leaks.item_id")).alias("item_ids"),
        F.coalesce(F.array_max("leaks.matched_words"), F.lit(0)).alias("matched_words"),
        F.exists("leaks", lambda leak: leak.changed_slots > 0).alias("reparameterised"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all input columns."""
    return _with_leaks(docs, benchmark).where(F.size("leaks") == 0).select("row.*")


def _with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each input row as a `row` struct alongside its `leaks` array."""
    item_id = F.col("item_id").cast("long")
    text = sanitize_text("text").alias("text")
    items = benchmark.select(item_id, text).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / BLOCK_BYTES)

    def find_block_leaks(block: int) -> Column:
        table = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()
        return _find_leaks(
            docs.sparkSession, _build_index(table), sanitize_text("row.text")
        )

    df = docs.select(F.struct("*").alias("row"))
    if num_blocks == 1:
        return df.withColumn("leaks", find_block_leaks(0))
    df = checkpoint_to_parquet(df.withColumn("number", F.monotonically_increasing_id()))
    block_dfs = (
        df.select("number", find_block_leaks(block).alias("leaks"))
        for block in range(num_blocks)
    )
    leaks_by_row = union_all(block_dfs).where(F.size("leaks") > 0).groupBy("number")
    joined_df = df.join(
        leaks_by_row.agg(F.collect_list("leaks").alias("lists")), "number", "left"
    )
    return joined_df.select(
        "row", F.coalesce(F.flatten("lists"), F.array()).alias("leaks")
    )


def _find_leaks(spark: SparkSession, index: _BenchmarkIndex, text: Column) -> Column:
    # Broadcast plain tuples so executors can deserialize the index without this package installed.
    broadcast_index = spark.sparkContext.broadcast(
        (index.item_ids, tuple(index.words), index.windows)
    )

    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids, words, windows = broadcast_index.value
        matcher = _Matcher(_BenchmarkIndex(item_ids, _Template(*words), windows))
        for batch in batches:
            chunks = (
                matcher.leaks(batch[span]) for span in arrays.slice_by_bytes(batch)
            )
            yield pa.array([leaks for chunk in chunks for leaks in chunk], _LEAKS_TYPE)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it and evaluate it twice.
    return find_leaks_udf.asNondeterministic()(text)


def _build_template(texts: pa.Array) -> _Template:
    words = arrays.encode_words(pc.utf8_split_whitespace(texts))
    stripped = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    stripped = pc.replace_substring_regex(stripped, "['’][sS]$", "")
    lowercase = pc.utf8_lower(stripped)

    def is_in(word_list) -> np.ndarray:
        return arrays.to_numpy_mask(
            pc.is_in(lowercase, pa.array(word_list, lowercase.type))
        )

    slots = np.full(len(stripped), _FIXED, np.int8)
    slots[
        arrays.to_numpy_mask(pc.utf8_is_title(stripped)) & ~is_in(SENTENCE_OPENERS)
    ] = _NAME
    slots[is_in(UNITS)] = _UNIT
    slots[
        arrays.to_numpy_mask(pc.match_substring_regex(lowercase, "^[0-9]"))
        | is_in(NUMBER_WORDS)
    ] = _NUMBER
    words = words.where(pc.binary_length(stripped).to_numpy() > 0)
    return _Template(
        words.owners, arrays.digests(lowercase)[words.codes], slots[words.codes]
    )


def _iter_masked_variants(
    template: _Template,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield masked word hashes and their mask, first with names masked and then without.

    Names are detected by capitalisation, so only the second variant is case-insensitive.
    """
    is_slot = template.slots != _FIXED
    for mask in (is_slot, is_slot & (template.slots != _NAME)):
        yield np.where(mask, _PLACEHOLDER_HASHES[template.slots], template.values), mask


def _build_index(items: pa.Table) -> _BenchmarkIndex:
    """Build an index of the items' hashed word windows.

    Windows that are nearly all placeholders would match anything, so they are indexed literally.
    """
    template = _build_template(items["text"].combine_chunks())
    lengths = np.bincount(template.owners, minlength=len(items))
    widths = np.minimum(lengths, WINDOW_WORDS)
    windows = {}
    for width in np.unique(widths[lengths >= MIN_ITEM_WORDS]).tolist():
        has_width = widths == width
        starts = arrays.expand_ranges(
            arrays.lengths_to_offsets(lengths)[:-1][has_width],
            lengths[has_width] - width + 1,
        )
        entries = []
        for hashes, mask in _iter_masked_variants(template):
            literal_counts = arrays.lengths_to_offsets(~mask)
            selective = starts[
                literal_counts[starts + width] - literal_counts[starts]
                >= MIN_LITERAL_WORDS
            ]
            entries.append(
                [
                    arrays.compute_rolling_hashes(hashes, width)[selective].view(
                        np.int64
                    ),
                    selective,
                ]
            )
        # The last variant masks the fewest words, so windows it excludes are excluded by both.
        generic = np.setdiff1d(starts, selective, assume_unique=True)
        entries.append(
            [
                arrays.compute_rolling_hashes(template.values, width)[generic].view(
                    np.int64
                ),
                generic,
            ]
        )
        windows[width] = np.unique(np.hstack(entries), axis=1)
    return _BenchmarkIndex(items["item_id"].to_pylist(), template, windows)


class _Matcher:
    """Matches texts against a benchmark index within a Spark task."""

    def __init__(self, index: _BenchmarkIndex):
        self.item_ids, self.items, self.windows = index
        self.lengths = np.bincount(self.items.owners)
        self.needed = np.minimum(MIN_LEAK_WORDS, MIN_LEAK_FRACTION * self.lengths)
        self.tables = {
            width: arrays.build_hash_index(np.unique(entries[0]))
            for width, entries in self.windows.items()
        }

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's leaks as `(item_id, matched_words, item_words, changed_slots)`."""
        words = _build_template(texts)
        hits = [np.empty((3, 0), np.int64)]
        for hashes in (
            *(variant for variant, _ in _iter_masked_variants(words)),
            words.values,
        ):
            for width, table in self.tables.items():
                probes = arrays.compute_rolling_hashes(hashes, width).view(np.int64)
                starts = np.flatnonzero(table.get_indexer(probes) >= 0)
                starts = starts[
                    words.owners[starts] == words.owners[starts + width - 1]
                ]
                hits.append(
                    np.array([starts, np.full(len(starts), width), probes[starts]])
                )
        hits = np.unique(np.hstack(hits), axis=1)

        results = [[] for _ in range(len(texts))]
        text_indices = words.owners[hits[0]]
        for start, end in pairwise(
            [*arrays.find_run_starts(text_indices), len(text_indices)]
        ):
            results[text_indices[start]] = self._judge(
                self._matches(hits[:, start:end]), words
            )
        return results

    def _matches(self, hits: np.ndarray) -> np.ndarray:
        """Merge one text's window hits into runs and return their shifts, starts and ends.

        Starts and ends index the benchmark's words; adding the shift gives the document position.
        Items whose runs are too short in total to reach the leak threshold are dropped.
        """
        pairs = []
        for width, (digests, starts) in self.windows.items():
            doc_starts, _, probes = hits[:, hits[1] == width]
            hit, window = arrays.find_matching_indices(digests, probes)
            pairs.append(
                [
                    doc_starts[hit] - starts[window],
                    starts[window],
                    starts[window] + width,
                ]
            )
        shifts, starts, ends = np.unique(np.hstack(pairs), axis=1)
        gap_counts = np.cumsum(np.append(False, starts[1:] > ends[:-1]))
        run_starts = arrays.find_run_starts(
            shifts, self.items.owners[starts], gap_counts
        )
        runs = np.array(
            [
                shifts[run_starts],
                starts[run_starts],
                np.maximum.reduceat(ends, run_starts),
            ]
        )
        items = self.items.owners[starts[run_starts]]
        return runs[
            :, np.bincount(items, runs[2] - runs[1])[items] >= self.needed[items]
        ]

    def _judge(self, matches: np.ndarray, words: _Template) -> list[tuple]:
        """Return a leak for each item whose consistent matches reach its word threshold."""
        matched, changed = set(), set()
        for shift, start, end in matches.T.tolist():
            wanted = self.items.values[start:end]
            actual = words.values[start + shift : end + shift]
            if _is_consistent_substitution(self.items.slots[start:end], wanted, actual):
                matched.update(range(start, end))
                changed.update((start + np.flatnonzero(wanted != actual)).tolist())
        change_counts = Counter(self.items.owners[list(changed)].tolist())
        return [
            (self.item_ids[item], count, self.lengths[item], change_counts[item])
            for item, count in Counter(
                self.items.owners[list(matched)].tolist()
            ).items()
            if count >= self.needed[item]
        ]


def _is_consistent_substitution(
    slots: np.ndarray, wanted: np.ndarray, actual: np.ndarray
) -> bool:
    """Return whether a single value mapping covers at least `MIN_CONSISTENCY` of the slots.

    Distinct names must not map to the same name.
    """
    is_slot = slots != _FIXED
    substitutions = Counter(
        zip(slots[is_slot].tolist(), wanted[is_slot].tolist(), actual[is_slot].tolist())
    )
    seen_sources = set()
    seen_targets = set()
    num_consistent = 0
    for (slot, source, target), count in substitutions.most_common():
        if source not in seen_sources and not (
            slot == _NAME and target in seen_targets
        ):
            seen_sources.add(source)
            seen_targets.add(target)
            num_consistent += count
    return num_consistent >= MIN_CONSISTENCY * substitutions.total()
