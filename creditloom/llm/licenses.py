"""Detect license texts and notices in documents using patience diff alignment."""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.arrays import to_numpy_mask, rebatch_by_bytes
from creditloom.llm.documents import select_texts
from creditloom.llm.license_texts import TEMPLATES, LICENSE_CATEGORIES, LicenseTemplate

MIN_COVERAGE = 0.8
# Insertions allowed in a match: a fraction of the template's word count, with a fixed minimum.
INSERTED_WORD_FRACTION = 0.5
INSERTED_WORDS = 4

_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)+|[^\W_]+")
_MATCHES_SCHEMA = (
    "doc_id long, "
    "matches array<struct<license: string, terms: string, coverage: double, start: int, end: int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's `doc_id`, sorted `licenses`, most restrictive `terms` and all `matches`.

    A match must align at least `min_coverage` of a template's words and contain its required key
    phrases, ignoring case, whitespace and punctuation. Each match reports its `coverage` and its
    `start` and `end` character offsets. Overlapping matches are resolved by most aligned words,
    then by template order. An unambiguous license name is a template on its own.

    `terms` is null when nothing matches, including for null or empty text. Texts are never
    truncated. Null ids and duplicate rows are preserved. Empty input returns no rows, and extra
    columns are ignored.
    """
    tokenized_templates = [
        _TokenizedTemplate(template, min_coverage) for template in templates
    ]
    schema = to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_regex = "|".join(
            sorted(
                {
                    pattern
                    for tokenized in tokenized_templates
                    for pattern in tokenized.patterns
                }
            )
        )
        for batch in rebatch_by_bytes(batches):
            matches = [[] for _ in range(len(batch))]
            has_seed = pc.match_substring_regex(
                batch["text"], seed_regex, ignore_case=True
            )
            for row in np.flatnonzero(to_numpy_mask(has_seed)).tolist():
                matches[row] = _find_best_matches(
                    batch["text"][row].as_py(), tokenized_templates
                )
            yield pa.record_batch([batch["doc_id"], matches], schema=schema)

    categories = F.lit(list(LICENSE_CATEGORIES))
    category_ranks = F.transform(
        "matches.terms", lambda category: F.array_position(categories, category)
    )
    return (
        select_texts(docs)
        .mapInArrow(scan_batches, _MATCHES_SCHEMA)
        .select(
            "doc_id",
            F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
            F.get(categories, F.array_max(category_ranks).cast("int") - 1).alias(
                "terms"
            ),
            "matches",
        )
    )


def patience_align(left: Sequence[str], right: Sequence[str]) -> list[tuple[int, int]]:
    """Return the index pairs of aligned words, in increasing order on both sides.

    Words that occur exactly once on each side are used as anchors. Their longest increasing
    subsequence is kept, and the gaps between them are aligned in the same way. If a gap has no such
    words, the n-th occurrences of a word on each side are paired as anchors.
    """
    aligned = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        left_index, right_index = _index_word_positions(
            left, left_start, left_end
        ), _index_word_positions(right, right_start, right_end)
        shared = [
            (left_index[word], right_index[word])
            for word in left_index.keys() & right_index.keys()
        ]
        unique = [
            (left_hits, right_hits)
            for left_hits, right_hits in shared
            if len(left_hits) == len(right_hits) == 1
        ]
        anchors = _longest_increasing_subsequence(
            sorted(pair for hits in unique or shared for pair in zip(*hits))
        )
        aligned += anchors
        for left_pos, right_pos in [*anchors, (left_end, right_end)] if anchors else []:
            if left_start < left_pos and right_start < right_pos:
                gaps.append((left_start, left_pos, right_start, right_pos))
            left_start = left_pos + 1
            right_start = right_pos + 1
    return sorted(aligned)


def _index_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, list[int]]:
    positions = {}
    for pos in range(start, end):
        positions.setdefault(words[pos], []).append(pos)
    return positions


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest increasing subsequence of sorted pairs by second value (patience sorting)."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _tokenize(text: str) -> list[str]:
    return [word.lower().replace("licenc", "licens") for word in _WORD.findall(text)]


def _find_phrase_starts(phrase: list[str], words: list[str]) -> list[int]:
    starts = (pos for pos, word in enumerate(words) if word == phrase[0])
    return [pos for pos in starts if words[pos : pos + len(phrase)] == phrase]


class _TokenizedTemplate:
    """A tokenized template and its alignment seeds (`cues`). Every match contains a seed."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self.template = template
        self.words = _tokenize(template.text)
        key_phrases = [_tokenize(phrase) for phrase in template.marks]
        if not key_phrases or not all(
            phrase and _find_phrase_starts(phrase, self.words) for phrase in key_phrases
        ):
            raise ValueError(
                f"A template of {template.license} needs marks that are in its text"
            )
        self.required = [
            _tokenize(phrase)
            for phrase in template.marks
            if phrase not in template.optional
        ]
        self.required_words = {word for phrase in self.required for word in phrase}
        self.counts = Counter(self.words)
        self.needed = min_coverage * len(self.words)
        self.slack = max(INSERTED_WORDS, int(INSERTED_WORD_FRACTION * len(self.words)))

        self.cues = [
            (phrase, _find_phrase_starts(phrase, self.words)[0])
            for phrase in self.required[:1] or key_phrases
        ]
        if not self.required:
            # Seed on one more word than a match may omit. Prefer long words, which tend to be rarer.
            words_by_length = sorted(
                enumerate(self.words), key=lambda item: -len(item[1])
            )
            max_missing = len(self.words) - math.ceil(self.needed)
            self.cues += [
                ([word], pos) for pos, word in words_by_length[: max_missing + 1]
            ]
        seed_patterns = (
            "[^a-z0-9]+".join(map(re.escape, phrase)) for phrase, _ in self.cues
        )
        self.patterns = {
            pattern.replace("licens", "licen[cs]") for pattern in seed_patterns
        }

    def may_match(self, distinct_words: set[str]) -> bool:
        """Return whether a text's distinct words cover enough of the template to allow a match."""
        return self.required_words <= distinct_words and (
            sum(self.counts[word] for word in distinct_words.intersection(self.counts))
            >= self.needed
        )

    def matches(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (aligned word count, first index, last index) for each match around a seed."""
        seed_hits = [
            (template_pos, doc_pos)
            for phrase, template_pos in self.cues
            for doc_pos in _find_phrase_starts(phrase, words)
        ]
        matched = set()
        for template_pos, doc_pos in seed_hits:
            if (template_pos, doc_pos) in matched:
                continue
            expected_start = doc_pos - template_pos
            start = max(expected_start - self.slack, 0)
            window = words[start : expected_start + len(self.words) + self.slack]
            if (Counter(window) & self.counts).total() < self.needed:
                continue
            # Align outward from the seed in both directions so that the nearest words match first.
            before = patience_align(
                self.words[:template_pos][::-1], words[start:doc_pos][::-1]
            )
            after = patience_align(self.words[template_pos:], window[doc_pos - start :])
            pairs = [
                (template_pos - 1 - i, doc_pos - 1 - j) for i, j in reversed(before)
            ]
            pairs += [(template_pos + i, doc_pos + j) for i, j in after]
            if not pairs or len(pairs) < self.needed:
                continue
            first, last = pairs[0][1], pairs[-1][1]
            if all(
                _find_phrase_starts(phrase, words[first : last + 1])
                for phrase in self.required
            ):
                matched.update(pairs)
                yield len(pairs), first, last


def _find_best_matches(
    text: str, tokenized_templates: Sequence[_TokenizedTemplate]
) -> list[tuple]:
    words = _tokenize(text)
    distinct_words = set(words)
    candidates = [
        (-aligned_count, template_index, first, last)
        for template_index, tokenized in enumerate(tokenized_templates)
        if tokenized.may_match(distinct_words)
        for aligned_count, first, last in tokenized.matches(words)
    ]
    spans = [word.span() for word in _WORD.finditer(text)] if candidates else []
    is_covered = np.zeros(len(words), bool)
    matches = []
    for neg_aligned_count, template_index, first, last in sorted(candidates):
        if not is_covered[first : last + 1].any():
            is_covered[first : last + 1] = True
            tokenized, char_span = tokenized_templates[template_index], (
                spans[first][0],
                spans[last][1],
            )
            coverage = -neg_aligned_count / len(tokenized.words)
            matches.append(
                (
                    tokenized.template.license,
                    tokenized.template.terms,
                    coverage,
                    *char_span,
                )
            )
    return sorted(matches, key=lambda match: match[3])
