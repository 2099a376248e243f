"""Byte-pair encoding (BPE) using dynamic programming over prefixes.

The encoding of a prefix is the encoding of a shorter prefix plus one final token. That token starts
as the last byte and repeatedly merges with its left neighbour, provided the merge ranks before the
one that would otherwise consume that neighbour. Storing the last token of each prefix gives every
prefix's token count and, by backtracking, the token ids. Words are deduplicated within a batch and
encoded together with vectorized operations.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from creditloom.llm import arrays

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Vectorized encoding takes one NumPy step per byte, which is not worth it for a few long words.
LONG_WORD_BYTES = 48
MIN_VECTORIZED_WORDS = 128
SECTION_BYTES = 3_000_000

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# A character that cannot be whitespace, followed by whitespace. No token spans this boundary.
_WORD_END = re.compile(rb"(?:[!-~]|[\xc3-\xe0\xe4-\xf4][\x80-\xbf]+)(?=[ \n])")
_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. Internal indices list bytes first, then merges by rank."""

    ids: np.ndarray
    lengths: np.ndarray
    right_parts: np.ndarray
    pairs: np.ndarray
    specials: dict[str, int]

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

        Local paths are opened on the driver, and URIs are read through Spark.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        if "://" in path:
            return cls.parse(spark.read.text(path, wholetext=True).first()[0])
        with open(path, encoding="utf-8") as file:
            return cls.parse(file.read())

    @classmethod
    def parse(cls, json_text: str) -> "Vocabulary":
        """Parse tokenizer JSON, rejecting tokenizers whose ids cannot be reproduced exactly."""
        config = json.loads(json_text)
        _validate_byte_level_bpe(config)
        tokens = _build_byte_alphabet()
        token_index = {token: index for index, token in enumerate(tokens)}
        right_parts, pairs = [-1] * 256, []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in token_index
                or right not in token_index
                or left + right in token_index
            ):
                raise ValueError(
                    "Each token must come from one merge of two earlier tokens"
                )
            token_index[left + right] = len(tokens)
            tokens.append(left + right)
            right_parts.append(token_index[right])
            pairs.append(token_index[left] << 32 | token_index[right])
        return cls(
            np.array([config["model"]["vocab"][token] for token in tokens], np.uint32),
            np.array([len(token) for token in tokens], np.int32),
            np.array(right_parts, np.int32),
            np.array(pairs, np.int64),
            {token["content"]: token["id"] for token in config["added_tokens"]},
        )


class BpeEncoder:
    """Encodes batches of texts and counts their tokens within a Spark task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._merged = {
            pair: 256 + rank for rank, pair in enumerate(vocabulary.pairs.tolist())
        }
        self._pair_index = arrays.build_hash_index(vocabulary.pairs)
        self._kinds = np.full(0x110000, -1, np.int8)
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    def prefix_counts(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array per text, where entry `i` is the token count of its first `i + 1` bytes.

        Each prefix is counted as a standalone text, ignoring any incomplete trailing character.
        """
        counts_by_text = self._ordinary_counts(texts)
        for row, segments, specials in self._split_at_specials(texts):
            # A special token is treated as ordinary text until its last character.
            partials = [
                text + special[:-1] for text, special in zip(segments, [*specials, ""])
            ]
            *leading_counts, tail_counts = self._ordinary_counts(pa.array(partials))
            parts, total = [], 0
            for segment_counts, text, special in zip(
                leading_counts, segments, specials
            ):
                counts = np.append(total, total + segment_counts)
                total = counts[len(text.encode())] + 1
                parts += [
                    counts[1:],
                    np.full(len(special[-1].encode()) - 1, counts[-1]),
                    [total],
                ]
            counts_by_text[row] = np.concatenate([*parts, total + tail_counts]).astype(
                np.int32
            )
        return counts_by_text

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        encoded = self._ordinary_ids(texts)
        for row, segments, specials in self._split_at_specials(texts):
            first_ids, *remaining_ids = self._ordinary_ids(pa.array(segments))
            parts = [first_ids]
            for special, ids in zip(specials, remaining_ids, strict=True):
                parts += [np.array([self.vocabulary.specials[special]], np.uint32), ids]
            encoded[row] = np.concatenate(parts)
        return encoded

    def _split_at_specials(self, texts: pa.Array):
        has_special = np.zeros(len(texts), bool)
        for special in self.vocabulary.specials:
            has_special |= arrays.to_numpy_mask(pc.match_substring(texts, special))
        for row in np.flatnonzero(has_special).tolist():
            parts = self._special.split(texts[row].as_py())
            yield row, parts[::2], parts[1::2]

    def _ordinary_counts(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = arrays.strings_to_buffers(texts)
        counts = np.zeros(len(data) + 1, np.int32)
        for start, end, rel_offsets in _split_at_word_boundaries(data, offsets):
            counts[start : end + 1] = counts[start] + self._count_section(
                data[start:end], rel_offsets
            )
        return [
            counts[start + 1 : end + 1] - counts[start]
            for start, end in pairwise(offsets)
        ]

    def _ordinary_ids(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = arrays.strings_to_buffers(texts)
        parts = [np.empty(0, np.uint32)]
        token_offsets = np.zeros_like(offsets)
        for start, end, rel_offsets in _split_at_word_boundaries(data, offsets):
            ids, section_token_offsets = self._encode_section(
                data[start:end], rel_offsets
            )
            parts.append(ids)
            token_offsets += section_token_offsets
        return np.split(np.concatenate(parts), token_offsets[1:-1])

    def _count_section(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count at every byte offset, cumulative across the section's texts."""
        bounds, space_runs, long_contractions = self._word_cuts(data, offsets)
        # A whitespace run loses its last character before a word, but not at the end of a prefix.
        run_lengths = space_runs[1] - space_runs[0]
        run_bytes = data[arrays.expand_ranges(space_runs[0], run_lengths)]
        all_bounds = np.append(bounds, len(data) + np.cumsum(run_lengths))
        codes, word_offsets, _, counts = self._solve_words(
            np.append(data, run_bytes), all_bounds
        )
        word_totals = counts[word_offsets[1:] - 1][codes]

        num_words = len(bounds) - 1
        lengths = np.diff(bounds)
        token_offsets = arrays.lengths_to_offsets(word_totals[:num_words]).astype(
            np.int32
        )
        local_counts = (
            arrays.to_list_array(counts, np.diff(word_offsets))
            .take(codes[:num_words])
            .flatten()
            .to_numpy()
        )
        cumulative = np.append(
            np.int32(0), np.repeat(token_offsets[:-1], lengths) + local_counts
        )
        cumulative[space_runs[1]] = cumulative[space_runs[0]] + word_totals[num_words:]
        cumulative[long_contractions + 2] = cumulative[long_contractions + 1] + 1
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        cumulative[continuations] = cumulative[
            _align_to_char_starts(data, continuations)
        ]
        return cumulative

    def _encode_section(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the section's token ids and the number of tokens before each text offset."""
        bounds, _, _ = self._word_cuts(data, offsets)
        codes, word_offsets, last_tokens, counts = self._solve_words(data, bounds)
        is_token_end = np.zeros(len(last_tokens), bool)
        pos = word_offsets[1:] - 1
        while len(pos):
            is_token_end[pos] = True
            pos = (pos - self.vocabulary.lengths[last_tokens[pos]])[counts[pos] > 1]
        ids = self.vocabulary.ids[last_tokens[is_token_end]]
        words = arrays.to_list_array(ids, counts[word_offsets[1:] - 1]).take(codes)
        return (
            words.flatten().to_numpy(),
            words.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
        )

    def _solve_words(self, data: np.ndarray, bounds: np.ndarray):
        """Return dictionary codes, distinct-word offsets, and per-prefix last tokens and counts."""
        words = arrays.buffers_to_strings(data, bounds).dictionary_encode()
        data, word_offsets = arrays.strings_to_buffers(words.dictionary)
        last_tokens = data.astype(np.int32)
        counts = np.ones(len(data), np.int32)
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        vectorizable_lengths = np.sort(lengths[lengths > LONG_WORD_BYTES])[
            :-MIN_VECTORIZED_WORDS
        ]
        is_long = lengths > vectorizable_lengths.max(initial=LONG_WORD_BYTES)
        for start, end in zip(starts[is_long], word_offsets[1:][is_long], strict=True):
            last_tokens[start:end], counts[start:end] = self._solve_one(
                data[start:end].tobytes()
            )

        starts = starts[~is_long]
        lengths = lengths[~is_long]
        for byte_index in range(1, lengths.max(initial=0)):
            starts = starts[lengths > byte_index]
            lengths = lengths[lengths > byte_index]
            self._extend(last_tokens, counts, starts + byte_index, byte_index)
        return words.indices.to_numpy(), word_offsets, last_tokens, counts

    def _extend(
        self,
        last_tokens: np.ndarray,
        counts: np.ndarray,
        ends: np.ndarray,
        byte_index: int,
    ) -> None:
        """Update `last_tokens` and `counts` at `ends`, each `byte_index` bytes into its word."""
        lengths = self.vocabulary.lengths
        right_parts = self.vocabulary.right_parts
        pos, token = ends, last_tokens[ends]
        while len(pos):
            # Try the left neighbour, then recursively its pre-merge right part, down to one byte.
            best = np.full(len(pos), _NO_MERGE_RANK)
            rows = np.arange(len(pos))
            left = last_tokens[pos - lengths[token]]
            rank_limit = _NO_MERGE_RANK
            while len(rows):
                rank = self._pair_index.get_indexer(
                    left.astype(np.int64) << 32 | token[rows]
                )
                eligible = np.flatnonzero((rank >= 0) & (rank + 256 < rank_limit))
                best[rows[eligible]] = rank[eligible] + 256
                multi_byte = np.flatnonzero(left >= 256)
                rows = rows[multi_byte]
                rank_limit = left[multi_byte]
                left = right_parts[rank_limit]
            merged = np.flatnonzero(best < _NO_MERGE_RANK)
            pos, token = pos[merged], best[merged]
            last_tokens[pos] = token
            has_left = np.flatnonzero(lengths[token] <= byte_index)
            pos, token = pos[has_left], token[has_left]
        token_lengths = lengths[last_tokens[ends]]
        counts[ends] += np.where(
            token_lengths <= byte_index, counts[ends - token_lengths], 0
        )

    def _solve_one(self, word: bytes) -> tuple[list[int], list[int]]:
        """Return one word's per-prefix last tokens and counts. Scalar version of `_extend`."""
        lengths = self.vocabulary.lengths.data
        right_parts = self.vocabulary.right_parts.data
        last_tokens, counts = [], []
        for pos, token in enumerate(word):
            while lengths[token] <= pos:
                best = token
                left = last_tokens[pos - lengths[token]]
                rank_limit = _NO_MERGE_RANK
                while left >= 0:
                    merged = self._merged.get(left << 32 | token, _NO_MERGE_RANK)
                    if merged < rank_limit:
                        best = merged
                    left, rank_limit = right_parts[left], left
                if best == token:
                    break
                token = best
            last_tokens.append(token)
            counts.append(
                counts[pos - lengths[token]] + 1 if lengths[token] <= pos else 1
            )
        return last_tokens, counts

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray):
        """Return the word boundaries that the byte-level pre-tokenizer would produce.

        A word is a run of one character class with an optional leading space. Also returns the two
        cases where a prefix splits differently from the full text: the starts and ends of
        whitespace runs that lost their last character, and the starts of three-byte contractions.
        """
        classes = self._byte_kinds(data)
        padded = np.append(data, np.zeros(3, np.uint8))
        is_text_boundary, is_boundary = np.zeros((2, len(padded)), bool)
        is_text_boundary[offsets] = True
        is_boundary[1 : len(data)] = classes[1:] != classes[:-1]
        is_boundary |= is_text_boundary
        runs = np.flatnonzero(is_boundary)
        space_runs = np.flatnonzero(
            (classes[runs[:-1]] == _SPACE) & ~is_text_boundary[runs[1:]]
        )
        starts = runs[space_runs]
        ends = runs[space_runs + 1]
        last_char_starts = _align_to_char_starts(data, ends - 1)
        is_boundary[last_char_starts] = True
        is_boundary[ends[data[last_char_starts] == ord(" ")]] = False

        apostrophes = np.flatnonzero(is_boundary & (padded == ord("'")))
        long_contractions = []
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for shift in range(1, len(contraction)):
                pos = matches + shift
                matches = matches[
                    (padded[pos] == contraction[shift]) & ~is_text_boundary[pos]
                ]
            is_boundary[matches + 1], is_boundary[matches + len(contraction)] = (
                False,
                True,
            )
            if len(contraction) == 3:
                long_contractions.append(matches)
        shortened_runs = np.array([starts, ends])[:, last_char_starts > starts]
        return (
            np.flatnonzero(is_boundary),
            shortened_runs,
            np.concatenate(long_contractions),
        )

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the character class of each byte: letter, number, whitespace or other."""
        classes = self._character_kinds(np.arange(256))[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._character_kinds(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _character_kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Classify and cache code points via `tokenizers`, as Unicode tables differ by version."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[self._kinds[code_points] < 0]).tolist():
            same_class = [
                len(pre_tokenize(sample + chr(code_point))) == 1 for sample in "!a1\t"
            ]
            self._kinds[code_point] = (_OTHER, _LETTER, _NUMBER, _SPACE)[
                same_class.index(True)
            ]
        return self._kinds[code_points]


def _split_at_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the start, end and relative offsets of word-aligned sections, to bound memory use."""
    start = 0
    while start < len(data):
        word_end = _WORD_END.search(data.data, start + SECTION_BYTES)
        end = word_end.end() if word_end else len(data)
        yield start, end, offsets.clip(start, end) - start
        start = end


def _align_to_char_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    for _ in range(3):
        positions = positions - (data[positions] & 0xC0 == 0x80)
    return positions


def _build_byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: Latin-1 if visible, else from U+0100 upwards."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(char for char in alphabet if ord(char) >= 256))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normaliser or further options is supported"
        )
