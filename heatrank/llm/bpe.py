"""Byte-level BPE column functions that produce the same token IDs and text as ``tokenizers``.

Encoding and decoding are narrow transformations: there is no shuffle, and failed tasks can simply
be retried.
"""

import json
import re
import sys
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce
from tokenizers import Regex, normalizers

from heatrank.llm.frames import valid_utf8_or_empty, iter_slices

# Byte-level pre-tokenization pattern. Merges never cross word boundaries.
WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
CHARACTER_CLASSES = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}
MAX_BMP_CODE_POINT = 0xFFFF
NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

# Limits for the per-worker cache of token IDs by word. Uncached words are re-encoded each time.
MAX_CACHED_WORDS = 690_000
MAX_CACHED_WORD_LENGTH = 32


class BytePairTokenizer:
    """A byte-level BPE tokenizer, loaded on the driver from a ``tokenizers`` JSON file.

    Only the vocabulary is broadcast, so the broadcast size is independent of the data. The file's
    truncation, padding and post-processing settings are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        self._tables = spark.sparkContext.broadcast(_build_encoding_tables(config))
        self._spellings = spark.sparkContext.broadcast(_spellings(config))

    def encode(self, text: Column) -> Column:
        """Encode text of any length as token IDs. Null or empty text yields an empty array.

        Added tokens, such as ``<|endoftext|>``, map directly to their IDs. Rows are encoded
        independently, so duplicate rows, extra columns and empty inputs need no special handling.
        """
        broadcast_tables = self._tables

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in iter_slices(texts):
                    yield _encode_batch(chunk, broadcast_tables.value)

        return bpe_encode(valid_utf8_or_empty(text))

    def decode(self, token_ids: Column) -> Column:
        """Decode token IDs to text, including special tokens.

        Null and unknown IDs are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
        """
        broadcast_token_bytes = self._spellings

        @arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for chunk in iter_slices(id_lists):
                    yield _decode_batch(chunk, broadcast_token_bytes.value)

        return bpe_decode(coalesce(token_ids, F.array()))


def merge_symbols(
    symbols: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Merge adjacent symbols until no merge applies, lowest rank first and leftmost on ties.

    ``ranks[left][right]`` is the rank of a pair and ``merged_ids[rank]`` is the resulting symbol.
    Symbols are stored in a doubly linked list and candidate pairs in a min-heap with lazy deletion:
    entries invalidated by a merge are skipped when popped, so each word takes O(n log n).
    """
    length = len(symbols)
    prev_pos = list(range(-1, length))
    next_pos = list(range(1, length + 1))
    pair_ranks = [ranks[left].get(right) for left, right in zip(symbols, symbols[1:])]
    heap = [(rank, pos) for pos, rank in enumerate(pair_ranks) if rank is not None]
    pair_ranks.append(None)
    heapify(heap)
    while heap:
        rank, pos = heappop(heap)
        if pair_ranks[pos] != rank:
            continue
        merged = symbols[pos] = merged_ids[rank]
        removed_pos = next_pos[pos]
        symbols[removed_pos] = pair_ranks[removed_pos] = pair_ranks[pos] = None
        left, right = prev_pos[pos], next_pos[removed_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if right < length:
            rank = pair_ranks[pos] = ranks[merged].get(symbols[right])
            if rank is not None:
                heappush(heap, (rank, pos))
        if left >= 0:
            rank = pair_ranks[left] = ranks[symbols[left]].get(merged)
            if rank is not None:
                heappush(heap, (rank, left))
    return [symbol for symbol in symbols if symbol is not None]


def _encode_batch(texts: pa.Array, tables: SimpleNamespace) -> pa.ListArray:
    # Workers reuse their copy of a broadcast, so the word cache persists across tasks.
    cache = tables.known
    ranks = tables.ranks
    merged_ids = tables.products
    byte_ids = tables.byte_ids
    get_cached = cache.get

    def encode_word(word: str) -> bytes:
        symbols = [byte_ids[byte] for byte in word.encode()]
        packed_ids = array("i", merge_symbols(symbols, ranks, merged_ids)).tobytes()
        if len(cache) >= MAX_CACHED_WORDS:
            cache.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            cache[word] = packed_ids
        return packed_ids

    def encode_text(text: str) -> bytes:
        # BMP-only character classes compile to bitmaps, which match much faster.
        pattern = (
            tables.any_words if NON_BMP_PATTERN.search(text) else tables.basic_words
        )
        parts = []
        for index, segment in enumerate(re.split(tables.added_pattern, text)):
            if index % 2:
                parts.append(tables.added[segment])
            else:
                parts += [
                    get_cached(word) or encode_word(word)
                    for word in re.findall(pattern, segment)
                ]
        return b"".join(parts)

    encoded = [np.frombuffer(encode_text(text), np.int32) for text in texts.to_pylist()]
    return pa.array(encoded, pa.list_(pa.int32()))


def _decode_batch(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    pieces = token_bytes.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), b"")
    return pa.array(
        [data.decode("utf-8", "replace") for data in joined.to_pylist()], pa.string()
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalisation or affixes is supported"
        )


def _get_added_tokens(config: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in config["added_tokens"]}


def _build_encoding_tables(config: dict) -> SimpleNamespace:
    vocabulary = config["model"]["vocab"]
    added_tokens = _get_added_tokens(config)
    ranks = [{} for _ in range(max(vocabulary.values()) + 1)]
    merged_ids = []
    for rank, pair in enumerate(config["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks[vocabulary[left]][vocabulary[right]] = rank
        merged_ids.append(vocabulary[left + right])

    class_code_points = _get_class_code_points()
    longest_first = sorted(added_tokens, key=len, reverse=True)
    return SimpleNamespace(
        byte_ids=[vocabulary[character] for character in _build_byte_alphabet()],
        ranks=ranks,
        products=merged_ids,
        added={
            token: array("i", [token_id]).tobytes()
            for token, token_id in added_tokens.items()
        },
        added_pattern="(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")",
        basic_words=_build_word_pattern(class_code_points, MAX_BMP_CODE_POINT),
        any_words=_build_word_pattern(class_code_points, sys.maxunicode),
        known={},
    )


def _spellings(config: dict) -> pa.Array:
    """Build the token ID to bytes lookup table, with a trailing empty entry for unknown IDs."""
    vocabulary = config["model"]["vocab"] | _get_added_tokens(config)
    char_to_byte = {
        character: byte for byte, character in enumerate(_build_byte_alphabet())
    }
    token_bytes = [b""] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        is_byte_level = all(character in char_to_byte for character in token)
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
        )
    return pa.array(token_bytes, pa.binary())


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, else to the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _get_class_code_points() -> dict[str, np.ndarray]:
    """Get each character class's code points from ``tokenizers``, as Unicode versions differ."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    class_code_points = {}
    for name, expression in CHARACTER_CLASSES.items():
        matched_chars = normalizers.Replace(
            Regex(f"[^{expression}]+"), ""
        ).normalize_str(all_chars)
        class_code_points[name] = np.frombuffer(
            matched_chars.encode("utf-32-le"), "<u4"
        )
    return class_code_points


def _build_word_pattern(
    class_code_points: dict[str, np.ndarray], max_code_point: int
) -> str:
    def format_ranges(points: np.ndarray) -> str:
        runs = np.split(points, np.flatnonzero(np.diff(points) > 1) + 1)
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    classes = {
        name: format_ranges(points[points <= max_code_point])
        for name, points in class_code_points.items()
    }
    return WORD_PATTERN.format(**classes)
