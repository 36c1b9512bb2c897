"""Tokenization and symbol encoding for the language model.

Words are split on ASCII whitespace. A word's symbol is its 64-bit hash, with no frequency cutoff.
Only the third and later consecutive occurrences of a word map to the unknown symbol, since a run of
one common word would otherwise score as highly probable. Each word also has a shape, such as
``Xx,`` or ``9.9``, used to score out-of-vocabulary words; see :mod:`heatrank.llm.lexicon`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

RESERVED_SYMBOLS = START, END, UNKNOWN = 0, 1, 2
NO_SHAPE = 0
TEXT_SLICE_BYTES = 6 * 2**20

# Word shape placeholders for runs of lowercase or caseless letters, uppercase letters and digits.
SHAPE_REPLACEMENTS = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "x"),
    (r"[\p{Lu}\p{Lt}]+", "X"),
    (r"\p{N}+", "9"),
)


@dataclass(frozen=True)
class CodedTexts:
    """Dictionary-encoded n-grams, one ending at each word and at each end-of-text marker.

    ``symbols`` is distinct and sorted ascending, and ``shapes`` is aligned with it. ``codes`` has
    one column of indices into them per n-gram: the second-to-last symbol (the pivot), then the
    last, then the earlier ones from right to left. ``owners`` holds the index of each n-gram's
    source text.
    """

    symbols: np.ndarray
    shapes: np.ndarray
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "CodedTexts":
        """Encode non-null texts as n-grams of ``order`` symbols."""
        words, text_indices = split_words(texts)
        encoded = words.dictionary_encode()
        hashes = np.concatenate((RESERVED_SYMBOLS, hash_words(encoded.dictionary)))
        symbols, symbol_indices = np.unique(hashes, return_inverse=True)
        (start, end, unknown), word_codes = np.split(
            symbol_indices, [len(RESERVED_SYMBOLS)]
        )
        shapes = np.full(len(symbols), NO_SHAPE)
        shapes[word_codes] = hash_word_shapes(encoded.dictionary)

        tokens = word_codes[encoded.indices.to_numpy()]
        is_repeat = (tokens[1:] == tokens[:-1]) & (
            text_indices[1:] == text_indices[:-1]
        )
        tokens[2:][is_repeat[1:] & is_repeat[:-1]] = unknown

        lengths = np.bincount(text_indices, minlength=len(texts))
        padded = np.full(len(tokens) + order * len(texts), start, np.int32)
        padded[np.arange(len(tokens)) + order * (text_indices + 1) - 1] = tokens
        padded[np.cumsum(lengths + order) - 1] = end
        ngram_ends = np.flatnonzero(padded != start)
        codes = np.stack([padded[ngram_ends - lag] for lag in (1, 0, *range(2, order))])
        return cls(
            symbols, shapes, codes, np.repeat(np.arange(len(texts)), lengths + 1)
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in the texts and the index of each word's source text."""
    split = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(split.flatten(), "")
    return (
        split.flatten().filter(is_word),
        pc.list_parent_indices(split).filter(is_word).to_numpy(),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the signed 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words)
    ).view(np.int64)


def hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Return the hash of each word's shape."""
    for pattern, replacement in SHAPE_REPLACEMENTS:
        words = pc.replace_substring_regex(words, pattern, replacement)
    encoded = words.dictionary_encode()
    return hash_words(encoded.dictionary)[encoded.indices.to_numpy()]
