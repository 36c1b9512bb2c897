"""Column functions for word shingles and fast similarity sketches.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017. The sketches of
two sets match in a coordinate with probability equal to their Jaccard similarity, and the match
count satisfies Chernoff bounds even for tiny sets. A set of n shingles needs O(n + t log t) hashes
for t coordinates, compared with n * t for classic MinHash.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from heatrank.llm.frames import valid_utf8_or_empty, iter_slices

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

HALF_WORD_BITS = np.uint64(32)
LOW_32_MASK = np.uint64(2**32 - 1)
EMPTY_BIN = np.uint64(2**64 - 1)


def shingle_set(text: Column, ngram_size: int) -> Column:
    """Return the sorted 64-bit hashes of a text's distinct shingles; see :func:`hash_shingles`."""

    @arrow_udf("array<bigint>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in iter_slices(texts):
                sets = [
                    hash_shingles(text, ngram_size).view(np.int64)
                    for text in part.to_pylist()
                ]
                yield pa.array(sets, pa.list_(pa.int64()))

    return shingles(valid_utf8_or_empty(text).cast("binary"))


def banded_sketch(
    text: Column, ngram_size: int, bands: int, rows_per_band: int
) -> Column:
    """Return the shingle set's ``size``, 128-bit ``fingerprint`` and one LSH bucket per band."""
    fields = {
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
    salts = _mix64(np.arange(bands * rows_per_band, dtype=np.uint64) + GOLDEN_GAMMA)

    def sketch_text(text: bytes) -> tuple:
        hashes = hash_shingles(text, ngram_size)
        if not len(hashes):
            return 0, None, None
        coordinates = _mix64(similarity_sketch(hashes, len(salts)) ^ salts)
        buckets = coordinates.reshape(bands, rows_per_band).sum(axis=1).view(np.int64)
        return len(hashes), xxhash.xxh3_128_digest(hashes), buckets

    @arrow_udf("size bigint, fingerprint binary, buckets array<bigint>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in iter_slices(texts):
                yield pa.array(
                    [sketch_text(text) for text in part.to_pylist()], pa.struct(fields)
                )

    return sketch(valid_utf8_or_empty(text).cast("binary"))


def hash_shingles(text: bytes, ngram_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of ``ngram_size`` words.

    A text with fewer words forms a single shingle. Words are split on ASCII whitespace, and only
    A to Z are lowercased.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(hashes):
        return hashes
    width = min(ngram_size, len(hashes))
    count = len(hashes) - width + 1
    shingles = hashes[:count]
    for offset in range(1, width):
        shingles = _mix64(shingles) + hashes[offset : offset + count]
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def similarity_sketch(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    """Hash a non-empty set into ``num_bins`` bins and return the minimum value in each.

    Each of the first ``num_bins`` passes hashes every element to a bin and a value. Later passes
    produce larger values, so passes can be batched and can stop once every bin is filled. Any bin
    still empty afterwards gets a dedicated pass that assigns all elements to it.
    """
    sketch = np.full(num_bins, EMPTY_BIN)
    passes_per_batch = math.ceil(num_bins * (math.log(num_bins) + 1) / len(hashes))
    for start in range(0, num_bins, passes_per_batch):
        passes = np.arange(
            start, min(start + passes_per_batch, num_bins), dtype=np.uint64
        )
        random_bits, values = _hash_for_passes(hashes, passes)
        bins = ((random_bits >> HALF_WORD_BITS) * np.uint64(num_bins)) >> HALF_WORD_BITS
        np.minimum.at(sketch, bins.view(np.int64).ravel(), values.ravel())
        empty = np.flatnonzero(sketch == EMPTY_BIN)
        if not len(empty):
            return sketch
    sketch[empty] = _hash_for_passes(hashes, (empty + num_bins).astype(np.uint64))[
        1
    ].min(axis=1)
    return sketch


def _hash_for_passes(
    hashes: np.ndarray, passes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64 random bits and a value that sorts by pass first, for each pass and element."""
    random_bits = _mix64(hashes + (passes * GOLDEN_GAMMA)[:, None])
    return random_bits, (passes << HALF_WORD_BITS)[:, None] | (
        random_bits & LOW_32_MASK
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))
