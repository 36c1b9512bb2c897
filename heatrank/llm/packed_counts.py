"""Integer counts stored as sorted, compressed arrays, so each entry shuffles as a few bytes."""

import numpy as np
import pyarrow as pa
import zstandard

COUNTS_SCHEMA = "shard bigint, events binary, counts binary"

# Distinct events in ascending order, and the count of each.
Counts = tuple[np.ndarray, np.ndarray]


def sum_counts(events: np.ndarray, counts: np.ndarray) -> Counts:
    """Sum the counts by event."""
    unique_events, inverse = np.unique(events, return_inverse=True)
    return unique_events, np.bincount(inverse, counts).astype(np.int64)


def pack_counts(shard: int, counts: Counts) -> pa.RecordBatch:
    """Serialize counts as one row of :data:`COUNTS_SCHEMA`, delta-encoding the events."""
    packed_events = pack(np.diff(counts[0], prepend=0))
    packed_counts = pack(counts[1])
    return pa.record_batch(
        {"shard": [shard], "events": [packed_events], "counts": [packed_counts]}
    )


def unpack_counts(events: bytes, counts: bytes) -> Counts:
    """Deserialize counts produced by :func:`pack_counts`."""
    return np.cumsum(unpack(events)), unpack(counts)


def pack(numbers: np.ndarray) -> bytes:
    """Compress small integers with zstd, using a separately entropy-coded block per byte plane."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(8 * len(numbers))
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T
    ]
    return b"".join([*blocks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers compressed by :func:`pack`."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).view("<i8").ravel()
