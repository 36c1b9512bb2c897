"""Test that packed counts round-trip integers regardless of sign and magnitude."""

import numpy as np
import pytest

from heatrank.llm.packed_counts import pack_counts, unpack_counts


@pytest.mark.parametrize(
    "events", [[], [0], [-(2**51), -1, 0, 2**51], range(-300_000, 300_000, 3)], ids=len
)
def test_pack_unpack_round_trip(events):
    counts = np.array(events, np.int64), np.arange(len(events)) ** 2 + 1
    [row] = pack_counts(7, counts).to_pylist()
    assert np.array_equal(unpack_counts(row["events"], row["counts"]), counts)
