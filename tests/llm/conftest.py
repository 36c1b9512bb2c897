"""Fixtures for the training-data operators."""

import pytest

from tests.support import setting


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffles span several partitions, like large ones."""
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "5"),
    ):
        yield
