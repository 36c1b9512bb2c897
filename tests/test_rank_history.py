"""Rankings for a few dates must not build a row for every day."""

import re

import pytest

from heatrank.plans import rank_history
from tests.support import get_physical_plan

DATE_RANGE_EXPLODE_PATTERN = re.compile(r"explode\(sequence\((greatest\()?first_day")


@pytest.mark.parametrize(
    ("query", "needs_every_day"),
    [
        (rank_history.city_rank_daily, True),
        (rank_history.decile_transitions, False),
    ],
)
def test_date_ranges_are_exploded_only_for_backfill(
    spark, awkward_dir, query, needs_every_day
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert "first_day" in plan
    assert bool(DATE_RANGE_EXPLODE_PATTERN.search(plan)) == needs_every_day
