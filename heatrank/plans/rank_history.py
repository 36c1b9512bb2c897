"""Historical rankings for multiple as-of dates.

Hot-day flags do not depend on the ranking date, so they are computed once and each city's hotness
is maintained as a rolling total. Ranking many dates therefore costs little more than ranking one.
"""

from collections.abc import Collection
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from heatrank.functions.dates import as_date, year_before
from heatrank.functions.parsing import iso_date
from heatrank.operators.lookup import join_lookup
from heatrank.operators.percentiles import score_distribution, with_percentiles
from heatrank.operators.relational import join_null_safe
from heatrank.operators.series import expand_periods, periods_on, trailing_year_totals
from heatrank.plans.assignment import station_towns
from heatrank.plans.daily import flag_hot_days
from heatrank.plans.ranking import HOTNESS_VALUES
from heatrank.plans.readings import join_stations, daily_highs, town_readings
from heatrank.rules import DEFAULT_AS_OF, HISTORY_END, HISTORY_START
from heatrank.sources.dataset import Dataset
from heatrank.storage import materialize

# Sentinel decile for a city that is missing from one of the two rankings being compared.
UNRANKED = -1


def month_ends(
    first: date | str = HISTORY_START, last: date | str = HISTORY_END
) -> list[date]:
    """Return the month-end dates from ``first`` through ``last``."""
    first, last = as_date(first), as_date(last)
    days = (first + timedelta(offset) for offset in range((last - first).days + 1))
    return [day for day in days if (day + timedelta(1)).day == 1]


def hotness_periods(readings: DataFrame) -> DataFrame:
    """Compute and checkpoint each city's hotness history as periods of constant hotness."""
    totals = trailing_year_totals(
        flag_hot_days(readings), ["name"], "obs_date", "is_hot"
    )
    return materialize(totals.withColumnRenamed("total", "hotness"))


def rankings_between(data: Dataset, first: date, last: date) -> DataFrame:
    """Return the ranking for every ``as_of`` date from ``first`` through ``last``."""
    scores = expand_periods(_periods_between(data, first, last), "as_of", first, last)
    return _rank_dates(scores, (last - first).days + 1)


def rankings_on(data: Dataset, dates: Collection[date]) -> DataFrame:
    """Return the ranking for each of the given dates."""
    if not dates:
        raise ValueError("no dates to rank are given")
    requested_dates = data.spark.createDataFrame(
        pa.table({"as_of": sorted(set(dates))})
    )
    periods = _periods_between(data, min(dates), max(dates))
    return _rank_dates(periods_on(periods, requested_dates, "as_of"), len(dates))


def lookup_rank_requests(requests: DataFrame, periods: DataFrame) -> DataFrame:
    """Look up each request ``(request_id, city, as_of)`` in the output of :func:`hotness_periods`.

    Only requested dates are ranked, and each distinct city and date pair is evaluated once.
    """
    requests = requests.select(
        "request_id", col("city").alias("name"), iso_date(col("as_of")).alias("as_of")
    )
    request_keys = materialize(requests.select("name", "as_of").dropna().distinct())
    scores = periods_on(periods, request_keys.select("as_of").distinct(), "as_of")
    requested_ranks = join_null_safe(
        join_lookup(scores, request_keys, ["name", "as_of"], balanced=True),
        score_distribution(scores, "hotness", ["as_of"]),
        ["as_of", "hotness"],
    )
    status = (
        when(col("as_of").isNull(), "bad_date")
        .when(col("percentile").isNull(), "not_ranked")
        .otherwise("ok")
    )
    return join_lookup(requests, requested_ranks, ["name", "as_of"], "left").select(
        "request_id", status.alias("status"), "hotness", "percentile", "percentile_id"
    )


def city_rank_daily(
    spark: SparkSession,
    data_dir: str,
    first: date | str = HISTORY_START,
    last: date | str = HISTORY_END,
) -> DataFrame:
    """Return the ranking for every calendar day in the range, for lookups by city and date."""
    return rankings_between(Dataset(spark, data_dir), as_date(first), as_date(last))


def city_rank_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's hotness, percentile and decile, or the reason it has no rank."""
    data = Dataset(spark, data_dir)
    return lookup_rank_requests(
        data["rank_requests"], hotness_periods(town_readings(data, "name"))
    )


def decile_transitions(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Count the cities in each decile-to-decile transition over the year ending on ``as_of``."""
    end_date = as_date(as_of)
    dates_by_column = {"from_id": year_before(end_date), "to_id": end_date}
    decile_aggs = [
        F.max(
            when(col("as_of") == day, col("percentile_id")).otherwise(UNRANKED)
        ).alias(name)
        for name, day in dates_by_column.items()
    ]
    transitions = (
        rankings_on(Dataset(spark, data_dir), dates_by_column.values())
        .groupBy("name")
        .agg(*decile_aggs)
    )
    counts = transitions.groupBy(*dates_by_column).agg(count(lit(1)).alias("cities"))
    from_decile_total = F.sum("cities").over(Window.partitionBy("from_id"))
    return counts.withColumn("share", col("cities") / from_decile_total)


def _periods_between(data: Dataset, first: date, last: date) -> DataFrame:
    in_date_range = col("obs_date").between(year_before(first), last)
    highs = daily_highs(data["observations"]).filter(in_date_range)
    return hotness_periods(join_stations(highs, station_towns(data, "name")))


def _rank_dates(scores: DataFrame, num_dates: int) -> DataFrame:
    """Add percentile ranks within each ``as_of`` date.

    The periods are expanded twice, once to count scores and once to assign percentiles, because
    that is cheaper than shuffling the expanded rows.
    """
    scores = scores.select("as_of", "name", "hotness")
    return with_percentiles(
        scores, "hotness", ["as_of"], max_steps=num_dates * HOTNESS_VALUES
    )
