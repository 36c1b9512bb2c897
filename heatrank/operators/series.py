"""Operators on daily time series.

Each series is sorted in its own window partition. Inputs must already be aggregated by day, so the
date range bounds the length of a series regardless of how many raw rows its key has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    month,
    row_number,
    sequence,
    struct,
    when,
    year,
)

from heatrank.functions.dates import trailing_year_expiry
from heatrank.operators.sizing import repartition_by_keys


def pack_days(
    df: DataFrame, keys: Sequence[Column | str], *value_cols: str
) -> DataFrame:
    """Collect ``obs_date`` and ``value_cols`` into aligned, unordered arrays, one row per key.

    A packed series is joined, shuffled and stored with its key once, instead of once per day.
    """
    array_cols = ["obs_date", *value_cols]
    packed = df.groupBy(*keys).agg(collect_list(struct(*array_cols)).alias("_days"))
    return packed.withColumns({name: col("_days")[name] for name in array_cols}).drop(
        "_days"
    )


def unpack_days(packed: DataFrame) -> DataFrame:
    """Explode the aligned arrays of packed series into one row per array index."""
    keys = series_keys(packed)
    array_cols = [name for name in packed.columns if name not in keys]
    return packed.select(*keys, inline(arrays_zip(*array_cols)))


def series_keys(packed: DataFrame) -> list[str]:
    """Return the key (non-array) columns of packed series."""
    return [name for name, dtype in packed.dtypes if not dtype.startswith("array")]


def group_runs(df: DataFrame, keys: Sequence[str], position: Column) -> GroupedData:
    """Group each key's rows into maximal runs of consecutive, distinct integer positions."""
    run_id = position - row_number().over(Window.partitionBy(*keys).orderBy(position))
    return df.withColumn("run", run_id).groupBy(*keys, "run")


def find_date_gaps(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return the ranges of missing dates between each key's observed dates."""
    previous_date = lag(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    dates = df.select(*keys, date_col).distinct()
    gaps = dates.select(
        *keys,
        date_add(previous_date, 1).alias("first_missing"),
        date_sub(date_col, 1).alias("last_missing"),
        (datediff(date_col, previous_date) - 1).alias("missing_days"),
    )
    return gaps.filter(col("missing_days") > 0)


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from_col: str,
    tasks: int | None = None,
) -> DataFrame:
    """Join each fact to the latest version of its key that is effective on or before its date.

    A version with a null ``valid_from_col`` applies from the beginning, and start dates must be
    unique per key. Unmatched facts get nulls. The tables are unioned and sorted once, which avoids
    join fan-out. ``tasks`` sets the number of partitions for that sort.
    """
    attribute_cols = [
        name for name in versions.columns if name not in (*keys, valid_from_col)
    ]
    changes = versions.select(
        *keys,
        col(valid_from_col).alias(date_col),
        struct(*attribute_cols).alias("_version"),
    )
    merged = repartition_by_keys(
        facts.unionByName(changes, allowMissingColumns=True), tasks, *keys
    )
    is_fact = col("_version").isNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(col(date_col).asc_nulls_first(), is_fact)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = merged.withColumn(
        "_current", last("_version", ignorenulls=True).over(running_window)
    )
    return forward_filled.filter(is_fact).select(*facts.columns, "_current.*")


def trailing_year_totals(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Compute the trailing-year sum of the integer ``value_col`` for every date, as periods.

    Each row's ``total`` applies from ``first_day`` through ``last_day``. The total is null when the
    trailing year contains only nulls; dates whose trailing year has no rows are omitted.
    Each value is added once and subtracted once, rather than summed into 366 results.
    """
    # Zeros and nulls only mark a trailing year as non-empty, so their first and last occurrences
    # in each calendar year are sufficient.
    spans = df.groupBy(
        *keys, value_col, year(date_col), when(col(value_col) != 0, col(date_col))
    ).agg(
        F.min(date_col).alias("enters"),
        trailing_year_expiry(F.max(date_col)).alias("leaves"),
        F.sum(value_col).alias("amount"),
    )
    boundary_events = array(
        struct(col("enters").alias("first_day"), lit(1).alias("sign")),
        struct(col("leaves").alias("first_day"), lit(-1).alias("sign")),
    )
    sign = col("sign")
    deltas = (
        spans.repartition(*keys)
        .select(*keys, "amount", inline(boundary_events))
        .groupBy(*keys, "first_day")
        .agg(
            F.sum(sign).alias("rows"),
            F.sum(when(col("amount").isNotNull(), sign).otherwise(0)).alias("values"),
            F.sum(sign * coalesce("amount", lit(0))).alias("total"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("first_day")
    periods = deltas.select(
        *keys,
        "first_day",
        date_sub(lead("first_day").over(window), 1).alias("last_day"),
        when(F.sum("values").over(window) > 0, F.sum("total").over(window)).alias(
            "total"
        ),
        F.sum("rows").over(window).alias("rows"),
    )
    return periods.filter(col("rows") > 0).drop("rows")


def expand_periods(
    periods: DataFrame,
    date_col: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Explode periods into one row per ``date_col``, from ``start_date`` through ``end_date``."""
    earliest, latest = (
        lit(day.isoformat()).cast("date") for day in (start_date, end_date)
    )
    start = greatest("first_day", earliest)
    end = least("last_day", latest)
    days = periods.filter(start <= end).withColumn(
        date_col, explode(sequence(start, end))
    )
    return days.drop("first_day", "last_day")


def periods_on(periods: DataFrame, dates: DataFrame, date_col: str) -> DataFrame:
    """Like :func:`expand_periods`, but only for the distinct dates in ``dates[date_col]``.

    The range join is binned by month, so no other dates are generated. The calendar bounds the
    number of dates, which keeps them small enough to broadcast.
    """

    def month_index(name: str) -> Column:
        return year(name) * 12 + month(name)

    months = sequence(month_index("first_day"), month_index("last_day"))
    dates_by_month = broadcast(dates.withColumn("_month", month_index(date_col)))
    joined = periods.withColumn("_month", explode(months)).join(
        dates_by_month, "_month"
    )
    is_in_period = col(date_col).between(col("first_day"), col("last_day"))
    return joined.filter(is_in_period).drop("_month", "first_day", "last_day")
