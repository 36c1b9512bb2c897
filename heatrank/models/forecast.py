"""Day-ahead hot day forecasts using logistic regression on each city's recent history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, greatest, least, lit, unix_date

from heatrank.functions.dates import as_date
from heatrank.operators.learning import fit_logistic
from heatrank.plans.daily import excess, hot_day_flags
from heatrank.storage import materialize

# Rolling window lengths for the mean excess and hot day rate features.
LOOKBACK_DAYS = (1, 4, 30)

# Clip excess to this magnitude so that sentinel values such as -9999 do not distort the means.
EXCESS_LIMIT = 120.0


def hot_day_forecast(
    spark: SparkSession, data_dir: str, first_forecast: date | str = "2021-01-01"
) -> DataFrame:
    """Train on days before ``first_forecast`` and make day-ahead forecasts from that date on."""
    return forecast_hot_days(hot_day_flags(spark, data_dir), as_date(first_forecast))


def forecast_hot_days(city_days: DataFrame, first_forecast: date) -> DataFrame:
    """Return actual ``is_hot`` and predicted ``probability`` for days that follow a labeled day.

    Every feature's window frame ends on the previous day, which prevents data leakage from the
    forecast day or later.
    """
    clipped = greatest(least(excess(), lit(EXCESS_LIMIT)), lit(-EXCESS_LIMIT))
    labeled_days = city_days.filter(col("is_hot").isNotNull()).withColumns(
        {"excess": clipped, "day": unix_date("obs_date")}
    )
    city_window = Window.partitionBy("name").orderBy("day")
    frames = {
        f"last_{span}": city_window.rangeBetween(-span, -1) for span in LOOKBACK_DAYS
    }
    frames["so_far"] = city_window.rowsBetween(Window.unboundedPreceding, -1)
    features = {
        f"{measure}_{suffix}": avg(measure).over(frame)
        for suffix, frame in frames.items()
        for measure in ("excess", "is_hot")
    }
    base_columns = ["name", "obs_date", "is_hot"]
    features_df = labeled_days.withColumns(features).select(*base_columns, *features)
    samples = materialize(features_df.dropna(subset=list(features)))
    is_train = col("obs_date") < first_forecast
    probability = fit_logistic(samples.filter(is_train), list(features), "is_hot")
    return samples.filter(~is_train).select(
        *base_columns, probability.alias("probability")
    )
