"""Apply a feed of corrections to the stored observations and ranking."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from heatrank.functions.aggregates import WEIGHT_COLUMN
from heatrank.jobs.revisions import refresh_rank_snapshot, recompute_verdicts
from heatrank.jobs.tables import OBS_DAY, OBS_MONTH, VERDICTS
from heatrank.operators.lookup import Lookup
from heatrank.operators.medians import value_counts
from heatrank.operators.relational import join_null_safe
from heatrank.plans.assignment import station_towns
from heatrank.plans.daily import flag_hot_days
from heatrank.plans.fixes import rejected_fixes, valid_fixes, latest_fixes
from heatrank.plans.quality import latest_per_key
from heatrank.plans.readings import (
    OBSERVATION_KEY,
    READING_COLUMNS,
    daily_highs,
    filter_days,
)
from heatrank.rules import DEFAULT_AS_OF
from heatrank.sinks.warehouse import Table, Warehouse
from heatrank.sources.dataset import SCHEMAS, Dataset
from heatrank.storage import materialize

KEY_SCHEMA = "station_id string, obs_date date, element string"
WINNING_FIX_SCHEMA = (
    f"{KEY_SCHEMA}, fix_id bigint, issued_at timestamp_ntz, deleted boolean, value int"
)

CURRENT_OBSERVATIONS = Table(
    "current_observations",
    f"{KEY_SCHEMA}, value int, fix_id bigint",
    partition="obs_month",
    derived_as=OBS_MONTH,
)
CURRENT_FIXES = Table(
    "current_fixes", WINNING_FIX_SCHEMA, "obs_day", OBS_DAY, fine_grained=True
)

# The latest fix per key applied to ``current_observations``. That table is rewritten by month
# anyway, so daily partitions would save nothing here.
APPLIED_FIXES = Table("applied_fixes", WINNING_FIX_SCHEMA, "obs_month", OBS_MONTH)
IGNORED_FIXES = Table(
    "ignored_fixes",
    f"{SCHEMAS['observation_fixes']}, reject_reason string, batch bigint",
    "batch",
)


def record_fixes(
    warehouse: Warehouse, fixes: DataFrame, batch: int, table: Table = CURRENT_FIXES
) -> DataFrame:
    """Upsert a numbered batch into ``table`` and return the latest fix for each key in the batch.

    Deletes are kept as tombstones, so a late-arriving older fix cannot restore a deleted row. Only
    the batch's keys are compared, and only their partitions are read and rewritten.
    """
    warehouse.replace_partition(IGNORED_FIXES, rejected_fixes(fixes), batch)
    warehouse.create_if_absent(table)
    incoming = Lookup(latest_fixes(valid_fixes(fixes)))
    partitions = table.partitions_of(incoming.frame)
    existing = warehouse.read(table, partitions)
    matched = incoming.join(existing, OBSERVATION_KEY, "left_semi", balanced=True)
    unmatched = incoming.join(existing, OBSERVATION_KEY, "left_anti", balanced=True)
    resolved_fixes = materialize(latest_fixes(matched.unionByName(incoming.frame)))
    warehouse.replace_partitions(
        table, unmatched.unionByName(resolved_fixes), partitions
    )
    return resolved_fixes


def apply_fixes(warehouse: Warehouse, fixes: DataFrame, batch: int) -> None:
    """Merge a batch of fixes into the stored observations. Idempotent and order-independent."""
    _merge_winning_fixes(
        warehouse, record_fixes(warehouse, fixes, batch, APPLIED_FIXES)
    )


def merge_fixes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store observations deduplicated by station, day and element, then merge in all fixes."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    latest = latest_per_key(data["observations"]).withColumn("fix_id", lit(None))
    warehouse.replace(CURRENT_OBSERVATIONS, latest, arranged=True)
    record_fixes(warehouse, data["observation_fixes"], batch=0, table=APPLIED_FIXES)
    _merge_winning_fixes(warehouse, warehouse.read(APPLIED_FIXES))
    return warehouse.read(CURRENT_OBSERVATIONS)


def rank_after_fixes(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Store the ranking, recompute corrected days, and return each city's old and new rank."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    city_lookup = Lookup(station_towns(data, "name"))
    highs = daily_highs(data["observations"], as_of).select(*READING_COLUMNS)
    warehouse.replace(VERDICTS, flag_hot_days(city_lookup.join(highs, ["station_id"])))
    old_ranking = materialize(
        refresh_rank_snapshot(warehouse, as_of).select(
            "name",
            col("hotness").alias("old_hotness"),
            col("percentile_id").alias("old_percentile_id"),
        )
    )

    tmax_fixes = daily_highs(valid_fixes(data["observation_fixes"]), as_of)
    fixes = Lookup(
        city_lookup.join(latest_fixes(tmax_fixes), ["station_id"], "left_semi")
    )
    days = fixes.frame.select("obs_date").distinct()
    join_keys = ["station_id", "obs_date"]
    counts = value_counts(filter_days(highs, days), join_keys)
    upserts = fixes.frame.filter(~col("deleted")).select(
        *READING_COLUMNS, lit(1).alias(WEIGHT_COLUMN)
    )
    corrected = fixes.join(counts, join_keys, "left_anti", balanced=True).unionByName(
        upserts
    )
    recompute_verdicts(
        warehouse, days, city_lookup.join(corrected, ["station_id"], balanced=True)
    )
    new_ranking = refresh_rank_snapshot(warehouse, as_of).drop("as_of")
    return join_null_safe(old_ranking, new_ranking, ["name"], "full")


def _merge_winning_fixes(warehouse: Warehouse, resolved_fixes: DataFrame) -> None:
    upserts = resolved_fixes.filter(~col("deleted"))
    warehouse.merge(
        CURRENT_OBSERVATIONS, resolved_fixes.select(*OBSERVATION_KEY), upserts
    )
