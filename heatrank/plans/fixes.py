"""Validation and deduplication of observation fixes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, greatest, when

from heatrank.operators.relational import first_per_key
from heatrank.plans.readings import OBSERVATION_KEY

FIX_OPERATIONS = ("insert", "update", "delete")


def rejected_fixes(fixes: DataFrame) -> DataFrame:
    """Return the fixes that fail validation, with a ``reject_reason`` column."""
    return fixes.withColumn("reject_reason", _reject_reason()).filter(
        col("reject_reason").isNotNull()
    )


def valid_fixes(fixes: DataFrame) -> DataFrame:
    """Return each valid fix's key, ``fix_id``, ``issued_at``, ``deleted`` and new ``value``."""
    is_delete = col("op") == "delete"
    return fixes.filter(_reject_reason().isNull()).select(
        *OBSERVATION_KEY,
        "fix_id",
        "issued_at",
        is_delete.alias("deleted"),
        when(~is_delete, col("value")).alias("value"),
    )


def latest_fixes(fixes: DataFrame) -> DataFrame:
    """Deduplicate valid fixes to the latest per key, breaking ties by highest ``fix_id``."""
    return first_per_key(fixes, OBSERVATION_KEY, [desc("issued_at"), desc("fix_id")])


def _reject_reason() -> Column:
    has_null_key = greatest(*(col(name).isNull() for name in OBSERVATION_KEY))
    is_valid_op = col("op").isin(*FIX_OPERATIONS).eqNullSafe(True)
    return when(has_null_key, "incomplete_key").when(~is_valid_op, "unknown_operation")
