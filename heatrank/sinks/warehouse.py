"""Path-based Parquet tables with explicit schemas. Downstream jobs need no metastore to read them."""

import secrets
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, expr, lit, raise_error, when, xxhash64
from pyspark.sql.types import IntegerType, StructType

from heatrank.operators.lookup import Lookup
from heatrank.operators.sizing import tasks_for_rows
from heatrank.storage import FileSystemClient, materialize, new_scratch_path

PartitionValue = int | date

# Dummy partition column for unpartitioned tables. Spark commits a partition only after it is fully
# written, whereas it clears an unpartitioned directory before overwriting it.
UNPARTITIONED = "whole"


@dataclass(frozen=True)
class Table:
    """The name, schema and partitioning of a stored table.

    ``partition`` names a non-null integer or date column. Writers may omit it if it is computed by
    the SQL expression ``derived_as``. If it is not in ``schema``, it is stored as an integer and
    hidden from readers. Set ``fine_grained`` for tables with so many partitions that the overhead
    of opening their files should be spread across all tasks.
    """

    name: str
    schema: str
    partition: str = UNPARTITIONED
    derived_as: str | None = None
    fine_grained: bool = False

    def columns(self) -> list[str]:
        """Return the column names of the declared schema."""
        return StructType.fromDDL(self.schema).names

    def stored_schema(self) -> StructType:
        """Return the declared schema, with the partition column appended if it is missing."""
        schema = StructType.fromDDL(self.schema)
        is_hidden = self.partition not in schema.names
        return schema.add(self.partition, IntegerType()) if is_hidden else schema

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``df`` to match the stored schema."""
        cast_columns = (
            col(field.name).cast(field.dataType) for field in self.stored_schema()
        )
        return self.with_partition(df).select(*cast_columns)

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values in ``df``."""
        values = self.with_partition(df).select(self.partition).distinct()
        return [row[0] for row in values.collect()]

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df`` if it is a derived column."""
        partition_expr = "0" if self.partition == UNPARTITIONED else self.derived_as
        return (
            df
            if partition_expr is None
            else df.withColumn(self.partition, expr(partition_expr))
        )


class Warehouse:
    """Read and write tables under ``root``. Use only one writer at a time per table or partition."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("the target folder is not given")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._folders = FileSystemClient(spark, self.root)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at ``root``, or a new one in shared scratch space if it is ``None``."""
        return cls(
            spark, new_scratch_path(spark, "warehouse") if root is None else root
        )

    def path(self, table: Table, partition: PartitionValue | None = None) -> str:
        """Return the directory of a table or of one of its partitions."""
        table_path = f"{self.root}/{table.name}"
        return (
            table_path
            if partition is None
            else f"{table_path}/{table.partition}={partition}"
        )

    def exists(self, table: Table, partition: PartitionValue | None = None) -> bool:
        """Return whether a table or partition exists, even if it is empty."""
        return self._folders.exists(self.path(table, partition))

    def create_if_absent(self, table: Table) -> None:
        """Create the table directory if it is missing, preserving any existing data."""
        self._folders.create(self.path(table))

    def read(
        self, table: Table, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Read the table's current contents. Call again after a write to avoid a stale result.

        If ``partitions`` is given, file listing is limited to those partitions.
        """
        if partitions is None:
            paths = {self.path(table)}
        else:
            paths = {
                self.path(table, value)
                for value in partitions
                if self.exists(table, value)
            }
        reader = self.spark.read.schema(table.stored_schema()).option(
            "basePath", self.path(table)
        )
        return reader.parquet(*sorted(paths)).select(*table.columns())

    def append(self, table: Table, rows: DataFrame, arranged: bool = False) -> None:
        """Append rows, creating the table if it does not exist.

        See :func:`repartition_for_write` for ``arranged``.
        """
        # With the default attempt ID, Hadoop would also commit leftover output from a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)
        }
        writer = repartition_for_write(table, rows, arranged).write.partitionBy(
            table.partition
        )
        writer.options(**attempt_options).mode("append").parquet(self.path(table))

    def replace(
        self, table: Table, rows: DataFrame, arranged: bool = False
    ) -> DataFrame:
        """Overwrite the whole table and read it back. A failed write preserves the old data."""
        return self._overwrite(
            table, repartition_for_write(table, rows, arranged), None
        )

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[PartitionValue],
        strict: bool = False,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite ``partitions`` with ``rows`` and read them back.

        Other partitions are unchanged, and the write fails if a row belongs to one. Old files are
        kept until all new files are written, so ``rows`` may be derived from the same table.
        With ``strict``, raise ``FileExistsError`` before writing if any target partition exists.
        """
        if strict and (
            existing := [value for value in partitions if self.exists(table, value)]
        ):
            raise FileExistsError(f"{self.path(table, existing[0])} exists already")
        column = col(table.partition)
        partition_error = raise_error(
            f"a row lies outside the replaced partitions of {table.name}"
        )
        conformed = (
            repartition_for_write(table, rows, arranged)
            if len(partitions) > 1
            else table.conform(rows)
        )
        validated = conformed.withColumn(
            table.partition,
            when(column.isin(list(partitions)), column).otherwise(partition_error),
        )
        written = self._overwrite(table, validated, partitions)
        for value in partitions:
            self._folders.create(self.path(table, value))
        return written

    def replace_partition(
        self,
        table: Table,
        rows: DataFrame,
        partition: PartitionValue,
        strict: bool = False,
    ) -> DataFrame:
        """Overwrite a single partition with ``rows``, which may omit the partition column."""
        partition_rows = rows.withColumn(table.partition, lit(partition))
        return self.replace_partitions(table, partition_rows, [partition], strict)

    def merge(self, table: Table, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the existing rows that match ``keys`` and insert ``rows``.

        This applies upserts and deletes in one idempotent operation. Only the partitions affected
        by ``keys`` are read and rewritten, and a failed job leaves them unchanged.
        """
        self.create_if_absent(table)
        changed_keys = Lookup(keys)
        if partitions := table.partitions_of(changed_keys.frame):
            existing = self.read(table, partitions)
            if changed_keys.is_small:
                unchanged = changed_keys.join(existing, keys.columns, "left_anti")
                merged = table.conform(unchanged).unionByName(table.conform(rows))
            else:
                merged = _upsert_by_range(table, existing, changed_keys.frame, rows)
            self.replace_partitions(
                table, merged, partitions, arranged=not changed_keys.is_small
            )

    def _overwrite(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[PartitionValue] | None,
    ) -> DataFrame:
        self.create_if_absent(table)
        previous_files = set(self.read(table, partitions).inputFiles())
        writer = rows.write.partitionBy(table.partition).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path(table))

        # Dynamic overwrite only replaces partitions that receive rows, so clear the stale ones.
        written = self.read(table, partitions)
        stale_files = previous_files and previous_files & set(written.inputFiles())
        for partition_dir in {PurePosixPath(file).parent.name for file in stale_files}:
            empty_df = rows.drop(table.partition).limit(0)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path(table)}/{partition_dir}"
            )
        return self.read(table, partitions) if stale_files else written


def repartition_for_write(
    table: Table, rows: DataFrame, arranged: bool = False
) -> DataFrame:
    """Conform and repartition rows so that small partitions get one file and large ones several.

    Set ``arranged`` to skip the shuffle if the rows are already range-partitioned by the table's
    partition column.
    """
    rows = table.conform(rows)
    if arranged:
        return rows
    if table.fine_grained:
        num_partitions = rows.sparkSession.sparkContext.defaultParallelism
        salt = xxhash64(*rows.columns)
        return materialize(rows).repartitionByRange(
            num_partitions, table.partition, salt
        )
    return (
        rows
        if table.partition == UNPARTITIONED
        else rows.hint("rebalance", table.partition)
    )


def _upsert_by_range(
    table: Table, existing: DataFrame, keys: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return ``rows`` plus the ``existing`` rows not matching ``keys``, range-partitioned for writing.

    Used for large key sets, where a join would shuffle the table twice: once to match the keys and
    again to repartition for the write.
    """
    non_null_keys = keys
    for name in keys.columns:
        non_null_keys = non_null_keys.filter(col(name).isNotNull())
    old_rows = table.conform(existing).withColumn("_role", lit("old"))
    new_rows = table.conform(rows).withColumn("_role", lit("new"))
    tombstones = table.with_partition(non_null_keys).withColumn("_role", lit("key"))
    combined = old_rows.unionByName(new_rows).unionByName(
        tombstones, allowMissingColumns=True
    )

    num_partitions = tasks_for_rows(
        existing.sparkSession, existing.count() + 2 * keys.count()
    )
    role = col("_role")
    key_window = Window.partitionBy(*keys.columns, table.partition)
    return (
        combined.repartitionByRange(num_partitions, table.partition, *keys.columns)
        .withColumn("_named", bool_or(role == "key").over(key_window))
        .filter((role == "new") | ~col("_named"))
    )
