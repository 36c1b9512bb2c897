"""Tests for sinks: Parquet directories, catalog tables, SQL scripts and databases."""

from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from heatrank.sinks.sql_script import split_statements
from heatrank.sinks.warehouse import Table
from tests.support import assert_same_rows, list_parquet_files, frame

ITEM_SCHEMA = "id int, label string"
UNPARTITIONED_TABLE = Table("flat", ITEM_SCHEMA)
PARTITIONED_TABLE = Table("by_tens", f"{ITEM_SCHEMA}, tens int", "tens", "id div 10")
HIDDEN_PARTITION_TABLE = Table("by_hidden_tens", ITEM_SCHEMA, "tens", "id div 10")
ITEMS = [(1, "a"), (2, "b"), (11, "c"), (21, "d")]


@pytest.fixture
def items(spark):
    return frame(spark, ITEM_SCHEMA, ITEMS)


@pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, HIDDEN_PARTITION_TABLE], ids=lambda table: table.name
)
def test_merge_inserts_updates_and_deletes(spark, warehouse, items, table):
    warehouse.replace(table, items)
    keys_df = frame(spark, "id int", [(1,), (11,), (31,)])
    for _ in range(2):
        warehouse.merge(
            table, keys_df, frame(spark, ITEM_SCHEMA, [(1, None), (31, "new")])
        )
        stored_df = warehouse.read(table).select("id", "label")
        assert_same_rows(stored_df, [(1, None), (2, "b"), (21, "d"), (31, "new")])


def test_merge_rewrites_only_affected_partitions(warehouse, items):
    warehouse.replace(PARTITIONED_TABLE, items)
    unaffected_files = list_parquet_files(warehouse.path(PARTITIONED_TABLE, 2))
    updates_df = items.filter("id = 1")
    warehouse.merge(PARTITIONED_TABLE, updates_df.select("id"), updates_df)
    assert (
        unaffected_files
        and list_parquet_files(warehouse.path(PARTITIONED_TABLE, 2)) == unaffected_files
    )


def test_row_outside_target_partitions_fails_write_and_preserves_data(warehouse, items):
    warehouse.replace(PARTITIONED_TABLE, items)
    files_before = list_parquet_files(warehouse.root)
    with pytest.raises(SparkRuntimeException, match="outside the replaced partitions"):
        warehouse.replace_partitions(PARTITIONED_TABLE, items, [0])
    assert list_parquet_files(warehouse.root) == files_before


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, HIDDEN_PARTITION_TABLE], ids=lambda table: table.name
)
def test_table_is_replaced_only_when_write_succeeds(warehouse, items, table):
    stored_df = warehouse.replace(table, items)
    failing_df = stored_df.selectExpr(
        "id", "IF(id = 21, raise_error('made-up failure'), label) AS label"
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace(table, failing_df)
    assert_same_rows(warehouse.read(table), ITEMS)
    assert_same_rows(
        warehouse.replace(table, warehouse.read(table).filter("id = 11")), [(11, "c")]
    )
    assert warehouse.replace(table, items.limit(0)).isEmpty()


def test_append_does_not_commit_temp_files_from_killed_job(warehouse, items):
    items.write.parquet(
        f"{warehouse.path(UNPARTITIONED_TABLE)}/_temporary/0/task_of_a_killed_job"
    )
    warehouse.append(UNPARTITIONED_TABLE, items)
    assert_same_rows(warehouse.read(UNPARTITIONED_TABLE), ITEMS)


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        r"""SELECT 'a;b', 'it\'s;', "c;d", r'\', `e;``f`""",
        "-- a comment; isn't code\nSELECT 1 /* nor; /* this; */ it's; */ - -1",
        "SELECT '--', '/*'",
    ]
    assert list(split_statements(";\n".join(statements))) == statements
    assert list(split_statements(";; /* only; */ -- comments;")) == []
